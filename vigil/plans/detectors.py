"""Per-transaction detectors: rule patterns, amount anomalies, threat matches,
behavioural anomalies, new merchants, account takeover, escalation and travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.expressions import (bucket, haversine_km, is_true, ladder, spherical_cosine_km,
                                         tags)
from vigil.operators.windows import (HALO, LONG_MAX, LONG_MIN, SLICE, event_rows, running_sums, sweep_rows,
                                     with_previous)
from vigil.plans.patterns import DAYS30_MS, behaviour_baseline
from vigil.sources.transactions import event_seconds
from vigil.tables import Tables

DAY_S = 86400
DAYS30_S = 30 * DAY_S
HOUR_MS = 3600 * 1000


def high_risk_transactions(enriched: DataFrame) -> DataFrame:
    """Transactions matching any high-risk pattern, with severity by amount and the
    risk factors found, in a fixed order."""
    c = F.col
    amount = c("amount")
    factors = [
        ("LARGE_AMOUNT", amount > 5000),
        ("UNVERIFIED_USER", c("kyc_verified") == F.lit(False)),
        ("NEW_ACCOUNT", c("account_age_days") < 7),
        ("SUSPICIOUS_DEVICE", is_true(c("is_vpn")) | is_true(c("is_proxy")) | is_true(c("is_tor"))),
        ("HIGH_VELOCITY", c("txn_count_5m") > 10),
        ("HIGH_USER_RISK", c("risk_score") > 70),
        ("CARD_SHARING", c("card_unique_users_10m") > 3),
    ]
    t = dict(factors)
    keep = (is_true(t["LARGE_AMOUNT"]) | is_true(t["HIGH_VELOCITY"]) | is_true(t["HIGH_USER_RISK"])
            | is_true(t["SUSPICIOUS_DEVICE"]) | is_true(t["CARD_SHARING"])
            | (is_true(t["UNVERIFIED_USER"]) & (amount > 1000))
            | (is_true(t["NEW_ACCOUNT"]) & (amount > 500)))
    severity = ladder(amount, [(10000, "CRITICAL"), (5000, "HIGH"), (1000, "MEDIUM")], "LOW")
    return (enriched.where(keep)
                    .select("transaction_id", "user_id", "amount", severity.alias("severity"),
                            tags(factors).alias("risk_factors"), F.lit("HIGH_RISK_PATTERN").alias("alert_type"),
                            "created_at"))


def running_amount_stats(base: DataFrame, window_ms: int = DAYS30_MS, slice_ms: int = HOUR_MS) -> DataFrame:
    """Per transaction, n, mean and sample deviation of the user's amounts in the
    row's own 30-day window up to and including the row, by (created_at, id).

    Sums are exact: integer cents and their squares, so equal amounts give a
    deviation of exactly 0.  Running sums keyed by (user, window), sliced by hour.
    """
    cents = (F.col("amount") * 100).cast("decimal(38,0)")
    rows = base.select("transaction_id", "user_id", "amount", "created_at",
                       bucket(F.col("created_at"), window_ms).alias("_w"))
    out = running_sums(rows, ["user_id", "_w"], ["created_at", "transaction_id"], "created_at",
                       {"n": F.lit(1).cast("long"), "s": cents, "ss": (cents * cents).cast("decimal(38,0)")}, slice_ms)
    return amount_stats(out.withColumn("_c", cents))


def amount_stats(sums: DataFrame) -> DataFrame:
    """Mean and sample deviation from ``n``, ``s`` and ``ss``: number, sum and sum of
    squares of amounts in cents, of which ``_c`` is the row's own."""
    n = F.col("n")
    var_num = (n * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    sd = F.when(n > 1, F.sqrt(var_num / (n * (n - 1)).cast("double")) / 100)
    return sums.select("transaction_id", "user_id", "amount", "created_at",
                       (F.col("s").cast("double") / n / 100).alias("avg_amount"), sd.alias("stddev_amount"),
                       n.alias("txn_count"),
                       ((F.col("_c") * n - F.col("s")).cast("double") / n / 100).alias("_dev"))


def amount_anomalies(base: DataFrame, min_count: int = 10, threshold: float = 3.0,
                     critical: float = 4.0) -> DataFrame:
    """Amounts more than ``threshold`` sample deviations from the user's running
    30-day mean, once ``min_count`` rows are in the window."""
    return unusual_amounts(running_amount_stats(base), min_count, threshold, critical)


def unusual_amounts(st: DataFrame, min_count: int = 10, threshold: float = 3.0, critical: float = 4.0) -> DataFrame:
    """The rows of :func:`amount_stats` that deviate too much."""
    z = F.col("_dev") / F.col("stddev_amount")
    return (st.where((F.col("txn_count") >= min_count) & (F.col("stddev_amount") > 0))
              .withColumn("z_score", z)
              .where(F.abs("z_score") > threshold)
              .select("transaction_id", "user_id", "amount", "avg_amount", "stddev_amount", "txn_count",
                      "z_score",
                      F.when(F.abs("z_score") > critical, "CRITICAL").otherwise("HIGH").alias("severity"),
                      F.lit("AMOUNT_ANOMALY").alias("alert_type"), "created_at"))


def threat_intel_matches(base: DataFrame, indicators: DataFrame) -> DataFrame:
    """Transactions whose IP address equals an indicator value exactly, whatever
    the indicator's type.  The indicator table has one row per value, so no
    transaction is repeated."""
    ind = indicators.select(F.col("indicator_value").alias("ip_address"), "indicator_type", "threat_level",
                            "confidence_score")
    return (base.where(F.col("ip_address").isNotNull()).join(ind, "ip_address")
                .select("transaction_id", "user_id", "ip_address", "indicator_type", "threat_level",
                        "confidence_score", F.col("threat_level").alias("severity"),
                        F.lit("THREAT_INTEL_MATCH").alias("alert_type"), "created_at"))


def new_merchant_flags(base: DataFrame, lookback_s: int = DAYS30_S, slice_s: int = DAY_S) -> DataFrame:
    """Whether no earlier row (by event second, then id) of the same user and
    merchant lies within the last 30 days, inclusive.

    A sweep keyed by (user, merchant) over one scan: each row is a query just
    before its own position, an event adding 1 at its position and an event
    removing it once it is more than ``lookback_s`` old.
    """
    s, tid = event_seconds(), F.col("transaction_id")
    none = F.lit(None).cast("long")
    rows = base.select("user_id", "merchant_id", event_rows(
        {"_t": s, "_u": tid - 1, "_k": F.lit(1), "n": F.lit(0).cast("long"), "transaction_id": tid},
        {"_t": s, "_u": tid, "_k": F.lit(0), "n": F.lit(1).cast("long"), "transaction_id": none},
        {"_t": s + lookback_s + 1, "_u": F.lit(LONG_MIN), "_k": F.lit(0), "n": F.lit(-1).cast("long"),
         "transaction_id": none}))
    out = sweep_rows(rows, ["user_id", "merchant_id"], ["n"], slice_s)
    return out.select("transaction_id", "user_id", "merchant_id", (F.col("n") == 0).alias("is_new_merchant"))


def _history_sweep(rows: DataFrame, keys: list[str], values: dict, lo: int, hi: int, slice_s: int) -> DataFrame:
    """Sums of ``values`` over rows of the same key with event second in
    [s - lo, s - hi], for every row: each row is a query at s, adds its values at
    s + hi and removes them at s + lo + 1."""
    s, none = F.col("_s"), F.lit(None).cast("long")
    zero = {n: F.lit(0).cast("long") for n in values}
    ev = rows.select(*keys, event_rows(
        {"_t": s, "_u": F.lit(LONG_MAX), "_k": F.lit(1), **zero, "transaction_id": F.col("transaction_id")},
        {"_t": s + hi, "_u": F.lit(LONG_MIN), "_k": F.lit(0), **values, "transaction_id": none},
        {"_t": s + lo + 1, "_u": F.lit(LONG_MIN), "_k": F.lit(0), **{n: -c for n, c in values.items()},
         "transaction_id": none}))
    return sweep_rows(ev, keys, list(values), slice_s)


def account_takeover(base: DataFrame, min_amount: float = 100, lookback_s: int = DAYS30_S,
                     exclude_s: int = DAY_S + 1, slice_s: int = DAY_S) -> DataFrame:
    """Payments above ``min_amount`` from a device the user has not used between
    30 days and one day before.

    History is the user's rows with event second in [s - 30 d, s - 86401].  A row's
    device is new when the history is empty, or when the device is known, no
    history row lacks a device and none used it (SQL ``NOT IN`` semantics); the
    same test on the IP address gives ``is_new_ip``.  All three facts are
    sweeps, so a hot user is split by day and nothing pairs rows.
    """
    rows = base.select("transaction_id", "user_id", "amount", "device_id", "ip_address", "created_at",
                       event_seconds().alias("_s"))
    one = F.lit(1).cast("long")
    per_user = _history_sweep(rows, ["user_id"], {
        "hist": one,
        "null_dev": F.col("device_id").isNull().cast("long"),
        "null_ip": F.col("ip_address").isNull().cast("long")}, lookback_s, exclude_s, slice_s)
    dev = _history_sweep(rows.where(F.col("device_id").isNotNull()), ["user_id", "device_id"],
                         {"same_dev": one}, lookback_s, exclude_s, slice_s)
    ip = _history_sweep(rows.where(F.col("ip_address").isNotNull()), ["user_id", "ip_address"],
                        {"same_ip": one}, lookback_s, exclude_s, slice_s)
    out = (rows.join(per_user.select("transaction_id", "hist", "null_dev", "null_ip"), "transaction_id")
               .join(dev.select("transaction_id", "same_dev"), "transaction_id", "left")
               .join(ip.select("transaction_id", "same_ip"), "transaction_id", "left"))

    def is_new(col: str, nulls: str, same: str):
        return (F.col("hist") == 0) | (F.col(col).isNotNull() & (F.col(nulls) == 0)
                                       & (F.coalesce(F.col(same), F.lit(0)) == 0))

    return (out.withColumn("is_new_device", is_new("device_id", "null_dev", "same_dev"))
               .withColumn("is_new_ip", is_new("ip_address", "null_ip", "same_ip"))
               .where((F.col("amount") > min_amount) & F.col("is_new_device"))
               .select("transaction_id", "user_id", "amount", "device_id", "ip_address", "is_new_device",
                       "is_new_ip", F.lit("ACCOUNT_TAKEOVER").alias("alert_type"), "created_at"))


def _lagged(base: DataFrame, order: list[str], time_col: str, slice_len: int, k: int,
            lags: dict[str, tuple[str, int]], cols: list[str]) -> DataFrame:
    """Rows with ``lags`` (name -> (column, offset)) over the user's whole history,
    computed per (user, time slice) with the previous rows carried in."""
    df = with_previous(base.select(*cols), ["user_id"], order, time_col, slice_len, k)
    w = Window.partitionBy("user_id", SLICE).orderBy(*order)
    return (df.select(*cols, HALO, *[F.lag(c, j).over(w).alias(n) for n, (c, j) in lags.items()])
              .where(~F.col(HALO)).drop(HALO))


def amount_escalation(base: DataFrame, slice_s: int = DAY_S) -> DataFrame:
    """The previous three amounts of the user, by (event second, id), and whether
    the four amounts strictly rise."""
    rows = base.select("transaction_id", "user_id", "amount", event_seconds().alias("_s"))
    out = _lagged(rows, ["_s", "transaction_id"], "_s", slice_s, 3,
                  {f"prev_amount_{j}": ("amount", j) for j in (1, 2, 3)},
                  ["transaction_id", "user_id", "amount", "_s"])
    rising = is_true((F.col("prev_amount_3") < F.col("prev_amount_2")) & (F.col("prev_amount_2") < F.col("prev_amount_1"))
                     & (F.col("prev_amount_1") < F.col("amount")))
    return out.select("transaction_id", "user_id", "amount", "prev_amount_1", "prev_amount_2", "prev_amount_3",
                      rising.alias("is_escalating"))


def geo_movement(base: DataFrame, slice_s: int = DAY_S) -> DataFrame:
    """Haversine distance, elapsed hours and implied speed since the user's
    previous transaction, by (event second, id)."""
    rows = base.select("transaction_id", "user_id", "latitude", "longitude", event_seconds().alias("_s"))
    out = _lagged(rows, ["_s", "transaction_id"], "_s", slice_s, 1,
                  {"prev_latitude": ("latitude", 1), "prev_longitude": ("longitude", 1), "_prev_s": ("_s", 1)},
                  ["transaction_id", "user_id", "latitude", "longitude", "_s"])
    dist = F.when(F.col("prev_latitude").isNull(), F.lit(0.0)).otherwise(
        haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")))
    hours = (F.col("_s") - F.col("_prev_s")).cast("double") / 3600
    speed = F.when(F.col("_prev_s").isNull() | (F.col("_s") == F.col("_prev_s")), F.lit(0.0)).otherwise(
        F.col("distance_km") / F.col("hours_elapsed"))
    return (out.withColumn("distance_km", dist).withColumn("hours_elapsed", hours)
               .withColumn("speed_kmh", speed)
               .select("transaction_id", "user_id", "latitude", "longitude", "prev_latitude", "prev_longitude",
                       F.timestamp_seconds("_prev_s").alias("prev_time"), "distance_km", "hours_elapsed",
                       "speed_kmh"))


def impossible_travel(geo: DataFrame, threshold: float = 800, critical: float = 1000) -> DataFrame:
    return (geo.where(F.col("speed_kmh") > threshold)
               .select("transaction_id", "user_id", "distance_km", "hours_elapsed", "speed_kmh",
                       F.when(F.col("speed_kmh") > critical, "CRITICAL").otherwise("HIGH").alias("severity"),
                       F.lit("IMPOSSIBLE_TRAVEL").alias("alert_type")))


def travel_legs(base: DataFrame, slice_ms: int = DAY_S * 1000) -> DataFrame:
    """Legs between consecutive transactions of a user, by (created_at, id) in
    milliseconds, kept when both ends have a position and time moved forward;
    distance by the spherical law of cosines."""
    rows = base.select("transaction_id", "user_id", "latitude", "longitude", "created_at")
    out = _lagged(rows, ["created_at", "transaction_id"], "created_at", slice_ms, 1,
                  {"prev_latitude": ("latitude", 1), "prev_longitude": ("longitude", 1),
                   "_prev_at": ("created_at", 1)},
                  ["transaction_id", "user_id", "latitude", "longitude", "created_at"])
    return moved(out)


def moved(rows: DataFrame) -> DataFrame:
    """Legs of rows that hold the position and time (``prev_latitude``,
    ``prev_longitude``, ``_prev_at``) of the one before."""
    kept = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull()
                     & (F.col("created_at") - F.col("_prev_at") > 0))
    dist = spherical_cosine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"),
                               F.col("longitude"))
    elapsed = F.col("created_at") - F.col("_prev_at")
    return kept.select("transaction_id", "user_id", "prev_latitude", "prev_longitude", "latitude", "longitude",
                       elapsed.alias("elapsed_ms"), dist.alias("distance_km"),
                       (dist / (elapsed.cast("double") / 3600000)).alias("speed_kmh"), "created_at")


def travel_alerts(legs: DataFrame, threshold: float = 1000) -> DataFrame:
    return legs.where(F.col("speed_kmh") > threshold).select(
        "transaction_id", "user_id", "distance_km", "speed_kmh", F.lit("HIGH").alias("severity"),
        F.lit("IMPOSSIBLE_TRAVEL").alias("alert_type"), "created_at")


def latest_baseline(base: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Each transaction with the user's most recent baseline window that ended at or
    before its event time.

    Windows are epoch-aligned, so that is the baseline row just before the row's
    own window in the user's list of windows: a ``lag`` over the baseline table
    (one row per user and window), then an equi-join.  Rows whose own window is
    the user's first have no baseline.
    """
    bl = baseline if baseline is not None else behaviour_baseline(base)
    w = Window.partitionBy("user_id").orderBy("window_start")
    prev = bl.select("user_id", F.col("window_start").alias("_own"),
                     F.lag("window_start").over(w).alias("baseline_window_start"),
                     F.lag("avg_amount").over(w).cast("double").alias("baseline_avg"),
                     F.lag("stddev_amount").over(w).alias("baseline_stddev"),
                     F.lag("max_amount").over(w).alias("baseline_max"))
    s = event_seconds()
    own = F.timestamp_seconds(F.floor(s / DAYS30_S) * DAYS30_S)
    return (base.withColumn("_own", own)
                .join(prev.where(F.col("baseline_window_start").isNotNull()), ["user_id", "_own"])
                .drop("_own"))


def behavioural_anomalies(base: DataFrame, threshold: float = 3.0, max_factor: float = 2.0) -> DataFrame:
    """Amounts far from the user's latest completed 30-day baseline: |z| above
    ``threshold`` with a positive deviation, or above ``max_factor`` times the
    baseline maximum."""
    joined = latest_baseline(base)
    sd = F.col("baseline_stddev")
    z = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(
        (F.col("amount").cast("double") - F.col("baseline_avg")) / sd)
    flags = new_merchant_flags(base).select("transaction_id", "is_new_merchant")
    return (joined.withColumn("z_score", z)
                  .withColumn("is_amount_anomaly", is_true((sd > 0) & (F.abs(F.col("z_score")) > threshold)))
                  .where(F.col("is_amount_anomaly") | is_true(F.col("amount") > F.col("baseline_max") * max_factor))
                  .join(flags, "transaction_id")
                  .select("transaction_id", "user_id", "amount", "baseline_window_start", "baseline_avg",
                          "baseline_stddev", "baseline_max", "z_score", "is_amount_anomaly", "is_new_merchant",
                          F.lit("BEHAVIORAL_ANOMALY").alias("alert_type")))


def _t(spark, d):
    return Tables(spark, d)


def high_risk_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.plans.enrichment import enrich
    t = _t(spark, tables_dir)
    return high_risk_transactions(enrich(t.base_txns, t.profiles, t.devices))


def amount_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_anomalies(_t(spark, tables_dir).base_txns)


def threat_intel_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.sources.intel import threat_indicators
    t = _t(spark, tables_dir)
    return threat_intel_matches(t.base_txns, threat_indicators(t.intel_responses)[0])


def behavioural_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavioural_anomalies(_t(spark, tables_dir).base_txns)


def new_merchant_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_merchant_flags(_t(spark, tables_dir).base_txns)


def account_takeover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_takeover(_t(spark, tables_dir).base_txns)


def amount_escalation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_escalation(_t(spark, tables_dir).base_txns)


def geo_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_movement(_t(spark, tables_dir).base_txns)


def impossible_travel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_travel(geo_movement(_t(spark, tables_dir).base_txns))


def travel_legs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_legs(_t(spark, tables_dir).base_txns)


def travel_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_alerts(travel_legs(_t(spark, tables_dir).base_txns))


def _oracles() -> dict[str, str]:
    from vigil.plans.enrichment import ENRICHED_CTE
    from vigil.plans.patterns import BEHAVIOUR_BASELINE_CTE
    from vigil.sources.intel import THREAT_INTEL_INGEST_CTE
    from vigil.sources.transactions import BASE_TXNS_CTE
    w = "WITH " + BASE_TXNS_CTE
    new_merchant = """,
new_merchant AS (
  SELECT b.transaction_id, b.user_id, b.merchant_id,
    NOT EXISTS (SELECT 1 FROM base o WHERE o.user_id = b.user_id AND o.merchant_id = b.merchant_id
                AND (o.created_at // 1000 < b.created_at // 1000
                     OR (o.created_at // 1000 = b.created_at // 1000 AND o.transaction_id < b.transaction_id))
                AND o.created_at // 1000 >= b.created_at // 1000 - 2592000) AS is_new_merchant
  FROM base b)"""
    geo = """,
ordered AS (
  SELECT *, created_at // 1000 AS s,
    lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
    lag(created_at // 1000) OVER w AS prev_s
  FROM base WINDOW w AS (PARTITION BY user_id ORDER BY created_at // 1000, transaction_id)),
geo AS (
  SELECT transaction_id, user_id, latitude, longitude, prev_latitude, prev_longitude,
    make_timestamp(prev_s * 1000000) AS prev_time,
    CASE WHEN prev_latitude IS NULL THEN 0.0
         WHEN latitude IS NULL OR longitude IS NULL OR prev_longitude IS NULL THEN NULL
         ELSE 2 * 6371 * asin(sqrt(least(greatest(
           pow(sin(radians(latitude - prev_latitude) / 2), 2)
           + cos(radians(prev_latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_longitude) / 2), 2),
           0), 1))) END AS distance_km,
    (s - prev_s) / 3600.0 AS hours_elapsed, s, prev_s
  FROM ordered),
geo_speed AS (
  SELECT * EXCLUDE (s, prev_s),
    CASE WHEN prev_s IS NULL OR s = prev_s THEN 0.0 ELSE distance_km / hours_elapsed END AS speed_kmh
  FROM geo)"""
    legs = """,
prev AS (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
         lag(created_at) OVER w AS prev_at
  FROM base WINDOW w AS (PARTITION BY user_id ORDER BY created_at, transaction_id)),
legs AS (
  SELECT transaction_id, user_id, prev_latitude, prev_longitude, latitude, longitude,
         created_at - prev_at AS elapsed_ms,
         6371 * acos(least(greatest(sin(radians(prev_latitude)) * sin(radians(latitude))
           + cos(radians(prev_latitude)) * cos(radians(latitude)) * cos(radians(longitude - prev_longitude)), -1), 1))
           AS distance_km, created_at
  FROM prev
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND prev_latitude IS NOT NULL
    AND prev_longitude IS NOT NULL AND created_at - prev_at > 0),
legs_speed AS (SELECT *, distance_km / (elapsed_ms / 3600000.0) AS speed_kmh FROM legs)"""
    stats = """,
stats AS (
  SELECT transaction_id, user_id, amount, created_at,
    count(*) OVER w AS n, sum((amount * 100)::HUGEINT) OVER w AS s,
    sum((amount * 100)::HUGEINT * (amount * 100)::HUGEINT) OVER w AS ss
  FROM base WINDOW w AS (PARTITION BY user_id, created_at // 2592000000 ORDER BY created_at, transaction_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
stats2 AS (
  SELECT *, s::DOUBLE / n / 100 AS avg_amount,
    CASE WHEN n > 1 THEN sqrt((n * ss - s * s)::DOUBLE / (n * (n - 1))) / 100 END AS stddev_amount,
    ((amount * 100)::HUGEINT * n - s)::DOUBLE / n / 100 AS dev
  FROM stats),
anomalies AS (
  SELECT transaction_id, user_id, amount, avg_amount, stddev_amount, n AS txn_count,
    dev / stddev_amount AS z_score,
    CASE WHEN abs(dev / stddev_amount) > 4 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
    'AMOUNT_ANOMALY' AS alert_type, created_at
  FROM stats2 WHERE n >= 10 AND stddev_amount > 0 AND abs(dev / stddev_amount) > 3)"""
    high_risk = """,
high_risk AS (
  SELECT transaction_id, user_id, amount,
    CASE WHEN amount > 10000 THEN 'CRITICAL' WHEN amount > 5000 THEN 'HIGH' WHEN amount > 1000 THEN 'MEDIUM'
         ELSE 'LOW' END AS severity,
    list_filter([CASE WHEN amount > 5000 THEN 'LARGE_AMOUNT' END,
                 CASE WHEN kyc_verified = false THEN 'UNVERIFIED_USER' END,
                 CASE WHEN account_age_days < 7 THEN 'NEW_ACCOUNT' END,
                 CASE WHEN is_vpn OR is_proxy OR is_tor THEN 'SUSPICIOUS_DEVICE' END,
                 CASE WHEN txn_count_5m > 10 THEN 'HIGH_VELOCITY' END,
                 CASE WHEN risk_score > 70 THEN 'HIGH_USER_RISK' END,
                 CASE WHEN card_unique_users_10m > 3 THEN 'CARD_SHARING' END], lambda x: x IS NOT NULL) AS risk_factors,
    'HIGH_RISK_PATTERN' AS alert_type, created_at
  FROM enriched
  WHERE amount > 5000 OR txn_count_5m > 10 OR risk_score > 70 OR is_vpn OR is_proxy OR is_tor
     OR card_unique_users_10m > 3 OR (kyc_verified = false AND amount > 1000)
     OR (account_age_days < 7 AND amount > 500))"""
    matches = "," + THREAT_INTEL_INGEST_CTE + """,
matches AS (
  SELECT b.transaction_id, b.user_id, b.ip_address, i.indicator_type, i.threat_level, i.confidence_score,
         i.threat_level AS severity, 'THREAT_INTEL_MATCH' AS alert_type, b.created_at
  FROM base b JOIN indicators i ON i.indicator_value = b.ip_address)"""
    takeover = """,
hist AS (
  SELECT b.transaction_id, count(o.transaction_id) AS n,
    count(o.transaction_id) FILTER (WHERE o.device_id IS NULL) AS null_dev,
    count(o.transaction_id) FILTER (WHERE o.device_id = b.device_id) AS same_dev,
    count(o.transaction_id) FILTER (WHERE o.ip_address IS NULL) AS null_ip,
    count(o.transaction_id) FILTER (WHERE o.ip_address = b.ip_address) AS same_ip
  FROM base b LEFT JOIN base o ON o.user_id = b.user_id
    AND o.created_at // 1000 BETWEEN b.created_at // 1000 - 2592000 AND b.created_at // 1000 - 86401
  GROUP BY b.transaction_id),
takeover AS (
  SELECT b.transaction_id, b.user_id, b.amount, b.device_id, b.ip_address,
    (h.n = 0 OR (b.device_id IS NOT NULL AND h.null_dev = 0 AND h.same_dev = 0)) AS is_new_device,
    (h.n = 0 OR (b.ip_address IS NOT NULL AND h.null_ip = 0 AND h.same_ip = 0)) AS is_new_ip,
    'ACCOUNT_TAKEOVER' AS alert_type, b.created_at
  FROM base b JOIN hist h USING (transaction_id))"""
    escalation = """,
esc AS (
  SELECT transaction_id, user_id, amount, lag(amount, 1) OVER w AS prev_amount_1,
         lag(amount, 2) OVER w AS prev_amount_2, lag(amount, 3) OVER w AS prev_amount_3
  FROM base WINDOW w AS (PARTITION BY user_id ORDER BY created_at // 1000, transaction_id))"""
    behavioural = BEHAVIOUR_BASELINE_CTE + new_merchant + """,
pick AS (
  SELECT b.transaction_id, max(bl.window_end) AS we
  FROM base b JOIN baseline bl ON bl.user_id = b.user_id
   AND bl.window_end <= make_timestamp((b.created_at // 1000) * 1000000)
  GROUP BY b.transaction_id),
joined AS (
  SELECT b.transaction_id, b.user_id, b.amount, bl.window_start AS baseline_window_start,
         bl.avg_amount::DOUBLE AS baseline_avg, bl.stddev_amount AS baseline_stddev, bl.max_amount AS baseline_max
  FROM base b JOIN pick p USING (transaction_id)
  JOIN baseline bl ON bl.user_id = b.user_id AND bl.window_end = p.we),
scored AS (
  SELECT *, CASE WHEN baseline_stddev IS NULL OR baseline_stddev = 0 THEN 0.0
                 ELSE (amount::DOUBLE - baseline_avg) / baseline_stddev END AS z_score
  FROM joined)
SELECT s.*, coalesce(baseline_stddev > 0 AND abs(z_score) > 3, false) AS is_amount_anomaly, n.is_new_merchant,
       'BEHAVIORAL_ANOMALY' AS alert_type
FROM scored s JOIN new_merchant n USING (transaction_id)
WHERE coalesce(baseline_stddev > 0 AND abs(z_score) > 3, false) OR amount > 2 * baseline_max"""
    return {
        "HIGH_RISK": "WITH " + ENRICHED_CTE + high_risk + "\nSELECT * FROM high_risk",
        "ANOMALIES": w + stats + "\nSELECT * FROM anomalies",
        "MATCHES": w + matches + "\nSELECT * FROM matches",
        "NEW_MERCHANT": w + new_merchant + "\nSELECT * FROM new_merchant",
        "TAKEOVER": w + takeover + "\nSELECT * FROM takeover WHERE amount > 100 AND is_new_device",
        "ESCALATION": w + escalation + """
SELECT *, coalesce(prev_amount_3 < prev_amount_2 AND prev_amount_2 < prev_amount_1 AND prev_amount_1 < amount,
                   false) AS is_escalating FROM esc""",
        "GEO": w + geo + "\nSELECT * FROM geo_speed",
        "IMPOSSIBLE": w + geo + """
SELECT transaction_id, user_id, distance_km, hours_elapsed, speed_kmh,
       CASE WHEN speed_kmh > 1000 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, 'IMPOSSIBLE_TRAVEL' AS alert_type
FROM geo_speed WHERE speed_kmh > 800""",
        "LEGS": w + legs + "\nSELECT * FROM legs_speed",
        "TRAVEL_ALERTS": w + legs + """
SELECT transaction_id, user_id, distance_km, speed_kmh, 'HIGH' AS severity, 'IMPOSSIBLE_TRAVEL' AS alert_type,
       created_at FROM legs_speed WHERE speed_kmh > 1000""",
        "BEHAVIOURAL": w + behavioural,
        "CTES": {"stats": stats, "geo": geo, "legs": legs, "high_risk": high_risk, "matches": matches},
    }


_SQL = _oracles()
# DuckDB statements of the detectors: windows, self-joins and NOT EXISTS.
HIGH_RISK_TRANSACTIONS_SQL = _SQL["HIGH_RISK"]
AMOUNT_ANOMALIES_SQL = _SQL["ANOMALIES"]
THREAT_INTEL_MATCHES_SQL = _SQL["MATCHES"]
NEW_MERCHANT_FLAGS_SQL = _SQL["NEW_MERCHANT"]
ACCOUNT_TAKEOVER_SQL = _SQL["TAKEOVER"]
AMOUNT_ESCALATION_SQL = _SQL["ESCALATION"]
GEO_MOVEMENT_SQL = _SQL["GEO"]
IMPOSSIBLE_TRAVEL_SQL = _SQL["IMPOSSIBLE"]
TRAVEL_LEGS_SQL = _SQL["LEGS"]
TRAVEL_ALERTS_SQL = _SQL["TRAVEL_ALERTS"]
BEHAVIOURAL_ANOMALIES_SQL = _SQL["BEHAVIOURAL"]
DETECTOR_CTES = _SQL["CTES"]
