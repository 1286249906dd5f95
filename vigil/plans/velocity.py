"""Velocity: tumbling-window counts per user and card, their running values per
transaction, and trailing frames over the last minute to the last day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.expressions import bucket
from vigil.operators.windows import HALO, LONG_MAX, LONG_MIN, SLICE, event_rows, sweep_rows
from vigil.sources.transactions import event_seconds
from vigil.tables import Tables

MIN5 = 5 * 60 * 1000
HOUR = 60 * 60 * 1000
MIN10 = 10 * 60 * 1000


def _bounds(df: DataFrame, b: str, size_ms: int) -> DataFrame:
    return (df.withColumn("window_start", F.timestamp_millis(F.col(b) * F.lit(size_ms)))
              .withColumn("window_end", F.timestamp_millis((F.col(b) + 1) * F.lit(size_ms))))


def user_velocity_5m(base: DataFrame, size_ms: int = MIN5) -> DataFrame:
    """Per user and 5-minute window: count, total and the merchants in (time, id) order."""
    g = (base.withColumn("_b", bucket(F.col("created_at"), size_ms))
             .groupBy("user_id", "_b")
             .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                  F.sort_array(F.collect_list(F.struct("created_at", "transaction_id", "merchant_id")))
                  .alias("_m")))
    return (_bounds(g, "_b", size_ms)
            .select("user_id", "window_start", "window_end", "txn_count", "total_amount",
                    F.col("_m.merchant_id").alias("merchant_ids")))


def user_velocity_1h(base: DataFrame, size_ms: int = HOUR) -> DataFrame:
    """Per user and hour: count, total, distinct merchants and distinct IP addresses.

    The distinct values are kept as small sets.  Two distinct counts would instead turn
    each row into three and hold all of them in the memory of a task.
    """
    g = (base.withColumn("_b", bucket(F.col("created_at"), size_ms))
             .groupBy("user_id", "_b")
             .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                  F.size(F.collect_set("merchant_id")).cast("long").alias("distinct_merchants"),
                  F.size(F.collect_set("ip_address")).cast("long").alias("distinct_ips")))
    return _bounds(g, "_b", size_ms).select("user_id", "window_start", "window_end", "txn_count",
                                             "total_amount", "distinct_merchants", "distinct_ips")


def card_velocity(base: DataFrame, size_ms: int = MIN10) -> DataFrame:
    """Per card suffix and 10-minute window: distinct users, count and total."""
    g = (base.where(F.col("card_last_four").isNotNull())
             .withColumn("_b", bucket(F.col("created_at"), size_ms))
             .groupBy("card_last_four", "_b")
             .agg(F.count_distinct("user_id").alias("distinct_users"),
                  F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount")))
    return _bounds(g, "_b", size_ms).select("card_last_four", "window_start", "window_end",
                                             "distinct_users", "txn_count", "total_amount")


RUNNING_COLUMNS = ["txn_count_5m", "total_amount_5m", "txn_count_1h", "total_amount_1h",
                   "unique_merchants_1h", "unique_ips_1h", "card_unique_users_10m", "card_txn_count_10m"]


def running_velocity(base: DataFrame) -> DataFrame:
    """Adds, to every transaction, the running values of its own tumbling windows.

    Each value covers the rows of the row's own window ordered by (created_at,
    transaction_id) up to and including the row.  User windows are partitioned by
    (user, hour) -- the 5-minute windows nest inside the hour -- and card windows by
    (card, 10 minutes), so a hot user or card is split by time.  Distinct running
    counts are running sums of first-occurrence flags; rows without a card skip the
    card shuffle altogether.
    """
    order = ["created_at", "transaction_id"]
    upto = Window.unboundedPreceding, Window.currentRow
    df = (base.withColumn("_b5", bucket(F.col("created_at"), MIN5))
              .withColumn("_b1h", bucket(F.col("created_at"), HOUR))
              .repartition("user_id", "_b1h"))
    w5 = Window.partitionBy("user_id", "_b1h", "_b5").orderBy(*order).rowsBetween(*upto)
    w1h = Window.partitionBy("user_id", "_b1h").orderBy(*order).rowsBetween(*upto)
    first_m = F.row_number().over(Window.partitionBy("user_id", "_b1h", "merchant_id").orderBy(*order)) == 1
    first_ip = (F.col("ip_address").isNotNull()
                & (F.row_number().over(Window.partitionBy("user_id", "_b1h", "ip_address").orderBy(*order)) == 1))
    df = (df.withColumn("_fm", first_m.cast("long")).withColumn("_fi", first_ip.cast("long"))
            .withColumn("txn_count_5m", F.count(F.lit(1)).over(w5))
            .withColumn("total_amount_5m", F.sum("amount").over(w5))
            .withColumn("txn_count_1h", F.count(F.lit(1)).over(w1h))
            .withColumn("total_amount_1h", F.sum("amount").over(w1h))
            .withColumn("unique_merchants_1h", F.sum("_fm").over(w1h))
            .withColumn("unique_ips_1h", F.sum("_fi").over(w1h))
            .drop("_fm", "_fi", "_b5", "_b1h"))
    carded = df.where(F.col("card_last_four").isNotNull()).withColumn("_b10", bucket(F.col("created_at"), MIN10))
    w10 = Window.partitionBy("card_last_four", "_b10").orderBy(*order).rowsBetween(*upto)
    first_u = F.row_number().over(Window.partitionBy("card_last_four", "_b10", "user_id").orderBy(*order)) == 1
    carded = (carded.repartition("card_last_four", "_b10")
                    .withColumn("_fu", first_u.cast("long"))
                    .withColumn("card_unique_users_10m", F.sum("_fu").over(w10))
                    .withColumn("card_txn_count_10m", F.count(F.lit(1)).over(w10))
                    .drop("_fu", "_b10"))
    cardless = (df.where(F.col("card_last_four").isNull())
                  .withColumn("card_unique_users_10m", F.lit(None).cast("long"))
                  .withColumn("card_txn_count_10m", F.lit(None).cast("long")))
    return carded.unionByName(cardless)


def running_window_velocity(base: DataFrame) -> DataFrame:
    return running_velocity(base).select("transaction_id", "user_id", *RUNNING_COLUMNS)


TRAILING_SPANS = {"1m": 60, "5m": 300, "1h": 3600, "24h": 86400}


def trailing_counts(base: DataFrame, spans: dict[str, int] = TRAILING_SPANS,
                    slice_seconds: int = 3600) -> DataFrame:
    """Per transaction, ``count_<k>`` and ``amount_<k>``: the user's rows with event
    second in [s - n, s] for each span ``k -> n`` (both ends and same-second peers
    included).

    One sweep over one scan: each row becomes a query at s, an event adding itself
    at s and, per span, an event removing itself at s + n + 1; the value at the
    query is the running sum.  Amounts are summed as integer cents (exact, and
    cheaper than wide decimals).  Keyed by user and sliced by hour, so a hot user is
    spread over many tasks and the cost is linear.
    """
    s = event_seconds()
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    amt, zero_amt = (F.col("amount") * 100).cast("long"), F.lit(0).cast("long")
    tid = F.col("transaction_id")

    def item(t, u, k, counts, amounts, payload):
        d = {"_t": t, "_u": F.lit(u).cast("long"), "_k": F.lit(k), "transaction_id": payload}
        d.update({f"count_{j}": counts[j] for j in spans})
        d.update({f"amount_{j}": amounts[j] for j in spans})
        return d

    items = [item(s, LONG_MAX, 1, {j: zero for j in spans}, {j: zero_amt for j in spans}, tid),
             item(s, LONG_MIN, 0, {j: one for j in spans}, {j: amt for j in spans}, F.lit(None).cast("long"))]
    for k, n in spans.items():
        items.append(item(s + n + 1, LONG_MIN, 0, {j: (-one if j == k else zero) for j in spans},
                          {j: (-amt if j == k else zero_amt) for j in spans}, F.lit(None).cast("long")))
    rows = base.select("user_id", event_rows(*items))
    values = [f"count_{k}" for k in spans] + [f"amount_{k}" for k in spans]
    sums = sweep_rows(rows, ["user_id"], values, slice_seconds)
    cols = []
    for k in spans:
        cols += [F.col(f"count_{k}").cast("long").alias(f"count_{k}"),
                 (F.col(f"amount_{k}").cast("decimal(25,0)") / 100).cast("decimal(25,2)").alias(f"amount_{k}")]
    return sums.select("transaction_id", "user_id", *cols)


DISTINCT_MEASURES = {"distinct_merchants_5m": ("merchant_id", 300),
                     "distinct_merchants_1h": ("merchant_id", 3600),
                     "distinct_ips_1h": ("ip_address", 3600)}


def trailing_velocity(base: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Per transaction, the user's counts and totals over the trailing minute, five
    minutes, hour and day, plus distinct merchants over five minutes and an hour
    and distinct IP addresses over an hour; frames are [s - n, s] of event seconds,
    both ends and same-second peers included.

    All eleven values are one sweep keyed by user: each row is a query at s, adds
    its count and amount at s and removes them at s + n + 1 per span; each
    distinct (value, second) adds 1 at its second and removes it at the end of its
    active interval (:func:`distinct_events`).  One shuffle of the rows, linear
    cost, and a hot user is spread over its time slices.
    """
    spans, measures = TRAILING_SPANS, DISTINCT_MEASURES
    s = event_seconds()
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    amt, zero_amt = (F.col("amount") * 100).cast("long"), F.lit(0).cast("long")
    none = F.lit(None).cast("long")

    def item(t, u, k, counts, amounts, payload):
        d = {"_t": t, "_u": F.lit(u).cast("long"), "_k": F.lit(k), "transaction_id": payload}
        d.update({f"count_{j}": counts.get(j, zero) for j in spans})
        d.update({f"amount_{j}": amounts.get(j, zero_amt) for j in spans})
        d.update({m: zero for m in measures})
        return d

    items = [item(s, LONG_MAX, 1, {}, {}, F.col("transaction_id")),
             item(s, LONG_MIN, 0, {j: one for j in spans}, {j: amt for j in spans}, none)]
    for k, n in spans.items():
        items.append(item(s + n + 1, LONG_MIN, 0, {k: -one}, {k: -amt}, none))
    rows = base.select("user_id", event_rows(*items))
    occ = base.select("user_id", "merchant_id", "ip_address", s.alias("_s"))
    distinct = distinct_events(occ, measures, slice_seconds * 6).select(*rows.columns)
    values = [f"count_{j}" for j in spans] + [f"amount_{j}" for j in spans] + list(measures)
    out = sweep_rows(rows.unionByName(distinct), ["user_id"], values, slice_seconds)
    cols = []
    for k in spans:
        cols += [F.col(f"count_{k}").cast("long").alias(f"count_{k}"),
                 (F.col(f"amount_{k}").cast("decimal(25,0)") / 100).cast("decimal(25,2)").alias(f"amount_{k}")]
    return out.select("transaction_id", "user_id", *cols, *[F.col(m).cast("long").alias(m) for m in measures])


def next_within(occ: DataFrame, keys: list[str], horizon: int, slice_seconds: int) -> DataFrame:
    """Adds ``_next``: the next second at which the same key occurs, when that is
    less than ``horizon`` seconds into the following slice (else null, which
    callers treat as "beyond the horizon").

    ``occ`` holds distinct (keys, ``_s``).  Rows are partitioned by (key, slice);
    the first ``horizon`` seconds of each slice are copied back into the slice
    before it, so ``lead`` sees every next occurrence less than ``horizon`` away,
    and a hot key is split by time.  Slices are at least ``horizon`` long, so one
    slice of copies is enough.
    """
    slice_seconds = max(slice_seconds, horizon)
    sl = F.floor(F.col("_s") / slice_seconds)
    own = occ.withColumn(SLICE, sl).withColumn(HALO, F.lit(False))
    back = (occ.where(F.col("_s") - sl * slice_seconds < horizon)
               .withColumn(SLICE, sl - 1).withColumn(HALO, F.lit(True)))
    w = Window.partitionBy(*keys, SLICE).orderBy("_s")
    return (own.unionByName(back).select(*keys, "_s", HALO, F.lead("_s").over(w).alias("_next"))
               .where(~F.col(HALO)).drop(HALO))


def distinct_events(occ: DataFrame, measures: dict = DISTINCT_MEASURES, slice_seconds: int = 6 * 3600) -> DataFrame:
    """Sweep events whose running sum is a distinct count over a trailing frame.

    A value seen at second s' is active for the queries at s in
    [s', min(next occurrence, s' + n + 1) - 1], so each distinct (user, value,
    second) adds 1 at s' and removes it at the end of that interval.  ``occ`` has
    user_id, the measured columns and ``_s``; values of different columns are kept
    apart by a kind tag, so one pass serves every measure.
    """
    cols = sorted({c for c, _ in measures.values()})
    horizon = max(n for _, n in measures.values()) + 1
    tagged = None
    for c in cols:
        part = occ.where(F.col(c).isNotNull()).select("user_id", F.lit(c).alias("_kind"),
                                                     F.col(c).cast("string").alias("_v"), "_s")
        tagged = part if tagged is None else tagged.unionByName(part)
    nxt = next_within(tagged.distinct(), ["user_id", "_kind", "_v"], horizon, slice_seconds)
    zero = F.lit(0).cast("long")
    kind = F.col("_kind")
    items = [{"_t": F.col("_s"), "_u": F.lit(LONG_MIN), "_k": F.lit(0),
              **{m: F.when(kind == c, F.lit(1)).otherwise(0).cast("long") for m, (c, _) in measures.items()}}]
    for m, (c, n) in measures.items():
        end = F.least(F.coalesce(F.col("_next"), F.col("_s") + n + 1), F.col("_s") + n + 1)
        items.append({"_t": end, "_u": F.lit(LONG_MIN), "_k": F.lit(0),
                      **{o: (F.when(kind == c, F.lit(-1)).otherwise(0).cast("long") if o == m else zero)
                         for o in measures}})
    ev = nxt.select("user_id", event_rows(*items))
    zero_amt = F.lit(0).cast("long")
    return ev.select("*", F.lit(None).cast("long").alias("transaction_id"),
                     *[zero.alias(f"count_{j}") for j in TRAILING_SPANS],
                     *[zero_amt.alias(f"amount_{j}") for j in TRAILING_SPANS])


def user_velocity_5m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_velocity_5m(Tables(spark, tables_dir).base_txns)


def user_velocity_1h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_velocity_1h(Tables(spark, tables_dir).base_txns)


def card_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_velocity(Tables(spark, tables_dir).base_txns)


def running_window_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_window_velocity(Tables(spark, tables_dir).base_txns)


def trailing_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_velocity(Tables(spark, tables_dir).base_txns)


def _with_base(body: str) -> str:
    from vigil.sources.transactions import BASE_TXNS_CTE
    return "WITH " + BASE_TXNS_CTE + body


# DuckDB statements of the window aggregates, as grouped queries and self-joins.
USER_VELOCITY_5M_SQL = _with_base("""
SELECT user_id, make_timestamp((created_at // 300000) * 300000 * 1000) AS window_start,
       make_timestamp((created_at // 300000 + 1) * 300000 * 1000) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount,
       list(merchant_id ORDER BY created_at, transaction_id) AS merchant_ids
FROM base GROUP BY user_id, created_at // 300000""")

USER_VELOCITY_1H_SQL = _with_base("""
SELECT user_id, make_timestamp((created_at // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((created_at // 3600000 + 1) * 3600000 * 1000) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount,
       count(DISTINCT merchant_id) AS distinct_merchants, count(DISTINCT ip_address) AS distinct_ips
FROM base GROUP BY user_id, created_at // 3600000""")

CARD_VELOCITY_SQL = _with_base("""
SELECT card_last_four, make_timestamp((created_at // 600000) * 600000 * 1000) AS window_start,
       make_timestamp((created_at // 600000 + 1) * 600000 * 1000) AS window_end,
       count(DISTINCT user_id) AS distinct_users, count(*) AS txn_count, sum(amount) AS total_amount
FROM base WHERE card_last_four IS NOT NULL GROUP BY card_last_four, created_at // 600000""")

RUNNING_VELOCITY_CTE = """,
upto AS (
  SELECT b.transaction_id, o.*  EXCLUDE (transaction_id), o.transaction_id AS o_id,
         b.created_at AS b_at
  FROM base b JOIN base o
    ON o.user_id = b.user_id AND o.created_at // 3600000 = b.created_at // 3600000
   AND (o.created_at < b.created_at OR (o.created_at = b.created_at AND o.transaction_id <= b.transaction_id))),
user_run AS (
  SELECT transaction_id,
    count(*) FILTER (WHERE created_at // 300000 = b_at // 300000) AS txn_count_5m,
    sum(amount) FILTER (WHERE created_at // 300000 = b_at // 300000) AS total_amount_5m,
    count(*) AS txn_count_1h, sum(amount) AS total_amount_1h,
    count(DISTINCT merchant_id) AS unique_merchants_1h, count(DISTINCT ip_address) AS unique_ips_1h
  FROM upto GROUP BY transaction_id),
card_run AS (
  SELECT b.transaction_id, count(DISTINCT o.user_id) AS card_unique_users_10m, count(*) AS card_txn_count_10m
  FROM base b JOIN base o
    ON o.card_last_four = b.card_last_four AND o.created_at // 600000 = b.created_at // 600000
   AND (o.created_at < b.created_at OR (o.created_at = b.created_at AND o.transaction_id <= b.transaction_id))
  GROUP BY b.transaction_id),
running AS (
  SELECT b.*, u.* EXCLUDE (transaction_id), c.card_unique_users_10m, c.card_txn_count_10m
  FROM base b JOIN user_run u USING (transaction_id) LEFT JOIN card_run c USING (transaction_id))"""

RUNNING_WINDOW_VELOCITY_SQL = _with_base(RUNNING_VELOCITY_CTE + """
SELECT transaction_id, user_id, txn_count_5m, total_amount_5m, txn_count_1h, total_amount_1h,
       unique_merchants_1h, unique_ips_1h, card_unique_users_10m, card_txn_count_10m FROM running""")

TRAILING_VELOCITY_CTE = """,
trail AS (
  SELECT b.transaction_id, b.user_id,
    count(*) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 60) AS count_1m,
    sum(o.amount) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 60) AS amount_1m,
    count(*) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 300) AS count_5m,
    sum(o.amount) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 300) AS amount_5m,
    count(*) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 3600) AS count_1h,
    sum(o.amount) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 3600) AS amount_1h,
    count(*) AS count_24h, sum(o.amount) AS amount_24h,
    count(DISTINCT o.merchant_id) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 300)
      AS distinct_merchants_5m,
    count(DISTINCT o.merchant_id) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 3600)
      AS distinct_merchants_1h,
    count(DISTINCT o.ip_address) FILTER (WHERE o.created_at // 1000 >= b.created_at // 1000 - 3600)
      AS distinct_ips_1h
  FROM base b JOIN base o
    ON o.user_id = b.user_id AND o.created_at // 1000 <= b.created_at // 1000
   AND o.created_at // 1000 >= b.created_at // 1000 - 86400
  GROUP BY b.transaction_id, b.user_id)"""

TRAILING_VELOCITY_SQL = _with_base(TRAILING_VELOCITY_CTE + "\nSELECT * FROM trail")
