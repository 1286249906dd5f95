"""Monitoring figures computed from the alert, score, prediction and label tables:
per-minute dashboards, business counters, rates, latency quantiles, model quality
and sustained threshold breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.expressions import bucket
from vigil.tables import Tables

MINUTE_MS = 60000
HOUR_MS = 3600000


def current_labels(outcomes: DataFrame) -> DataFrame:
    """Per transaction, the label reported last; on a tie, fraud wins."""
    return outcomes.groupBy("transaction_id").agg(
        F.max(F.struct("reported_at", "is_fraud"))["is_fraud"].alias("is_fraud"))


def _minute(ms: F.Column) -> F.Column:
    return F.timestamp_millis(bucket(ms, MINUTE_MS) * MINUTE_MS)


def decision_metrics(scores: DataFrame) -> DataFrame:
    """Per minute of event time: decisions by kind and the fraud-score summary."""
    d = F.col("decision")
    g = (scores.groupBy(_minute(F.col("created_at")).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("total_transactions"),
                    *[F.count_if(d == k).alias(f"{k.lower()}_count") for k in ("APPROVE", "CHALLENGE", "REVIEW", "BLOCK")],
                    F.avg("fraud_score").alias("avg_fraud_score"), F.max("fraud_score").alias("max_fraud_score")))
    return g.select("window_start", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start_text"),
                    "total_transactions", "approve_count", "challenge_count", "review_count", "block_count",
                    "avg_fraud_score", "max_fraud_score")


def processing_metrics(base: DataFrame) -> DataFrame:
    """Per minute: transactions, distinct users, total, mean and largest amount."""
    return (base.groupBy(_minute(F.col("created_at")).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("txn_count"), F.count_distinct("user_id").alias("unique_users"),
                     F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount"),
                     F.max("amount").alias("max_amount")))


def alert_metrics(alerts: DataFrame) -> DataFrame:
    """Per minute of alert time: alerts, distinct users, counts by severity, mean score."""
    sev = F.col("severity")
    return (alerts.groupBy(F.date_trunc("minute", "alert_timestamp").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("alert_count"), F.count_distinct("user_id").alias("unique_users"),
                       F.count_if(sev == "CRITICAL").alias("critical_count"),
                       F.count_if(sev == "HIGH").alias("high_count"),
                       F.count_if(sev == "MEDIUM").alias("medium_count"),
                       F.avg("fraud_score").alias("avg_fraud_score")))


def approx_unique_users(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per minute: exact transaction count and a HyperLogLog++ estimate of distinct
    users (relative standard deviation ``rsd``), whose sketches merge map-side so
    no task ever holds a minute's user list."""
    return (base.groupBy(_minute(F.col("created_at")).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users")))


def _money(c: F.Column) -> F.Column:
    return c.cast("decimal(25,2)").alias("value")


def business_counters(alerts: DataFrame, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """The fraud business counters as (metric, label, value) rows.

    Per-label counts exist only for labels that occur.  The four totals (true and
    false positives, amount blocked, amount saved) come from one aggregate over
    alerted transactions and blocked scores, so they always appear, 0 when empty.
    """
    def counted(df: DataFrame, col: str, metric: str) -> DataFrame:
        return (df.groupBy(F.col(col).alias("label")).agg(_money(F.count(F.lit(1))))
                  .withColumn("metric", F.lit(metric)))

    alerted = (alerts.select("transaction_id").distinct().join(labels, "transaction_id")
                     .select(F.lit("alert").alias("kind"), "is_fraud", F.lit(None).cast("decimal(15,2)").alias("amount")))
    blocked = (scores.where(F.col("decision") == "BLOCK").join(labels, "transaction_id", "left")
                     .select(F.lit("block").alias("kind"), "is_fraud", "amount"))
    kind, fraud, amount = F.col("kind"), F.col("is_fraud"), F.col("amount")
    totals = alerted.unionByName(blocked).agg(
        F.count_if((kind == "alert") & fraud).alias("tp"), F.count_if((kind == "alert") & ~fraud).alias("fp"),
        F.coalesce(F.sum(F.when(kind == "block", amount)), F.lit(0)).alias("blocked"),
        F.coalesce(F.sum(F.when((kind == "block") & fraud, amount)), F.lit(0)).alias("saved"))
    rows = totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("all").alias("label"), _money(F.col(c)))
        for m, c in [("true_positives", "tp"), ("false_positives", "fp"), ("amount_blocked", "blocked"),
                     ("amount_saved", "saved")]])))
    return (counted(alerts, "severity", "alerts_by_severity")
            .unionByName(counted(alerts, "alert_type", "alerts_by_type"))
            .unionByName(counted(scores, "decision", "decisions"))
            .select("metric", "label", "value").unionByName(rows))


def event_rates(series: DataFrame, span_ms: int = 5 * MINUTE_MS, step_ms: int = MINUTE_MS) -> DataFrame:
    """Trailing increases and per-second rates at every ``step_ms`` boundary.

    ``series`` has (series, at_ms).  An event at x counts at the boundaries t with
    x in (t - span, t], i.e. the ``span / step`` boundaries from ceil(x) on; each
    event is assigned to them directly and the counts aggregate map-side.
    """
    first = F.ceil(F.col("at_ms") / step_ms) * step_ms
    ts = F.sequence(first.cast("long"), (first + span_ms - step_ms).cast("long"), F.lit(step_ms).cast("long"))
    g = (series.where(F.col("at_ms").isNotNull())
               .select("series", F.explode(ts).alias("_t"), "at_ms")
               .where(F.col("_t") < F.col("at_ms") + span_ms)
               .groupBy("series", "_t").agg(F.count(F.lit(1)).alias("increase")))
    return g.select("series", F.timestamp_millis("_t").alias("at"), "increase",
                    (F.col("increase") / (span_ms / 1000)).alias("rate"))


def rate_series(base: DataFrame, alerts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Event times of the monitored series, in epoch milliseconds."""
    return (base.select(F.lit("transactions").alias("series"), F.col("created_at").alias("at_ms"))
            .unionByName(alerts.select(F.concat(F.lit("alerts_"), F.col("severity")).alias("series"),
                                       F.unix_millis("alert_timestamp").alias("at_ms")))
            .unionByName(quarantine.where(F.col("created_at").isNotNull())
                                   .select(F.lit("errors").alias("series"), F.col("created_at").alias("at_ms"))))


LATENCY_BOUNDS = [5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]


def histogram_quantile(samples: DataFrame, q: float, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Quantile per (hour_start, metric) from fixed histogram buckets.

    ``samples`` has (hour_start, metric, v).  Only bucket counts are shuffled; the
    estimate interpolates linearly inside the bucket holding the q * n-th value,
    so it lies in the same bucket as the exact quantile.  Above the last bound the
    estimate is that bound.
    """
    idx = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        idx = F.when(F.col("v") <= bounds[i], F.lit(i)).otherwise(idx)
    counts = samples.groupBy("hour_start", "metric", idx.alias("b")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("hour_start", "metric").orderBy("b")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("n", F.sum("c").over(Window.partitionBy("hour_start", "metric"))))
    rank = F.lit(q) * F.col("n")
    hit = cum.where((F.col("cum") >= rank) & (F.col("cum") - F.col("c") < rank))
    uppers = F.array(*[F.lit(float(b)) for b in bounds])
    lowers = F.array(*[F.lit(float(b)) for b in [0] + bounds[:-1]])
    upper = F.element_at(uppers, F.col("b") + 1)
    lower = F.element_at(lowers, F.col("b") + 1)
    within = (rank - (F.col("cum") - F.col("c"))) / F.col("c")
    value = F.when(F.col("b") == len(bounds), F.lit(float(bounds[-1]))).otherwise(lower + (upper - lower) * within)
    return hit.select("hour_start", "metric", value.alias("value"), F.col("n").alias("sample_count"))


def latency_quantiles(scores: DataFrame, base: DataFrame) -> DataFrame:
    """Hourly p95 inference latency and p99 prediction lag behind the transaction."""
    hour = F.date_trunc("hour", "prediction_timestamp").alias("hour_start")
    inference = scores.where(F.col("inference_latency_ms").isNotNull()).select(
        hour, F.lit("inference_p95").alias("metric"), F.col("inference_latency_ms").cast("double").alias("v"))
    lag = (scores.select("transaction_id", "prediction_timestamp")
                 .join(base.select("transaction_id", "created_at"), "transaction_id")
                 .select(hour, F.lit("processing_p99").alias("metric"),
                         (F.unix_millis("prediction_timestamp") - F.col("created_at")).cast("double").alias("v")))
    return histogram_quantile(inference, 0.95).unionByName(histogram_quantile(lag, 0.99))


def false_positive_rate(alerts: DataFrame, labels: DataFrame, size_min: int = 60) -> DataFrame:
    """Share of alerts whose transaction is labelled legitimate, over windows of
    ``size_min`` minutes starting every minute.  Alerts are first counted per
    minute; each minute then feeds the ``size_min`` windows that contain it."""
    per_min = (alerts.join(labels, "transaction_id", "left")
                     .groupBy(F.date_trunc("minute", "alert_timestamp").alias("_m"))
                     .agg(F.count(F.lit(1)).alias("a"), F.count_if(F.col("is_fraud") == F.lit(False)).alias("f")))
    m = F.unix_seconds("_m")
    starts = F.sequence(m - (size_min - 1) * 60, m, F.lit(60).cast("long"))
    g = (per_min.select(F.explode(starts).alias("_ws"), "a", "f")
                .groupBy("_ws").agg(F.sum("a").alias("alerts"), F.sum("f").alias("false_positives")))
    return g.select(F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + size_min * 60).alias("window_end"),
                    "alerts", "false_positives", (F.col("false_positives") / F.col("alerts")).alias("fp_rate"))


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    """a / b as a double, null when b is zero or null."""
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def model_quality(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts and accuracy, precision, recall and F1 per model version."""
    from vigil.plans.alerts import distinct_predictions
    p = distinct_predictions(scores).join(labels, "transaction_id")
    pos, fraud = F.col("prediction_class") == "FRAUDULENT", F.col("is_fraud")
    g = p.groupBy("model_name", "model_version").agg(
        F.count_if(pos & fraud).alias("tp"), F.count_if(pos & ~fraud).alias("fp"),
        F.count_if(~pos & ~fraud).alias("tn"), F.count_if(~pos & fraud).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return g.select("model_name", "model_version", "tp", "fp", "tn", "fn",
                    _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"), precision.alias("precision"),
                    recall.alias("recall"), _ratio(2 * precision * recall, precision + recall).alias("f1"))


BREACH_RULES = [
    ("high_alert_rate", "alert_rate", 100.0, 5),
    ("critical_burst", "critical", 50.0, 2),
    ("high_error_rate", "error_rate", 10.0, 5),
    ("slow_processing", "p99", 500.0, 5),
    ("slow_inference", "p95", 200.0, 5),
    ("high_false_positives", "fp", 0.3, 10),
]


def breach_instants(rates: DataFrame, fp: DataFrame, latency: DataFrame) -> DataFrame:
    """(series, t, value) at minute instants: alert rate, critical increase and
    error rate from the rates, the false-positive rate of the hour ending at t, and
    the latency quantiles of t's hour repeated over its minutes."""
    s = F.col("series")
    r = rates.select(F.col("at").alias("t"), s, "increase", "rate")
    alert_rate = (r.where(s.startswith("alerts_")).groupBy("t").agg(F.sum("rate").alias("value"))
                   .withColumn("series", F.lit("alert_rate")))
    critical = r.where(s == "alerts_CRITICAL").select("t", F.col("increase").cast("double").alias("value"),
                                                      F.lit("critical").alias("series"))
    errors = r.where(s == "errors").select("t", F.col("rate").alias("value"), F.lit("error_rate").alias("series"))
    fps = fp.select(F.col("window_end").alias("t"), F.col("fp_rate").alias("value"), F.lit("fp").alias("series"))
    minutes = F.sequence(F.lit(0), F.lit(59))
    lat = (latency.select(F.when(F.col("metric") == "inference_p95", "p95").otherwise("p99").alias("series"),
                          "hour_start", "value", F.explode(minutes).alias("_k"))
                  .select((F.col("hour_start") + F.make_dt_interval(mins=F.col("_k"))).alias("t"), "value", "series"))
    return alert_rate.unionByName(critical).unionByName(errors).unionByName(fps).unionByName(lat)


def sustained_breaches(instants: DataFrame, rules=BREACH_RULES) -> DataFrame:
    """Runs of consecutive minute instants whose condition holds, lasting at least
    the rule's hold period (gaps and islands: minute number minus row number)."""
    cond = None
    for name, series, threshold, hold in rules:
        c = F.when((F.col("series") == series) & (F.col("value") > threshold),
                   F.struct(F.lit(name).alias("rule"), F.lit(hold).alias("hold")))
        cond = c if cond is None else F.coalesce(cond, c)
    hits = instants.select("t", cond.alias("_r")).where(F.col("_r").isNotNull()).select("t", "_r.rule", "_r.hold")
    hits = hits.dropDuplicates(["rule", "t"])
    w = Window.partitionBy("rule").orderBy("t")
    island = F.floor(F.unix_seconds("t") / 60) - F.row_number().over(w)
    runs = (hits.withColumn("_i", island).groupBy("rule", "_i", "hold")
                .agg(F.min("t").alias("started_at"), F.max("t").alias("ended_at")))
    lasting = F.unix_seconds("ended_at") - F.unix_seconds("started_at") >= F.col("hold") * 60
    return runs.where(lasting).select("rule", "started_at",
                                      (F.col("started_at") + F.make_dt_interval(mins=F.col("hold"))).alias("fired_at"),
                                      "ended_at")


def _frames(spark: SparkSession, tables_dir: str):
    from vigil.plans.alerts import comprehensive_alerts
    from vigil.plans.scoring import transaction_decisions
    t = Tables(spark, tables_dir)
    alerts = comprehensive_alerts(t.base_txns, t.ml_scores)
    return t, alerts, (lambda: transaction_decisions(t.base_txns, t.profiles, t.devices))


def decision_metrics_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.plans.scoring import transaction_decisions
    t = Tables(spark, tables_dir)
    return decision_metrics(transaction_decisions(t.base_txns, t.profiles, t.devices))


def processing_metrics_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processing_metrics(Tables(spark, tables_dir).base_txns)


def alert_metrics_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_metrics(_frames(spark, tables_dir)[1])


def approx_unique_users_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_users(Tables(spark, tables_dir).base_txns)


def business_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, alerts, scores = _frames(spark, tables_dir)
    return business_counters(alerts, scores(), t.labels)


def _rates(t: Tables, alerts: DataFrame) -> DataFrame:
    from vigil.sources.transactions import ingest_transactions
    _, quarantine = ingest_transactions(t.payment_txns)
    return event_rates(rate_series(t.base_txns, alerts, quarantine))


def event_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, alerts, _ = _frames(spark, tables_dir)
    return _rates(t, alerts)


def latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latency_quantiles(t.ml_scores, t.base_txns)


def false_positive_rate_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, alerts, _ = _frames(spark, tables_dir)
    return false_positive_rate(alerts, t.labels)


def model_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return model_quality(t.ml_scores, t.labels)


def sustained_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, alerts, _ = _frames(spark, tables_dir)
    instants = breach_instants(_rates(t, alerts), false_positive_rate(alerts, t.labels),
                               latency_quantiles(t.ml_scores, t.base_txns))
    return sustained_breaches(instants)


def _oracles() -> dict[str, str]:
    from vigil.plans.alerts import ALERT_CTES
    from vigil.plans.scoring import TRANSACTION_DECISIONS_SQL
    from vigil.sources.transactions import BASE_TXNS_CTE
    w = "WITH " + BASE_TXNS_CTE
    labels = """,
labels AS (
  SELECT transaction_id, arg_max(is_fraud, (reported_at, is_fraud)) AS is_fraud
  FROM fraud_outcomes GROUP BY transaction_id)"""
    scores = ",\nscores AS (" + TRANSACTION_DECISIONS_SQL + ")"
    fp = """,
per_min AS (
  SELECT date_trunc('minute', a.alert_timestamp) AS m, count(*) AS n,
         count(*) FILTER (WHERE l.is_fraud = false) AS f
  FROM alerts a LEFT JOIN labels l USING (transaction_id) GROUP BY 1),
starts AS (SELECT DISTINCT m - INTERVAL (k) MINUTE AS ws FROM per_min, range(0, 60) r(k)),
fpr AS (
  SELECT s.ws AS window_start, s.ws + INTERVAL 60 MINUTE AS window_end, sum(p.n) AS alerts,
         sum(p.f) AS false_positives, sum(p.f) / sum(p.n) AS fp_rate
  FROM starts s JOIN per_min p ON p.m >= s.ws AND p.m < s.ws + INTERVAL 60 MINUTE GROUP BY 1, 2)"""
    rates = """,
quarantine AS (
  SELECT created_at FROM payment_txns
  WHERE NOT coalesce(transaction_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    AND currency IS NOT NULL AND amount > 0 AND amount < 1000000
    AND payment_method IN ('CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', 'DIGITAL_WALLET', 'CRYPTO')
    AND transaction_type IN ('PURCHASE', 'REFUND', 'WITHDRAWAL', 'DEPOSIT', 'TRANSFER')
    AND status IN ('PENDING', 'APPROVED', 'DECLINED', 'BLOCKED', 'UNDER_REVIEW'), false)),
events AS (
  SELECT 'transactions' AS series, created_at AS at_ms FROM base
  UNION ALL SELECT 'alerts_' || severity, epoch_ms(alert_timestamp) FROM alerts
  UNION ALL SELECT 'errors', created_at FROM quarantine WHERE created_at IS NOT NULL),
instants AS (
  SELECT DISTINCT series, ((at_ms + 59999) // 60000 + k) * 60000 AS t FROM events, range(0, 5) r(k)),
rates AS (
  SELECT i.series, make_timestamp(i.t * 1000) AS at, count(*) AS increase, count(*) / 300.0 AS rate
  FROM instants i JOIN events e ON e.series = i.series AND e.at_ms > i.t - 300000 AND e.at_ms <= i.t
  GROUP BY 1, 2)"""
    comp = ALERT_CTES["comprehensive"]
    return {
        "DECISIONS": "WITH x AS (" + TRANSACTION_DECISIONS_SQL + """)
SELECT make_timestamp((created_at // 60000) * 60000 * 1000) AS window_start,
  strftime(make_timestamp((created_at // 60000) * 60000 * 1000), '%Y-%m-%d %H:%M:%S') AS window_start_text,
  count(*) AS total_transactions, count(*) FILTER (WHERE decision = 'APPROVE') AS approve_count,
  count(*) FILTER (WHERE decision = 'CHALLENGE') AS challenge_count,
  count(*) FILTER (WHERE decision = 'REVIEW') AS review_count,
  count(*) FILTER (WHERE decision = 'BLOCK') AS block_count,
  avg(fraud_score) AS avg_fraud_score, max(fraud_score) AS max_fraud_score
FROM x GROUP BY created_at // 60000""",
        "PROCESSING": w + """
SELECT make_timestamp((created_at // 60000) * 60000 * 1000) AS window_start, count(*) AS txn_count,
  count(DISTINCT user_id) AS unique_users, sum(amount) AS total_amount, avg(amount)::DECIMAL(19,6) AS avg_amount,
  max(amount) AS max_amount
FROM base GROUP BY created_at // 60000""",
        "ALERTS": w + comp + """
SELECT date_trunc('minute', alert_timestamp) AS window_start, count(*) AS alert_count,
  count(DISTINCT user_id) AS unique_users, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count,
  count(*) FILTER (WHERE severity = 'HIGH') AS high_count, count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_count,
  avg(fraud_score) AS avg_fraud_score
FROM alerts GROUP BY 1""",
        "COUNTERS": w + comp + labels + scores + """
SELECT 'alerts_by_severity' AS metric, severity AS label, count(*)::DECIMAL(25,2) AS value FROM alerts GROUP BY 2
UNION ALL SELECT 'alerts_by_type', alert_type, count(*) FROM alerts GROUP BY 2
UNION ALL SELECT 'decisions', decision, count(*) FROM scores GROUP BY 2
UNION ALL SELECT 'true_positives', 'all', count(*) FROM (SELECT DISTINCT transaction_id FROM alerts) a
  JOIN labels l USING (transaction_id) WHERE l.is_fraud
UNION ALL SELECT 'false_positives', 'all', count(*) FROM (SELECT DISTINCT transaction_id FROM alerts) a
  JOIN labels l USING (transaction_id) WHERE NOT l.is_fraud
UNION ALL SELECT 'amount_blocked', 'all', coalesce(sum(amount), 0) FROM scores WHERE decision = 'BLOCK'
UNION ALL SELECT 'amount_saved', 'all', coalesce(sum(s.amount), 0) FROM scores s JOIN labels l USING (transaction_id)
  WHERE s.decision = 'BLOCK' AND l.is_fraud""",
        "RATES": w + comp + rates + "\nSELECT * FROM rates",
        "FP": w + comp + labels + fp + "\nSELECT * FROM fpr",
        "QUALITY": "WITH " + labels[1:] + """,
preds AS (SELECT DISTINCT * FROM ml_scores),
j AS (SELECT p.model_name, p.model_version, p.prediction_class = 'FRAUDULENT' AS pos, l.is_fraud
      FROM preds p JOIN labels l USING (transaction_id)),
c AS (
  SELECT model_name, model_version, count(*) FILTER (WHERE pos AND is_fraud) AS tp,
    count(*) FILTER (WHERE pos AND NOT is_fraud) AS fp, count(*) FILTER (WHERE NOT pos AND NOT is_fraud) AS tn,
    count(*) FILTER (WHERE NOT pos AND is_fraud) AS fn
  FROM j GROUP BY 1, 2),
r AS (
  SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r""",
    }


_SQL = _oracles()
# DuckDB statements of the monitoring figures.
DECISION_METRICS_PER_MINUTE_SQL = _SQL["DECISIONS"]
PROCESSING_METRICS_PER_MINUTE_SQL = _SQL["PROCESSING"]
ALERT_METRICS_PER_MINUTE_SQL = _SQL["ALERTS"]
BUSINESS_COUNTERS_SQL = _SQL["COUNTERS"]
EVENT_RATES_SQL = _SQL["RATES"]
FALSE_POSITIVE_RATE_HOURLY_SQL = _SQL["FP"]
MODEL_QUALITY_SQL = _SQL["QUALITY"]


def merchant_risk_summary(scores: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant seen in transactions: volume, distinct users, review and block
    counts and the block rate, with the merchant directory's name, category, risk
    level and country (null, and ``in_directory`` false, for unknown merchants).
    Counts combine map-side, so a hot merchant costs one partial row per task."""
    d = F.col("decision")
    g = scores.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_if(d == "REVIEW").alias("review_count"), F.count_if(d == "BLOCK").alias("block_count"))
    directory = merchants.select("merchant_id", "merchant_name", "merchant_category", "risk_level", "country",
                                 F.lit(True).alias("in_directory"))
    return (g.join(directory, "merchant_id", "left")
             .select("merchant_id", "merchant_name", "merchant_category", "risk_level", "country",
                     F.coalesce("in_directory", F.lit(False)).alias("in_directory"), "txn_count", "total_amount",
                     "distinct_users", "review_count", "block_count",
                     (F.col("block_count") / F.col("txn_count")).alias("block_rate")))


def merchant_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.plans.scoring import transaction_decisions
    t = Tables(spark, tables_dir)
    return merchant_risk_summary(transaction_decisions(t.base_txns, t.profiles, t.devices), t.merchant_info)


def _merchant_sql() -> str:
    from vigil.plans.scoring import TRANSACTION_DECISIONS_SQL
    return "WITH s AS (" + TRANSACTION_DECISIONS_SQL + """),
g AS (
  SELECT merchant_id, count(*) AS txn_count, sum(amount) AS total_amount, count(DISTINCT user_id) AS distinct_users,
    count(*) FILTER (WHERE decision = 'REVIEW') AS review_count, count(*) FILTER (WHERE decision = 'BLOCK') AS block_count
  FROM s GROUP BY merchant_id)
SELECT g.merchant_id, m.merchant_name, m.merchant_category, m.risk_level, m.country,
  m.merchant_id IS NOT NULL AS in_directory, txn_count, total_amount, distinct_users, review_count, block_count,
  block_count / txn_count AS block_rate
FROM g LEFT JOIN merchant_info m ON m.merchant_id = g.merchant_id"""


# DuckDB statement of the merchant summary.
MERCHANT_RISK_SUMMARY_SQL = _merchant_sql()
