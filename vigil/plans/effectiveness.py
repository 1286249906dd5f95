"""How well alerts, scores and models find confirmed fraud, and where it was lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans.alerts import COMPREHENSIVE_ALERTS_SQL, RULE_ALERTS_SQL, comprehensive_alerts, distinct_predictions, rule_alerts_frame
from vigil.plans.scoring import TRANSACTION_DECISIONS_SQL, transaction_decisions
from vigil.sources.transactions import BASE_TXNS_CTE
from vigil.tables import Tables

DAY_MS = 86_400_000
TRAINING_END = dt.datetime(2026, 2, 24, tzinfo=dt.timezone.utc)


def _share(part, whole) -> F.Column:
    """part / whole as a double, null where the whole is 0."""
    return F.try_divide(F.col(part).cast("double") if isinstance(part, str) else part.cast("double"), whole.cast("double"))


def _sum_if(condition: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(25,2)")


def alert_type_effectiveness(rules: DataFrame, behaviour: DataFrame, base: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source and alert type, counting transactions once: alerted, labelled and
    fraudulent ones, precision, recall and the fraudulent amount.  Unlabelled alerts count
    neither for nor against a rule."""
    known = base.select("transaction_id", "amount").join(labels, "transaction_id", "left")
    alerts = (rules.select(F.lit("rules").alias("source"), "alert_type", "transaction_id")
              .unionByName(behaviour.select(F.lit("behaviour").alias("source"), "alert_type", "transaction_id")).distinct())
    all_fraud = known.agg(F.count_if("is_fraud")).scalar()
    found = alerts.join(known, "transaction_id", "left").groupBy("source", "alert_type").agg(
        F.count(F.lit(1)).alias("alerted"), F.count("is_fraud").alias("labelled"), F.count_if("is_fraud").alias("fraud"),
        _sum_if(F.col("is_fraud")).alias("fraud_amount"))
    return found.select("source", "alert_type", "alerted", "labelled", "fraud", _share("fraud", F.col("labelled")).alias("precision"),
                        _share("fraud", all_fraud).alias("recall"), "fraud_amount")


def score_cutoff_backtest(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """What blocking from each occurring score on would have stopped.

    Scores are whole points, so the running sums from the highest score down go over a few
    hundred rows, however many transactions there are.
    """
    fraud = F.col("is_fraud")
    each = scores.select("transaction_id", "fraud_score", "amount").join(labels, "transaction_id", "left").groupBy("fraud_score").agg(
        F.count(F.lit(1)).alias("stopped"), F.count_if(fraud).alias("fraud_stopped"), F.count_if(~fraud).alias("legitimate_stopped"),
        _sum_if(fraud).alias("fraud_amount_stopped"), _sum_if(~fraud).alias("legitimate_amount_stopped"))
    down = Window.orderBy(F.col("fraud_score").desc())
    sums = {c: F.sum(c).over(down).cast(each.schema[c].dataType) for c in each.columns[1:]}
    total = F.sum("fraud_stopped").over(Window.partitionBy())
    run = each.select(F.col("fraud_score").alias("cutoff"), *(total_so_far.alias(c) for c, total_so_far in sums.items()), total.alias("_all"))
    return run.withColumns({"precision": _share("fraud_stopped", F.col("fraud_stopped") + F.col("legitimate_stopped")),
                            "recall": _share("fraud_stopped", F.col("_all"))}).drop("_all")


def model_version_comparison(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """For every two model versions, how often each was right on the labelled transactions
    that both scored.  A transaction has one entry per version, and pairs are only made of those."""
    said = predictions.groupBy("transaction_id", "model_name", "model_version").agg(
        F.max(F.struct("prediction_timestamp", F.col("prediction_class") == "FRAUDULENT"))["col2"].alias("positive"))
    judged = said.join(labels, "transaction_id").groupBy("transaction_id").agg(F.sort_array(F.collect_list(
        F.struct("model_name", "model_version", (F.col("positive") == F.col("is_fraud")).alias("right")))).alias("of"))
    pairs = F.flatten(F.transform("of", lambda a, i: F.transform(
        F.slice("of", i + 2, F.size("of")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("a.right"), F.col("b.right")
    counts = judged.select(F.inline(pairs)).groupBy(
        F.col("a.model_name").alias("model_a"), F.col("a.model_version").alias("version_a"),
        F.col("b.model_name").alias("model_b"), F.col("b.model_version").alias("version_b")).agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(a & b).alias("both_right"), F.count_if(a & ~b).alias("only_a_right"),
        F.count_if(~a & b).alias("only_b_right"), F.count_if(~a & ~b).alias("none_right"))
    return counts.withColumn("accuracy_gain", _share(F.col("only_b_right") - F.col("only_a_right"), F.col("shared")))


def model_drift(predictions: DataFrame, training_end: dt.datetime = TRAINING_END, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each model's probabilities, per month after the
    training window, in ten bins of equal width."""
    p = F.col("fraud_probability")
    counted = distinct_predictions(predictions.where(p.isNotNull() & ~F.isnan(p)))
    place = sum(((p >= i / 10).cast("int") for i in range(1, 10)), F.lit(0))
    month = F.when(F.col("prediction_timestamp") >= F.lit(training_end), F.trunc("prediction_timestamp", "month"))
    bins = counted.select("model_name", month.alias("month"), place.alias("bin")).groupBy("model_name", "month").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(F.col("bin") == i) for i in range(10))).alias("bins"))
    trained = bins.where("month is null").select("model_name", F.col("n").alias("trained"), F.col("bins").alias("expected"))

    def term(expected: F.Column, actual: F.Column) -> F.Column:
        e = F.greatest(expected / F.col("trained"), F.lit(least_share))
        a = F.greatest(actual / F.col("n"), F.lit(least_share))
        return (a - e) * F.ln(a / e)

    psi = F.aggregate(F.zip_with("expected", "bins", term), F.lit(0.0), lambda total, x: total + x)
    return bins.where("month is not null").join(trained, "model_name", "left").select(
        "model_name", "month", F.coalesce("trained", F.lit(0)).alias("training_count"), F.col("n").alias("month_count"), psi.alias("psi"))


def confirmed_fraud_report(base: DataFrame, labels: DataFrame, merchants: DataFrame) -> DataFrame:
    """Volume and confirmed fraud per currency, by day, merchant category and payment method
    with all subtotals; a null dimension stands for all its values."""
    category = merchants.groupBy("merchant_id").agg(F.min("merchant_category").alias("merchant_category"))
    dims = ["currency", "day", "merchant_category", "payment_method"]
    rows = base.join(labels, "transaction_id", "left").join(category, "merchant_id", "left").select(
        F.coalesce(F.upper("currency"), F.lit("UNKNOWN")).alias("currency"), F.to_date(F.timestamp_millis("created_at")).alias("day"),
        F.coalesce("merchant_category", F.lit("UNKNOWN")).alias("merchant_category"), F.upper("payment_method").alias("payment_method"),
        "amount", "is_fraud")
    finest = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.count("is_fraud").alias("labelled"),
                                     F.count_if("is_fraud").alias("fraud"), _sum_if(F.col("is_fraud")).alias("lost"))
    subsets = [["currency", *(d for i, d in enumerate(dims[1:]) if chosen >> i & 1)] for chosen in range(8)]
    report = finest.groupingSets(subsets, *dims).agg(
        F.sum("n").alias("txn_count"), F.sum("total").cast("decimal(25,2)").alias("total_amount"), F.sum("labelled").alias("labelled_count"),
        F.sum("fraud").alias("fraud_count"), F.sum("lost").cast("decimal(25,2)").alias("fraud_amount"))
    return report.withColumn("fraud_share", _share("fraud_amount", F.col("total_amount")))


def compromise_points(base: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that later defrauded cards had used in the ``days`` before their first fraud.

    A card is a user and the last digits of the card.  ``lift`` compares the merchant's share
    of exposed cards with the share of defrauded cards overall.  Rows are first put together
    per merchant and card, so a busy merchant or card is spread over many tasks.
    """
    card = ["user_id", "card_last_four"]
    rows = base.where(F.col("card_last_four").isNotNull()).join(labels, "transaction_id", "left").select(*card, "merchant_id", "created_at", "is_fraud")
    onsets = rows.groupBy(*card).agg(F.min(F.when(F.col("is_fraud"), F.col("created_at"))).alias("onset"))
    defrauded = onsets.agg(F.try_divide(F.count("onset").cast("double"), F.count(F.lit(1)))).scalar()
    at, onset = F.col("created_at"), F.col("onset")
    exposed = F.when((at >= onset - days * DAY_MS) & (at < onset), at)
    used = rows.join(onsets.where("onset is not null"), card, "left").groupBy("merchant_id", *card).agg(
        F.min(exposed).alias("first"), F.max(exposed).alias("last"))
    found = used.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count("first").alias("exposed_cards"), F.min("first").alias("first_exposure"),
        F.max("last").alias("last_exposure")).where("exposed_cards > 0")
    share = _share("exposed_cards", F.col("cards"))
    return found.select("merchant_id", "cards", "exposed_cards", share.alias("exposed_share"), (share / defrauded).alias("lift"),
                        "first_exposure", "last_exposure")


def _scores(t: Tables) -> DataFrame:
    return transaction_decisions(t.base_txns, t.profiles, t.devices)


def alert_type_effectiveness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return alert_type_effectiveness(rule_alerts_frame(t), comprehensive_alerts(t.base_txns, t.ml_scores), t.base_txns, t.labels)


def score_cutoff_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return score_cutoff_backtest(_scores(t), t.labels)


def model_version_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return model_version_comparison(t.ml_scores, t.labels)


def model_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_drift(Tables(spark, tables_dir).ml_scores)


def confirmed_fraud_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return confirmed_fraud_report(t.base_txns, t.labels, t.merchant_info)


def compromise_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return compromise_points(t.base_txns, t.labels)


# DuckDB statements of the same results.
LABELS_CTE = """
labels AS (SELECT transaction_id, arg_max(is_fraud, (reported_at, is_fraud)) AS is_fraud FROM fraud_outcomes GROUP BY 1)"""

ALERT_TYPE_EFFECTIVENESS_SQL = "WITH r AS (" + RULE_ALERTS_SQL + "), c AS (" + COMPREHENSIVE_ALERTS_SQL + ")," + BASE_TXNS_CTE + "," + LABELS_CTE + """,
a AS (SELECT 'rules' AS source, alert_type, transaction_id FROM r UNION SELECT 'behaviour', alert_type, transaction_id FROM c)
SELECT source, alert_type, count(*) AS alerted, count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud) AS fraud,
  fraud / nullif(labelled, 0) AS precision,
  fraud / (SELECT nullif(count(*), 0) FROM base JOIN labels USING (transaction_id) WHERE is_fraud) AS recall,
  coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount
FROM a JOIN base USING (transaction_id) LEFT JOIN labels USING (transaction_id) GROUP BY ALL"""

SCORE_CUTOFF_BACKTEST_SQL = "WITH s AS (" + TRANSACTION_DECISIONS_SQL + ")," + LABELS_CTE + """,
j AS (SELECT fraud_score, amount, is_fraud FROM s LEFT JOIN labels USING (transaction_id)),
cuts AS (SELECT DISTINCT fraud_score AS cutoff FROM j)
SELECT cutoff, count(*) AS stopped, count(*) FILTER (WHERE is_fraud) AS fraud_stopped, count(*) FILTER (WHERE NOT is_fraud) AS legitimate_stopped,
  coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount_stopped,
  coalesce(sum(amount) FILTER (WHERE NOT is_fraud), 0) AS legitimate_amount_stopped,
  fraud_stopped / nullif(count(is_fraud), 0) AS precision,
  fraud_stopped / (SELECT nullif(count(*), 0) FROM j WHERE is_fraud) AS recall
FROM cuts JOIN j ON fraud_score >= cutoff GROUP BY cutoff"""

MODEL_VERSION_COMPARISON_SQL = "WITH" + LABELS_CTE + """,
v AS (
  SELECT transaction_id, model_name AS m, model_version AS v,
    arg_max(prediction_class = 'FRAUDULENT', (prediction_timestamp, prediction_class = 'FRAUDULENT')) = any_value(is_fraud) AS ok
  FROM ml_scores JOIN labels USING (transaction_id) GROUP BY ALL)
SELECT a.m AS model_a, a.v AS version_a, b.m AS model_b, b.v AS version_b, count(*) AS shared,
  count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
  count(*) FILTER (WHERE NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS none_right,
  (only_b_right - only_a_right) / shared AS accuracy_gain
FROM v a JOIN v b ON a.transaction_id = b.transaction_id AND (a.m, a.v) < (b.m, b.v) GROUP BY ALL"""

MODEL_DRIFT_SQL = """
WITH p AS (
  SELECT model_name, CASE WHEN prediction_timestamp >= TIMESTAMPTZ '2026-02-24 00:00:00+00' THEN date_trunc('month', prediction_timestamp)::DATE END AS month,
    len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda x: fraud_probability >= x::DOUBLE)) AS bin
  FROM (SELECT DISTINCT * FROM ml_scores) WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)),
t AS (SELECT model_name, count(*) AS training_count FROM p WHERE month IS NULL GROUP BY 1),
m AS (SELECT model_name, month, count(*) AS month_count FROM p WHERE month IS NOT NULL GROUP BY ALL),
s AS (
  SELECT m.*, training_count, bin,
    greatest(0.0001, (SELECT count(*) FROM p WHERE p.model_name = m.model_name AND p.month = m.month AND p.bin = b.bin) / month_count) AS a,
    greatest(0.0001, (SELECT count(*) FROM p WHERE p.model_name = m.model_name AND p.month IS NULL AND p.bin = b.bin) / training_count) AS e
  FROM m LEFT JOIN t USING (model_name), range(10) b(bin))
SELECT model_name, month, coalesce(any_value(s.training_count), 0) AS training_count, any_value(s.month_count) AS month_count,
  CASE WHEN any_value(s.training_count) > 0 THEN sum((a - e) * ln(a / e)) END AS psi FROM s GROUP BY model_name, month"""

CONFIRMED_FRAUD_REPORT_SQL = "WITH" + BASE_TXNS_CTE + "," + LABELS_CTE + """,
c AS (SELECT merchant_id, min(merchant_category) AS category FROM merchant_info GROUP BY 1),
j AS (
  SELECT coalesce(upper(currency), 'UNKNOWN') AS currency, make_timestamp(created_at * 1000)::DATE AS day,
    coalesce(category, 'UNKNOWN') AS merchant_category, upper(payment_method) AS payment_method, amount, is_fraud
  FROM base LEFT JOIN labels USING (transaction_id) LEFT JOIN c USING (merchant_id))
SELECT currency, day, merchant_category, payment_method, count(*) AS txn_count, sum(amount) AS total_amount, count(is_fraud) AS labelled_count,
  count(*) FILTER (WHERE is_fraud) AS fraud_count, coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount,
  fraud_amount::DOUBLE / nullif(total_amount::DOUBLE, 0) AS fraud_share
FROM j GROUP BY currency, CUBE (day, merchant_category, payment_method)"""

COMPROMISE_POINTS_SQL = "WITH" + BASE_TXNS_CTE + "," + LABELS_CTE + """,
j AS (SELECT user_id, card_last_four, merchant_id, created_at, is_fraud FROM base LEFT JOIN labels USING (transaction_id) WHERE card_last_four IS NOT NULL),
o AS (SELECT user_id, card_last_four, min(created_at) FILTER (WHERE is_fraud) AS onset FROM j GROUP BY ALL),
x AS (SELECT j.*, created_at >= onset - 2592000000 AND created_at < onset AS exposed FROM j JOIN o USING (user_id, card_last_four))
SELECT merchant_id, count(DISTINCT (user_id, card_last_four)) AS cards, count(DISTINCT (user_id, card_last_four)) FILTER (WHERE exposed) AS exposed_cards,
  exposed_cards / cards AS exposed_share, exposed_share / (SELECT count(onset) / count(*) FROM o) AS lift,
  min(created_at) FILTER (WHERE exposed) AS first_exposure, max(created_at) FILTER (WHERE exposed) AS last_exposure
FROM x GROUP BY merchant_id HAVING exposed_cards > 0"""
