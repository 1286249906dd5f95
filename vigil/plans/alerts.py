"""Model-driven scores and features, and the two merged alert streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.expressions import ladder
from vigil.plans import detectors
from vigil.plans.velocity import TRAILING_SPANS, trailing_counts
from vigil.sources.transactions import event_seconds
from vigil.session import scoped_path
from vigil.tables import Tables

PREDICTION_COLUMNS = ["model_name", "model_version", "fraud_probability", "prediction_class",
                      "prediction_timestamp"]


def distinct_predictions(scores: DataFrame) -> DataFrame:
    """Prediction rows with exact repeats removed.  The feature map is not
    comparable, so its sorted entries stand in for it in the duplicate test."""
    key = F.to_json(F.array_sort(F.map_entries("feature_importance")))
    return scores.withColumn("_fi", key).dropDuplicates(
        [c for c in scores.columns if c != "feature_importance"] + ["_fi"]).drop("_fi")


def ml_signals(base: DataFrame) -> DataFrame:
    """Per transaction: five-minute trailing count and travel speed, the two
    behaviour signals the model score and the behaviour alerts use."""
    counts = trailing_counts(base, {"5m": TRAILING_SPANS["5m"]}).select("transaction_id", "count_5m")
    geo = detectors.geo_movement(base).select("transaction_id", "speed_kmh", "distance_km", "hours_elapsed")
    return (base.select("transaction_id", "user_id", "amount", "created_at")
                .join(counts, "transaction_id").join(geo, "transaction_id"))


def ml_score(prob: F.Column, count_5m: F.Column, speed: F.Column) -> F.Column:
    """90 / 70 / 50 from probability bands, else 30 (also for no prediction), plus
    10 for a five-minute count above 10 and 10 for a speed above 800 km/h."""
    return (ladder(prob, [(0.8, 90), (0.6, 70), (0.4, 50)], 30, op=">=")
            + F.when(count_5m > 10, 10).otherwise(0) + F.when(speed > 800, 10).otherwise(0))


def ml_enriched_scores(base: DataFrame, scores: DataFrame, signals: DataFrame | None = None) -> DataFrame:
    """Each transaction with each of its distinct predictions (or one row of nulls)
    and the model-driven score."""
    sig = signals if signals is not None else ml_signals(base)
    preds = distinct_predictions(scores).select("transaction_id", *PREDICTION_COLUMNS)
    out = sig.join(preds, "transaction_id", "left")
    return out.select("transaction_id", "user_id", "amount", "created_at", *PREDICTION_COLUMNS, "count_5m",
                      "speed_kmh",
                      ml_score(F.col("fraud_probability"), F.col("count_5m"), F.col("speed_kmh")).alias("ml_score"))


ALERT_COLUMNS = ["alert_id", "transaction_id", "user_id", "alert_type", "severity", "fraud_score",
                 "ml_probability", "risk_factors", "alert_timestamp"]


def comprehensive_alerts(base: DataFrame, scores: DataFrame, min_probability: float = 0.7,
                         critical_probability: float = 0.9, velocity_count: int = 10,
                         travel_speed: float = 800, critical_speed: float = 1000) -> DataFrame:
    """Behaviour alerts in one pass over the transactions: each row yields an ML,
    a velocity and a travel alert when their conditions hold (an ``inline`` of
    conditional structs), with ids ``<prefix><transaction_id>-<seconds>``."""
    sig = ml_signals(base)
    preds = distinct_predictions(scores).where(F.col("fraud_probability") >= min_probability)
    best = preds.groupBy("transaction_id").agg(
        F.min_by(F.struct("fraud_probability", "model_name"),
                 F.struct((-F.col("fraud_probability")).alias("p"), F.col("model_name").alias("m"))).alias("_best"))
    rows = sig.join(best, "transaction_id", "left").withColumn("_s", event_seconds())
    prob = F.col("_best.fraud_probability")
    suffix = F.concat(F.col("transaction_id"), F.lit("-"), F.col("_s"))
    at = F.timestamp_seconds("_s")

    def alert(cond, prefix, kind, severity, score, probability, tag):
        return F.when(cond, F.struct(
            F.concat(F.lit(prefix), suffix).alias("alert_id"), F.lit(kind).alias("alert_type"),
            severity.alias("severity"), score.cast("double").alias("fraud_score"),
            probability.cast("double").alias("ml_probability"), F.array(F.lit(tag)).alias("risk_factors")))

    speed = F.col("speed_kmh")
    items = F.array_compact(F.array(
        alert(prob.isNotNull(), "ML-", "ML_HIGH_RISK",
              F.when(prob >= critical_probability, "CRITICAL").otherwise("HIGH"),
              ml_score(prob, F.col("count_5m"), speed), prob, "HIGH_ML_SCORE"),
        alert(F.col("count_5m") > velocity_count, "VEL-", "VELOCITY_VIOLATION", F.lit("HIGH"), F.lit(70),
              F.lit(0.0), "HIGH_VELOCITY"),
        alert(speed > travel_speed, "GEO-", "IMPOSSIBLE_TRAVEL",
              F.when(speed > critical_speed, "CRITICAL").otherwise("HIGH"), F.lit(80), F.lit(0.0),
              "IMPOSSIBLE_TRAVEL")))
    return (rows.select("transaction_id", "user_id", at.alias("alert_timestamp"), F.inline(items))
                .select(*ALERT_COLUMNS))


RULE_ALERT_COLUMNS = ["transaction_id", "user_id", "alert_type", "severity", "risk_factors", "z_score",
                      "indicator_type", "timestamp"]


def rule_alerts(high_risk: DataFrame, anomalies: DataFrame, travel: DataFrame, intel: DataFrame) -> DataFrame:
    """The four rule detectors in one shape; a transaction appears once per detector
    that fires on it."""
    def shape(df: DataFrame, **cols) -> DataFrame:
        typed = {"risk_factors": "array<string>", "z_score": "double", "indicator_type": "string"}
        out = [F.col("transaction_id"), F.col("user_id"), F.col("alert_type"), F.col("severity")]
        for name, t in typed.items():
            out.append((cols[name] if name in cols else F.lit(None)).cast(t).alias(name))
        out.append(F.col("created_at").alias("timestamp"))
        return df.select(*out)

    return (shape(high_risk, risk_factors=F.col("risk_factors"))
            .unionByName(shape(anomalies, z_score=F.col("z_score")))
            .unionByName(shape(travel))
            .unionByName(shape(intel, indicator_type=F.col("indicator_type"))))


def ml_feature_table(base: DataFrame, profiles: DataFrame) -> DataFrame:
    """One feature row per transaction: time of day and week, profile, trailing
    velocity, travel, the latest completed baseline and two ratios.  Divisions by
    zero or null give null."""
    s = event_seconds()
    ts = F.timestamp_seconds(s)
    counts = trailing_counts(base).drop("user_id")
    geo = detectors.geo_movement(base).select("transaction_id", "distance_km", "speed_kmh")
    bl = detectors.latest_baseline(base).select("transaction_id", "baseline_avg", "baseline_stddev")
    prof = profiles.select("user_id", "account_age_days", "kyc_verified", "risk_score", "total_transactions",
                           "total_amount_lifetime")
    out = (base.select("transaction_id", "user_id", "amount", "created_at",
                       F.hour(ts).alias("hour_of_day"), F.dayofweek(ts).alias("day_of_week"))
               .join(prof, "user_id", "left").join(counts, "transaction_id").join(geo, "transaction_id")
               .join(bl, "transaction_id", "left"))
    sd = F.col("baseline_stddev")
    z = F.when(sd != 0, (F.col("amount").cast("double") - F.col("baseline_avg")) / sd)
    lifetime_avg = F.try_divide(F.col("total_amount_lifetime").cast("double"),
                                F.col("total_transactions").cast("double"))
    return out.select(
        "transaction_id", "user_id", "amount", "created_at", "hour_of_day", "day_of_week",
        F.col("day_of_week").isin(6, 7).alias("is_weekend"), "account_age_days", "kyc_verified", "risk_score",
        "total_transactions", *[c for k in TRAILING_SPANS for c in (f"count_{k}", f"amount_{k}")],
        "distance_km", "speed_kmh", "baseline_avg", "baseline_stddev", z.alias("z_score"),
        F.try_divide(F.col("amount").cast("double"), F.nullif(lifetime_avg, F.lit(0.0))).alias("amount_vs_lifetime_avg"),
        F.try_divide(F.col("amount_1h").cast("double"), F.col("count_1h").cast("double")).alias("avg_amount_1h"))


def ml_enriched_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ml_enriched_scores(t.base_txns, t.ml_scores)


def comprehensive_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour alerts, stored keyed by ``alert_id`` so a replay overwrites."""
    from vigil.sinks.tables import replace_snapshot
    t = Tables(spark, tables_dir)
    return replace_snapshot(spark, comprehensive_alerts(t.base_txns, t.ml_scores), "comprehensive_alerts",
                            root=scoped_path(spark, tables_dir, "comprehensive_alerts"))


def rule_alerts_frame(t: Tables) -> DataFrame:
    from vigil.plans.enrichment import enrich
    from vigil.sources.intel import threat_indicators
    base = t.base_txns
    return rule_alerts(detectors.high_risk_transactions(enrich(base, t.profiles, t.devices)),
                       detectors.amount_anomalies(base),
                       detectors.travel_alerts(detectors.travel_legs(base)),
                       detectors.threat_intel_matches(base, threat_indicators(t.intel_responses)[0]))


def rule_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged rule alerts, written as JSON records with nulls kept."""
    from vigil.sinks.files import write_json_records
    return write_json_records(spark, rule_alerts_frame(Tables(spark, tables_dir)), "rule_alerts",
                              root=scoped_path(spark, tables_dir, "events", "rule_alerts"))


def ml_feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ml_feature_table(t.base_txns, t.profiles)


def _oracles() -> dict[str, str]:
    from vigil.plans.detectors import DETECTOR_CTES
    from vigil.plans.enrichment import ENRICHED_CTE
    from vigil.plans.lookups import PROFILE_SNAPSHOT_CTE
    from vigil.plans.patterns import BEHAVIOUR_BASELINE_CTE
    from vigil.plans.velocity import TRAILING_VELOCITY_CTE
    from vigil.sources.transactions import BASE_TXNS_CTE
    signals = TRAILING_VELOCITY_CTE + DETECTOR_CTES["geo"] + """,
preds AS (
  SELECT DISTINCT transaction_id, model_name, fraud_probability, prediction_class, feature_importance,
         model_version, prediction_timestamp, inference_latency_ms FROM ml_scores),
ml AS (
  SELECT b.transaction_id, b.user_id, b.amount, b.created_at, p.model_name, p.model_version, p.fraud_probability,
    p.prediction_class, p.prediction_timestamp, t.count_5m, g.speed_kmh,
    (CASE WHEN p.fraud_probability >= 0.8 THEN 90 WHEN p.fraud_probability >= 0.6 THEN 70
          WHEN p.fraud_probability >= 0.4 THEN 50 ELSE 30 END
     + CASE WHEN t.count_5m > 10 THEN 10 ELSE 0 END + CASE WHEN g.speed_kmh > 800 THEN 10 ELSE 0 END) AS ml_score
  FROM base b JOIN trail t USING (transaction_id) JOIN geo_speed g USING (transaction_id)
  LEFT JOIN preds p USING (transaction_id))"""
    comprehensive = signals + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY fraud_probability DESC, model_name) AS rn
    FROM ml WHERE fraud_probability >= 0.7) WHERE rn = 1),
alerts AS (
  SELECT 'ML-' || transaction_id || '-' || (created_at // 1000) AS alert_id, transaction_id, user_id,
    'ML_HIGH_RISK' AS alert_type, CASE WHEN fraud_probability >= 0.9 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
    ml_score::DOUBLE AS fraud_score, fraud_probability AS ml_probability, ['HIGH_ML_SCORE'] AS risk_factors,
    make_timestamp((created_at // 1000) * 1000000) AS alert_timestamp
  FROM best
  UNION ALL
  SELECT 'VEL-' || b.transaction_id || '-' || (b.created_at // 1000), b.transaction_id, b.user_id,
    'VELOCITY_VIOLATION', 'HIGH', 70.0, 0.0, ['HIGH_VELOCITY'], make_timestamp((b.created_at // 1000) * 1000000)
  FROM base b JOIN trail t USING (transaction_id) WHERE t.count_5m > 10
  UNION ALL
  SELECT 'GEO-' || b.transaction_id || '-' || (b.created_at // 1000), b.transaction_id, b.user_id,
    'IMPOSSIBLE_TRAVEL', CASE WHEN g.speed_kmh > 1000 THEN 'CRITICAL' ELSE 'HIGH' END, 80.0, 0.0,
    ['IMPOSSIBLE_TRAVEL'], make_timestamp((b.created_at // 1000) * 1000000)
  FROM base b JOIN geo_speed g USING (transaction_id) WHERE g.speed_kmh > 800)"""
    rules = ("," + ENRICHED_CTE + DETECTOR_CTES["high_risk"] + DETECTOR_CTES["stats"] + DETECTOR_CTES["legs"]
             + DETECTOR_CTES["matches"] + """,
rule_alerts AS (
  SELECT transaction_id, user_id, alert_type, severity, risk_factors, NULL::DOUBLE AS z_score,
         NULL::VARCHAR AS indicator_type, created_at AS timestamp FROM high_risk
  UNION ALL
  SELECT transaction_id, user_id, alert_type, severity, NULL, z_score, NULL, created_at FROM anomalies
  UNION ALL
  SELECT transaction_id, user_id, 'IMPOSSIBLE_TRAVEL', 'HIGH', NULL, NULL, NULL, created_at
  FROM legs_speed WHERE speed_kmh > 1000
  UNION ALL
  SELECT transaction_id, user_id, alert_type, severity, NULL, NULL, indicator_type, created_at FROM matches)""")
    features = (TRAILING_VELOCITY_CTE + DETECTOR_CTES["geo"] + "," + PROFILE_SNAPSHOT_CTE + BEHAVIOUR_BASELINE_CTE
                + """,
pick AS (
  SELECT b.transaction_id, max(bl.window_end) AS we FROM base b JOIN baseline bl ON bl.user_id = b.user_id
   AND bl.window_end <= make_timestamp((b.created_at // 1000) * 1000000) GROUP BY b.transaction_id),
bl AS (
  SELECT p.transaction_id, x.avg_amount::DOUBLE AS baseline_avg, x.stddev_amount AS baseline_stddev
  FROM pick p JOIN base b USING (transaction_id) JOIN baseline x ON x.user_id = b.user_id AND x.window_end = p.we),
features AS (
  SELECT b.transaction_id, b.user_id, b.amount, b.created_at,
    hour(make_timestamp((b.created_at // 1000) * 1000000)) AS hour_of_day,
    dayofweek(make_timestamp((b.created_at // 1000) * 1000000)) + 1 AS day_of_week,
    dayofweek(make_timestamp((b.created_at // 1000) * 1000000)) + 1 IN (6, 7) AS is_weekend,
    p.account_age_days, p.kyc_verified, p.risk_score, p.total_transactions,
    t.count_1m, t.amount_1m, t.count_5m, t.amount_5m, t.count_1h, t.amount_1h, t.count_24h, t.amount_24h,
    g.distance_km, g.speed_kmh, bl.baseline_avg, bl.baseline_stddev,
    CASE WHEN bl.baseline_stddev <> 0 THEN (b.amount::DOUBLE - bl.baseline_avg) / bl.baseline_stddev END AS z_score,
    CASE WHEN p.total_transactions <> 0 AND p.total_amount_lifetime <> 0
         THEN b.amount::DOUBLE / (p.total_amount_lifetime::DOUBLE / p.total_transactions) END AS amount_vs_lifetime_avg,
    CASE WHEN t.count_1h <> 0 THEN t.amount_1h::DOUBLE / t.count_1h END AS avg_amount_1h
  FROM base b JOIN trail t USING (transaction_id) JOIN geo_speed g USING (transaction_id)
  LEFT JOIN profile_snapshot p ON p.user_id = b.user_id LEFT JOIN bl USING (transaction_id))""")
    w = "WITH " + BASE_TXNS_CTE
    return {
        "ML": w + signals + "\nSELECT * FROM ml",
        "COMPREHENSIVE": w + comprehensive + "\nSELECT * FROM alerts",
        "COMPREHENSIVE_CTE": comprehensive,
        "RULES": "WITH " + rules[1:] + "\nSELECT * FROM rule_alerts",
        "RULES_CTE": rules,
        "FEATURES": w + features + "\nSELECT * FROM features",
    }


_SQL = _oracles()
# DuckDB statements of model scores, features and the merged alerts.
ML_ENRICHED_SCORES_SQL = _SQL["ML"]
COMPREHENSIVE_ALERTS_SQL = _SQL["COMPREHENSIVE"]
RULE_ALERTS_SQL = _SQL["RULES"]
ML_FEATURE_TABLE_SQL = _SQL["FEATURES"]
ALERT_CTES = {"comprehensive": _SQL["COMPREHENSIVE_CTE"], "rules": _SQL["RULES_CTE"]}
