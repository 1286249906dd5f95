"""Additive rule score and decision per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.expressions import bucket, decide, is_true, ladder
from vigil.plans.enrichment import join_device, join_profile
from vigil.plans.velocity import MIN5
from vigil.session import scoped_path
from vigil.tables import Tables

SCORE_COLUMNS = ["transaction_id", "user_id", "amount", "merchant_id", "amount_score", "kyc_score",
                 "account_age_score", "device_score", "velocity_score", "user_risk_score_normalized",
                 "fraud_score", "decision", "created_at"]


def running_count_5m(base: DataFrame) -> DataFrame:
    """Adds ``txn_count_5m``: the user's rows so far in the row's own 5-minute window,
    by (created_at, transaction_id), the row included."""
    w = (Window.partitionBy("user_id", "_b5").orderBy("created_at", "transaction_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.withColumn("_b5", bucket(F.col("created_at"), MIN5))
                .withColumn("txn_count_5m", F.count(F.lit(1)).over(w)).drop("_b5"))


def score_components(df: DataFrame) -> DataFrame:
    """The six score components over an enriched frame; a null input adds 0."""
    device = (F.when(is_true(F.col("is_tor")), 25)
               .when(is_true(F.col("is_vpn")) | is_true(F.col("is_proxy")), 15).otherwise(0))
    return df.withColumns({
        "amount_score": ladder(F.col("amount"), [(10000, 30), (5000, 20), (1000, 10)]),
        "kyc_score": F.when(F.col("kyc_verified") == F.lit(False), 15).otherwise(0),
        "account_age_score": ladder(F.col("account_age_days"), [(1, 20), (7, 15), (30, 10)], op="<"),
        "device_score": device,
        "velocity_score": ladder(F.col("txn_count_5m"), [(20, 20), (10, 15), (5, 10)]),
        "user_risk_score_normalized": F.coalesce(F.expr("risk_score div 5"), F.lit(0)).cast("double"),
    })


def fraud_scores(enriched: DataFrame) -> DataFrame:
    """Components, their sum and the APPROVE / CHALLENGE / REVIEW / BLOCK decision."""
    scored = score_components(enriched)
    total = (F.col("amount_score") + F.col("kyc_score") + F.col("account_age_score") + F.col("device_score")
             + F.col("velocity_score")).cast("double") + F.col("user_risk_score_normalized")
    scored = scored.withColumn("fraud_score", total).withColumn("decision", decide(F.col("fraud_score")))
    return scored.select(*[F.col(c).cast("int").alias(c) if c.endswith("_score") and c not in (
        "fraud_score",) and c != "user_risk_score_normalized" else F.col(c) for c in SCORE_COLUMNS])


def transaction_decisions(base: DataFrame, profiles: DataFrame, devices: DataFrame) -> DataFrame:
    lookups = join_device(join_profile(running_count_5m(base), profiles,
                                       ["account_age_days", "kyc_verified", "risk_score"]),
                          devices, ["is_vpn", "is_proxy", "is_tor"])
    return fraud_scores(lookups)


def transaction_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every transaction and stores them keyed by ``transaction_id``; a rerun
    replaces the stored scores instead of adding to them."""
    from vigil.sinks.tables import replace_snapshot
    t = Tables(spark, tables_dir)
    scores = transaction_decisions(t.base_txns, t.profiles, t.devices)
    return replace_snapshot(spark, scores, "transaction_scores",
                            root=scoped_path(spark, tables_dir, "transaction_scores"))


def _oracle() -> str:
    from vigil.plans.lookups import DEVICE_REPUTATION_CTE, PROFILE_SNAPSHOT_CTE
    from vigil.sources.transactions import BASE_TXNS_CTE
    return "WITH " + ",".join([BASE_TXNS_CTE, PROFILE_SNAPSHOT_CTE, DEVICE_REPUTATION_CTE]) + """,
c5 AS (
  SELECT b.transaction_id, count(*) AS c5
  FROM base b JOIN base o
    ON o.user_id = b.user_id AND o.created_at // 300000 = b.created_at // 300000
   AND (o.created_at < b.created_at OR (o.created_at = b.created_at AND o.transaction_id <= b.transaction_id))
  GROUP BY b.transaction_id),
parts AS (
  SELECT b.transaction_id, b.user_id, b.amount, b.merchant_id, b.created_at,
    CASE WHEN b.amount > 10000 THEN 30 WHEN b.amount > 5000 THEN 20 WHEN b.amount > 1000 THEN 10 ELSE 0 END AS amount_score,
    CASE WHEN p.kyc_verified = false THEN 15 ELSE 0 END AS kyc_score,
    CASE WHEN p.account_age_days < 1 THEN 20 WHEN p.account_age_days < 7 THEN 15
         WHEN p.account_age_days < 30 THEN 10 ELSE 0 END AS account_age_score,
    CASE WHEN d.is_tor THEN 25 WHEN d.is_vpn OR d.is_proxy THEN 15 ELSE 0 END AS device_score,
    CASE WHEN c.c5 > 20 THEN 20 WHEN c.c5 > 10 THEN 15 WHEN c.c5 > 5 THEN 10 ELSE 0 END AS velocity_score,
    coalesce(p.risk_score // 5, 0)::DOUBLE AS user_risk_score_normalized
  FROM base b
  JOIN c5 c USING (transaction_id)
  LEFT JOIN profile_snapshot p ON p.user_id = b.user_id
  LEFT JOIN device_reputation d ON d.device_id = b.device_id)
SELECT transaction_id, user_id, amount, merchant_id, amount_score, kyc_score, account_age_score,
       device_score, velocity_score, user_risk_score_normalized,
       (amount_score + kyc_score + account_age_score + device_score + velocity_score)
         + user_risk_score_normalized AS fraud_score,
       CASE WHEN fraud_score >= 70 THEN 'BLOCK' WHEN fraud_score >= 50 THEN 'REVIEW'
            WHEN fraud_score >= 30 THEN 'CHALLENGE' ELSE 'APPROVE' END AS decision,
       created_at
FROM parts"""


# DuckDB statement of the transaction scores.
TRANSACTION_DECISIONS_SQL = _oracle()
