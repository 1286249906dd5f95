"""The transaction stream: canonical base rows and validated ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.tables import TXN_COLUMNS

PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "BANK_TRANSFER", "DIGITAL_WALLET", "CRYPTO"]
TRANSACTION_TYPES = ["PURCHASE", "REFUND", "WITHDRAWAL", "DEPOSIT", "TRANSFER"]
STATUSES = ["PENDING", "APPROVED", "DECLINED", "BLOCKED", "UNDER_REVIEW"]


def base_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction id, the input of every detector.

    Rows without a user or an event time are left out.  Replays repeat an id, and
    copies need not agree; the copy that sorts first by its columns in table order
    (nulls last) is kept, so the choice does not depend on arrival order.  The
    ``row_number() = 1`` filter is planned with a per-task group limit before the
    shuffle on ``transaction_id``.
    """
    order = [F.col(c).asc_nulls_last() for c in TXN_COLUMNS]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return (txns.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                .withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == 1).drop("_rn"))


def event_seconds(col: str = "created_at"):
    """Epoch-millisecond event time truncated to whole seconds, as a long."""
    return F.floor(F.col(col) / 1000).cast("long")


def validation_rules() -> dict:
    """Ingest rules by name; a rule whose result is null fails."""
    c = F.col
    return {
        "transaction_id_not_null": c("transaction_id").isNotNull(),
        "user_id_not_null": c("user_id").isNotNull(),
        "created_at_not_null": c("created_at").isNotNull(),
        "currency_not_null": c("currency").isNotNull(),
        "amount_in_range": (c("amount") > 0) & (c("amount") < 1000000),
        "payment_method_valid": c("payment_method").isin(PAYMENT_METHODS),
        "transaction_type_valid": c("transaction_type").isin(TRANSACTION_TYPES),
        "status_valid": c("status").isin(STATUSES),
    }


def validate(df: DataFrame, rules: dict) -> DataFrame:
    """Add ``failed_rules``: the names of all rules a row fails (empty when it passes)."""
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(None)).otherwise(F.lit(name))
        for name, cond in rules.items()]))
    return df.withColumn("failed_rules", failed)


def ingest_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into (clean, quarantined).

    Clean rows keep the 15 columns unchanged plus ``event_time``; repeats are kept.
    Quarantined rows carry ``failed_rules``.
    """
    checked = validate(txns, validation_rules())
    clean = (checked.where(F.size("failed_rules") == 0).drop("failed_rules")
                    .withColumn("event_time", F.timestamp_millis(F.col("created_at"))))
    quarantine = checked.where(F.size("failed_rules") > 0)
    return clean, quarantine


def rule_failure_counts(quarantine: DataFrame) -> DataFrame:
    """Failure count per rule name."""
    return (quarantine.select(F.explode("failed_rules").alias("rule"))
                      .groupBy("rule").agg(F.count(F.lit(1)).alias("failures")))


# DuckDB statement of the base rows, the common input of the transaction checks.
BASE_TXNS_CTE = """
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY user_id NULLS LAST, merchant_id NULLS LAST, amount NULLS LAST, currency NULLS LAST,
               payment_method NULLS LAST, card_last_four NULLS LAST, transaction_type NULLS LAST,
               status NULLS LAST, ip_address NULLS LAST, device_id NULLS LAST, user_agent NULLS LAST,
               latitude NULLS LAST, longitude NULLS LAST, created_at NULLS LAST) AS rn
    FROM payment_txns
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
  WHERE rn = 1)"""

TRANSACTION_INGEST_SQL = """
SELECT *, make_timestamp(created_at * 1000) AS event_time
FROM payment_txns
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
  AND currency IS NOT NULL AND amount > 0 AND amount < 1000000
  AND payment_method IN ('CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', 'DIGITAL_WALLET', 'CRYPTO')
  AND transaction_type IN ('PURCHASE', 'REFUND', 'WITHDRAWAL', 'DEPOSIT', 'TRANSFER')
  AND status IN ('PENDING', 'APPROVED', 'DECLINED', 'BLOCKED', 'UNDER_REVIEW')
"""
