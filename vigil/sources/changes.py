"""Change feeds: the customer database change log and profile documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scoped_path
from vigil.tables import Tables

CUSTOMER_FIELDS = ["full_name", "email", "kyc_status", "country", "updated_at"]


def customer_changes(cdc: DataFrame) -> DataFrame:
    """Change rows as new-row state keyed by customer: tombstones (null op) are
    dropped, deletes are flagged, the after image is flattened."""
    return cdc.where(F.col("op").isNotNull()).select(
        "customer_id", *[F.col(f"after.{f}").alias(f) for f in CUSTOMER_FIELDS], "log_pos",
        (F.col("op") == "d").alias("_is_delete"))


def customer_state(cdc: DataFrame) -> DataFrame:
    """Current customer table: per key the change with the greatest log position,
    absent when that change is a delete."""
    ch = customer_changes(cdc)
    last = ch.groupBy("customer_id").agg(F.max_by(F.struct(*CUSTOMER_FIELDS, "log_pos", "_is_delete"),
                                                  "log_pos").alias("_c"))
    return last.where(~F.col("_c._is_delete")).select("customer_id", *[F.col(f"_c.{f}").alias(f) for f in
                                                                      CUSTOMER_FIELDS], F.col("_c.log_pos"))


def customer_state_merge_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the change log into the customer state table by log position; deletes
    stay as tombstones in storage so late, older changes cannot bring a key back."""
    from vigil.sinks.tables import upsert
    ch = customer_changes(Tables(spark, tables_dir).customer_cdc).withColumnRenamed("_is_delete", "_d")
    return upsert(spark, ch, root or scoped_path(spark, tables_dir, "customers"), ["customer_id"],
                  seq=[F.col("log_pos")], deleted=F.col("_d")).drop("_d")


REQUIRED_PROFILE_FIELDS = ["account_age_days", "country", "preferred_currency", "risk_score", "total_amount_lifetime",
                           "total_transactions", "updated_at", "user_id"]
PROFILE_OUTPUT = ["change_id", "user_id", "email", "phone", "account_age_days", "kyc_verified", "risk_score", "country",
                  "preferred_currency", "total_transactions", "total_amount_lifetime", "last_login_at", "updated_at"]


PROFILE_SCHEMA = ("change_id STRING, user_id BIGINT, email STRING, phone STRING, account_age_days INT, "
                  "kyc_verified BOOLEAN, risk_score INT, country STRING, preferred_currency STRING, "
                  "total_transactions INT, total_amount_lifetime DECIMAL(15,2), last_login_at BIGINT, updated_at BIGINT")


def conform_profiles(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) profile documents under the current schema: KYC
    defaults to false, optional fields stay null, a missing required field
    rejects the document with the sorted list of missing names."""
    from pyspark.sql.types import StructType

    from vigil.functions.schema import conform
    from vigil.plans.lookups import profile_documents
    accepted, rejected = conform(profile_documents(changes), StructType.fromDDL(PROFILE_SCHEMA),
                                 defaults={"kyc_verified": False}, required=REQUIRED_PROFILE_FIELDS)
    return accepted.select(*PROFILE_OUTPUT), rejected.select("change_id", "user_id", "missing_fields")


def profile_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform profile documents; rejected ones are kept with their missing fields."""
    from vigil.sinks.tables import commit_version
    accepted, rejected = conform_profiles(Tables(spark, tables_dir).profile_changes)
    commit_version(spark, rejected, scoped_path(spark, tables_dir, "rejected", "profiles"))
    return accepted


# DuckDB statements of the change-feed results.
CUSTOMER_STATE_MERGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY log_pos DESC) AS rn
  FROM customer_cdc WHERE op IS NOT NULL)
SELECT customer_id, after.full_name, after.email, after.kyc_status, after.country, after.updated_at, log_pos
FROM ranked WHERE rn = 1 AND op <> 'd'"""

PROFILE_CONFORM_SQL = """
SELECT change_id, user_id, full_document.email, full_document.phone, full_document.account_age_days,
  coalesce(full_document.kyc_verified, false) AS kyc_verified, full_document.risk_score, full_document.country,
  full_document.preferred_currency, full_document.total_transactions, full_document.total_amount_lifetime,
  full_document.last_login_at, full_document.updated_at
FROM profile_changes
WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL AND user_id IS NOT NULL
  AND full_document.account_age_days IS NOT NULL AND full_document.risk_score IS NOT NULL
  AND full_document.country IS NOT NULL AND full_document.preferred_currency IS NOT NULL
  AND full_document.total_transactions IS NOT NULL AND full_document.total_amount_lifetime IS NOT NULL
  AND full_document.updated_at IS NOT NULL"""
