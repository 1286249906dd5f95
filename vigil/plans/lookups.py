"""Lookup tables: current profile per user and current reputation per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.latest import latest_values, nulls_first
from vigil.session import scoped_path
from vigil.tables import Tables

PROFILE_FIELDS = ["email", "phone", "account_age_days", "kyc_verified", "risk_score", "country",
                  "preferred_currency", "total_transactions", "total_amount_lifetime", "last_login_at"]
DOCUMENT_OPS = ["insert", "update", "replace"]


def profile_documents(changes: DataFrame) -> DataFrame:
    """Insert, update and replace events that carry a document, flattened."""
    return (changes.where(F.col("operation_type").isin(DOCUMENT_OPS) & F.col("full_document").isNotNull())
                   .select("change_id", "cluster_time", "user_id", "full_document.*"))


def _profile_order():
    return [*nulls_first(F.col("updated_at")), F.col("cluster_time"), F.col("change_id")]


def profile_state(docs: DataFrame) -> DataFrame:
    """Mergeable form of the snapshot: per user and field the (order, value) of its
    latest non-null version, plus the greatest ``updated_at``.  Merging two states
    is the same aggregate again, so it is associative, commutative and idempotent:
    a stream can fold micro-batches into it in any order and replay them safely."""
    parts = [o.alias(f"_o{i}") for i, o in enumerate(_profile_order())]
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(*parts, F.col(f).alias("_v")))).alias(f)
            for f in PROFILE_FIELDS]
    return docs.groupBy("user_id").agg(*aggs, F.max("updated_at").alias("updated_at"))


def merge_profile_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("user_id").agg(*[F.max(f).alias(f) for f in PROFILE_FIELDS],
                                                    F.max("updated_at").alias("updated_at"))


def finish_profile_state(state: DataFrame) -> DataFrame:
    return state.select("user_id", *[F.col(f).getField("_v").alias(f) for f in PROFILE_FIELDS], "updated_at")


def profile_snapshot(changes: DataFrame) -> DataFrame:
    """Current profile per user: each field's latest non-null value.

    Versions are ordered by the document's ``updated_at`` (nulls first), then the
    change's arrival time and id; deletes are ignored.  Values are copied as given.
    """
    return finish_profile_state(profile_state(profile_documents(changes)))


DEVICE_FIELDS = ["user_id", "is_vpn", "is_proxy", "is_tor", "risk_level"]


def device_reputation(prints: DataFrame) -> DataFrame:
    """Current reputation per device from its fingerprint records.

    Records are ordered by ``last_seen_at`` (nulls first); each field takes its latest
    non-null value, the greatest value winning among records seen at the same time.
    """
    order = nulls_first(F.col("last_seen_at"))
    return latest_values(prints, ["device_id"], order, DEVICE_FIELDS,
                         extra=[F.max("last_seen_at").alias("last_seen_at")])


def profile_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.sinks.tables import replace_snapshot
    snap = Tables(spark, tables_dir).profiles
    return replace_snapshot(spark, snap, "profile_snapshot",
                            root=scoped_path(spark, tables_dir, "profile_snapshot"))


def device_reputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).devices


# DuckDB statements of the two lookups, written as ordered last-non-null windows.
PROFILE_SNAPSHOT_CTE = """
profile_docs AS (
  SELECT change_id, cluster_time, user_id, full_document.* FROM profile_changes
  WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL),
profile_snapshot AS (
  SELECT DISTINCT user_id,
    """ + ",\n    ".join(
    f"last_value({f} IGNORE NULLS) OVER w AS {f}" for f in PROFILE_FIELDS) + """,
    max(updated_at) OVER w AS updated_at
  FROM profile_docs
  WINDOW w AS (PARTITION BY user_id ORDER BY updated_at NULLS FIRST, cluster_time, change_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

PROFILE_SNAPSHOT_SQL = "WITH " + PROFILE_SNAPSHOT_CTE + "\nSELECT * FROM profile_snapshot"

DEVICE_REPUTATION_CTE = """
device_reputation AS (
  SELECT DISTINCT device_id,
    """ + ",\n    ".join(
    f"last_value({f} IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY last_seen_at NULLS FIRST, {f} NULLS FIRST "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {f}" for f in DEVICE_FIELDS) + """,
    max(last_seen_at) OVER (PARTITION BY device_id) AS last_seen_at
  FROM device_prints)"""

DEVICE_REPUTATION_SQL = "WITH " + DEVICE_REPUTATION_CTE + "\nSELECT * FROM device_reputation"
