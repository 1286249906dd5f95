"""Enrichment: transactions joined to the current profile, device reputation and
running velocity, and the point-in-time variant for backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.windows import asof_latest
from vigil.plans.lookups import DEVICE_FIELDS, profile_documents
from vigil.plans.velocity import RUNNING_COLUMNS, running_velocity
from vigil.tables import Tables

PROFILE_COLUMNS = ["account_age_days", "kyc_verified", "risk_score", "country", "total_transactions",
                   "total_amount_lifetime"]
DEVICE_COLUMNS = ["is_vpn", "is_proxy", "is_tor", "risk_level"]
BASE_COLUMNS = ["transaction_id", "user_id", "merchant_id", "amount", "card_last_four", "ip_address",
                "device_id", "created_at"]


def join_device(txns: DataFrame, devices: DataFrame, cols=DEVICE_COLUMNS) -> DataFrame:
    """Left join on ``device_id``; rows without a device skip the shuffle, so the
    null key never piles up in one partition."""
    dev = devices.select("device_id", *cols)
    known = txns.where(F.col("device_id").isNotNull()).join(dev, "device_id", "left")
    unknown = txns.where(F.col("device_id").isNull()).select(
        "*", *[F.lit(None).cast(devices.schema[c].dataType).alias(c) for c in cols])
    return known.unionByName(unknown)


def join_profile(txns: DataFrame, profiles: DataFrame, cols=PROFILE_COLUMNS) -> DataFrame:
    """Left join of the profile snapshot (one row per user) on ``user_id``.

    The snapshot grows with users, so the join is left to the planner: adaptive
    execution broadcasts it when its measured size is small and otherwise splits a
    hot user's partition of the transaction side.
    """
    return txns.join(profiles.select("user_id", *cols), "user_id", "left")


def enrich(base: DataFrame, profiles: DataFrame, devices: DataFrame) -> DataFrame:
    """Every transaction with the current profile, device reputation and running
    velocity; no transaction is dropped or repeated."""
    running = running_velocity(base)
    out = join_device(join_profile(running, profiles), devices)
    return out.select(*BASE_COLUMNS, *PROFILE_COLUMNS, *DEVICE_COLUMNS, *RUNNING_COLUMNS)


def point_in_time(base: DataFrame, changes: DataFrame, prints: DataFrame,
                  slice_ms: int = 24 * 3600 * 1000) -> DataFrame:
    """As :func:`enrich`, with profile and device values as they stood at each
    transaction's time: each field the latest non-null value among versions with
    ``updated_at`` (profiles) or ``last_seen_at`` (devices) at or before
    ``created_at``.  Later versions never affect a row."""
    running = running_velocity(base)
    docs = profile_documents(changes).where(F.col("updated_at").isNotNull())
    prof = asof_latest(
        running, docs, keys=["user_id"], query_time="created_at", version_time="updated_at",
        version_order=["updated_at", "cluster_time", "change_id"], fields=PROFILE_COLUMNS,
        slice_len=slice_ms)
    recs = prints.where(F.col("last_seen_at").isNotNull())
    dev_fields = [c for c in DEVICE_FIELDS if c != "user_id"]
    known = asof_latest(
        prof.where(F.col("device_id").isNotNull()), recs, keys=["device_id"], query_time="created_at",
        version_time="last_seen_at", version_order=["last_seen_at"], fields=dev_fields,
        slice_len=slice_ms)
    unknown = prof.where(F.col("device_id").isNull()).select(
        "*", *[F.lit(None).cast(prints.schema[c].dataType).alias(c) for c in dev_fields])
    out = known.unionByName(unknown)
    return out.select("transaction_id", "user_id", "amount", "device_id", "created_at",
                      *PROFILE_COLUMNS, *DEVICE_COLUMNS, *RUNNING_COLUMNS)


def enriched_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrich(t.base_txns, t.profiles, t.devices)


def point_in_time_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return point_in_time(t.base_txns, t.profile_changes, t.device_prints)


def _oracles() -> tuple[str, str]:
    from vigil.plans.lookups import DEVICE_REPUTATION_CTE, PROFILE_SNAPSHOT_CTE
    from vigil.plans.velocity import RUNNING_VELOCITY_CTE
    from vigil.sources.transactions import BASE_TXNS_CTE
    running_cols = ", ".join(RUNNING_COLUMNS)
    enriched = (BASE_TXNS_CTE + RUNNING_VELOCITY_CTE + "," + PROFILE_SNAPSHOT_CTE + ","
                + DEVICE_REPUTATION_CTE + f""",
enriched AS (
SELECT r.transaction_id, r.user_id, r.merchant_id, r.amount, r.card_last_four, r.ip_address, r.device_id,
       r.created_at, p.account_age_days, p.kyc_verified, p.risk_score, p.country, p.total_transactions,
       p.total_amount_lifetime, d.is_vpn, d.is_proxy, d.is_tor, d.risk_level, {running_cols}
FROM running r LEFT JOIN profile_snapshot p ON p.user_id = r.user_id
LEFT JOIN device_reputation d ON d.device_id = r.device_id)""")
    prof = ",\n    ".join(
        f"last(d.{f} ORDER BY d.updated_at, d.cluster_time, d.change_id) FILTER (WHERE d.{f} IS NOT NULL) AS {f}"
        for f in PROFILE_COLUMNS)
    dev = ",\n    ".join(
        f"last(p.{f} ORDER BY p.last_seen_at, p.{f}) FILTER (WHERE p.{f} IS NOT NULL) AS {f}"
        for f in DEVICE_COLUMNS)
    pit = ("WITH " + BASE_TXNS_CTE + RUNNING_VELOCITY_CTE + f""",
docs AS (
  SELECT change_id, cluster_time, user_id, full_document.* FROM profile_changes
  WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL),
prof AS (
  SELECT b.transaction_id, {prof}
  FROM base b LEFT JOIN docs d ON d.user_id = b.user_id AND d.updated_at <= b.created_at
  GROUP BY b.transaction_id),
dev AS (
  SELECT b.transaction_id, {dev}
  FROM base b LEFT JOIN device_prints p ON p.device_id = b.device_id AND p.last_seen_at <= b.created_at
  GROUP BY b.transaction_id)
SELECT r.transaction_id, r.user_id, r.amount, r.device_id, r.created_at,
       {", ".join("prof." + c for c in PROFILE_COLUMNS)}, {", ".join("dev." + c for c in DEVICE_COLUMNS)},
       {running_cols}
FROM running r JOIN prof USING (transaction_id) JOIN dev USING (transaction_id)""")
    return enriched, pit


# DuckDB statements of current and point-in-time enrichment.
ENRICHED_CTE, POINT_IN_TIME_ENRICHMENT_SQL = _oracles()
ENRICHED_TRANSACTIONS_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"
