"""Database extracts: incremental by a (timestamp, id) cursor, and full re-reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scoped_path
from vigil.tables import Tables


def after_cursor(df: DataFrame, ts_col: str, id_col: str, after_ts: dt.datetime, after_id: int) -> DataFrame:
    """Rows strictly after the cursor in (timestamp, id) order; a null timestamp
    never qualifies.  The predicate reaches the parquet or JDBC scan."""
    ts, i = F.col(ts_col), F.col(id_col)
    return df.where((ts > F.lit(after_ts)) | ((ts == F.lit(after_ts)) & (i > F.lit(after_id))))


def next_cursor(rows: DataFrame, ts_col: str, id_col: str, after_ts: dt.datetime, after_id: int) -> DataFrame:
    """One-row cursor: the greatest (timestamp, id) returned, or the old cursor."""
    top = rows.agg(F.max(F.struct(F.col(ts_col).alias("after_ts"), F.col(id_col).cast("long").alias("after_id")))
                   .alias("c"))
    return top.select(F.coalesce(F.col("c"), F.struct(F.lit(after_ts).alias("after_ts"),
                                                      F.lit(after_id).cast("long").alias("after_id"))).alias("c")) \
              .select("c.*")


def incremental_extract(spark: SparkSession, df: DataFrame, name: str, ts_col: str, id_col: str,
                        cursor: tuple[dt.datetime, int] | None, default: tuple[dt.datetime, int],
                        resume: bool = False, tables_dir: str = "") -> DataFrame:
    """Rows after the cursor; the advanced cursor is stored for the next run.

    The rows are stored first and the cursor follows from what was stored, so a run
    that fails loses nothing and rows that arrive meanwhile wait for the next one.

    With ``resume`` the stored cursor of ``name`` is used when one exists, so a
    restart continues where the last run ended without loss or repeat.
    """
    from vigil.sinks.tables import commit_version, load_cursor, store_cursor
    root = scoped_path(spark, tables_dir, "cursors", name)
    if cursor is None and resume:
        stored = load_cursor(spark, root)
        row = stored.first() if stored is not None else None
        cursor = (row.after_ts, row.after_id) if row is not None else None
    after_ts, after_id = cursor or default
    new = commit_version(spark, after_cursor(df, ts_col, id_col, after_ts, after_id), scoped_path(spark, tables_dir, "extracts", name))
    rows = spark.read.schema(df.schema).parquet(new)
    store_cursor(spark, root, next_cursor(rows, ts_col, id_col, after_ts, after_id))
    return rows


UTC = dt.timezone.utc


def payment_method_extract_job(spark: SparkSession, tables_dir: str, cursor=None, resume: bool = False) -> DataFrame:
    return incremental_extract(spark, Tables(spark, tables_dir).payment_methods, "payment_methods", "created_at",
                               "payment_method_id", cursor, (dt.datetime(2026, 2, 1, tzinfo=UTC), 0), resume,
                               tables_dir)


def merchant_extract_job(spark: SparkSession, tables_dir: str, cursor=None, resume: bool = False) -> DataFrame:
    return incremental_extract(spark, Tables(spark, tables_dir).merchant_info, "merchant_info", "created_at",
                               "merchant_id", cursor, (dt.datetime(2024, 1, 1, tzinfo=UTC), 0), resume,
                               tables_dir)


def db_incremental_extract_job(spark: SparkSession, tables_dir: str, cursor=None, resume: bool = False) -> DataFrame:
    return incremental_extract(spark, Tables(spark, tables_dir).db_txns, "db_txns", "created_at",
                               "transaction_id", cursor, (dt.datetime(2026, 2, 16, tzinfo=UTC), 0), resume,
                               tables_dir)


def unprocessed_rows(df: DataFrame, flag_col: str = "processed_flag", flag: str = "N") -> DataFrame:
    """Full re-read of rows still flagged unprocessed (exact text)."""
    return df.where(F.col(flag_col) == flag)


def legacy_bulk_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unprocessed_rows(Tables(spark, tables_dir).db_txns)


# DuckDB statements of the extracts at their default cursors.
PAYMENT_METHOD_EXTRACT_SQL = """
SELECT * FROM payment_methods WHERE created_at > TIMESTAMPTZ '2026-02-01 00:00:00+00'
  OR (created_at = TIMESTAMPTZ '2026-02-01 00:00:00+00' AND payment_method_id > 0)"""
MERCHANT_EXTRACT_SQL = """
SELECT * FROM merchant_info WHERE created_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'
  OR (created_at = TIMESTAMPTZ '2024-01-01 00:00:00+00' AND merchant_id > 0)"""
DB_INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM db_txns WHERE created_at > TIMESTAMPTZ '2026-02-16 00:00:00+00'
  OR (created_at = TIMESTAMPTZ '2026-02-16 00:00:00+00' AND transaction_id > 0)"""
LEGACY_BULK_EXTRACT_SQL = "SELECT * FROM db_txns WHERE processed_flag = 'N'"
