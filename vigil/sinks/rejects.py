"""Keeping what a decoder rejects, and how much it was, in the pass that stores the rest."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.sinks.tables import commit_version, next_version_path, read_latest

REASON = "reason"


def store_checked(spark: SparkSession, checked: DataFrame, root: str) -> DataFrame:
    """Store rows whose ``reason`` is null apart from rejected ones, and return the former
    without it.  :func:`rejects` and :func:`reject_counts` read back the others."""
    seen, path = Observation(), next_version_path(spark, f"{root}/rows")
    counted = checked.observe(seen, F.count(F.lit(1)).alias("total"), F.count(REASON).alias("rejected"))
    counted.withColumn("_rejected", F.col(REASON).isNotNull()).write.mode("error").partitionBy("_rejected").parquet(path)
    counts = spark.createDataFrame([(path, checked.schema.json(), seen.get["total"], seen.get["rejected"])],
                                   "folder string, columns string, total long, rejected long")
    commit_version(spark, counts.coalesce(1), f"{root}/counts")
    return _rows(spark, path, checked.schema, False).drop(REASON)


def _rows(spark: SparkSession, path: str, schema: StructType, rejected: bool) -> DataFrame:
    typed = spark.read.schema(StructType([*schema.fields]).add("_rejected", "boolean")).parquet(path)
    return typed.where(F.col("_rejected") == rejected).drop("_rejected")


def reject_counts(spark: SparkSession, root: str) -> tuple[int, int]:
    """(rows, rejected rows) of the latest pass."""
    last = read_latest(spark, f"{root}/counts").first()
    return last.total, last.rejected


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the latest pass rejected, each with its reason."""
    last = read_latest(spark, f"{root}/counts").first()
    return _rows(spark, last.folder, StructType.fromJson(json.loads(last.columns)), True)
