"""File sinks: JSON event records and the partitioned parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import store_path


def write_json_records(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as JSON lines with null fields kept, as a new committed version
    under ``root`` (default: the store's ``name`` folder), and return it read back
    under the same schema."""
    from vigil.sinks.tables import next_version_path
    target = root or store_path(spark, "events", name)
    path = next_version_path(spark, target)
    df.write.mode("error").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(df.schema).json(path)


def to_json_text(df: DataFrame) -> F.Column:
    """The whole row as one JSON object with nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def write_lake(spark: SparkSession, df: DataFrame, root: str, time_ms_col: str,
               max_records_per_file: int = 10000) -> str:
    """Write snappy parquet under ``year=/month=/day=/hour=`` of a millisecond event time
    (UTC), at most ``max_records_per_file`` rows per file, and return its folder.

    Each call commits a complete new version, and readers take the latest, so writing a
    batch again never duplicates rows or disturbs a reader.  Small hours share a task, and
    adaptive execution deals out an hour that is larger than a partition should be.
    """
    from vigil.sinks.tables import next_version_path
    hours = ["year", "month", "day", "hour"]
    ts = F.timestamp_millis(F.col(time_ms_col))
    parts = df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts)})
    path = next_version_path(spark, root)
    (parts.hint("rebalance", *hours).write.mode("error").option("compression", "snappy")
          .option("maxRecordsPerFile", max_records_per_file).partitionBy(*hours).parquet(path))
    return path
