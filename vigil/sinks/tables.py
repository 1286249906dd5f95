"""Keyed tables on plain parquet: versioned snapshots, upserts with tombstones, cursors.

No MERGE-capable table format is assumed.  Every commit writes a complete new
version folder ``v=<n>`` and is visible once its ``_SUCCESS`` marker exists, so a
reader never sees a half-written table and a path being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import store_path


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("v="):
            out.append((int(name[2:]), exists(spark, f"{root}/{name}/_SUCCESS")))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v, done in _versions(spark, root) if done]


def next_version_path(spark: SparkSession, root: str) -> str:
    """A version folder that does not exist yet, after every earlier attempt
    (complete or not), so nothing is ever written over."""
    versions = _versions(spark, root)
    return f"{root}/v={(versions[-1][0] + 1 if versions else 1):06d}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/v={versions[-1]:06d}" if versions else None


def commit_version(spark: SparkSession, df: DataFrame, root: str,
                   partition_by: Sequence[str] = ()) -> str:
    path = next_version_path(spark, root)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, like: DataFrame | None = None) -> DataFrame | None:
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def upsert(spark: SparkSession, changes: DataFrame, root: str, keys: Sequence[str],
           seq: Sequence[Column] | None = None, deleted: Column | None = None) -> DataFrame:
    """Merge ``changes`` into the keyed table at ``root`` and return its live rows.

    Per key the row with the greatest ``seq`` wins, existing rows winning ties, so
    replaying the same or older changes leaves the table unchanged.  Without
    ``seq`` the newest changes replace existing rows.  Rows flagged by ``deleted``
    stay in the table as tombstones, so a late older change cannot resurrect a
    deleted key, and are hidden from the result.
    """
    marked = changes.withColumn("_deleted", deleted if deleted is not None else F.lit(False))
    existing = read_latest(spark, root, like=marked)
    if existing is None:
        merged = marked
        if seq is not None:
            merged = _latest(merged, keys, seq)
    elif seq is None:
        merged = existing.join(marked.select(*keys).distinct(), list(keys), "left_anti").unionByName(marked)
    else:
        tagged = existing.withColumn("_old", F.lit(1)).unionByName(marked.withColumn("_old", F.lit(0)))
        merged = _latest(tagged, keys, [*seq, F.col("_old")]).drop("_old")
    path = commit_version(spark, merged, root)
    return spark.read.schema(marked.schema).parquet(path).where(~F.col("_deleted")).drop("_deleted")


def _latest(df: DataFrame, keys: Sequence[str], seq: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in seq])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def replace_snapshot(spark: SparkSession, snapshot: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store a freshly computed table in place of the one before, and return what is
    stored; rows that left the snapshot are gone."""
    path = commit_version(spark, snapshot, root or store_path(spark, name))
    return spark.read.schema(snapshot.schema).parquet(path)


def store_cursor(spark: SparkSession, root: str, cursor: DataFrame) -> None:
    """Persist a one-row cursor as a new committed version."""
    commit_version(spark, cursor.coalesce(1), root)


def load_cursor(spark: SparkSession, root: str) -> DataFrame | None:
    return read_latest(spark, root)
