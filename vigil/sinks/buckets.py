"""Keyed tables in buckets, for streams that revise some of their rows again and again.

Rows lie in buckets by the hash of their key.  A commit reads and writes only the buckets
whose keys it changes, into a new folder, and then stores a list of where each bucket now
lies.  The list also holds the id of the micro-batch, so a batch that runs again after its
commit changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sinks.tables import commit_version, list_dirs, next_version_path, read_latest

BUCKET = "_bucket"


class BucketTable:
    """A table of one row per key under ``root``, with ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root, list(keys), buckets

    def _places(self) -> tuple[dict[int, str], int]:
        """The folder of each bucket, and the last micro-batch committed."""
        listed = read_latest(self.spark, f"{self.root}/places")
        rows = listed.collect() if listed else []  # one row per bucket
        return {r.bucket: r.folder for r in rows}, max((r.batch_id for r in rows), default=-1)

    def read(self) -> DataFrame | None:
        """All rows; None before the first commit."""
        folders, _ = self._places()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Put in ``changes``: ``merged`` makes one row per key of the old and new rows of
        the changed buckets.  The first commit has no old rows to look for, so it goes through
        its rows only once."""
        folders, done = self._places()
        if batch_id <= done:
            return
        if not folders:
            self._commit(merged(changes), self.buckets, {}, batch_id)
            return
        changes = changes.persist()
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        if touched:
            old = [folders[b] for b in touched if b in folders]
            rows = changes.unionByName(self.spark.read.schema(changes.schema).parquet(*old)) if old else changes
            self._commit(merged(rows), len(touched), folders, batch_id)
        changes.unpersist()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _commit(self, rows: DataFrame, tasks: int, folders: dict[int, str], batch_id: int) -> None:
        """Store whole buckets, and list them in place of their old folders."""
        path = next_version_path(self.spark, f"{self.root}/rows")
        rows.withColumn(BUCKET, self._bucket()).repartition(tasks, BUCKET).write.mode("error").partitionBy(BUCKET).parquet(path)
        written = [name for name in list_dirs(self.spark, path) if name.startswith(f"{BUCKET}=")]
        if not written:
            return
        folders = folders | {int(name.split("=")[1]): f"{path}/{name}" for name in written}
        places = [(b, folder, batch_id) for b, folder in sorted(folders.items())]
        commit_version(self.spark, self.spark.createDataFrame(places, "bucket int, folder string, batch_id long").coalesce(1), f"{self.root}/places")
