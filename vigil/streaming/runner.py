"""Running Structured Streaming jobs to completion and idempotent micro-batch sinks."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.session import table_path
from vigil.tables import SCHEMAS

BATCH_COLUMN = "batch_id"
Keep = Callable[[DataFrame], DataFrame]

#: Keyed state lies on the executors' disks, not in their memory, and each micro-batch
#: uploads only its changes.  A stream keeps the store with which it was first started.
#: Each partition of each stateful step has a store of its own, and one that reserves disk
#: ahead takes over 4 MB also for a few rows, so stores take only what they hold.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path a file stream can watch for one table: its folder, or, when the table
    is a single file, a glob that matches exactly that file (a stream needs a
    folder or a pattern)."""
    from vigil.sinks.tables import _fs
    p = table_path(tables_dir, name)
    fs, hp = _fs(spark, p)
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return p
    return p[:-1] + "[" + p[-1] + "]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Typed file stream of a raw table under its declared schema.  Where the session names
    no state store, its streams keep their state in RocksDB."""
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, tables_dir, name))


def batch_folder_writer(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch attempt to a new folder
    ``batch_id=<n>/attempt=<time>-<id>``.  Readers take the latest complete
    attempt of every batch, so a replayed batch (after a failure or restart)
    replaces its earlier output without anything being deleted, and the output
    holds every batch exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id) if transform else batch, root, batch_id)
    return write


def write_batch(out: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt of a micro-batch's output, and return its folder."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{BATCH_COLUMN}={batch_id:012d}/attempt={attempt}"
    out.write.mode("error").parquet(path)
    return path


@contextmanager
def batch_steps(spark: SparkSession, root: str, batch_id: int) -> Iterator[Keep]:
    """A function that stores rows on the way to a micro-batch's output and reads them back.
    Steps that share such rows don't work them out again, and the disk holds the shuffles of
    one step at a time; see :func:`shuffles_released`.  The stored rows go when the block ends."""
    from vigil.sinks.tables import _fs
    made: list[str] = []

    def keep(df: DataFrame) -> DataFrame:
        made.append(write_batch(df, root, batch_id))
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            fs, folder = _fs(spark, path)
            fs.delete(folder, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block remove the shuffle files of each query in a micro-batch
    as soon as it has ended, rather than at some later garbage collection."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def batch_paths(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The latest complete attempt folder of every micro-batch under ``root``, or only
    of those with a smaller id than ``before``."""
    from vigil.sinks.tables import exists, list_dirs
    paths = []
    for b in sorted(list_dirs(spark, root)):
        if not b.startswith(f"{BATCH_COLUMN}=") or before is not None and int(b.split("=")[1]) >= before:
            continue
        done = [a for a in sorted(list_dirs(spark, f"{root}/{b}"))
                if a.startswith("attempt=") and exists(spark, f"{root}/{b}/{a}/_SUCCESS")]
        if done:
            paths.append(f"{root}/{b}/{done[-1]}")
    return paths


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame:
    """All micro-batch outputs under ``root`` as one table; see :func:`batch_paths`."""
    paths = batch_paths(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def start_available(writer, checkpoint: str) -> StreamingQuery:
    """Start to process everything available now, in as many micro-batches as the source
    limits ask for; progress is kept in ``checkpoint``."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; see :func:`start_available`."""
    start_available(writer, checkpoint).awaitTermination()


def to_event_time(ms_col: str = "created_at") -> F.Column:
    return F.timestamp_millis(F.col(ms_col))
