"""Spark session and shared storage helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "vigil", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes (snapshots, archives, cursors).

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``).  Only a local
    session without one gets a fresh private folder, so tests and laptops work; a
    cluster session without the setting is an error, as a node-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vigil jobs")
    root = tempfile.mkdtemp(prefix="vigil-store-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path under the shared store for one named output."""
    return "/".join([storage_root(spark), "vigil", *parts])


def scoped_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Path under the shared store for an output derived from one folder of
    tables, so results of different datasets never mix in one store."""
    import hashlib
    key = os.path.basename(os.path.normpath(tables_dir)) + "-" + hashlib.sha256(
        os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return store_path(spark, "data", key, *parts)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
