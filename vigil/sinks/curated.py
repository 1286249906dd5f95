"""Curated inputs: derived tables (deduplicated transactions, decoded orders) built
once per version of their sources and shared by every job that needs them.

The detectors all start from the same cleaned inputs.  Building them once and
reading the stored copy lets each job read only the columns and rows it uses
(parquet pruning and pushdown) instead of repeating the dedup shuffle of whole
rows.  A copy is keyed by a fingerprint of its source files (paths, sizes,
modification times), so new or rewritten source files give a new copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigil.session import store_path


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    from vigil.sinks.tables import _fs
    h = hashlib.sha256()
    for p in paths:
        fs, hp = _fs(spark, p)
        if not fs.exists(hp):
            h.update(f"{p}:missing".encode())
            continue
        it = fs.listFiles(hp, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()[:24]


def curated(spark: SparkSession, name: str, sources: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The stored copy of ``build()`` for the current version of ``sources``,
    written on first use."""
    from vigil.sinks.tables import commit_version, read_latest
    root = store_path(spark, "curated", name, fingerprint(spark, sources))
    df = build()
    existing = read_latest(spark, root, like=df)
    if existing is not None:
        return existing
    path = commit_version(spark, df, root)
    return spark.read.schema(df.schema).parquet(path)
