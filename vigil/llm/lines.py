"""Dropping lines that many documents repeat, with levelled runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vigil.llm.text import packed, read_table, unpacked
from vigil.session import storage_root


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """One 128-bit hash per line, of the line without white space at its ends and with
    A-Z in lower case; None for a line under ``min_chars`` code points."""
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars else None
            for k in keys]


class LineRuns:
    """An index of line hashes as sorted runs on levels.

    A run holds (line, n_docs, keeper): in how many documents of its batch the line
    stands, and the largest of their ids.  ``fanout`` runs of one level are compacted
    into one run of the next, so a line is rewritten a logarithmic number of times.
    Runs are checkpointed to the shared folder.
    """

    def __init__(self, min_docs: int = 3, fanout: int = 4):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run.repartition("line").sortWithinPartitions("line").checkpoint())
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("line")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))

    def repeated(self) -> DataFrame | None:
        """(line, keeper) of the lines that stand in ``min_docs`` documents or more."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select("line", "keeper") if runs else None

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (line, doc_id).  Batches come from the largest ids down, so a
        line that is already repeated has its final keeper, and only others are added."""
        own = keys.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        known = self.repeated()
        self._store(own if known is None else own.join(known.select("line"), "line", "left_anti"), 0)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """(doc_id, text, rest, n_lines, n_dropped) for every row of ``docs``; see ``packed``.

    A line of ``min_chars`` code points or more that stands in ``min_docs`` documents
    or more loses all its copies except those in the document with the largest id.  A
    null or empty text is one empty line and comes back empty.  Rows without a doc_id
    keep all lines and don't count; rows with the same doc_id count as one document.
    """
    storage_root(docs.sparkSession)

    def keyed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, lines, owner = batch.column("doc_id"), [], []
            for i, text in enumerate(batch.column("text")):
                found = {k for k in line_keys(text.as_py(), min_chars) if k}
                lines += found
                owner += [i] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), ids.take(pa.array(owner, pa.int64()))],
                                             ["line", "doc_id"])

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, counts, dropped = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                text, gone = text.as_py() or b"", gone.as_py()
                lines = text.split(b"\n")
                if gone:
                    gone = set(gone)
                    text = b"\n".join(kept := [x for x, k in zip(lines, line_keys(text, min_chars), strict=True) if k not in gone])
                texts.append(text)
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept) if gone else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()), batch.column("rest"),
                                              pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                                             ["doc_id", "text", "rest", "n_lines", "n_dropped"])

    rows = packed(docs).withColumn("text", F.col("text").cast("binary"))
    kind, rest = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "rest"))
    keys = (rows.where("doc_id is not null and text is not null").select("doc_id", "text")
                .mapInArrow(keyed, f"line binary, doc_id {kind}").distinct().checkpoint())
    cuts = keys.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    runs = LineRuns(min_docs)
    for top, bottom in zip(edges[:-1], edges[1:], strict=True):
        part = keys if top is None else keys.where(F.col("doc_id") <= top)
        runs.add(part if bottom is None else part.where(F.col("doc_id") > bottom))
    gone = (keys.join(runs.repeated(), "line").where("doc_id < keeper")
                .groupBy("doc_id").agg(F.collect_list("line").alias("gone")))
    return rows.join(gone, "doc_id", "left").select("doc_id", "text", "rest", "gone").mapInArrow(
        cut, f"doc_id {kind}, text binary, rest {rest}, n_lines long, n_dropped long")


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with the repeated lines taken out of its texts."""
    cut = drop_repeated_lines(docs, min_docs, min_chars)
    return unpacked(cut.withColumn("text", F.col("text").cast("string")), docs)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines does each document lose to other documents, and what is left?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
