"""Removing long passages that documents repeat, through a de Bruijn graph of words.

Each window of consecutive words is an edge of the graph.  Neighbouring edges that share
their least word group, the minimizer, travel together, and equal edges always have equal
minimizers, so all places of an edge meet in one partition.  Edges of a frequent minimizer
travel alone and are also dealt by their own hash.  There each edge is traced to
its first place; edges that follow each other both here and there are compacted into
paths, first within a partition and then across partitions.  Both coordinates of a path
have to advance together, so a path is one repeated passage with one source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.text import mixed, packed, read_table, sums_of_runs, text_blocks

#: Words per minimizer.
GROUP = 8

#: Bytes kept of each edge's hash.  Edges are compared only where their minimizers are equal.
EDGE_BYTES = 6

#: Frequent minimizers are found in one of so many texts.
SAMPLED = 16

#: The edges of a frequent minimizer are dealt into so many parts.
PARTS = 4096

_GROUPS, _EDGES, _RUNS = 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3

_PLACES = ["minimizer", "doc_id", "version", "start", "edges", "n", "source_id", "source_start"]


def edge_runs(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Edges of several texts, in runs with the same minimizer: the hashes of all edges,
    and of each run its first edge, minimizer, row and start within the text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(row[: max(0, len(words) - window + 1)] == row[window - 1:]) if len(words) >= window else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(words) - GROUP + 1)
    groups = sums_of_runs(words, at, at + GROUP, _GROUPS)
    least = starts + np.lib.stride_tricks.sliding_window_view(groups, window - GROUP + 1)[starts].argmin(1)
    cut = np.concatenate(([0], np.flatnonzero((np.diff(least) != 0) | (np.diff(starts) != 1)) + 1))
    own = row[starts[cut]]
    return (sums_of_runs(words, starts, starts + window, _EDGES), cut, groups[least[cut]].view(np.int64), own, starts[cut] - first[own])


def _placed(batch: pa.RecordBatch, window: int, frequent: np.ndarray) -> pa.RecordBatch:
    """The edge runs of a batch of documents.  A run that an earlier document of the
    batch holds as a whole already has its source, so copies don't pile up later.  Other
    runs with a ``frequent`` minimizer are cut into their edges."""
    parts, row, edges = [], 0, 0
    for block in text_blocks(batch.column("text")):
        found = edge_runs(block.words, block.first, window)
        parts.append((found[0], found[1] + edges, found[2], found[3] + block.row, found[4]))
        edges += len(found[0])
    edge, cut, least, row, start = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 5
    ends = np.append(cut, len(edge))[1:].astype(np.int64)
    ids, version = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "version"))
    same = sums_of_runs(edge.astype(np.uint64), cut, ends, _RUNS)
    order = np.lexsort((start, ids[row], same, least))
    new = np.ones(len(order), bool)
    new[1:] = (same[order][1:] != same[order][:-1]) | (least[order][1:] != least[order][:-1])
    source = np.zeros(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = (ids[row] != ids[row[source]]) | (start != start[source])
    source_id, source_start = ids[row[source]], start[source]
    often = ~later & np.isin(least, frequent)
    if often.any():
        n = np.where(often, ends - cut, 1)
        run = np.repeat(np.arange(len(cut)), n)
        step = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        row, start, later, source_id, source_start = row[run], start[run] + step, later[run], source_id[run], source_start[run]
        cut, ends = cut[run] + step, np.where(often[run], cut[run] + step + 1, ends[run])
        part = mixed(least[run].view(np.uint64) + edge[cut].astype(np.uint64) % np.uint64(PARTS) + np.uint64(1))
        least = np.where(often[run], part.view(np.int64), least[run])
    size = np.where(later, 0, ends - cut)
    kept = np.repeat(~later, ends - cut)
    data = np.ascontiguousarray(edge.astype("<u8")[kept].view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES])
    at = np.concatenate(([0], np.cumsum(size) * EDGE_BYTES))
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())
    spread = np.where(later, sums_of_runs(row.astype(np.uint64), np.arange(len(row)), np.arange(len(row)) + 1, _RUNS).view(np.int64), least)
    return pa.RecordBatch.from_arrays(
        [pa.array(spread), pa.array(ids[row]), pa.array(version[row]), pa.array(start.astype(np.int32)), runs, pa.array((ends - cut).astype(np.int32)),
         pa.array(source_id, mask=~later), pa.array(source_start.astype(np.int32), mask=~later)], _PLACES)


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of edges that have an earlier place.  Rows come sorted by minimizer, document
    and start, so an edge's first place is the first one seen; memory holds the distinct
    edges of one minimizer."""
    current, seen = None, {}
    for batch in batches:
        known = batch.filter(batch.column("source_id").is_valid())
        rows = batch.filter(batch.column("source_id").is_null())
        yield known.select(["doc_id", "version", "start", "n", "source_id", "source_start"])
        least, ids, starts = (rows.column(c).to_numpy() for c in ("minimizer", "doc_id", "start"))
        cuts = [0, *(np.flatnonzero(np.diff(least)) + 1).tolist(), len(least)] if len(least) else [0]
        out: list[list[int]] = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if current != least[a]:
                current, seen = least[a], {}
                if b == a + 1 < len(least):
                    continue
            for i in range(a, b):
                doc, start, edges, path = int(ids[i]), int(starts[i]), rows.column("edges")[i].as_py(), None
                for k in range(0, len(edges), EDGE_BYTES):
                    source = seen.setdefault(edges[k: k + EDGE_BYTES], (doc, start))
                    if source == (doc, start):
                        path = None
                    elif path and path[3] == source[0] and path[4] + path[2] == source[1]:
                        path[2] += 1
                    else:
                        path = [i, start, 1, *source]
                        out.append(path)
                    start += 1
        row, start, n, source_id, source_start = zip(*out, strict=True) if out else [()] * 5
        at = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(at), rows.column("version").take(at), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
             pa.array(source_id, pa.int64()), pa.array(source_start, pa.int32())], ["doc_id", "version", "start", "n", "source_id", "source_start"])


def placed_edges(docs: DataFrame, window: int, most: int = 1 << 17) -> DataFrame:
    """The edge runs of all documents.  Minimizers with more than about ``most`` edges are
    frequent, so that the edges that meet under one key fit into memory."""
    texts = (docs.where("doc_id is not null and text is not null")
                 .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text")))

    def placed(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
        known = docs.sparkSession.sparkContext.broadcast(frequent)
        return rows.mapInArrow(lambda batches: (_placed(b, window, known.value) for b in batches),
                               "minimizer long, doc_id long, version long, start int, edges binary, n int, source_id long, source_start int")

    some = placed(texts.where(F.pmod("version", F.lit(SAMPLED)) == 0), np.zeros(0, np.int64)).where("source_id is null")
    found = some.groupBy("minimizer").agg(F.sum("n").alias("n")).where(F.col("n") > most / SAMPLED).select("minimizer").collect()
    return placed(texts, np.array([r.minimizer for r in found], np.int64))


def repeated_passages(docs: DataFrame, window: int = 20, most: int = 1 << 17) -> DataFrame:
    """(doc_id, version, start, words, source_id, source_start): passages of at least
    ``window`` words that also stand earlier, in a smaller doc_id or before in the document.

    Places count words from 0.  ``version`` is a hash of the text, which tells rows with
    the same doc_id apart.  Rows without a doc_id take no part.  For ``most`` see ``placed_edges``.
    """
    paths = (placed_edges(docs, window, most).repartition("minimizer").sortWithinPartitions("minimizer", "doc_id", "start")
                  .mapInArrow(_traced, "doc_id long, version long, start int, n int, source_id long, source_start int"))
    along = Window.partitionBy("doc_id", "version").orderBy("start", "source_id", "source_start")
    joins = ((F.lag(F.col("start") + F.col("n")).over(along) == F.col("start")) & (F.lag("source_id").over(along) == F.col("source_id"))
             & (F.lag(F.col("source_start") + F.col("n")).over(along) == F.col("source_start")))
    numbered = paths.withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("path", F.sum("new").over(along))
    return numbered.groupBy("doc_id", "version", "path").agg(
        F.min("start").alias("start"), (F.sum("n") + window - 1).cast("int").alias("words"),
        F.min("source_id").alias("source_id"), F.min("source_start").alias("source_start")).drop("path")


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, text, rest, n_words, n_removed) for every row; see ``packed``.

    Texts lose the words of their repeated passages; the others are joined by one space.
    A null text has no words and comes back empty.  Repeated rows all keep the same words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if gone.is_valid:
                    stay = np.ones(len(words), bool)
                    for start, n in zip(*(gone.values.field(k).to_pylist() for k in ("start", "words")), strict=True):
                        stay[start: start + n] = False
                    words = [words[i] for i in np.flatnonzero(stay).tolist()]
                texts.append(b" ".join(words))
                removed.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()), batch.column("rest"), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], ["doc_id", "text", "rest", "n_words", "n_removed"])

    rows = packed(docs).withColumn("version", F.xxhash64("text")).withColumn("text", F.col("text").cast("binary"))
    kind, rest = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "rest"))
    gone = repeated_passages(docs, window).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "words")).alias("gone"))
    return rows.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "rest", "gone").mapInArrow(
        cut, f"doc_id {kind}, text binary, rest {rest}, n_words long, n_removed long")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does each document repeat from earlier places, and what is left?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
