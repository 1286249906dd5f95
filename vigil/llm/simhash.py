"""Near duplicates by SimHash fingerprints, linked through pivot distance tables.

A fingerprint's Hamming distances to fixed reference fingerprints are computed once.
By the triangle inequality two fingerprints differ in at least as many bits as any of
these distances differ, so most pairs are discarded by the largest difference of
their coordinates and only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.text import mixed, packed, read_table, unpacked
from vigil.operators.components import connected_components
from vigil.session import storage_root

#: Reference fingerprints for the distance tables.
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))

#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; a shorter text is one shingle, and a
    text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    span = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count, n = np.zeros(64, np.int64), len(words) - span + 1
    for at in range(0, n, COUNTED):
        cut = map(slice, starts[at: min(at + COUNTED, n)].tolist(), ends[at + span - 1: at + span - 1 + COUNTED].tolist())
        h = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, cut), repeat(42)), np.uint64)
        count += np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row, with the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py() or b"", shingle) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint long")


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def linked_rows(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints sorted by group, the index of a row that each one is linked to
    within its group, directly or through others.  Memory is linear in the rows: pairs
    are visited by distance in the order, and linked ones are merged at once."""
    parent = np.arange(len(prints))
    tables = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, gap = np.arange(len(prints) - 1), 1
    while len(left):
        left = left[group[left] == group[left + gap]]
        a = left[parent[left] != parent[left + gap]]
        a = a[np.abs(tables[a] - tables[a + gap]).max(1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + gap]) <= max_bits]
        b = a + gap
        while len(a):
            ra, rb = parent[a], parent[b]
            np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
            parent = _roots(parent)
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
        gap += 1
        left = left[left + gap < len(prints)]
    return parent


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_bits`` of each other.

    The 64 bits are cut into max_bits + 2 blocks.  Two fingerprints within reach agree
    on at least two whole blocks, so comparing those that share a pair of blocks misses
    none.  A group gives at most one link per member, never all of its pairs.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in (*batches, None):
            rows, ready = held, held.shape[1]
            if batch is not None:
                rows = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])), 1)
                same = (rows[:2] == rows[:2, -1:]).all(0) if rows.shape[1] else np.zeros(0, bool)
                ready = rows.shape[1] - int(same.sum())  # the last group may go on in the next batch
            table, key, prints = rows[:, :ready]
            held = rows[:, ready:]
            if ready:
                group = np.concatenate(([0], np.cumsum((table[1:] != table[:-1]) | (key[1:] != key[:-1]))))
                to = linked_rows(group, prints.view(np.uint64), max_bits)
                own = np.flatnonzero(to != np.arange(ready))
                yield pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[to[own]])], ["a", "b"])

    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))
    return (distinct.select("fingerprint", F.posexplode(keys).alias("part", "key")).select("part", "key", "fingerprint")
                    .repartition("part", "key").sortWithinPartitions("part", "key", "fingerprint")
                    .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    The component is the least doc_id that can be reached over fingerprints which
    differ in at most ``max_bits`` bits.  Null and empty texts have fingerprint 0 and
    are linked like any other.  Rows without a doc_id belong to a component but never
    name it; a component of only such rows has a null id.  Repeated rows come out as
    often as they came in.
    """
    storage_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    parts = connected_components(near_links(distinct.select("fingerprint"), max_bits), "a", "b")
    rooted = (distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                      .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
                  .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the
    least doc_id.  Of repeated rows one stays.  Rows without a doc_id stay."""
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    rows = packed(docs)
    first = rows.join(kept, "doc_id").dropDuplicates(["doc_id"])
    return unpacked(first.unionByName(rows.where("doc_id is null")), docs)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
