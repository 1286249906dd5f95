"""Packing tokenised documents into fixed-length training sequences.

The packer is a grouping genetic algorithm.  A candidate solution is a set of bins; a
crossover injects whole well-filled bins of one parent into the other, removes the
bins that now hold documents twice, and places the displaced documents again by best
fit.  The solutions for one lot of documents evolve on several islands, which pass their
best solutions on to each other.  The documents of bins that stay open are dealt anew
into fewer lots.
"""

from __future__ import annotations

import os
import random
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.text import read_table
from vigil.session import storage_root

#: A worker empties its memory between texts once it holds more words and parts than this.
REMEMBERED = 1_000_000

#: Between ASCII letters, digits and other ASCII signs the tokenizer always cuts a word.
#: Next to other characters it may not, since accents and quotes can join their neighbours.
_BORDER = re.compile(rb"(?<=[A-Za-z])(?=[^A-Za-z\x80-\xff])|(?<=[0-9])(?=[\x00-\x7f])|(?<=[^A-Za-z0-9\x80-\xff])(?=[A-Za-z0-9])")


def parts(word: bytes) -> list[bytes]:
    """Parts of a word that have the same ids alone as within it, in small letters where
    that can't matter.  Contractions and special tokens stay whole."""
    if word.isalpha():
        return [word.lower()]
    if b"'" in word or b"<|" in word:
        return [word]
    return _BORDER.split(word.lower() if word.isascii() else word)


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    The tokenizer must drop white space and case and cut words as ``parts`` does, so the
    ids of a text are those of its words' parts in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.path, self.tokenizer = path, Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        own = parts(word)
        if own == [word]:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = b"".join([self[x] for x in own])
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_known: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's memory of one tokenizer, kept between tasks."""
    if path not in _known:
        _known[path] = WordIds(path)
    return _known[path]


def pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) for each row of ``docs``: its token
    ids and ``end_id``, cut after every ``length`` ids.  A null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                ids = memory.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at: at + 4 * length]
                    out.append((row, piece, at // 4, len(own) // 4, crc32(own), own))
            row, *rest = zip(*out, strict=True) if out else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())),
                 *(pa.array(x, kind) for x, kind in zip(rest, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


Bins = list[list[int]]


def best_fit(items: Iterable[int], sizes: list[int], room: int, bins: Bins) -> Bins:
    """Put each item into the fullest bin that can take it, or open a new one."""
    by_free: dict[int, list[int]] = {}
    free = 0  # bit r is set while some bin has r left
    for i, own in enumerate(bins):
        left = room - sum(sizes[x] for x in own)
        by_free.setdefault(left, []).append(i)
        free |= 1 << left
    for item in items:
        fits = free >> sizes[item]
        if fits:
            left = (fits & -fits).bit_length() - 1 + sizes[item]
            i = by_free[left].pop()
            if not by_free[left]:
                free ^= 1 << left
        else:
            i, left = len(bins), room
            bins.append([])
        bins[i].append(item)
        left -= sizes[item]
        by_free.setdefault(left, []).append(i)
        free |= 1 << left
    return bins


def fitness(bins: Bins, sizes: list[int], room: int) -> tuple[int, float]:
    """Fewer bins first, then bins filled unevenly, which leave more room in one place."""
    return -len(bins), sum((sum(sizes[x] for x in own) / room) ** 2 for own in bins)


def crossed(mother: Bins, father: Bins, sizes: list[int], room: int, chance: random.Random) -> Bins:
    """The mother's bins with some of the father's best filled ones injected."""
    full = sorted(father, key=lambda own: -sum(sizes[x] for x in own))
    given = [list(own) for own in full[: max(1, len(full) // 2)] if chance.random() < 0.5] or [list(full[0])]
    there = {x for own in given for x in own}
    whole = [list(own) for own in mother if there.isdisjoint(own)]
    kept = {x for own in whole for x in own} | there
    displaced = sorted((x for own in mother for x in own if x not in kept), key=lambda x: -sizes[x])
    return best_fit(displaced, sizes, room, given + whole)


def evolved(sizes: list[int], room: int, seed: int, islands: int = 2, population: int = 3, births: int = 12) -> Bins:
    """Pack items of the given sizes.  Stops early at the least possible number of bins.

    After two births on each island its best solution also takes the place of the worst
    one on the next island.
    """
    def worth(bins: Bins) -> tuple[int, float]:
        return fitness(bins, sizes, room)

    chance, order = random.Random(seed), sorted(range(len(sizes)), key=lambda x: -sizes[x])
    least = -(-sum(sizes) // room)
    people = [best_fit(order, sizes, room, [])]
    while len(people) < islands * population and len(people[-1]) > least:
        noisy = sorted(order, key=lambda x: -sizes[x] * chance.uniform(0.8, 1.25))
        people.append(best_fit(noisy, sizes, room, []))
    if len(people[-1]) <= least:
        return people[-1]
    groups = [people[i::islands] for i in range(islands)]
    for birth in range(1, births + 1):
        own = groups[birth % islands]
        own.sort(key=worth, reverse=True)
        mother, father = chance.sample(own, 2)
        own[-1] = crossed(mother, father, sizes, room, chance)
        if len(own[-1]) <= least:
            return own[-1]
        if birth % (2 * islands) == 0:
            elite = [max(group, key=worth) for group in groups]
            for i, group in enumerate(groups):
                group.sort(key=worth, reverse=True)
                group[-1] = elite[i - 1]
    return max((bins for group in groups for bins in group), key=worth)


def pack(items: DataFrame, room: int = 4096, island: int = 20_000, full: float = 0.995) -> DataFrame:
    """``items`` with sequence_id and offset: each row lies in one sequence, gapless from 0.

    ``items`` needs a ``length`` of 1 to ``room``.  They are dealt into lots of about
    ``island`` items.  Bins filled to the share ``full`` are final, and so is the fuller
    half of each lot's bins, since some items fill no bin however they are dealt.  The
    items of the others are dealt into fewer lots, until one lot takes the rest.
    """
    storage_root(items.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    columns = items.columns

    def settle(last: bool, level: int) -> Callable[[pa.Table], pa.Table]:
        def run(table: pa.Table) -> pa.Table:
            sizes, number = table.column("length").to_pylist(), table.column("_island")[0].as_py()
            sequence, offset, done = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.ones(len(sizes), bool)
            bins = evolved(sizes, room, number)
            enough = min(full * room, sorted(sum(sizes[x] for x in own) for own in bins)[len(bins) // 2]) if bins else 0
            for i, own in enumerate(bins):
                ends = np.cumsum([sizes[x] for x in own])
                offset[own[1:]] = ends[:-1]
                sequence[own] = (level << 56) + (number << 28) + i
                done[own] = last or ends[-1] >= enough
            return pa.table([*(table.column(c) for c in columns), pa.array(sequence), pa.array(offset), pa.array(done)],
                            [*columns, "sequence_id", "offset", "_done"])
        return run

    left, finished, level = items, [], 0
    while True:
        islands = max(1, round(left.count() / island))
        spread = left.withColumn("_island", F.pmod(F.xxhash64(*columns, F.lit(level)), F.lit(islands)))
        placed = spread.groupBy("_island").applyInArrow(
            settle(islands == 1, level), f"{schema}, sequence_id long, offset long, _done boolean").checkpoint()
        finished.append(placed.where("_done").drop("_done"))
        if islands == 1:
            break
        left, level = placed.where("not _done").select(*columns), level + 1
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Rows without a doc_id are packed too; repeated rows are
    packed as often as they come; an empty table gives no sequences."""
    return pack(pieces(docs, tokenizer, length).drop("ids").checkpoint(), length)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do all documents fit into as few training sequences as possible?"""
    return packed_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
