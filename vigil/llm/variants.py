"""Grouping the spelling variants of words, by edits that Bloom filters find in the vocabulary.

All words one edit away from a word are hashed, without writing them out, and looked up in
a Bloom filter of the vocabulary's words of that length.  Only what a filter may hold is
shuffled to the vocabulary, where a join and a comparison of the words settle it.  Of two
neighbours one looks up the other: the longer one, or the one with the larger letter.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import mixed, powers
from vigil.session import storage_root

#: A word is a longest run of these letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: The letters that an edit can put in, besides those it finds.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]

#: Words of this length and longer share a filter.
LONG = 64

#: Words whose filters are broadcast together, at two bytes each.  A larger vocabulary is
#: looked up in several passes.
PASS_WORDS = 1 << 25

#: Words that one task looks up, about.
TASK_WORDS = 20_000

#: Letters of words that are edited together.
BLOCK_LETTERS = 1 << 16

_BASE = 0xD6E8FEB86659FD93
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _key(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mixed(total + length.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


class Letters:
    """The letters of some words in one row, with what the hashes of their edits need."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.code = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.end = np.cumsum(self.length)
        self.owner = np.repeat(np.arange(len(words)), self.length)
        self.power = powers(_BASE, int(self.length.max(initial=1)))[np.arange(len(self.code)) - (self.end - self.length)[self.owner]]
        self.sums = np.zeros(len(self.code) + 1, np.uint64)
        np.cumsum(_LETTER[self.code] * self.power, out=self.sums[1:])
        self.total = self.sums[self.end] - self.sums[self.end - self.length]

    def keys(self) -> np.ndarray:
        return _key(self.total, self.length)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word, key, length) of all words with one letter less, or with one letter
        replaced by a smaller one.  Of equal letters in a row only the last is left out."""
        at = np.flatnonzero(np.append(self.code[1:] != self.code[:-1], True) | np.isin(np.arange(1, len(self.code) + 1), self.end))
        own = self.owner[at]
        before = self.sums[at] - self.sums[(self.end - self.length)[own]]
        after = (self.sums[self.end[own]] - self.sums[at + 1]) * _INVERSE
        yield own, _key(before + after, self.length[own] - 1), self.length[own] - 1
        for letter in LETTERS:
            at = np.flatnonzero(self.code > letter)
            own = self.owner[at]
            changed = self.total[own] + (_LETTER[letter] - _LETTER[self.code[at]]) * self.power[at]
            yield own, _key(changed, self.length[own]), self.length[own]


def _bits(keys: np.ndarray) -> np.ndarray:
    """The four bits, or fewer, that a key sets in its 64-bit block."""
    one, last = np.uint64(1), np.uint64(63)
    return one << (keys & last) | one << (keys >> np.uint64(6) & last) | one << (keys >> np.uint64(12) & last) | one << (keys >> np.uint64(18) & last)


def _block(keys: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    return (keys >> np.uint64(24)) % np.asarray(blocks, np.uint64)


class LengthFilters:
    """Blocked Bloom filters of keys, one for each length of words."""

    def __init__(self, rows: dict[int, bytes]):
        tables = [np.frombuffer(rows.get(n) or bytes(8), np.uint64) for n in range(LONG + 1)]
        self.size = np.array([len(t) for t in tables])
        self.first = np.cumsum(self.size) - self.size
        self.table = np.concatenate(tables)

    @staticmethod
    def table_of(keys: np.ndarray) -> bytes:
        """A filter with 16 bits for each key."""
        table = np.zeros(1 + len(keys) // 4, np.uint64)
        np.bitwise_or.at(table, _block(keys, len(table)).astype(np.int64), _bits(keys))
        return table.tobytes()

    def may_hold(self, keys: np.ndarray, length: np.ndarray) -> np.ndarray:
        length, bits = np.minimum(length, LONG), _bits(keys)
        return self.table[self.first[length] + _block(keys, self.size[length]).astype(np.int64)] & bits == bits


def word_counts(docs: DataFrame, least_chars: int, least_n: int) -> DataFrame:
    """(word, n) of the words of all texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column("text"):
                counts.update(w for w in WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")) if len(w) >= least_chars)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n))


def _keyed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = Letters(batch.column("word").to_pylist()).keys()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])
    return words.mapInArrow(run, "word string, n long, key long")


def is_edit(new: str, word: str) -> bool:
    """Whether ``word`` turns into ``new`` without one letter, or with one replaced."""
    same = len(os.path.commonprefix((new, word)))
    return new != word and word[same + 1:] in (new[same:], new[same + 1:])


def near_words(words: DataFrame, total: int) -> DataFrame:
    """(word, n, near, near_n): each pair of neighbours among the ``total`` rows of
    (word, n, key), once."""
    spark, found = words.sparkSession, None
    words = words.repartition(1 + total // TASK_WORDS, "key")
    passes = 1 + total // PASS_WORDS

    def table_of(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy().view(np.uint64)
        return pa.table({"length": group.column("length").slice(0, 1), "blocks": pa.array([LengthFilters.table_of(keys)], pa.binary())})

    def looked_up(filters) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, texts = batch.column("key").to_numpy(), batch.column("word").to_pylist()
                block = np.cumsum([len(w) for w in texts]) // BLOCK_LETTERS
                borders = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
                for start, end in zip(borders[:-1], borders[1:], strict=True):
                    for word, key, length in Letters(texts[start:end]).edits():
                        there = filters.value.may_hold(key, length)
                        yield pa.RecordBatch.from_arrays([pa.array(own[start:end][word[there]]), pa.array(key[there].view(np.int64))], ["own", "other"])
        return words.select("key", "word").mapInArrow(run, "own long, other long")

    for i in range(passes):
        part = words.where(F.pmod("key", F.lit(passes)) == i)
        tables = part.select("key", F.least(F.length("word"), F.lit(LONG)).alias("length")).groupBy("length").applyInArrow(table_of, "length int, blocks binary")
        filters = spark.sparkContext.broadcast(LengthFilters({r.length: bytes(r.blocks) for r in tables.collect()}))
        maybe = looked_up(filters)
        found = maybe if found is None else found.unionByName(maybe)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(map(is_edit, batch.column("near").to_pylist(), batch.column("word").to_pylist()), pa.bool_()))

    near = found.join(words.select(F.col("key").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
    pairs = near.join(words.withColumnRenamed("key", "own"), "own").select("word", "n", "near", "near_n")
    return pairs.mapInArrow(compared, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_n: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``least_chars`` letters that
    occurs ``least_n`` times or more in all texts together.

    Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case.  Two words are near if one inserted, deleted or replaced letter makes one the
    other; ``n_near`` counts a word's near ones.  Its form is the most frequent of them, of
    equally frequent ones the first in code-point order, if that one is at least ``times``
    times as frequent as the word, and else null.  The root is where the forms lead: the
    form of the form, and so on.  A null text has no words, repeated rows count as often as
    they come, and a corpus without such words gives no rows.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its variant")
    storage_root(docs.sparkSession)
    words = _keyed(word_counts(docs, least_chars, least_n)).checkpoint()
    total, most = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    pairs = near_words(words, total)
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    known = words.select("word", "n").join(best, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each step leads to a word ``times`` times as frequent, and each round doubles the steps.
    roots, steps = known.where("form is not null").select("word", F.col("form").alias("root")), 1
    while least_n * times ** steps < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")).checkpoint()
        steps *= 2
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
