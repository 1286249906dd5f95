"""Log probabilities of texts under a bigram model held in log-frequency Bloom filters.

    p(word | before) = (count(before, word) + PRIOR * p(word)) / (count(before) + PRIOR)

One boundary token ends each text and stands before its first word, so each token of a
text appears once as a word and once as the word before another.  The log of the divisor
can therefore be added where the word itself is scored, and a word's tokens need nothing
but the counts of that word and its pairs.  That lets the filter be cut by word into
slices of bounded size, however large the corpus: a slice is built and probed by one task.
Pairs of very frequent words would overfill a slice.  There is a bounded number of them,
and their filter is broadcast, so their tokens are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import mixed, read_table, text_blocks
from vigil.session import storage_root

#: Pseudo-observations of the unigram model behind each word.
PRIOR = 200.0

#: Tokens per slice, about; a task holds some 100 bytes for each.
SLICE = 1 << 21

#: Tokens that a task gathers before it sends them to their slices.
SENT = 1 << 20

#: A word is common if more than one token in so many is this word; so at most this many
#: words are common.  Their counts are broadcast, and their tokens dealt out by pair.
COMMON = 100_000

#: The same for frequent words, whose pairs are in the broadcast filter.
FREQUENT = 1000

#: The boundary between texts.
END = np.uint64(0x5851F42D4C957F2D)


class CountFilter:
    """Approximate counts of keys in a Bloom filter.

    A count is stored as its level, about twice its binary logarithm, by inserting the key
    once for each level up to it.  Probing goes up until a level is missing.
    """

    PROBES, BITS = 5, 14

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = 1 + np.round(2 * np.log2(counts)).astype(int)
        self.size = 8 * int(levels.sum() * self.BITS // 8 + 8)
        bits = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in self._places(keys[levels >= level], level):
                bits[at] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        h = mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64))
        for i in range(self.PROBES):
            yield (h + np.uint64(i) * (h >> np.uint64(32) | np.uint64(1))) % np.uint64(self.size)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The stored count of each key to within a fifth; 0 for nearly all others."""
        found, left, level = np.zeros(len(keys), int), np.arange(len(keys)), 0
        while len(left):
            level += 1
            there = np.ones(len(left), bool)
            for at in self._places(keys[left], level):
                there &= (self.bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            left = left[there]
            found[left] = level
        return np.where(found > 0, 2.0 ** ((found - 1) / 2), 0.0)


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, word, word before) of all tokens of a column of texts, in blocks."""
    for block in text_blocks(column, lower=True):
        n = block.end - block.row
        row = np.repeat(np.arange(n), np.diff(block.first) + 1)
        word = np.insert(block.words, block.first[1:], END)
        yield row + block.row, word, np.concatenate(([END], word[:-1]))


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second bytes, and so on: the zeros of small
    numbers lie together, and compression takes them out of what is shuffled."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def from_planes(data: bytes, kind: np.dtype | type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind)[:, 0]


def pair(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mixed(word ^ (before >> np.uint64(32)) * np.uint64(0x2545F4914F6CDD1D))


def known(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where each word stands in a sorted table, or -1."""
    at = np.minimum(np.searchsorted(table, words), max(0, len(table) - 1))
    return np.where(table[at] == words, at, -1) if len(table) else np.full(len(words), -1)


def counted(docs: DataFrame, keys) -> DataFrame:
    """(key, n) over all texts; ``keys`` picks the keys from the words and words before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys(word, before) for _, word, before in tokens(batch.column("text"))]
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])
    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _array(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.toArrow()
    key, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(key)
    return key[order], n[order].astype(float)


#: What only one of the rows of partial sums of a text holds.
_ROW = ["doc_id", "held_out"]
_SUMS = ["id", "n_tokens", "n_known", "base", "score"]


def for_slices(sender: int, sent: list[tuple[np.ndarray, ...]], ids: np.ndarray, learn: np.ndarray, own: list[pa.DataType]) -> pa.RecordBatch:
    """One row for each slice, with all tokens that one sender has for it; see ``_BLOBS``."""
    to, row, word, before = (np.concatenate(x) for x in zip(*sent, strict=True))
    order = np.lexsort((word, to))
    to, row, word, before = to[order], row[order], word[order], before[order]
    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1).tolist(), len(to)]
    blobs = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        starts = np.flatnonzero(np.diff(word[a:b], prepend=~word[a: a + 1]))
        texts, place = np.unique(row[a:b], return_inverse=True)
        own_words = word[a:b][starts], np.diff(starts, append=b - a), before[a:b], place, ids[texts] - sender, learn[texts]
        blobs.append([planes(x.astype(kind)) for x, kind in zip(own_words, _BLOBS.values(), strict=True)])
    kinds = [*own, pa.int64(), *(pa.float64() for _ in _SUMS[1:])]
    return pa.RecordBatch.from_arrays([pa.array(to[cuts[:-1]]), pa.array(np.full(len(blobs), sender)), *(pa.nulls(len(blobs), kind) for kind in kinds),
                                       *(pa.array(x, pa.binary()) for x in zip(*blobs, strict=True))], ["slice", "sender", *_ROW, *_SUMS, *_BLOBS])


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    The model learns from the rows for which ``held_out`` is false.  A null or empty text
    is the boundary token alone.  Repeated rows are scored, and learnt from, as often as
    they come.  With nothing to learn from all scores are 0, the one-word vocabulary.
    """
    storage_root(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("binary").alias("text"),
                       F.monotonically_increasing_id().alias("id"))
    learnt = rows.where("not held_out")
    words = counted(learnt, lambda word, before: word).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often, often_n = _array(words.where(F.col("n") > total / COMMON))
    frequent = np.append(often_n > total / FREQUENT, False)  # also for -1, no common word
    mass = total + 0.5 * (distinct + 1)
    slices = 1 + total // SLICE

    def frequent_pairs(word: np.ndarray, before: np.ndarray) -> np.ndarray:
        both = frequent[known(word, often)] & frequent[known(before, often)]
        return pair(word[both], before[both])

    common = docs.sparkSession.sparkContext.broadcast(CountFilter(*_array(counted(learnt, frequent_pairs))))

    def summed(at: np.ndarray, ids: np.ndarray, count: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
        """Sums over the tokens of each row, given the counts of each token and its pair."""
        score = np.log10((pairs + PRIOR * (count + 0.5) / mass) / (count + PRIOR))
        weights = np.ones(len(at)), count > 0, np.log10((count + 0.5) / mass), score
        return [ids, *(np.bincount(at, w, len(ids)).astype(float) for w in weights)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the tokens of frequent pairs, and send the others to their slices."""
        for batch in batches:
            ids, learn = batch.column("id").to_numpy(), ~batch.column("held_out").to_numpy(zero_copy_only=False)
            own = [batch.schema.field(c).type for c in _ROW]
            sent, size, sender = [], 0, None
            for row, word, before in tokens(batch.column("text")):
                at, first = known(word, often), row[0]
                sender = int(ids[first]) if sender is None else sender
                here = frequent[at] & frequent[known(before, often)]
                length = np.bincount(row - first).astype(float)
                sums = summed(row[here] - first, ids[first: row[-1] + 1], often_n[at[here]], common.value.counts(pair(word[here], before[here])))
                sums[1] = length
                yield pa.RecordBatch.from_arrays(
                    [pa.array((sums[0] % slices).astype(np.int32)), pa.array(np.full(len(sums[0]), sender)), *(batch.column(c).slice(first, len(sums[0])) for c in _ROW),
                     *map(pa.array, sums), *(pa.nulls(len(sums[0]), pa.binary()) for _ in _BLOBS)], ["slice", "sender", *_ROW, *_SUMS, *_BLOBS])
                row, word, before, at = row[~here], word[~here], before[~here], at[~here]
                to = mixed(np.where(at >= 0, pair(word, before), word)) % np.uint64(slices)
                sent.append((to.astype(np.int32), row.astype(np.uint32), word, (before >> np.uint64(32)).astype(np.uint32)))
                size += len(word)
                if size > SENT:
                    yield for_slices(sender, sent, ids, learn, own)
                    sent, size, sender = [], 0, None
            if size:
                yield for_slices(sender, sent, ids, learn, own)

    def probe(group: pa.Table) -> pa.Table:
        """Build the filter of one slice from the tokens to learn from, and score them all.
        Each sender gets one row back, with its texts' sums over this slice."""
        done = group.filter(group.column("id").is_valid()).select(["sender", *_ROW, *_SUMS])
        done = done.append_column("sums", pa.nulls(len(done), pa.binary()))
        blobs = group.filter(group.column("id").is_null())
        if not blobs.num_rows:
            return done
        word, runs, before, place, ids, learn = ([from_planes(x.as_py(), kind) for x in blobs.column(c)] for c, kind in _BLOBS.items())
        first = np.cumsum([0, *map(len, ids)])
        at = np.concatenate([p + f for p, f in zip(place, first, strict=False)]).astype(np.int64)
        word = np.repeat(np.concatenate(word), np.concatenate(runs))
        key = pair(word, np.concatenate(before).astype(np.uint64) << np.uint64(32))
        learnt = np.concatenate(learn)[at]
        own, n = np.unique(word[learnt], return_counts=True)
        found, common = known(word, own), known(word, often)
        count = np.where(found >= 0, np.append(n, 0)[found], 0)
        count = np.where(common >= 0, np.append(often_n, 0)[common], count)
        pairs = CountFilter(*np.unique(key[learnt], return_counts=True)).counts(key)
        sums = np.zeros(first[-1], BACK)
        _, _, sums["n_known"], sums["base"], sums["score"] = summed(at, np.concatenate(ids), count, pairs)
        sums["text"] = np.concatenate(ids)
        back = [pa.array([planes(sums[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]
        return pa.concat_tables([done, pa.table([blobs.column("sender"), *(pa.nulls(len(ids), done.schema.field(c).type) for c in [*_ROW, *_SUMS]), *back], done.schema)])

    def added(group: pa.Table) -> pa.Table:
        """The texts of one sender, with the sums that all slices have sent back."""
        texts = group.filter(group.column("id").is_valid()).select([*_ROW, *_SUMS]).sort_by("id")
        sent = group.filter(group.column("id").is_null())
        ids, sums = texts.column("id").to_numpy(), {c: texts.column(c).to_numpy().copy() for c in _SUMS[1:]}
        for part in sent.column("sums"):
            part = from_planes(part.as_py(), BACK)
            at = np.searchsorted(ids, part["text"] + ids[0])
            for c in _SUMS[2:]:
                sums[c][at] += part[c]
        return pa.table([*(texts.column(c) for c in _ROW), *map(pa.array, sums.values())], [*_ROW, *_SUMS[1:]])

    own = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean"
    sums = ", ".join(f"{c} double" for c in _SUMS[1:])
    sliced = rows.mapInArrow(read, f"slice int, sender long, {own}, id long, {sums}, " + ", ".join(f"{c} binary" for c in _BLOBS))
    scored = sliced.groupBy("slice").applyInArrow(probe, f"sender long, {own}, id long, {sums}, sums binary")
    return scored.groupBy("sender").applyInArrow(added, f"{own}, {sums}").select(
        "doc_id", "held_out", *(F.col(c).cast("long").alias(c) for c in ("n_tokens", "n_known")),
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


#: What a slice sends back for each text.
BACK = np.dtype([("text", np.uint32), ("n_known", np.uint32), ("base", float), ("score", np.float32)])

#: What a slice gets of a batch: its distinct words with their numbers of tokens, and for
#: each token the word before and a place in the lists of texts and of those to learn from; a
#: text is named by how far its id is from the sender's.
_BLOBS = {"words": np.uint64, "runs": np.uint32, "before": np.uint32, "place": np.uint32, "rows": np.uint32, "learn": bool}


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a model of four fifths of the corpus?"""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return text_scores(read_table(spark, tables_dir, "documents"), held_out)
