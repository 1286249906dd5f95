"""Aligning the tokens that two tokenizers cut the same texts into.

Each distinct text is tokenised and aligned once, whatever the number of its copies, and
its pairs of tokens count as often as it has copies.  The pairs that many texts hold are
few, so their counts are broadcast; occurrences of the others are joined to theirs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm.text import read_table
from vigil.session import storage_root

#: A pair is frequent if more than one of so many pairs in documents is this pair; so at
#: most this many pairs are frequent.
FREQUENT = 1_000_000

#: Words whose tokens a worker remembers at most; beyond it the memory is emptied.
REMEMBERED = 500_000

#: Bytes of text that are aligned together.
BLOCK_BYTES = 1 << 20

#: The measures of a text, 0 where it has no tokens.
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be
    seen, and else the next free one from U+0100 on."""
    seen = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """What tokens stand for in bytes, and how their ids are written, by id."""

    def __init__(self, values: list[bytes]):
        self.values = values
        self.length = np.array([len(v) for v in values], np.int64)
        self.written = np.array([str(i) for i in range(len(values))], object)


class ByteLevel(Vocabulary):
    """A byte-level vocabulary in a file of the ``tokenizers`` library.

    No token goes on behind the end of a word, so words are encoded apart, with the white
    space before them, and remembered.
    """

    _WORD_ENDS = re.compile(r"(?<=\S)(?=[ \n])")

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        letters = byte_letters()
        pieces = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        super().__init__([bytes(letters[c] for c in p) if all(c in letters for c in p) else p.encode() for p in pieces])

        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._WORD_ENDS.split(" " + t) for t in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = [w for w in set().union(*words) if w not in self.words]
        for word, found in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.words[word] = np.array(found.ids, np.int64).tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, own)), np.int64) for own in words]


class Pieces(Vocabulary):
    """A SentencePiece vocabulary, which itself puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = range(self.model.get_piece_size())
        super().__init__([bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                          for i in size for p in [self.model.id_to_piece(i)]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@cache
def vocabularies(a: str, b: str) -> tuple[ByteLevel, Pieces]:
    """Both vocabularies, kept by a worker between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevel(a), Pieces(b)


class Aligned:
    """The aligned tokens of some texts, one text after another.

    ``pair``, ``text`` and ``links`` say which pairs of tokens overlap in which text, and
    how often; a pair is an id of the first vocabulary and one of the second in 64 bits.
    """

    def __init__(self, texts: list[str | None], vocabulary: tuple[ByteLevel, Pieces]):
        ids = [v.encode([t or "" for t in texts]) for v in vocabulary]
        whole = [bool(t) and all(b"".join(map(v.values.__getitem__, own[i].tolist())) == b" " + t.encode() for v, own in zip(vocabulary, ids, strict=True))
                 for i, t in enumerate(texts)]
        own = [[x[: len(x) * ok] for x, ok in zip(side, whole, strict=True)] for side in ids]
        count = [np.array([len(x) for x in side], np.int64) for side in own]
        a, b = map(np.concatenate, own)
        a_end, b_end = (np.cumsum(v.length[x]) for v, x in zip(vocabulary, (a, b), strict=True))
        text = np.repeat(np.arange(len(texts)), count[0])

        first = np.searchsorted(b_end, a_end - vocabulary[0].length[a], "right")
        links = np.searchsorted(b_end - vocabulary[1].length[b], a_end) - first
        other = np.arange(int(links.sum())) + np.repeat(first - np.cumsum(links) + links, links)
        pair, of = np.repeat(a, links) << 32 | b[other], np.repeat(text, links)
        order = np.lexsort((pair, of))
        pair, of = pair[order], of[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (of[1:] != of[:-1]))[: len(pair)])
        self.pair, self.text, self.links = pair[new], of[new], np.diff(new, append=len(pair))

        a_last, b_last = np.isin(a_end, b_end), np.isin(b_end, a_end)
        self.groups = self._written(vocabulary, (a, b), (a_last, b_last), count, len(texts))
        self.n_groups = np.bincount(text[a_last], minlength=len(texts))
        self.n_a, self.n_b = count
        self.n_links = np.bincount(of, minlength=len(texts))

    @staticmethod
    def _written(vocabulary, ids, last, count, texts: int) -> list[str]:
        """The groups of each text: ids with commas between them, a bar between the two
        vocabularies and a semicolon between groups."""
        parts, place = [], []
        for side, (v, x, end) in enumerate(zip(vocabulary, ids, last, strict=True)):
            parts.append(v.written[x] + np.where(end, "|;"[side], ",").astype(object))
            place.append(2 * (np.cumsum(end) - end) + side)
        joined = np.concatenate(parts)[np.argsort(np.concatenate(place), kind="stable")].tolist()
        ends = np.cumsum(count[0] + count[1]).tolist()
        return ["".join(joined[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends, strict=True)][:texts]


def blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a row of texts into blocks of about BLOCK_BYTES, one text at least."""
    borders = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES, prepend=-1, append=-1))
    return zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)


_TEXT = "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary"


def aligned_texts(texts: DataFrame, a: str, b: str) -> DataFrame:
    """``_TEXT`` for each row of (text, digest, copies): its measures, its distinct pairs as
    64-bit numbers and how often each of them overlaps as 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(a, b)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in blocks(np.array([len(t or "") for t in texts])):
                found = Aligned(texts[start:end], both)
                cut = np.searchsorted(found.text, np.arange(end - start + 1))
                parts = [[x[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:], strict=True)] for x in (found.pair, found.links.astype(np.uint32))]
                digests = [sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in ("digest", "copies")),
                     *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.n_links)), pa.array(digests, pa.string()),
                     *(pa.array(p, pa.binary()) for p in parts)], [f.split()[0] for f in _TEXT.split(", ")])

    return texts.select("text", "digest", "copies").mapInArrow(run, _TEXT)


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all numbers in a column of binary arrays."""
    values = column.to_pylist()
    flat = np.frombuffer(b"".join(values), kind)
    return np.repeat(np.arange(len(values)), [len(v) // flat.itemsize for v in values]), flat


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents each pair is, and whether no other pair of the
    same first token is in more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs = _flat(batch.column("pairs"), np.int64)
            pair, at = np.unique(pairs, return_inverse=True)
            n = np.zeros(len(pair), np.int64)
            np.add.at(n, at, batch.column("copies").to_numpy()[row])
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counts = aligned.select("copies", "pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    token = F.shiftright("pair", 32).alias("token")
    most = counts.groupBy(token).agg(F.max("n").alias("most"))
    return counts.select(token, "pair", "n").join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment(docs: DataFrame, a: str, b: str) -> DataFrame:
    """(doc_id, ``MEASURES``, groups_sha256) for each row of ``docs``; ``a`` is the path of a
    byte-level vocabulary and ``b`` that of a SentencePiece one.

    Both cut the text with a space before it.  Where tokens of both end at the same byte a
    group ends, and tokens whose bytes overlap are linked.  ``n_best`` counts the links
    whose pair of tokens is in as many documents as any pair of its first token, and
    ``count_sum`` adds up the numbers of documents over the links.  A text has no tokens,
    zeros and an empty digest if it is null or empty, or if the tokens of either side don't
    give back its bytes.  Repeated rows count as often as they come.
    """
    storage_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = aligned_texts(texts.withColumn("digest", F.sha2("text", 256)), a, b).checkpoint()
    counts = pair_counts(aligned).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > total / FREQUENT
    table = counts.where(often).toArrow().sort_by("pair")
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums over frequent pairs of each text, and a row for each other pair."""
        known, n, best = frequent.value
        for batch in batches:
            row, pairs = _flat(batch.column("pairs"), np.int64)
            links = _flat(batch.column("links"), np.uint32)[1].astype(np.int64)
            at = np.searchsorted(known, pairs)
            there = np.append(known, -1)[at] == pairs
            own, here = row[there], at[there]
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            np.add.at(sums[0], own, links[there] * best[here])
            np.add.at(sums[1], own, links[there] * n[here])
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.int64()), *map(pa.array, sums)], names)
            rest = pa.array(row[~there])
            yield pa.RecordBatch.from_arrays([batch.column("digest").take(rest), pa.array(pairs[~there]), pa.array(links[~there]),
                                              *(pa.nulls(len(rest), pa.int64()) for _ in sums)], names)

    names = ["digest", "pair", "links", "n_best", "count_sum"]
    parts = aligned.select("digest", "pairs", "links").mapInArrow(counted, "digest string, pair long, links long, n_best long, count_sum long").checkpoint()
    rare = parts.where("pair is not null").drop("n_best", "count_sum").join(counts.where(~often), "pair").select(
        "digest", (F.col("links") * F.col("best").cast("long")).alias("n_best"), (F.col("links") * F.col("n")).alias("count_sum"))
    sums = parts.where("pair is null").select("digest", "n_best", "count_sum").unionByName(rare).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = aligned.drop("copies", "pairs", "links").join(sums, "digest")
    return docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest").select("doc_id", *MEASURES, "groups_sha256")


def alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do a byte-level and a SentencePiece vocabulary cut the same documents?"""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
