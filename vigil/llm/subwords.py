"""SentencePiece ids of texts, and texts from ids, for byte-pair vocabularies.

A marked word is a run of blanks, written as marks, with the word behind it; no piece
goes across its ends.  Distinct words are sorted, which walks the trie of their letters
depth first.  A Viterbi search keeps the best last piece of each prefix, so words that
begin alike share that part of the search.  A link between two pieces has weight zero if
merging pairs would leave these pieces apart and minus infinity otherwise, which lets
exactly one path through: the one that merging the whole word gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm.text import read_table

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

#: Words, and borders between pieces, that a worker remembers; beyond it that memory is
#: emptied.  Every worker of an executor has a memory of its own.
REMEMBERED = 500_000

#: Texts that are worked on together.  A batch brings many times as many, and its ids take
#: more room than its texts.
TEXTS = 1000

_NEVER = float("inf")


class Vocabulary:
    """The pieces of a SentencePiece model file, and the ids of the words met so far."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in size]
        own = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in own}
        self.turn = {self.pieces[i]: -model.get_score(i) for i in own}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words: dict[str, bytes] = {}
        self.halves, self.edge, self.apart = cache(self._halves), cache(self._edge), cache(self._apart)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merge into this one; None if merging never makes it."""
        for i in range(len(piece) - 1, 0, -1):
            a, b = piece[:i], piece[i:]
            if self.made(a) and self._apart(a, b, self.turn[piece]):
                return a, b
        return None

    def made(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.turn and self.halves(piece) is not None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The pieces that merging puts at one end of ``piece``, with the turns at which
        each appears and is merged away."""
        found, gone = [], _NEVER
        while True:
            born = self.turn[piece] if len(piece) > 1 else -1.0
            found.append((piece, born, gone))
            if len(piece) == 1:
                return found
            piece, gone = self.halves(piece)[side], born

    def _apart(self, a: str, b: str, until: float = _NEVER) -> bool:
        """Whether merging makes ``b``, and no merge goes across the border of ``a`` and
        ``b`` before turn ``until``.  Of merges with the same turn the leftmost comes first."""
        if not self.made(b):
            return False
        for x, x_born, x_gone in self.edge(a, 1) if a else ():
            for y, y_born, y_gone in self.edge(b, 0):
                turn = self.turn.get(x + y)
                if (turn is not None and x_born <= y_gone and y_born < x_gone
                        and turn < min(x_gone, until) and turn <= y_gone):
                    return False
        return True

    def learn(self, words: Iterable[str]) -> None:
        """Find the ids of new words, in one walk over their trie."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if self.apart.cache_info().currsize > REMEMBERED:
            self.apart.cache_clear()
        before, last, turn, apart = "", [""], self.turn, self.apart
        for word in sorted(w for w in words if w not in self.words):
            del last[len(os.path.commonprefix((word, before))) + 1:]
            for end in range(len(last), len(word) + 1):
                start = end - 1
                piece = word[start:end]
                while not ((piece in turn or start == end - 1) and apart(last[start], piece)):
                    start -= 1
                    piece = word[start:end]
                last.append(piece)
            ids, end, before = [], len(word), word
            while end:
                piece = last[end]
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.words[word] = np.array(ids[::-1], "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        words = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.words.__getitem__, own)) for own in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids.  A mark that stood in the text itself becomes a blank."""
        value = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        text = b"".join(value.get(i) or self.pieces[i].encode() for i in ids).decode("utf-8", "replace")
        return text.replace(MARK, " ")[1:]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, at most ``TEXTS`` at a time."""
    for batch in batches:
        yield from (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS))


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary, kept by a worker between tasks."""
    return Vocabulary(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for every row; a null or empty text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in _slices(batches):
            ids = known.encode([x or "" for x in batch.column("text").to_pylist()])
            at = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), flat)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` of (doc_id, ids) with the text of the ids; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in _slices(batches):
            texts = [known.decode(x.as_py()) if x.is_valid else None for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def subwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of each document, and a digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decoded(encoded(read_table(spark, tables_dir, "documents"), model), model)
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
