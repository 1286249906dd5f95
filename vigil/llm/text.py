"""Reading documents, carrying their other columns along, and hashing words in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: \x20 and \x09 to \x0D.  ``bytes.split``,
#: ``bytes.strip`` and ``bytes.lower`` follow the same ASCII rules.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text hashed at once, so that memory does not grow with the batch.
BLOCK_BYTES = 1 << 17


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of parquet tables, by any path that Spark can open."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): the other columns travel inside one struct, so that no
    name of theirs can clash with a column that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None).cast("string")).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, back from ``packed`` rows."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c)
                         for c in docs.columns))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a key."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    size = 1 << max(16, int(n - 1).bit_length())
    if (base, size) not in _powers:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base, size] = np.multiply.accumulate(steps)
    return _powers[base, size][:n]


def sums_of_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, all from one running sum."""
    inverse = pow(base, -1, 1 << 64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of several texts, and where each text's words begin.

    ``data`` holds the UTF-8 bytes of the texts one after another, and text i lies
    between offsets[i] and offsets[i + 1].
    """
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    joined = inside[1:] & inside[:-1] & ~first[1:-1]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], joined))) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1 if len(data) else starts
    return sums_of_runs(_BYTE[data], starts, ends, _BASE), np.searchsorted(starts, offsets)


class Block(NamedTuple):
    """Some rows of a column of texts: ``data[offsets[i]:offsets[i + 1]]`` is the text of
    row ``row + i``, and ``words[first[i]:first[i + 1]]`` are the hashes of its words."""

    row: int
    end: int
    data: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    first: np.ndarray


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of values[start:end] for each pair; none where end is not above start."""
    if values.dtype == bool:
        return np.array([np.count_nonzero(values[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], float)
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[np.maximum(starts, ends)] - total[starts]


def text_blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a column of texts into blocks of about BLOCK_BYTES, one text at least.  A null
    is an empty text.  With ``lower`` the letters A-Z count as a-z."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        part = data[at[row]: at[end]]
        if lower:
            part = part + np.where((part >= 65) & (part <= 90), 32, 0).astype(np.uint8)
        offsets = at[row: end + 1] - at[row]
        yield Block(row, end, part, offsets, *hashed_words(part, offsets))
        row = end
