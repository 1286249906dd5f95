"""Personal data replaced by format-preserving pseudonyms.

Each value that passes its format's checks is numbered within the format, the number
is permuted by a keyed Feistel network, and the result is written in the same format.
The permutation is one to one and depends only on the key, so equal values stay equal
in all documents and different ones stay different.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import packed, read_table, unpacked

ROUNDS = 8

#: Signs that are permuted together.
PIECE = 64

#: For trials only: whoever knows the key can undo the pseudonyms.
EXAMPLE_KEY = "an example key"


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed one-to-one map of 0..size-1 to itself; ``back`` inverts it.

    A Feistel network permutes the least even number of bits that holds ``size``, and
    is applied again while its result lies outside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, n = (1 << half) - 1, half // 8 + 1

    def turn(i: int, x: int) -> int:
        salt = f"{kind}:{size}:{i}:".encode()
        return int.from_bytes(blake2b(salt + x.to_bytes(n, "big"), key=key, digest_size=min(64, n + 8)).digest(), "big") & mask

    while True:
        a, b = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            a, b = (b ^ turn(i, a), a) if back else (b, a ^ turn(i, b))
        value = a << half | b
        if value < size:
            return value


def luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refilled(text: str, marks: str) -> str:
    """``text`` with its digits replaced by those of ``marks``."""
    new = iter(marks)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def card(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A card number of 13 to 19 digits with a right check digit; so is the result."""
    digits = _digits(text)
    if not 13 <= len(digits) <= 19 or luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = str(shift(int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
    return _refilled(text, body + str(luhn(body)))


def phone(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A telephone number; a country code in front of ten digits stays.  Ten digits at
    most follow +1."""
    digits = _digits(text)
    own = min(len(digits), 10)
    if not 7 <= len(digits) <= (11 if text.startswith("+1") else 15):
        return None
    return _refilled(text, digits[:-own] + str(shift(int(digits[-own:]), 10 ** own)).zfill(own))


def social(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A United States social security number: area not 000, 666 or 900 and above."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [x for x in range(1, 900) if x != 666]
    n = shift((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999)
    return f"{areas[n // 9999 // 99]:03d}-{n // 9999 % 99 + 1:02d}-{n % 9999 + 1:04d}"


def address(text: str, shift: Callable[[int, int], int]) -> str | None:
    """An IPv4 address outside 0.0.0.0/8."""
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or not parts[0] or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    n = shift(int.from_bytes(bytes(parts), "big") - (1 << 24), (1 << 32) - (1 << 24)) + (1 << 24)
    return ".".join(map(str, n.to_bytes(4, "big")))


def day(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A calendar day of 1900 to 2099, as year-month-day or day/month/year."""
    try:
        found = date.fromisoformat(text) if "-" in text else date(*map(int, reversed(text.split("/"))))
    except ValueError:
        return None
    low, high = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
    if not low <= found.toordinal() <= high:
        return None
    new = date.fromordinal(low + shift(found.toordinal() - low, high - low + 1))
    return new.isoformat() if "-" in text else new.strftime("%d/%m/%Y")


def signs(text: str, shift: Callable[..., int]) -> str | None:
    """Letters and digits, each permuted within its own class; other characters stay.  Long
    values are permuted in pieces, each by its own permutation."""
    return "".join(_piece(text[at: at + PIECE], shift, f":{at}" if at else "") for at in range(0, len(text), PIECE))


def _piece(text: str, shift: Callable[..., int], place: str) -> str:
    classes = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in text]
    n, size, out = 0, 1, []
    for c, own in zip(text, classes, strict=True):
        n, size = n * len(own) + own.index(c), size * len(own)
    n = shift(n, size, place)
    for own in reversed(classes):
        n, at = divmod(n, len(own))
        out.append(own[at])
    return "".join(reversed(out))


def email(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A mail address; its domain stays."""
    name, _, domain = text.rpartition("@")
    return f"{signs(name, shift)}@{domain}"


def secret(text: str, shift: Callable[[int, int], int]) -> str | None:
    """A password, token or access key after its label or prefix, which stays."""
    value = re.search(r"(?<=^AKIA)\w+$" if text.startswith("AKIA") else r"[^\s\"'=:]+(?=[\"']?$)", text)
    return text[: value.start()] + signs(value[0], shift) + text[value.end():] if value else None


#: What each kind of value looks like, in the order in which kinds are tried.
FORMATS: dict[str, tuple[str, Callable]] = {
    "email": (r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", email),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|secret|token|api_?key|access_?key)\w*\s?[=:]\s?[\"']?[A-Za-z0-9+/_-]{8,}[\"']?", secret),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", address),
    "day": (r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])", day),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", social),
    "card": (r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])", card),
    "phone": (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])", phone),
}
#: How cards are written.  A card number with other digits beside it has to look like this,
#: or else every table of numbers would hold some.
_CARD_GROUPS = re.compile(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}[ -]\d{4}[ -]\d{5}", re.ASCII)
#: Where one group of digits ends and the next begins.
_BETWEEN = re.compile(r"(?<=[0-9])[^0-9]+(?=[0-9])")
#: A text without any of these signs holds none of them.
_HINT = re.compile(r"[0-9@=:]|AKIA")


def _values(kind: str, text: str, taken: list[tuple[int, int, str, str]], key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, pseudonym) of each value of one kind outside the ``taken`` ones.

    A match can take in digits that stand before or after the value.  If it fails, it is
    tried with fewer groups of digits at its end, and then from its next group on.
    ``taken`` is in order, and its spans don't overlap.
    """
    pattern, at, tried, starts = _patterns()[kind], 0, 0, [t[0] for t in taken]
    while m := pattern.search(text, at):
        start, borders = m.start(), [x.span() for x in _BETWEEN.finditer(text, m.start(), m.end())]
        at = borders[0][1] if borders else m.end()
        for end in (m.end(), *(a for a, _ in reversed(borders))):
            before = bisect_left(starts, end)
            if before and taken[before - 1][1] > start or end < m.end() and not pattern.fullmatch(text, start, end):
                continue
            if kind == "card" and (start < tried or end < m.end()) and not _CARD_GROUPS.fullmatch(text, start, end):
                continue
            new = _pseudonym(kind, text[start: end], key)
            if new is not None:
                yield start, end, kind, new
                at = end
                break
        else:
            tried = m.end()


def pseudonymised(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and (kind, start, end) of each replaced value in the
    original text.  Kinds are tried in order; a value belongs to the first that takes it."""
    if not _HINT.search(text):
        return text, []
    taken: list[tuple[int, int, str, str]] = []
    for kind in FORMATS:
        taken = sorted([*taken, *_values(kind, text, taken, key)])
    out, at = [], 0
    for start, end, _, new in taken:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [(k, a, b) for a, b, k, _ in taken]


@lru_cache(1)
def _patterns() -> dict[str, re.Pattern]:
    return {kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in FORMATS.items()}


@lru_cache(1 << 16)
def _pseudonym(kind: str, value: str, key: bytes) -> str | None:
    return FORMATS[kind][1](value, lambda n, size, place="": permute(n, size, key, kind + place))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, rest, found) for every row; see ``packed``.  ``found`` lists kind,
    start and end of each replaced value in the original text, counted in code points.
    A null text stays null and has none."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            done = [(None, []) if (x := text.as_py()) is None else pseudonymised(x, key.encode()) for text in batch.column("text")]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for _, found in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t for t, _ in done], pa.string()), batch.column("rest"),
                 pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "text", "rest", "found"])

    rows = packed(docs)
    kind, rest = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "rest"))
    return rows.mapInArrow(run, f"doc_id {kind}, text string, rest {rest}, found array<struct<kind:string,start:int,end:int>>")


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in its texts."""
    return unpacked(replace_personal_data(docs, key), docs)


def personal_data_job(spark: SparkSession, tables_dir: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Which personal data does each document hold, and how does it read without them?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).select("doc_id", "text", F.size("found").alias("n_replaced"), "found")
