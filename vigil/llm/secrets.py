"""Finding secrets by their form, and passwords by what they would cost to guess.

Labelled values, access keys and long hexadecimal numbers are secrets by their form.  A
value in another place where credentials stand is one if it is hard to guess: it is cut
into words, dates, repeats, keyboard walks and single signs such that the guesses needed
are fewest, and still needs many.  Words cost as much as they are rare in the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import read_table
from vigil.llm.variants import word_counts

#: A word is known if more than one word of the corpus in so many is this word; so at most
#: this many words are known.
KNOWN = 100_000

#: Letters that a known word has at least and at most.
SHORTEST, LONGEST = 3, 32

#: Words that passwords are made of more often than texts are, and stand-ins for passwords.
HABITS = ("admin changeme default dragon dummy example guest hello hidden letmein login master monkey none null pass passwd "
          "password placeholder redacted removed root sample secret shadow test token user welcome your").split()
HABIT_COST = 1.5

#: Kinds of secrets, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "value")

_LABEL = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""(?:{_LABEL})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    rf"""(?:{_LABEL}|pwd|passphrase|passcode|credentials?|(?:access|private|account)[_-]?key)["']?\s?(?:=>|:=|[:=])\s?["']?([^\s"'<>]+)"""
    r"""|\bbearer\s([^\s"'<>,;]+)|://[^\s/:@]*:([^\s/@]+)@""", re.ASCII | re.IGNORECASE)
#: A text without any of these has no labelled value and no place for credentials.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "://")

_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_PLACE = {c: (row, column) for row, keys in enumerate(_ROWS) for column, c in enumerate(keys)}
_LOOKS_LIKE = str.maketrans("@4310$57", "aaeiosst")
#: Dates as (pattern, guesses as a power of ten); matches may overlap.
_DATES = [(re.compile(f"(?=({p}))"), cost) for p, cost in (
    (r"(?:19|20)\d\d", log10(200)),
    (r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])", log10(200 * 365)),
    (r"(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d", log10(200 * 365)))]
_FIRST_KEY, _TURN, _ONWARD = log10(47), log10(8), 0.1


def _step(a: str, b: str) -> tuple[int, int] | None:
    """How the keyboard, the alphabet or the digits lead from one sign to the next."""
    if a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1:
        return 9, ord(b) - ord(a)
    if a in _PLACE and b in _PLACE:
        down, right = (y - x for x, y in zip(_PLACE[a], _PLACE[b], strict=True))
        if max(abs(down), abs(right)) == 1:
            return down, right
    return None


def guess_cost(value: str, words: dict[str, float]) -> float:
    """The guesses that ``value`` needs, as a power of ten: the least sum over all ways to
    cut it into spans.  ``words`` has the cost of each known word, in lower case."""
    lower = "".join(c.lower() if c.isascii() else c for c in value)
    plain, dates = lower.translate(_LOOKS_LIKE), {}
    for pattern, cost in _DATES:
        for m in pattern.finditer(value):
            dates.setdefault(m.end(1), []).append((m.start(), cost))
    best, changed = [0.0], [0]
    repeat = walk = float("inf")
    before = None
    for end, c in enumerate(value, 1):
        sign = log10(10 if c.isdigit() else 26 if c.isalpha() else 33)
        costs = [best[-1] + sign]
        changed.append(changed[-1] + (c != plain[end - 1]))
        if end > 1:
            repeat = min(repeat, best[end - 2] + sign) + _ONWARD if c == value[end - 2] else float("inf")
            step = _step(lower[end - 2], lower[end - 1])
            walk = min(walk + (_ONWARD if step == before else _TURN), best[end - 2] + _FIRST_KEY + _TURN) if step else float("inf")
            before = step
            costs += [repeat, walk]
        costs += [best[start] + cost for start, cost in dates.get(end, ())]
        for start in range(max(0, end - LONGEST), end - SHORTEST + 1):
            if (cost := words.get(plain[start:end])) is not None:
                costs.append(best[start] + cost + log10(2) * (changed[end] - changed[start]))
        best.append(min(costs))
    return best[-1]


def secret_spans(text: str, words: dict[str, float], least_cost: float) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each secret in a text, in code points and in order."""
    found = [(m.start(), kind, m.end()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        found.sort()
        starts, reach = [a for a, _, _ in found], [0, *accumulate((b for _, _, b in found), max)]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if end > reach[bisect_right(starts, start)] and guess_cost(text[start:end], words) >= least_cost:
                found.append((start, "value", end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def word_costs(docs: DataFrame) -> dict[str, float]:
    """The cost of each known word: how many words of the corpus there are for one of it,
    as a power of ten."""
    counts = word_counts(docs, SHORTEST, 1).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") > total / KNOWN) & (F.length("word") <= LONGEST)).collect()
    return {r.word: log10(total / r.n) for r in known} | dict.fromkeys(HABITS, HABIT_COST)


def find_secrets(docs: DataFrame, least_cost: float = 10.0) -> DataFrame:
    """(doc_id, found) for every row; ``found`` lists kind, start and end of each secret in
    code points, by start and then in the order of ``KINDS``.

    Spans of one kind don't overlap; a value inside a secret of another kind isn't listed
    again.  A value is a secret if it takes 10 ** ``least_cost`` guesses or more.  A null
    text has no secrets.
    """
    words = docs.sparkSession.sparkContext.broadcast(word_costs(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, k, b in secret_spans(text.as_py() or "", words.value, least_cost)]
                     for text in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found array<struct<kind:string,start:long,end:long>>")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != "value")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(written(by_form), 256).alias("base_sha256"), written(F.col("found")).alias("spans"), number("value"))
