"""Near duplicates and repeated lines against direct computations over small tables."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import lines, simhash

WORDS = "alpha beta gamma delta Epsilon zeta\teta theta\n iota kappa lambda mu".split(" ")


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: copies, small edits, nulls, empty and very long texts."""
    rng = np.random.default_rng(5)
    made = [" ".join(rng.choice(WORDS, 300)) for _ in range(12)]
    rows = [None, "", " \n ", "One", "one", "two words"]
    for t in made:
        words = t.split(" ")
        rows += [t, t, " ".join([*words[:150], "new", *words[151:]]), t + " end"]
    return [*rows, " ".join(rng.choice(WORDS, 90_000)), "word " * 2000, "ÉTÉ été " * 9]


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
    grams = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def components(prints, reach):
    """Components by comparing every pair."""
    top = list(range(len(prints)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= reach:
                a, b = sorted((root(i), root(j)))
                top[b] = a
    return [root(i) for i in range(len(prints))]


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints
    assert [got[i][1] for i in range(len(texts))] == components(prints, 4)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sets(st.integers(0, 63), max_size=3)), min_size=1, max_size=60))
def test_links_within_a_group_equal_all_pairs(rows):
    """Fingerprints near a few centres: chains, stars and repeats."""
    centres = [0, 0xFF, 0xFFFF0000FFFF, 2**64 - 1]
    prints = sorted(centres[c] ^ sum(1 << b for b in bits) for c, bits in rows)
    parent = simhash.linked_rows(np.zeros(len(prints), int), np.array(prints, np.uint64), 4)
    assert parent.tolist() == components(prints, 4)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here", 1), (1, "same text here", 2), (2, "other words entirely", 3), (1, "same text here", 2), (None, "same text here", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "same text here", 2), (2, "other words entirely", 3), (None, "same text here", 4)], key=str)


def plain_lines(rows):
    """What is left of each text, line by line."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    out = {}
    for i, text in rows:
        whole = (text or "").split("\n")
        kept = [x for x in whole if gone.get(key(x), i) == i]
        out[i] = (len(whole), len(whole) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_repeated_lines(spark, scratch):
    common = "A line that many documents have"
    rows = [(i, f"{common}\nown line of document {i}\n  {common.upper()}\r\nshort") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "é" * 19), (54, "é" * 19 + "\n" + "é" * 20), (55, "é" * 20), (56, "é" * 20),
             (57, "twice held line of text"), (58, "twice held line of text"), (60, f"{common}\n{common}"), (61, "x" * 500_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in lines.repeated_lines_job(spark, scratch).collect()}
    assert got == plain_lines(rows)


def test_lines_keep_other_columns_and_rows_without_id(spark):
    line = "the very same line of text"
    docs = spark.createDataFrame([(None, line, "x"), (1, line, "y"), (2, line, None), (3, line, "z"), (3, line, "z")], "doc_id long, text string, n_lines string")
    cut = lines.without_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == sorted([(None, line, "x"), (1, "", "y"), (2, "", None), (3, line, "z"), (3, line, "z")], key=str)


@pytest.mark.parametrize("step", [simhash.near_duplicates, simhash.without_near_duplicates, lines.without_repeated_lines])
def test_empty_tables(spark, step):
    assert step(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
