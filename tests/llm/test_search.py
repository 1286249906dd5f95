"""Exact search against all scores, and fingerprints against direct computations."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import imatch, topk


@pytest.mark.parametrize("copies", [0, 300])
def test_top_k_equals_all_scores(spark, copies, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 8)) * rng.uniform(0.1, 3, (700, 1))
    x[:copies] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1050, [float("inf")] * 8), (1100, [9.0, 1.0]), (1150, [])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(256 * np.pad(np.array(v, float), (0, 8 - len(v)))).astype(int) for i, v in rows if i < 1000 or i in (1100, 1150)}
    want = []
    for q in sorted(i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want


def test_top_k_of_few_or_no_rows(spark):
    one = topk.whole_vectors(spark.createDataFrame([(50, [1.0]), (3, [2.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in topk.top_k(one, one.where("vec_id = 50")).collect()] == [(50, 1, 3, 256 * 512)]
    assert topk.top_k(one.limit(0), one.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 50_000, size)) for size in rng.integers(60, 900, 60)]
    texts += [None, "", "é", "the the", texts[5], "long " * 40_000]
    ids = [3 * i + 5000 * (i > 30) for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in imatch.edit_robustness(docs).collect()}
    for at, i in enumerate(ids):
        text, after = texts[at] or "", texts[(at + 1) % len(texts)] or ""
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert got[ids[5]].fingerprint == got[ids[64]].fingerprint
    assert np.mean([got[i].near_edited for i in ids[:60]]) > 0.15
    assert np.mean([got[i].near_next for i in ids[:59]]) < 0.02
    assert imatch.edit_robustness(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [448, 896, 1792])
def test_fingerprints_of_near_copies_of_neighbouring_lengths(spark, size):
    text = " ".join(f"w{n}" for n in np.random.default_rng(size).integers(0, 50_000, 600))[:size]
    docs = spark.createDataFrame([(text, text + "x")], "text string, longer string")
    common = imatch.common_terms(docs, 1.0)
    one, two = (imatch.fingerprint(docs[c], common) for c in ("text", "longer"))
    there, back = docs.select(one.alias("a"), two.alias("b")).select(imatch.likeness(F.col("a"), F.col("b")), imatch.likeness(F.col("b"), F.col("a"))).first()
    assert there == back > 0.9


def test_fingerprints_of_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    words, texts = [f"w{n}" for n in rng.integers(0, 50_000, 200)], []
    for i in range(40):
        texts.append(" ".join(f"new{i}" if at == 5 * i else w for at, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert np.mean([r.near_next for r in imatch.edit_robustness(docs).collect()]) > 0.8


@pytest.mark.parametrize("times, least", [(2, 0.3), (3, 0.2), (6, 0.07)])
def test_likeness_falls_with_the_part_in_common(spark, times, least):
    """A text and one several times as long that begins with it."""
    found = []
    for seed in range(12):
        text = " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 50_000, 2400))
        docs = spark.createDataFrame([(text[: len(text) // times], text)], "text string, longer string")
        one, two = (imatch.fingerprint(docs[c], imatch.common_terms(docs, 1.0)) for c in ("text", "longer"))
        found.append(docs.select(one.alias("a"), two.alias("b")).select(imatch.likeness(F.col("a"), F.col("b"))).first()[0])
    assert least < np.mean(found) < 1.2 / times


def test_outlying_ids_leave_documents_spread(spark, monkeypatch):
    monkeypatch.setattr(imatch, "RANGE", 10)
    ids = [*range(3000), 10 ** 15, -10 ** 15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(4)
    after = dict(zip(sorted(ids), [*sorted(ids)[1:], min(ids)], strict=True))
    rows = imatch.with_next(docs)
    assert {r.doc_id: int(r.next_text) for r in rows.collect()} == after
