"""Passage removal, subword ids and language-model scores against direct computations."""

import os
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm import ngrams, substrings, subwords


def plain_passages(rows, window):
    """What is left of each text, window by window."""
    first, texts = {}, {i: (t or "").encode().split() for i, t in rows}
    stay = {i: [True] * len(w) for i, w in texts.items()}
    for i in sorted(texts):
        for at in range(len(texts[i]) - window + 1):
            key = tuple(texts[i][at: at + window])
            if first.setdefault(key, (i, at)) != (i, at):
                stay[i][at: at + window] = [False] * window
    return {i: (len(w), stay[i].count(False), sha256(b" ".join(x for x, s in zip(w, stay[i], strict=True) if s)).hexdigest())
            for i, w in texts.items()}


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: shared passages, whole copies, loops, nulls and a long text."""
    rng = np.random.default_rng(3)
    pool = [" ".join(f"w{x}" for x in rng.integers(0, 300, 60)) for _ in range(8)]
    rows = [None, "", " \n", "few words", pool[0], pool[0], pool[0] + " " + pool[0], "a b " * 50, "a " * 90, "é " * 25]
    for n in range(60):
        words = pool[n % 8].split()
        a, b = sorted(rng.integers(0, 61, 2))
        rows.append(" ".join([f"own{n}", *words[a:b], f"x{n}", *pool[(n * 3) % 8].split()[:n % 40], "end"]))
    return [*rows, " ".join(rng.choice(pool, 400)), pool[3].upper()]


def test_repeated_passages_are_removed(spark, texts, scratch):
    rows = [(3 * i % 101, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.repeated_passages_job(spark, scratch).collect()}
    assert got == plain_passages(rows, 20)


def test_passages_have_their_source(spark):
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(7, " ".join(words)), (9, "new " + " ".join(words[10:90]) + " new"), (None, " ".join(words))], "doc_id long, text string")
    found = substrings.repeated_passages(docs).select("doc_id", "start", "words", "source_id", "source_start").collect()
    assert [tuple(r) for r in found] == [(9, 1, 80, 7, 10)]


def test_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, "y"), (2, text, None), (2, "short", "z")], "doc_id long, text string, gone string")
    cut = substrings.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "rest.gone")
    assert sorted(map(tuple, cut.collect()), key=str) == sorted([(1, 30, 0, "x"), (1, 30, 0, "x"), (None, 30, 0, "y"), (2, 30, 30, None), (2, 1, 0, "z")], key=str)
    assert substrings.drop_repeated_passages(docs.limit(0)).count() == 0


def test_subwords_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = np.random.default_rng(4)
    odd = ["  two  blanks ", "tab\tand\nline\r\n", "日本語 ゼ 🙂", "aaaaaaaaaaa", *(" " * n + "z" for n in range(40))]
    odd += ["".join(rng.choice(list("ab  e\nt-ing=\t.0"), 60)) for _ in range(300)]
    rows = list(enumerate([*texts, *odd]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in subwords.decoded(subwords.encoded(docs, path), path).collect()}
    library = SentencePieceProcessor(model_file=path)
    for i, text in rows:
        assert got[i].ids == library.encode(text or "")
        assert got[i].text == (text or "")
    assert subwords.encoded(docs.limit(0), path).count() == 0


def test_count_filter():
    rng = np.random.default_rng(6)
    keys, counts = rng.integers(0, 2**63, 20_000).astype(np.uint64), rng.geometric(0.05, 20_000)
    held = ngrams.CountFilter(keys, counts)
    assert np.mean(np.abs(held.counts(keys) / counts - 1) < 0.2) > 0.99
    assert (held.counts(keys) >= counts / 1.2).all()
    assert np.mean(held.counts(rng.integers(0, 2**63, 20_000).astype(np.uint64)) > 0) < 0.01


@pytest.mark.parametrize("size", [1 << 22, 500])
def test_scores_equal_direct_counts(spark, texts, monkeypatch, size):
    monkeypatch.setattr(ngrams, "SLICE", size)
    monkeypatch.setattr(ngrams, "FREQUENT", 100)
    monkeypatch.setattr(ngrams, "COMMON", 400)
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    train = [w for i, w in split.items() if crc32(str(i).encode()) % 5 != 1]
    one, two = Counter(x for w in train for x in w), Counter(x for w in train for x in zip([None, *w[:-1]], w, strict=True))
    total = sum(one.values())
    mass = total + 0.5 * (len(one) + 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = ngrams.text_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).collect()
    assert len(got) == len(texts)
    for r in got:
        w = split[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (crc32(str(r.doc_id).encode()) % 5 == 1, len(w), sum(x in one for x in w), total)
        assert r.base_score == pytest.approx(sum(log10((one[x] + 0.5) / mass) for x in w))
        direct = sum(log10((two[a, b] + ngrams.PRIOR * (one[b] + 0.5) / mass) / (one[a] + ngrams.PRIOR)) for a, b in zip([None, *w[:-1]], w, strict=True))
        assert abs(r.score - direct) < 0.09 * len(w) + 0.5


def test_scores_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    got = ngrams.text_scores(docs, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (1, 0, 0), (3, 0, 0)]
    assert ngrams.text_scores(docs.limit(0), F.lit(True)).count() == 0


def test_edges_around_a_frequent_phrase_are_dealt_out(spark):
    rng = np.random.default_rng(5)
    phrase = [f"p{i}" for i in range(16)]
    texts = [" ".join([*(f"w{n}" for n in rng.integers(0, 10**6, 30)), *phrase, *(f"w{n}" for n in rng.integers(0, 10**6, 30))]) for _ in range(800)]
    texts += texts[:50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    held = substrings.placed_edges(docs, 20, 800).where("source_id is null").groupBy("minimizer").agg({"n": "sum"}).toPandas()
    assert held["sum(n)"].max() < 800
    found, plain = ({(r.doc_id, r.start + i) for r in substrings.repeated_passages(docs, 20, most).collect() for i in range(r.words)} for most in (800, 10**9))
    assert found == plain == {(i, at) for i in range(800, 850) for at in range(76)}


def test_memory_of_word_pieces_is_emptied(monkeypatch):
    """Made-up new words without end must not fill a worker, and ids stay those of the library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [" ".join(f"{a}made{b}up" for b in "abcdefghij") for a in "klmnopqrst"]
    model, held = SentencePieceProcessor(model_file=path), []
    for most in (10**6, 50):
        monkeypatch.setattr(subwords, "REMEMBERED", most)
        known = subwords.Vocabulary(path)
        assert [np.frombuffer(known.encode([x])[0], "<i4").tolist() for x in texts] == [model.encode(x) for x in texts]
        held.append(known.apart.cache_info().currsize)
    assert held[1] < held[0] / 2
