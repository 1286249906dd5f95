"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from vigil.llm import variants


def edits(word: str, letters: str) -> set[str]:
    """All words one edit away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}) - {word}


def grouped(texts) -> dict:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, form, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word in counts:
        near[word] = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        form[word] = near[word][0] if near[word] and counts[near[word][0]] >= 5 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def rows_of(texts, spark):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(docs).collect()}


@pytest.mark.parametrize("pass_words", [1 << 25, 100])
def test_equals_a_comparison_of_all_words(spark, pass_words, monkeypatch):
    """Made-up words of few letters, so that many are near each other; × is a letter, É stays as it is."""
    monkeypatch.setattr(variants, "PASS_WORDS", pass_words)
    monkeypatch.setattr(variants, "TASK_WORDS", 50)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aÉ×"), size=rng.integers(5, 8))) for _ in range(300)]
    texts = [" ".join(np.array(words)[np.minimum(rng.geometric(0.01, 400), 300) - 1]) for _ in range(30)]
    chain = ["letters"] * 3000 + ["lettersx"] * 500 + ["lettersxy"] * 90 + ["letterzxy"] * 12
    long = "q" * 70_000
    texts += [" ".join(chain), None, "", "1 2-3", "ABbABb,abbabb;Abbabb abbabB.abbabb", f"{long} {long}x " * 6 + long * 2]
    got = rows_of(texts, spark)
    want = grouped(texts[:-1]) | {long: (None, long, 6, 1, None), long + "x": (None, long + "x", 6, 1, None)}
    assert got == want
    assert got["letterzxy"][:2] == ("lettersxy", "letters") and sum(r[3] for r in got.values()) > 50


def test_no_words(spark):
    assert rows_of([None, "", "short"], spark) == {}
    assert variants.spelling_variants(spark.createDataFrame([], "doc_id long, text string, word string, n int")).count() == 0
