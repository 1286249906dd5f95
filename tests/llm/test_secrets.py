"""Secrets by form against a plain scan, and guess costs against all ways to cut a value.
All credentials here are made up for the test."""

import re
from functools import cache
from math import log10

import numpy as np
import pytest

from vigil.llm import secrets

WORDS = {"horse": 3.0, "correct": 3.5, "password": 1.5, "cor": 4.0}


@pytest.mark.parametrize("weak, strong", [
    ("passwordpassword", "pkzvwfrqpbsxwmrd"), ("P4ssw0rd", "Pzkv0wrq"), ("aaaaaaaaaaaaaaaa", "aqzbkvnxwmtjhruf"), ("qwertyuiop", "qhwpzmtbka"),
    ("correct2019-02-28", "correct2019-42-58"), ("123456789012", "174950283617")])
def test_patterns_cost_less_than_random_signs(weak, strong):
    assert secrets.guess_cost(weak, WORDS) + 3 < secrets.guess_cost(strong, WORDS)


def test_cost_is_the_least_over_all_cuts():
    """Values of words and signs without other patterns, cut in every possible way."""
    @cache
    def least(value: str) -> float:
        whole = [WORDS[value]] if value in WORDS else []
        single = [sum(log10(33 if c in "%&" else 26) for c in value)]
        return min(whole + single + [least(value[:i]) + least(value[i:]) for i in range(1, len(value))]) if value else 0.0

    rng = np.random.default_rng(3)
    for _ in range(12):
        value = "".join(rng.permutation(["horse", "correct", "cor", "k", "%", "z"])[:4])
        assert secrets.guess_cost(value, WORDS) == pytest.approx(least(value))
    assert secrets.guess_cost("", WORDS) == 0


def by_form(text: str) -> list[tuple[int, int, str]]:
    found = []
    for at, (kind, pattern, size) in enumerate([
            ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
            ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]):
        found += [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[1]) >= size]
    return [s for _, _, s in sorted(found)]


def test_spans_in_documents(spark):
    texts = ["é token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" x", "secret:token:abcdefgh", "PASSWORD='abcde' Token=abcdef AKIA" + "A1" * 8 + " AKIAAKIA",
             "pwd: hunter", "pwd: zK9#vQ!x7Lm&2w", "see ftp://me:zK9vQx7Lm2wRt@host", "ſecret = abcdefgh", None, "", "0" * 23 + "g" + "f" * 24, "token = " + "x7" * 20_000,
             "password = zK9vQx7%Lm&2wRt"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(3)
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.found] for r in secrets.find_secrets(docs).collect()}
    values = {4: ["value:5:19"], 5: ["value:13:26"], 11: ["value:11:26"]}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if not s.startswith("value")] == by_form(text or "")
        assert [s for s in got[i] if s.startswith("value")] == values.get(i, [])
    assert secrets.find_secrets(docs.limit(0)).count() == 0
