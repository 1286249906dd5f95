"""Aligned tokens against a comparison of all pairs of tokens of each text."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids: list[int], values) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at := at + len(values(i))))
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    a, b, letter = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), alignment.byte_letters()
    a.encode_special_tokens = True

    def a_bytes(i: int) -> bytes:
        return bytes(letter[c] for c in a.id_to_token(i))

    def b_bytes(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found, docs = [], Counter()
    for text in texts:
        ids = (a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or ""))
        sides = [spans(x, v) for x, v in zip(ids, (a_bytes, b_bytes))]
        if not text or any(b"".join(map(v, x)) != b" " + text.encode() for x, v in zip(ids, (a_bytes, b_bytes))):
            sides = [[], []]
        links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e]
        docs.update(set(links))
        found.append((sides, links))
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    out = []
    for (one, two), links in found:
        ends = sorted({e for _, _, e in one} & {e for _, _, e in two})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (one, two)) for start, end in zip([0, *ends], ends)]
        out.append((len(one), len(two), len(groups), len(links), sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links),
                    sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_equals_a_comparison_of_all_tokens(spark, frequent, monkeypatch):
    """With few frequent pairs the counts of most others are joined."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 200)
    texts = ["The quick brown fox", "the quick brown fox jumps", "été à la plage  naïveté", "a\tb\n\n c", "mark ▁ in text", "<|endoftext|> and </s> <unk>",
             "漢字 and 😀", " ", " x", "é", None, "", "word " * 300, "x" * 700] + ["The quick brown fox"] * 9 + ["\x00\x7f", "fox <0x41>", "ﬁn ½"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment(docs, *PATHS).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts) and len(got) == len(texts)
    assert got[0][0] > 0 and got[4] == (0, 0, 0, 0, 0, 0, "")


def test_no_documents(spark):
    assert alignment.alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_words_encoded_apart_give_the_tokens_of_the_whole_text():
    signs = [*" \n\t  \u0085\x1cab'sé1漢!?_", "'ll", "  ", "\r\n", " \n ", "<|endoftext|>", "᠎", "́", "😀"]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(signs, size=rng.integers(1, 12))) for _ in range(20_000)]
    own = alignment.ByteLevel(PATHS[0])
    whole = [e.ids for e in own.model.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == whole
