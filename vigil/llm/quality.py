"""A quality classifier that needs no labelled documents.

Simple heuristics vote that a document is bad or abstain.  Expectation-maximisation
over how their votes fall together estimates how often each one is right, which gives
every document a probability of being good.  These weak labels train a linear scorer
over hashed words and character shapes, which also judges documents on which no
heuristic votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import SPACE, hashed_words, packed, read_table, sums, text_blocks, unpacked

#: The labellers: each votes "bad" when its measure passes the limit.
LABELLERS = {
    "repeats": (lambda m: m["repeated"], 0.25),       # words equal to the one before
    "monotony": (lambda m: -m["distinct"], -0.12),    # few distinct words in a long text
    "symbols": (lambda m: m["symbols"], 0.10),        # marks other than ordinary punctuation
    "standing": (lambda m: m["standing"], 0.15),      # marks that stand alone between words
    "doubled": (lambda m: m["doubled"], 0.05),        # the same mark twice in a row
    "wordless": (lambda m: -m["letters"], -0.85),     # few letters among visible characters
    "shouting": (lambda m: m["capitals"], 0.50),      # capitals among letters
}

#: Each labeller is taken to vote against at most this share of good documents.
MOST_FALSE_VOTES = 0.005

WORDS, SHAPES = 1 << 16, 16 ** 3
SIZE = WORDS + SHAPES + 2
#: So many words or shapes count half of what many do.
FEW_WORDS, FEW_SHAPES = 5, 30

#: Sixteen character classes, whose runs of three are the shape features.
_CLASS = np.full(256, 15, np.uint32)
_CLASS[128:] = 1
_CLASS[ord("a"): ord("z") + 1] = 1
_CLASS[ord("A"): ord("Z") + 1] = 2
_CLASS[ord("0"): ord("9") + 1] = 3
_CLASS[SPACE] = 0
for _i, _c in enumerate([".", ",", "'\"", "-", ":;", "!?", "()[]", "|", "*#", "%&$", "<>{}="], 4):
    _CLASS[[ord(x) for x in _c]] = _i


def _shapes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte, and an index for each three in a row."""
    shape = _CLASS[data]
    return shape, shape[:-2] * 256 + shape[1:-1] * 16 + shape[2:] + WORDS


def votes(column: pa.Array) -> np.ndarray:
    """One number for each text, with a bit for each labeller that votes against it."""
    found = [np.zeros(0, np.int32)]
    for block in text_blocks(column):
        shape, _ = _shapes(block.data)
        row = np.repeat(np.arange(block.end - block.row), np.diff(block.first)).astype(np.uint64)
        own = np.sort(row << np.uint64(40) | block.words >> np.uint64(24))
        distinct = np.bincount((own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0] >> np.uint64(40)).astype(np.int64), minlength=block.end - block.row)
        n, at, ends = np.diff(block.first), block.offsets[:-1], block.offsets[1:]
        same, marks = np.diff(block.words, append=np.uint64(0)) == 0, shape >= 9
        capitals, letters = sums(shape == 2, at, ends), sums((shape == 1) | (shape == 2), at, ends)
        visible = np.maximum(1, sums(shape > 0, at, ends))
        doubled = marks & (np.diff(block.data, prepend=np.uint8(0)) == 0)
        space = np.concatenate(([True], shape == 0, [True]))
        alone = marks & space[:-2] & space[2:]
        measures = {
            "repeated": np.where(n >= 8, sums(same, block.first[:-1], block.first[1:] - 1) / np.maximum(1, n), 0),
            "distinct": np.where(n >= 40, distinct / np.maximum(1, n), 1),
            "symbols": sums(marks, at, ends) / visible,
            "standing": sums(alone, at, ends) / np.maximum(1, n),
            "doubled": sums(doubled, at, ends) / visible,
            "letters": np.where(visible - sums(shape == 3, at, ends) >= 8, (letters + sums(shape == 3, at, ends)) / visible, 1),
            "capitals": np.where(letters >= 20, capitals / np.maximum(1, letters), 0),
        }
        found.append(sum((measure(measures) > limit).astype(np.int32) << i for i, (measure, limit) in enumerate(LABELLERS.values())))
    return np.concatenate(found)


def scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The scorer's probability that each text is good.

    Words, and shapes of three characters, each count with their mean weight, so long
    and short texts compare; with few of them the mean counts for less.
    """
    found = [np.zeros(0)]
    for block in text_blocks(column):
        z = np.full(block.end - block.row, float(weights[-1]))
        same = np.diff(block.words, append=np.uint64(0)) == 0
        for index, starts, ends, few in (
                ((block.words >> np.uint64(48)).astype(np.int64), block.first[:-1], block.first[1:], FEW_WORDS),
                (_shapes(block.data)[1], block.offsets[:-1], block.offsets[1:] - 2, FEW_SHAPES),
                (np.where(same, SIZE - 2, SIZE), block.first[:-1], block.first[1:] - 1, FEW_WORDS)):
            z += sums(np.append(weights, 0)[index], np.minimum(starts, len(index)), ends) / (np.maximum(0, ends - starts) + few)
        found.append(1 / (1 + np.exp(-z)))
    return np.concatenate(found)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of one text's features, as ``scores`` weighs them."""
    data = np.frombuffer(text, np.uint8)
    words, _ = hashed_words(data, np.array([0, len(data)]))
    a, n = np.unique((words >> np.uint64(48)).astype(np.int64), return_counts=True)
    b, m = np.unique(_shapes(data)[1].astype(np.int64), return_counts=True)
    repeated = np.count_nonzero(words[1:] == words[:-1]) / (max(0, len(words) - 1) + FEW_WORDS)
    return (np.concatenate((a, b, [SIZE - 2, SIZE - 1])),
            np.concatenate((n / (len(words) + FEW_WORDS), m / (max(0, len(data) - 2) + FEW_SHAPES), [repeated, 1.0])))


def label_model(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """The probability that a document is good, for each combination of votes.

    ``counts`` has the number of documents per combination.  Expectation-maximisation
    with two classes in which labellers vote independently.
    """
    combos = np.array(sorted(counts))
    n = np.array([counts[c] for c in combos], float)
    votes = (combos[:, None] >> np.arange(len(LABELLERS))) & 1
    bad = np.where(combos > 0, 0.9, 0.02)
    for _ in range(rounds):
        share = (bad @ n + 1) / (n.sum() + 2)
        right = ((bad * n) @ votes + 1) / (bad @ n + 2)
        wrong = np.minimum((((1 - bad) * n) @ votes + 0.01) / ((1 - bad) @ n + 1), MOST_FALSE_VOTES)
        odds = np.log(share / (1 - share)) + (votes * np.log(right / wrong) + (1 - votes) * np.log((1 - right) / (1 - wrong))).sum(1)
        bad = 1 / (1 + np.exp(-odds))
    return dict(zip(combos.tolist(), (1 - bad).tolist(), strict=True))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic scorer for the probability of being good."""
    doc = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
    index, value = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
    weights, seen = np.zeros(SIZE), np.full(SIZE, 1e-8)
    for _ in range(rounds):
        z = np.bincount(doc, weights[index] * value, len(rows))
        error = 1 / (1 + np.exp(-z)) - good
        step = np.bincount(index, value * error[doc], SIZE) / len(rows) + 1e-6 * weights
        seen += step ** 2
        weights -= 0.5 * step / np.sqrt(seen)
    return weights


def quality_scores(docs: DataFrame, sample: int = 10_000) -> DataFrame:
    """(doc_id, text, rest, score, labelled) for every row of ``docs``; see ``packed``.

    ``score`` is the scorer's probability that the document is good, ``labelled`` that
    of the label model.  The votes of all documents are counted; the scorer is fitted
    on about ``sample`` distinct texts, picked by their hash, so that copies don't crowd
    out the others.  A null or empty text has nothing to score and takes the label model's
    probability; an empty table gives an empty result.
    """
    rows = packed(docs).withColumn("text", F.col("text").cast("binary"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(votes(batch.column(0)))], ["votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [features(x.as_py() or b"") for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype(np.int32).tobytes() for i, _ in done], pa.binary()),
                 pa.array([w.astype(np.float32).tobytes() for _, w in done], pa.binary()),
                 pa.array(votes(batch.column(0)))], ["at", "weight", "votes"])

    counts = {r.votes: r["count"] for r in rows.select("text").mapInArrow(vote, "votes int").groupBy("votes").count().collect()}
    good = label_model(counts) if counts else {}
    written = rows.select("text").where(F.length("text") > 0)
    share = sample / max(1, written.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0])
    chosen = written.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    picked = chosen.limit(2 * sample).mapInArrow(describe, "at binary, weight binary, votes int").collect()
    weights = (fit([(np.frombuffer(r["at"], np.int32), np.frombuffer(r["weight"], np.float32)) for r in picked],
                   np.array([good[r.votes] for r in picked])) if picked else np.zeros(SIZE))
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            labelled = np.array([good[v] for v in votes(text).tolist()], float)
            written = pc.greater(pc.binary_length(text).fill_null(0), 0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.where(written, scores(text, model.value), labelled)), pa.array(labelled)],
                [*batch.schema.names, "score", "labelled"])

    kind, rest = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "rest"))
    return rows.mapInArrow(score, f"doc_id {kind}, text binary, rest {rest}, score double, labelled double")


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score is under ``least``."""
    kept = quality_scores(docs).where(F.col("score") >= least)
    return unpacked(kept.withColumn("text", F.col("text").cast("string")), docs)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document, and is it kept for training?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_scores(docs).select("doc_id", "score", "labelled", (F.col("score") >= 0.5).alias("kept"))
