"""Exact search for the largest inner products, with a pivot-distance index.

Each vector gets one more component that makes all lengths equal; then the largest
inner product is the least distance.  Vectors are keyed by their nearest pivot and
their distance from it, which cuts each pivot's cell into rings.  A query looks into its
most promising ring first.  By the triangle inequality, the score found there rules out rings that
can't hold a better one, and only the others are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.text import read_table
from vigil.session import storage_root

#: Vectors of one ring that a task holds at once, about; larger rings are split.
BLOCK = 4096

#: Queries that a task holds at once, about.
QUERIES = 1 << 16

#: Rings per pivot, of about equally many vectors.
RINGS = 4


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector, square): components as floor(scale * x) in 64-bit integers, and the
    sum of their squares.  Vectors that are null, or hold a null or a component that is
    not finite, are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, x in enumerate(batch.column("embedding")):
                if x.is_valid and not x.values.null_count:
                    v = np.floor(scale * x.values.to_numpy(zero_copy_only=False).astype(float))
                    if np.isfinite(v).all():
                        rows.append((i, v.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array([i for i, _ in rows], pa.int64())), pa.array([v.tobytes() for _, v in rows], pa.binary()),
                 pa.array([int(v @ v) for _, v in rows], pa.int64())], ["vec_id", "vector", "square"])

    return table.select("vec_id", "embedding").where("vec_id is not null").mapInArrow(run, "vec_id long, vector binary, square long")


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; one with fewer components ends in zeros."""
    return np.stack([np.frombuffer(x.as_py().ljust(8 * size, b"\0"), np.int64) for x in column]) if len(column) else np.zeros((0, size), np.int64)


def best_of_block(queries: pa.Table, block: pa.Table, k: int, size: int) -> pa.Table:
    """The k best of one block for each query, ties to the smaller vec_id."""
    out: list[tuple[int, int, int]] = []
    if queries.num_rows and block.num_rows:
        q, x, ids = _matrix(queries.column("vector"), size), _matrix(block.column("vector"), size), block.column("vec_id").to_numpy()
        exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * size < 2 ** 53
        x = x.T.astype(float) if exact else x.T
        for at in range(0, len(q), 256):
            found = ((q[at: at + 256].astype(float) if exact else q[at: at + 256]) @ x).astype(np.int64)
            for query, score in zip(queries.column("query_id").slice(at, 256).to_pylist(), found, strict=True):
                there = np.flatnonzero(ids != query)
                if len(there) > k:
                    there = there[score[there] >= np.partition(score[there], -k)[-k]]
                best = there[np.lexsort((ids[there], -score[there]))[:k]]
                out += [(query, i, s) for i, s in zip(ids[best].tolist(), score[best].tolist(), strict=True)]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ([], [], []))], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, most_pivots: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of largest inner product.

    Both tables come from ``whole_vectors``.  Rows with a query's own id are no candidates
    for it.  Fewer than k candidates give fewer rows, and an empty table none.
    """
    storage_root(vectors.sparkSession)
    n, top, size = vectors.agg(F.count(F.lit(1)), F.max("square"), F.max(F.length("vector"))).first()
    top, size = top or 0, (size or 0) // 8
    pivots = min(most_pivots, -(-n // (RINGS * BLOCK)) or 1)
    slices = -(-queries.count() // QUERIES) or 1
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    chosen = _matrix(chosen.column("vector"), size).astype(float) if n else np.zeros((1, size))
    centres = np.column_stack((chosen, np.sqrt(np.maximum(0, top - (chosen ** 2).sum(1)))))

    def distances(column: pa.Array, query: bool) -> np.ndarray:
        x = _matrix(column, size).astype(float)
        x = np.column_stack((x, np.zeros(len(x)) if query else np.sqrt(np.maximum(0, top - (x ** 2).sum(1)))))
        return np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(batch.column("vector"), False)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(away)), cell])],
                                             [*batch.schema.names, "cell", "away"])

    cells = vectors.select("vec_id", "vector").mapInArrow(keyed, "vec_id long, vector binary, cell int, away double").checkpoint()
    edges = cells.groupBy("cell").agg(F.percentile_approx("away", [i / RINGS for i in range(1, RINGS)]).alias("edges"))
    ringed = cells.join(edges, "cell").withColumn("ring", F.size(F.filter("edges", lambda e: e < F.col("away"))))
    # at most RINGS rows per pivot, whatever the number of vectors
    shape = ringed.groupBy("cell", "ring").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.min("away").alias("low"), F.max("away").alias("high"))
    rings = shape.orderBy("cell", "ring").toPandas()
    cell, ring, parts, low, high = (rings[c].to_numpy() for c in ("cell", "ring", "parts", "low", "high"))
    indexed = ringed.join(shape.select("cell", "ring", "parts"), ["cell", "ring"]).select(
        F.col("cell").alias("in_cell"), F.col("ring").alias("in_ring"), F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("in_part"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("for_slice"), "vec_id", "vector")

    def ask(home: bool):
        """Send each query to its best ring, or to the other rings that may improve on ``least``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                d = distances(batch.column("vector"), True)[:, cell]
                near = np.maximum(0, np.maximum(low - d, d - high))
                most = (batch.column("square").to_numpy()[:, None] + top - near ** 2) / 2 + 0.01 + 1e-7 * top
                best = np.zeros(most.shape, bool)
                best[np.arange(len(most)), most.argmax(1)] = True
                if home:
                    row, at = np.nonzero(best)
                    part = np.zeros(len(row), np.int64)
                else:
                    row, at = np.nonzero(most >= batch.column("least").fill_null(-2 ** 63).to_numpy(zero_copy_only=False)[:, None])
                    first = np.concatenate(([0], np.cumsum(parts[at])))
                    part = np.arange(first[-1]) - np.repeat(first[:-1], parts[at])
                    row, at = np.repeat(row, parts[at]), np.repeat(at, parts[at])
                    new = ~best[row, at] | (part > 0)
                    row, at, part = row[new], at[new], part[new]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in ("vec_id", "vector")), *(pa.array(x.astype(np.int32)) for x in (cell[at], ring[at], part))],
                    ["query_id", "vector", "cell", "ring", "part"])
        return run

    def search(asked: DataFrame, home: bool) -> DataFrame:
        def run(some: pa.Table, block: pa.Table) -> pa.Table:
            return best_of_block(some, block, k, size)
        sent = asked.mapInArrow(ask(home), "query_id long, vector binary, cell int, ring int, part int")
        return (sent.groupBy("cell", "ring", "part", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int").alias("slice"))
                    .cogroup(indexed.groupBy("in_cell", "in_ring", "in_part", "for_slice"))
                    .applyInArrow(run, "query_id long, vec_id long, score long"))

    if not n:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("square").alias("score")).limit(0)
    first = search(queries, True).checkpoint()
    enough = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    found = first.unionByName(search(queries.join(enough, "vec_id", "left"), False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which five vectors are most like each fiftieth one?"""
    storage_root(spark)
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings")).checkpoint()
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
