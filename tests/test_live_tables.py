"""Live tables end as the batch queries over the same rows, with late rows and a stop in
between, and a commit leaves other buckets' files alone."""

import os

from pyspark.sql import functions as F
from vigil.plans.lookups import DEVICE_FIELDS
from vigil.sinks.buckets import BucketTable
from vigil.streaming.live_tables import live_tables
from vigil.tables import SCHEMAS


def test_commit_rewrites_changed_buckets_only(spark, scratch):
    table = BucketTable(spark, scratch, ["k"], buckets=16)

    def summed(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table.merge(spark.range(200).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n")), summed, 0)
    before, _ = table._places()
    change = spark.createDataFrame([(7, 5)], "k long, n long")
    for _ in range(2):  # the second time the micro-batch is known
        table.merge(change, summed, 1)
    after, _ = table._places()
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.n for r in table.read().collect()} == {k: 6 if k == 7 else 1 for k in range(200)}


def test_first_commit_merges_its_rows_once(spark, scratch):
    table, merges, read = BucketTable(spark, scratch, ["k"], buckets=4), [], spark.sparkContext.accumulator(0)

    def seen(n):
        read.add(1)
        return n

    def summed(rows):
        merges.append(rows)
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    rows = spark.range(300).select((F.col("id") % 100).alias("k"), F.udf(seen, "long")(F.lit(1).cast("long") + F.col("id") * 0).alias("n"))
    table.merge(rows, summed, 0)
    assert len(merges) == 1 and read.value == 300 and not rows.is_cached
    assert {r.k: r.n for r in table.read().collect()} == {k: 3 for k in range(100)}


def test_states_are_those_of_single_rows(spark):
    """Two rows of one device are merged by the table, not before."""
    prints = spark.createDataFrame([("d", 1, 5), ("d", 2, 6)], "device_id string, user_id long, last_seen_at long")
    table = live_tables()["device_reputation"]
    states = table.of_rows(prints.select("*", *[F.lit(None).cast("string").alias(c) for c in DEVICE_FIELDS if c not in prints.columns]))
    assert states.count() == 2 and [r.last_seen_at for r in table.merged(states).collect()] == [6]
