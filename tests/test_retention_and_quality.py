import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vigil.plans import delivery
from vigil.sinks.files import write_lake


def test_topics_load_once_into_their_tables(spark, sf001, scratch):
    for _ in range(2):
        assert assert_matches(delivery.warehouse_topic_load_job(spark, sf001), sf001, delivery.WAREHOUSE_TOPIC_LOAD_SQL) > 0
    rows = spark.createDataFrame([(1, "a")], "id long, v string")
    assert [tuple(r) for r in delivery.load_topics(spark, {"x": (rows, "id")}, scratch, {"x": "OTHER"})["OTHER"].collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        delivery.load_topics(spark, {"x": (rows, "id")}, scratch, {"y": "OTHER"})


def test_full_hour_is_written_by_many_tasks(spark, scratch):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(1_770_000_000_000).alias("at"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        path = write_lake(spark, rows, scratch, "at")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len({name.split("-")[1] for name in files}) > 3 and len(files) >= 20
    assert spark.read.parquet(path).count() == 200_000
