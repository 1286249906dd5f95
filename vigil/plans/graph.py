"""Shared-device clusters: users linked through devices they share, however long
the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.components import connected_components
from vigil.session import storage_root
from vigil.tables import Tables


def user_device_edges(base: DataFrame) -> DataFrame:
    """Distinct (user, device) pairs; rows without a device link nobody."""
    return base.where(F.col("device_id").isNotNull()).select("user_id", "device_id").distinct()


def connected_users(edges: DataFrame) -> DataFrame:
    """(user_id, cluster_id): the least user id reachable through shared devices.

    Every user of a device is linked to the device's least user, so a device gives as
    many links as it has users, and chains of any length settle in few rounds.
    """
    least = edges.groupBy("device_id").agg(F.min("user_id").alias("least"))
    found = connected_components(edges.join(least, "device_id").select("user_id", "least"), "user_id", "least")
    return found.select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"))


def shared_device_clusters(base: DataFrame, min_size: int = 2) -> DataFrame:
    """One row per user in a cluster of at least ``min_size`` users: the cluster id
    (least member id), its size and the number of distinct devices it used."""
    storage_root(base.sparkSession)
    edges = user_device_edges(base).checkpoint()
    labels = connected_users(edges)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    devices = (edges.join(labels, "user_id").groupBy("cluster_id")
                    .agg(F.count_distinct("device_id").alias("device_count")))
    return (labels.join(sizes.where(F.col("cluster_size") >= min_size), "cluster_id")
                  .join(devices, "cluster_id")
                  .select("user_id", "cluster_id", "cluster_size", "device_count"))


def shared_device_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_device_clusters(Tables(spark, tables_dir).base_txns)
