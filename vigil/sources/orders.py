"""Raw order messages (JSON) to typed, deduplicated order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import scoped_path
from vigil.sinks.rejects import store_checked
from vigil.sources.json import as_double, as_integer, as_string, is_object, json_type
from vigil.tables import Tables

ORDER_COLUMNS = ["message_id", "received_at", "orderid", "ordertime", "itemid", "orderunits", "city", "state",
                 "zipcode"]


def checked_orders(messages: DataFrame) -> DataFrame:
    """All messages with their payload, decoded as far as they are good, and with the reason
    for which they are rejected, or null.

    A message is good when its payload is one JSON object whose ``orderid`` and
    ``ordertime`` are JSON integers.  Other fields read as null when absent or of the
    wrong JSON type; text is kept exactly.  Decoding never stops on a bad record."""
    v = F.col("_v")
    obj = F.coalesce(is_object(v), F.lit(False))
    oid, otime = as_integer(v, "$.orderid"), as_integer(v, "$.ordertime")
    reason = (F.when(v.isNull(), "payload is not valid JSON")
               .when(~obj, "payload is not a JSON object")
               .when(oid.isNull(), "orderid missing or not an integer")
               .when(otime.isNull(), "ordertime missing or not an integer"))
    addr = F.coalesce(json_type(v, "$.address").startswith("OBJECT"), F.lit(False))
    return messages.withColumn("_v", F.try_parse_json("payload")).select(
        "message_id", "received_at", "payload", reason.alias("reason"), oid.alias("orderid"), otime.alias("ordertime"),
        as_string(v, "$.itemid").alias("itemid"), as_double(v, "$.orderunits").alias("orderunits"),
        F.when(addr, as_string(v, "$.address.city")).alias("city"),
        F.when(addr, as_string(v, "$.address.state")).alias("state"),
        F.when(addr, as_integer(v, "$.address.zipcode")).alias("zipcode"))


def decode_orders(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): decoded orders, and the other messages with their reasons."""
    checked = checked_orders(messages)
    return (checked.where(F.col("reason").isNull()).select(*ORDER_COLUMNS),
            checked.where(F.col("reason").isNotNull()).select("message_id", "received_at", "payload", "reason"))


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def dedup_orders(decoded: DataFrame) -> DataFrame:
    """One record per order id: the message received first (ties: least message id),
    unchanged, whatever the row order of the input."""
    w = Window.partitionBy("orderid").orderBy("received_at", "message_id")
    return (decoded.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                   .drop("_rn").select(*ORDER_COLUMNS))


def decoded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good messages; the others can be read from :func:`rejects_path`."""
    checked = checked_orders(Tables(spark, tables_dir).order_messages)
    return store_checked(spark, checked, rejects_path(spark, tables_dir)).select(*ORDER_COLUMNS)


def rejects_path(spark: SparkSession, tables_dir: str) -> str:
    return scoped_path(spark, tables_dir, "checked", "order_messages")


def order_json_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodes all order messages; rejected ones are kept beside them, with their number."""
    return decoded_orders(spark, tables_dir)


def order_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).orders


# DuckDB statements of decoding and deduplication, on DuckDB's JSON type checks.
ORDER_DECODE_CTE = """
msgs AS (
  SELECT message_id, received_at, payload::JSON AS j FROM order_messages
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND json_type(payload::JSON, '$.orderid') IN ('BIGINT', 'UBIGINT')
    AND json_type(payload::JSON, '$.ordertime') IN ('BIGINT', 'UBIGINT')),
decoded AS (
  SELECT message_id, received_at, (j ->> '$.orderid')::BIGINT AS orderid,
    (j ->> '$.ordertime')::BIGINT AS ordertime,
    CASE WHEN json_type(j, '$.itemid') = 'VARCHAR' THEN j ->> '$.itemid' END AS itemid,
    CASE WHEN json_type(j, '$.orderunits') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (j ->> '$.orderunits')::DOUBLE END AS orderunits,
    CASE WHEN json_type(j, '$.address') = 'OBJECT' AND json_type(j, '$.address.city') = 'VARCHAR'
         THEN j ->> '$.address.city' END AS city,
    CASE WHEN json_type(j, '$.address') = 'OBJECT' AND json_type(j, '$.address.state') = 'VARCHAR'
         THEN j ->> '$.address.state' END AS state,
    CASE WHEN json_type(j, '$.address') = 'OBJECT' AND json_type(j, '$.address.zipcode') IN ('BIGINT', 'UBIGINT')
         THEN (j ->> '$.address.zipcode')::BIGINT END AS zipcode
  FROM msgs),
orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY received_at, message_id) AS rn FROM decoded)
  WHERE rn = 1)"""

ORDER_JSON_DECODE_SQL = "WITH " + ORDER_DECODE_CTE + "\nSELECT * FROM decoded"
ORDER_DEDUP_SQL = "WITH " + ORDER_DECODE_CTE + "\nSELECT * FROM orders"
