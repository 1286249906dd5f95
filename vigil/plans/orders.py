"""Order risk: value and velocity alerts, quick scores, five-minute location history,
the consumer score with reasons, its alerts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.expressions import calendar_time, clamp, decide, is_true, money2
from vigil.operators.windows import LONG_MAX, LONG_MIN, event_rows, sweep_rows
from vigil.session import scoped_path
from vigil.tables import Tables

MIN5_MS = 300000

#: Totals are exact up to a billion orders of so many units.
MOST_UNITS = 1e20


def order_value_alerts(orders: DataFrame, review: float = 200, block: float = 500) -> DataFrame:
    """Orders above ``review`` units as flat alerts: above ``block`` 80 / BLOCK,
    otherwise 50 / REVIEW, with a fixed reason per band."""
    u = F.col("orderunits")
    high = u > block
    return orders.where(u > review).select(
        F.concat(F.lit("flink_alert_"), F.col("orderid"), F.lit("_"),
                 F.floor(F.col("ordertime") / 1000)).alias("alert_id"),
        calendar_time(F.col("ordertime")).alias("alert_timestamp"), "orderid", "itemid", u.alias("amount"),
        "city", "state", "zipcode",
        F.when(high, 80).otherwise(50).alias("fraud_score"),
        F.when(high, "BLOCK").otherwise("REVIEW").alias("decision"),
        F.when(high, "High order value detected").otherwise("Medium-high order value detected").alias("reason"))


def order_velocity_alerts(orders: DataFrame, size_ms: int = MIN5_MS, min_count: int = 5,
                          block_count: int = 10) -> DataFrame:
    """Per delivery location (city, state, zipcode; nulls group together) and
    5-minute window, alerts when more than ``min_count`` orders arrive.  Times outside the
    calendar have no window."""
    g = (orders.where(calendar_time(F.col("ordertime")).isNotNull())
               .withColumn("_b", F.floor(F.col("ordertime") / size_ms))
               .groupBy("city", "state", "zipcode", "_b")
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("orderunits").alias("amount"))
               .where(F.col("order_count") > min_count))
    end_s = (F.col("_b") + 1) * (size_ms // 1000)
    key = F.concat_ws("_", F.lit("velocity"), F.coalesce("city", F.lit("")), F.coalesce("state", F.lit("")),
                      F.coalesce(F.col("zipcode").cast("string"), F.lit("")), end_s.cast("string"))
    high = F.col("order_count") > block_count
    reason = F.concat(F.lit("High velocity: "), F.col("order_count"), F.lit(" orders in 5 minutes, total: $"),
                      F.coalesce(money2(F.col("amount")), F.lit("0.00")))
    return g.select("city", "state", "zipcode", F.timestamp_millis(F.col("_b") * size_ms).alias("window_start"),
                    "order_count", key.alias("alert_id"), F.timestamp_seconds(end_s).alias("alert_timestamp"),
                    F.lit(0).cast("long").alias("orderid"), F.lit("MULTIPLE_ORDERS").alias("itemid"), "amount",
                    F.when(high, 90).otherwise(60).alias("fraud_score"),
                    F.when(high, "BLOCK").otherwise("REVIEW").alias("decision"), reason.alias("reason"))


def order_quick_score(orders: DataFrame) -> DataFrame:
    """Ad hoc quick score: 50 above 0.5 units, 30 above 0.3, 20 for a city like
    ``City_1%``; the decision uses units only."""
    u = F.col("orderunits")
    score = (F.when(is_true(u > 0.5), 50).otherwise(0) + F.when(is_true(u > 0.3), 30).otherwise(0)
             + F.when(is_true(F.col("city").like("City_1%")), 20).otherwise(0))
    decision = F.when(u > 0.5, "BLOCK").when(u > 0.3, "REVIEW").otherwise("APPROVE")
    return orders.select("orderid", "itemid", F.round(u, 2).alias("amount"), "city",
                         score.alias("fraud_score"), decision.alias("decision"))


def order_triage(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the smallest id among those above 0.3 units."""
    quick = order_quick_score(orders.where(F.col("orderunits") > 0.3))
    return quick.orderBy("orderid").limit(n).select("orderid", "itemid", "amount", "city", "decision")


def location_key() -> F.Column:
    return F.concat(F.coalesce(F.col("city"), F.lit("unknown")), F.lit("_"),
                    F.coalesce(F.col("zipcode").cast("string"), F.lit("unknown")))


def order_history(orders: DataFrame, age_ms: int = MIN5_MS, slice_ms: int = 3600 * 1000) -> DataFrame:
    """Per order, count and total of earlier orders (by ordertime, orderid) at the
    same location less than ``age_ms`` older.

    A sweep keyed by location over one scan: each order is a query just before its
    own position, adds itself at its position and is removed once ``age_ms`` old,
    so a hot location is split by hour.  Units are summed as decimals, which keeps
    the running total exact; an order counts with at most ``MOST_UNITS`` either way.
    """
    units = clamp(F.coalesce(F.col("orderunits"), F.lit(0.0)), -MOST_UNITS, MOST_UNITS).cast("decimal(38,9)")
    t, oid = F.col("ordertime"), F.col("orderid")
    end = F.try_add(t, F.lit(age_ms))  # null if no number is that large
    zero_n, zero_u = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,9)")
    payload = {c: F.col(c) for c in orders.columns}
    blank = {c: F.lit(None).cast(orders.schema[c].dataType) for c in orders.columns}
    rows = (orders.where(t.isNotNull())
                  .select(location_key().alias("location_key"), event_rows(
                      {"_t": t, "_u": F.coalesce(F.try_subtract(oid, F.lit(1)), F.lit(LONG_MIN)), "_k": F.lit(1), "prior_count": zero_n, "prior_total": zero_u,
                       **payload},
                      {"_t": t, "_u": oid, "_k": F.lit(0), "prior_count": F.lit(1).cast("long"),
                       "prior_total": units, **blank},
                      {"_t": F.coalesce(end, F.lit(LONG_MAX)), "_u": F.when(end.isNull(), LONG_MAX).otherwise(LONG_MIN), "_k": F.lit(0), "prior_count": F.lit(-1).cast("long"),
                       "prior_total": -units, **blank})))
    out = sweep_rows(rows, ["location_key"], ["prior_count", "prior_total"], slice_ms)
    return out.withColumn("prior_total", F.col("prior_total").cast("double"))


def order_history_5m(orders: DataFrame) -> DataFrame:
    return order_history(orders).select("orderid", "ordertime", "location_key", "prior_count", "prior_total")


SCORE_COLUMNS = ["orderid", "ordertime", "itemid", "orderunits", "city", "state", "zipcode", "location_key",
                 "prior_count", "prior_total", "fraud_score", "reasons", "decision"]


def score_orders(history: DataFrame) -> DataFrame:
    """The consumer score: value bands, location velocity and window total, with
    reason texts in order and a BLOCK / REVIEW / APPROVE decision."""
    a = F.coalesce(F.col("orderunits"), F.lit(0.0))
    n, tot = F.col("prior_count"), F.col("prior_total")
    score = (F.when(a > 500, 40).when(a > 200, 20).otherwise(0)
             + F.when(n > 10, 40).when(n > 5, 20).otherwise(0)
             + F.when(tot > 1000, 30).otherwise(0))
    reasons = F.array_compact(F.array(
        F.when(a > 500, F.concat(F.lit("High order value: $"), money2(a)))
         .when(a > 200, F.concat(F.lit("Medium-high order value: $"), money2(a))),
        F.when(n > 10, F.concat(F.lit("High velocity: "), n, F.lit(" orders in 5min")))
         .when(n > 5, F.concat(F.lit("Medium velocity: "), n, F.lit(" orders in 5min"))),
        F.when(tot > 1000, F.concat(F.lit("High total in window: $"), money2(tot)))))
    return (history.withColumn("fraud_score", score).withColumn("reasons", reasons)
                   .withColumn("decision", decide(F.col("fraud_score"), challenge=None))
                   .select(*SCORE_COLUMNS))


def order_alerts(scored: DataFrame) -> DataFrame:
    """BLOCK and REVIEW orders as nested alert records; missing location parts
    default to N/A, N/A and 0."""
    return scored.where(F.col("decision").isin("BLOCK", "REVIEW")).select(
        F.concat(F.lit("alert_"), F.col("orderid"), F.lit("_"), F.floor(F.col("ordertime") / 1000)).alias("alert_id"),
        F.date_format(calendar_time(F.col("ordertime")), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp"),
        F.col("orderid").alias("order_id"), F.col("itemid").alias("item_id"),
        F.coalesce(F.col("orderunits"), F.lit(0.0)).alias("amount"), F.col("ordertime").alias("order_time"),
        F.struct(F.coalesce("city", F.lit("N/A")).alias("city"), F.coalesce("state", F.lit("N/A")).alias("state"),
                 F.coalesce("zipcode", F.lit(0).cast("long")).alias("zipcode")).alias("location"),
        "fraud_score", "decision", "reasons")


def location_velocity(orders: DataFrame, min_count: int = 3) -> DataFrame:
    """Delivery locations (city, state) by all-time order count, labelled."""
    g = (orders.groupBy("city", "state")
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("orderunits").alias("total_amount"))
               .where(F.col("order_count") > min_count))
    status = F.when(F.col("order_count") > 10, "VELOCITY FRAUD").when(F.col("order_count") > 5, "SUSPICIOUS") \
              .otherwise("NORMAL")
    return g.withColumn("status", status).orderBy(F.col("order_count").desc())


def state_summary(orders: DataFrame, n: int | None = None) -> DataFrame:
    g = (orders.groupBy("state")
               .agg(F.count(F.lit(1)).alias("order_count"), F.avg("orderunits").alias("avg_units"),
                    F.max("orderunits").alias("max_units"), F.sum("orderunits").alias("total_units"))
               .orderBy(F.col("order_count").desc()))
    return g.limit(n) if n else g


def alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("decision").agg(F.count(F.lit(1)).alias("alert_count"),
                                          F.avg("amount").alias("avg_amount"), F.max("amount").alias("max_amount"))


def decision_summary(scored: DataFrame) -> DataFrame:
    """Totals of the order scorer.  The per-decision counts are at most a few rows,
    so the grand totals are a window over that tiny result."""
    g = scored.groupBy("decision").agg(F.count(F.lit(1)).alias("order_count"))
    everything = Window.partitionBy()
    total = F.sum("order_count").over(everything)
    alerts = F.sum(F.when(F.col("decision").isin("BLOCK", "REVIEW"), F.col("order_count")).otherwise(0)).over(everything)
    return g.select("decision", "order_count", total.alias("total_orders"),
                    (F.col("order_count") * 100.0 / total).alias("pct"), alerts.alias("alerts_sent"))


def flatten_orders(orders: DataFrame, source: str = "kafka-stream-processing") -> DataFrame:
    """Nested order records to the flat columns a relational sink expects, stamped
    with a static source and the record timestamp."""
    from vigil.functions.schema import flatten
    nested = orders.select("orderid", "ordertime", "itemid", "orderunits",
                           F.when(F.col("city").isNotNull() | F.col("state").isNotNull() | F.col("zipcode").isNotNull(),
                                  F.struct("city", "state", "zipcode")).alias("address"), "received_at")
    flat = flatten(nested)
    return flat.select("orderid", "ordertime", "itemid", "orderunits", "address_city", "address_state",
                       "address_zipcode", F.lit(source).alias("source"), F.col("received_at").alias("created_at"))


def _orders(spark, d):
    return Tables(spark, d).orders


def order_value_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.sinks.files import write_json_records
    alerts = order_value_alerts(_orders(spark, tables_dir))
    return write_json_records(spark, alerts, "order_value_alerts",
                              root=scoped_path(spark, tables_dir, "events", "order_value_alerts"))


def order_velocity_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_velocity_alerts(_orders(spark, tables_dir))


def order_quick_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_quick_score(_orders(spark, tables_dir))


def order_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_triage(_orders(spark, tables_dir))


def order_history_5m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_history_5m(_orders(spark, tables_dir))


def order_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_orders(order_history(_orders(spark, tables_dir)))


def order_alert_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, deduplicate, score and alert, writing the alerts as JSON records."""
    from vigil.sinks.files import write_json_records
    alerts = order_alerts(score_orders(order_history(_orders(spark, tables_dir))))
    return write_json_records(spark, alerts, "order_alerts",
                              root=scoped_path(spark, tables_dir, "events", "order_alerts"))


def location_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_velocity(_orders(spark, tables_dir))


def state_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_summary(_orders(spark, tables_dir))


def order_alert_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_summary(order_value_alerts(_orders(spark, tables_dir)))


def order_decision_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision_summary(score_orders(order_history(_orders(spark, tables_dir))))


def flatten_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_orders(_orders(spark, tables_dir))


def _oracles() -> dict[str, str]:
    from vigil.sources.orders import ORDER_DECODE_CTE
    w = "WITH " + ORDER_DECODE_CTE
    hist = """,
keyed AS (
  SELECT *, coalesce(city, 'unknown') || '_' || coalesce(zipcode::VARCHAR, 'unknown') AS location_key
  FROM orders WHERE ordertime IS NOT NULL),
hist AS (
  SELECT k.*, count(o.orderid) AS prior_count, coalesce(sum(coalesce(o.orderunits, 0)), 0.0) AS prior_total
  FROM keyed k LEFT JOIN keyed o ON o.location_key = k.location_key
   AND (o.ordertime < k.ordertime OR (o.ordertime = k.ordertime AND o.orderid < k.orderid))
   AND o.ordertime > k.ordertime - 300000
  GROUP BY ALL),
scored AS (
  SELECT orderid, ordertime, itemid, orderunits, city, state, zipcode, location_key, prior_count, prior_total,
    (CASE WHEN coalesce(orderunits, 0) > 500 THEN 40 WHEN coalesce(orderunits, 0) > 200 THEN 20 ELSE 0 END
     + CASE WHEN prior_count > 10 THEN 40 WHEN prior_count > 5 THEN 20 ELSE 0 END
     + CASE WHEN prior_total > 1000 THEN 30 ELSE 0 END) AS fraud_score,
    list_filter([
      CASE WHEN coalesce(orderunits, 0) > 500 THEN 'High order value: $' || printf('%.2f', coalesce(orderunits, 0))
           WHEN coalesce(orderunits, 0) > 200 THEN 'Medium-high order value: $' || printf('%.2f', coalesce(orderunits, 0)) END,
      CASE WHEN prior_count > 10 THEN 'High velocity: ' || prior_count || ' orders in 5min'
           WHEN prior_count > 5 THEN 'Medium velocity: ' || prior_count || ' orders in 5min' END,
      CASE WHEN prior_total > 1000 THEN 'High total in window: $' || printf('%.2f', prior_total) END],
      lambda x: x IS NOT NULL) AS reasons
  FROM hist),
decided AS (
  SELECT *, CASE WHEN fraud_score >= 70 THEN 'BLOCK' WHEN fraud_score >= 50 THEN 'REVIEW' ELSE 'APPROVE' END
    AS decision FROM scored)"""
    value = """,
value_alerts AS (
  SELECT 'flink_alert_' || orderid || '_' || (ordertime // 1000) AS alert_id,
    make_timestamp(ordertime * 1000) AS alert_timestamp, orderid, itemid, orderunits AS amount, city, state, zipcode,
    CASE WHEN orderunits > 500 THEN 80 ELSE 50 END AS fraud_score,
    CASE WHEN orderunits > 500 THEN 'BLOCK' ELSE 'REVIEW' END AS decision,
    CASE WHEN orderunits > 500 THEN 'High order value detected' ELSE 'Medium-high order value detected' END AS reason
  FROM orders WHERE orderunits > 200)"""
    return {
        "HISTORY": w + hist + "\nSELECT orderid, ordertime, location_key, prior_count, prior_total FROM hist",
        "SCORES": w + hist + "\nSELECT * FROM decided",
        "ALERTS": w + hist + """
SELECT 'alert_' || orderid || '_' || (ordertime // 1000) AS alert_id, orderid AS order_id, itemid AS item_id,
  coalesce(orderunits, 0.0) AS amount, ordertime AS order_time,
  {'city': coalesce(city, 'N/A'), 'state': coalesce(state, 'N/A'), 'zipcode': coalesce(zipcode, 0)} AS location,
  fraud_score, decision, reasons
FROM decided WHERE decision IN ('BLOCK', 'REVIEW')""",
        "DECISION_SUMMARY": w + hist + """
SELECT decision, count(*) AS order_count, (SELECT count(*) FROM decided) AS total_orders,
  100.0 * count(*) / (SELECT count(*) FROM decided) AS pct,
  (SELECT count(*) FROM decided WHERE decision IN ('BLOCK', 'REVIEW')) AS alerts_sent
FROM decided GROUP BY decision""",
        "VALUE": w + value + "\nSELECT * FROM value_alerts",
        "ALERT_SUMMARY": w + value + """
SELECT decision, count(*) AS alert_count, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM value_alerts GROUP BY decision""",
        "VELOCITY": w + """
SELECT city, state, zipcode, make_timestamp((ordertime // 300000) * 300000 * 1000) AS window_start,
  count(*) AS order_count,
  'velocity_' || coalesce(city, '') || '_' || coalesce(state, '') || '_' || coalesce(zipcode::VARCHAR, '') || '_'
    || ((ordertime // 300000 + 1) * 300) AS alert_id,
  make_timestamp((ordertime // 300000 + 1) * 300000 * 1000) AS alert_timestamp, 0 AS orderid,
  'MULTIPLE_ORDERS' AS itemid, sum(orderunits) AS amount,
  CASE WHEN count(*) > 10 THEN 90 ELSE 60 END AS fraud_score,
  CASE WHEN count(*) > 10 THEN 'BLOCK' ELSE 'REVIEW' END AS decision,
  'High velocity: ' || count(*) || ' orders in 5 minutes, total: $'
    || coalesce(printf('%.2f', sum(orderunits)), '0.00') AS reason
FROM orders WHERE ordertime IS NOT NULL
GROUP BY city, state, zipcode, ordertime // 300000 HAVING count(*) > 5""",
        "QUICK": w + """
SELECT orderid, itemid, round(orderunits, 2) AS amount, city,
  (CASE WHEN orderunits > 0.5 THEN 50 ELSE 0 END + CASE WHEN orderunits > 0.3 THEN 30 ELSE 0 END
   + CASE WHEN city LIKE 'City_1%' THEN 20 ELSE 0 END) AS fraud_score,
  CASE WHEN orderunits > 0.5 THEN 'BLOCK' WHEN orderunits > 0.3 THEN 'REVIEW' ELSE 'APPROVE' END AS decision
FROM orders""",
        "TRIAGE": w + """
SELECT orderid, itemid, round(orderunits, 2) AS amount, city,
  CASE WHEN orderunits > 0.5 THEN 'BLOCK' ELSE 'REVIEW' END AS decision
FROM orders WHERE orderunits > 0.3 ORDER BY orderid LIMIT 10""",
        "LOCATION": w + """
SELECT city, state, count(*) AS order_count, sum(orderunits) AS total_amount,
  CASE WHEN count(*) > 10 THEN 'VELOCITY FRAUD' WHEN count(*) > 5 THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS status
FROM orders GROUP BY city, state HAVING count(*) > 3""",
        "STATE": w + """
SELECT state, count(*) AS order_count, avg(orderunits) AS avg_units, max(orderunits) AS max_units,
  sum(orderunits) AS total_units FROM orders GROUP BY state""",
        "FLATTEN": w + """
SELECT orderid, ordertime, itemid, orderunits, city AS address_city, state AS address_state,
  zipcode AS address_zipcode, 'kafka-stream-processing' AS source, received_at AS created_at FROM orders""",
    }


_SQL = _oracles()
# DuckDB statements of the order results: self-joins for history, printf for reason texts.
ORDER_HISTORY_5M_SQL = _SQL["HISTORY"]
ORDER_SCORES_SQL = _SQL["SCORES"]
ORDER_ALERT_CONSUMER_SQL = _SQL["ALERTS"]
ORDER_DECISION_SUMMARY_SQL = _SQL["DECISION_SUMMARY"]
ORDER_VALUE_ALERTS_SQL = _SQL["VALUE"]
ORDER_ALERT_SUMMARY_SQL = _SQL["ALERT_SUMMARY"]
ORDER_VELOCITY_ALERTS_SQL = _SQL["VELOCITY"]
ORDER_QUICK_SCORE_SQL = _SQL["QUICK"]
ORDER_TRIAGE_SQL = _SQL["TRIAGE"]
LOCATION_VELOCITY_SQL = _SQL["LOCATION"]
STATE_ORDER_SUMMARY_SQL = _SQL["STATE"]
FLATTEN_ORDERS_SQL = _SQL["FLATTEN"]
