import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vigil.plans import orders as o
from vigil.sources.orders import ORDER_DEDUP_SQL, ORDER_JSON_DECODE_SQL, decode_orders
from vigil.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_decode_and_dedup(t, sf001):
    good, rejected = decode_orders(t.order_messages)
    assert assert_matches(good, sf001, ORDER_JSON_DECODE_SQL) > 0
    assert rejected.count() == t.order_messages.count() - good.count() > 0
    assert assert_matches(t.orders, sf001, ORDER_DEDUP_SQL) > 0


@pytest.mark.parametrize("fn,sql", [
    (o.order_history_5m, o.ORDER_HISTORY_5M_SQL),
    (lambda d: o.score_orders(o.order_history(d)), o.ORDER_SCORES_SQL),
    (lambda d: o.decision_summary(o.score_orders(o.order_history(d))), o.ORDER_DECISION_SUMMARY_SQL),
    (o.order_value_alerts, o.ORDER_VALUE_ALERTS_SQL),
    (lambda d: o.alert_summary(o.order_value_alerts(d)), o.ORDER_ALERT_SUMMARY_SQL),
    (o.order_velocity_alerts, o.ORDER_VELOCITY_ALERTS_SQL),
    (o.order_quick_score, o.ORDER_QUICK_SCORE_SQL),
    (o.order_triage, o.ORDER_TRIAGE_SQL),
    (o.location_velocity, o.LOCATION_VELOCITY_SQL),
    (o.state_summary, o.STATE_ORDER_SUMMARY_SQL),
    (o.flatten_orders, o.FLATTEN_ORDERS_SQL),
], ids=["history", "scores", "decision_summary", "value", "alert_summary", "velocity", "quick", "triage",
        "location", "state", "flatten"])
def test_orders_match_oracle(t, sf001, fn, sql):
    # Bursts at one place are rare in these tables; they have a test of their own below.
    assert assert_matches(fn(t.orders), sf001, sql) > 0 or fn is o.order_velocity_alerts


def test_order_alerts_match_oracle(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    df = o.order_alerts(o.score_orders(o.order_history(Tables(spark, tables).orders))).drop("timestamp", "location")
    assert assert_matches(df, tables, o.ORDER_ALERT_CONSUMER_SQL) > 0


def test_order_scores_burst_at_one_location(spark):
    rows = [(i, 1000 + i, 1_800_000_000_000 + i * 1000, "Item_1", 600.0, "City_9", "S", 1) for i in range(12)]
    df = spark.createDataFrame(rows, "message_id long, received_at long, ordertime long, itemid string, "
                                     "orderunits double, city string, state string, zipcode long")
    df = df.withColumn("orderid", df.message_id)
    scored = o.score_orders(o.order_history(df)).orderBy("ordertime").collect()
    assert [r.fraud_score for r in scored] == [40, 40, 70, 70, 70, 70, 90, 90, 90, 90, 90, 110]
    assert scored[-1].reasons == ["High order value: $600.00", "High velocity: 11 orders in 5min",
                                  "High total in window: $6600.00"]


def test_order_history_excludes_exactly_five_minutes(spark):
    rows = [(1, 1_800_000_000_000, 1.0, "C", 1), (2, 1_800_000_300_000, 1.0, "C", 1),
            (3, 1_800_000_300_000, 2.0, "C", 1)]
    df = spark.createDataFrame(rows, "orderid long, ordertime long, orderunits double, city string, zipcode long")
    got = {r.orderid: (r.prior_count, r.prior_total) for r in o.order_history(df).collect()}
    assert got == {1: (0, 0.0), 2: (0, 0.0), 3: (1, 1.0)}


def test_order_velocity_alerts_bands(spark):
    base = 1_800_000_000_000 - 1_800_000_000_000 % 300000
    rows = [(i, base + i * 1000, 200.0, "City_1", "S", 7) for i in range(11)]
    rows += [(100 + i, base + i * 1000, None, None, "T", None) for i in range(6)]
    df = spark.createDataFrame(rows, "orderid long, ordertime long, orderunits double, city string, "
                                     "state string, zipcode long")
    got = {r.state: r for r in o.order_velocity_alerts(df).collect()}
    assert got["S"].decision == "BLOCK" and got["S"].fraud_score == 90
    assert got["S"].reason == "High velocity: 11 orders in 5 minutes, total: $2200.00"
    assert got["T"].decision == "REVIEW" and got["T"].reason.endswith("total: $0.00")
    assert got["T"].alert_id == f"velocity__T__{base // 1000 + 300}"


def test_extreme_numbers_stop_nothing_and_rejects_are_kept(spark, scratch):
    """Made-up messages: amounts and times beyond any real order, and two malformed ones."""
    from vigil.sinks.rejects import reject_counts, rejects
    from vigil.sources.orders import rejects_path
    from vigil.tables import Tables
    at = 1_800_000_000_000
    bodies = [f'{{"orderid": {i}, "ordertime": {t}, "orderunits": {u}, "address": {{"city": "C", "zipcode": 1}}}}' for i, t, u in [
        (1, at, 1e40), (2, at + 1, 600.5), (3, at + 2, -1e300), (4, 2 ** 63 - 1, 700), (5, -2 ** 63, 700), (6, at + 400_000, 10 ** 30), (7, at + 800_000, 1)]]
    rows = [(i, b) for i, b in enumerate([*bodies, '{"orderid": 1', '{"orderid": "x", "ordertime": 1}'])]
    (spark.createDataFrame(rows, "message_id long, payload string").withColumn("received_at", F.timestamp_seconds("message_id"))
          .write.parquet(os.path.join(scratch, "order_messages.parquet")))
    orders = Tables(spark, scratch, curate=False).orders
    history = {r.orderid: (r.prior_count, r.prior_total) for r in o.order_history(orders).collect()}
    assert history == {1: (0, 0.0), 2: (1, 1e20), 3: (2, 1e20 + 600.5), 4: (0, 0.0), 5: (0, 0.0), 6: (0, 0.0), 7: (0, 0.0)}
    assert {r.order_id for r in o.order_alerts(o.score_orders(o.order_history(orders))).collect()} == {2}
    assert {r.orderid: r.alert_timestamp is None for r in o.order_value_alerts(orders).collect()} == {1: False, 2: False, 4: True, 5: True, 6: False}
    assert o.order_velocity_alerts(orders).count() == 0
    root = rejects_path(spark, scratch)
    assert reject_counts(spark, root) == (9, 2)
    assert {r.message_id: r.reason for r in rejects(spark, root).collect()} == {7: "payload is not valid JSON", 8: "orderid missing or not an integer"}
