"""Stream equals batch: the tables are split into several files, streamed in
micro-batches of one file, stopped, extended with more files and restarted."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from vigil.plans.orders import order_history, score_orders
from vigil.streaming import stateful
from vigil.tables import SCHEMAS, Tables


def split_table(spark, src_dir, name, parts=6):
    """Copy one table into a fresh folder as ``parts`` files (first half, then the rest)."""
    root = tempfile.mkdtemp(prefix="vigil-stream-")
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(src_dir, f"{name}.parquet"))
    with_n = df.withColumn("_k", F.monotonically_increasing_id() % parts)
    target = os.path.join(root, f"{name}.parquet")
    return root, target, with_n


def write_part(with_n, target, keys):
    with_n.where(F.col("_k").isin(keys)).drop("_k").repartition(len(keys)).write.mode("append").parquet(target)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="vigil-out-")


def test_streaming_order_scores_never_repeat(spark, sf001, work):
    root, target, parts = split_table(spark, sf001, "order_messages")
    write_part(parts, target, [0, 1, 2])
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    stateful.streaming_order_scores(spark, root, out, ck, max_files=1)
    write_part(parts, target, [3, 4, 5])
    final = stateful.streaming_order_scores(spark, root, out, ck, max_files=1)
    assert final.count() == final.select("orderid").distinct().count() > 0
    batch = score_orders(order_history(Tables(spark, sf001).orders)).select(
        "orderid", F.col("prior_count").alias("b_count"))
    joined = final.join(batch, "orderid")
    assert joined.count() == final.count() == batch.count()
    assert joined.where(F.col("prior_count") > F.col("b_count")).count() == 0


def test_streaming_decisions_and_features(spark, sf001, work):
    d = stateful.streaming_decisions(spark, sf001, os.path.join(work, "dec"), os.path.join(work, "ck1"))
    assert d.count() == d.select("transaction_id").distinct().count() > 0
    assert {r.decision for r in d.select("decision").distinct().collect()} <= {"APPROVE", "CHALLENGE", "REVIEW",
                                                                             "BLOCK"}
    f = stateful.stream_feature_state(spark, sf001, os.path.join(work, "feat"), os.path.join(work, "ck2"))
    assert f.count() == f.select("transaction_id").distinct().count() > 0
    assert f.where("count_5m < 1 OR count_1h < count_5m").count() == 0


def test_streaming_decisions_exactly_once_across_restart(spark, sf001, work):
    root, target, parts = split_table(spark, sf001, "payment_txns")
    for name in ("profile_changes", "device_prints"):
        spark.read.schema(SCHEMAS[name]).parquet(os.path.join(sf001, f"{name}.parquet")) \
             .write.parquet(os.path.join(root, f"{name}.parquet"))
    write_part(parts, target, [0, 1, 2])
    out, ck = os.path.join(work, "dec"), os.path.join(work, "ck")
    first = stateful.streaming_decisions(spark, root, out, ck, max_files=1).count()
    write_part(parts, target, [3, 4, 5])
    final = stateful.streaming_decisions(spark, root, out, ck, max_files=1)
    base = Tables(spark, sf001).base_txns
    assert 0 < first < final.count() == final.select("transaction_id").distinct().count() == base.count()


def test_features_of_late_rows_and_after_a_pause(spark, work):
    """Each row agrees with brute force over the earlier events that have arrived."""
    start = 1_770_000_000
    # (second, merchant, latitude) of one made-up user; the second and third file bring late rows
    files = [[(0, 1, 10.0), (100, 2, 10.1), (4000, 1, 10.2)],
             [(50, 3, 10.0), (11_300, 2, None), (11_300, 3, 10.5)],
             [(4000, 2, 11.0), (3900, 4, 10.4), (11_400, 4, 10.6), (31 * 86_400, 1, 10.0)]]
    root, known, expected, number = os.path.join(work, "in"), [], {}, 0
    for own in files:
        rows = []
        for sec, merchant, lat in own:
            number += 1
            rows.append((start + sec, number, merchant, lat))
        known += rows
        for row in rows:
            earlier = sorted(r for r in known if r[:2] < row[:2])
            expected[row[1]] = (earlier[-1][0] * 1000 if earlier else None,
                                1 + sum(r[0] >= row[0] - 300 for r in earlier), 1 + sum(r[0] >= row[0] - 3600 for r in earlier),
                                not any(r[2] == row[2] and r[0] >= row[0] - 30 * 86_400 for r in earlier))
        (spark.createDataFrame([(r[1], 7, r[2], r[3], r[3], r[0] * 1000) for r in rows],
                               "transaction_id long, user_id long, merchant_id long, latitude double, longitude double, created_at long")
              .coalesce(1).write.mode("append").parquet(os.path.join(root, "payment_txns.parquet")))
        found = stateful.stream_feature_state(spark, root, os.path.join(work, "out"), os.path.join(work, "ck")).collect()
    assert {r.transaction_id: (r.prev_time, r.count_5m, r.count_1h, r.is_new_merchant) for r in found} == expected
    assert all(r.speed_kmh is None or not r.speed_kmh < 0 for r in found)


def test_late_row_between_two_runs_of_sightings():
    """Seen at hour 2 and just over 30 days later; rows between them are within 30 days of
    the first, whatever the order in which all arrive."""
    day, runs = 86_400, {}
    found = [stateful._is_new(runs, "m", second) for second in (7200, 7200 + 31 * day, 15 * day, 7200 + 45 * day, 3600, 7200 + 80 * day)]
    assert found == [True, True, False, False, True, True]


class _State:
    """State of one group between made-up micro-batches."""

    exists = hasTimedOut = False
    get = None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.until = at

    def getCurrentWatermarkMs(self):
        return 0


def test_users_of_one_group_are_counted_apart():
    """Two made-up users in one call; the second micro-batch brings a late row."""
    def batch(*rows):
        return iter([pd.DataFrame([(i, u, 1, 1.0, "d", t, pd.Timestamp("2026-02-01")) for i, u, t in rows],
                                  columns=["transaction_id", "user_id", "merchant_id", "amount", "device_id", "created_at", "_arrival"])])

    state, found = _State(), {}
    for rows in ([(1, 7, 1000), (2, 8, 2000), (3, 7, 3000), (4, 8, 300_000)], [(5, 7, 2000), (6, 8, 2500), (7, 7, 299_999)]):
        for out in stateful._running_5m((0,), batch(*rows), state):
            found |= dict(zip(out["transaction_id"], out["txn_count_5m"], strict=True))
    assert found == {1: 1, 2: 1, 3: 2, 4: 1, 5: 2, 6: 2, 7: 4}


def test_features_of_users_in_one_group_are_kept_apart():
    """Two made-up users share one call, shops and a device; the second micro-batch brings a late row."""
    def batch(*rows):
        return iter([pd.DataFrame([(i, u, m, d, 1.0, 1.0, sec * 1000, pd.Timestamp("2026-02-01")) for i, u, m, d, sec in rows],
                                  columns=["transaction_id", "user_id", "merchant_id", "device_id", "latitude", "longitude", "created_at", "_arrival"])])

    state, found = _State(), {}
    for rows in ([(1, 7, 1, "d", 1000), (2, 8, 1, "d", 1010), (3, 7, 2, "d", 1200), (4, 8, 1, None, 4700)],
                 [(5, 7, 1, "e", 1100), (6, 8, 2, "d", 4600), (7, 7, 1, "e", 1500)]):
        for out in stateful._user_features((0,), batch(*rows), state):
            columns = ["transaction_id", "prev_time", "count_5m", "count_1h", "is_new_merchant", "is_new_device"]
            found |= {i: tuple(None if pd.isna(x) else x for x in own) for i, *own in out[columns].itertuples(index=False)}
    assert found == {1: (None, 1, 1, True, True), 2: (None, 1, 1, True, True), 3: (1_000_000, 2, 2, True, False),
                     4: (1_010_000, 1, 1, False, False), 5: (1_000_000, 2, 2, False, True), 6: (1_010_000, 1, 2, True, False),
                     7: (1_200_000, 2, 4, False, False)}


def test_orders_of_a_busy_location_come_out_batch_by_batch():
    """Made-up orders of one location in two batches of one call, then a late one."""
    def batch(*rows):
        return pd.DataFrame([(i, t, "item", units, "c", "s", 1, "c_1", pd.Timestamp("2026-02-01")) for i, t, units in rows],
                            columns=["orderid", "ordertime", "itemid", "orderunits", "city", "state", "zipcode", "location_key", "_arrival"])

    state, found = _State(), []
    for batches in ([batch((1, 1000, 2.0), (3, 3000, None)), batch((2, 2000, 3.0))], [batch((4, 2500, 1.0), (5, 301_000, 1.0))]):
        found += [list(zip(out["orderid"], out["prior_count"], out["prior_total"], strict=True))
                  for out in stateful._location_history(("c_1",), iter(batches), state)]
    assert found == [[(1, 0, 0.0), (3, 2, 5.0)], [(2, 1, 2.0)], [(4, 2, 5.0), (5, 3, 4.0)]]
