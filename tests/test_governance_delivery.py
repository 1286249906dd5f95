import datetime as dt
import decimal
import json

import pytest

from tests.oracle import assert_matches
from vigil.plans import alerts, delivery, scoring
from vigil.sources import changes, extracts
from vigil.sources.transactions import TRANSACTION_INGEST_SQL, ingest_transactions, rule_failure_counts
from vigil.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_ingest_splits_and_counts(t, sf001):
    clean, quarantine = ingest_transactions(t.payment_txns)
    assert assert_matches(clean, sf001, TRANSACTION_INGEST_SQL) > 0
    assert clean.count() + quarantine.count() == t.payment_txns.count()
    rules = {r.rule for r in rule_failure_counts(quarantine).collect()}
    assert {"amount_in_range", "payment_method_valid"} <= rules


def test_keyed_records(t, sf001):
    scores = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    df = delivery.keyed_records(scores)
    assert assert_matches(df.select("record_key"), sf001, delivery.KEYED_SCORE_RECORDS_SQL) > 0
    r = df.first()
    assert json.loads(r.value)["transaction_id"] == int(r.record_key)
    one = delivery.keyed_records(scores, value_field="transaction_id")
    assert one.where("record_key <> value").count() == 0
    dec = delivery.keyed_records(scores, value_field="decision").first()
    assert json.loads(dec.value) in ("APPROVE", "CHALLENGE", "REVIEW", "BLOCK")


def test_outbox_batches(t):
    items = delivery.outbox_items(alerts.rule_alerts_frame(t), scoring.transaction_decisions(
        t.base_txns, t.profiles, t.devices))
    batches = delivery.batch_payloads(items, slice_ids=1 << 10).collect()
    per = {}
    for b in batches:
        per.setdefault(b.channel, []).append(b)
        assert 1 <= b.n_items <= 10 and len(json.loads(b.payload)) == b.n_items
    for channel, rows in per.items():
        rows.sort(key=lambda r: r.batch_no)
        assert [r.batch_no for r in rows] == list(range(len(rows)))
        assert all(r.n_items == 10 for r in rows[:-1])
        ids = [i for r in rows for i in r.transaction_ids]
        assert ids == sorted(ids)
    expected = items.groupBy("channel").count().collect()
    assert {r.channel: r["count"] for r in expected} == {c: sum(r.n_items for r in rs) for c, rs in per.items()}


def test_cases_search_cache(t, sf001):
    comp = alerts.comprehensive_alerts(t.base_txns, t.ml_scores)
    assert assert_matches(delivery.case_records(comp), sf001, delivery.CASE_RECORD_UPSERT_SQL) > 0
    assert assert_matches(delivery.search_documents(comp), sf001, delivery.SEARCH_INDEX_DOCS_SQL) > 0
    scores = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    cache = delivery.cache_entries(scores, t.profiles)
    assert assert_matches(cache.drop("value"), sf001, delivery.RISK_CACHE_SNAPSHOT_SQL) > 0


def test_case_upsert_idempotent(spark, sf001):
    first = delivery.case_record_upsert_job(spark, sf001)
    n = first.count()
    again = delivery.case_record_upsert_job(spark, sf001)
    assert again.count() == n and again.exceptAll(first).count() == 0


def test_lake_and_warehouse(spark, sf001, t):
    lake = delivery.transaction_lake_archive_job(spark, sf001, batch_id="b1")
    again = delivery.transaction_lake_archive_job(spark, sf001, batch_id="b1")
    assert lake.count() == again.count() == t.payment_txns.count()
    assert lake.drop("year", "month", "day", "hour").exceptAll(t.payment_txns).count() == 0
    wh = delivery.warehouse_append_job(spark, sf001)
    assert {r.destination for r in wh.select("destination").distinct().collect()} == {"***-metrics",
                                                                                      "processing-metrics"}


def test_extracts(spark, sf001):
    df = extracts.db_incremental_extract_job(spark, sf001)
    assert assert_matches(df, sf001, extracts.DB_INCREMENTAL_EXTRACT_SQL) > 0
    assert assert_matches(extracts.payment_method_extract_job(spark, sf001), sf001,
                          extracts.PAYMENT_METHOD_EXTRACT_SQL) > 0
    assert assert_matches(extracts.merchant_extract_job(spark, sf001), sf001, extracts.MERCHANT_EXTRACT_SQL) > 0
    assert assert_matches(extracts.legacy_bulk_extract_job(spark, sf001), sf001, extracts.LEGACY_BULK_EXTRACT_SQL) > 0
    resumed = extracts.db_incremental_extract_job(spark, sf001, resume=True)
    assert resumed.count() == 0


def test_customer_state_and_conform(spark, sf001, t):
    state = changes.customer_state_merge_job(spark, sf001)
    assert assert_matches(state, sf001, changes.CUSTOMER_STATE_MERGE_SQL) > 0
    replay = changes.customer_state_merge_job(spark, sf001)
    assert replay.exceptAll(state).count() == 0 and state.exceptAll(replay).count() == 0
    assert assert_matches(changes.customer_state(t.customer_cdc), sf001, changes.CUSTOMER_STATE_MERGE_SQL) > 0
    accepted, rejected = changes.conform_profiles(t.profile_changes)
    assert assert_matches(accepted, sf001, changes.PROFILE_CONFORM_SQL) > 0
    assert all(r.missing_fields == sorted(r.missing_fields) for r in rejected.collect())


def test_flatten_and_conform_generic(spark):
    from pyspark.sql.types import StructType

    from vigil.functions.schema import conform, flatten
    df = spark.createDataFrame([(1, (2, ("x", None)), 3.5), (2, None, None)],
                               "id long, a struct<b: long, c: struct<d: string, e: long>>, f double")
    flat = flatten(df)
    assert flat.columns == ["id", "a_b", "a_c_d", "a_c_e", "f"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, 2, "x", None, 3.5), (2, None, None, None, None)]
    # Made-up narrow transaction records: a double amount and no status column.
    narrow = spark.createDataFrame([(1, 10.5, "USD"), (2, None, "EUR")], "transaction_id long, amount double, x string")
    target = StructType.fromDDL("transaction_id BIGINT, amount DECIMAL(15,2), status STRING")
    ok, bad = conform(narrow, target, defaults={"status": "PENDING"}, required=["amount"])
    assert [tuple(r) for r in ok.collect()] == [(1, decimal.Decimal("10.50"), "PENDING")]
    assert [r.missing_fields for r in bad.collect()] == [["amount"]]


def test_register_views(spark, t):
    names = t.register_views()
    assert {"payment_txns", "base_txns", "profile_snapshot"} <= set(names)
    assert spark.sql("SELECT count(*) AS n FROM base_txns").first().n == t.base_txns.count()
