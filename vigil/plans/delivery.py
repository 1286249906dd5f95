"""Delivery: keyed messages, notification outbox batches, case records, search
documents, the risk cache, warehouse appends and the transaction lake."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.windows import number_rows
from vigil.session import scoped_path
from vigil.sinks.files import to_json_text
from vigil.tables import Tables

SOURCE_TAG = "kafka-stream-processing"


def keyed_records(df: DataFrame, key: str = "transaction_id", value_field: str | None = None) -> DataFrame:
    """Messages keyed by ``key`` as text; the value is the whole row as JSON (nulls
    kept) or, with ``value_field``, that one field's JSON value."""
    if value_field is None:
        value = to_json_text(df)
    else:
        value = F.regexp_extract(F.to_json(F.array(F.col(value_field))), r"^\[(.*)\]$", 1)
    return df.select(F.col(key).cast("string").alias("record_key"), value.alias("value"))


ALERT_TYPE_ORDER = ["AMOUNT_ANOMALY", "HIGH_RISK_PATTERN", "IMPOSSIBLE_TRAVEL", "THREAT_INTEL_MATCH"]


def outbox_items(rule_alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """(channel, transaction_id, rank, element): chat gets CRITICAL rule alerts,
    pager CRITICAL and HIGH ones, block every BLOCK decision (the id alone)."""
    sev = F.col("severity")
    record = to_json_text(rule_alerts)
    rank = F.array_position(F.array(*[F.lit(a) for a in ALERT_TYPE_ORDER]), F.col("alert_type")).cast("long")
    alerts = rule_alerts.select("transaction_id", "alert_type", sev, record.alias("element"), rank.alias("rank"))
    chat = alerts.where(sev == "CRITICAL").withColumn("channel", F.lit("chat"))
    pager = alerts.where(sev.isin("CRITICAL", "HIGH")).withColumn("channel", F.lit("pager"))
    block = scores.where(F.col("decision") == "BLOCK").select(
        "transaction_id", F.lit("block").alias("channel"), F.lit(0).cast("long").alias("rank"),
        F.col("transaction_id").cast("string").alias("element"))
    cols = ["channel", "transaction_id", "rank", "element"]
    return chat.select(*cols).unionByName(pager.select(*cols)).unionByName(block)


def batch_payloads(items: DataFrame, size: int = 10, slice_ids: int = 1 << 24) -> DataFrame:
    """Items numbered per channel by (transaction_id, rank) and packed into JSON
    arrays of at most ``size`` elements.  Numbering is a sliced sweep, and every
    batch group holds at most ``size`` items."""
    numbered = number_rows(items, ["channel"], ["transaction_id", "rank"], slice_ids)
    g = (numbered.withColumn("batch_no", F.floor(F.col("_n") / size).cast("int"))
                 .groupBy("channel", "batch_no")
                 .agg(F.sort_array(F.collect_list(F.struct("_n", "transaction_id", "element"))).alias("_items")))
    return g.select("channel", "batch_no", F.size("_items").alias("n_items"),
                    F.col("_items.transaction_id").alias("transaction_ids"),
                    F.concat(F.lit("["), F.array_join(F.col("_items.element"), ","), F.lit("]")).alias("payload"))


CASE_RENAMES = {"alert_id": "Alert_ID__c", "user_id": "User_ID__c", "severity": "Priority", "alert_type": "Type"}
CASE_COLUMNS = ["Alert_ID__c", "transaction_id", "User_ID__c", "Type", "Priority", "fraud_score", "ml_probability",
                "risk_factors", "alert_timestamp", "source"]


def case_records(alerts: DataFrame) -> DataFrame:
    """Alerts under case-record field names, one per alert id (latest time, then
    greatest score)."""
    from vigil.sinks.tables import _latest
    renamed = alerts.withColumnsRenamed(CASE_RENAMES).withColumn("source", F.lit(SOURCE_TAG))
    return _latest(renamed, ["Alert_ID__c"], [F.col("alert_timestamp"), F.col("fraud_score")]).select(*CASE_COLUMNS)


def search_documents(alerts: DataFrame, topic: str = "fraud-alerts-comprehensive", prefix: str = "***") -> DataFrame:
    """Alerts as search documents routed to ``<prefix>-<group>-<yyyyMMdd>``, where
    group is what ``fraud-(.*)`` captures of the whole topic name."""
    from vigil.sinks.tables import _latest
    group = F.regexp_extract(F.lit(topic), r"^fraud-(.*)$", 1)
    index = F.concat(F.lit(prefix + "-"), group, F.lit("-"), F.date_format("alert_timestamp", "yyyyMMdd"))
    docs = alerts.select(index.alias("index_name"), F.col("alert_id").alias("doc_id"),
                         F.col("alert_timestamp").alias("indexed_at"), *[c for c in alerts.columns if c != "alert_id"])
    return _latest(docs, ["doc_id"], [F.col("alert_timestamp"), F.col("fraud_score")])


CACHE_AS_OF = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def cache_entries(scores: DataFrame, profiles: DataFrame, as_of: dt.datetime = CACHE_AS_OF,
                  ttl_s: int = 86400) -> DataFrame:
    """The ``fraud:<id>`` cache as it stands at ``as_of``: per key the latest write
    at or before ``as_of`` (a score wins a tie with a profile), shown while it has
    not expired."""
    s = scores.select(F.concat(F.lit("fraud:"), F.col("transaction_id")).alias("cache_key"),
                      F.timestamp_millis("created_at").alias("written_at"), F.lit(1).alias("_p"),
                      to_json_text(scores).alias("value"))
    p = profiles.select(F.concat(F.lit("fraud:"), F.col("user_id")).alias("cache_key"),
                        F.timestamp_millis("updated_at").alias("written_at"), F.lit(0).alias("_p"),
                        to_json_text(profiles).alias("value"))
    now = F.lit(as_of)
    live = s.unionByName(p).where(F.col("written_at") <= now)
    best = live.groupBy("cache_key").agg(F.max(F.struct("written_at", "_p", "value")).alias("_w"))
    out = best.select("cache_key", "_w.written_at",
                      (F.col("_w.written_at") + F.make_dt_interval(secs=F.lit(ttl_s))).alias("expires_at"),
                      "_w.value")
    return out.where(now < F.col("expires_at"))


def append_table(spark: SparkSession, df: DataFrame, root: str) -> None:
    """Append rows to a parquet table, creating it on first write; columns new to
    the table are added (readers merge the schemas of all files)."""
    df.write.mode("append").parquet(root)


def read_table_merged(spark: SparkSession, root: str) -> DataFrame:
    """All files of a table; signs in its path that Spark reads as patterns stand for themselves."""
    return spark.read.option("mergeSchema", "true").parquet(re.sub(r"([*?\[{])", r"[\1]", root))


WAREHOUSE_TABLES = {"decision_metrics_per_minute": "***-metrics",
                    "processing_metrics_per_minute": "processing-metrics"}


def warehouse_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append both metric streams to their own tables in a fresh warehouse folder,
    then read both back as one result with a ``destination`` column."""
    from vigil.plans.metrics import decision_metrics, processing_metrics
    from vigil.plans.scoring import transaction_decisions
    t = Tables(spark, tables_dir)
    root = scoped_path(spark, tables_dir, "warehouse", uuid.uuid4().hex)
    streams = {"decision_metrics_per_minute": decision_metrics(transaction_decisions(t.base_txns, t.profiles,
                                                                                     t.devices)),
               "processing_metrics_per_minute": processing_metrics(t.base_txns)}
    out = None
    for name, df in streams.items():
        table = WAREHOUSE_TABLES[name]
        append_table(spark, df, f"{root}/{table}")
        back = read_table_merged(spark, f"{root}/{table}").withColumn("destination", F.lit(table))
        out = back if out is None else out.unionByName(back, allowMissingColumns=True)
    return out


#: The warehouse table of each stream.
TOPIC_TABLES = {"enriched_transactions": "TRANSACTIONS", "transaction_decisions": "FRAUD_SCORES",
                "profile_snapshot": "USER_PROFILES", "decision_metrics_per_minute": "METRICS"}


def load_topics(spark: SparkSession, streams: dict[str, tuple[DataFrame, str]], root: str, tables: dict[str, str]) -> dict[str, DataFrame]:
    """Load each stream that ``tables`` names into its table under ``root``, and return the
    stored tables by name.

    ``streams`` holds the rows and the key column of each topic.  A row replaces the stored
    one of its key, so loading the same input again changes nothing.  Two topics can't share
    a table, as their columns and keys differ.
    """
    from vigil.sinks.tables import upsert
    if len(set(tables.values())) < len(tables):
        raise ValueError(f"several topics are routed to one table: {tables}")
    if unknown := tables.keys() - streams.keys():
        raise ValueError(f"no such topics: {sorted(unknown)}")
    return {table: upsert(spark, streams[topic][0], f"{root}/{table}", [streams[topic][1]]) for topic, table in tables.items()}


def warehouse_topic_load_job(spark: SparkSession, tables_dir: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Load transactions, scores, profiles and metrics into the warehouse; returns the table,
    key and time of each stored row."""
    from vigil.plans.enrichment import enrich
    from vigil.plans.metrics import decision_metrics
    t = _t(spark, tables_dir)
    scores = _scores(t)
    streams = {"enriched_transactions": (enrich(t.base_txns, t.profiles, t.devices), "transaction_id"),
               "transaction_decisions": (scores, "transaction_id"), "profile_snapshot": (t.profiles, "user_id"),
               "decision_metrics_per_minute": (decision_metrics(scores), "window_start_text")}
    times = {"profile_snapshot": F.timestamp_millis("updated_at"), "decision_metrics_per_minute": F.col("window_start")}
    tables = TOPIC_TABLES if tables is None else tables
    stored = load_topics(spark, streams, scoped_path(spark, tables_dir, "warehouse_topics"), tables)
    out = spark.createDataFrame([], "table_name string, record_key string, record_time timestamp")
    for topic, table in tables.items():
        out = out.unionByName(stored[table].select(
            F.lit(table).alias("table_name"), F.col(streams[topic][1]).cast("string").alias("record_key"),
            times.get(topic, F.timestamp_millis("created_at")).alias("record_time")))
    return out


LAKE_COLUMNS = ["year", "month", "day", "hour"]


def transaction_lake_archive_job(spark: SparkSession, tables_dir: str, batch_id: str = "full") -> DataFrame:
    """Archive every transaction row to the lake under
    ``batch=<id>/year=/month=/day=/hour=`` and return the archive read back."""
    from vigil.sinks.files import write_lake
    t = Tables(spark, tables_dir)
    txns = t.payment_txns
    path = write_lake(spark, txns, scoped_path(spark, tables_dir, "lake", "payment_txns", f"batch={batch_id}"), "created_at")
    from pyspark.sql.types import IntegerType, StructType
    schema = StructType(list(txns.schema.fields))
    for c in LAKE_COLUMNS:
        schema = schema.add(c, IntegerType())
    return spark.read.schema(schema).parquet(path)


def _t(spark, d):
    return Tables(spark, d)


def _scores(t: Tables) -> DataFrame:
    from vigil.plans.scoring import transaction_decisions
    return transaction_decisions(t.base_txns, t.profiles, t.devices)


def keyed_score_records_job(spark: SparkSession, tables_dir: str, value_field: str | None = None) -> DataFrame:
    return keyed_records(_scores(_t(spark, tables_dir)), value_field=value_field)


def alert_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows per channel and batch, stored as a new version ready for delivery."""
    from vigil.plans.alerts import rule_alerts_frame
    from vigil.sinks.tables import replace_snapshot
    t = _t(spark, tables_dir)
    batches = batch_payloads(outbox_items(rule_alerts_frame(t), _scores(t)))
    return replace_snapshot(spark, batches, "alert_outbox",
                            root=scoped_path(spark, tables_dir, "alert_outbox"))


def case_record_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert case records keyed by ``Alert_ID__c``; older or repeated records
    leave the case store unchanged."""
    from vigil.plans.alerts import comprehensive_alerts
    from vigil.sinks.tables import upsert
    t = _t(spark, tables_dir)
    cases = case_records(comprehensive_alerts(t.base_txns, t.ml_scores))
    return upsert(spark, cases, scoped_path(spark, tables_dir, "cases"), ["Alert_ID__c"],
                  seq=[F.col("alert_timestamp"), F.col("fraud_score")])


def search_index_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vigil.plans.alerts import comprehensive_alerts
    from vigil.sinks.tables import upsert
    t = _t(spark, tables_dir)
    docs = search_documents(comprehensive_alerts(t.base_txns, t.ml_scores))
    return upsert(spark, docs, scoped_path(spark, tables_dir, "search_docs"), ["doc_id"],
                  seq=[F.col("alert_timestamp"), F.col("fraud_score")])


def risk_cache_snapshot_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = CACHE_AS_OF) -> DataFrame:
    """Writes the cache snapshot keyed by ``cache_key``; expired keys are absent."""
    from vigil.sinks.tables import commit_version
    t = _t(spark, tables_dir)
    cache = cache_entries(_scores(t), t.profiles, as_of)
    path = commit_version(spark, cache, scoped_path(spark, tables_dir, "risk_cache"))
    return spark.read.schema(cache.schema).parquet(path)


def _oracles() -> dict[str, str]:
    from vigil.plans.alerts import ALERT_CTES
    from vigil.plans.lookups import PROFILE_SNAPSHOT_CTE
    from vigil.plans.scoring import TRANSACTION_DECISIONS_SQL
    from vigil.sources.transactions import BASE_TXNS_CTE
    comp = "WITH " + BASE_TXNS_CTE + ALERT_CTES["comprehensive"]
    return {
        "KEYED": "WITH s AS (" + TRANSACTION_DECISIONS_SQL + ")\nSELECT transaction_id::VARCHAR AS record_key FROM s",
        "CASES": comp + """
SELECT alert_id AS Alert_ID__c, transaction_id, user_id AS User_ID__c, alert_type AS Type, severity AS Priority,
  fraud_score, ml_probability, risk_factors, alert_timestamp, 'kafka-stream-processing' AS source FROM alerts""",
        "SEARCH": comp + """
SELECT '***-alerts-comprehensive-' || strftime(alert_timestamp, '%Y%m%d') AS index_name, alert_id AS doc_id,
  alert_timestamp AS indexed_at, transaction_id, user_id, alert_type, severity, fraud_score, ml_probability,
  risk_factors, alert_timestamp FROM alerts""",
        "CACHE": "WITH s AS (" + TRANSACTION_DECISIONS_SQL + "), " + PROFILE_SNAPSHOT_CTE + """,
entries AS (
  SELECT 'fraud:' || transaction_id AS cache_key, make_timestamp(created_at * 1000) AS written_at, 1 AS p FROM s
  UNION ALL
  SELECT 'fraud:' || user_id, make_timestamp(updated_at * 1000), 0 FROM profile_snapshot),
best AS (
  SELECT cache_key, arg_max(written_at, (written_at, p)) AS written_at FROM entries
  WHERE written_at <= TIMESTAMP '2026-03-03 00:00:00' GROUP BY cache_key)
SELECT cache_key, written_at, written_at + INTERVAL 86400 SECOND AS expires_at FROM best
WHERE TIMESTAMP '2026-03-03 00:00:00' < written_at + INTERVAL 86400 SECOND""",
        "TOPICS": "WITH s AS (" + TRANSACTION_DECISIONS_SQL + "), " + PROFILE_SNAPSHOT_CTE + """
SELECT t AS table_name, transaction_id::VARCHAR AS record_key, make_timestamp(created_at * 1000) AS record_time
FROM s, (VALUES ('TRANSACTIONS'), ('FRAUD_SCORES')) x(t)
UNION ALL SELECT 'USER_PROFILES', user_id::VARCHAR, make_timestamp(updated_at * 1000) FROM profile_snapshot
UNION ALL SELECT DISTINCT 'METRICS', strftime(date_trunc('minute', make_timestamp(created_at * 1000)), '%Y-%m-%d %H:%M:%S'),
  date_trunc('minute', make_timestamp(created_at * 1000)) FROM s""",
    }


_SQL = _oracles()
# DuckDB statements of the delivery shapes (payload texts are compared in tests).
KEYED_SCORE_RECORDS_SQL = _SQL["KEYED"]
CASE_RECORD_UPSERT_SQL = _SQL["CASES"]
SEARCH_INDEX_DOCS_SQL = _SQL["SEARCH"]
RISK_CACHE_SNAPSHOT_SQL = _SQL["CACHE"]
WAREHOUSE_TOPIC_LOAD_SQL = _SQL["TOPICS"]
