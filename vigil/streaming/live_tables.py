"""Lookup, velocity and metric tables kept current from the live streams.

Each row of a stream is a small state of its table's entry: a count of one, a set of one
merchant, a value with the time it is from.  States of the same entry merge in any order,
so late rows revise old windows like any other, and the tables end as the batch queries
over all rows would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.expressions import bucket
from vigil.operators.latest import nulls_first
from vigil.plans.lookups import DEVICE_FIELDS
from vigil.plans.metrics import MINUTE_MS
from vigil.plans.scoring import fraud_scores
from vigil.plans.velocity import HOUR, MIN5, MIN10
from vigil.session import scoped_path
from vigil.sinks.buckets import BucketTable
from vigil.sources.intel import threat_records
from vigil.streaming.live_alerts import enriched_on_arrival, newly_arrived, user_counts
from vigil.streaming.runner import batch_steps, read_stream, run_available, shuffles_released
from vigil.tables import Tables

#: What a decision on a transaction needs of it.
SCORED = ["arrival_id", "_at", "transaction_id", "user_id", "amount", "merchant_id", "device_id", "created_at"]


def total(c: str) -> Column:
    return F.sum(c)


def money(c: str) -> Column:
    return F.sum(c).cast("decimal(25,2)")


def all_of(c: str) -> Column:
    """The sorted distinct elements of all arrays."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))


@dataclass
class LiveTable:
    """What the entries of a table are: their key, the parts of their state with the value
    of a single row and how values merge, and the columns that follow from both."""

    keys: dict[str, Column]
    parts: dict[str, tuple[Column, Callable[[str], Column]]]
    columns: list[Column]

    def merged(self, states: DataFrame) -> DataFrame:
        own = states.groupBy(*self.keys).agg(*[merge(f"_state.{name}").alias(name) for name, (_, merge) in self.parts.items()])
        return own.select(*self.keys, F.struct(*self.parts).alias("_state"), *self.columns)

    def of_rows(self, rows: DataFrame) -> DataFrame:
        """The state of each single row, not merged yet."""
        return rows.select(*[c.alias(k) for k, c in self.keys.items()], F.struct(*[c.alias(n) for n, (c, _) in self.parts.items()]).alias("_state"))


def _window(size_ms: int) -> tuple[dict[str, Column], list[Column]]:
    """Key and bounds of a window of event time."""
    return ({"_window": bucket(F.col("created_at"), size_ms)},
            [F.timestamp_millis(F.col("_window") * size_ms).alias("window_start"), F.timestamp_millis((F.col("_window") + 1) * size_ms).alias("window_end")])


def _latest(fields: list[str], order: list[Column]) -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """The latest non-null value of each field, with its place in the order."""
    places = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    return {f"_{f}": (F.when(F.col(f).isNotNull(), F.struct(*places, F.col(f).alias("v"))), F.max) for f in fields}


def live_tables() -> dict[str, LiveTable]:
    one, amount = (F.lit(1).cast("long"), total), (F.col("amount").cast("decimal(25,2)"), money)
    (in5, at5), (in60, at60), (in10, at10), (in1, _) = map(_window, (MIN5, HOUR, MIN10, MINUTE_MS))
    kinds = [f"{k}_count" for k in ("approve", "challenge", "review", "block")]
    fields, arrival = ["indicator_type", "threat_level", "confidence_score"], [F.col(c) for c in ("fetched_at", "response_id", "pos")]
    minute = F.timestamp_millis(F.col("_window") * MINUTE_MS)
    return {
        "user_velocity_5m": LiveTable(
            {"user_id": F.col("user_id")} | in5,
            {"txn_count": one, "total_amount": amount, "_merchants": (F.array(F.struct("created_at", "transaction_id", "merchant_id")), all_of)},
            [*at5, F.col("txn_count"), F.col("total_amount"), F.col("_merchants.merchant_id").alias("merchant_ids")]),
        "user_velocity_1h": LiveTable(
            {"user_id": F.col("user_id")} | in60,
            {"txn_count": one, "total_amount": amount, "_merchants": (F.array_compact(F.array("merchant_id")), all_of), "_ips": (F.array_compact(F.array("ip_address")), all_of)},
            [*at60, F.col("txn_count"), F.col("total_amount"), F.size("_merchants").cast("long").alias("distinct_merchants"), F.size("_ips").cast("long").alias("distinct_ips")]),
        "card_velocity": LiveTable(
            {"card_last_four": F.col("card_last_four")} | in10,
            {"txn_count": one, "total_amount": amount, "_users": (F.array("user_id"), all_of)},
            [*at10, F.size("_users").cast("long").alias("distinct_users"), F.col("txn_count"), F.col("total_amount")]),
        "decision_metrics_per_minute": LiveTable(
            in1,
            {"total_transactions": one, **{k: ((F.col("decision") == k.split("_")[0].upper()).cast("long"), total) for k in kinds},
             "_score": (F.col("fraud_score"), total), "max_fraud_score": (F.col("fraud_score"), F.max)},
            [minute.alias("window_start"), F.date_format(minute, "yyyy-MM-dd HH:mm:ss").alias("window_start_text"), F.col("total_transactions"),
             *map(F.col, kinds), (F.col("_score") / F.col("total_transactions")).alias("avg_fraud_score"), F.col("max_fraud_score")]),
        "device_reputation": LiveTable(
            {"device_id": F.col("device_id")},
            _latest(DEVICE_FIELDS, nulls_first(F.col("last_seen_at"))) | {"last_seen_at": (F.col("last_seen_at"), F.max)},
            [*[F.col(f"_{f}.v").alias(f) for f in DEVICE_FIELDS], F.col("last_seen_at")]),
        "threat_intel_ingest": LiveTable(
            {"indicator_value": F.col("indicator_value")},
            _latest(fields, arrival) | {"_id": (F.struct(*arrival, F.col("indicator_id").alias("v")), F.max), "n_reports": one},
            [F.col("_id.v").alias("indicator_id"), *[F.col(f"_{f}.v").alias(f) for f in fields], F.col("n_reports")]),
    }


def maintain_tables(spark: SparkSession, tables_dir: str, out_root: str, checkpoint_root: str, max_files: int | None = None) -> dict[str, DataFrame]:
    """Bring the six tables up to date with the three streams, and return them with the
    columns of their batch queries; a table whose stream has brought nothing yet is left out.

    Every transaction counts once, as it first arrived; its decision is the one made from
    what was known then.  A micro-batch rewrites only the buckets whose entries it changes.
    """
    tables = live_tables()
    stored = {name: BucketTable(spark, f"{out_root}/{name}", list(t.keys)) for name, t in tables.items()}

    def put(name: str, rows: DataFrame, batch_id: int) -> None:
        stored[name].merge(tables[name].of_rows(rows), tables[name].merged, batch_id)

    def transactions(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        new, past = newly_arrived(spark, batch, f"{out_root}/transactions", batch_id)
        put("user_velocity_5m", new, batch_id)
        put("user_velocity_1h", new, batch_id)
        put("card_velocity", new.where("card_last_four is not null"), batch_id)
        with batch_steps(spark, f"{out_root}/steps", batch_id) as keep:
            put("decision_metrics_per_minute", fraud_scores(enriched_on_arrival(user_counts(new.select(*SCORED), past), t.profile_changes, t.device_prints, keep)), batch_id)

    for source, fold in {"txn_arrivals": transactions, "device_prints": lambda batch, i: put("device_reputation", batch, i),
                         "intel_responses": lambda batch, i: put("threat_intel_ingest", threat_records(batch)[0], i)}.items():
        with shuffles_released(spark):
            run_available(read_stream(spark, tables_dir, source, max_files).writeStream.foreachBatch(fold), f"{checkpoint_root}/{source}")
    return {name: rows.drop("_state", "_window") for name, table in stored.items() if (rows := table.read()) is not None}


def live_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """The entries of all live tables in one shape."""
    shapes = {  # entry key, count and level of each table
        "device_reputation": ("device_id", None, "risk_level"), "threat_intel_ingest": ("indicator_value", "n_reports", "threat_level"),
        "user_velocity_5m": ("user_id", "txn_count", None), "user_velocity_1h": ("user_id", "txn_count", None),
        "card_velocity": ("card_last_four", "txn_count", None), "decision_metrics_per_minute": (None, "total_transactions", None)}

    def column(df: DataFrame, name: str | None, kind: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind)

    out = None
    for name, df in tables.items():
        key, count, level = shapes[name]
        rows = df.select(F.lit(name).alias("table_name"), F.coalesce(column(df, key, "string"), F.lit("")).alias("entry_key"),
                         column(df, "window_start", "timestamp").alias("window_start"), column(df, count, "long").alias("row_count"),
                         column(df, "total_amount", "decimal(25,2)").alias("total_amount"), column(df, level, "string").alias("level"))
        out = rows if out is None else out.unionByName(rows)
    return out


def live_table_maintenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What do the live tables hold after all that has arrived?"""
    return live_entries(maintain_tables(spark, tables_dir, scoped_path(spark, tables_dir, "stream", "live_tables"),
                                        scoped_path(spark, tables_dir, "checkpoints", "live_tables")))
