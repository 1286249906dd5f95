"""Declared schemas of the raw inputs and a loader that never infers them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigil.session import table_path

SCHEMAS: dict[str, str] = {
    "payment_txns": (
        "transaction_id BIGINT, user_id BIGINT, merchant_id BIGINT, amount DECIMAL(15,2), "
        "currency STRING, payment_method STRING, card_last_four STRING, transaction_type STRING, "
        "status STRING, ip_address STRING, device_id STRING, user_agent STRING, "
        "latitude DOUBLE, longitude DOUBLE, created_at BIGINT"),
    "ml_scores": (
        "transaction_id BIGINT, model_name STRING, fraud_probability DOUBLE, prediction_class STRING, "
        "feature_importance MAP<STRING, DOUBLE>, model_version STRING, "
        "prediction_timestamp TIMESTAMP, inference_latency_ms INT"),
    "fraud_outcomes": "transaction_id BIGINT, is_fraud BOOLEAN, label_source STRING, reported_at TIMESTAMP",
    "device_prints": (
        "device_id STRING, user_id BIGINT, device_type STRING, os STRING, browser STRING, "
        "is_vpn BOOLEAN, is_proxy BOOLEAN, is_tor BOOLEAN, risk_level STRING, "
        "first_seen_at BIGINT, last_seen_at BIGINT"),
    "profile_changes": (
        "change_id STRING, operation_type STRING, cluster_time TIMESTAMP, user_id BIGINT, "
        "full_document STRUCT<email: STRING, phone: STRING, account_age_days: INT, kyc_verified: BOOLEAN, "
        "risk_score: INT, country: STRING, preferred_currency: STRING, total_transactions: INT, "
        "total_amount_lifetime: DECIMAL(15,2), last_login_at: BIGINT, updated_at: BIGINT>"),
    "payment_methods": (
        "payment_method_id BIGINT, user_id INT, card_type STRING, card_last_four STRING, "
        "expiry_date STRING, is_active BOOLEAN, created_at TIMESTAMP"),
    "customer_cdc": (
        "log_pos BIGINT, op STRING, ts_ms BIGINT, customer_id BIGINT, "
        "before STRUCT<customer_id: BIGINT, full_name: STRING, email: STRING, kyc_status: STRING, "
        "country: STRING, updated_at: TIMESTAMP>, "
        "after STRUCT<customer_id: BIGINT, full_name: STRING, email: STRING, kyc_status: STRING, "
        "country: STRING, updated_at: TIMESTAMP>"),
    "db_txns": (
        "transaction_id BIGINT, user_id INT, amount DECIMAL(10,2), merchant_id INT, merchant_name STRING, "
        "merchant_category STRING, transaction_type STRING, location STRING, device_id STRING, "
        "ip_address STRING, created_at TIMESTAMP, updated_at TIMESTAMP, processed_flag STRING"),
    "order_messages": "message_id BIGINT, received_at TIMESTAMP, payload STRING",
    "intel_responses": "response_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING",
    "merchant_info": (
        "merchant_id BIGINT, merchant_name STRING, merchant_category STRING, risk_level STRING, "
        "country STRING, created_at TIMESTAMP"),
    "txn_arrivals": (
        "arrival_id BIGINT, arrived_at TIMESTAMP, transaction_id BIGINT, user_id BIGINT, merchant_id BIGINT, "
        "amount DECIMAL(15,2), card_last_four STRING, ip_address STRING, device_id STRING, latitude DOUBLE, "
        "longitude DOUBLE, created_at BIGINT"),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"),
}

TXN_COLUMNS = [f.split()[0] for f in SCHEMAS["payment_txns"].split(", ")]


def schema(name: str) -> StructType:
    """The declared schema as a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    """Typed scan of one raw table under its declared schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder and to the shared derived inputs.

    Derived frames (deduplicated transactions, lookup snapshots) are built once per
    ``Tables`` object so that a job composing several detectors reuses one plan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, curate: bool = True):
        # Event times, windows and calendar fields are defined in UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.dir = tables_dir
        self.curate = curate

    def _curated(self, name: str, sources: list[str], build) -> DataFrame:
        if not self.curate:
            return build()
        from vigil.sinks.curated import curated
        return curated(self.spark, name, [table_path(self.dir, s) for s in sources], build)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)

    def register_views(self, extra: dict[str, DataFrame] | None = None) -> list[str]:
        """Name the raw tables, the shared derived inputs and any ``extra`` frames as
        temporary views for ad hoc ``spark.sql``."""
        frames = {name: self.raw(name) for name in SCHEMAS
                  if name not in ("customer", "txn_arrivals") or self._exists(name)}
        frames.update({"base_txns": self.base_txns, "profile_snapshot": self.profiles,
                       "device_reputation": self.devices, "orders_decoded": self.orders})
        frames.update(extra or {})
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return sorted(frames)

    def _exists(self, name: str) -> bool:
        from vigil.sinks.tables import exists
        return exists(self.spark, table_path(self.dir, name))

    @cached_property
    def base_txns(self) -> DataFrame:
        """Deduplicated transactions, stored once per version of the raw table."""
        from vigil.sources.transactions import base_transactions
        return self._curated("base_txns", ["payment_txns"], lambda: base_transactions(self.raw("payment_txns")))

    @cached_property
    def profiles(self) -> DataFrame:
        """Current profile per user, stored once per version of the change stream."""
        from vigil.plans.lookups import profile_snapshot
        return self._curated("profile_snapshot", ["profile_changes"],
                             lambda: profile_snapshot(self.raw("profile_changes")))

    @cached_property
    def devices(self) -> DataFrame:
        """Current reputation per device, stored once per version of the fingerprints."""
        from vigil.plans.lookups import device_reputation
        return self._curated("device_reputation", ["device_prints"],
                             lambda: device_reputation(self.raw("device_prints")))

    @cached_property
    def orders(self) -> DataFrame:
        """Decoded orders, one per order id, stored once per version of the messages, with
        the rejected messages beside them."""
        from vigil.sources.orders import decoded_orders, dedup_orders

        def build():
            return dedup_orders(decoded_orders(self.spark, self.dir))
        return self._curated("orders", ["order_messages"], build)

    @cached_property
    def labels(self) -> DataFrame:
        from vigil.plans.metrics import current_labels
        return current_labels(self.raw("fraud_outcomes"))
