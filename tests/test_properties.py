"""Properties: results do not depend on row order or partitioning, and a row's
trailing features never change when later rows arrive."""

from pyspark.sql import functions as F

from vigil.plans import detectors, scoring, velocity
from vigil.tables import Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = t.base_txns
    shuffled = base.orderBy(F.rand(3)).repartition(5)
    assert same(velocity.trailing_velocity(base), velocity.trailing_velocity(shuffled))
    assert same(detectors.account_takeover(base), detectors.account_takeover(shuffled))
    assert same(scoring.transaction_decisions(base, t.profiles, t.devices),
                scoring.transaction_decisions(shuffled, t.profiles, t.devices))


def test_later_rows_never_change_earlier_features(spark, sf001):
    base = Tables(spark, sf001).base_txns
    cut = base.approxQuantile("created_at", [0.5], 0.0)[0]
    # Rows in the last second before the cut share it with rows after, so stop a second earlier.
    early = base.where(F.col("created_at") < cut)
    full = velocity.trailing_velocity(base).join(early.select("transaction_id", "created_at"), "transaction_id") \
                   .where(F.col("created_at") < (F.floor(F.lit(cut) / 1000) * 1000)).drop("created_at")
    part = velocity.trailing_velocity(early).join(early.select("transaction_id", "created_at"), "transaction_id") \
                   .where(F.col("created_at") < (F.floor(F.lit(cut) / 1000) * 1000)).drop("created_at")
    assert full.count() > 0 and same(full, part)
    esc_full = detectors.amount_escalation(base).join(early.select("transaction_id"), "transaction_id")
    assert same(esc_full, detectors.amount_escalation(early))
