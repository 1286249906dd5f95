import pytest

from tests.oracle import assert_matches
from vigil.plans import enrichment, velocity
from vigil.tables import Tables


@pytest.mark.parametrize("fn,sql", [
    (velocity.user_velocity_5m, velocity.USER_VELOCITY_5M_SQL),
    (velocity.user_velocity_1h, velocity.USER_VELOCITY_1H_SQL),
    (velocity.card_velocity, velocity.CARD_VELOCITY_SQL),
    (velocity.running_window_velocity, velocity.RUNNING_WINDOW_VELOCITY_SQL),
    (velocity.trailing_velocity, velocity.TRAILING_VELOCITY_SQL),
])
def test_velocity_matches_oracle(spark, sf001, fn, sql):
    assert assert_matches(fn(Tables(spark, sf001).base_txns), sf001, sql) > 0


def test_enriched_matches_oracle(spark, sf001):
    t = Tables(spark, sf001)
    df = enrichment.enrich(t.base_txns, t.profiles, t.devices)
    assert assert_matches(df, sf001, enrichment.ENRICHED_TRANSACTIONS_SQL) == t.base_txns.count()


def test_point_in_time_matches_oracle(spark, sf001):
    t = Tables(spark, sf001)
    df = enrichment.point_in_time(t.base_txns, t.profile_changes, t.device_prints)
    assert assert_matches(df, sf001, enrichment.POINT_IN_TIME_ENRICHMENT_SQL) == t.base_txns.count()


def test_trailing_velocity_small_slices_agree(spark, sf001):
    """The sweep is exact whatever the slice length."""
    base = Tables(spark, sf001).base_txns
    a = velocity.trailing_velocity(base, slice_seconds=7)
    b = velocity.trailing_velocity(base, slice_seconds=100000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_velocity_does_not_multiply_its_rows(spark, sf001):
    """Two distinct counts in one aggregation are planned on three copies of the rows."""
    df = velocity.user_velocity_1h(Tables(spark, sf001).base_txns)
    assert "Expand" not in df._jdf.queryExecution().executedPlan().toString()
