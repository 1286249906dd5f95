import pytest

from tests.oracle import assert_matches
from vigil.plans import alerts
from vigil.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_ml_enriched_scores(t, sf001):
    df = alerts.ml_enriched_scores(t.base_txns, t.ml_scores)
    assert assert_matches(df, sf001, alerts.ML_ENRICHED_SCORES_SQL) > t.base_txns.count()


def test_comprehensive_alerts(t, sf001):
    df = alerts.comprehensive_alerts(t.base_txns, t.ml_scores)
    assert assert_matches(df, sf001, alerts.COMPREHENSIVE_ALERTS_SQL) > 0
    kinds = {r.alert_type for r in df.select("alert_type").distinct().collect()}
    assert kinds == {"ML_HIGH_RISK", "VELOCITY_VIOLATION", "IMPOSSIBLE_TRAVEL"}


def test_rule_alerts(t, sf001):
    df = alerts.rule_alerts_frame(t)
    assert assert_matches(df, sf001, alerts.RULE_ALERTS_SQL) > 0


def test_ml_feature_table(t, sf001):
    df = alerts.ml_feature_table(t.base_txns, t.profiles)
    assert assert_matches(df, sf001, alerts.ML_FEATURE_TABLE_SQL) == t.base_txns.count()
