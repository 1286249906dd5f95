import pytest

from tests.oracle import assert_matches
from vigil.plans import detectors
from vigil.plans.enrichment import enrich
from vigil.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_high_risk_matches_oracle(t, sf001):
    df = detectors.high_risk_transactions(enrich(t.base_txns, t.profiles, t.devices))
    assert assert_matches(df, sf001, detectors.HIGH_RISK_TRANSACTIONS_SQL) > 0
