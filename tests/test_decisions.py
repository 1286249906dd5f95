from tests.oracle import assert_matches
from vigil.plans import lookups, scoring
from vigil.tables import Tables


def test_profile_snapshot_matches_oracle(spark, sf001):
    df = Tables(spark, sf001).profiles
    assert assert_matches(df, sf001, lookups.PROFILE_SNAPSHOT_SQL) > 0


def test_device_reputation_matches_oracle(spark, sf001):
    df = Tables(spark, sf001).devices
    assert assert_matches(df, sf001, lookups.DEVICE_REPUTATION_SQL) > 0


def test_transaction_decisions_matches_oracle(spark, sf001):
    t = Tables(spark, sf001)
    df = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    n = assert_matches(df, sf001, scoring.TRANSACTION_DECISIONS_SQL)
    assert n == t.base_txns.count()
    assert set(r.decision for r in df.select("decision").distinct().collect()) == {
        "APPROVE", "CHALLENGE", "REVIEW", "BLOCK"}
