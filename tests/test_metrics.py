import pytest

from tests.oracle import assert_matches, duck_rows
from vigil.plans import alerts, metrics, scoring
from vigil.sources.transactions import ingest_transactions
from vigil.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def comp(t):
    return alerts.comprehensive_alerts(t.base_txns, t.ml_scores)


def test_per_minute_metrics(t, comp, sf001):
    scores = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    assert assert_matches(metrics.decision_metrics(scores), sf001, metrics.DECISION_METRICS_PER_MINUTE_SQL) > 0
    assert assert_matches(metrics.processing_metrics(t.base_txns), sf001,
                          metrics.PROCESSING_METRICS_PER_MINUTE_SQL) > 0
    assert assert_matches(metrics.alert_metrics(comp), sf001, metrics.ALERT_METRICS_PER_MINUTE_SQL) > 0


def test_business_counters(t, comp, sf001):
    scores = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    assert assert_matches(metrics.business_counters(comp, scores, t.labels), sf001, metrics.BUSINESS_COUNTERS_SQL) > 0


def test_event_rates(t, comp, sf001):
    _, quarantine = ingest_transactions(t.payment_txns)
    df = metrics.event_rates(metrics.rate_series(t.base_txns, comp, quarantine))
    assert assert_matches(df, sf001, metrics.EVENT_RATES_SQL) > 0


def test_false_positive_rate_and_quality(t, comp, sf001):
    assert assert_matches(metrics.false_positive_rate(comp, t.labels), sf001,
                          metrics.FALSE_POSITIVE_RATE_HOURLY_SQL) > 0
    assert assert_matches(metrics.model_quality(t.ml_scores, t.labels), sf001, metrics.MODEL_QUALITY_SQL) > 0


def test_approx_unique_users_within_bound(t):
    df = metrics.approx_unique_users(t.base_txns)
    exact = {r.window_start: r.n for r in metrics.processing_metrics(t.base_txns)
             .selectExpr("window_start", "unique_users AS n").collect()}
    rows = df.collect()
    assert rows and all(abs(r.approx_users - exact[r.window_start]) <= max(2, 0.05 * exact[r.window_start])
                        for r in rows)


def test_latency_quantiles_in_exact_bucket(t, sf001):
    got = {(r.hour_start, r.metric): r.value for r in metrics.latency_quantiles(t.ml_scores, t.base_txns).collect()}
    _, exact = duck_rows(sf001, """
        SELECT date_trunc('hour', prediction_timestamp) AS h, quantile_disc(inference_latency_ms, 0.95) AS v
        FROM ml_scores WHERE inference_latency_ms IS NOT NULL GROUP BY 1""")
    bounds = metrics.LATENCY_BOUNDS

    def bucket(v):
        return next((i for i, b in enumerate(bounds) if v <= b), len(bounds))

    assert exact
    for h, v in exact:
        est = got[(h.replace(tzinfo=None), "inference_p95")]
        assert bucket(est) == bucket(v) or (bucket(v) == len(bounds) and est == bounds[-1])


def test_merchant_risk_summary(t, sf001):
    scores = scoring.transaction_decisions(t.base_txns, t.profiles, t.devices)
    df = metrics.merchant_risk_summary(scores, t.merchant_info)
    assert assert_matches(df, sf001, metrics.MERCHANT_RISK_SUMMARY_SQL) > 0
    assert df.where(~df.in_directory).count() > 0
