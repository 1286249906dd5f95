import pytest

from tests.oracle import assert_matches
from vigil.plans import effectiveness as e

RESULTS = [
    (e.alert_type_effectiveness_job, e.ALERT_TYPE_EFFECTIVENESS_SQL), (e.score_cutoff_backtest_job, e.SCORE_CUTOFF_BACKTEST_SQL),
    (e.model_version_comparison_job, e.MODEL_VERSION_COMPARISON_SQL), (e.model_drift_job, e.MODEL_DRIFT_SQL),
    (e.confirmed_fraud_report_job, e.CONFIRMED_FRAUD_REPORT_SQL), (e.compromise_points_job, e.COMPROMISE_POINTS_SQL),
]


@pytest.mark.parametrize("job, sql", RESULTS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_statement(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sf001, sql) > 0


def test_drift_of_made_up_scores(spark):
    """Equal shares give 0; a model without training rows has no index."""
    rows = [(1, "a", 0.05, "2026-02-01"), (2, "a", 0.95, "2026-02-01"), (3, "a", -1.0, "2026-03-01"), (4, "a", 7.0, "2026-03-02"),
            (4, "a", 7.0, "2026-03-02"), (5, "a", float("nan"), "2026-03-02"), (6, "b", 0.5, "2026-03-02")]
    scores = spark.createDataFrame(rows, "transaction_id long, model_name string, fraud_probability double, day string").selectExpr(
        "*", "CAST(day AS timestamp) AS prediction_timestamp", "map('x', 1.0D) AS feature_importance")
    found = {r.model_name: (r.training_count, r.month_count, r.psi) for r in e.model_drift(scores).collect()}
    assert found == {"a": (2, 2, pytest.approx(0)), "b": (0, 1, None)}


def test_exposure_ends_before_the_first_fraud(spark):
    """Made-up cards: one is defrauded at merchant 2 after a visit to 1; another never is."""
    day = 86_400_000
    base = spark.createDataFrame([(1, 7, "1111", 1, 0), (2, 7, "1111", 1, 20 * day), (3, 7, "1111", 2, 31 * day), (4, 8, "2222", 1, 5 * day), (5, 9, None, 1, 0)],
                                 "transaction_id long, user_id long, card_last_four string, merchant_id long, created_at long")
    labels = spark.createDataFrame([(3, True), (4, False)], "transaction_id long, is_fraud boolean")
    assert [tuple(r) for r in e.compromise_points(base, labels).collect()] == [(1, 2, 1, 0.5, 1.0, 20 * day, 20 * day)]
