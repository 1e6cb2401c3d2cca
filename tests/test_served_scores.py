import pytest

from attrition.plans import served_scores as job
from tests.helpers import assert_same_rows, duck

CASES = [
    (job.latest_served_scores, job.LATEST_SERVED_SCORES_SQL),
    (job.prediction_records, job.PREDICTION_RECORDS_SQL),
    (job.risk_tier_counts, job.RISK_TIER_COUNTS_SQL),
    (job.batch_summary, job.BATCH_SUMMARY_SQL),
    (job.customer_score_trajectory, job.CUSTOMER_SCORE_TRAJECTORY_SQL),
    (job.tier_migration_matrix, job.TIER_MIGRATION_MATRIX_SQL),
    (job.current_customer_scores, job.CURRENT_CUSTOMER_SCORES_SQL),
    (job.score_psi, job.SCORE_PSI_SQL),
    (job.psi_out_of_range_counts, job.PSI_OUT_OF_RANGE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd), sql)
