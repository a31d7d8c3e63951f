"""Scoring jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from plumage.plans import scoring as plans
from oracle import assert_same

CASES = [
    (plans.scan_predictions, plans.SCAN_PREDICTIONS_SQL),
    (plans.check_field_count, plans.CHECK_FIELD_COUNT_SQL),
    (plans.pair_with_truth, plans.PAIR_WITH_TRUTH_SQL),
    (plans.check_id_alignment, plans.CHECK_ID_ALIGNMENT_SQL),
    (plans.score_all_submissions, plans.SCORE_ALL_SUBMISSIONS_SQL),
    (plans.score_predictions, plans.SCORE_PREDICTIONS_SQL),
    (plans.score_lockstep, plans.SCORE_LOCKSTEP_SQL),
    (plans.latest_submission_per_team, plans.LATEST_SUBMISSION_PER_TEAM_SQL),
    (plans.blend_latest_submissions, plans.BLEND_LATEST_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)
