"""Report, landing and covariate jobs against their DuckDB statements."""

import pytest

from plumage.plans import covariates, ingest, profiling
from oracle import assert_same

CASES = [
    (profiling.label_balance, profiling.LABEL_BALANCE_SQL),
    (profiling.species_prevalence, profiling.SPECIES_PREVALENCE_SQL),
    (profiling.sentinel_profile, profiling.SENTINEL_PROFILE_SQL),
    (profiling.feature_summary, profiling.FEATURE_SUMMARY_SQL),
    (profiling.line_shape_report, profiling.LINE_SHAPE_REPORT_SQL),
    (profiling.dictionary_duplicate_names, profiling.DICTIONARY_DUPLICATE_NAMES_SQL),
    (profiling.resolve_target_species, profiling.RESOLVE_TARGET_SPECIES_SQL),
    (ingest.ingest_checklist_lines, ingest.INGEST_CHECKLIST_LINES_SQL),
    (ingest.dedupe_checklist_lines, ingest.DEDUPE_CHECKLIST_LINES_SQL),
    (ingest.merge_checklists_latest, ingest.MERGE_CHECKLISTS_LATEST_SQL),
    (ingest.arrival_lag_profile, ingest.ARRIVAL_LAG_PROFILE_SQL),
    (covariates.join_covariates, covariates.JOIN_COVARIATES_SQL),
    (covariates.covariate_join_report, covariates.COVARIATE_JOIN_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)
