"""Physical plans: built-in expressions only, no pairwise joins, pruned scans."""

import pytest

from plumage.plans import covariates, ingest, prepare, profiling, scoring

LAZY_JOBS = [
    prepare.scan_delimited, prepare.drop_unlabeled_rows, prepare.binarize_label,
    prepare.impute_sentinels, prepare.validate_checklist_lines, prepare.declare_categoricals,
    prepare.split_train_validation, prepare.assign_buckets, prepare.leave_one_bucket_out,
    scoring.scan_predictions, scoring.check_field_count, scoring.pair_with_truth,
    scoring.check_id_alignment, scoring.score_all_submissions, scoring.score_lockstep,
    scoring.latest_submission_per_team,
    profiling.label_balance, profiling.species_prevalence, profiling.sentinel_profile,
    profiling.feature_summary, profiling.line_shape_report, profiling.resolve_target_species,
    ingest.dedupe_checklist_lines, ingest.arrival_lag_profile, covariates.covariate_join_report,
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_shape(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_line_scans_read_few_columns(spark, tables):
    plan = profiling.species_prevalence(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    plan = scoring.score_all_submissions(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan
