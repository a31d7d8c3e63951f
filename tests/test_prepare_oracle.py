"""Preparation jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from plumage.plans import prepare as plans
from oracle import assert_same

CASES = [
    (plans.scan_delimited, plans.SCAN_DELIMITED_SQL),
    (plans.drop_header_rows, plans.DROP_HEADER_ROWS_SQL),
    (plans.drop_unlabeled_rows, plans.DROP_UNLABELED_ROWS_SQL),
    (plans.binarize_label, plans.BINARIZE_LABEL_SQL),
    (plans.select_features, plans.SELECT_FEATURES_SQL),
    (plans.impute_sentinels, plans.IMPUTE_SENTINELS_SQL),
    (plans.assemble_examples, plans.ASSEMBLE_EXAMPLES_SQL),
    (plans.validate_checklist_lines, plans.VALIDATE_CHECKLIST_LINES_SQL),
    (plans.declare_categoricals, plans.DECLARE_CATEGORICALS_SQL),
    (plans.split_train_validation, plans.SPLIT_TRAIN_VALIDATION_SQL),
    (plans.assign_buckets, plans.ASSIGN_BUCKETS_SQL),
    (plans.leave_one_bucket_out, plans.LEAVE_ONE_BUCKET_OUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)
