"""Record edge cases: headers, markers, padding, truncation and garbage."""

import pytest

from plumage.operators import prepare as P
from plumage.spec import FeatureSpec
from records import lines_df, record


@pytest.fixture(scope="module")
def cases(spark):
    # Made-up records; several are deliberately malformed.
    lines = [
        record({0: "SAMPLING_EVENT_ID"}),          # 1 header
        record({26: "?"}),                         # 2 unknown target
        record({26: "X"}),                         # 3 seen, not counted
        record({26: "3"}),                         # 4 present
        record({26: "0"}),                         # 5 absent
        record({26: "-1"}),                        # 6 absent
        record({26: "2.0"}),                       # 7 invalid target
        record({26: "x"}),                         # 8 lower-case x is invalid
        record({26: ""}),                          # 9 empty target
        record({26: " 3"}),                        # 10 padded target
        record({2: " ? ", 3: "\tX"}),              # 11 padded markers
        record({5: "05"}),                         # 12 leading zero
        record({13: "abc"}),                       # 13 garbage feature
        record(n_fields=953),                      # 14 ends after the target
        record(n_fields=20),                       # 15 ends before the target
        "",                                        # 16 blank
        record({0: " SAMPLING_EVENT_ID"}),         # 17 padded header token is data
        record() + ",,",                           # 18 two trailing empty fields
        record({966: ""}),                         # 19 empty feature mid-row
    ]
    return lines_df(spark, lines)


def _by_id(df, col):
    return {r["line_id"]: r[col] for r in df.collect()}


def test_headers_dropped_anywhere(spark, cases):
    kept = {r["line_id"] for r in P.drop_header_rows(cases).collect()}
    assert 1 not in kept and 17 in kept and 16 in kept
    assert len(kept) == 18


def test_unlabeled_and_labels(spark, cases):
    unl = _by_id(P.drop_unlabeled_rows(cases), "target")
    assert 2 not in unl and 3 not in unl and 15 not in unl
    assert unl[8] == "x" and unl[10] == "3"
    labels = _by_id(P.binarize_label(cases), "label")
    assert labels[4] == 1.0 and labels[10] == 1.0
    assert labels[5] == 0.0 and labels[6] == 0.0
    assert 7 not in labels and 8 not in labels and 9 not in labels


def test_imputation(spark, cases):
    imp = {r["line_id"]: r for r in P.impute_sentinels(cases).collect()}
    assert imp[11]["latitude"] == 0.0 and imp[11]["longitude"] == 0.0
    assert imp[12]["month"] == 5.0
    assert 13 not in imp and 19 not in imp
    assert imp[14]["pop00_sqmi"] == 0.0 and imp[14]["caus_snow"] == 0.0
    assert imp[14]["number_observers"] == 1.0
    assert imp[18]["caus_snow"] == 1.0


def test_examples_are_label_plus_sixteen_features(spark, cases):
    ex = {r["line_id"]: r for r in P.assemble_examples(cases).collect()}
    assert set(ex) == {4, 5, 6, 10, 11, 12, 14, 17, 18}
    assert len(ex[4]["features"]) == 16
    assert ex[4]["label"] == 1.0


def test_validation_reasons(spark, cases):
    v = {r["line_id"]: (r["reason"], r["position"], r["value"]) for r in P.validate_lines(cases).collect()}
    assert v[16] == ("blank", None, None)
    assert v[15] == ("short", None, None)
    assert v[7] == ("bad_target", 26, "2.0")
    assert v[9] == ("bad_target", 26, "")
    assert v[13] == ("bad_feature", 13, "abc")
    assert v[19] == ("bad_feature", 966, "")
    assert 1 not in v and 2 not in v and 4 not in v


def test_target_that_is_a_feature_is_rejected():
    with pytest.raises(ValueError):
        FeatureSpec(target=5)


def test_categorical_report(spark, cases):
    rep = {r["feature"]: r for r in P.declare_categoricals(P.impute_sentinels(cases)).collect()}
    assert rep["month"]["arity"] == 13 and rep["day"]["arity"] == 367
    assert rep["month"]["out_of_range"] == 0
    bad = lines_df(spark, [record({5: "13"}), record({960: "2.5"})])
    rep = {r["feature"]: r for r in P.declare_categoricals(P.impute_sentinels(bad)).collect()}
    assert rep["month"]["out_of_range"] == 1 and rep["bcr"]["out_of_range"] == 1


def test_nominal_metadata_marks_four_slots():
    meta = P.nominal_metadata()["ml_attr"]
    nominal = {a["name"]: (a["idx"], a["num_vals"]) for a in meta["attrs"]["nominal"]}
    assert nominal == {"month": (2, 13), "day": (3, 367), "bcr": (9, 38), "omernik_l3_ecoregion": (10, 121)}
    assert meta["num_attrs"] == 16


def test_no_python_in_the_plan(spark, cases):
    plan = P.assemble_examples(cases)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("split(") == 1
