"""Joined records from block files.  All records are made up for the tests."""

import pytest

from plumage.operators import covariates as C
from plumage.spec import FULL_FIELDS


def blocks(spark, rows):
    data = [(i, f, n, line) for i, (f, n, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, source_file string, line_no int, line string")


def checklist(sid, loc):
    return ",".join([sid, loc] + ["1"] * 951)


def core(sid, loc, v="2"):
    return ",".join([sid, loc] + [v] * 61)


def ext(sid, loc):
    return ",".join([sid, loc] + ["3"] * 639)


HEAD = "SAMPLING_EVENT_ID,LOC_ID,X"


def test_join_pads_missing_sides_and_collapses_repeats(spark):
    df = blocks(spark, [
        ("blocks/b1/checklists.csv", 0, HEAD),
        ("blocks/b1/checklists.csv", 1, checklist("S1", "L1")),
        ("blocks/b1/checklists.csv", 2, checklist("S2", "L1")),
        ("blocks/b1/core-covariates.csv", 0, HEAD),
        ("blocks/b1/core-covariates.csv", 1, core("S1", "L1")),
        ("blocks/b1/core-covariates.csv", 2, core("S1", "L1")),
        ("blocks/b1/core-covariates.csv", 3, core("S9", "L9")),
        ("blocks/b1/extended-covariates.csv", 0, HEAD),
        ("blocks/b1/extended-covariates.csv", 1, ext("S2", "L1")),
    ])
    out = {r["sampling_event_id"]: r for r in C.join_covariates(df).collect()}
    assert set(out) == {"S1", "S2"}
    assert (out["S1"]["has_core"], out["S1"]["has_extended"]) == (True, False)
    assert (out["S2"]["has_core"], out["S2"]["has_extended"]) == (False, True)
    for r in out.values():
        assert len(r["line"].split(",")) == FULL_FIELDS
    assert out["S1"]["line"].split(",")[955] == "2" and out["S1"]["line"].split(",")[1018] == ""
    report = {r["block"]: r for r in C.covariate_join_report(df).collect()}
    assert (report["core-covariates"]["repeated"], report["core-covariates"]["orphan"]) == (1, 1)
    assert report["core-covariates"]["missing"] == 1 and report["extended-covariates"]["missing"] == 1


def test_conflicting_lines_for_one_key_fail(spark):
    df = blocks(spark, [
        ("blocks/b1/checklists.csv", 1, checklist("S1", "L1")),
        ("blocks/b1/core-covariates.csv", 1, core("S1", "L1", "2")),
        ("blocks/b1/core-covariates.csv", 2, core("S1", "L1", "5")),
    ])
    with pytest.raises(C.ConflictingCovariates):
        C.join_covariates(df)
    assert C.covariate_join_report(df).where("block = 'core-covariates'").first()["conflicting"] == 1
