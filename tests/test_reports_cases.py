"""Report edge cases on small made-up inputs."""

import datetime

from plumage.operators import profiling as R
from plumage.operators import scoring as C
from records import lines_df, record


def test_species_names_resolve_with_status(spark):
    # A made-up dictionary: one species name twice, one name outside the species block.
    rows = [(19, "Aa_bb", "checklists"), (20, "Cc_dd", "checklists"), (21, "Cc_dd", "checklists"),
            (2, "LATITUDE", "checklists"), (960, "BCR", "core-covariates")]
    dictionary = spark.createDataFrame(rows, "position bigint, name string, block string")
    requested = spark.createDataFrame([("Aa_bb",), ("Cc_dd",), ("BCR",), ("aa_bb",), ("Aa_bb",)], "name string")
    out = {r["name"]: (r["position"], r["status"]) for r in R.resolve_target_species(requested, dictionary).collect()}
    assert out == {
        "Aa_bb": (19, "ok"), "Cc_dd": (None, "ambiguous"), "BCR": (None, "not_species"), "aa_bb": (None, "unknown"),
    }
    dups = {r["name"]: (r["positions"], r["blocks"]) for r in R.dictionary_duplicate_names(dictionary).collect()}
    assert dups == {"Cc_dd": ([20, 21], ["checklists", "checklists"])}


def test_label_classes_and_padded_markers(spark):
    lines = lines_df(spark, [
        record({26: "3"}), record({26: "0"}), record({26: "?"}), record({26: "X"}),
        record({26: "x"}), record(n_fields=20), record({2: " ?", 3: "X\t"}), "",
    ])
    balance = {r["class"]: r["rows"] for r in R.label_balance(lines).collect()}
    assert balance == {"short": 1, "question": 1, "x": 1, "absent": 1, "present": 2, "invalid": 1}
    dictionary = spark.createDataFrame([(2, "LATITUDE", "checklists")], "position bigint, name string, block string")
    prof = {r["position"]: r for r in R.sentinel_profile(lines, dictionary).collect()}
    assert (prof[2]["question"], prof[2]["padded"], prof[2]["absent"]) == (1, 1, 0)
    assert (prof[3]["x"], prof[3]["padded"]) == (1, 1)
    assert prof[955]["absent"] == 1
    for r in prof.values():
        assert r["numeric"] + r["question"] + r["x"] + r["absent"] + r["invalid"] == 7


def test_line_shapes(spark):
    lines = lines_df(spark, [record({0: "SAMPLING_EVENT_ID"}), "", record(), record() + ",,", record(n_fields=953)])
    shapes = {(r["folder"], r["shape"]): (r["rows"], r["distinct_texts"]) for r in R.line_shape_report(lines).collect()}
    assert shapes == {
        ("labeled", "header"): (1, 1), ("labeled", "blank"): (1, 1),
        ("labeled", "1657"): (2, 2), ("labeled", "953"): (1, 1),
    }


def _subs(spark, rows):
    return spark.createDataFrame(
        rows, "line_id bigint, submission string, file_name string, line_no int, submitted_at timestamp, line string"
    )


def test_truth_duplicates_are_reported_under_every_submission(spark):
    t0 = datetime.datetime(2016, 12, 1)
    # Made-up submissions and truth lines for the test.
    subs = _subs(spark, [
        (1, "a/v1", "a/v1/p.csv", 0, t0, "h"), (2, "a/v1", "a/v1/p.csv", 1, t0, "S1,1"),
        (3, "b/v1", "b/v1/p.csv", 0, t0, "h"), (4, "b/v1", "b/v1/p.csv", 1, t0, "S2,0"),
    ])
    truth = spark.createDataFrame(
        [(1, "truth/p.csv", 0, "h"), (2, "truth/p.csv", 1, "S1,1"), (3, "truth/p.csv", 2, "S1,1"), (4, "truth/p.csv", 3, "S2,0")],
        "line_id bigint, truth_file string, line_no int, line string",
    )
    got = {(r["submission"], r["id"], r["problem"], r["count"]) for r in C.check_id_alignment(subs, truth).collect()}
    assert got == {
        ("a/v1", "S2", "missing", 0), ("b/v1", "S1", "missing", 0),
        ("a/v1", "S1", "truth_duplicate", 2), ("b/v1", "S1", "truth_duplicate", 2),
    }
    board = {r["submission"]: r for r in C.score_all_submissions(subs, truth).collect()}
    assert (board["a/v1"]["pairs"], board["a/v1"]["correct"], board["a/v1"]["missing"]) == (1, 1, 1)


def test_latest_submission_breaks_ties_by_name_and_ranks_densely(spark):
    t0, t1 = datetime.datetime(2016, 12, 1), datetime.datetime(2016, 12, 2)
    subs = _subs(spark, [
        (1, "a/v1", "a/v1/p.csv", 0, t1, "h"), (2, "a/v2", "a/v2/p.csv", 0, t1, "h"),
        (3, "a/v0", "a/v0/p.csv", 0, t0, "h"), (4, "b/v1", "b/v1/p.csv", 0, t0, "h"),
        (5, "c/v1", "c/v1/p.csv", 0, t0, "h"),
    ])
    board = spark.createDataFrame(
        [("a/v2", 0.5), ("a/v1", 0.9), ("b/v1", 0.5), ("c/v1", None)], "submission string, accuracy double"
    )
    got = {r["team"]: (r["submission"], r["rank"]) for r in C.latest_submission_per_team(subs, board).collect()}
    assert got == {"a": ("a/v2", 1), "b": ("b/v1", 1), "c": ("c/v1", 2)}
