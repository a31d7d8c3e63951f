"""Result and truth file cases.  All ids and values are made up for the tests."""

import pytest

from plumage.operators import scoring as C


def files(spark, submission_lines, truth_lines, header="SAMPLING_EVENT_ID,PRESENT"):
    subs = [("team_a/v1", "team_a/v1/part-0.csv", 0, header)] + [
        ("team_a/v1", "team_a/v1/part-0.csv", i + 1, line) for i, line in enumerate(submission_lines)
    ]
    truth = [("truth/part-0.csv", 0, header)] + [
        ("truth/part-0.csv", i + 1, line) for i, line in enumerate(truth_lines)
    ]
    s = spark.createDataFrame(
        [(i, a, b, c, None, d) for i, (a, b, c, d) in enumerate(subs)],
        "line_id bigint, submission string, file_name string, line_no int, submitted_at timestamp, line string",
    )
    t = spark.createDataFrame([(i, a, b, c) for i, (a, b, c) in enumerate(truth)],
                              "line_id bigint, truth_file string, line_no int, line string")
    return s, t


def score(spark, sub, truth):
    return C.score_predictions(*files(spark, sub, truth), "team_a/v1").first()


def test_two_of_three(spark):
    r = score(spark, ["S1,1", "S2,0", "S3,1"], ["S1,1", "S2,0", "S3,0"])
    assert (r["pairs"], r["correct"]) == (3, 2)
    assert r["message"] == "Accuracy= 0.666667"


@pytest.mark.parametrize("line", ["S 1 , 1", "S1,1,", "S1,1\r"])
def test_white_space_and_trailing_comma(spark, line):
    assert score(spark, [line], ["S1,1"])["accuracy"] == 1.0


def test_values_compare_as_text(spark):
    assert score(spark, ["S1,1.0"], ["S1,1"])["accuracy"] == 0.0


@pytest.mark.parametrize("line", ["S1,1,9", "S1,"])
def test_field_count_violation_fails_and_is_reported(spark, line):
    s, t = files(spark, [line], ["S1,1"])
    with pytest.raises(C.ScoringError):
        C.score_predictions(s, t, "team_a/v1")
    bad = C.check_field_count(s, t).collect()
    assert len(bad) == 1 and bad[0]["raw"] == line


def test_blank_line_is_skipped(spark):
    assert score(spark, ["", "S1,1"], ["S1,1"])["accuracy"] == 1.0


def test_order_does_not_matter_but_lockstep_stops(spark):
    s, t = files(spark, ["S2,0", "S1,1"], ["S1,1", "S2,0"])
    assert C.score_predictions(s, t, "team_a/v1").first()["accuracy"] == 1.0
    lock = C.score_lockstep(s, t).first()
    assert lock["status"] == "id_mismatch" and lock["pairs"] == 0 and lock["accuracy"] is None


def test_lockstep_ignores_longer_tail(spark):
    s, t = files(spark, ["S1,1"], ["S1,1", "S2,0"])
    lock = C.score_lockstep(s, t).first()
    assert (lock["status"], lock["pairs"], lock["accuracy"]) == ("ok", 1, 1.0)
    problems = {(r["id"], r["problem"]) for r in C.check_id_alignment(s, t).collect()}
    assert problems == {("S2", "missing")}


def test_duplicates_fail_scoring_and_are_reported(spark):
    s, t = files(spark, ["S1,1", "S1,0"], ["S1,1"])
    with pytest.raises(C.ScoringError):
        C.score_predictions(s, t, "team_a/v1")
    problems = {(r["id"], r["problem"], r["count"]) for r in C.check_id_alignment(s, t).collect()}
    assert problems == {("S1", "duplicate", 2)}
    board = C.score_all_submissions(s, t).first()
    assert (board["pairs"], board["duplicate_ids"], board["missing"]) == (0, 1, 0)


def test_no_rows_gives_null(spark):
    r = score(spark, [], [])
    assert r["pairs"] == 0 and r["accuracy"] is None and r["message"] is None


def test_pairs_multiply_on_repeated_ids(spark):
    s, t = files(spark, ["S1,1", "S1,0"], ["S1,1"])
    pairs = C.pair_with_truth(s, t).collect()
    assert sorted(p["equal"] for p in pairs) == [False, True]


def test_submission_with_only_a_header_is_on_the_leaderboard(spark):
    s, t = files(spark, [], ["S1,1", "S2,0"])
    row = C.score_all_submissions(s, t).first()
    assert (row["submission"], row["pairs"], row["accuracy"], row["bad_rows"], row["missing"]) == ("team_a/v1", 0, None, 0, 2)


def test_blend_of_latest_submissions(spark):
    def lines(team, version, day, *values):
        rows = ["id,value", *values]
        return [(f"{team}/{version}", f"{team}/{version}/a.csv", i, f"2015-01-0{day}", line) for i, line in enumerate(rows)]

    given = lines("a", "v1", 1, "S1,0", "S4,1") + lines("a", "v2", 2, "S1,1.0", "S2,0", "S3,1", "S3,0", "S9,1")
    given += lines("b", "v1", 1, "S1,1", "S1,1.0", "S2, 1", "S3,yes", "S5,0") + lines("c", "v1", 1, "S1,0", "S2,1,1", "S5,2")
    submissions = spark.createDataFrame(given, "submission string, file_name string, line_no int, submitted_at string, line string")
    truth = files(spark, [], ["S1,1", "S1,0", "S2,0", "S3,0", "S4,1", "S5,1"])[1]
    found = C.blend_latest_submissions(submissions, truth).orderBy("id").collect()
    assert [tuple(r) for r in found] == [("S1", 3, 2, 1), ("S2", 2, 1, 1), ("S3", 0, 0, 0), ("S4", 0, 0, 0), ("S5", 1, 0, 0)]
