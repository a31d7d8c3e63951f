"""Scoring prediction files against truth files.

A result or truth file is a header line followed by ``id,value`` lines.
White space is removed from every line before it is split on commas, and
values compare as text, so ``1.0`` does not equal ``1``.

Scoring pairs rows by id with an equi-join rather than reading two files in
lock step, so files may be in any order and split into any number of parts;
``score_lockstep`` keeps the line-by-line form for files that rely on it.
All reports are joins and aggregates on the id: they partition across the
cluster and never gather a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.text import is_decimal, remove_whitespace, split_fields
from plumage.operators.ensemble import vote_class


def _team(submission: Column) -> Column:
    return F.substring_index(submission, "/", 1)


def parse_prediction_lines(df: DataFrame, kind: str, file_col: str, extra=()) -> DataFrame:
    """Data lines of result or truth files: header line 0 dropped, fields split.

    Output: ``kind``, ``file``, ``line_no``, ``n_fields``, ``id``, ``value``,
    ``blank`` (nothing left after removing white space) and ``raw``, plus any
    ``extra`` columns carried through.
    """
    cleaned = remove_whitespace(F.col("line"))
    fields = split_fields(cleaned)
    return (
        df.where(F.col("line_no") != 0)
        .select(
            *extra,
            F.lit(kind).alias("kind"),
            F.col(file_col).alias("file"),
            "line_no",
            fields.alias("_f"),
            (cleaned == "").alias("blank"),
            F.col("line").alias("raw"),
        )
        .select(
            *extra, "kind", "file", "line_no",
            F.size("_f").alias("n_fields"),
            F.get("_f", 0).alias("id"),
            F.get("_f", 1).alias("value"),
            "blank", "raw",
        )
    )


def result_rows(submissions: DataFrame) -> DataFrame:
    return parse_prediction_lines(submissions, "result", "file_name", extra=("submission",))


def truth_rows(presence: DataFrame) -> DataFrame:
    return parse_prediction_lines(presence, "truth", "truth_file")


def scan_predictions(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    cols = ["kind", "file", "line_no", "n_fields", "id", "value"]
    return result_rows(submissions).select(*cols).unionByName(truth_rows(presence).select(*cols))


def check_field_count(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """Rows without exactly two fields; blank lines are skipped, not reported."""
    cols = ["kind", "file", "line_no", "n_fields", "raw"]
    rows = result_rows(submissions).select(*cols, "blank").unionByName(
        truth_rows(presence).select(*cols, "blank")
    )
    return rows.where(~F.col("blank") & (F.col("n_fields") != 2)).select(*cols)


def _two_field(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("n_fields") == 2)


def pair_with_truth(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """Every (result row, truth row) pair with equal ids, over two-field rows."""
    r = _two_field(result_rows(submissions)).select(
        "submission",
        F.col("file").alias("result_file"),
        F.col("line_no").alias("result_line_no"),
        "id",
        F.col("value").alias("result_value"),
    )
    t = _two_field(truth_rows(presence)).select(
        F.col("file").alias("truth_file"),
        F.col("line_no").alias("truth_line_no"),
        "id",
        F.col("value").alias("truth_value"),
    )
    return r.join(t, "id").select(
        "submission", "result_file", "result_line_no", "truth_file", "truth_line_no", "id",
        "result_value", "truth_value", (F.col("result_value") == F.col("truth_value")).alias("equal"),
    )


def check_id_alignment(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """Per submission: ids missing, extra or repeated compared with the truth.

    'missing' rows come from the truth side: each truth id lists the
    submissions that hold it, and the rest of the (small) list of submission
    names is exploded, so no submission-by-truth product is formed.
    """
    names = submissions.agg(F.collect_set("submission").alias("all_submissions"))
    r = _two_field(result_rows(submissions)).groupBy("submission", "id").agg(
        F.count(F.lit(1)).alias("count")
    )
    t = _two_field(truth_rows(presence)).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    extra = r.join(t.select("id"), "id", "left_anti").select(
        "submission", "id", F.lit("extra").alias("problem"), "count"
    )
    duplicate = r.where(F.col("count") >= 2).select(
        "submission", "id", F.lit("duplicate").alias("problem"), "count"
    )
    holders = r.groupBy("id").agg(F.collect_set("submission").alias("holders"))
    missing = (
        t.join(holders, "id", "left")
        .withColumn("all_submissions", names.scalar())
        .select(
            "id",
            F.explode(
                F.array_except("all_submissions", F.coalesce("holders", F.array().cast("array<string>")))
            ).alias("submission"),
        )
        .select("submission", "id", F.lit("missing").alias("problem"), F.lit(0).cast("bigint").alias("count"))
    )
    truth_dup = t.where(F.col("count") >= 2).withColumn("all_submissions", names.scalar()).select(
        F.explode("all_submissions").alias("submission"), "id", F.lit("truth_duplicate").alias("problem"), "count"
    )
    return extra.unionByName(duplicate).unionByName(missing).unionByName(truth_dup)


def _truth_table(presence: DataFrame) -> DataFrame:
    """One row per truth id: its value when all its rows agree, else NULL."""
    return _two_field(truth_rows(presence)).groupBy("id").agg(
        F.when(F.count_distinct("value") == 1, F.first("value")).alias("truth_value"),
        F.count(F.lit(1)).alias("truth_rows"),
    )


def score_all_submissions(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """Leaderboard of every submission, with violation counts instead of failures.

    A submission without any result row has a row too, with NULL accuracy.
    """
    return score_parsed_results(result_rows(submissions), presence, submissions.select("submission").distinct())


def score_parsed_results(parsed: DataFrame, presence: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The leaderboard from result rows already parsed by ``result_rows``."""
    rows = parsed.where(~F.col("blank"))
    per_sub_bad = rows.groupBy("submission").agg(F.count_if(F.col("n_fields") != 2).alias("bad_rows"))
    per_id = _two_field(rows).groupBy("submission", "id").agg(
        F.count(F.lit(1)).alias("n"), F.first("value").alias("value")
    )
    truth = _truth_table(presence)
    n_truth = truth.agg(F.count(F.lit(1))).scalar()
    joined = per_id.join(truth, "id", "left")
    in_truth = F.col("truth_rows").isNotNull()
    stats = joined.groupBy("submission").agg(
        F.count_if((F.col("n") == 1) & in_truth).alias("pairs"),
        F.count_if((F.col("n") == 1) & in_truth & (F.col("value") == F.col("truth_value"))).alias("correct"),
        F.count_if(F.col("n") >= 2).alias("duplicate_ids"),
        F.count_if(in_truth).alias("matched_ids"),
        F.count_if(~in_truth).alias("extra"),
    )
    names = parsed.select("submission").distinct() if names is None else names
    out = names.join(per_sub_bad, "submission", "left").join(stats, "submission", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "submission",
        F.coalesce("pairs", zero).alias("pairs"),
        F.coalesce("correct", zero).alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("pairs").cast("double")).alias("accuracy"),
        F.coalesce("bad_rows", zero).alias("bad_rows"),
        F.coalesce("duplicate_ids", zero).alias("duplicate_ids"),
        (n_truth - F.coalesce("matched_ids", zero)).alias("missing"),
        F.coalesce("extra", zero).alias("extra"),
    )


def accuracy_message(acc: Column, prefix: str = "Accuracy= ") -> Column:
    return F.when(acc.isNotNull(), F.concat(F.lit(prefix), F.format_string("%.6f", acc)))


class ScoringError(ValueError):
    """A result or truth file breaks the scorer's input rules."""


def score_predictions(submissions: DataFrame, presence: DataFrame, submission: str) -> DataFrame:
    """Score one submission; raise on malformed rows or repeated ids.

    One row: pairs, correct, accuracy (NULL over no pairs) and the message
    ``Accuracy= <six decimals>``.
    """
    rows = result_rows(submissions.where(F.col("submission") == submission))
    truth = truth_rows(presence)
    checks = (
        rows.select(F.lit("result").alias("side"), "id", "n_fields", "blank")
        .unionByName(truth.select(F.lit("truth").alias("side"), "id", "n_fields", "blank"))
        .where(~F.col("blank"))
    )
    # One aggregate answers both checks: rows without two fields, and ids
    # on more than one two-field row, per side.
    summary = (
        checks.groupBy("side", "id")
        .agg(
            F.count_if(F.col("n_fields") == 2).alias("good"),
            F.count_if(F.col("n_fields") != 2).alias("bad"),
        )
        .groupBy("side")
        .agg(F.sum("bad").alias("bad"), F.count_if(F.col("good") > 1).alias("repeated"))
        .collect()
    )
    problems = []
    for r in sorted(summary, key=lambda r: r["side"]):
        if r["bad"]:
            problems.append(f"{r['side']} rows without exactly two fields: {r['bad']}")
        if r["repeated"]:
            problems.append(f"{r['side']} repeated ids: {r['repeated']}")
    if problems:
        raise ScoringError("; ".join(problems))
    pairs = _two_field(rows).select("id", "value").join(
        _two_field(truth).select("id", F.col("value").alias("truth_value")), "id"
    )
    return (
        pairs.agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("value") == F.col("truth_value")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("pairs").cast("double")))
        .withColumn("message", accuracy_message(F.col("accuracy")))
    )


def score_lockstep(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """The line-by-line scorer: line i of a result file against line i of its truth file.

    Pairing stops where either file ends; the first pair lacking two fields on
    either side, or with different ids, stops the scoring with that status.
    The pairs are an equi-join on (file name, line number) and the stop is a
    minimum per file, so each file is scored by partial aggregates.
    """
    def parsed(df, file_col):
        cleaned = remove_whitespace(F.col("line"))
        f = split_fields(cleaned)
        return df.where(F.col("line_no") != 0).select(
            F.col(file_col).alias("file"),
            F.regexp_extract(F.col(file_col), r"([^/]*)$", 1).alias("name"),
            "line_no",
            F.size(f).alias("n"),
            F.get(f, 0).alias("id"),
            F.get(f, 1).alias("value"),
        )

    r = parsed(submissions, "file_name").select(
        F.col("file").alias("result_file"), "name", "line_no",
        F.col("n").alias("rn"), F.col("id").alias("rid"), F.col("value").alias("rv"),
    )
    t = parsed(presence, "truth_file").select(
        F.col("file").alias("truth_file"), "name", "line_no",
        F.col("n").alias("tn"), F.col("id").alias("tid"), F.col("value").alias("tv"),
    )
    files = submissions.select(
        F.col("file_name").alias("result_file"),
        F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1).alias("name"),
    ).distinct()
    truth_files = presence.select(
        F.col("truth_file"), F.regexp_extract(F.col("truth_file"), r"([^/]*)$", 1).alias("name")
    ).distinct()
    p = r.join(t, ["name", "line_no"])
    error = (
        F.when((F.col("rn") != 2) | (F.col("tn") != 2), F.lit(1))
        .when(F.col("rid") != F.col("tid"), F.lit(2))
    )
    p = p.withColumn("error", error)
    stop = p.where(F.col("error").isNotNull()).groupBy("result_file").agg(
        F.min(F.struct("line_no", "error")).alias("stop")
    )
    counted = (
        p.join(stop, "result_file", "left")
        .where(F.col("stop").isNull() | (F.col("line_no") < F.col("stop.line_no")))
        .groupBy("result_file")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("rv") == F.col("tv")).alias("correct"),
        )
    )
    out = (
        files.join(truth_files, "name", "left")
        .join(stop, "result_file", "left")
        .join(counted, "result_file", "left")
    )
    status = (
        F.when(F.col("stop.error") == 1, "field_count")
        .when(F.col("stop.error") == 2, "id_mismatch")
        .otherwise("ok")
    )
    zero = F.lit(0).cast("bigint")
    pairs = F.coalesce("pairs", zero)
    correct = F.coalesce("correct", zero)
    acc = F.when(status == "ok", F.try_divide(correct.cast("double"), pairs.cast("double")))
    return out.select(
        "result_file", "truth_file", status.alias("status"), pairs.alias("pairs"),
        correct.alias("correct"), acc.alias("accuracy"), accuracy_message(acc).alias("message"),
    )


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Each team's submission with the latest file; of several, the one with the larger name."""
    times = submissions.groupBy("submission").agg(F.max("submitted_at").alias("submitted_at"))
    latest = times.groupBy(_team(F.col("submission")).alias("team")).agg(F.max(F.struct("submitted_at", "submission")).alias("pick"))
    return latest.select("team", F.col("pick.submission").alias("submission"), F.col("pick.submitted_at").alias("submitted_at"))


def latest_submission_per_team(submissions: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Each team's latest submission with its score, densely ranked by accuracy."""
    scored = latest_submissions(submissions).join(leaderboard.select("submission", "accuracy"), "submission", "left")
    # Only the distinct accuracies are put in order; teams then look up their place.
    place = F.row_number().over(Window.orderBy(F.col("reached").desc_nulls_last()))
    places = scored.select(F.col("accuracy").alias("reached")).distinct().withColumn("rank", place)
    return scored.join(places, F.col("accuracy").eqNullSafe(F.col("reached"))).select(
        "team", "submission", "submitted_at", "accuracy", F.col("rank").cast("int").alias("rank")
    )


def blend_latest_submissions(submissions: DataFrame, presence: DataFrame) -> DataFrame:
    """One vote per team and truth id, from the team's latest submission.

    A team votes 1 or 0 when all its values for the id are numbers equal to that,
    so ``1`` and ``1.0`` are one vote.  Other values, or values that disagree, are no
    vote.  A tie predicts 1, an id without votes 0.
    """
    number = F.when(is_decimal(F.col("value")), F.col("value").cast("double"))
    chosen = latest_submissions(submissions).select("team", "submission")
    values = _two_field(result_rows(submissions)).join(chosen, "submission").select("id", "team", F.when(number.isin(0.0, 1.0), number.cast("int")).alias("vote"))
    agreed = (F.count("vote") == F.count(F.lit(1))) & (F.min("vote") == F.max("vote"))
    per_team = values.groupBy("id", "team").agg(F.when(agreed, F.min("vote")).alias("vote"))
    per_id = per_team.groupBy("id").agg(F.count("vote").alias("votes"), F.sum("vote").alias("positive_votes"))
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("votes", "positive_votes")]
    blended = _two_field(truth_rows(presence)).select("id").distinct().join(per_id, "id", "left").select("id", *counts)
    mean = F.coalesce(F.try_divide(F.col("positive_votes"), F.col("votes")), F.lit(0.0))
    return blended.withColumn("prediction", vote_class(mean).cast("int"))
