"""Split, buckets and vote combination."""

import itertools

from pyspark.sql import functions as F

from plumage.operators import ensemble as E
from plumage.operators import sampling as S
from plumage.plans import prepare as plans


def test_split_and_buckets_are_stable_and_complete(spark, tables):
    ex = plans._examples(spark, tables)
    a = {r["line_id"]: r["is_train"] for r in S.split_train_validation(ex).collect()}
    b = {r["line_id"]: r["is_train"] for r in S.split_train_validation(ex.repartition(7)).collect()}
    assert a == b and len(a) == ex.count()
    share = sum(a.values()) / len(a)
    assert 0.7 < share < 0.9
    buckets = {r["line_id"]: r["bucket"] for r in S.assign_buckets(ex).collect()}
    assert set(buckets) == {k for k, v in a.items() if v}
    assert set(buckets.values()) == {0, 1, 2, 3}


def test_equal_ids_land_together(spark, tables):
    ex = plans._examples(spark, tables)
    sides = S.split_train_validation(ex).groupBy("sampling_event_id").agg(F.count_distinct("is_train").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_each_training_row_serves_three_models(spark, tables):
    ex = plans._examples(spark, tables)
    per_row = S.leave_one_bucket_out(ex).groupBy("line_id").count()
    assert per_row.where("count <> 3").count() == 0
    wrong = S.leave_one_bucket_out(ex).where(
        ((F.col("model") == "decision_tree") & (F.col("bucket") == 0))
        | ((F.col("model") == "logistic_regression") & (F.col("bucket") == 3))
    )
    assert wrong.count() == 0


def test_all_sixteen_vote_combinations(spark):
    combos = list(itertools.product([0.0, 1.0], repeat=4))
    df = spark.createDataFrame(combos, "a double, b double, c double, d double")
    out = E.ensemble_vote(E.average_votes(df, ["a", "b", "c", "d"]), ["a", "b", "c", "d"]).collect()
    for r in out:
        votes = r["a"] + r["b"] + r["c"] + r["d"]
        assert r["mean_vote"] == votes / 4
        assert r["positive_votes"] == int(votes)
        assert r["prediction"] == (1.0 if votes >= 2 else 0.0)
    permuted = E.ensemble_vote(df, ["d", "c", "b", "a"]).select("prediction").collect()
    assert [r[0] for r in permuted] == [r["prediction"] for r in out]


def test_empty_vote_list_averages_to_zero(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert E.average_votes(df, [], "m").first()["m"] == 0.0


def test_multi_target_table_matches_single_target_examples(spark, tables):
    from plumage.operators import prepare as P
    from plumage.plans.inference import multi_target_table
    from plumage.sources.tables import checklist_lines
    from plumage.spec import FeatureSpec

    lines = checklist_lines(spark, tables)
    multi = multi_target_table(lines, [26, 30], FeatureSpec(26))
    for t in (26, 30):
        single = {(r["line_id"], r["label"]) for r in P.assemble_examples(lines, FeatureSpec(t)).collect()}
        many = {(r["line_id"], r[f"label_{t}"]) for r in multi.where(f"ok_{t}").collect()}
        assert single == many
