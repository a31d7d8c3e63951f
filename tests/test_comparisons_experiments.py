"""Distribution reports, place history, tuning and forecasts."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from plumage.operators import distributions
from plumage.operators.history import with_place_history
from plumage.plans import comparisons, experiments, inference
from plumage.sources.tables import checklist_lines
from plumage.spec import FEATURES, FeatureSpec
from records import lines_df, record


@pytest.mark.parametrize(
    "job,sql",
    [(comparisons.covariate_screen, comparisons.COVARIATE_SCREEN_SQL), (comparisons.delivery_drift, comparisons.DELIVERY_DRIFT_SQL)],
    ids=["covariate_screen", "delivery_drift"],
)
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_place_history_matches_sql(spark, tables):
    found = experiments.examples_with_history(checklist_lines(spark, tables), FeatureSpec())
    assert_same(found.select("line_id", "earlier", "earlier_reports"), tables, experiments.PLACE_HISTORY_SQL)


def test_separation_over_many_slices_and_with_ties(spark):
    rows = [(k, float(v % 17), v % 3 == 0) for k in (1, 2) for v in range(k * 100)] + [(3, 1.0, True)]
    found = {r["k"]: r for r in distributions.separation(spark.createDataFrame(rows, "k int, value double, in_first boolean"), "k").collect()}
    for k in (1, 2):
        ones, others = ([v for key, v, first in rows if key == k and first == side] for side in (True, False))
        pairs = sum((a > b) + (a == b) / 2 for a in ones for b in others)
        assert found[k]["separation"] == pytest.approx(pairs / len(ones) / len(others))
    assert (found[3]["first"], found[3]["second"], found[3]["separation"]) == (1, 0, None)


def test_drift_of_an_empty_delivery(spark):
    rows = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    found = distributions.drift(rows, rows.limit(0), ["a", "b"]).orderBy("slot").collect()
    assert [tuple(r) for r in found] == [(0, "a", 1, 0, None, None), (1, "b", 1, 0, None, None)]


def test_history_counts_other_checklists_of_earlier_dates(spark):
    # Made-up examples: A was entered twice, on two dates; C has no date.
    rows = [(1, "A", "L", 2012.0, 5.0, 0.0), (2, "A", "L", 2012.0, 9.0, 1.0), (3, "B", "L", 2012.0, 9.0, 1.0), (4, "C", "L", None, 9.0, 1.0),
            (5, "D", "L", 2013.0, 1.0, 0.0), (6, "E", "M", 2013.0, 1.0, 0.0)]
    examples = spark.createDataFrame(rows, "line_id int, sampling_event_id string, loc_id string, year double, day double, label double")
    found = {r["line_id"]: (r["earlier"], r["earlier_reports"]) for r in with_place_history(examples).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (1, 0), 4: (0, 0), 5: (2, 2), 6: (0, 0)}


def test_forecast_rows_and_places_left_out(spark):
    # Made-up places: BCR is field 960, with codes up to 37.
    lines = [record({0: "a", 1: "here", 2: "40", 3: "-70"}), record({0: "b", 1: "lost", 2: "?", 3: "?"}), record({0: "c", 1: "odd", 960: "38"})]
    arrived = lines_df(spark, lines).withColumn("received_at", F.timestamp_seconds("line_id"))
    rows, left_out = inference.place_weeks(arrived, FeatureSpec())
    assert {tuple(r) for r in left_out.collect()} == {("lost", "no_coordinates"), ("odd", "category_out_of_range")}
    weeks = {r["week"]: dict(zip([name for _, name in FEATURES], r["features"])) for r in rows.where("loc_id = 'here'").collect()}
    assert sorted(weeks) == list(range(1, 53)) and rows.count() == 52
    assert (weeks[1]["day"], weeks[1]["month"], weeks[52]["day"], weeks[52]["month"]) == (4.0, 1.0, 361.0, 12.0)
    assert (weeks[9]["day"], weeks[9]["month"], weeks[9]["latitude"], weeks[9]["effort_hrs"]) == (60.0, 3.0, 40.0, 1.0)


def test_tuning_predicts_every_training_row_and_saves_the_chosen_models(spark, tables, tmp_path):
    rows = experiments.tune_models(spark, tables, folder=f"{tmp_path}/tuned").collect()
    training = spark.read.parquet(f"{tmp_path}/tuned/examples").where("is_train").count()
    assert len(rows) == 8 and {r["rows"] for r in rows} == {training}
    for name, settings in experiments.SETTINGS.items():
        own = [r for r in rows if r["model"] == name]
        best = max(r["correct"] for r in own)
        first_best = next(s for s in settings if any(r["setting"] == s and r["correct"] == best for r in own))
        assert [r["setting"] for r in own if r["chosen"]] == [first_best]
    assert spark.read.parquet(f"{tmp_path}/tuned/accuracy").first()["rows"] > 0
    forecast = inference.forecast_presence(spark, tables, models_folder=f"{tmp_path}/tuned/models")
    assert forecast.where("prediction <> CAST(positive_votes >= 2 AS INT)").count() == 0
    assert forecast.groupBy("loc_id", "week").count().where("count > 1").count() == 0
