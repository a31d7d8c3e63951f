"""Jobs that may be called twice on one folder, and jobs on saved models."""

import pytest
from pyspark.sql import functions as F

from plumage.operators import ingest as I
from plumage.plans import inference, ingest, scoring, training
from plumage.streaming import arriving, ingest_stream, leaderboard, weekly
from oracle import assert_same
from records import lines_df, record


@pytest.mark.parametrize("job,sql,columns", [
    (ingest_stream.stream_ingest_checklist_lines, ingest.INGEST_CHECKLIST_LINES_SQL, I.FACT_COLUMNS),
    (leaderboard.stream_score_submissions, scoring.SCORE_ALL_SUBMISSIONS_SQL, ["*"]),
    (weekly.stream_weekly_reports, weekly.STREAM_WEEKLY_REPORTS_SQL, ["*"]),
    (ingest.merge_checklists_latest, ingest.MERGE_CHECKLISTS_LATEST_SQL, ["*"]),
], ids=["ingest", "leaderboard", "weekly", "merge"])
def test_second_call_on_one_folder_changes_nothing(spark, tables, tmp_path, job, sql, columns):
    for _ in range(2):
        assert_same(job(spark, tables, folder=str(tmp_path / "out")).select(*columns), tables, sql)


@pytest.fixture(scope="module")
def models(spark, tables):
    return training.train(spark, tables).models_folder


def test_earliest_line_is_predicted(spark, models, tmp_path):
    # Made-up lines of one checklist that differ, and arrive in the other order than their ids.
    spec = training.FeatureSpec()
    texts = [record({26: "?", 2: lat, 16: n, 5: "06"}) for lat, n in (("40", "9"), ("35", "1"))]
    one = lines_df(spark, texts, "checklists/unlabeled/a.csv")
    late_first = one.withColumn("received_at", F.timestamp_seconds(F.lit(1_400_000_000) - F.col("line_id")))
    rows, _ = inference.unlabeled_candidates(late_first, spec)
    assert rows.first()["features"][0] == 35.0
    path = str(tmp_path / "landing")
    late_first.coalesce(1).write.parquet(path)
    stream = spark.readStream.schema(late_first.schema).parquet(path)
    ensemble = inference.E.Ensemble.load(models)
    out = arriving.arriving_predictions(stream, ensemble, spec).writeStream.format("parquet")
    ingest_stream.run_to_end([out.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "o"))])
    got = spark.read.parquet(str(tmp_path / "o")).collect()
    assert got == inference.predict_ids(ensemble, rows, spec).collect() and len(got) == 1


def test_new_delivery_with_saved_models(spark, tables, models):
    out = inference.predict_new_delivery(spark, tables, models_folder=models).collect()
    assert out and all((r["positive_votes"] >= 2) == r["prediction"] for r in out)
    assert len({r["line_id"] for r in out}) == len(out) and {r["label"] for r in out} <= {0.0, 1.0, None}


def test_training_on_text_files(spark, tables, tmp_path):
    lines = spark.read.parquet(f"{tables}/checklist_lines.parquet")
    path, models = str(tmp_path / "text"), str(tmp_path / "models")
    lines.select("line").repartition(3).write.text(path)
    row = training.train_from_files(spark, path, models).first()
    trained = training.train(spark, tables, save=False)
    assert row["lines"] == lines.count() and row["examples"] == trained.table.count()
    assert row["training_rows"] == trained.table.where("is_train").count() and row["training_rows"] + row["rows"] == row["examples"]
    assert set(inference.E.Ensemble.load(models).models) == set(inference.M.MODEL_NAMES)


def test_every_example_is_predicted_at_an_unseen_place(spark, tables):
    folds = training.validate_on_unseen_places(spark, tables).orderBy("fold").collect()
    assert [r["fold"] for r in folds] == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in folds) == training.training_table(spark, tables).count()
