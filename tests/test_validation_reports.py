"""Validation reports: known counts on made-up rows, and agreement between the jobs."""

import pytest

from plumage.operators import evaluate as V
from plumage.plans import training


def test_known_counts(spark):
    # Made-up votes: label, prediction, positive votes, region.
    rows = [(1.0, 1.0, 4, 5.0), (1.0, 1.0, 2, 5.0), (0.0, 1.0, 2, 9.0), (1.0, 0.0, 1, 9.0), (0.0, 0.0, 0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double, positive_votes int, bcr double")
    assert tuple(V.accuracy(df).first()) == (5, 3, 0.6)
    assert sorted(map(tuple, V.confusion_matrix(df).collect())) == [(0.0, 0.0, 1), (0.0, 1.0, 1), (1.0, 0.0, 1), (1.0, 1.0, 2)]
    votes = {r["positive_votes"]: tuple(r)[1:] for r in V.vote_distribution(df).collect()}
    assert votes == {0: (0.0, 1, 1, 0), 1: (0.0, 1, 0, 1), 2: (1.0, 2, 1, 1), 3: (1.0, 0, 0, 0), 4: (1.0, 1, 1, 1)}
    regions = {r["bcr"]: tuple(r)[1:] for r in V.accuracy_by_region(df, "bcr").collect()}
    assert regions == {5: (2, 2, 2, 1.0), 9: (2, 1, 0, 0.0), 0: (1, 0, 1, 1.0)}
    models = {r["model"]: r["correct"] for r in V.per_model_accuracy(df, {"vote": "prediction"}, 1.0).collect()}
    assert models == {"vote": 3, "majority_class": 3}


def test_jobs_agree_on_one_ensemble(spark, tables, monkeypatch):
    trained = training.train(spark, tables)
    monkeypatch.setattr(training, "train", lambda *args, **kwargs: trained)
    row = training.validation_accuracy(spark, tables).first()
    assert row["rows"] == trained.table.where("NOT is_train").count()
    assert row["message"] == f"Accuracy = {row['accuracy']}" and row["accuracy"] == row["correct"] / row["rows"]
    cells = training.confusion_matrix(spark, tables).collect()
    assert sum(c["rows"] for c in cells) == row["rows"]
    assert sum(c["rows"] for c in cells if c["label"] == c["prediction"]) == row["correct"]
    for report in (training.vote_distribution, training.validation_accuracy_by_region):
        found = report(spark, tables).collect()
        assert (sum(r["rows"] for r in found), sum(r["correct"] for r in found)) == (row["rows"], row["correct"])
    models = {r["model"]: r["correct"] for r in training.per_model_accuracy(spark, tables).collect()}
    assert models["ensemble"] == row["correct"] and len(models) == 6
    weights = training.feature_importances(spark, tables).groupBy("model").sum("importance").collect()
    assert len(weights) == 4 and all(r[1] == pytest.approx(1.0) for r in weights)
    reloaded = training.load_models(spark, tables)
    assert reloaded.count() == 4 * row["rows"] and reloaded.where("before <> after OR before IS NULL").count() == 0
