"""Result files and per-species training."""

import tempfile

import pytest

from plumage.operators import evaluate as V
from plumage.plans import inference, training
from plumage.sources.tables import read_text_lines


def test_result_file_round_trip(spark):
    # Made-up checklist ids and predictions for the test.
    preds = spark.createDataFrame([("S1", 1), ("S2", 0), ("S3", 1)], "sampling_event_id string, prediction int")
    folder = tempfile.mkdtemp(prefix="results-") + "/out"
    back = inference.write_predictions(preds, folder)
    assert sorted(tuple(r) for r in back.collect()) == [("S1", "1"), ("S2", "0"), ("S3", "1")]
    lines = read_text_lines(spark, folder).collect()
    headers = [r["line"] for r in lines if r["line_no"] == 0]
    assert headers == ["SAMPLING_EVENT_ID,PRESENT"]
    assert sorted(r["line"] for r in lines if r["line_no"] > 0) == ["S1,1", "S2,0", "S3,1"]
    with pytest.raises(Exception):
        inference.write_predictions(preds, folder)


def test_written_ids_are_exactly_the_predicted_ids(spark, tmp_path):
    # Made-up ids with padding, quotes and nothing at all.
    ids = [" S1", "S2 ", 'S"3', '"S4"', "", "S\\5"]
    preds = spark.createDataFrame([(i, 1.0) for i in ids], "sampling_event_id string, prediction double")
    back = inference.write_predictions(preds, str(tmp_path / "results"))
    assert sorted(r["id"] for r in back.collect()) == sorted(ids)


def test_per_species_rows_match_single_training(spark, tables):
    res = {r["position"]: r for r in inference.train_ensemble_per_species(spark, tables, targets=[26, 30]).collect()}
    assert set(res) == {26, 30}
    for t in (26, 30):
        single = training.train(spark, tables, t, save=False)
        assert res[t]["rows"] == V.accuracy(single.validation()).first()["rows"]
    assert res[26]["species"] is not None


def test_accuracy_by_arrival_month_covers_every_scored_id(spark, tables):
    out = inference.accuracy_by_arrival_month(spark, tables).collect()
    assert out and all(0.0 <= r["accuracy"] <= 1.0 for r in out)
    total = sum(r["rows"] for r in out)
    scored = inference.train_predict_score(spark, tables).first()
    assert total == scored["pairs"]
