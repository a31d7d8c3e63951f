"""Stream jobs equal their batch counterparts after a restart."""

import tempfile

from pyspark.sql import functions as F

from plumage.operators import ingest as I
from plumage.plans import ingest as ingest_plans
from plumage.plans import scoring as scoring_plans
from plumage.streaming import ingest_stream, leaderboard, weekly
from oracle import assert_same
from records import lines_df, record


def test_stream_ingest_equals_batch_ingest(spark, tables):
    folder = tempfile.mkdtemp(prefix="stream-")
    df = ingest_stream.stream_ingest_checklist_lines(spark, tables, folder)
    assert_same(df.select(*I.FACT_COLUMNS), tables, ingest_plans.INGEST_CHECKLIST_LINES_SQL)
    runs = ingest_stream.start_ingest(
        spark, f"{folder}/landing", spark.read.parquet(f"{folder}/landing").schema,
        f"{folder}/facts", f"{folder}/quarantine", f"{folder}/checkpoints",
    )
    ingest_stream.run_to_end(runs)
    again = spark.read.parquet(f"{folder}/facts")
    assert again.count() == df.count()


def test_stream_leaderboard_equals_batch(spark, tables):
    board = leaderboard.stream_score_submissions(spark, tables)
    assert_same(board, tables, scoring_plans.SCORE_ALL_SUBMISSIONS_SQL)


def test_stream_predictions_equal_batch_predictions(spark, tables):
    from plumage.plans import inference, training
    from plumage.streaming import arriving

    trained = training.train(spark, tables)
    batch = inference.predict_unlabeled_with(spark, tables, trained.models_folder)
    stream = arriving.stream_predict_arriving(spark, tables, models_folder=trained.models_folder)
    a = sorted(tuple(r) for r in batch.collect())
    b = sorted(tuple(r) for r in stream.collect())
    assert a == b
    assert len({r[0] for r in b}) == len(b)


def test_first_line_counts_from_any_file_of_a_window(spark, tmp_path):
    # Made-up lines of two checklists, one of them without an id; each later file holds earlier lines.
    files = 10
    texts = [record({0: event, 6: "9", 26: "0"}) for _ in range(files) for event in ("S1", "")]
    lines = lines_df(spark, texts).withColumn("received_at", F.timestamp_seconds(F.lit(1_330_000_000) - F.col("line_id")))
    landing, checklists = str(tmp_path / "landing"), str(tmp_path / "checklists")
    for n in range(files):
        lines.where(F.floor((F.col("line_id") - 1) / 2) == n).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):  # the second start finds nothing new
        ingest_stream.run_to_end(weekly.start_weekly(spark, landing, lines.schema, checklists, str(tmp_path / "checkpoint"), 26, 30))
    got = spark.read.parquet(checklists).select("sampling_event_id", "line_id").collect()
    assert sorted(map(tuple, got)) == [("", 2 * files), ("S1", 2 * files - 1)]
