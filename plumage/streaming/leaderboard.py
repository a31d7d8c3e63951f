"""A live leaderboard over submission lines arriving as a stream.

The stream parses each arriving line (header skipped, white space removed,
fields split) and appends it through Spark's exactly-once file sink.  After
each run the leaderboard is recomputed from everything received and written
as a new snapshot, so it always equals scoring the whole set of received
lines at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plumage.operators.scoring import result_rows, score_parsed_results
from plumage.sources.tables import PRESENCE_LINES, SUBMISSION_LINES, read_table
from plumage.sources.workspace import new_folder
from plumage.streaming.ingest_stream import run_to_end
from plumage.streaming.replay import replay


def start_receiving(spark, landing, schema, received, checkpoint, files_per_batch=8):
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    rows = result_rows(src)
    return [
        rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(received)
    ]


def refresh_leaderboard(spark: SparkSession, landing: str, received: str, presence: DataFrame, boards: str) -> DataFrame:
    """Score everything received and write it as a new snapshot under ``boards``.

    Submissions without any result row are known from the landed lines.
    """
    names = spark.read.parquet(landing).select("submission").distinct()
    board = score_parsed_results(spark.read.parquet(received), presence, names)
    out = f"{boards}/{uuid.uuid4().hex}"
    board.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def stream_score_submissions(
    spark: SparkSession, tables_dir: str, folder: str | None = None, windows: int = 4
) -> DataFrame:
    """Replay submission lines by arrival, restarting half way; return the final leaderboard."""
    folder = (folder or new_folder(spark, "stream-leaderboard")).rstrip("/")
    subs = read_table(spark, tables_dir, SUBMISSION_LINES)
    presence = read_table(spark, tables_dir, PRESENCE_LINES)
    landing, received = f"{folder}/landing", f"{folder}/received"
    replay(subs, "submitted_at", landing, windows, upto=max(1, windows // 2))
    args = (spark, landing, subs.schema, received, f"{folder}/checkpoint")
    run_to_end(start_receiving(*args))
    refresh_leaderboard(spark, landing, received, presence, f"{folder}/leaderboard")
    replay(subs, "submitted_at", landing, windows)
    run_to_end(start_receiving(*args))
    return refresh_leaderboard(spark, landing, received, presence, f"{folder}/leaderboard")
