"""Streaming ingest of checklist lines into the typed table and the quarantine.

Lines are read from a landing folder as they arrive.  Parsing is stateless,
so late lines are accepted whatever their observation date.  Both outputs use
Spark's file sink, whose commit log in the checkpoint folder records every
finished micro-batch: a restarted stream resumes after the last committed
batch and readers see each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators.ingest import parse_checklist_facts
from plumage.sources.tables import CHECKLIST_LINES, read_table
from plumage.sources.workspace import new_folder
from plumage.streaming.replay import replay

LINE_COLUMNS = ("line_id", "source_file", "line_no", "received_at", "line")


def start_ingest(
    spark: SparkSession, landing: str, schema, facts_path: str, quarantine_path: str, checkpoint: str,
    files_per_batch: int = 8, available_now: bool = True,
):
    """Start the two sink queries; returns them (facts, quarantine)."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    facts, bad = parse_checklist_facts(src.select(*LINE_COLUMNS))
    queries = []
    for df, path, name in ((facts, facts_path, "facts"), (bad, quarantine_path, "quarantine")):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start(path))
    return queries


def run_to_end(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest_checklist_lines(
    spark: SparkSession, tables_dir: str, folder: str | None = None, windows: int = 4
) -> DataFrame:
    """Replay the checklist table through the stream, stopping and restarting half way.

    Returns the typed table the stream wrote.  Called again with the same
    ``folder``, it adds only lines that the table lacks.
    """
    folder = (folder or new_folder(spark, "stream-ingest")).rstrip("/")
    lines = read_table(spark, tables_dir, CHECKLIST_LINES, *LINE_COLUMNS)
    landing = f"{folder}/landing"
    replay(lines, "received_at", landing, windows, upto=max(1, windows // 2))
    args = (spark, landing, lines.schema, f"{folder}/facts", f"{folder}/quarantine", f"{folder}/checkpoints")
    run_to_end(start_ingest(*args))
    replay(lines, "received_at", landing, windows)
    run_to_end(start_ingest(*args))
    return spark.read.parquet(f"{folder}/facts")
