"""Predicting unlabeled checklists as their lines arrive.

The saved models are loaded once when the stream starts and applied as JVM
transforms inside each micro-batch.  A checklist id is emitted the first time
one of its lines arrives, with the earliest line of that batch: the ids already
seen are kept in the stream's state store, so a copy arriving days later emits
nothing, and the state survives restarts with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import ensemble as E
from plumage.operators import models as M
from plumage.operators import prepare as P
from plumage.plans import training as T
from plumage.plans.inference import category_check
from plumage.sources.tables import CHECKLIST_LINES, read_table
from plumage.sources.workspace import new_folder
from plumage.spec import DEFAULT_TARGET, FeatureSpec
from plumage.streaming.ingest_stream import LINE_COLUMNS, run_to_end
from plumage.streaming.first_rows import first_of_each
from plumage.streaming.replay import replay


def arriving_predictions(stream: DataFrame, ensemble: E.Ensemble, spec: FeatureSpec) -> DataFrame:
    """Predictions for the first valid line of each unlabeled checklist id in the stream."""
    unlabeled = stream.where(F.col("source_file").contains("/unlabeled/"))
    c = category_check(P.classify_lines(unlabeled, spec), spec)
    good = c.where(F.col("long_enough") & F.col("features_ok") & F.col("category_ok")).select(
        "sampling_event_id", "received_at", "line_id", F.array(*[F.col(n) for n in spec.names]).alias("features")
    )
    first = first_of_each(good, "sampling_event_id", ["received_at", "line_id"])
    scored = ensemble.transform(M.with_vectors(first, spec))
    return scored.select("sampling_event_id", F.col("prediction").cast("int").alias("prediction"))


def start_predictions(spark, landing, schema, ensemble, spec, out, checkpoint):
    """Start the stream.  A batch takes all files that have landed: lines of one arrival window may stand in any of its files."""
    src = spark.readStream.schema(schema).parquet(landing)
    preds = arriving_predictions(src.select(*LINE_COLUMNS), ensemble, spec)
    return [
        preds.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    ]


def stream_predict_arriving(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None,
    windows: int = 4, models_folder: str | None = None,
) -> DataFrame:
    """Replay the lines through the prediction stream, stopping and restarting half way.

    Uses the saved models in ``models_folder``; without one, the ensemble is
    trained and saved first.
    """
    spec = FeatureSpec(target)
    if models_folder is None:
        models_folder = T.train(spark, tables_dir, target).models_folder
    ensemble = E.Ensemble.load(models_folder)
    folder = (folder or new_folder(spark, "stream-predict")).rstrip("/")
    lines = read_table(spark, tables_dir, CHECKLIST_LINES, *LINE_COLUMNS)
    landing = f"{folder}/landing"
    replay(lines, "received_at", landing, windows, upto=max(1, windows // 2))
    args = (spark, landing, lines.schema, ensemble, spec, f"{folder}/predictions", f"{folder}/checkpoint")
    run_to_end(start_predictions(*args))
    replay(lines, "received_at", landing, windows)
    run_to_end(start_predictions(*args))
    return spark.read.parquet(f"{folder}/predictions")
