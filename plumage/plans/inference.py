"""Predicting unlabeled checklists, writing result files and closing the loop.

Saved models are loaded once on the driver and applied as JVM transforms, so
prediction runs in parallel over the unlabeled lines.  Result files are
written as CSV with a header line per file; each file is a complete result
file the scorer accepts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import ensemble as E
from plumage.operators import evaluate as V
from plumage.operators import models as M
from plumage.operators import places as L
from plumage.operators import prepare as P
from plumage.operators import profiling as R
from plumage.operators import sampling as S
from plumage.operators import scoring as C
from plumage.operators.covariates import joined_records
from plumage.plans import training as T
from plumage.plans.prepare import write_examples
from plumage.sources.tables import (
    BLOCK_LINES,
    FIELD_DICTIONARY,
    PRESENCE_LINES,
    checklist_lines,
    read_table,
    read_text_lines,
)
from plumage.sources.workspace import checkpoint_root, new_folder
from plumage.spec import DEFAULT_TARGET, FeatureSpec

# Rows per written result file; larger outputs are spread over more files.
ROWS_PER_RESULT_FILE = 5_000_000

ARRIVED_LINE = ("line_id", "source_file", "line_no", "received_at", "line")


def category_check(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Adds ``category_ok``: every categorical feature is an integer code within its arity."""
    ok = F.lit(True)
    for name, arity in spec.arities.items():
        v = F.col(name)
        ok = ok & (v == F.floor(v)) & (v >= 0) & (v <= arity - 1)
    return df.withColumn("category_ok", ok)


def unlabeled_candidates(lines: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """(rows to predict, quarantine) from the unlabeled data lines.

    Rows to predict hold one feature array per distinct checklist id; lines
    that fail parsing, or whose category codes fall outside the declared
    arities, go to the quarantine with a reason.
    """
    unlabeled = lines.where(F.col("source_file").contains("/unlabeled/"))
    c = category_check(P.classify_lines(unlabeled, spec), spec)
    reason = (
        F.when(~F.col("long_enough"), "short")
        .when(~F.col("features_ok"), "bad_feature")
        .when(~F.col("category_ok"), "category_out_of_range")
    )
    c = c.withColumn("reason", reason)
    quarantine = c.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "sampling_event_id", "reason",
        F.when(F.col("reason") == "bad_feature", F.col("bad_position")).alias("position"),
    )
    good = c.where(F.col("reason").isNull()).select(
        "line_id", "received_at", "sampling_event_id", F.array(*[F.col(n) for n in spec.names]).alias("features")
    )
    # Lines of one checklist may differ; the first to arrive counts.
    per_id = good.groupBy("sampling_event_id").agg(
        F.min_by("features", F.struct("received_at", "line_id")).alias("features")
    )
    return per_id, quarantine


def predict_ids(ensemble: E.Ensemble, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    scored = ensemble.transform(M.with_vectors(rows, spec))
    return scored.select("sampling_event_id", F.col("prediction").cast("int").alias("prediction"))


def predict_unlabeled_with(
    spark: SparkSession, tables_dir: str, models_folder: str, target: int = DEFAULT_TARGET,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Predictions for every valid unlabeled checklist id, using saved models."""
    spec = FeatureSpec(target)
    ensemble = E.Ensemble.load(models_folder)
    rows, quarantine = unlabeled_candidates(checklist_lines(spark, tables_dir, *ARRIVED_LINE), spec)
    quarantine.write.mode("errorifexists").parquet(quarantine_folder or new_folder(spark, "unlabeled-quarantine"))
    return predict_ids(ensemble, rows, spec)


def predict_unlabeled(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, models_folder: str | None = None
) -> DataFrame:
    """Load saved models and predict the unlabeled checklists; without ``models_folder``, train and save them first."""
    if models_folder:
        return predict_unlabeled_with(spark, tables_dir, models_folder, target)
    trained = T.train(spark, tables_dir, target)
    return predict_unlabeled_with(
        spark, tables_dir, trained.models_folder, target, f"{trained.folder}/unlabeled-quarantine"
    )


def write_predictions(
    predictions: DataFrame, folder: str, rows_per_file: int = ROWS_PER_RESULT_FILE
) -> DataFrame:
    """Write ``id,value`` result files, each with a header line; return the data lines read back.

    Values are written as integers, since the scorer compares text.  The job
    fails if the folder exists; it never appends.
    """
    spark = predictions.sparkSession
    out = predictions.select(
        F.col("sampling_event_id").alias("SAMPLING_EVENT_ID"),
        F.col("prediction").cast("int").cast("string").alias("PRESENT"),
    )
    # Ids are written exactly as they are: no quotes, no trimming, no mark for empty ones.
    plain = {"header": True, "quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    sized = out.hint("rebalance").write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    sized.options(**plain).csv(folder)
    back = spark.read.schema("id string, value string").options(**plain).csv(folder)
    return back.select(F.coalesce("id", F.lit("")).alias("id"), "value")


def write_unlabeled_predictions(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    trained = T.train(spark, tables_dir, target)
    preds = predict_unlabeled_with(
        spark, tables_dir, trained.models_folder, target, f"{trained.folder}/unlabeled-quarantine"
    )
    return write_predictions(preds, f"{trained.folder}/results")


def score_result_folder(spark: SparkSession, folder: str, presence: DataFrame) -> DataFrame:
    """Score written result files against the truth, as ``score_predictions`` does."""
    lines = read_text_lines(spark, folder).select(
        F.lit("own").alias("submission"),
        F.col("source_file").alias("file_name"),
        "line_no",
        "line",
    )
    return C.score_predictions(lines, presence, "own")


def train_predict_score(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Train, predict the unlabeled checklists, write the result file and score it."""
    trained = T.train(spark, tables_dir, target)
    val = V.accuracy(trained.validation()).first()
    preds = predict_unlabeled_with(
        spark, tables_dir, trained.models_folder, target, f"{trained.folder}/unlabeled-quarantine"
    )
    results = f"{trained.folder}/results"
    write_predictions(preds, results)
    score = score_result_folder(spark, results, read_table(spark, tables_dir, PRESENCE_LINES)).first()
    return spark.createDataFrame(
        [(val["accuracy"], score["pairs"], score["correct"], score["accuracy"])],
        "validation_accuracy double, pairs bigint, correct bigint, test_accuracy double",
    )


def top_species(spark: SparkSession, tables_dir: str, n: int = 20) -> list[int]:
    """Positions of the ``n`` species with the most present counts."""
    prev = R.species_prevalence(
        checklist_lines(spark, tables_dir, "line_id", "line"), read_table(spark, tables_dir, FIELD_DICTIONARY)
    )
    rows = prev.orderBy(F.col("present").desc(), F.col("position")).limit(n).collect()
    return [r["position"] for r in rows]


def multi_target_table(lines: DataFrame, targets: list[int], spec: FeatureSpec) -> DataFrame:
    """Features once per line plus one (ok, label) pair per target.

    One scan and one split of the raw text serve every target; each target's
    examples are the rows where its flag is set.
    """
    c = P.classify_lines(lines, spec, targets)
    return S.with_bucket(S.with_split(
        c.where("features_ok").select(
            "line_id", "sampling_event_id",
            F.array(*[F.col(n) for n in spec.names]).alias("features"),
            *[F.col(f"ok_{t}") for t in targets],
            *[F.col(f"label_{t}") for t in targets],
        )
    ))


def train_ensemble_per_species(
    spark: SparkSession, tables_dir: str, targets: list[int] | None = None, folder: str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Train the four-model ensemble for many target species; report each one's accuracy.

    The raw lines are parsed once for all targets into one written table.
    Targets are fitted concurrently from a small thread pool, which lets
    Spark run several small fits side by side.
    """
    targets = targets or top_species(spark, tables_dir)
    for t in targets:
        FeatureSpec(t)
    spec = FeatureSpec(targets[0])
    folder = (folder or new_folder(spark, "per-species")).rstrip("/")
    table = write_examples(
        spark, multi_target_table(checklist_lines(spark, tables_dir), targets, spec), f"{folder}/examples"
    )

    def one(shared, t):
        tspec = FeatureSpec(t)
        ex = shared.where(F.col(f"ok_{t}")).withColumn("label", F.col(f"label_{t}"))
        ensemble = E.Ensemble(E.fit_ensemble(ex, tspec))
        ensemble.save(f"{folder}/species={t}/models")
        val = M.with_vectors(table.where(F.col(f"ok_{t}") & ~F.col("is_train")), tspec).withColumn(
            "label", F.col(f"label_{t}")
        )
        acc = V.accuracy(ensemble.transform(val)).first()
        return (t, acc["rows"], acc["correct"], acc["accuracy"])

    # One cached copy of the features and every target's label serves all
    # the fits; each target only filters it.
    with T.cached(M.with_vectors(table, spec)) as shared:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            results = list(pool.map(lambda t: one(shared, t), targets))
    names = read_table(spark, tables_dir, FIELD_DICTIONARY).select(
        F.col("position").cast("int").alias("position"), F.col("name").alias("species")
    )
    res = spark.createDataFrame(results, "position int, rows bigint, correct bigint, accuracy double")
    return res.join(F.broadcast(names), "position", "left").select(
        "position", "species", "rows", "correct", "accuracy"
    )


def accuracy_by_arrival_month(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Accuracy of the vote on the unlabeled checklists by the UTC month they first arrived.

    Predictions of the trained ensemble are paired with the truth files by
    id; each id's arrival month is that of its earliest line.  Shows whether
    checklists that arrive late, or in particular months, are predicted worse.
    """
    trained = T.train(spark, tables_dir, target, save=False)
    lines = checklist_lines(spark, tables_dir, *ARRIVED_LINE)
    rows, _ = unlabeled_candidates(lines, trained.spec)
    preds = predict_ids(trained.ensemble, rows, trained.spec)
    arrival = (
        lines.where(F.col("source_file").contains("/unlabeled/") & P.is_data_line("line"))
        .select(F.substring_index("line", ",", 1).alias("sampling_event_id"), "received_at")
        .groupBy("sampling_event_id")
        .agg(F.min("received_at").alias("first_arrival"))
    )
    truth = C.truth_rows(read_table(spark, tables_dir, PRESENCE_LINES)).where(F.col("n_fields") == 2).groupBy("id").agg(
        F.when(F.count_distinct("value") == 1, F.first("value")).alias("truth")
    )
    month = F.date_format(R.utc_date(F.col("first_arrival")), "yyyy-MM")
    joined = preds.join(truth, preds.sampling_event_id == truth.id).join(arrival, "sampling_event_id")
    return (
        joined.groupBy(month.alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("truth") == "1").alias("positives"),
            F.count_if(F.col("prediction").cast("string") == F.col("truth")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))
    )


def predict_delivery(block_lines: DataFrame, models_folder: str, target: int = DEFAULT_TARGET, quarantine_folder: str | None = None) -> DataFrame:
    """Predict presence for checklists delivered as separate block files, with models saved earlier.

    Fields and covariate lines that are missing count as 0.  Lines that can't be
    used go to a quarantine with a reason.  ``label`` is known where the target is.
    """
    spark, spec = block_lines.sparkSession, FeatureSpec(target)
    ensemble = E.Ensemble.load(models_folder)
    records = joined_records(block_lines, filler=spec.markers[0]).select("line_id", "line")
    reason = F.when(~F.col("features_ok"), "bad_feature").when(~F.col("category_ok"), "category_out_of_range")
    c = category_check(P.classify_lines(records, spec), spec).withColumn("reason", reason)
    bad = c.where(F.col("reason").isNotNull()).select("line_id", "sampling_event_id", "reason", F.when(F.col("reason") == "bad_feature", F.col("bad_position")).alias("position"))
    bad.write.mode("errorifexists").parquet(quarantine_folder or new_folder(spark, "delivery-quarantine"))
    label = F.when(F.col("target_state") == "integer", F.col("label")).alias("label")
    good = c.where(F.col("reason").isNull()).select("line_id", "sampling_event_id", label, F.array(*spec.names).alias("features"))
    scored = ensemble.transform(M.with_vectors(good, spec))
    return scored.select("line_id", "sampling_event_id", "label", "positive_votes", F.col("prediction").cast("int").alias("prediction"))


def predict_new_delivery(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, models_folder: str | None = None
) -> DataFrame:
    """Predict the checklists in ``block_lines`` with the models in ``models_folder``.

    Without such a folder, the models are first trained on ``checklist_lines``.
    """
    models_folder = models_folder or T.train(spark, tables_dir, target).models_folder
    return predict_delivery(read_table(spark, tables_dir, BLOCK_LINES), models_folder, target)


WEEKS = 52
# The outing that a forecast is made for: one person, one hour, one kilometre.
STANDARD_OUTING = {"effort_hrs": 1.0, "effort_distance_km": 1.0, "effort_area_ha": 0.0, "number_observers": 1.0}


def place_weeks(lines: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """(rows to predict, places left out): a standard outing at every place in every week.

    A week stands for its middle day.  Covariates come from the place or the
    nearest one that has them, else they are 0.  Places without coordinates, or
    with a region code that the models don't know, are left out with a reason.
    """
    checkpoint_root(lines.sparkSession)
    known = L.places(lines).checkpoint()
    names = [name for _, name in L.COVARIATES]
    values = L.filled_covariates(known).groupBy("loc_id").agg(
        *[F.coalesce(F.max(F.when(F.col("covariate") == name, F.col("value"))), F.lit(0.0)).alias(name) for name in names]
    )
    spots = known.select("loc_id", "spot.latitude", "spot.longitude").join(values, "loc_id")
    # Month and day follow from the week, so only the regions are in question here.
    regions = FeatureSpec(spec.target, spec.features, {name: arity for name, arity in spec.arities.items() if name in names})
    reason = F.when(F.col("latitude").isNull(), "no_coordinates").when(~F.col("category_ok"), "category_out_of_range")
    judged = category_check(spots, regions).withColumn("reason", reason).checkpoint()
    weeks = judged.where("reason IS NULL").withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))))
    day = 7 * F.col("week") - 3
    month = F.month(F.date_add(F.lit("2001-01-01").cast("date"), day - 1))
    dated = weeks.withColumns({"day": day.cast("double"), "month": month.cast("double")} | {name: F.lit(value) for name, value in STANDARD_OUTING.items()})
    return dated.select("loc_id", "week", F.array(*spec.names).alias("features")), judged.where("reason IS NOT NULL").select("loc_id", "reason")


def forecast_presence(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, models_folder: str | None = None, left_out_folder: str | None = None
) -> DataFrame:
    """Whether the species will be reported at each place in each week of the year, for planning outings.

    Uses the models in ``models_folder``, or trains them first.  Places that
    can't be predicted are written to ``left_out_folder`` with the reason.
    """
    spec = FeatureSpec(target)
    ensemble = E.Ensemble.load(models_folder) if models_folder else T.train(spark, tables_dir, target, save=False).ensemble
    rows, left_out = place_weeks(checklist_lines(spark, tables_dir, *ARRIVED_LINE), spec)
    left_out.write.mode("errorifexists").parquet(left_out_folder or new_folder(spark, "places-left-out"))
    scored = ensemble.transform(M.with_vectors(rows, spec))
    return scored.select("loc_id", "week", "positive_votes", F.col("prediction").cast("int").alias("prediction"))
