"""Training jobs: fit the models on the checklist table and report on validation.

Examples are assembled once, written as a Parquet table under the session's
checkpoint folder and read back; that table is cached only while the models
are fitted, then released.  Predictions are JVM-side transforms over the
written table, so they scale with the cluster and survive executor loss by
re-reading it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.text import id_hash
from plumage.operators import ensemble as E
from plumage.operators import evaluate as V
from plumage.operators import models as M
from plumage.operators import prepare as P
from plumage.operators import sampling as S
from plumage.plans.prepare import write_examples
from plumage.sources.tables import checklist_lines, read_text_lines
from plumage.sources.workspace import new_folder
from plumage.spec import DEFAULT_TARGET, FeatureSpec


def training_table(
    spark: SparkSession, tables_dir: str, spec: FeatureSpec = FeatureSpec(), folder: str | None = None
) -> DataFrame:
    """Write the labelled examples with their split and bucket; return them read back."""
    examples = P.assemble_examples(checklist_lines(spark, tables_dir), spec)
    examples = S.with_bucket(S.with_split(examples))
    return write_examples(spark, examples, folder)


EXAMPLE_COLUMNS = ("line_id", "sampling_event_id", "label", "features", "is_train", "bucket")


def line_status_table(lines: DataFrame, spec: FeatureSpec = FeatureSpec(), folder: str | None = None) -> DataFrame:
    """Every non-header line with its outcome, written once and read back.

    One scan of the raw text yields both the training examples (``usable``)
    and the quarantine (``reason`` set), so the trainer never splits the
    records twice.
    """
    c = P.classify_lines(lines, spec, keep_blank=True)
    usable = F.col("reason").isNull() & (F.col("target_state") == "integer")
    status = c.select(
        *P.LINE_KEYS, "reason", "position", "value", "sampling_event_id", "label",
        usable.alias("usable"),
        F.array(*[F.col(n) for n in spec.names]).alias("features"),
    )
    return write_examples(lines.sparkSession, S.with_bucket(S.with_split(status)), folder)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) for the duration of a block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _vectors(table: DataFrame, spec: FeatureSpec) -> DataFrame:
    return M.with_vectors(table, spec)


def fit_models(table: DataFrame, spec: FeatureSpec, models=M.MODEL_NAMES) -> dict:
    with cached(_vectors(table, spec)) as ex:
        return E.fit_ensemble(ex, spec, models)


def validation_rows(table: DataFrame, spec: FeatureSpec) -> DataFrame:
    return _vectors(table.where(~F.col("is_train")), spec)


def _one_model(spark, tables_dir, name, target, keep: bool = False):
    """Fit one model on its sample; with ``keep`` the model is saved under a fresh folder."""
    spec = FeatureSpec(target)
    table = training_table(spark, tables_dir, spec)
    model = fit_models(table, spec, [name])[name]
    if keep:
        model.write().save(f"{new_folder(spark, 'model')}/{name}")
    return spec, table, model


def _validation_accuracy(model, name, table, spec) -> float | None:
    scored = M.apply(name, model, validation_rows(table, spec))
    return V.accuracy(scored, prediction=M.prediction_col(name)).first()["accuracy"]


def _training_rows(table: DataFrame, name: str) -> int:
    return S.training_sample(table, name).count()


def train_decision_tree(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """One row describing the fitted tree: training rows, depth, nodes, validation accuracy."""
    spec, table, model = _one_model(spark, tables_dir, "decision_tree", target, keep=True)
    row = (
        _training_rows(table, "decision_tree"),
        int(model.depth),
        int(model.numNodes),
        _validation_accuracy(model, "decision_tree", table, spec),
    )
    return spark.createDataFrame(
        [row], "training_rows bigint, depth int, nodes int, validation_accuracy double"
    )


def train_random_forest(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    spec, table, model = _one_model(spark, tables_dir, "random_forest", target, keep=True)
    row = (
        _training_rows(table, "random_forest"),
        int(model.getNumTrees),
        max(int(t.depth) for t in model.trees),
        _validation_accuracy(model, "random_forest", table, spec),
    )
    return spark.createDataFrame(
        [row], "training_rows bigint, trees int, max_depth int, validation_accuracy double"
    )


def train_gradient_boosting(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    spec, table, model = _one_model(spark, tables_dir, "gradient_boosting", target, keep=True)
    row = (
        _training_rows(table, "gradient_boosting"),
        int(model.getNumTrees),
        _validation_accuracy(model, "gradient_boosting", table, spec),
    )
    return spark.createDataFrame([row], "training_rows bigint, trees int, validation_accuracy double")


def train_logistic_regression(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """One row per feature slot with its fitted coefficient."""
    spec, _, model = _one_model(spark, tables_dir, "logistic_regression", target, keep=True)
    return spark.createDataFrame(
        M.logistic_coefficients(model, spec), "slot int, feature string, coefficient double"
    )


def _predict(spark, tables_dir, name, target):
    spec, table, model = _one_model(spark, tables_dir, name, target)
    scored = M.apply(name, model, validation_rows(table, spec))
    return scored.select(
        "line_id", "label", F.col(M.prediction_col(name)).alias("prediction")
    )


def predict_decision_tree(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return _predict(spark, tables_dir, "decision_tree", target)


def predict_random_forest(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return _predict(spark, tables_dir, "random_forest", target)


def predict_gradient_boosting(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return _predict(spark, tables_dir, "gradient_boosting", target)


def predict_logistic_regression(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return _predict(spark, tables_dir, "logistic_regression", target)


def predict_random_forest_hard_vote(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET
) -> DataFrame:
    """Majority of the ten tree votes; a five-five tie is left NULL."""
    spec, table, model = _one_model(spark, tables_dir, "random_forest", target)
    voted = M.forest_hard_vote(model, validation_rows(table, spec))
    half = model.getNumTrees / 2
    return voted.select(
        "line_id",
        "label",
        "votes",
        F.when(F.col("votes") > half, 1.0).when(F.col("votes") < half, 0.0).alias("prediction"),
    )


class TrainedEnsemble:
    """Result of one training run: the written examples and the fitted ensemble."""

    def __init__(self, spec, table, ensemble, folder, models_folder=None):
        self.spec = spec
        self.table = table
        self.ensemble = ensemble
        self.folder = folder
        self.models_folder = models_folder or f"{folder}/models"

    @property
    def quarantine_folder(self) -> str:
        return f"{self.folder}/quarantine"

    def validation(self) -> DataFrame:
        """Validation rows with every model's prediction and the vote."""
        return self.ensemble.transform(validation_rows(self.table, self.spec))

    def majority_label(self) -> float:
        row = self.table.where("is_train").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("pos")
        ).first()
        return 1.0 if row["pos"] * 2 > row["n"] else 0.0


def train(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None,
    save: bool = True,
) -> TrainedEnsemble:
    """The trainer: examples, split, buckets, four fits, quarantine and saved models.

    ``folder`` receives ``examples/``, ``quarantine/`` and ``models/<model>/``;
    by default a fresh folder under the checkpoint folder.
    """
    return train_on_lines(checklist_lines(spark, tables_dir), target, folder, save=save)


def train_on_lines(
    lines: DataFrame, target: int = DEFAULT_TARGET, folder: str | None = None, models_folder: str | None = None,
    save: bool = True,
) -> TrainedEnsemble:
    """``train`` on any lines with their keys; ``models_folder`` may name another place for the models."""
    spark, spec = lines.sparkSession, FeatureSpec(target)
    folder = (folder or new_folder(spark, f"ensemble-t{target}")).rstrip("/")
    status = line_status_table(lines, spec, f"{folder}/lines")
    quarantine = status.where(F.col("reason").isNotNull()).select(*P.LINE_KEYS, "reason", "position", "value")
    table = status.where(F.col("usable")).select(*EXAMPLE_COLUMNS)
    # The quarantine report does not feed the models, so it is written
    # while the models are fitted.
    with ThreadPoolExecutor(max_workers=1) as side:
        pending = side.submit(quarantine.write.mode("errorifexists").parquet, f"{folder}/quarantine")
        ensemble = E.Ensemble(fit_models(table, spec))
        trained = TrainedEnsemble(spec, table, ensemble, folder, models_folder)
        if save:
            ensemble.save(trained.models_folder)
        pending.result()
    return trained


def train_ensemble(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None
) -> DataFrame:
    """Validation rows, correct rows and accuracy of the vote; models are saved."""
    trained = train(spark, tables_dir, target, folder)
    row = V.accuracy(trained.validation()).first()
    return spark.createDataFrame([tuple(row)], "rows bigint, correct bigint, accuracy double")


def validation_accuracy(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """The trainer's printed figure: ``Accuracy = <share>`` over the validation rows."""
    trained = train(spark, tables_dir, target, save=False)
    row = V.accuracy(trained.validation()).first()
    df = spark.createDataFrame([tuple(row)], "rows bigint, correct bigint, accuracy double")
    return df.withColumn("message", F.concat(F.lit("Accuracy = "), F.col("accuracy").cast("string")))


def per_model_accuracy(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    trained = train(spark, tables_dir, target, save=False)
    cols = {n: M.prediction_col(n) for n in M.MODEL_NAMES}
    cols["ensemble"] = "prediction"
    rows = V.per_model_accuracy(trained.validation(), cols, trained.majority_label()).collect()
    return spark.createDataFrame(rows, "model string, rows bigint, correct bigint, accuracy double")


def vote_distribution(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    trained = train(spark, tables_dir, target, save=False)
    return V.vote_distribution(trained.validation())


def confusion_matrix(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    trained = train(spark, tables_dir, target, save=False)
    return V.confusion_matrix(trained.validation())


def validation_accuracy_by_region(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET
) -> DataFrame:
    trained = train(spark, tables_dir, target, save=False)
    scored = trained.validation().withColumn("bcr", F.col("features")[trained.spec.slot("bcr")])
    return V.accuracy_by_region(scored, "bcr")


def save_models(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Fit and save the four models; one row per model folder written."""
    trained = train(spark, tables_dir, target)
    return spark.createDataFrame(
        [(n, f"{trained.models_folder}/{n}") for n in M.MODEL_NAMES], "model string, path string"
    )


def load_models(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Predictions of the fitted models and of the same models loaded from disk, row by row."""
    trained = train(spark, tables_dir, target)
    loaded = E.Ensemble.load(trained.models_folder)
    val = validation_rows(trained.table, trained.spec).select("line_id", M.PLAIN, M.NOMINAL)
    before = {n: f"before_{n}" for n in M.MODEL_NAMES}
    fitted = trained.ensemble.transform(val).select(
        "line_id", M.PLAIN, M.NOMINAL, *[F.col(M.prediction_col(n)).alias(c) for n, c in before.items()]
    )
    rows = [
        F.struct(F.lit(n).alias("model"), F.col("line_id"), F.col(c).alias("before"), F.col(M.prediction_col(n)).alias("after"))
        for n, c in before.items()
    ]
    return loaded.transform(fitted).select(F.inline(F.array(*rows)))


def single_tree_accuracy(
    spark: SparkSession, records: DataFrame, spec: FeatureSpec = FeatureSpec(), folder: str | None = None
) -> DataFrame:
    """Smallest end-to-end slice: one decision tree on records already split into columns.

    ``records`` has ``sampling_event_id``, ``target`` and one raw text
    column per feature.  Unknown targets are dropped, features imputed, rows
    split by id hash, and a tree with the trainer's parameters is fitted on
    all training rows.  Returns validation rows, correct rows and accuracy.
    """
    tokens = records.select(
        "sampling_event_id",
        F.lit(spec.target + 1).alias("n_fields"),
        F.col("target").alias("target_raw"),
        *[F.col(n).alias(f"raw_{n}") for n in spec.names],
    )
    c = P.usable_examples(P.classify_tokens(tokens, spec), spec)
    examples = S.with_split(
        c.select(
            F.xxhash64("sampling_event_id").alias("line_id"), "sampling_event_id", "label",
            F.array(*[F.col(n) for n in spec.names]).alias("features"),
        )
    )
    table = write_examples(spark, examples, folder)
    with cached(_vectors(table.where("is_train"), spec)) as train_rows:
        M.check_tree_sample(train_rows.count(), spec)
        model = M.decision_tree().fit(train_rows)
    scored = M.apply("decision_tree", model, validation_rows(table, spec))
    row = V.accuracy(scored, prediction=M.prediction_col("decision_tree")).first()
    return spark.createDataFrame([tuple(row)], "rows bigint, correct bigint, accuracy double")


def feature_importances(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """What each fitted model relies on: one row per (model, feature slot).

    Tree models report Spark's normalised split-gain importances; the
    regression reports the absolute coefficient times the feature's standard
    deviation over its training rows, normalised to sum to one, so features
    on different scales compare.
    """
    trained = train(spark, tables_dir, target, save=False)
    spec = trained.spec
    rows = []
    for name in ("decision_tree", "random_forest", "gradient_boosting"):
        imp = trained.ensemble.models[name].featureImportances.toArray()
        rows += [(name, i, n, float(v)) for i, (n, v) in enumerate(zip(spec.names, imp))]
    sample = S.training_sample(trained.table, "logistic_regression")
    stds = sample.select(
        [F.stddev_samp(F.col("features")[i]).alias(n) for i, n in enumerate(spec.names)]
    ).first()
    coef = trained.ensemble.models["logistic_regression"].coefficients.toArray()
    scaled = [abs(float(c)) * float(stds[n] or 0.0) for c, n in zip(coef, spec.names)]
    total = sum(scaled) or 1.0
    rows += [("logistic_regression", i, n, v / total) for i, (n, v) in enumerate(zip(spec.names, scaled))]
    return spark.createDataFrame(rows, "model string, slot int, feature string, importance double")


def train_from_files(spark: SparkSession, path: str, models_folder: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Train on plain text files and save the four models under ``models_folder``.

    ``path`` is one file or a folder.  One row: lines read, usable examples,
    training rows, validation rows, correct ones and the accuracy.
    """
    lines = read_text_lines(spark, path)
    trained = train_on_lines(lines, target, models_folder=models_folder.rstrip("/"))
    found = V.accuracy(trained.validation()).first()
    examples = trained.table.count()
    row = (lines.count(), examples, examples - found["rows"], *found)
    return spark.createDataFrame([row], "lines bigint, examples bigint, training_rows bigint, rows bigint, correct bigint, accuracy double")


PLACE_FOLDS = 5
LOC_ID = 1


def validate_on_unseen_places(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Accuracy of the vote in five rounds, each on the places that the other four never saw.

    A place's fold comes from a hash of its id, so no place is on both sides and
    every example is predicted once.
    """
    spec = FeatureSpec(target)
    usable = P.usable_examples(P.classify_lines(checklist_lines(spark, tables_dir), spec, carry=((LOC_ID, "loc_id"),)), spec)
    fold = (id_hash("place:42:", F.coalesce("loc_id", F.lit(""))) % PLACE_FOLDS).cast("int")
    examples = usable.select("line_id", "sampling_event_id", "label", "loc_id", fold.alias("fold"), F.array(*spec.names).alias("features"))
    table = write_examples(spark, S.with_bucket(examples), None)
    parts = []
    with cached(_vectors(table, spec)) as shared:
        for number in range(PLACE_FOLDS):
            ensemble = E.Ensemble(E.fit_ensemble(shared.withColumn("is_train", F.col("fold") != number), spec))
            parts.append(ensemble.transform(_vectors(table.where(F.col("fold") == number), spec)).select("fold", "loc_id", "label", "prediction"))
    scored = reduce(DataFrame.union, parts).groupBy("fold").agg(
        F.count_distinct("loc_id").alias("places"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("positives"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    folds = spark.range(PLACE_FOLDS).select(F.col("id").cast("int").alias("fold"))
    counts = folds.join(scored, "fold", "left").na.fill(0)
    return counts.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))
