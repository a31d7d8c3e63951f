"""Trials that may improve the trainer: other settings for its models, and each place's history as features."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.text import trim_control
from plumage.operators import ensemble as E
from plumage.operators import evaluate as V
from plumage.operators import models as M
from plumage.operators import prepare as P
from plumage.operators import sampling as S
from plumage.operators.history import with_place_history
from plumage.operators.places import number
from plumage.plans import duck
from plumage.plans import training as T
from plumage.plans.prepare import write_examples
from plumage.sources.tables import checklist_lines
from plumage.sources.workspace import new_folder
from plumage.spec import DEFAULT_TARGET, FeatureSpec

# Each model's settings, the trainer's own first: what a setting is called, and what it changes.
SETTINGS = {
    "decision_tree": {"depth=9": {"maxDepth": 9}, "depth=5": {"maxDepth": 5}},
    "random_forest": {"trees=10": {"numTrees": 10}, "trees=30": {"numTrees": 30}},
    "gradient_boosting": {"rounds=5": {"maxIter": 5}, "rounds=15": {"maxIter": 15}},
    "logistic_regression": {"penalty=0": {"regParam": 0.0}, "penalty=0.01": {"regParam": 0.01}},
}
# Models that are fitted side by side.
PARALLEL_FITS = 8


def fit_setting(name: str, setting: str, sample: DataFrame):
    """One model with one of its ``SETTINGS``; all else is as in the trainer."""
    return M.ESTIMATORS[name]().setParams(**SETTINGS[name][setting]).fit(sample)


def tune_models(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None) -> DataFrame:
    """Each model's settings, compared by cross-validation over the training rows.

    Every training row is predicted once per setting, by a model fitted without
    the row's bucket.  The setting with more correct rows is chosen, on a tie the
    trainer's own.  ``folder`` receives ``models/<model>``, fitted with the chosen
    settings, and ``accuracy``, what their vote reaches on the validation rows.
    """
    spec = FeatureSpec(target)
    folder = (folder or new_folder(spark, f"tuned-t{target}")).rstrip("/")
    table = T.training_table(spark, tables_dir, spec, f"{folder}/examples")
    trials = [(name, setting, bucket) for name, settings in SETTINGS.items() for setting in settings for bucket in range(S.BUCKETS)]
    with T.cached(M.with_vectors(table, spec)) as examples, ThreadPoolExecutor(PARALLEL_FITS) as pool:
        training = examples.where("is_train")
        M.check_tree_categories(training, spec)

        def correct_rows(trial: tuple[str, str, int]) -> int:
            name, setting, bucket = trial
            inside = F.col("bucket") == bucket
            model = fit_setting(name, setting, training.where(~inside))
            return V.accuracy(M.apply(name, model, training.where(inside)), prediction=M.prediction_col(name)).first()["correct"]

        correct = {(name, setting): 0 for name, setting, _ in trials}
        for (name, setting, _), n in zip(trials, pool.map(correct_rows, trials)):
            correct[name, setting] += n
        # Of equal settings, the first is kept.
        chosen = {name: max(settings, key=lambda setting: correct[name, setting]) for name, settings in SETTINGS.items()}
        fitted = pool.map(lambda name: fit_setting(name, chosen[name], S.training_sample(examples, name)), chosen)
        ensemble = E.Ensemble(dict(zip(chosen, fitted)))
        rows = training.count()
    ensemble.save(f"{folder}/models")
    V.accuracy(ensemble.transform(T.validation_rows(table, spec))).write.parquet(f"{folder}/accuracy")
    found = [(name, setting, rows, n, n / rows if rows else None, chosen[name] == setting) for (name, setting), n in correct.items()]
    return spark.createDataFrame(found, "model string, setting string, rows bigint, correct bigint, accuracy double, chosen boolean")


# Fields that tell where and when a checklist was made.
PLACE_AND_DATE = ((1, "loc_id"), (4, "year_text"), (6, "day_text"))
HISTORY = ("earlier", "earlier_reports")


def examples_with_history(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The trainer's examples with how often their place was visited, and the species reported there, before."""
    usable = P.usable_examples(P.classify_lines(lines, spec, carry=PLACE_AND_DATE), spec)
    dated = usable.select(
        "line_id", "sampling_event_id", "label", "loc_id",
        *[number(trim_control(f"{name}_text")).alias(name) for name in ("year", "day")],
        F.array(*spec.names).alias("features"),
    )
    return with_place_history(dated)


_YEAR, _DAY = (f"CASE WHEN regexp_matches({duck.trim(f)}, {duck.DECIMAL_RE}) THEN CAST({duck.trim(f)} AS DOUBLE) END" for f in ("f[5]", "f[7]"))

# Every example beside all others of its place.
PLACE_HISTORY_SQL = f"""
WITH {duck.classified()},
dated AS (
  SELECT line_id, examples.sampling_event_id AS event, label, f[2] AS loc, {_YEAR} AS year, {_DAY} AS day FROM examples JOIN data USING (line_id)
)
SELECT e.line_id, count(DISTINCT o.event) AS earlier, count(DISTINCT o.event) FILTER (WHERE o.label = 1) AS earlier_reports
FROM dated e LEFT JOIN dated o ON o.loc = e.loc AND o.event <> e.event AND (o.year < e.year OR (o.year = e.year AND o.day < e.day)) AND o.day IS NOT NULL AND e.day IS NOT NULL
GROUP BY e.line_id
"""


def train_with_history(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None) -> DataFrame:
    """The validation rows as predicted by the plain vote, and by one that also knows each place's history.

    Both votes are trained on the same rows.  ``folder`` receives ``examples`` and
    ``accuracy``, which compares the two.
    """
    spec = FeatureSpec(target)
    # The counts come from other lines, not from a field of the record.
    wider = FeatureSpec(target, (*spec.features, *((None, name) for name in HISTORY)))
    folder = (folder or new_folder(spark, f"history-t{target}")).rstrip("/")
    examples = examples_with_history(checklist_lines(spark, tables_dir), spec)
    table = write_examples(spark, S.with_bucket(S.with_split(examples)), f"{folder}/examples")
    all_features = F.concat("features", F.array(*[F.col(name).cast("double") for name in HISTORY])).alias("features")
    plain = E.Ensemble(T.fit_models(table, spec))
    informed = E.Ensemble(T.fit_models(table.select("line_id", "label", "is_train", "bucket", all_features), wider))
    columns = ["line_id", "label", *HISTORY]
    by_plain = plain.transform(T.validation_rows(table, spec)).select(*columns, all_features, F.col("prediction").cast("int").alias("plain_prediction"))
    scored = informed.transform(M.with_vectors(by_plain, wider))
    scored.select(*columns, "plain_prediction", F.col("prediction").cast("int").alias("history_prediction")).write.parquet(f"{folder}/predictions")
    result = spark.read.parquet(f"{folder}/predictions")
    votes = [V.accuracy(result, prediction=f"{vote}_prediction").select(F.lit(vote).alias("vote"), "*") for vote in ("plain", "history")]
    votes[0].union(votes[1]).write.parquet(f"{folder}/accuracy")
    return result
