"""Vote combination and the four-model ensemble.

The ensemble trains each model on the training rows outside its own bucket,
so every model sees a different three quarters of the data, and predicts by
majority vote where a two-two tie counts as present.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.operators import models as M
from plumage.operators.sampling import training_sample
from plumage.spec import FeatureSpec

VOTE_COLS = tuple(M.prediction_col(n) for n in M.MODEL_NAMES)


def mean_vote(vote_cols) -> Column:
    """Row-wise mean of 0/1 vote columns; 0.0 for an empty list."""
    cols = [F.col(c) if isinstance(c, str) else c for c in vote_cols]
    if not cols:
        return F.lit(0.0)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("double") / F.lit(float(len(cols)))


def positive_votes(vote_cols) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in vote_cols]
    if not cols:
        return F.lit(0)
    return sum(cols[1:], cols[0]).cast("int")


def vote_class(mean: Column) -> Column:
    """0.0 when the mean vote is below one half, else 1.0: a tie is positive."""
    return F.when(mean < 0.5, F.lit(0.0)).otherwise(F.lit(1.0))


def average_votes(df: DataFrame, vote_cols, out: str = "mean_vote") -> DataFrame:
    return df.withColumn(out, mean_vote(vote_cols))


def ensemble_vote(df: DataFrame, vote_cols, out: str = "prediction") -> DataFrame:
    return df.withColumn("positive_votes", positive_votes(vote_cols)).withColumn(
        out, vote_class(mean_vote(vote_cols))
    )


class Ensemble:
    """Four fitted models applied in turn, then combined by vote."""

    def __init__(self, models: dict):
        missing = set(M.MODEL_NAMES) - set(models)
        if missing:
            raise ValueError(f"ensemble lacks models: {sorted(missing)}")
        self.models = dict(models)

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``pred_<model>`` per model, ``positive_votes`` and ``prediction``."""
        out = df
        for name in M.MODEL_NAMES:
            out = M.apply(name, self.models[name], out)
        return ensemble_vote(out, VOTE_COLS)

    def save(self, folder: str) -> None:
        """One sub-folder per model; fails rather than overwrite an existing one.

        The four writes are independent and run side by side.
        """
        def one(name):
            self.models[name].write().save(f"{folder.rstrip('/')}/{name}")

        with ThreadPoolExecutor(max_workers=len(M.MODEL_NAMES)) as pool:
            list(pool.map(one, M.MODEL_NAMES))

    @classmethod
    def load(cls, folder: str) -> "Ensemble":
        """Read the four model folders, side by side."""
        def one(name):
            return name, M.MODEL_CLASSES[name].load(f"{folder.rstrip('/')}/{name}")

        with ThreadPoolExecutor(max_workers=len(M.MODEL_NAMES)) as pool:
            return cls(dict(pool.map(one, M.MODEL_NAMES)))


def fit_ensemble(
    examples: DataFrame, spec: FeatureSpec = FeatureSpec(), models=M.MODEL_NAMES, parallel: bool = True
) -> dict:
    """Fit each model on its leave-one-bucket-out sample.

    ``examples`` carries ``is_train``, ``bucket`` and both feature vectors,
    and should be cached: each fit scans it several times.  The fits are
    independent, so they are submitted from separate threads and Spark runs
    their jobs side by side instead of leaving executors idle between the
    many small jobs of each fit.
    """

    def one(name):
        sample = training_sample(examples, name)
        if name == "decision_tree":
            M.check_tree_sample(M.check_tree_categories(sample, spec), spec)
        return name, M.fit(name, sample)

    if not parallel or len(models) < 2:
        return dict(one(n) for n in models)
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        return dict(pool.map(one, models))

