"""Accuracy reports over (label, prediction) rows.

Every report is one aggregate: partial counts per task, a single tiny
shuffle, and zero-count rows produced from the aggregate rather than from a
join against a table of all combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct and accuracy (NULL over no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", _ratio(F.col("correct"), F.col("rows")))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction) in {0,1}x{0,1}, zero counts included."""
    cells = [(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)]
    wide = df.agg(
        *[
            F.count_if((F.col(label) == a) & (F.col(prediction) == b)).alias(f"c{i}")
            for i, (a, b) in enumerate(cells)
        ]
    )
    rows = [
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{i}").alias("rows"))
        for i, (a, b) in enumerate(cells)
    ]
    return wide.select(F.inline(F.array(*rows)))


def vote_distribution(df: DataFrame, n_models: int = 4) -> DataFrame:
    """Rows by number of positive votes 0..n, with the class, correct and positives."""
    aggs = []
    for v in range(n_models + 1):
        is_v = F.col("positive_votes") == v
        aggs += [
            F.count_if(is_v).alias(f"r{v}"),
            F.count_if(is_v & (F.col("label") == F.col("prediction"))).alias(f"c{v}"),
            F.count_if(is_v & (F.col("label") == 1.0)).alias(f"p{v}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(v).alias("positive_votes"),
            F.lit(0.0 if v / n_models < 0.5 else 1.0).alias("prediction"),
            F.col(f"r{v}").alias("rows"),
            F.col(f"c{v}").alias("correct"),
            F.col(f"p{v}").alias("positives"),
        )
        for v in range(n_models + 1)
    ]
    return wide.select(F.inline(F.array(*rows)))


def accuracy_by_region(df: DataFrame, region: str = "bcr") -> DataFrame:
    """Accuracy per region code (the imputed value as an integer, 0 when missing)."""
    return (
        df.groupBy(F.col(region).cast("int").alias(region))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1.0).alias("positives"),
            F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        )
        .withColumn("accuracy", _ratio(F.col("correct"), F.col("rows")))
    )


def per_model_accuracy(df: DataFrame, models, majority_label) -> DataFrame:
    """Accuracy of each model column, the vote and a constant majority-class guess.

    ``models`` maps a model name to its prediction column; ``majority_label``
    is the most common training label (a Column or literal).
    """
    names = list(models) + ["majority_class"]
    preds = [F.col(c) for c in models.values()] + [F.lit(majority_label)]
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("label") == p).alias(f"c{i}") for i, p in enumerate(preds)],
    )
    rows = [
        F.struct(
            F.lit(n).alias("model"),
            F.col("rows").alias("rows"),
            F.col(f"c{i}").alias("correct"),
            _ratio(F.col(f"c{i}"), F.col("rows")).alias("accuracy"),
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))
