"""Repeatable train/validation split and the per-model training samples.

Both the split and the buckets come from an MD5 hash of the checklist id, so
they do not depend on partitioning, row order or retries, rows sharing an id
always land together, and adding data never moves an existing row.  All three
operators are narrow projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.text import id_hash

SPLIT_SALT = "split:42:"
FOLD_SALT = "fold:42:"
# Training share in ten-thousandths: 8000 of 10000 hash values train.
TRAIN_PER_10000 = 8000
BUCKETS = 4

# Model name -> the bucket it leaves out of its training sample.
MODEL_BUCKETS = {
    "decision_tree": 0,
    "random_forest": 1,
    "gradient_boosting": 2,
    "logistic_regression": 3,
}


def with_split(examples: DataFrame, id_col: str = "sampling_event_id") -> DataFrame:
    """Adds ``is_train``: 80% of ids train, the rest validate."""
    return examples.withColumn(
        "is_train", (id_hash(SPLIT_SALT, F.col(id_col)) % 10000) < TRAIN_PER_10000
    )


def with_bucket(examples: DataFrame, id_col: str = "sampling_event_id") -> DataFrame:
    """Adds ``bucket`` in 0..3, uniform over ids."""
    return examples.withColumn("bucket", (id_hash(FOLD_SALT, F.col(id_col)) % BUCKETS).cast("int"))


def split_train_validation(examples: DataFrame) -> DataFrame:
    return with_split(examples).select("line_id", "sampling_event_id", "is_train")


def assign_buckets(examples: DataFrame) -> DataFrame:
    """Buckets of the training rows."""
    return (
        with_bucket(with_split(examples).where("is_train"))
        .select("line_id", "sampling_event_id", "bucket")
    )


def training_sample(examples: DataFrame, model: str) -> DataFrame:
    """Training rows of one model: every training example outside its bucket."""
    k = MODEL_BUCKETS[model]
    return examples.where(F.col("is_train") & (F.col("bucket") != k))


def leave_one_bucket_out(examples: DataFrame) -> DataFrame:
    """(model, training row) for each model whose left-out bucket differs from the row's.

    Each training row fans out to exactly three models through a generator,
    not a join, so the fan-out stays inside the scan's task.
    """
    models = F.array(
        *[F.struct(F.lit(m).alias("model"), F.lit(k).alias("k")) for m, k in MODEL_BUCKETS.items()]
    )
    rows = with_bucket(with_split(examples).where("is_train"))
    return rows.select(
        "line_id", "bucket", "label",
        F.explode(F.filter(models, lambda m: m["k"] != F.col("bucket"))).alias("m"),
    ).select(F.col("m.model").alias("model"), "line_id", "bucket", "label")
