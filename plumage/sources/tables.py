"""Readers for the landing tables and for raw text folders.

The landing tables store every text line exactly as it arrived, one row per
line.  Readers select only the columns a job needs, so Parquet scans prune the
rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

CHECKLIST_LINES = "checklist_lines"
BLOCK_LINES = "block_lines"
PRESENCE_LINES = "presence_lines"
SUBMISSION_LINES = "submission_lines"
FIELD_DICTIONARY = "field_dictionary"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def checklist_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The raw checklist lines."""
    cols = columns or ("line_id", "source_file", "line_no", "line")
    return read_table(spark, tables_dir, CHECKLIST_LINES, *cols)


# Setting that names the number of partitions for model fitting, and its default.
FIT_PARTITIONS = ("spark.plumage.fitPartitions", "16")


def read_for_fitting(spark: SparkSession, path: str, key: str = "line_id") -> DataFrame:
    """Read a written table dealt out by ``key`` and sorted within partitions.

    Bootstrap and split samples depend on which rows share a partition and on
    their order.  Both follow from the keys here, so the same table gives the
    same models from any number of files and cores.
    """
    return spark.read.parquet(path).repartition(int(spark.conf.get(*FIT_PARTITIONS)), key).sortWithinPartitions(key)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file and 0-based line number.

    Each file split is read by one task in order, so a row's place within its
    split follows from ``monotonically_increasing_id``; adding the line counts
    of the earlier splits of the same file gives the line number.  Only a small
    per-split table is aggregated, never the lines themselves.  ``line_id`` is
    a stable hash of (file, line number).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # The ids depend only on the file splits and the order of lines within
    # each, so the two reads below agree without caching the lines.
    splits = raw.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    per_file = Window.partitionBy("source_file").orderBy("block_start")
    splits = splits.withColumn(
        "offset", F.sum("lines").over(per_file) - F.col("lines")
    ).drop("lines")
    return (
        raw.join(splits, ["source_file", "block_start"])
        .select(
            F.xxhash64("source_file", F.col("row_id") - F.col("first_row") + F.col("offset")).alias("line_id"),
            "source_file",
            (F.col("row_id") - F.col("first_row") + F.col("offset")).cast("int").alias("line_no"),
            "line",
        )
    )
