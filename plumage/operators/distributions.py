"""Comparing how the values of two groups of rows are distributed, column by column.

Rows are first counted per column and distinct value.  The counts are then sorted
over the whole cluster and written; each written slice is summed up in a task of
its own and starts from the totals of the slices before it.  A column with very
many distinct values therefore spreads over many tasks, and the results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.text import is_decimal, is_integer, is_positive_integer, trim_control
from plumage.operators.prepare import is_data_line, with_fields
from plumage.sources.workspace import new_folder
from plumage.spec import SPECIES_FIRST, SPECIES_LAST, FeatureSpec

GROUPS = ("first", "second")


def running_counts(values: DataFrame, key: str) -> DataFrame:
    """``key``, ``value``, each group's count of it and, as ``<group>_before``, its count of smaller values.

    ``values`` has ``key``, ``value`` (double) and ``in_first``, which tells the
    group of a row.  Each value of a key gives one row.
    """
    counted = values.groupBy(key, "value").agg(F.count_if("in_first").alias("first"), F.count_if(~F.col("in_first")).alias("second"))
    folder = new_folder(values.sparkSession, "value-counts")
    # Written, because the limits of the slices are estimated anew each time the sort runs.
    counted.repartitionByRange(key, "value").withColumn("slice", F.spark_partition_id()).write.parquet(folder)
    rows = values.sparkSession.read.parquet(folder)
    before_slice = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "slice").agg(*[F.sum(g).alias(g) for g in GROUPS])
    starts = slices.select(key, "slice", *[F.coalesce(F.sum(g).over(before_slice), F.lit(0)).alias(f"{g}_start") for g in GROUPS])
    before = Window.partitionBy(key, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select("*", *[F.coalesce(F.sum(g).over(before), F.lit(0)).alias(f"{g}_within") for g in GROUPS])
    return within.join(starts, [key, "slice"]).select(
        key, "value", *GROUPS, *[(F.col(f"{g}_within") + F.col(f"{g}_start")).alias(f"{g}_before") for g in GROUPS]
    )


def _wide(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def separation(values: DataFrame, key: str) -> DataFrame:
    """``key``, both groups' sizes and ``separation``.

    ``separation`` is the share of pairs of one row of each group in which the
    first group's has the higher value; equal values count half.  It is null if
    a group is empty.
    """
    # Twice the pairs, so that equal values stay whole numbers.
    higher = _wide(F.col("first")) * _wide(2 * F.col("second_before") + F.col("second"))
    sums = running_counts(values, key).groupBy(key).agg(*[F.sum(g).alias(g) for g in GROUPS], F.sum(higher).alias("higher"))
    pairs = F.col("first").cast("double") * F.col("second")
    return sums.select(key, *GROUPS, F.try_divide(F.col("higher").cast("double") / 2, pairs).alias("separation"))


def covariate_screen(lines: DataFrame, dictionary: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Every numeric column of the record by how well it separates presences from absences.

    Columns come from the dictionary; identifiers and species counts are left out.
    Only fields that hold a number count: missing values are not taken as 0.
    Lines whose target is not an integer give no example.  Columns that no
    example fills have counts of 0 and come last.
    """
    named = dictionary.where(f"position NOT BETWEEN {SPECIES_FIRST} AND {SPECIES_LAST} AND spec <> 'string'")
    columns = named.select(F.col("position").cast("int").alias("position"), "name")
    # The dictionary describes one record, so its positions are few whatever the number of lines.
    positions = sorted(r["position"] for r in columns.select("position").collect())
    target = trim_control(F.get("_fields", F.lit(spec.target)))
    fields = F.transform(F.array(*map(F.lit, positions)), lambda p: F.struct(p.alias("position"), trim_control(F.get("_fields", p)).alias("text")))
    examples = with_fields(lines.where(is_data_line("line", spec.header_token)), keep=[]).where(is_integer(target))
    values = examples.select(is_positive_integer(target).alias("in_first"), F.inline(fields)).where(is_decimal("text"))
    found = separation(values.select("position", "in_first", F.col("text").cast("double").alias("value")), "position")
    strength = F.round(F.abs(F.col("separation") - 0.5), 6)
    screened = columns.join(found, "position", "left").select(
        "position", "name",
        F.coalesce("first", F.lit(0)).alias("present"), F.coalesce("second", F.lit(0)).alias("absent"),
        "separation", strength.alias("strength"),
    )
    order = Window.orderBy(F.desc_nulls_last("strength"), "position")
    return screened.withColumn("rank", F.row_number().over(order))


def feature_values(rows: DataFrame, in_first: bool) -> DataFrame:
    """``slot``, ``value`` and ``in_first`` of every entry of the array ``features``."""
    return rows.select(F.posexplode("features").alias("slot", "value"), F.lit(in_first).alias("in_first"))


def drift(trained: DataFrame, delivered: DataFrame, names: list[str]) -> DataFrame:
    """How far the ``features`` of ``delivered`` are from those of ``trained``, slot by slot.

    ``gap`` is the largest difference, over all numbers, between the shares of
    both sides' values that are at most that number.  ``outside`` counts delivered
    values beyond all trained ones.  Both are null if a side has no rows.
    """
    counts = running_counts(feature_values(trained, True).union(feature_values(delivered, False)), "slot")
    sizes = counts.groupBy("slot").agg(F.sum("first").alias("training_rows"), F.sum("second").alias("delivered_rows"))
    up_to = {g: F.col(f"{g}_before") + F.col(g) for g in GROUPS}
    apart = F.abs(F.try_divide(up_to["first"], F.col("training_rows")) - F.try_divide(up_to["second"], F.col("delivered_rows")))
    beyond = (up_to["first"] == 0) | (F.col("first_before") == F.col("training_rows"))
    found = counts.join(F.broadcast(sizes), "slot").groupBy("slot", "training_rows", "delivered_rows").agg(
        F.max(apart).alias("gap"), F.sum(F.when(beyond, F.col("second")).otherwise(0)).alias("outside")
    )
    slots = trained.sparkSession.createDataFrame(list(enumerate(names)), "slot int, feature string")
    both = (F.col("training_rows") > 0) & (F.col("delivered_rows") > 0)
    return slots.join(found, "slot", "left").select(
        "slot", "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("training_rows", "delivered_rows")],
        F.when(both, F.col("gap")).alias("gap"), F.when(both, F.col("outside")).alias("outside"),
    )
