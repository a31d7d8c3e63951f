"""What was reported at a place before each checklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_place_history(examples: DataFrame) -> DataFrame:
    """Adds ``earlier`` and ``earlier_reports`` to examples with ``loc_id``, ``year`` and ``day``.

    ``earlier`` counts the other checklists of the place with an example of an
    earlier date, ``earlier_reports`` those with such an example of label 1.
    Examples without a date have 0 in both and count for no other.

    A checklist counts from its first date on, so places are summed up per date
    first; a place with very many checklists has no more rows then than dates.
    """
    date = F.when(F.col("year").isNotNull() & F.col("day").isNotNull(), F.struct("year", "day"))
    rows = examples.withColumn("date", date)
    dated = rows.where("date IS NOT NULL")
    first = dated.groupBy("loc_id", "sampling_event_id").agg(
        F.min("date").alias("seen"), F.min(F.when(F.col("label") == 1.0, F.col("date"))).alias("reported")
    )

    def on(date: str, seen: int, reported: int):
        return F.col(date).alias("date"), F.lit(seen).alias("n"), F.lit(reported).alias("r")

    # Dates on which no checklist is new are needed as well.
    days = first.select("loc_id", *on("seen", 1, 0)).union(first.where("reported IS NOT NULL").select("loc_id", *on("reported", 0, 1)))
    per_day = days.union(dated.select("loc_id", *on("date", 0, 0))).groupBy("loc_id", "date").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    before = Window.partitionBy("loc_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = per_day.select("loc_id", "date", F.sum("n").over(before).alias("n"), F.sum("r").over(before).alias("r"))
    met = rows.join(so_far, ["loc_id", "date"], "left").join(first, ["loc_id", "sampling_event_id"], "left")

    def others(count: str, own: str):
        """The count without the checklist itself."""
        itself = F.coalesce(F.col(own) < F.col("date"), F.lit(False)).cast("long")
        return F.when(F.col("date").isNotNull(), F.coalesce(count, F.lit(0)) - itself).otherwise(F.lit(0))

    return met.select(*examples.columns, others("n", "seen").alias("earlier"), others("r", "reported").alias("earlier_reports"))
