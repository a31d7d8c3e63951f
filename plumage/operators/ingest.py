"""Landing raw checklist lines as typed facts, de-duplicating and merging them.

The typed table keeps one row per usable data line; malformed lines go to a
quarantine table with a reason instead of failing the job.  Writes are keyed
by ``line_id`` and only add rows the table lacks, so re-running a load, or
replaying a batch after a failure, never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.text import field_count, is_decimal, trim_control
from plumage.operators.prepare import is_data_line, with_fields
from plumage.sources.workspace import new_folder, path_exists
from plumage.spec import COMPLETE_FIELD_COUNTS, FACT_FIELDS, HEADER_TOKEN

FACT_COLUMNS = (
    "line_id", "source_file", "received_at", "sampling_event_id", "loc_id", "obs_date",
    "observer_id", "count_type", "n_fields", "labeled",
)
QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "received_at", "reason")


def _parsed(lines: DataFrame, extra: Mapping[str, Column], last_position: int) -> DataFrame:
    last = max(last_position, *(p for p, _ in FACT_FIELDS))
    data = lines.where(is_data_line("line", HEADER_TOKEN)).select(
        "line_id", "source_file", "line_no", "received_at", field_count("line").alias("n_fields"), "line"
    )
    out = with_fields(data, last + 2)
    return out.select(
        "line_id", "source_file", "line_no", "received_at", "n_fields",
        *[trim_control(F.get("_fields", p)).alias(n) for p, n in FACT_FIELDS],
        *[column.alias(name) for name, column in extra.items()],
    )


def _numbers_ok():
    ok = F.lit(True)
    for c in ("latitude", "longitude", "year", "day"):
        ok = ok & F.coalesce(is_decimal(F.col(c)), F.lit(False))
    return ok


def _observation_date():
    """The date of YEAR and day of the year, NULL where the numbers name no date.

    Both are compared as doubles before any narrowing cast, so huge or
    infinite numbers cannot overflow.
    """
    year, day = F.col("year").cast("double"), F.col("day").cast("double")
    valid = (year >= 1) & (year < 10000) & day.between(1, 366)
    first = F.make_date(F.when(valid, year).cast("int"), F.lit(1), F.lit(1))
    return F.date_add(first, F.when(valid, day).cast("int") - 1)


def parse_checklist_facts(
    lines: DataFrame, extra: Mapping[str, Column] = MappingProxyType({}), last_position: int = 0
) -> tuple[DataFrame, DataFrame]:
    """(facts, quarantine) from raw checklist lines.

    A data line is kept when its field count, after dropping trailing empty
    fields, is that of a complete record (953, 1016 or 1657) and its
    latitude, longitude, year and day are numbers.  Others are quarantined
    with reason 'field_count' or 'bad_number'.  Numbers that name no date
    leave ``obs_date`` NULL.  ``extra`` adds columns to the facts, computed from
    ``_fields``, the line's fields up to ``last_position``.
    """
    return split_judged(_judged(lines, extra, last_position), extra)


def _judged(lines: DataFrame, extra: Mapping[str, Column] = MappingProxyType({}), last_position: int = 0) -> DataFrame:
    """Every data line's parsed fields, with the ``reason`` why it can't be used."""
    count_ok = F.col("n_fields").isin(*COMPLETE_FIELD_COUNTS)
    reason = F.when(~count_ok, "field_count").when(~_numbers_ok(), "bad_number")
    return _parsed(lines, extra, last_position).withColumn("reason", reason)


def split_judged(p: DataFrame, extra=()) -> tuple[DataFrame, DataFrame]:
    """(facts, quarantine) of judged lines."""
    facts = p.where(F.col("reason").isNull()).select(
        "line_id", "source_file", "received_at", "sampling_event_id", "loc_id",
        _observation_date().alias("obs_date"),
        "observer_id", "count_type", F.col("n_fields").cast("int").alias("n_fields"),
        (~F.col("source_file").contains("/unlabeled/")).alias("labeled"),
        *extra,
    )
    quarantine = p.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return facts, quarantine


# Partition column of the landed tables: the UTC month the line arrived, as
# the month's first day.  A daily load touches one or two partitions.
ARRIVAL_PARTITION = "received_month"


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str = "line_id") -> DataFrame:
    """Append rows whose key the table at ``path`` lacks; return the whole table.

    The table is partitioned by arrival month.  A line keeps its key and its
    arrival time when a load is repeated, so only the partitions of the
    months in this load are read for the anti-join, and a repeated load adds
    nothing.
    """
    arrived = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    rows = rows.withColumn(ARRIVAL_PARTITION, F.trunc(arrived, "month"))
    if path_exists(spark, path):
        months = rows.select(ARRIVAL_PARTITION).distinct()
        existing = spark.read.schema(rows.schema).parquet(path).join(months, ARRIVAL_PARTITION, "left_semi").select(key)
        rows = rows.join(existing, key, "left_anti")
    # Spark splits the months that hold much of a load over several writers.
    rows.hint("rebalance", F.col(ARRIVAL_PARTITION)).write.mode("append").partitionBy(ARRIVAL_PARTITION).parquet(path)
    # An empty load writes no data files, so the schema is given, not inferred.
    return spark.read.schema(rows.schema).parquet(path).drop(ARRIVAL_PARTITION)


QUARANTINE_SCHEMA = (
    "line_id bigint, source_file string, line_no int, received_at timestamp, reason string, "
    f"{ARRIVAL_PARTITION} date"
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``ingest``, empty or not."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).drop(ARRIVAL_PARTITION)


def ingest(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Load lines into the typed table and the quarantine table, idempotently.

    The raw lines are parsed once; their few parsed fields are written and read
    for both tables.
    """
    folder = new_folder(spark, "parsed-lines")
    _judged(lines).write.parquet(folder)
    facts, bad = split_judged(spark.read.parquet(folder))
    return append_new(spark, facts, table), append_new(spark, bad, quarantine)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: its first arrival and how often it was sent.

    Header and blank lines are left out.  The first arrival is the smallest
    (received_at, line_id); the grouping combines copies map-side before the
    shuffle.
    """
    data = lines.where(is_data_line("line", HEADER_TOKEN))
    return data.groupBy("line").agg(
        F.min(F.struct("received_at", "line_id", "source_file")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        F.col("first.line_id").alias("line_id"),
        F.col("first.source_file").alias("source_file"),
        F.col("first.received_at").alias("received_at"),
        "copies",
        "line",
    )


MERGED_COLUMNS = ("sampling_event_id", "line_id", "received_at", "loc_id", "obs_date", "labeled", "versions")


def merge_latest(current: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Merge typed facts into a table keyed by sampling event, keeping the latest line.

    The latest line has the largest (received_at, line_id); ``versions``
    counts the lines merged for the event.  The merge is a max and a sum per
    key, both associative and commutative, so batches merged in any order and
    grouping give the same table.
    """
    batch = facts.select(
        "sampling_event_id", "line_id", "received_at", "loc_id", "obs_date", "labeled",
        F.lit(1).cast("bigint").alias("versions"),
    )
    both = batch if current is None else current.select(*MERGED_COLUMNS).unionByName(batch)
    return both.groupBy("sampling_event_id").agg(
        F.max(F.struct("received_at", "line_id", "loc_id", "obs_date", "labeled")).alias("m"),
        F.sum("versions").alias("versions"),
    ).select(
        "sampling_event_id",
        F.col("m.line_id").alias("line_id"),
        F.col("m.received_at").alias("received_at"),
        F.col("m.loc_id").alias("loc_id"),
        F.col("m.obs_date").alias("obs_date"),
        F.col("m.labeled").alias("labeled"),
        F.col("versions").cast("bigint").alias("versions"),
    )
