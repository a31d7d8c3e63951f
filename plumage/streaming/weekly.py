"""Checklists and sightings per week, counted while lines arrive.

The stream keeps the first line of each checklist and notes whether it came in
time: up to a number of days after the week of its observation.  Both kinds go
through one exactly-once sink, late ones into a part of their own, so a restart
neither loses nor repeats a checklist.  No line is dropped for its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.ingest import parse_checklist_facts
from plumage.operators.latest import field
from plumage.functions.text import is_positive_integer
from plumage.plans import duck
from plumage.plans.ingest import FACTS_CTE
from plumage.sources.tables import CHECKLIST_LINES, read_table
from plumage.sources.workspace import new_folder
from plumage.spec import DEFAULT_TARGET
from plumage.streaming.first_rows import first_of_each
from plumage.streaming.ingest_stream import LINE_COLUMNS, run_to_end
from plumage.streaming.replay import replay

ALLOWED_DELAY_DAYS = 30
DAY_MICROS = 86_400_000_000


def dated_checklists(lines: DataFrame, target: int, delay_days: int) -> DataFrame:
    """The first line of each checklist in the stream: its week, whether it reports the target and whether it is late.

    A checklist without a date has no week and is never late.
    """
    facts, _ = parse_checklist_facts(lines, {"target": field(target)}, target)
    arrived = facts.select("sampling_event_id", F.unix_micros("received_at").alias("arrived"), "line_id", "obs_date", "target")
    first = first_of_each(arrived, "sampling_event_id", ["arrived", "line_id"])
    week = F.trunc("obs_date", "week")
    last = (F.unix_date(week).cast("long") + 7 + delay_days) * DAY_MICROS
    reported = F.coalesce((F.col("target") == "X") | is_positive_integer("target"), F.lit(False))
    return first.select("sampling_event_id", "line_id", week.alias("week_start"), reported.alias("reported"), F.coalesce(F.col("arrived") > last, F.lit(False)).alias("late"))


def start_weekly(spark: SparkSession, landing: str, schema, checklists: str, checkpoint: str, target: int, delay_days: int):
    """Start the stream.  A batch takes all files that have landed: lines of one arrival window may stand in any of its files."""
    src = spark.readStream.schema(schema).parquet(landing)
    dated = dated_checklists(src.select(*LINE_COLUMNS), target, delay_days)
    sink = dated.writeStream.format("parquet").partitionBy("late").outputMode("append")
    return [sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(checklists)]


def weekly_counts(checklists: DataFrame) -> DataFrame:
    """One row for each week, with its checklists in time, those that report the target, and the late ones."""
    in_time = ~F.col("late")
    return checklists.groupBy("week_start").agg(
        F.count_if(in_time).alias("checklists"), F.count_if(in_time & F.col("reported")).alias("reported"), F.count_if("late").alias("late")
    )


def stream_weekly_reports(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, delay_days: int = ALLOWED_DELAY_DAYS,
    folder: str | None = None, windows: int = 4,
) -> DataFrame:
    """Replay the lines through the weekly stream, stopping and restarting half way; return the weeks.

    Late checklists are under ``<folder>/checklists/late=true``.  Called again with
    the same ``folder``, it counts only checklists that are new.
    """
    folder = (folder or new_folder(spark, "stream-weekly")).rstrip("/")
    lines = read_table(spark, tables_dir, CHECKLIST_LINES, *LINE_COLUMNS)
    landing, checklists = f"{folder}/landing", f"{folder}/checklists"
    args = (spark, landing, lines.schema, checklists, f"{folder}/checkpoint", target, delay_days)
    for upto in (max(1, windows // 2), None):
        replay(lines, "received_at", landing, windows, upto)
        run_to_end(start_weekly(*args))
    return weekly_counts(spark.read.schema("sampling_event_id string, line_id long, week_start date, reported boolean, late boolean").parquet(checklists))


STREAM_WEEKLY_REPORTS_SQL = f"""
WITH {FACTS_CTE},
first AS (
  SELECT min_by(struct_pack(r := received_at, d := obs_date, line_id := line_id), (received_at, line_id)) AS l FROM facts GROUP BY sampling_event_id
),
dated AS (
  SELECT CAST(date_trunc('week', l.d) AS DATE) AS week_start, {duck.trim(f'f[{DEFAULT_TARGET + 1}]')} AS token, l.r AS received_at
  FROM first JOIN data ON data.line_id = l.line_id
),
marked AS (
  SELECT week_start, token = 'X' OR regexp_matches(token, {duck.POSITIVE_RE}) AS reported,
    coalesce(CAST(received_at AS TIMESTAMP) > CAST(week_start AS TIMESTAMP) + INTERVAL {7 + ALLOWED_DELAY_DAYS} DAY, false) AS late FROM dated
)
SELECT week_start, count(*) FILTER (WHERE NOT late) AS checklists, count(*) FILTER (WHERE NOT late AND reported) AS reported, count(*) FILTER (WHERE late) AS late
FROM marked GROUP BY week_start
"""
