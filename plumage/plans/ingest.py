"""Landing jobs: typed checklist facts, de-duplication, latest-version merge.

The ``*_SQL`` constants state the same results as DuckDB queries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import ingest as I
from plumage.operators import profiling as R
from plumage.plans import duck
from plumage.sources.tables import checklist_lines
from plumage.sources.workspace import new_folder


def _lines(spark, tables_dir):
    return checklist_lines(spark, tables_dir, "line_id", "source_file", "line_no", "received_at", "line")


def ingest_checklist_lines(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the checklist table into ``<folder>/facts`` and ``<folder>/quarantine``; return the facts.

    Loading into an existing folder adds only lines it does not hold yet.
    """
    folder = (folder or new_folder(spark, "checklist-facts")).rstrip("/")
    facts, _ = I.ingest(spark, _lines(spark, tables_dir), f"{folder}/facts", f"{folder}/quarantine")
    return facts.select(*I.FACT_COLUMNS)


# Typed checklist facts of the data lines.
FACTS_CTE = f"""
data AS (
  SELECT line_id, source_file, line_no, received_at, {duck.split('line')} AS f
  FROM checklist_lines WHERE line <> '' AND NOT ({duck.is_header('line')})
),
p AS (
  SELECT line_id, source_file, received_at, CAST(len(f) AS INTEGER) AS n_fields,
    {duck.trim('f[1]')} AS sampling_event_id, {duck.trim('f[2]')} AS loc_id,
    {duck.trim('f[3]')} AS lat, {duck.trim('f[4]')} AS lon, {duck.trim('f[5]')} AS year,
    {duck.trim('f[7]')} AS day, {duck.trim('f[12]')} AS count_type, {duck.trim('f[16]')} AS observer_id
  FROM data
),
facts AS (
  SELECT line_id, source_file, received_at, sampling_event_id, loc_id,
    CAST(make_date(CAST(CAST(year AS DOUBLE) AS INTEGER), 1, 1) + (CAST(floor(CAST(day AS DOUBLE)) AS INTEGER) - 1) AS DATE) AS obs_date,
    observer_id, count_type, n_fields, NOT contains(source_file, '/unlabeled/') AS labeled
  FROM p
  WHERE n_fields IN (953, 1016, 1657)
    AND coalesce(regexp_matches(lat, {duck.DECIMAL_RE}), false) AND coalesce(regexp_matches(lon, {duck.DECIMAL_RE}), false)
    AND coalesce(regexp_matches(year, {duck.DECIMAL_RE}), false) AND coalesce(regexp_matches(day, {duck.DECIMAL_RE}), false)
)"""

INGEST_CHECKLIST_LINES_SQL = f"""
WITH {FACTS_CTE}
SELECT * FROM facts
"""


def dedupe_checklist_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dedupe_lines(_lines(spark, tables_dir))


DEDUPE_CHECKLIST_LINES_SQL = f"""
SELECT arg_min(line_id, (received_at, line_id)) AS line_id, arg_min(source_file, (received_at, line_id)) AS source_file,
  min(received_at) AS received_at, count(*) AS copies, line
FROM checklist_lines WHERE line <> '' AND NOT ({duck.is_header('line')})
GROUP BY line
"""


def merge_checklists_latest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the lines into a table keyed by checklist; return the merged table.

    ``<folder>/facts`` keeps every line once, so a delivery may be merged again.
    The keyed table is written anew under ``<folder>/latest`` for each delivery;
    readers of an earlier one are not disturbed.
    """
    folder = (folder or new_folder(spark, "checklists-latest")).rstrip("/")
    facts, _ = I.parse_checklist_facts(_lines(spark, tables_dir))
    path = f"{folder}/latest/{uuid.uuid4().hex}"
    I.merge_latest(None, I.append_new(spark, facts, f"{folder}/facts")).write.parquet(path)
    return spark.read.parquet(path).select(*I.MERGED_COLUMNS)


MERGE_CHECKLISTS_LATEST_SQL = f"""
WITH {FACTS_CTE}
SELECT sampling_event_id, arg_max(line_id, (received_at, line_id)) AS line_id, max(received_at) AS received_at,
  arg_max(loc_id, (received_at, line_id)) AS loc_id, arg_max(obs_date, (received_at, line_id)) AS obs_date,
  arg_max(labeled, (received_at, line_id)) AS labeled, count(*) AS versions
FROM facts GROUP BY sampling_event_id
"""


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, _ = I.parse_checklist_facts(_lines(spark, tables_dir))
    return R.arrival_lag_profile(facts)


ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {FACTS_CTE},
l AS (SELECT sampling_event_id, CAST(received_at AS DATE) - obs_date AS lag FROM facts)
SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN 'same_day' WHEN lag <= 6 THEN '1_6'
            WHEN lag <= 29 THEN '7_29' WHEN lag <= 364 THEN '30_364' ELSE '365_plus' END AS bucket,
  count(*) AS rows, count(DISTINCT sampling_event_id) AS events
FROM l GROUP BY ALL
"""
