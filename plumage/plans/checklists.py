"""Reports over distinct checklists: companions, calendar, places and outings.

The ``*_SQL`` constants state the same results as DuckDB queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import companions, places
from plumage.plans import duck
from plumage.plans.ingest import FACTS_CTE
from plumage.sources.tables import FIELD_DICTIONARY, checklist_lines, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checklist_lines(spark, tables_dir, "line_id", "source_file", "line_no", "received_at", "line")


def species_found_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which species are reported on the same checklists."""
    return companions.found_together(_lines(spark, tables_dir), read_table(spark, tables_dir, FIELD_DICTIONARY))


def species_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each species is reported per state and week of the year."""
    return companions.calendar(_lines(spark, tables_dir), read_table(spark, tables_dir, FIELD_DICTIONARY))


def fill_place_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's covariates, from the nearest place where its own are missing."""
    return places.fill_place_covariates(_lines(spark, tables_dir))


def last_known_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each checklist's covariates, from earlier checklists of its place where its own are missing."""
    return places.last_known_covariates(_lines(spark, tables_dir))


def outings_entered_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklists of one observer whose outings overlap in time."""
    return places.outings_entered_twice(_lines(spark, tables_dir))


# The latest line of each checklist, with its fields; ``f`` counts from 1.
LATEST_CTE = f"""{FACTS_CTE},
latest AS (
  SELECT l.sampling_event_id, l.loc_id, l.obs_date, data.f
  FROM (SELECT sampling_event_id, arg_max(line_id, (received_at, line_id)) AS line_id, arg_max(loc_id, (received_at, line_id)) AS loc_id,
          max_by(struct_pack(d := obs_date), (received_at, line_id)).d AS obs_date FROM facts GROUP BY sampling_event_id) l
  JOIN data USING (line_id)
)"""

# Whether each checklist reports each species: true, false, or NULL where it doesn't say.
SIGHTINGS_CTE = f"""{LATEST_CTE},
tokens AS (
  SELECT sampling_event_id, f, unnest(range(19, 953)) AS position, unnest(f[20:953]) AS token FROM latest
),
sightings AS (
  SELECT sampling_event_id, f, CAST(position AS INTEGER) AS position,
    CASE WHEN {duck.trim('token')} = 'X' OR regexp_full_match({duck.trim('token')}, '\\+?0*[1-9][0-9]*') THEN true
         WHEN regexp_full_match({duck.trim('token')}, '[+-]?[0-9]+') THEN false END AS reported
  FROM tokens
)"""

SPECIES_FOUND_TOGETHER_SQL = f"""
WITH {SIGHTINGS_CTE},
r AS (SELECT sampling_event_id, position FROM sightings WHERE reported),
n AS (SELECT position, count(*) AS n FROM r GROUP BY position),
pairs AS (
  SELECT a.position AS position_a, b.position AS position_b, count(*) AS together
  FROM r a JOIN r b USING (sampling_event_id) WHERE a.position < b.position GROUP BY ALL
)
SELECT position_a, position_b, da.name AS species_a, db.name AS species_b, together, na.n + nb.n - together AS either,
  together / (na.n + nb.n - together) AS overlap
FROM pairs JOIN n na ON na.position = position_a JOIN n nb ON nb.position = position_b
LEFT JOIN field_dictionary da ON da.position = position_a LEFT JOIN field_dictionary db ON db.position = position_b
"""

SPECIES_CALENDAR_SQL = f"""
WITH {SIGHTINGS_CTE},
days AS (
  SELECT {duck.trim('f[10]')} AS state, TRY_CAST({duck.trim('f[7]')} AS DOUBLE) AS day, position, reported FROM sightings WHERE reported IS NOT NULL
),
c AS (
  SELECT state, CAST(1 + floor((day - 1) / 7) AS INTEGER) AS week, position, count(*) AS checklists, count(*) FILTER (WHERE reported) AS reported
  FROM days WHERE day BETWEEN 1 AND 366 AND day = floor(day) GROUP BY ALL
)
SELECT state, week, c.position, name AS species, checklists, reported, reported / checklists AS frequency
FROM c LEFT JOIN field_dictionary d ON d.position = c.position WHERE reported > 0
"""


def _number(field: str) -> str:
    return f"CASE WHEN regexp_matches({duck.trim(field)}, {duck.DECIMAL_RE}) THEN CAST({duck.trim(field)} AS DOUBLE) END"


_COVARIATES = ", ".join(f"('{name}', {_number(f'f[{position + 1}]')})" for position, name in places.COVARIATES)

# All pairs of places are compared.
FILL_PLACE_COVARIATES_SQL = f"""
WITH data AS (
  SELECT line_id, received_at, {duck.split('line')} AS f FROM checklist_lines WHERE line <> '' AND NOT ({duck.is_header('line')})
),
spots AS (
  SELECT f[2] AS loc_id, received_at, line_id, {_number('f[3]')} AS lat, {_number('f[4]')} AS lon FROM data
),
spot AS (
  SELECT loc_id, arg_max(lat, (received_at, line_id)) AS lat, arg_max(lon, (received_at, line_id)) AS lon
  FROM spots WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY loc_id
),
given AS (
  SELECT f[2] AS loc_id, received_at, line_id, unnest([{_COVARIATES}]) AS c FROM data
),
own AS (
  SELECT loc_id, c[1] AS covariate, arg_max(c[2], (received_at, line_id)) FILTER (WHERE c[2] IS NOT NULL) AS value FROM given WHERE loc_id IS NOT NULL GROUP BY ALL
),
donors AS (SELECT covariate, own.loc_id AS donor, value, lat AS dlat, lon AS dlon FROM own JOIN spot USING (loc_id) WHERE value IS NOT NULL),
met AS (
  SELECT own.loc_id, covariate, min(struct_pack(distance_m := CAST(round(2 * 6371000 * asin(sqrt(least(1,
    sin(radians(dlat - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(dlat)) * sin(radians(dlon - lon) / 2) ** 2)))) AS BIGINT), donor := donor, value := donors.value)) AS best
  FROM own JOIN spot USING (loc_id) JOIN donors USING (covariate) WHERE own.value IS NULL GROUP BY ALL
)
SELECT loc_id, covariate, coalesce(value, best.value) AS value, CASE WHEN value IS NULL THEN best.donor ELSE loc_id END AS donor,
  CASE WHEN value IS NULL THEN best.distance_m ELSE 0 END AS distance_m
FROM own LEFT JOIN met USING (loc_id, covariate)
"""

_OWN = ", ".join(f"{_number(f'f[{position + 1}]')} AS {name}" for position, name in places.COVARIATES)
_CARRIED = ", ".join(
    f"coalesce({name}, (SELECT arg_max(e.{name}, (e.obs_date, e.sampling_event_id)) FROM own e"
    f" WHERE e.loc_id = own.loc_id AND e.obs_date <= own.obs_date AND e.{name} IS NOT NULL)) AS {name}_filled"
    for _, name in places.COVARIATES
)

LAST_KNOWN_COVARIATES_SQL = f"""
WITH {LATEST_CTE},
own AS (SELECT sampling_event_id, loc_id, obs_date, {_OWN} FROM latest),
filled AS (SELECT *, {_CARRIED} FROM own)
SELECT sampling_event_id, loc_id, obs_date, {', '.join(f'{name}_filled AS {name}' for _, name in places.COVARIATES)},
  CAST({' + '.join(f'CAST({name} IS NULL AND {name}_filled IS NOT NULL AS INTEGER)' for _, name in places.COVARIATES)} AS INTEGER) AS carried
FROM filled
"""

OUTINGS_ENTERED_TWICE_SQL = f"""
WITH {LATEST_CTE},
texts AS (
  SELECT sampling_event_id, loc_id, obs_date, {duck.trim('f[16]')} AS observer_id, {_number('f[8]')} AS time, {_number('f[13]')} AS effort,
    {duck.trim('f[8]')} AS t, {duck.trim('f[13]')} AS e FROM latest
),
outings AS (
  SELECT *, epoch(obs_date) // 60 + CAST(round(CAST(t AS DECIMAL(30,15)) * 60) AS BIGINT) AS s, CAST(round(CAST(e AS DECIMAL(30,15)) * 60) AS BIGINT) AS n
  FROM texts WHERE time >= 0 AND time < 24 AND effort > 0 AND observer_id NOT IN ('', '?') AND obs_date IS NOT NULL
)
SELECT a.sampling_event_id AS event_a, b.sampling_event_id AS event_b, observer_id,
  CAST(least(a.s + a.n, b.s + b.n) - greatest(a.s, b.s) AS BIGINT) AS overlap_minutes, a.loc_id = b.loc_id AS same_place
FROM outings a JOIN outings b USING (observer_id)
WHERE a.sampling_event_id < b.sampling_event_id AND least(a.s + a.n, b.s + b.n) > greatest(a.s, b.s)
"""
