"""Data-quality report jobs over the checklist table and the field dictionary.

The ``*_SQL`` constants state the exact reports as DuckDB queries over the
tables registered under their own names.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import prepare as P
from plumage.operators import profiling as R
from plumage.plans import duck
from plumage.sources.tables import (
    FIELD_DICTIONARY,
    checklist_lines,
    read_table,
)
from plumage.spec import DEFAULT_TARGET, FEATURES, SPECIES_FIRST, SPECIES_LAST, FeatureSpec


def _dictionary(spark, tables_dir):
    return read_table(spark, tables_dir, FIELD_DICTIONARY)


def label_balance(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return R.label_balance(checklist_lines(spark, tables_dir, "line_id", "line"), FeatureSpec(target))


_DATA = f"""
data AS (
  SELECT line_id, source_file, line, {duck.split('line')} AS f FROM checklist_lines
  WHERE line <> '' AND NOT ({duck.is_header('line')})
)"""


def _count_class(tok: str) -> str:
    return (
        f"CASE WHEN {tok} = '?' THEN 'question' WHEN {tok} = 'X' THEN 'x' "
        f"WHEN regexp_matches({tok}, {duck.POSITIVE_RE}) THEN 'present' "
        f"WHEN regexp_matches({tok}, {duck.INTEGER_RE}) THEN 'absent' ELSE 'invalid' END"
    )


LABEL_BALANCE_SQL = f"""
WITH {_DATA},
c AS (SELECT CASE WHEN len(f) < {DEFAULT_TARGET + 1} THEN 'short' ELSE {_count_class(duck.trim(f'f[{DEFAULT_TARGET + 1}]'))} END AS cls FROM data),
k(class) AS (VALUES ('short'), ('question'), ('x'), ('absent'), ('present'), ('invalid'))
SELECT k.class, count(c.cls) AS rows, count(c.cls) / (SELECT count(*) FROM data) AS share
FROM k LEFT JOIN c ON c.cls = k.class GROUP BY k.class
"""


def species_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.species_prevalence(checklist_lines(spark, tables_dir, "line_id", "line"), _dictionary(spark, tables_dir))


SPECIES_PREVALENCE_SQL = f"""
WITH {_DATA},
tok AS (
  SELECT pos, {_count_class(duck.trim('f[pos + 1]'))} AS cls
  FROM (SELECT f, unnest(range({SPECIES_FIRST}, least(len(f), {SPECIES_LAST + 1}))) AS pos FROM data)
),
c AS (
  SELECT CAST(pos AS INTEGER) AS position,
    count(*) FILTER (WHERE cls = 'present') AS present, count(*) FILTER (WHERE cls = 'absent') AS absent,
    count(*) FILTER (WHERE cls = 'question') AS question, count(*) FILTER (WHERE cls = 'x') AS x,
    count(*) FILTER (WHERE cls = 'invalid') AS invalid
  FROM tok GROUP BY pos
)
SELECT p.position, d.name AS species, coalesce(present, 0) AS present, coalesce(absent, 0) AS absent,
  coalesce(question, 0) AS question, coalesce(x, 0) AS x, coalesce(invalid, 0) AS invalid,
  CASE WHEN present + absent > 0 THEN present / (present + absent) END AS positive_share
FROM (SELECT CAST(unnest(range({SPECIES_FIRST}, {SPECIES_LAST + 1})) AS INTEGER) AS position) p
LEFT JOIN c ON c.position = p.position LEFT JOIN field_dictionary d ON d.position = p.position
"""


def approx_species_prevalence(spark: SparkSession, tables_dir: str, fraction: float = 1.0) -> DataFrame:
    """Species counts for a quick survey.

    Every line is counted, which keeps rare species within the allowed error
    at any table size.  A caller that accepts larger errors for rare species
    can ask for a hash sample of the lines with ``fraction``.
    """
    lines = checklist_lines(spark, tables_dir, "line_id", "line")
    return R.approx_species_prevalence(lines, _dictionary(spark, tables_dir), fraction)


def sentinel_profile(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return R.sentinel_profile(
        checklist_lines(spark, tables_dir, "line_id", "line"), _dictionary(spark, tables_dir), FeatureSpec(target)
    )


_POSITIONS = sorted([p for p, _ in FEATURES] + [DEFAULT_TARGET])

SENTINEL_PROFILE_SQL = f"""
WITH {_DATA},
t AS (
  SELECT pos, f[pos + 1] AS raw, {duck.trim('f[pos + 1]')} AS tok
  FROM data, (SELECT unnest([{', '.join(map(str, _POSITIONS))}]) AS pos)
),
c AS (
  SELECT CAST(pos AS INTEGER) AS position,
    count(*) FILTER (WHERE raw IS NOT NULL AND regexp_matches(tok, {duck.DECIMAL_RE})) AS numeric,
    count(*) FILTER (WHERE raw IS NOT NULL AND tok = '?') AS question,
    count(*) FILTER (WHERE raw IS NOT NULL AND tok = 'X') AS x,
    count(*) FILTER (WHERE raw IS NOT NULL AND tok IN ('?', 'X') AND tok <> raw) AS padded,
    count(*) FILTER (WHERE raw IS NULL) AS absent,
    count(*) FILTER (WHERE raw IS NOT NULL AND NOT regexp_matches(tok, {duck.DECIMAL_RE}) AND tok NOT IN ('?', 'X')) AS invalid
  FROM t GROUP BY pos
)
SELECT c.position, d.name, numeric, question, x, padded, absent, invalid
FROM c LEFT JOIN field_dictionary d ON d.position = c.position
"""


def feature_summary(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    spec = FeatureSpec(target)
    return R.feature_summary(P.assemble_examples(checklist_lines(spark, tables_dir), spec), spec)


FEATURE_SUMMARY_SQL = f"""
WITH {duck.classified()}
""" + "UNION ALL".join(
    f"""
SELECT {slot} AS slot, '{n}' AS feature, count(*) AS rows, min({n}) AS min_value, max({n}) AS max_value,
  avg({n}) AS mean_value, count(*) FILTER (WHERE {n} = 0.0) AS zeros
FROM examples
"""
    for slot, (_, n) in enumerate(FEATURES)
)


def line_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.line_shape_report(checklist_lines(spark, tables_dir, "line_id", "source_file", "line"))


LINE_SHAPE_REPORT_SQL = f"""
SELECT CASE WHEN contains(source_file, '/unlabeled/') THEN 'unlabeled' ELSE 'labeled' END AS folder,
  CASE WHEN {duck.is_header('line')} THEN 'header' WHEN line = '' THEN 'blank'
       ELSE CAST(len({duck.split('line')}) AS VARCHAR) END AS shape,
  count(*) AS rows, count(DISTINCT line) AS distinct_texts
FROM checklist_lines GROUP BY ALL
"""


def dictionary_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dictionary_duplicate_names(_dictionary(spark, tables_dir))


DICTIONARY_DUPLICATE_NAMES_SQL = """
SELECT name, list(CAST(position AS INTEGER) ORDER BY position) AS positions, list(block ORDER BY position) AS blocks
FROM field_dictionary GROUP BY name HAVING count(*) >= 2
"""


def resolve_target_species(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Positions of the requested species names; by default every species name."""
    dictionary = _dictionary(spark, tables_dir)
    if names is None:
        requested = dictionary.where(F.col("position").between(SPECIES_FIRST, SPECIES_LAST)).select("name")
    else:
        requested = spark.createDataFrame([(n,) for n in names], "name string")
    return R.resolve_target_species(requested, dictionary)


RESOLVE_TARGET_SPECIES_SQL = f"""
WITH req AS (SELECT DISTINCT name FROM field_dictionary WHERE position BETWEEN {SPECIES_FIRST} AND {SPECIES_LAST}),
per AS (
  SELECT name, count(*) FILTER (WHERE position BETWEEN {SPECIES_FIRST} AND {SPECIES_LAST}) AS n_species,
         count(*) FILTER (WHERE position NOT BETWEEN {SPECIES_FIRST} AND {SPECIES_LAST}) AS n_other,
         min(position) FILTER (WHERE position BETWEEN {SPECIES_FIRST} AND {SPECIES_LAST}) AS sp
  FROM field_dictionary GROUP BY name
)
SELECT r.name, CAST(CASE WHEN n_species = 1 THEN sp END AS INTEGER) AS position,
  CASE WHEN n_species = 1 THEN 'ok' WHEN n_species >= 2 THEN 'ambiguous'
       WHEN coalesce(n_other, 0) > 0 THEN 'not_species' ELSE 'unknown' END AS status
FROM req r LEFT JOIN per USING (name)
"""
