"""Reports that compare distributions: which columns tell presences apart, and how far a delivery has drifted.

The ``*_SQL`` constants state the same results as DuckDB queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import covariates as C
from plumage.operators import distributions as D
from plumage.operators import prepare as P
from plumage.operators import sampling as S
from plumage.plans import duck
from plumage.plans.covariates import JOIN_COVARIATES_SQL
from plumage.sources.tables import BLOCK_LINES, FIELD_DICTIONARY, checklist_lines, read_table
from plumage.spec import DEFAULT_TARGET, FEATURES, FeatureSpec


def covariate_screen(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Numeric columns ranked by how well they separate presences of a species from absences."""
    lines = checklist_lines(spark, tables_dir, "line")
    return D.covariate_screen(lines, read_table(spark, tables_dir, FIELD_DICTIONARY), FeatureSpec(target))


# The share of ordered pairs follows from the sum of the presences' ranks.
COVARIATE_SCREEN_SQL = f"""
WITH {duck.classified()},
columns AS (SELECT CAST(position AS INTEGER) AS position, name FROM field_dictionary WHERE position NOT BETWEEN 19 AND 952 AND spec <> 'string'),
texts AS (
  SELECT position, label, {duck.trim('f[position + 1]')} AS t
  FROM cls JOIN data USING (line_id) CROSS JOIN columns WHERE long_enough AND target_state = 'integer'
),
v AS (SELECT position, label, CAST(t AS DOUBLE) AS v FROM texts WHERE regexp_matches(t, {duck.DECIMAL_RE})),
ranked AS (
  SELECT position, label, rank() OVER (PARTITION BY position ORDER BY v) + (count(*) OVER (PARTITION BY position, v) - 1) / 2 AS r FROM v
),
sums AS (
  SELECT position, count(*) FILTER (WHERE label = 1) AS present, count(*) FILTER (WHERE label = 0) AS absent, sum(r) FILTER (WHERE label = 1) AS ranks
  FROM ranked GROUP BY position
),
s AS (
  SELECT position, name, coalesce(present, 0) AS present, coalesce(absent, 0) AS absent,
    CASE WHEN present > 0 AND absent > 0 THEN (ranks - present * (present + 1) / 2) / (present * absent) END AS separation
  FROM columns LEFT JOIN sums USING (position)
)
SELECT *, round(abs(separation - 0.5), 6) AS strength,
  CAST(row_number() OVER (ORDER BY round(abs(separation - 0.5), 6) DESC NULLS LAST, position) AS INTEGER) AS rank
FROM s
"""


def delivery_drift(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """How far the features of the delivered block files are from those that models are trained on."""
    spec = FeatureSpec(target)
    features = F.array(*spec.names).alias("features")
    usable = P.usable_examples(P.classify_lines(checklist_lines(spark, tables_dir), spec), spec)
    trained = S.with_split(usable).where("is_train").select(features)
    records = C.joined_records(read_table(spark, tables_dir, BLOCK_LINES), filler=spec.markers[0])
    delivered = P.classify_lines(records.select("line_id", "line"), spec).where("features_ok").select(features)
    return D.drift(trained, delivered, spec.names)


_SLOTS = ", ".join(f"({slot}, '{name}')" for slot, (_, name) in enumerate(FEATURES))
_DELIVERED = ", ".join(duck.imputed(f"nullif(g[{position + 1}], '')") for position, _ in FEATURES)
_DELIVERED_OK = " AND ".join(duck.feature_ok(f"nullif(g[{position + 1}], '')") for position, _ in FEATURES)

DELIVERY_DRIFT_SQL = f"""
WITH {duck.classified()},
joined AS ({JOIN_COVARIATES_SQL}),
parts AS (SELECT string_split(line, ',') AS g FROM joined),
v AS (
  SELECT unnest(range(16)) AS slot, unnest([{', '.join(name for _, name in FEATURES)}]) AS v, true AS trained
  FROM examples WHERE {duck.md5_hash('split:42:', 'sampling_event_id')} % 10000 < 8000
  UNION ALL
  SELECT unnest(range(16)), unnest([{_DELIVERED}]), false FROM parts WHERE {_DELIVERED_OK}
),
n AS (
  SELECT slot, count(*) FILTER (WHERE trained) AS training_rows, count(*) FILTER (WHERE NOT trained) AS delivered_rows,
    min(v) FILTER (WHERE trained) AS low, max(v) FILTER (WHERE trained) AS high FROM v GROUP BY slot
),
shares AS (
  SELECT slot, count(*) FILTER (WHERE trained) OVER w / training_rows AS t, count(*) FILTER (WHERE NOT trained) OVER w / delivered_rows AS d,
    NOT trained AND (v < low OR v > high) AS beyond
  FROM v JOIN n USING (slot) WINDOW w AS (PARTITION BY slot ORDER BY v)
)
SELECT CAST(s.slot AS INTEGER) AS slot, s.feature, training_rows, delivered_rows, max(abs(t - d)) AS gap, count(*) FILTER (WHERE beyond) AS outside
FROM (VALUES {_SLOTS}) s(slot, feature) JOIN n ON n.slot = s.slot JOIN shares ON shares.slot = s.slot GROUP BY ALL
"""
