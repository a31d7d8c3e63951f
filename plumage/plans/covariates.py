"""Jobs over the separately delivered block files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import covariates as C
from plumage.plans import duck
from plumage.sources.tables import BLOCK_LINES, read_table
from plumage.sources.workspace import new_folder


def join_covariates(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the joined records and write them as a table; return it read back."""
    joined = C.join_covariates(read_table(spark, tables_dir, BLOCK_LINES))
    folder = folder or new_folder(spark, "joined-checklists")
    joined.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


_RECORDS = f"""
rec AS (
  SELECT CASE WHEN suffix(source_file, 'extended-covariates.csv') THEN 'extended-covariates'
              WHEN suffix(source_file, 'core-covariates.csv') THEN 'core-covariates'
              WHEN suffix(source_file, 'checklists.csv') THEN 'checklists' END AS block,
    string_split(line, ',')[1] AS k0, string_split(line, ',')[2] AS k1, line
  FROM block_lines WHERE line_no <> 0 AND line <> '' AND NOT ({duck.is_header('line')})
)"""


def _width(col: str, n: int) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN repeat(',', {n - 1}) ELSE array_to_string("
        f"(string_split({col}, ',') || list_transform(range(greatest(0, {n} - len(string_split({col}, ',')))), lambda x: ''))[1:{n}], ',') END"
    )


JOIN_COVARIATES_SQL = f"""
WITH {_RECORDS},
c AS (SELECT k0, k1, line FROM rec WHERE block = 'checklists'),
core AS (SELECT DISTINCT k0, k1, line FROM rec WHERE block = 'core-covariates'),
ext AS (SELECT DISTINCT k0, k1, line FROM rec WHERE block = 'extended-covariates')
SELECT c.k0 AS sampling_event_id, c.k1 AS loc_id, core.line IS NOT NULL AS has_core, ext.line IS NOT NULL AS has_extended,
  {_width('c.line', 953)} || ',' || {_width('core.line', 63)} || ',' || {_width('ext.line', 641)} AS line
FROM c LEFT JOIN core ON c.k0 = core.k0 AND c.k1 = core.k1 LEFT JOIN ext ON c.k0 = ext.k0 AND c.k1 = ext.k1
"""


def covariate_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.covariate_join_report(read_table(spark, tables_dir, BLOCK_LINES))


COVARIATE_JOIN_REPORT_SQL = f"""
WITH {_RECORDS},
ck AS (SELECT k0, k1, count(*) AS n FROM rec WHERE block = 'checklists' GROUP BY ALL),
cov AS (SELECT * FROM rec WHERE block <> 'checklists'),
per_key AS (SELECT block, k0, k1, count(*) AS lines, count(DISTINCT line) AS texts FROM cov GROUP BY ALL),
b(block) AS (VALUES ('core-covariates'), ('extended-covariates'))
SELECT b.block,
  coalesce((SELECT sum(lines) FROM per_key p WHERE p.block = b.block), 0)::BIGINT AS lines,
  (SELECT count(*) FROM per_key p WHERE p.block = b.block) AS keys,
  coalesce((SELECT sum(lines - texts) FROM per_key p WHERE p.block = b.block), 0)::BIGINT AS repeated,
  (SELECT count(*) FROM per_key p WHERE p.block = b.block AND texts >= 2) AS conflicting,
  (SELECT count(*) FROM per_key p WHERE p.block = b.block AND NOT EXISTS (SELECT 1 FROM ck WHERE ck.k0 = p.k0 AND ck.k1 = p.k1)) AS orphan,
  coalesce((SELECT sum(n) FROM ck WHERE NOT EXISTS (SELECT 1 FROM per_key p WHERE p.block = b.block AND p.k0 = ck.k0 AND p.k1 = ck.k1)), 0)::BIGINT AS missing
FROM b
"""
