"""Jobs that turn the raw checklist table into labelled, split examples.

Each job takes the folder of landing tables and returns a DataFrame.  The
``*_SQL`` constants state the same results as DuckDB queries over tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import prepare as P
from plumage.operators import sampling as S
from plumage.plans import duck
from plumage.sources.tables import checklist_lines, read_for_fitting
from plumage.sources.workspace import new_folder
from plumage.spec import DEFAULT_TARGET, FEATURES, FeatureSpec


def _lines(spark, tables_dir):
    return checklist_lines(spark, tables_dir)


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scan_delimited(_lines(spark, tables_dir))


SCAN_DELIMITED_SQL = f"""
SELECT line_id, source_file, line_no, len(f) AS n_fields, f AS fields
FROM (SELECT *, {duck.split('line')} AS f FROM checklist_lines)
"""


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drop_header_rows(_lines(spark, tables_dir))


DROP_HEADER_ROWS_SQL = f"""
SELECT line_id, source_file, line_no FROM checklist_lines WHERE NOT ({duck.is_header('line')})
"""


def drop_unlabeled_rows(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return P.drop_unlabeled_rows(_lines(spark, tables_dir), FeatureSpec(target))


DROP_UNLABELED_ROWS_SQL = f"""
WITH {duck.classified()}
SELECT line_id, sampling_event_id, target FROM cls
WHERE long_enough AND target NOT IN ('?', 'X')
"""


def binarize_label(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return P.binarize_label(_lines(spark, tables_dir), FeatureSpec(target))


BINARIZE_LABEL_SQL = f"""
WITH {duck.classified()}
SELECT line_id, sampling_event_id, label FROM cls
WHERE long_enough AND target_state = 'integer'
"""


def select_features(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return P.select_features(_lines(spark, tables_dir), FeatureSpec(target))


SELECT_FEATURES_SQL = f"""
WITH {duck.classified()}
SELECT line_id, {', '.join(f'raw_{n} AS {n}' for _, n in FEATURES)} FROM cls WHERE long_enough
"""


def impute_sentinels(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return P.impute_sentinels(_lines(spark, tables_dir), FeatureSpec(target))


IMPUTE_SENTINELS_SQL = f"""
WITH {duck.classified()}
SELECT line_id, {', '.join(n for _, n in FEATURES)} FROM cls WHERE long_enough AND features_ok
"""


def write_examples(spark: SparkSession, examples: DataFrame, folder: str | None = None) -> DataFrame:
    """Write examples as a reusable Parquet table and return it read back.

    Reading the written table cuts the lineage back to the raw text, so model
    fits and retries start from compact rows instead of re-splitting lines.
    """
    folder = folder or new_folder(spark, "examples")
    examples.write.mode("errorifexists").parquet(folder)
    return read_for_fitting(spark, folder)


def assemble_examples(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, folder: str | None = None
) -> DataFrame:
    examples = P.assemble_examples(_lines(spark, tables_dir), FeatureSpec(target))
    return write_examples(spark, examples, folder)


ASSEMBLE_EXAMPLES_SQL = f"""
WITH {duck.classified()}
SELECT line_id, sampling_event_id, label, [{', '.join(n for _, n in FEATURES)}] AS features
FROM examples
"""


def validate_checklist_lines(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return P.validate_lines(_lines(spark, tables_dir), FeatureSpec(target))


_FIRST_BAD = "COALESCE(" + ", ".join(
    f"CASE WHEN NOT {duck.feature_ok('raw_' + n)} THEN {p} END" for p, n in FEATURES
) + ")"
_FIRST_BAD_VALUE = "COALESCE(" + ", ".join(
    f"CASE WHEN NOT {duck.feature_ok('raw_' + n)} THEN raw_{n} END" for _, n in FEATURES
) + ")"

VALIDATE_CHECKLIST_LINES_SQL = f"""
WITH {duck.classified()},
bad AS (
  SELECT line_id, source_file, line_no,
    CASE WHEN NOT long_enough THEN 'short'
         WHEN target_state = 'invalid' THEN 'bad_target'
         WHEN NOT features_ok THEN 'bad_feature' END AS reason,
    {_FIRST_BAD} AS bad_position, {_FIRST_BAD_VALUE} AS bad_value, target_raw
  FROM cls
)
SELECT line_id, source_file, line_no, 'blank' AS reason, NULL::INTEGER AS position, NULL::VARCHAR AS value
FROM checklist_lines WHERE line = ''
UNION ALL
SELECT line_id, source_file, line_no, reason,
  CAST(CASE reason WHEN 'bad_target' THEN {DEFAULT_TARGET} WHEN 'bad_feature' THEN bad_position END AS INTEGER),
  CASE reason WHEN 'bad_target' THEN target_raw WHEN 'bad_feature' THEN bad_value END
FROM bad WHERE reason IS NOT NULL
"""


def declare_categoricals(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    spec = FeatureSpec(target)
    return P.declare_categoricals(P.impute_sentinels(_lines(spark, tables_dir), spec), spec)


DECLARE_CATEGORICALS_SQL = f"""
WITH {duck.classified()},
imp AS (SELECT * FROM cls WHERE long_enough AND features_ok)
""" + "UNION ALL".join(
    f"""
SELECT '{n}' AS feature, {slot} AS slot, {arity} AS arity, min({n}) AS min_value, max({n}) AS max_value,
  count(*) FILTER (WHERE {n} <> floor({n}) OR {n} < 0 OR {n} > {arity - 1}) AS out_of_range,
  count(*) AS rows
FROM imp
"""
    for n, slot, arity in (("month", 2, 13), ("day", 3, 367), ("bcr", 9, 38), ("omernik_l3_ecoregion", 10, 121))
)


def _examples(spark, tables_dir, target=DEFAULT_TARGET):
    return P.assemble_examples(_lines(spark, tables_dir), FeatureSpec(target))


def split_train_validation(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return S.split_train_validation(_examples(spark, tables_dir, target))


SPLIT_TRAIN_VALIDATION_SQL = f"""
WITH {duck.classified()}
SELECT line_id, sampling_event_id, {duck.md5_hash('split:42:', 'sampling_event_id')} % 10000 < 8000 AS is_train
FROM examples
"""


def assign_buckets(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return S.assign_buckets(_examples(spark, tables_dir, target))


ASSIGN_BUCKETS_SQL = f"""
WITH {duck.classified()}
SELECT line_id, sampling_event_id, CAST({duck.md5_hash('fold:42:', 'sampling_event_id')} % 4 AS INTEGER) AS bucket
FROM examples
WHERE {duck.md5_hash('split:42:', 'sampling_event_id')} % 10000 < 8000
"""


def leave_one_bucket_out(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    return S.leave_one_bucket_out(_examples(spark, tables_dir, target))


LEAVE_ONE_BUCKET_OUT_SQL = f"""
WITH {duck.classified()},
b AS (
  SELECT line_id, label, CAST({duck.md5_hash('fold:42:', 'sampling_event_id')} % 4 AS INTEGER) AS bucket
  FROM examples WHERE {duck.md5_hash('split:42:', 'sampling_event_id')} % 10000 < 8000
),
m(model, k) AS (VALUES ('decision_tree', 0), ('random_forest', 1), ('gradient_boosting', 2), ('logistic_regression', 3))
SELECT m.model, b.line_id, b.bucket, b.label FROM b JOIN m ON b.bucket <> m.k
"""
