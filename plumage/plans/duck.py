"""SQL fragments for the DuckDB statements that test the Spark jobs.

DuckDB lists are 1-based, so field ``p`` of a split line is ``f[p + 1]``.
The fragments restate the record rules independently of the Spark code:
trailing empty fields dropped, trimming of spaces and control characters,
decimal and integer tokens.
"""

from __future__ import annotations

from plumage.spec import FEATURES, HEADER_TOKEN

DECIMAL_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
INTEGER_RE = r"'^[+-]?[0-9]+$'"
POSITIVE_RE = r"'^\+?0*[1-9][0-9]*$'"


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split(x: str) -> str:
    return f"CASE WHEN rtrim({x}, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({x}, ','), ',') END"


def is_header(x: str) -> str:
    return f"split_part({x}, ',', 1) = '{HEADER_TOKEN}'"


def imputed(raw: str) -> str:
    t = trim(raw)
    return (
        f"CASE WHEN {raw} IS NULL OR {t} IN ('?', 'X') THEN 0.0 "
        f"WHEN regexp_matches({t}, {DECIMAL_RE}) THEN CAST({t} AS DOUBLE) END"
    )


def feature_ok(raw: str) -> str:
    t = trim(raw)
    return f"({raw} IS NULL OR {t} IN ('?', 'X') OR regexp_matches({t}, {DECIMAL_RE}))"


def classified(target: int = 26) -> str:
    """CTEs ``data`` (data lines with fields) and ``cls`` (one row per data line)."""
    raws = ",\n    ".join(f"f[{p + 1}] AS raw_{n}" for p, n in FEATURES)
    vals = ",\n    ".join(f"{imputed('raw_' + n)} AS {n}" for _, n in FEATURES)
    oks = " AND ".join(feature_ok("raw_" + n) for _, n in FEATURES)
    tt = trim(f"f[{target + 1}]")
    return f"""
data AS (
  SELECT line_id, source_file, line_no, line, {split('line')} AS f
  FROM checklist_lines
  WHERE line <> '' AND NOT ({is_header('line')})
),
cls AS (
  SELECT line_id, source_file, line_no, f[1] AS sampling_event_id,
    len(f) >= {target + 1} AS long_enough,
    f[{target + 1}] AS target_raw,
    {tt} AS target,
    CASE WHEN {tt} = '?' THEN 'question' WHEN {tt} = 'X' THEN 'x'
         WHEN regexp_matches({tt}, {INTEGER_RE}) THEN 'integer' ELSE 'invalid' END AS target_state,
    CASE WHEN regexp_matches({tt}, {POSITIVE_RE}) THEN 1.0 ELSE 0.0 END AS label,
    {raws},
    {vals},
    ({oks}) AS features_ok
  FROM data
),
examples AS (
  SELECT * FROM cls WHERE long_enough AND target_state = 'integer' AND features_ok
)"""


def md5_hash(prefix: str, x: str) -> str:
    return f"CAST('0x' || substr(md5('{prefix}' || {x}), 1, 8) AS BIGINT)"
