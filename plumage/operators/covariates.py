"""Rebuilding joined records from separately delivered block files.

A checklist arrives as three files: the 953 checklist fields, the 63 core
covariates and the 641 extended covariates, each covariate line keyed by
(SAMPLING_EVENT_ID, LOC_ID).  The blocks are joined on that key with hash
joins partitioned by both key parts, so a location holding a large share of
the checklists still spreads over many tasks through its distinct event ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.text import strip_trailing_empty
from plumage.operators.prepare import is_header
from plumage.spec import CHECKLIST_FIELDS, CORE_FIELDS, EXTENDED_FIELDS

BLOCKS = (
    ("checklists", "checklists.csv", CHECKLIST_FIELDS),
    ("core-covariates", "core-covariates.csv", CORE_FIELDS),
    ("extended-covariates", "extended-covariates.csv", EXTENDED_FIELDS),
)


def block_of(source_file: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, suffix, _ in reversed(BLOCKS):
        out = F.when(source_file.endswith(suffix), name).otherwise(out)
    return out


def block_records(block_lines: DataFrame) -> DataFrame:
    """Data lines of the block files with their block and key.

    Line 0 of each file, header lines and blank lines are dropped.
    """
    key = F.split("line", ",", 3)
    return block_lines.where(
        (F.col("line_no") != 0) & ~is_header("line") & (F.col("line") != "")
    ).select(
        "line_id", "source_file", "line_no",
        block_of(F.col("source_file")).alias("block"),
        F.get(key, 0).alias("k0"),
        F.get(key, 1).alias("k1"),
        "line",
    )


def _fixed_width(line: Column, n: int, filler: str = "") -> Column:
    """Exactly ``n`` comma-separated fields of ``line``, padded with ``filler``.

    Empty fields beyond the last are left off; a value there fails the job
    rather than being lost.

    A NULL line gives ``n`` empty fields.  A line that already has ``n``
    fields (the usual case) is kept as it is; only the others are split and
    rebuilt.
    """
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    parts = F.split(line, ",", -1)
    padded = F.concat(parts, F.array_repeat(F.lit(filler), F.greatest(F.lit(0), F.lit(n) - F.size(parts))))
    return (
        F.when(line.isNull(), F.lit(",".join([filler] * n)))
        .when(commas == n - 1, line)
        .when(F.array_join(F.slice(padded, n + 1, F.greatest(F.lit(1), F.size(padded))), "") != "", F.raise_error(F.concat(F.lit(f"more than {n} fields: "), F.left(line, F.lit(80)))))
        .otherwise(F.array_join(F.slice(padded, 1, n), ","))
    )


class ConflictingCovariates(ValueError):
    """Two different covariate lines share one key."""


def distinct_covariates(records: DataFrame, block: str) -> DataFrame:
    """One line per key of a covariate block; exact repeats collapse.

    The grouping leaves the lines dealt out by key, as the join wants them.
    """
    return records.where(F.col("block") == block).groupBy("k0", "k1").agg(F.first("line").alias("line"))


def check_conflicts(records: DataFrame) -> None:
    conflicts = (
        records.where(F.col("block") != "checklists")
        .select("block", "k0", "k1", F.md5("line").alias("text"))
        .groupBy("block", "k0", "k1").agg(F.min("text").alias("one"), F.max("text").alias("other"))
        .where("one <> other")
        .limit(5)
        .collect()
    )
    if conflicts:
        keys = ", ".join(f"{r['block']}:{r['k0']},{r['k1']}" for r in conflicts)
        raise ConflictingCovariates(f"different covariate lines share a key: {keys}")


def join_covariates(block_lines: DataFrame, check: bool = True) -> DataFrame:
    """One 1,657-field record per checklist line, with flags for each covariate side."""
    return joined_records(block_lines, check).drop("line_id")


def joined_records(block_lines: DataFrame, check: bool = True, filler: str = "") -> DataFrame:
    """``join_covariates`` with the checklist line's ``line_id`` in front.

    ``filler`` stands for every field that a line lacks; if it isn't empty, empty
    fields at a line's end count as lacking.
    """
    records = block_records(block_lines)
    if check:
        check_conflicts(records)
    checklists = records.where(F.col("block") == "checklists").select("line_id", "k0", "k1", F.col("line").alias("c"))
    core = distinct_covariates(records, "core-covariates").withColumnRenamed("line", "core")
    ext = distinct_covariates(records, "extended-covariates").withColumnRenamed("line", "ext")
    joined = checklists.join(core, ["k0", "k1"], "left").join(ext, ["k0", "k1"], "left")
    given = [strip_trailing_empty(c) if filler else F.col(c) for c in ("c", "core", "ext")]
    widths = (CHECKLIST_FIELDS, CORE_FIELDS, EXTENDED_FIELDS)
    line = F.concat_ws(",", *[_fixed_width(side, width, filler) for side, width in zip(given, widths)])
    return joined.select(
        "line_id",
        F.col("k0").alias("sampling_event_id"),
        F.col("k1").alias("loc_id"),
        F.col("core").isNotNull().alias("has_core"),
        F.col("ext").isNotNull().alias("has_extended"),
        line.alias("line"),
    )


def covariate_join_report(block_lines: DataFrame) -> DataFrame:
    """Per covariate block: lines, keys, repeats, conflicts, orphans and missing lines."""
    records = block_records(block_lines)
    cov = records.where(F.col("block") != "checklists")
    texts = cov.groupBy("block", "k0", "k1", "line").agg(F.count(F.lit(1)).alias("n"))
    per_key = texts.groupBy("block", "k0", "k1").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("texts")
    )
    checklist_keys = records.where(F.col("block") == "checklists").groupBy("k0", "k1").agg(
        F.count(F.lit(1)).alias("checklist_lines")
    )
    keyed = per_key.join(checklist_keys, ["k0", "k1"], "left")
    stats = keyed.groupBy("block").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("lines") - F.sum("texts")).alias("repeated"),
        F.count_if(F.col("texts") >= 2).alias("conflicting"),
        F.count_if(F.col("checklist_lines").isNull()).alias("orphan"),
        F.sum(F.coalesce("checklist_lines", F.lit(0))).alias("matched_checklist_lines"),
    )
    total = checklist_keys.agg(F.sum("checklist_lines")).scalar()
    blocks = F.array(*[F.lit(b) for b, _, _ in BLOCKS[1:]])
    all_blocks = stats.sparkSession.range(1).select(F.explode(blocks).alias("block"))
    zero = F.lit(0).cast("bigint")
    return all_blocks.join(stats, "block", "left").select(
        "block",
        F.coalesce(F.col("lines").cast("bigint"), zero).alias("lines"),
        F.coalesce("keys", zero).alias("keys"),
        F.coalesce(F.col("repeated").cast("bigint"), zero).alias("repeated"),
        F.coalesce("conflicting", zero).alias("conflicting"),
        F.coalesce("orphan", zero).alias("orphan"),
        (F.coalesce(total, zero) - F.coalesce(F.col("matched_checklist_lines").cast("bigint"), zero)).alias("missing"),
    )
