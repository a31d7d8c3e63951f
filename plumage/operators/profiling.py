"""Data-quality reports run before training.

Each report is one scan plus one aggregate.  Per-position reports turn a line
into one row per position with a generator and group by position, so tasks
combine their counts map-side and the shuffle carries only a few rows per
position, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.text import (
    field_count,
    is_decimal,
    is_integer,
    is_positive_integer,
    split_fields,
    trim_control,
)
from plumage.operators.prepare import is_data_line, with_fields
from plumage.spec import SPECIES_FIRST, SPECIES_LAST, FeatureSpec

COUNT_CLASSES = ("short", "question", "x", "absent", "present", "invalid")


def count_class(token: Column, markers=("?", "X")) -> Column:
    """Class of a trimmed count token: question, x, absent, present or invalid.

    The common tokens are tested first, so most fields never reach a regex.
    """
    q, x = markers
    return (
        F.when(token == "0", "absent")
        .when(token == q, "question")
        .when(token == x, "x")
        .when(is_positive_integer(token), "present")
        .when(is_integer(token), "absent")
        .otherwise("invalid")
    )


def label_balance(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Data lines by class of the target token, zero counts included."""
    t = spec.target
    data = lines.where(is_data_line("line", spec.header_token))
    fields = split_fields("line", t + 2)
    cls = data.select(
        F.when(F.size(fields) < t + 1, "short")
        .otherwise(count_class(trim_control(F.get(fields, t)), spec.markers))
        .alias("cls")
    )
    wide = cls.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("cls") == c).alias(c) for c in COUNT_CLASSES],
    )
    rows = [
        F.struct(
            F.lit(c).alias("class"),
            F.col(c).alias("rows"),
            F.try_divide(F.col(c).cast("double"), F.col("total").cast("double")).alias("share"),
        )
        for c in COUNT_CLASSES
    ]
    return wide.select(F.inline(F.array(*rows)))


def _species_counts(lines: DataFrame, first: int, last: int, markers) -> DataFrame:
    data = lines.where(is_data_line("line"))
    fields = F.slice(split_fields("line", last + 2), first + 1, last - first + 1)
    # Nearly all counts are 0.  They are left out before anything is classified and follow from how many
    # lines reach a position; for that, a NULL marks the end of each line.
    tokens = data.select(F.posexplode(F.concat(fields, F.array(F.lit(None).cast("string")))).alias("i", "tok"))
    counted = tokens.where("tok IS NULL OR tok <> '0'").select(
        (F.col("i") + first).cast("int").alias("position"),
        F.when(F.col("tok").isNull(), "ended").otherwise(count_class(trim_control(F.col("tok")), markers)).alias("cls"),
    ).groupBy("position").pivot("cls", ["present", "question", "x", "invalid", "ended"]).count()
    # Positions that no line reaches have a row of zeros.
    positions = lines.sparkSession.range(first, last + 2, numPartitions=1).select(F.col("id").cast("int").alias("position"))
    found = positions.join(F.broadcast(counted), "position", "left").na.fill(0)
    beyond = Window.orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, -1)
    other = F.col("present") + F.col("question") + F.col("x") + F.col("invalid")
    absent = F.coalesce(F.sum("ended").over(beyond), F.lit(0)) - other
    return found.select("position", "present", absent.alias("absent"), "question", "x", "invalid").where(F.col("position") <= last)


def _with_species_names(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    # The dictionary has one row per field position (1,657, fixed), so it is
    # broadcast to the aggregated counts.
    names = dictionary.select(F.col("position").cast("int").alias("position"), F.col("name").alias("species"))
    present_absent = F.col("present") + F.col("absent")
    return counts.join(F.broadcast(names), "position", "left").select(
        "position", "species", "present", "absent", "question", "x", "invalid",
        F.when(present_absent > 0, F.col("present") / present_absent).alias("positive_share"),
    )


def species_prevalence(
    lines: DataFrame, dictionary: DataFrame, first: int = SPECIES_FIRST, last: int = SPECIES_LAST, markers=("?", "X")
) -> DataFrame:
    """For every species position: present, absent, question, x and invalid counts."""
    return _with_species_names(_species_counts(lines, first, last, markers), dictionary)


def approx_species_prevalence(
    lines: DataFrame,
    dictionary: DataFrame,
    sample_fraction: float,
    seed: int = 42,
    first: int = SPECIES_FIRST,
    last: int = SPECIES_LAST,
    markers=("?", "X"),
) -> DataFrame:
    """``species_prevalence`` estimated from a hash sample of the lines.

    A line is kept when a seeded hash of its ``line_id`` falls below the
    fraction, so the estimate does not depend on line order or partitioning.
    Counts are scaled back by the fraction; a count ``c`` has a relative
    standard error of about ``1 / sqrt(c * fraction)``.
    """
    if not 0 < sample_fraction <= 1:
        raise ValueError("sample_fraction must be in (0, 1]")
    if sample_fraction < 1:
        u = F.pmod(F.xxhash64(F.lit(seed), "line_id"), F.lit(2**31)) / F.lit(float(2**31))
        lines = lines.where(u < sample_fraction)
    counts = _species_counts(lines, first, last, markers)
    scaled = counts.select(
        "position",
        *[
            F.round(F.col(c) / F.lit(sample_fraction)).cast("bigint").alias(c)
            for c in ("present", "absent", "question", "x", "invalid")
        ],
    )
    return _with_species_names(scaled, dictionary)


def sentinel_profile(lines: DataFrame, dictionary: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Per feature and target position: numbers, markers, padded markers, absent fields, garbage."""
    positions = sorted(set(spec.positions + [spec.target]))
    data = with_fields(lines.where(is_data_line("line", spec.header_token)), max(positions) + 2, keep=[])
    pairs = F.array(*[F.struct(F.lit(p).alias("position"), F.get("_fields", p).alias("raw")) for p in positions])
    exploded = data.select(F.inline(pairs))
    tok = trim_control(F.col("raw"))
    q, x = spec.markers
    absent = F.col("raw").isNull()
    counts = exploded.groupBy("position").agg(
        F.count_if(~absent & is_decimal(tok)).alias("numeric"),
        F.count_if(~absent & (tok == q)).alias("question"),
        F.count_if(~absent & (tok == x)).alias("x"),
        F.count_if(~absent & tok.isin(q, x) & (tok != F.col("raw"))).alias("padded"),
        F.count_if(absent).alias("absent"),
        F.count_if(~absent & ~is_decimal(tok) & ~tok.isin(q, x)).alias("invalid"),
    )
    names = dictionary.select(F.col("position").cast("int").alias("position"), "name")
    return counts.join(F.broadcast(names), "position", "left").select(
        "position", "name", "numeric", "question", "x", "padded", "absent", "invalid"
    )


def feature_summary(examples: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows, min, max, mean and zero count of each feature slot of the examples."""
    names = F.array(*[F.lit(n) for n in spec.names])
    exploded = examples.select(F.posexplode("features").alias("slot", "v"))
    return (
        exploded.groupBy(F.col("slot").cast("int").alias("slot"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
            F.avg("v").alias("mean_value"),
            F.count_if(F.col("v") == 0.0).alias("zeros"),
        )
        .select("slot", F.get(names, F.col("slot")).alias("feature"), "rows", "min_value", "max_value", "mean_value", "zeros")
    )


def folder_of(source_file: Column) -> Column:
    return F.when(source_file.contains("/unlabeled/"), "unlabeled").otherwise("labeled")


def line_shape_report(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Lines by folder and shape (header, blank or field count), with distinct texts.

    Distinct texts are counted on a 128-bit digest of each line, so the
    shuffle carries 16 bytes per line instead of the 5 KB record.
    """
    header = F.substring_index("line", ",", 1) == spec.header_token
    shape = (
        F.when(header, "header")
        .when(F.col("line") == "", "blank")
        .otherwise(field_count("line").cast("string"))
    )
    return (
        lines.select(
            folder_of(F.col("source_file")).alias("folder"),
            shape.alias("shape"),
            F.unhex(F.md5("line")).alias("digest"),
        )
        .groupBy("folder", "shape")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("digest").alias("distinct_texts"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def arrival_lag_profile(facts: DataFrame) -> DataFrame:
    """Rows and distinct events by days from observation to arrival, of facts with a date."""
    facts = facts.where(F.col("obs_date").isNotNull())
    lag = F.datediff(utc_date(F.col("received_at")), F.col("obs_date"))
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag == 0, "same_day")
        .when(lag <= 6, "1_6")
        .when(lag <= 29, "7_29")
        .when(lag <= 364, "30_364")
        .otherwise("365_plus")
    )
    return facts.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sampling_event_id").alias("events")
    )


def dictionary_duplicate_names(dictionary: DataFrame) -> DataFrame:
    """Names at two or more positions, with their positions and blocks in position order."""
    return (
        dictionary.groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("position").cast("int").alias("p"), F.col("block").alias("b")))).alias("s"))
        .where(F.size("s") >= 2)
        .select(
            "name",
            F.transform("s", lambda e: e["p"]).alias("positions"),
            F.transform("s", lambda e: e["b"]).alias("blocks"),
        )
    )


def resolve_target_species(
    requested: DataFrame, dictionary: DataFrame, first: int = SPECIES_FIRST, last: int = SPECIES_LAST
) -> DataFrame:
    """Field position of each requested species name, or why there is none."""
    pos = F.col("position")
    is_species = (pos >= first) & (pos <= last)
    per_name = dictionary.groupBy("name").agg(
        F.count_if(is_species).alias("n_species"),
        F.count_if(~is_species).alias("n_other"),
        F.min(F.when(is_species, pos)).cast("int").alias("species_position"),
    )
    req = requested.select("name").distinct()
    j = req.join(per_name, "name", "left")
    n = F.coalesce("n_species", F.lit(0))
    status = (
        F.when(n == 1, "ok")
        .when(n >= 2, "ambiguous")
        .when(F.coalesce("n_other", F.lit(0)) > 0, "not_species")
        .otherwise("unknown")
    )
    return j.select(
        "name",
        F.when(n == 1, F.col("species_position")).cast("int").alias("position"),
        status.alias("status"),
    )
