"""From raw checklist lines to labelled examples.

Every operator here is a narrow projection or filter over the raw lines, so a
chain of them compiles into one scan with no shuffle.  A line is split once,
and only up to the last position the trainer reads: the wide covariate tail of
a 5 KB record is never materialised as separate strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.text import (
    first_field,
    split_fields,
    sql_col,
    sql_is_decimal,
    sql_is_integer,
    sql_is_positive_integer,
    sql_literal,
    sql_trim,
)
from plumage.spec import FeatureSpec

LINE_KEYS = ("line_id", "source_file", "line_no")


def is_header(line: str = "line", token: str = FeatureSpec.header_token) -> Column:
    """Field 0 is exactly the header token: case-sensitive, untrimmed."""
    return first_field(line) == F.lit(token)


def is_blank(line: str = "line") -> Column:
    return F.col(line) == ""


def is_data_line(line: str = "line", token: str = FeatureSpec.header_token) -> Column:
    return ~is_header(line, token) & ~is_blank(line)


def with_fields(df: DataFrame, limit: int = -1, line: str = "line", keep=None) -> DataFrame:
    """``df`` with ``_fields``, the line split once (see ``split_fields``).

    The array comes out of a one-row generator.  Without that barrier the
    optimizer may push later filters below the projection, or inline the
    split into every field reference, splitting each line many times over.
    ``keep`` lists the columns to carry (default: all but the line).
    """
    cols = keep if keep is not None else [c for c in df.columns if c != line]
    return df.select(*cols, F.inline(F.array(F.struct(split_fields(line, limit).alias("_fields")))))


def scan_delimited(lines: DataFrame) -> DataFrame:
    """Every stored line as its comma-separated fields, addressable by position.

    No quote handling; trailing empty fields are dropped and fields stay
    untrimmed.  Headers and blank lines are kept (a blank line gives ``[]``).
    """
    return lines.select(
        "line_id", "source_file", "line_no", split_fields("line").alias("fields")
    ).select("line_id", "source_file", "line_no", F.size("fields").alias("n_fields"), "fields")


def drop_header_rows(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """All lines except headers, wherever a header appears in a file."""
    return lines.where(~is_header("line", spec.header_token)).select(*LINE_KEYS)


def tokenize(
    lines: DataFrame, spec: FeatureSpec = FeatureSpec(), extra_targets=(), keep_blank: bool = False, carry=()
) -> DataFrame:
    """Data lines with the target and feature fields pulled out by position.

    Adds ``sampling_event_id`` (field 0 as stored), ``n_fields`` (capped just
    past the last position read), ``target_raw`` and one raw column per
    feature, NULL when the line ends earlier.  Header and blank lines are left
    out.  ``extra_targets`` adds ``raw_t<p>`` for more target positions.
    With ``keep_blank`` blank lines stay, flagged by ``blank``.  ``carry`` names
    more fields to keep as stored, as (position, name) pairs.
    """
    last = max([spec.last_position, *extra_targets])
    cols = [c for c in lines.columns if c != "line"]
    if keep_blank:
        kept = lines.where(~is_header("line", spec.header_token)).withColumn("blank", is_blank("line"))
        cols = cols + ["blank"]
    else:
        kept = lines.where(is_data_line("line", spec.header_token))
    split = with_fields(kept, last + 2, keep=cols)
    return split.select(
        *cols,
        F.get("_fields", 0).alias("sampling_event_id"),
        F.size("_fields").alias("n_fields"),
        F.get("_fields", spec.target).alias("target_raw"),
        *[F.get("_fields", p).alias(f"raw_{name}") for p, name in spec.features],
        *[F.get("_fields", t).alias(f"raw_t{t}") for t in extra_targets],
        *[F.get("_fields", p).alias(name) for p, name in carry],
    )


def _imputed(raw: str, markers) -> tuple[str, str]:
    """(value, ok) SQL for one raw feature column."""
    tok = sql_trim(sql_col(raw))
    missing = f"({sql_col(raw)} IS NULL OR {tok} IN ({', '.join(sql_literal(m) for m in markers)}))"
    value = f"CASE WHEN {missing} THEN CAST(0.0 AS DOUBLE) WHEN {sql_is_decimal(tok)} THEN CAST({tok} AS DOUBLE) END"
    ok = f"({missing} OR coalesce({sql_is_decimal(tok)}, false))"
    return value, ok


def classify_lines(
    lines: DataFrame, spec: FeatureSpec = FeatureSpec(), extra_targets=(), keep_blank: bool = False, carry=()
) -> DataFrame:
    """One row per data line with everything the trainer decides about it.

    Columns: the line keys, ``sampling_event_id``, ``long_enough`` (the
    target position exists), ``target`` (trimmed target token),
    ``target_state`` ('question', 'x', 'integer' or 'invalid'), ``label``,
    the raw and imputed features with ``features_ok`` and the first bad
    feature position with its raw text.  For each position in
    ``extra_targets`` it adds ``ok_<p>`` (the line reaches it and it holds an
    integer) and ``label_<p>``, so one pass serves many target species.
    ``reason``, ``position`` and ``value`` give the first problem that keeps
    the trainer from using the line (see ``validate_lines``).
    """
    return classify_tokens(tokenize(lines, spec, extra_targets, keep_blank, carry), spec, extra_targets)


def classify_tokens(tok: DataFrame, spec: FeatureSpec = FeatureSpec(), extra_targets=()) -> DataFrame:
    """``classify_lines`` for records already split into raw text columns.

    ``tok`` holds ``sampling_event_id``, ``n_fields``, ``target_raw`` and one
    ``raw_<feature>`` column per feature; any other columns pass through.
    The sixteen features' tests are built as SQL text, so a job pays one
    parse per expression rather than one call per operator.
    """
    q, x = (sql_literal(m) for m in spec.markers)
    target = sql_trim("target_raw")
    state = (
        f"CASE WHEN {target} = {q} THEN 'question' WHEN {target} = {x} THEN 'x' "
        f"WHEN {sql_is_integer(target)} THEN 'integer' ELSE 'invalid' END"
    )
    values, oks = {}, {}
    for _, name in spec.features:
        values[name], oks[name] = _imputed(f"raw_{name}", spec.markers)
    # Each feature's test is computed once here and referenced by name below.
    flag = {n: f"_ok_{n}" for n in spec.names}
    first_bad = "CASE " + " ".join(f"WHEN NOT {flag[n]} THEN {p}" for p, n in spec.features) + " END"
    first_bad_value = "CASE " + " ".join(
        f"WHEN NOT {flag[n]} THEN {sql_col('raw_' + n)}" for _, n in spec.features
    ) + " END"
    features_ok = " AND ".join(flag[n] for n in spec.names)
    derived = {"sampling_event_id", "n_fields", "target_raw"} | {f"raw_{n}" for n in spec.names}
    derived |= {f"raw_t{t}" for t in extra_targets}
    keep = [c for c in tok.columns if c not in derived]
    blank = "blank" if "blank" in tok.columns else "false"
    long_enough = f"(n_fields >= {spec.target + 1})"
    tested = tok.select(
        *keep, "sampling_event_id", "n_fields", "target_raw",
        *[F.col(f"raw_{n}") for n in spec.names],
        *[F.col(f"raw_t{t}") for t in extra_targets],
        F.expr(state).alias("target_state"),
        F.expr(blank).alias("_blank"),
        *[F.expr(oks[n]).alias(flag[n]) for n in spec.names],
    )
    reason = (
        f"CASE WHEN _blank THEN 'blank' WHEN NOT {long_enough} THEN 'short' "
        f"WHEN target_state = 'invalid' THEN 'bad_target' WHEN NOT ({features_ok}) THEN 'bad_feature' END"
    )
    exprs = {
        "long_enough": long_enough,
        "target": target,
        "label": f"CASE WHEN {sql_is_positive_integer(target)} THEN 1.0D ELSE 0.0D END",
        **values,
        "features_ok": f"({features_ok})",
        "bad_position": f"CAST({first_bad} AS INT)",
        "bad_value": first_bad_value,
    }
    first = tested.select(
        *keep, "sampling_event_id", "n_fields", "target_raw", "target_state",
        *[F.col(f"raw_{n}") for n in spec.names],
        *[F.col(f"raw_t{t}") for t in extra_targets],
        *[F.expr(e).alias(k) for k, e in exprs.items()],
        F.expr(reason).alias("reason"),
    )
    position = (
        "CAST(CASE WHEN reason = 'bad_target' THEN " + str(spec.target)
        + " WHEN reason = 'bad_feature' THEN bad_position END AS INT)"
    )
    value = "CASE WHEN reason = 'bad_target' THEN target_raw WHEN reason = 'bad_feature' THEN bad_value END"
    return first.select(
        *keep,
        "sampling_event_id",
        "long_enough",
        "target_raw",
        "target",
        "target_state",
        "label",
        *[F.col(f"raw_{n}") for n in spec.names],
        *spec.names,
        "features_ok",
        "bad_position",
        "bad_value",
        "reason",
        F.expr(position).alias("position"),
        F.expr(value).alias("value"),
        *_target_flags(extra_targets),
    )


def _target_flags(targets):
    cols = []
    for t in targets:
        tok = sql_trim(sql_col(f"raw_t{t}"))
        cols.append(F.expr(f"(n_fields >= {t + 1}) AND coalesce({sql_is_integer(tok)}, false)").alias(f"ok_{t}"))
        cols.append(F.expr(f"CASE WHEN {sql_is_positive_integer(tok)} THEN 1.0D ELSE 0.0D END").alias(f"label_{t}"))
    return cols


def drop_unlabeled_rows(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Data lines reaching the target whose trimmed target is not a missing marker."""
    c = classify_lines(lines, spec)
    return c.where(F.col("long_enough") & ~F.col("target").isin(*spec.markers)).select(
        "line_id", "sampling_event_id", "target"
    )


def binarize_label(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Presence label of the target count: 1.0 when the integer is above 0.

    Lines whose target is not an integer (``2.0``, ``x``, empty) get no row;
    ``validate_lines`` reports them.
    """
    c = classify_lines(lines, spec)
    return c.where(F.col("long_enough") & (F.col("target_state") == "integer")).select(
        "line_id", "sampling_event_id", "label"
    )


def select_features(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The raw text of the sixteen feature fields, NULL where the line ends first."""
    c = classify_lines(lines, spec)
    return c.where("long_enough").select(
        "line_id", *[F.col(f"raw_{n}").alias(n) for n in spec.names]
    )


def impute_sentinels(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Feature fields as doubles; markers and absent fields become 0.0.

    Lines holding an empty or non-numeric feature get no row.
    """
    c = classify_lines(lines, spec)
    return c.where(F.col("long_enough") & F.col("features_ok")).select("line_id", *spec.names)


def usable_examples(classified: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows of ``classify_lines`` the trainer can learn from."""
    return classified.where(
        F.col("long_enough") & (F.col("target_state") == "integer") & F.col("features_ok")
    )


def assemble_examples(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Labelled examples: the label plus the sixteen imputed features in slot order.

    Repeated lines stay separate examples.
    """
    c = usable_examples(classify_lines(lines, spec), spec)
    return c.select(
        "line_id",
        "sampling_event_id",
        "label",
        F.array(*[F.col(n) for n in spec.names]).alias("features"),
    )


def validate_lines(lines: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Every non-header line the trainer cannot use, with the first reason.

    Reasons in order: 'blank', 'short' (target position missing),
    'bad_target' (not a marker and not an integer), 'bad_feature' (a present
    feature is not a marker and not a decimal number; ``position`` and
    ``value`` name the first one).
    """
    c = classify_lines(lines.select(*LINE_KEYS, "line"), spec, keep_blank=True)
    return c.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason", "position", "value")


def declare_categoricals(imputed: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """How the imputed values fit the fixed category arities.

    One row per categorical feature: arity, min and max value, rows whose value
    is not an integer in ``0 .. arity-1``, and rows considered.  One global
    aggregate, so the whole table is read once and only partial counts shuffle.
    """
    aggs = []
    for name, arity in spec.arities.items():
        v = F.col(name)
        bad = (v != F.floor(v)) | (v < 0) | (v > arity - 1)
        aggs += [
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
            F.count_if(bad).alias(f"{name}__bad"),
        ]
    wide = imputed.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(spec.slot(name)).alias("slot"),
            F.lit(arity).alias("arity"),
            F.col(f"{name}__min").alias("min_value"),
            F.col(f"{name}__max").alias("max_value"),
            F.col(f"{name}__bad").alias("out_of_range"),
            F.col("rows").alias("rows"),
        )
        for name, arity in spec.arities.items()
    ]
    return wide.select(F.inline(F.array(*rows)))


def nominal_metadata(spec: FeatureSpec = FeatureSpec()) -> dict:
    """ML attribute metadata marking the categorical slots of the feature vector."""
    numeric, nominal = [], []
    for i, name in enumerate(spec.names):
        if name in spec.arities:
            nominal.append({"idx": i, "name": name, "num_vals": spec.arities[name]})
        else:
            numeric.append({"idx": i, "name": name})
    return {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal}, "num_attrs": len(spec.names)}}
