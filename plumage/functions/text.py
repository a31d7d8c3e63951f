"""Column expressions for raw delimited text.

All helpers return built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point up to and including the
# space (control characters, tab, CR, LF and space).
TRIM_CHARS = "".join(chr(i) for i in range(0x21))

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign, then digits; leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# An integer greater than zero.
POSITIVE_INTEGER_PATTERN = r"^\+?0*[1-9][0-9]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_empty(line) -> Column:
    """The line without trailing commas, so trailing empty fields vanish.

    Given a column name this is a trailing trim, which looks only at the end
    of the line; an arbitrary expression goes through an anchored regex.
    """
    if isinstance(line, str):
        return F.expr(f"trim(TRAILING ',' FROM `{line}`)")
    return F.regexp_replace(line, ",+$", "")


def split_fields(line, limit: int = -1) -> Column:
    """Split on every comma, no quoting, dropping trailing empty fields.

    ``'a,b,,'`` gives ``[a, b]`` and a blank line gives ``[]``.  With a
    positive ``limit`` the array holds at most ``limit`` elements and the last
    one keeps the rest of the line, which saves splitting the wide tail of a
    record when only its first fields are needed.
    """
    stripped = strip_trailing_empty(line)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", limit)
    )


def field_count(line) -> Column:
    """Number of fields after dropping trailing empty fields, without splitting."""
    stripped = strip_trailing_empty(line)
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(commas + 1).cast("int")


def first_field(line) -> Column:
    """Text before the first comma, or the whole line."""
    return F.substring_index(_col(line), ",", 1)


def trim_control(c) -> Column:
    """Trim spaces and control characters at both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def remove_whitespace(c) -> Column:
    """Remove every white-space character (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(_col(c), r"\s", "")


def is_decimal(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer(c) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_positive_integer(c) -> Column:
    return _col(c).rlike(POSITIVE_INTEGER_PATTERN)


def id_hash(prefix: str, c) -> Column:
    """First eight hex digits of MD5(prefix || c), as an unsigned integer.

    Depends only on the value, never on partitioning or row order, so a split
    or bucket drawn from it is repeatable on any cluster.
    """
    digest = F.md5(F.concat(F.lit(prefix), _col(c)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


# SQL-text forms of the same tests.  A job that builds many expressions at
# once (sixteen features, each trimmed, tested and cast) passes them to Spark
# as SQL text: one parse per expression instead of one call per operator.


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal, escaping backslashes, quotes and control characters."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x21:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def sql_col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_trim(x: str) -> str:
    return f"trim(BOTH {sql_literal(TRIM_CHARS)} FROM {x})"


def sql_is_decimal(x: str) -> str:
    return f"({x} RLIKE {sql_literal(DECIMAL_PATTERN)})"


def sql_is_integer(x: str) -> str:
    return f"({x} RLIKE {sql_literal(INTEGER_PATTERN)})"


def sql_is_positive_integer(x: str) -> str:
    return f"({x} RLIKE {sql_literal(POSITIVE_INTEGER_PATTERN)})"
