"""Parsing the text point log: one ``drawing_id,ms,x,y`` line per point.

A line is split on commas after dropping trailing empty fields (so ``a,1,2,3,,``
has four fields). Numbers must be plain ASCII integers with an optional sign,
within the target width; spaces, decimal points, carriage returns and non-ASCII
digits make a field invalid. Every check is a built-in column expression, so
parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ASCII integer with an optional sign; \z anchors at the true end of the text,
# so a trailing carriage return or line separator is not silently accepted.
ASCII_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Names of the validation rules, in the order they are checked.
FIELD_COUNT = "field_count"
BAD_MS = "bad_ms"
BAD_X = "bad_x"
BAD_Y = "bad_y"

# The stretch of its file that a line lies in, if lines are dealt out by it.
STRETCH = "_stretch"


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields dropped."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def ascii_int(field: Column, type_name: str) -> Column:
    """The field as ``type_name`` if it is a plain ASCII integer in range, else null."""
    return F.when(field.rlike(ASCII_INT_PATTERN), field.try_cast(type_name))


def with_log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the parsed candidates ``_n``, ``drawing_id``, ``ms``, ``x``, ``y``.

    ``ms``, ``x`` and ``y`` are null where the field is missing or invalid;
    ``_n`` is the field count after trailing empty fields are dropped.
    """
    fields = split_fields(F.col(line_col))
    return (
        lines.withColumn("_fields", fields)
        .withColumn("_n", F.size("_fields"))
        .withColumns(
            {
                "drawing_id": F.col("_fields").getItem(0),
                "ms": ascii_int(F.get(F.col("_fields"), 1), "bigint"),
                "x": ascii_int(F.get(F.col("_fields"), 2), "int"),
                "y": ascii_int(F.get(F.col("_fields"), 3), "int"),
            }
        )
        .drop("_fields")
    )


def failed_rule(check_ms: bool = True) -> Column:
    """The first rule a parsed line breaks, or null; needs :func:`with_log_fields`.

    ``check_ms=False`` is for jobs that read only the point and never look at
    the time field.
    """
    rule = F.when(F.col("_n") != 4, F.lit(FIELD_COUNT))
    if check_ms:
        rule = rule.when(F.col("ms").isNull(), F.lit(BAD_MS))
    return rule.when(F.col("x").isNull(), F.lit(BAD_X)).when(
        F.col("y").isNull(), F.lit(BAD_Y)
    )


def parse_log_lines(lines: DataFrame, check_ms: bool = True, line_col: str = "line") -> DataFrame:
    """Valid lines only, with ``drawing_id``, ``ms``, ``x``, ``y`` added.

    The drawing id is field 1 exactly as written (it may be empty). With
    ``check_ms=False`` the time field is not validated and ``ms`` may be null.
    """
    parsed = with_log_fields(lines, line_col)
    return parsed.where(failed_rule(check_ms).isNull()).drop("_n")


def invalid_log_lines(lines: DataFrame, check_ms: bool = True, line_col: str = "line") -> DataFrame:
    """Invalid lines only, each with ``reason``, the first rule it breaks."""
    parsed = with_log_fields(lines, line_col)
    return (
        parsed.withColumn("reason", failed_rule(check_ms))
        .where(F.col("reason").isNotNull())
        .drop("_n", "drawing_id", "ms", "x", "y")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: copies of a ``(path, byte_offset)`` pair collapse to one."""
    return lines.dropDuplicates([c for c in ("path", STRETCH, "byte_offset") if c in lines.columns])
