"""Comma- and tab-separated text, read with a declared schema (nothing inferred).

Timestamps are written and read as UTC text with microseconds, so a round
trip keeps every timestamp exactly. Text fields are quoted where needed; with
``multi_line`` a quoted field may hold line breaks, at the cost of reading
each file in one task; so the writer begins a new file after ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Timestamps as ISO-8601 UTC text with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Written for null, so that empty text stays text. Texts that begin with MARK get another one.
MARK = "\x00"
NULL = f"{MARK}null"

ROWS_PER_FILE = 500_000


def _options(sep: str, header: bool) -> dict[str, str]:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "quote": '"',
        "escape": '"',
        "lineSep": "\n",
        "nullValue": NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "errorifexists") -> None:
    """Writes ``df`` as delimited text, one line per row, with an optional header in each file."""
    marked = _texts(df, lambda c: F.when(c.startswith(MARK), F.concat(F.lit(MARK), c)).otherwise(c))
    marked.write.mode(mode).options(**_options(sep, header)).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Reads delimited text with a declared schema; a malformed row fails the read.

    With ``header`` the first line of each file is skipped; without it every
    line is data.
    """
    rows = (
        spark.read.schema(schema)
        .options(**_options(sep, header))
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "true")
        .csv(path)
    )
    return _texts(rows, lambda c: F.when(c.startswith(MARK), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, multi_line: bool = False) -> DataFrame:
    return scan_delimited(spark, path, schema, ",", header, multi_line)


def scan_tsv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False, multi_line: bool = False) -> DataFrame:
    return scan_delimited(spark, path, schema, "\t", header, multi_line)
