"""Checking the files of the point log against the way they are written, and rebuilding drawings from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.functions.log_lines import failed_rule, with_log_fields
from strokeflow.plans.log_jobs import quarantined_lines_of
from strokeflow.session import fresh_folder
from strokeflow.sources.tables import read_table


def checked_log_of(lines: DataFrame) -> DataFrame:
    """One row per file: its lines, and how many are invalid, of another drawing, earlier than the valid line before, or out of place.

    A file is named after its drawing, its times never fall, and each line starts right after
    the line feed that ends the one before. Lines are parsed where they are read; only their
    facts are shuffled, once, by file.
    """
    name = F.substring_index("path", "/", -1)
    facts = with_log_fields(lines).select(
        "path",
        "byte_offset",
        (F.col("byte_offset") + F.octet_length("line") + 1).alias("next"),
        failed_rule().isNull().alias("valid"),
        (F.col("drawing_id") != name).alias("foreign"),
        "ms",
    )
    once = facts.repartition("path").dropDuplicates(["path", "byte_offset"])
    file = Window.partitionBy("path").orderBy("byte_offset")
    ms = F.when(F.col("valid"), F.col("ms"))
    placed = once.select(
        "path",
        "valid",
        (F.col("valid") & F.col("foreign")).alias("foreign"),
        (ms < F.last(ms, ignorenulls=True).over(file.rowsBetween(Window.unboundedPreceding, -1))).alias("backward"),
        (F.col("byte_offset") != F.coalesce(F.lag("next").over(file), F.lit(0))).alias("gap"),
    )
    counted = placed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if("foreign").alias("n_foreign"),
        F.count_if("backward").alias("n_backward"),
        F.count_if("gap").alias("n_gaps"),
    )
    return counted.withColumn("intact", F.expr("n_invalid + n_foreign + n_backward + n_gaps = 0"))


def restored_drawings_of(lines: DataFrame) -> DataFrame:
    """One typed drawing per file: the points of its valid lines in order of time, and how many lines are damaged.

    The id is the file's name, whatever its lines say. Equal times keep the order of the lines.
    """
    parsed = with_log_fields(lines).select("path", "byte_offset", F.when(failed_rule().isNull(), F.struct("ms", "byte_offset", "x", "y")).alias("point"))
    once = parsed.repartition("path").dropDuplicates(["path", "byte_offset"])
    files = once.groupBy("path").agg(F.array_sort(F.collect_list("point")).alias("points"), F.count_if(F.col("point").isNull()).alias("n_damaged"))
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("drawing_id"),
        F.transform("points", lambda p: F.struct(p["ms"].alias("ms"), p["x"].alias("x"), p["y"].alias("y"))).alias("parts"),
        "n_damaged",
    )


def restore_drawings_to(lines: DataFrame, table_path: str, damaged_path: str) -> DataFrame:
    """Writes the restored drawings and, with their reasons, the damaged lines; both tables are replaced, so a rerun leaves one copy."""
    restored_drawings_of(lines).write.mode("overwrite").parquet(table_path)
    quarantined_lines_of(lines).write.mode("overwrite").parquet(damaged_path)
    return lines.sparkSession.read.parquet(table_path)


def restore_drawings_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_drawings_to(read_table(spark, tables_dir, "log_lines"), fresh_folder(spark, "restored-drawings"), fresh_folder(spark, "damaged-lines"))


def check_point_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_log_of(read_table(spark, tables_dir, "log_lines"))


CHECK_POINT_LOG_SQL = r"""
WITH d AS (SELECT DISTINCT path, byte_offset, line FROM log_lines),
f AS (SELECT path, byte_offset, byte_offset + strlen(line) + 1 AS next, string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM d),
p AS (SELECT path, byte_offset, next, fs[1] AS id, CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ms,
             len(fs) = 4 AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND regexp_full_match(fs[3], '[+-]?[0-9]+') AND regexp_full_match(fs[4], '[+-]?[0-9]+')
             AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL AND TRY_CAST(fs[3] AS INTEGER) IS NOT NULL AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL AS valid FROM f),
v AS (SELECT path, byte_offset, coalesce(ms < lag(ms) OVER (PARTITION BY path ORDER BY byte_offset), false) AS backward FROM p WHERE valid),
g AS (SELECT p.*, coalesce(backward, false) AS backward, byte_offset <> coalesce(lag(next) OVER (PARTITION BY path ORDER BY byte_offset), 0) AS gap
      FROM p LEFT JOIN v USING (path, byte_offset)),
c AS (SELECT path, count(*) AS n_lines, count(*) FILTER (NOT coalesce(valid, false)) AS n_invalid,
             count(*) FILTER (valid AND id <> regexp_extract(path, '[^/]*$')) AS n_foreign,
             count(*) FILTER (backward) AS n_backward, count(*) FILTER (gap) AS n_gaps FROM g GROUP BY path)
SELECT *, n_invalid + n_foreign + n_backward + n_gaps = 0 AS intact FROM c
"""

RESTORE_DRAWINGS_FROM_LOG_SQL = r"""
WITH d AS (SELECT DISTINCT path, byte_offset, line FROM log_lines),
f AS (SELECT path, byte_offset, string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM d),
p AS (SELECT path, byte_offset, len(fs) AS n, CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ms,
             CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS x,
             CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS y FROM f),
v AS (SELECT *, n = 4 AND ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AS valid FROM p)
SELECT path, regexp_extract(path, '[^/]*$') AS drawing_id,
       coalesce(list({'ms': ms, 'x': x, 'y': y} ORDER BY ms, byte_offset) FILTER (valid), []) AS parts, count(*) FILTER (NOT valid) AS n_damaged
FROM v GROUP BY path
"""
