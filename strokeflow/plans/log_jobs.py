"""Jobs over the text point log: one ``drawing_id,ms,x,y`` line per point.

Each job takes the log as a DataFrame of ``(path, byte_offset, line)`` rows,
either the curated ``log_lines`` table or a folder read with
:func:`strokeflow.sources.point_log.read_point_log_folder`. A line is identified
by its path and byte offset, and copies of a line count once.

Jobs that only read the point check the field count and the two coordinates;
jobs that also use the time check the time field as well
(:mod:`strokeflow.functions.log_lines`).

The functions named after a job (``log_point_count`` and so on) read the
``log_lines`` table from a folder of tables. The ``*_of`` operator examples
take the output of :func:`parse_once`, so several of them can share one parse;
the duration report and the quarantine take the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.functions.arith import trunc_div
from strokeflow.functions.log_lines import STRETCH, distinct_lines, invalid_log_lines, parse_log_lines, with_log_fields
from strokeflow.functions.time import event_time, hour_bucket, utc_day
from strokeflow.operators.aggregates import fold_left_sum, map_plus_map, map_reduce_map
from strokeflow.operators.ordered import running_totals
from strokeflow.operators.rows import discard, filter_rows, map_to, neighbourhood, project
from strokeflow.operators.spread import spread_by
from strokeflow.sources.tables import read_table

#: Lines that one task expands; Parquet keeps a dictionary of a megabyte at most.
EXPANDED_LINES = 10_000

#: Lines that begin in the same 2^14 bytes of a file are dealt out together.
STRETCH_BITS = 14


def in_stretches(lines: DataFrame) -> DataFrame:
    """Lines dealt out for expansion in short stretches of their files.

    Neighbours share their path and most of their text, so they take little room in a
    shuffle or a file when they stay together. A long file is still spread over many tasks.
    """
    stretched = lines.withColumn(STRETCH, F.shiftright("byte_offset", STRETCH_BITS))
    return spread_by(stretched, ["path", STRETCH], lines.count(), EXPANDED_LINES)


def parse_once(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its candidate fields and two flags:
    ``point_ok`` (four fields, valid x and y) and ``time_ok`` (also a valid ms).

    Every job below reads this table, so a run of several jobs can parse and
    de-duplicate the log once. Columns a job does not use are pruned before the
    de-duplicating shuffle on ``(path, byte_offset)``.
    """
    parsed = with_log_fields(lines)
    point_ok = (F.col("_n") == 4) & F.col("x").isNotNull() & F.col("y").isNotNull()
    flagged = parsed.withColumns({"point_ok": point_ok, "time_ok": point_ok & F.col("ms").isNotNull()}).drop("_n")
    return distinct_lines(flagged)


def _points(parsed: DataFrame, check_ms: bool) -> DataFrame:
    return parsed.where(F.col("time_ok") if check_ms else F.col("point_ok"))


# --- The eleven operator examples -------------------------------------------------


def map_points_of(parsed: DataFrame) -> DataFrame:
    """Each valid line with its parsed point appended: path, byte_offset, line, x, y."""
    return _points(parsed, False).select("path", "byte_offset", "line", "x", "y")


def map_to_points_of(parsed: DataFrame) -> DataFrame:
    """Each valid line replaced by its parsed point (a multiset of x, y)."""
    return map_to(_points(parsed, False), {"x": F.col("x"), "y": F.col("y")})


def flat_map_neighbourhood_of(parsed: DataFrame, radius: int = 5) -> DataFrame:
    """Each valid line expanded to its (2r+1)^2 neighbourhood, keeping path, offset and line.

    A task expands few enough lines that a columnar file of its rows stores each text once.
    Lines that went through :func:`in_stretches` before they were parsed are not shuffled again.
    """
    lines = parsed if STRETCH in parsed.columns else in_stretches(parsed)
    return neighbourhood(_points(lines, False).select("path", "byte_offset", "line", "x", "y"), radius)


def flat_map_to_neighbourhood_of(parsed: DataFrame, radius: int = 5) -> DataFrame:
    """Only the generated neighbourhood points: (2r+1)^2 rows of x, y per valid line."""
    return neighbourhood(_points(parsed, False).select("x", "y"), radius, keep=False)


def project_points_of(parsed: DataFrame) -> DataFrame:
    """The parsed point appended to each line, then only the point kept."""
    return project(map_points_of(parsed), ["x", "y"])


def discard_line_of(parsed: DataFrame) -> DataFrame:
    """The parsed point appended to each line, then only the line text dropped."""
    return discard(map_points_of(parsed), ["line"])


def filter_even_points_of(parsed: DataFrame) -> DataFrame:
    """Parsed points whose x and y are both even (true parity for negatives)."""
    return filter_rows(map_to_points_of(parsed), (F.col("x") % 2 == 0) & (F.col("y") % 2 == 0))


def fold_y_sum_by_x_of(parsed: DataFrame) -> DataFrame:
    """Per x column, the 64-bit sum of y over its valid lines."""
    return fold_left_sum(map_to_points_of(parsed), ["x"], "y", "y_sum")


def _hour_points(parsed: DataFrame) -> DataFrame:
    return _points(parsed, True).select("path", "byte_offset", "ms", "x", "y", hour_bucket("ms").alias("hour"))


def hourly_centroid_of(parsed: DataFrame) -> DataFrame:
    """Mean x and y per UTC clock hour, by prepare, merge and finish steps."""
    return map_reduce_map(
        _hour_points(parsed),
        ["hour"],
        prepare={"x_sum": F.col("x").cast("bigint"), "y_sum": F.col("y").cast("bigint"), "count": F.lit(1).cast("bigint")},
        merge={"x_sum": F.sum, "y_sum": F.sum, "count": F.sum},
        finish={"x_avg": F.col("x_sum") / F.col("count"), "y_avg": F.col("y_sum") / F.col("count")},
    )


def hourly_centroid_monoid_of(parsed: DataFrame) -> DataFrame:
    """The hourly centroid with the merge derived from the state's field-wise sum."""
    return map_plus_map(
        _hour_points(parsed),
        ["hour"],
        prepare={"x_sum": F.col("x").cast("bigint"), "y_sum": F.col("y").cast("bigint"), "count": F.lit(1).cast("bigint")},
        finish={"x_avg": F.col("x_sum") / F.col("count"), "y_avg": F.col("y_sum") / F.col("count")},
    )


def running_centroid_of(parsed: DataFrame, bucket_ms: int = 1000) -> DataFrame:
    """Running centroid per UTC hour: a seed row per hour, then one row per line.

    Lines are ordered by ms, then path, then byte offset. The k-th row holds
    the running sums of x and y divided by k, truncated toward zero, stamped
    with the hour. The seed row is ``n = 0, x = 0, y = 0`` at the epoch.
    The scan runs per ``bucket_ms`` slice of the hour, so a busy hour is
    spread over many tasks.
    """
    # Times without an hour make a group of their own; -1 is the start of no hour.
    hour_ms = F.coalesce(F.unix_millis("hour"), F.lit(-1))
    scanned = running_totals(
        _hour_points(parsed).withColumn("hour_ms", hour_ms).drop("hour"),
        group=["hour_ms"],
        order=["ms", "path", "byte_offset"],
        sums=["x", "y"],
        bucket=trunc_div("ms", bucket_ms),
    ).withColumn("hour", F.when(F.col("hour_ms") != -1, F.timestamp_millis("hour_ms")))
    point = F.struct(
        F.col("n").cast("bigint").alias("n"),
        trunc_div("sum_x", "n").cast("int").alias("x"),
        trunc_div("sum_y", "n").cast("int").alias("y"),
        F.col("hour").alias("time"),
    )
    seed = F.struct(
        F.lit(0).cast("bigint").alias("n"),
        F.lit(0).alias("x"),
        F.lit(0).alias("y"),
        F.timestamp_millis(F.lit(0)).alias("time"),
    )
    # The first row of each hour also yields the hour's seed row, so the seed
    # rows need no second pass over the input.
    both = F.when(F.col("n") == 1, F.array(seed, point)).otherwise(F.array(point))
    return scanned.select("hour", F.explode(both).alias("r")).select("hour", "r.n", "r.x", "r.y", "r.time")


# --- Point counts and the duration report ----------------------------------------


def point_count_of(parsed: DataFrame) -> DataFrame:
    """Valid lines per pixel: x, y, total."""
    return map_to_points_of(parsed).groupBy("x", "y").agg(F.count(F.lit(1)).alias("total"))


def point_count_keyed_of(parsed: DataFrame) -> DataFrame:
    """Pixel counts under the text key ``x:y`` (plain decimals), with total."""
    counts = point_count_of(parsed)
    return counts.select(F.concat_ws(":", F.col("x").cast("string"), F.col("y").cast("string")).alias("key"), "total")


def drawing_durations_of(lines: DataFrame) -> DataFrame:
    """Per drawing (field 1 exactly as written), its largest minus smallest ms.

    Minimum and maximum ignore repeated lines, so no de-duplication is needed.
    """
    pts = parse_log_lines(lines, check_ms=True)
    return pts.groupBy("drawing_id").agg((F.max("ms") - F.min("ms")).alias("duration_ms"))


def duration_stats(durations: DataFrame, column: str = "duration_ms") -> DataFrame:
    """Mean, minimum and maximum duration in one pass; no row for no input."""
    d = F.col(column)
    return (
        durations.agg(
            F.avg(d).alias("average_drawing_time"),
            F.min(d).alias("min_drawing_time"),
            F.max(d).alias("max_drawing_time"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def drawing_time_stats_of(lines: DataFrame) -> DataFrame:
    """Mean, minimum and maximum drawing duration, each drawing weighing the same."""
    return duration_stats(drawing_durations_of(lines))


def quarantined_lines_of(lines: DataFrame, check_ms: bool = True) -> DataFrame:
    """Invalid lines with path, byte_offset, line and the first rule they break."""
    bad = invalid_log_lines(lines, check_ms=check_ms).select("path", "byte_offset", "line", "reason")
    return distinct_lines(bad)


# --- Named jobs over a folder of tables ------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def log_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_points_of(parse_once(_lines(spark, tables_dir)))


def log_map_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_to_points_of(parse_once(_lines(spark, tables_dir)))


def log_flat_map_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_map_neighbourhood_of(parse_once(in_stretches(_lines(spark, tables_dir))))


def log_flat_map_to_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_map_to_neighbourhood_of(parse_once(_lines(spark, tables_dir)))


def log_project_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_points_of(parse_once(_lines(spark, tables_dir)))


def log_discard_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discard_line_of(parse_once(_lines(spark, tables_dir)))


def log_filter_even_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_even_points_of(parse_once(_lines(spark, tables_dir)))


def log_fold_y_sum_by_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_y_sum_by_x_of(parse_once(_lines(spark, tables_dir)))


def log_hourly_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_centroid_of(parse_once(_lines(spark, tables_dir)))


def log_hourly_centroid_monoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_centroid_monoid_of(parse_once(_lines(spark, tables_dir)))


def log_running_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_centroid_of(parse_once(_lines(spark, tables_dir)))


def log_point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_count_of(parse_once(_lines(spark, tables_dir)))


def log_point_count_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_count_keyed_of(parse_once(_lines(spark, tables_dir)))


def drawing_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawing_time_stats_of(_lines(spark, tables_dir))


def quarantine_bad_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_lines_of(_lines(spark, tables_dir), check_ms=True)


# Valid-line rules shared by the DuckDB statements below: the comma split with
# trailing empty fields dropped, and plain ASCII integers of the right width.
_SQL_FIELDS = r"""
  WITH d AS (SELECT DISTINCT path, byte_offset, line FROM log_lines),
  f AS (SELECT path, byte_offset, line,
               string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM d),
  p AS (SELECT path, byte_offset, line, len(fs) AS n, fs[1] AS drawing_id,
               CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ms,
               CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS x,
               CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS y
        FROM f)
"""

LOG_POINT_COUNT_SQL = _SQL_FIELDS + """
SELECT x, y, count(*) AS total FROM p
WHERE n = 4 AND x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
"""

LOG_FOLD_Y_SUM_BY_X_SQL = _SQL_FIELDS + """
SELECT x, CAST(sum(y) AS BIGINT) AS y_sum FROM p
WHERE n = 4 AND x IS NOT NULL AND y IS NOT NULL GROUP BY x
"""

LOG_FILTER_EVEN_POINTS_SQL = _SQL_FIELDS + """
SELECT x, y FROM p
WHERE n = 4 AND x IS NOT NULL AND y IS NOT NULL AND x % 2 = 0 AND y % 2 = 0
"""

LOG_MAP_POINTS_SQL = _SQL_FIELDS + """
SELECT path, byte_offset, line, x, y FROM p WHERE n = 4 AND x IS NOT NULL AND y IS NOT NULL
"""

LOG_HOURLY_CENTROID_SQL = _SQL_FIELDS + """
SELECT make_timestamp((ms - (ms % 3600000 + 3600000) % 3600000) * 1000) AS hour,
       avg(x) AS x_avg, avg(y) AS y_avg
FROM p WHERE n = 4 AND ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY 1
"""

DRAWING_TIME_STATS_SQL = _SQL_FIELDS + """
, durations AS (
  SELECT drawing_id, max(ms) - min(ms) AS d FROM p
  WHERE n = 4 AND ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY drawing_id)
SELECT avg(d) AS average_drawing_time, CAST(min(d) AS BIGINT) AS min_drawing_time,
       CAST(max(d) AS BIGINT) AS max_drawing_time
FROM durations HAVING count(*) > 0
"""

QUARANTINE_BAD_LOG_LINES_SQL = _SQL_FIELDS + """
SELECT path, byte_offset, line,
       CASE WHEN n <> 4 THEN 'field_count' WHEN ms IS NULL THEN 'bad_ms'
            WHEN x IS NULL THEN 'bad_x' ELSE 'bad_y' END AS reason
FROM p WHERE n <> 4 OR ms IS NULL OR x IS NULL OR y IS NULL
"""


# --- Curating the log into a typed point table -----------------------------------


def curated_points_of(lines: DataFrame) -> DataFrame:
    """One typed row per valid line: path, byte_offset, drawing_id, ms, time, day, x, y."""
    valid = _points(parse_once(lines), True)
    return valid.select(
        "path",
        "byte_offset",
        "drawing_id",
        "ms",
        event_time("ms").alias("time"),
        utc_day("ms").alias("day"),
        "x",
        "y",
    )


def curate_point_log_to(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Writes the typed point table partitioned by UTC day, and invalid lines
    with their reason to a quarantine table.

    Days present in the input are replaced as a whole (dynamic partition
    overwrite), so rerunning on the same input leaves the same table.
    """
    (
        curated_points_of(lines)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )
    quarantined_lines_of(lines, check_ms=True).write.mode("overwrite").parquet(quarantine_path)


def curate_point_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_points_of(_lines(spark, tables_dir))


CURATE_POINT_LOG_SQL = _SQL_FIELDS + """
SELECT path, byte_offset, drawing_id, ms, make_timestamp(ms * 1000) AS time,
       CAST(make_timestamp((ms - ((ms % 86400000) + 86400000) % 86400000) * 1000) AS DATE) AS day, x, y
FROM p WHERE n = 4 AND ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

LOG_RUNNING_CENTROID_SQL = _SQL_FIELDS + """
, v AS (SELECT path, byte_offset, ms, x, y,
               make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour
        FROM p WHERE n = 4 AND ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT hour, row_number() OVER w AS n, sum(x) OVER w AS sx, sum(y) OVER w AS sy FROM v
      WINDOW w AS (PARTITION BY hour ORDER BY ms, path, byte_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT hour, n, CAST(sx // n AS INTEGER) AS x, CAST(sy // n AS INTEGER) AS y, hour AS time FROM r
UNION ALL
SELECT DISTINCT hour, 0, 0, 0, TIMESTAMP '1970-01-01 00:00:00' FROM v
"""
