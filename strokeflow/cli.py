"""Run a job by name from a command line.

    spark-submit -m strokeflow.cli drawing_time_stats --input LOG_FOLDER --output OUT
    python -m strokeflow.cli example_cascade --input LOG_FOLDER --output OUT_ROOT

Point-log jobs read every line of every file under ``--input`` (or a Parquet
table of ``path, byte_offset, line`` with ``--input-format parquet``), set
invalid lines aside under ``--quarantine`` (default ``OUTPUT_quarantine``) and
write tab-separated text to ``--output``. Other jobs read a Parquet table.
"""

from __future__ import annotations

import argparse
import uuid
import sys

from pyspark.sql import DataFrame, SparkSession

from strokeflow.plans import capture, cascade, drawings, log_files, log_jobs, pen, picture_files, pictures, strokes
from strokeflow.sources.packed import pack_folder
from strokeflow.sources.point_log import read_point_log_folder
from strokeflow.sources.text import write_key_value_text, write_text_lines

# Point-log jobs whose rows are written as tab-separated text.
LOG_TEXT_JOBS = {
    "log_map_points": (log_jobs.map_points_of, False),
    "log_map_to_points": (log_jobs.map_to_points_of, False),
    "log_flat_map_neighbourhood": (log_jobs.flat_map_neighbourhood_of, False),
    "log_flat_map_to_neighbourhood": (log_jobs.flat_map_to_neighbourhood_of, False),
    "log_project_points": (log_jobs.project_points_of, False),
    "log_discard_line": (log_jobs.discard_line_of, False),
    "log_filter_even_points": (log_jobs.filter_even_points_of, False),
    "log_fold_y_sum_by_x": (log_jobs.fold_y_sum_by_x_of, False),
    "log_hourly_centroid": (log_jobs.hourly_centroid_of, True),
    "log_hourly_centroid_monoid": (log_jobs.hourly_centroid_monoid_of, True),
    "log_running_centroid": (log_jobs.running_centroid_of, True),
    "log_point_count": (log_jobs.point_count_of, False),
}

OTHER_JOBS = [
    "drawing_time_stats",
    "example_cascade",
    "log_point_count_keyed",
    "curate_point_log",
    "ingest_drawing_messages",
    "curate_pointer_events",
    "drawings_to_point_log",
    "merge_drawings",
    "capture_to_report",
    "check_point_log",
    "assemble_pictures",
    "pack_point_log",
    "export_pictures",
    "learn_pen_model",
]


def _lines(spark: SparkSession, args) -> DataFrame:
    if args.input_format == "parquet":
        return spark.read.parquet(args.input).select("path", "byte_offset", "line")
    return read_point_log_folder(spark, args.input, lf_terminated=args.lf_terminated)


def run(spark: SparkSession, args) -> None:
    job = args.job
    quarantine = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    if job in LOG_TEXT_JOBS:
        build, check_ms = LOG_TEXT_JOBS[job]
        lines = _lines(spark, args)
        expands = job == "log_flat_map_neighbourhood"
        out = build(log_jobs.parse_once(log_jobs.in_stretches(lines) if expands else lines))
        if job == "log_running_centroid":
            out = out.select("x", "y", "time")
        write_text_lines(out, args.output)
        log_jobs.quarantined_lines_of(lines, check_ms=check_ms).write.mode("overwrite").parquet(quarantine)
    elif job == "drawing_time_stats":
        lines = _lines(spark, args)
        write_text_lines(log_jobs.drawing_time_stats_of(lines).coalesce(1), args.output, compression="none")
        log_jobs.quarantined_lines_of(lines).write.mode("overwrite").parquet(quarantine)
    elif job == "example_cascade":
        lines = _lines(spark, args)
        cascade.run_cascade(lines, args.output).show(truncate=False)
        log_jobs.quarantined_lines_of(lines).write.mode("overwrite").parquet(quarantine)
    elif job == "log_point_count_keyed":
        lines = _lines(spark, args)
        write_key_value_text(log_jobs.point_count_keyed_of(log_jobs.parse_once(lines)), args.output)
        log_jobs.quarantined_lines_of(lines, check_ms=False).write.mode("overwrite").parquet(quarantine)
    elif job == "curate_point_log":
        log_jobs.curate_point_log_to(_lines(spark, args), args.output, quarantine)
    elif job == "ingest_drawing_messages":
        drawings.ingest_messages_to(
            spark.read.parquet(args.input), args.output, f"{args.output}_manifest", quarantine, run_id=args.run_id or uuid.uuid4().hex
        )
    elif job == "curate_pointer_events":
        strokes.curate_pointer_events_to(spark.read.parquet(args.input), args.output, quarantine)
    elif job == "drawings_to_point_log":
        drawings.append_point_log(drawings.point_log_lines_of(spark.read.parquet(args.input)), args.output)
    elif job == "merge_drawings":
        drawings.merge_drawings_to(spark.read.parquet(args.input), args.output)
    elif job == "capture_to_report":
        capture.capture_to_report_to(spark.read.parquet(args.input), args.output).orderBy("hour").show(truncate=False)
    elif job == "check_point_log":
        log_files.checked_log_of(_lines(spark, args)).write.mode("overwrite").parquet(args.output)
    elif job == "assemble_pictures":
        pictures.assemble_pictures_to(spark.read.parquet(args.input), f"{args.output}_strokes").write.mode("overwrite").parquet(args.output)
    elif job == "pack_point_log":
        pack_folder(spark, args.input, args.output)
    elif job == "export_pictures":
        picture_files.export_pictures_to(spark.read.parquet(args.input), args.output)
    elif job == "learn_pen_model":
        pen.learn_pen_model_to(spark.read.parquet(args.input), args.output)
    else:
        raise SystemExit(f"unknown job {job}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strokeflow", description="Run a strokeflow job by name.")
    p.add_argument("job", choices=sorted([*LOG_TEXT_JOBS, *OTHER_JOBS]))
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--input-format", choices=["folder", "parquet"], default="folder")
    p.add_argument("--lf-terminated", action="store_true", help="every log line ends with LF")
    p.add_argument("--run-id", default=None, help="ingest run id, a new one by default; rerun a failed run with its id")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strokeflow-{args.job}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
