"""Each query with a DuckDB statement must return the same rows as it.

Runs on the small table copy with odd rows (nulls, repeats, malformed text) and
on sf0.01.
"""

from __future__ import annotations

import os

import pytest

from strokeflow.plans import drawings as D
from strokeflow.plans import log_jobs as L
from strokeflow.plans import point_reports as R
from tests.oracle import assert_same, duck

CASES = {
    "drawing_time_stats": (L.drawing_time_stats, L.DRAWING_TIME_STATS_SQL),
    "log_point_count": (L.log_point_count, L.LOG_POINT_COUNT_SQL),
    "log_fold_y_sum_by_x": (L.log_fold_y_sum_by_x, L.LOG_FOLD_Y_SUM_BY_X_SQL),
    "log_filter_even_points": (L.log_filter_even_points, L.LOG_FILTER_EVEN_POINTS_SQL),
    "log_map_points": (L.log_map_points, L.LOG_MAP_POINTS_SQL),
    "log_hourly_centroid": (L.log_hourly_centroid, L.LOG_HOURLY_CENTROID_SQL),
    "log_hourly_centroid_monoid": (L.log_hourly_centroid_monoid, L.LOG_HOURLY_CENTROID_SQL),
    "quarantine_bad_log_lines": (L.quarantine_bad_log_lines, L.QUARANTINE_BAD_LOG_LINES_SQL),
    "log_running_centroid": (L.log_running_centroid, L.LOG_RUNNING_CENTROID_SQL),
    "group_sum_y_by_x": (R.group_sum_y_by_x, R.GROUP_SUM_Y_BY_X_SQL),
    "group_size_by_x": (R.group_size_by_x, R.GROUP_SIZE_BY_X_SQL),
    "group_average_y_by_x": (R.group_average_y_by_x, R.GROUP_AVERAGE_Y_BY_X_SQL),
    "group_min_y_by_x": (R.group_min_y_by_x, R.GROUP_MIN_Y_BY_X_SQL),
    "group_max_y_by_x": (R.group_max_y_by_x, R.GROUP_MAX_Y_BY_X_SQL),
    "group_product_y_by_x": (R.group_product_y_by_x, R.GROUP_PRODUCT_Y_BY_X_SQL),
    "y_stats_by_x": (R.y_stats_by_x, R.Y_STATS_BY_X_SQL),
    "group_take_first_points": (R.group_take_first_points, R.GROUP_TAKE_FIRST_POINTS_SQL),
    "group_drop_first_points": (R.group_drop_first_points, R.GROUP_DROP_FIRST_POINTS_SQL),
    "group_take_while_low_y": (R.group_take_while_low_y, R.GROUP_TAKE_WHILE_LOW_Y_SQL),
    "group_drop_while_low_y": (R.group_drop_while_low_y, R.GROUP_DROP_WHILE_LOW_Y_SQL),
    "points_before_leaving_canvas": (R.points_before_leaving_canvas, R.POINTS_BEFORE_LEAVING_CANVAS_SQL),
    "points_after_leaving_canvas": (R.points_after_leaving_canvas, R.POINTS_AFTER_LEAVING_CANVAS_SQL),
    "pixel_counts_by_hour": (R.pixel_counts_by_hour, R.PIXEL_COUNTS_BY_HOUR_SQL),
    "top_pixels": (R.top_pixels, R.TOP_PIXELS_SQL),
    "brush_density": (R.brush_density, R.BRUSH_DENSITY_SQL),
    "off_canvas_points_by_drawing": (R.off_canvas_points_by_drawing, R.OFF_CANVAS_POINTS_BY_DRAWING_SQL),
    "stroke_summary": (R.stroke_summary, R.STROKE_SUMMARY_SQL),
    "hourly_drawing_time_stats": (R.hourly_drawing_time_stats, R.HOURLY_DRAWING_TIME_STATS_SQL),
    "daily_activity": (R.daily_activity, R.DAILY_ACTIVITY_SQL),
    "stroke_speed_stats": (R.stroke_speed_stats, R.STROKE_SPEED_STATS_SQL),
    "stroke_bounding_boxes_by_hour": (R.stroke_bounding_boxes_by_hour, R.STROKE_BOUNDING_BOXES_BY_HOUR_SQL),
    "late_load_report": (R.late_load_report, R.LATE_LOAD_REPORT_SQL),
    "duplicate_messages_by_payload": (D.duplicate_messages_by_payload, D.DUPLICATE_MESSAGES_BY_PAYLOAD_SQL),
}

# Products of thousands of factors are compared loosely: both sides round.
TOLERANCE = {"group_product_y_by_x": 1e-9}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    query, sql = CASES[name]
    assert_same(query(spark, tables), duck(tables), sql, rel=TOLERANCE.get(name, 1e-9))
