"""Reading the curated Parquet tables by name from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The project's tables and the Spark types their columns are read as.
TABLE_COLUMNS = {
    "pointer_events": ["client_id", "seq", "ms", "kind", "x", "y", "received_at"],
    "stroke_points": ["seq", "drawing_id", "ms", "x", "y", "ingested_at"],
    "log_lines": ["path", "byte_offset", "line"],
    "drawing_messages": ["message_key", "client_id", "received_at", "payload"],
    "drawings": ["drawing_id", "client_id", "received_at", "parts"],
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
}


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table; later projections and filters are pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
