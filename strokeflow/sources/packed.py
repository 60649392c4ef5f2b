"""Packing many small files into few large ones, from which each can be restored.

A pack is a Parquet file with a row per original: its path, size, SHA-256 and bytes.
Rows are sorted by path and carry a Bloom filter on it, so one file is found again
without reading the packs whole. Originals must be below 2 GB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.sources.keyed_table import path_exists
from strokeflow.sources.point_log import folder_files

#: Bytes of originals in one pack, about.
PACK_BYTES = 256 << 20


def pack_folder(spark: SparkSession, root: str, packs: str, pack_bytes: int = PACK_BYTES) -> None:
    """Packs all files under ``root`` that are not in ``packs`` yet.

    The number of packs follows the size of what is added. A file that was packed once is left
    out, so a rerun adds nothing; after a failed run the next one adds what is missing.
    """
    files = folder_files(spark, root)
    if path_exists(spark, packs):
        files = files.join(spark.read.parquet(packs).select("path"), "path", "left_anti")
    # sizes come from the listing: no file is opened for this
    files_in, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    if files_in:
        rows = files.select("path", F.col("length").alias("n_bytes"), F.sha2("content", 256).alias("sha256"), "content")
        packed = rows.repartition(-(-size // pack_bytes) or 1, "path").sortWithinPartitions("path")
        packed.write.mode("append").option("parquet.bloom.filter.enabled#path", "true").parquet(packs)


def restored_files(spark: SparkSession, packs: str) -> DataFrame:
    """``path``, ``n_bytes``, ``sha256`` and ``content`` of every packed file; damaged content fails the job."""
    packed = spark.read.parquet(packs)
    damaged = F.raise_error(F.concat(F.lit("damaged in its pack: "), "path")).cast("binary")
    return packed.withColumn("content", F.when(F.sha2("content", 256) == F.col("sha256"), F.col("content")).otherwise(damaged))


def line_count(content: Column) -> Column:
    """The number of line feeds plus one, whatever the encoding."""
    text = F.decode(content, "ISO-8859-1")
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + F.lit(1).cast("long")
