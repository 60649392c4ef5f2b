"""Reading a folder of point-log text files with the byte offset of every line.

Files are read as Spark reads text, so a large one is cut into splits and many small ones
share a task. Only a line feed ends a line: carriage returns and byte-order marks stay.
A task counts bytes from the start of its split. The files are read once, however many they are; from
the lines stored then follow how many bytes lie in the splits before, and what Spark's reader leaves out
at both ends of a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.session import materialized


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line (path, split, size, line) its distance in bytes from the first line of its split."""
    last, reached = None, 0
    for batch in batches:
        if not len(batch):
            continue
        path, split, length, line = batch.columns
        size = pc.binary_length(line).to_numpy().astype(np.int64) + 1
        changes = pc.or_(pc.not_equal(path.slice(1), path.slice(0, len(path) - 1)), pc.not_equal(split.slice(1), split.slice(0, len(split) - 1)))
        new = np.append(last != (path[0].as_py(), split[0].as_py()), changes.to_numpy(zero_copy_only=False))
        upto = np.cumsum(size) - size
        at = upto - np.maximum.accumulate(np.where(new, upto, 0))
        at[~np.maximum.accumulate(new)] += reached
        last, reached = (path[-1].as_py(), split[-1].as_py()), int(at[-1] + size[-1])
        yield pa.RecordBatch.from_arrays([path, split, length, pa.array(at), line], names=["path", "split", "size", "at", "line"])


def _relative(path: Column, prefix: str) -> Column:
    """A file's path below ``prefix``; Spark gives it with escaped characters."""
    plain = F.url_decode(F.replace(F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.substring(plain, len(urlsplit(prefix).path) + 1, 2**31 - 1)


def folder_files(spark: SparkSession, root: str, empty: bool = True) -> DataFrame:
    """``path`` (relative to ``root``), ``length`` and ``content`` of every file under ``root``.

    Spark gives files without content no task; unless ``empty`` is false, they are added
    from the listing that it keeps.
    """
    prefix = _qualified(spark, root) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    relative = F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(F.col("path"))
    full = files.select(relative.alias("path"), "length", "content")
    if not empty:
        return full
    rest = _listed(spark, prefix, files.inputFiles()).join(full.select("path"), "path", "left_anti")
    return full.unionByName(rest.select("path", F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content")))


def _listed(spark: SparkSession, prefix: str, files: list[str]) -> DataFrame:
    start = len(urlsplit(prefix).path)
    return spark.createDataFrame([(unquote(urlsplit(f).path)[start:],) for f in files], "path string")


def read_point_log_folder(spark: SparkSession, root: str, lf_terminated: bool = False) -> DataFrame:
    """Every line of every file under ``root``: path (relative to ``root``), byte_offset (of the line's
    first byte) and line (without its LF).

    With ``lf_terminated=False`` an LF separates lines, so a file ending in LF has an empty last line
    and an empty file has one line; with ``True`` every line ends with an LF, as in text written by Spark.
    """
    prefix = _qualified(spark, root) + "/"
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    lines = text.select(
        _relative(F.col("_metadata.file_path"), prefix).alias("path"), F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_size").alias("size"), F.col("value").alias("line")
    )
    lines = materialized(lines.mapInArrow(_within_splits, "path string, split long, size long, at long, line string"), "log-lines")
    # per split: bytes of its lines with a line feed each; of a whole file that is its size, one more if the last line
    # has none, and three less if the reader took a byte-order mark from the first line
    splits = lines.groupBy("path", "split", "size").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    file = Window.partitionBy("path")
    measured = splits.select(
        "path", "split", "size",
        (F.col("size") - F.sum("bytes").over(file)).alias("rest"),
        F.coalesce(F.sum("bytes").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    measured = materialized(measured.withColumn("marked", F.col("rest") >= 2), "log-splits")
    moved = measured.where("before > 0 or marked").select("path", "split", "before", "marked")
    placed = lines.join(moved, ["path", "split"], "left")
    first = (F.col("at") == 0) & (F.coalesce("before", F.lit(0)) == 0)
    marked = F.coalesce("marked", F.lit(False))
    found = placed.select(
        "path",
        (F.col("at") + F.coalesce("before", F.lit(0)) + F.when(marked & ~first, 3).otherwise(0)).alias("byte_offset"),
        F.when(marked & first, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )
    if lf_terminated:
        return found
    last = measured.where("rest in (0, 3)").select("path", F.col("size").alias("byte_offset")).distinct()
    empty = _listed(spark, prefix, text.inputFiles()).join(measured.select("path"), "path", "left_anti").withColumn("byte_offset", F.lit(0).cast("long"))
    return found.unionByName(last.unionByName(empty).withColumn("line", F.lit("")))
