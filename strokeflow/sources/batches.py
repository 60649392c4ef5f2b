"""Tables that grow by whole batches, each in a folder of its own.

A batch counts from the moment that Spark has marked its folder as complete. What a
failed run left behind is never read, and is replaced when the same batch is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "batch="


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete batches under ``path``, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [f.getPath() for f in fs.listStatus(root) if f.isDirectory() and f.getPath().getName().startswith(PREFIX)]
    return sorted(f.getName()[len(PREFIX) :] for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def write_batch(rows: DataFrame, path: str, name: str, form: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    rows.write.mode("overwrite").format(form).partitionBy(*partition_by).save(f"{path}/{PREFIX}{name}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str, names: list[str] | None = None) -> DataFrame:
    """The rows of the complete batches, or of those named; no rows while there are none."""
    found = finished_batches(spark, path) if names is None else names
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{PREFIX}{n}" for n in found))
