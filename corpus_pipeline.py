"""From raw documents to packed training windows.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept and the folder of tables, and returns a DataFrame; all but the last
return documents again. ``run`` stores what each step returns in the shared
checkpoint folder, so a lost executor or a failed step never repeats the ones before.

Rules reject junk, one document of each group of near duplicates stays, documents
that hold benchmark passages go, personal data is replaced, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strokeflow.llm import decontaminate, near_dups, packing, pseudonyms, quality
from strokeflow.session import materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dups.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pseudonyms.pseudonymised(docs, pseudonyms.key_of(spark))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed(docs, packing.read_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed windows of the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
