"""Finding benchmark passages in a corpus by a prefix-filtered containment join.

An item is cut into windows of ten consecutive words (an item of fewer words is
one window). A window occurs in a document only if all its shingles do, so the
join needs a single one of them: shingles are ordered by how often the corpus
holds them, and each window is looked up by its rarest (its necessary prefix).
A candidate must fit between the first and the last word of the document, and
counts only if every shingle that covers the window stands at its own position.

Documents are never compared with each other or moved: one scan looks up their
shingles among those of the benchmark, and all that follows works on the few
that match. Words are compared in lower-case (A-Z only); they are maximal runs
of ASCII letters, digits and non-ASCII characters.

A null or empty text has no words. Items without an id or without words are
ignored. Repeated items count once per id. Repeated documents give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.columns import let
from strokeflow.session import materialized

WINDOW = 10
SHINGLE = 3
#: Up to so many distinct benchmark shingles (16 bytes each) are sent to every executor; beyond it both sides are shuffled.
BROADCAST_SHINGLES = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text before they are lower-cased."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")


def _lower(word: Column) -> Column:
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _shingles(words: Column, size: int) -> Column:
    """The hash of ``size`` words at each position."""

    def each(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
            lambda x, i: F.struct(i.alias("pos"), F.xxhash64(x, *(F.get(w, i + k) for k in range(1, size))).alias("h")),
        )

    return let(F.transform(words, _lower), each)


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows: ``win``, its ``length`` in words and the ``cover`` of shingles that spell it, by item."""
    listed = items.where(F.col("item_id").isNotNull()).select("item_id", F.transform(words_of(F.col("text")), _lower).alias("w"))
    length = F.least(F.size("w"), F.lit(WINDOW))
    start = F.explode(F.sequence(F.lit(1), F.size("w") - length + 1))
    cut = listed.where(F.size("w") > 0).select("item_id", "w", length.alias("length"), start.alias("start"))
    cut = cut.select("item_id", "length", F.slice("w", F.col("start"), F.col("length")).alias("w")).distinct()
    size = F.least(F.col("length"), F.lit(SHINGLE))
    at = F.array_distinct(F.transform(F.sequence(F.lit(0), F.ceil(F.col("length") / size).cast("int") - 1), lambda k: F.least(k * size, F.col("length") - size)))
    spelled = lambda p: F.when(size == 1, F.xxhash64(F.get("w", p))).when(size == 2, F.xxhash64(F.get("w", p), F.get("w", p + 1))).otherwise(
        F.xxhash64(F.get("w", p), F.get("w", p + 1), F.get("w", p + 2))
    )
    cover = F.transform(at, lambda p: F.struct(p.alias("pos"), spelled(p).alias("h")))
    return cut.select("item_id", F.concat_ws(" ", "w").alias("win"), "length", size.alias("size"), cover.alias("cover"))


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every occurrence of a window: ``doc_id``, ``start`` (in words), ``length`` and ``win``, its words."""
    return _leaks(docs, materialized(_windows(items), "benchmark-windows"))


def _leaks(docs: DataFrame, by_item: DataFrame) -> DataFrame:
    windows = by_item.drop("item_id").dropDuplicates(["win"])
    sizes = [r[0] for r in windows.select("size").distinct().collect()]
    if not sizes:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("win")).where(F.lit(False))
    known = windows.select(F.explode("cover.h").alias("h")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    own = let(words_of(F.col("text")), lambda w: F.concat(*(_shingles(w, n) for n in sizes)))
    found = materialized(docs.select("doc_id", F.inline(own)).join(known, "h", "left_semi").distinct(), "benchmark-shingles")

    # the rarest shingle of each window; a window with a shingle that no document holds cannot occur
    often = found.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    spelled = windows.select("win", F.inline("cover")).join(often, "h", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "h", "pos")).alias("rarest")
    prefix = spelled.groupBy("win").agg(rarest).where("rarest.n > 0").select("win", F.col("rarest.h").alias("h"), F.col("rarest.pos").alias("at"))
    prefix = prefix.join(windows.select("win", "length", "cover"), "win")

    start = (F.col("pos") - F.col("at")).alias("start")
    candidates = found.join(prefix, "h").select("doc_id", start, "length", "win", "cover").where("start >= 0")
    due = candidates.select("doc_id", "start", "length", "win", F.size("cover").alias("n"), F.inline("cover")).withColumn("pos", F.col("pos") + F.col("start"))
    right = due.join(found, ["doc_id", "pos", "h"]).groupBy("doc_id", "start", "length", "win").agg(F.count(F.lit(1)).alias("got"), F.max("n").alias("n"))
    return right.where("got = n").select("doc_id", "start", "length", "win")


def report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, those inside any leaked window, and the benchmark items it holds words of."""
    by_item = materialized(_windows(items), "benchmark-windows")
    found = materialized(_leaks(docs, by_item), "benchmark-leaks")
    covered = found.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    named = found.select("doc_id", "win").join(by_item.select("win", "item_id"), "win").select("doc_id", "item_id").distinct()
    ids = F.sort_array(F.collect_list(F.col("item_id").cast("string")))
    held = named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_items"), F.array_join(ids, ",").alias("items"))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits.join(held, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", F.lit("")).alias("items"),
    )


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window. A row without an id is kept: nothing can be found under it."""
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, over both whole tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    return report(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.col("items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
