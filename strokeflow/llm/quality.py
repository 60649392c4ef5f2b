"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements, so a policy (a named, versioned choice of rules
that reject) is a bit mask applied later: changing a policy, or asking what one
rule alone costs, never reads a text again.

Everything is a column expression over one document, so the ledger needs no
shuffle and a very long document costs n log n in its own length. A null or
empty text has no words and fails ``few_words``. Repeated rows are judged
independently. Extra columns pass through; a column of the input named like a
ledger column is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.columns import SPACE, let, words_of

#: Rule name and the condition under which a document fails it. The bit of a rule is its position: only append.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "20 * n_symbols > word_chars"),
    ("repeated_lines", "20 * n_dup_lines > 7 * n_lines"),
    ("capitals", "10 * n_capitals > 3 * word_chars"),
    ("short_words", "2 * word_chars < 5 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Policy:
    """Which rules reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
PROSE = Policy("prose-1", tuple(name for name, _ in RULES))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""

    def grams(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )

    def starts(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        repeated = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(at, zero, step, lambda a: a["n"])

    def count(g: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(g, lambda x: x["h"])))
        return F.when(distinct == F.size(g), F.lit(0)).otherwise(covered(let(F.sort_array(g), starts)))

    return let(let(words, grams), count)


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements (``MEASURES``) and ``failed``, the bits of the rules each document fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    own = [c for c in docs.columns if c not in (*MEASURES, "failed")]
    measured = (
        docs.select(*own, words_of(F.col("text")).alias("_words"), lines.alias("_lines"))
        .select(
            *own,
            F.size("_words").cast("long").alias("n_words"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("_words")).cast("long").alias("n_repeat_words"),
            (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
        )
    )
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, (_, fails) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policies: tuple[Policy, ...] = (BASE, PROSE)) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and documents that only this rule rejects.

    The ledger shrinks to one count per combination of bits before anything is compared.
    """
    seen = entries.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    names = [name for name, _ in RULES]
    each = F.array(
        *(
            F.struct(F.lit(p.version).alias("policy"), F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"), F.lit(p.mask).cast("long").alias("mask"))
            for p in policies
            for r in p.rules
        )
    )
    rows = seen.select("failed", "n", F.inline(each))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_rejected_alone"),
    )


def keep_good(docs: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with the columns they came with, whatever their names."""
    return ledger(docs.select("text", F.struct("*").alias("row"))).where(passes(policy)).select("row.*")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base policy and of the prose policy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"), "n_lines", "n_capitals", "failed",
    )
