"""Toxicity scores from gradient-boosted trees over a few dense text features.

The features are rates that mean the same in any text: insults per word, insults
close to a second-person pronoun, insults that show only after look-alike
characters are put back, capitals, and exclamation marks. The listed insults are
English; for all other languages, and for insults not listed, words that are far
more frequent in toxic than in clean labelled texts are learned and counted too. So
a language is covered as far as the labels hold toxic texts in it. Words and trees
are learned from three quarters of the labelled rows; an isotonic regression on the
last quarter turns the trees' scores into probabilities.

Labels join the texts by ``doc_id``; neither the id nor any other column is a
feature. Null texts count as empty and get the score of a text without insults.
Repeated documents get equal scores. Without labels of both classes every score
is the share of toxic labels, or 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.columns import SPACE
from strokeflow.session import materialized

#: Labelled rows that a model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: A learned word is in so many different toxic texts at least, and in so many times the share of them that it has of clean texts.
LEAST_TEXTS, TIMES = 3, 10
#: Learned words at most, the most frequent first.
LEARNED_WORDS = 5_000

#: Common insults.
INSULTS = (
    "idiot", "moron", "imbecile", "stupid", "dumb", "dumbass", "fool", "loser", "clown", "trash", "garbage", "scum", "filth", "vermin",
    "worthless", "pathetic", "disgusting", "disgrace", "useless", "coward", "freak", "creep", "pig", "rat", "jerk", "bastard", "bitch",
    "asshole", "retard", "slut", "whore", "fuck", "fucking", "shit", "crap", "subhuman",
)
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "u")
#: Characters often written for letters, and those letters.
LOOKALIKES, LETTERS = "@4310!5$7", "aaeioisst"

_INSULT = r"\b(?:" + "|".join(INSULTS) + r")s?\b"
_YOU = r"\b(?:" + "|".join(SECOND_PERSON) + r")\b"
_NEAR = rf"{_YOU}\W+(?:\w+\W+){{0,4}}?{_INSULT}|{_INSULT}\W+(?:\w+\W+){{0,4}}?{_YOU}"
_MASKED = r"[a-z][@4310!5$7*][a-z@4310!5$7*]*[a-z]"
#: A look-alike beside a letter: without one, no insult is disguised.
_DISGUISED = r"[@4310!5$7*][a-z]|[a-z][@43105$7*]"
#: Insults of four letters or more with any letters between the first and the last starred out.
_STARRED = r"\b(?:" + "|".join(w[0] + "".join(f"[{c}*]" for c in w[1:-1]) + w[-1] for w in INSULTS if len(w) > 3) + r")s?\b"
FEATURES = ("insults", "insult_rate", "near_you", "masked_rate", "masked_insults", "capitals", "marks", "words", "learned", "learned_rate")


def _words(low: Column) -> Column:
    return F.split(low, r"[^\p{L}\p{M}\p{N}]+")


def learned_words(texts: DataFrame) -> list[str]:
    """The words that tell toxic from clean ``texts`` (text, toxic); copies of a text count once."""
    low = F.lower(F.coalesce("text", F.lit("")))
    known = texts.select(low.alias("low"), "toxic").dropDuplicates()
    toxic, clean = known.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0.0))).first()
    words = known.select("toxic", F.explode(F.array_distinct(_words(F.col("low")))).alias("word")).where("word != ''")
    seen = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    telling = seen.where((F.col("t") >= LEAST_TEXTS) & (F.col("t") * (clean + 1) >= TIMES * toxic * (F.col("c") + 1)))
    return [r.word for r in telling.orderBy(F.desc("t"), "c", "word").limit(LEARNED_WORDS).collect()]


def with_features(docs: DataFrame, learned: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and the features of each text; ``learned`` has the words that count beside the listed insults."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern)).cast("double")
    low = F.lower(text)
    counted = docs.select(
        "doc_id", low.alias("_low"),
        (count(text, f"{SPACE}+") + 1).alias("n"),
        (F.length(text) + 1).alias("_chars"),
        count(low, _INSULT).alias("insults"),
        count(low, _MASKED).alias("_masked"),
        count(text, r"\p{Lu}").alias("_capitals"),
        count(text, "[!?]").alias("_marks"),
        (F.size(F.filter(_words(low), lambda w: w.isin(*learned))) if learned else F.lit(0)).cast("double").alias("_learned"),
    )
    # an exclamation mark after a word ends it; elsewhere it can be a letter
    plain = F.translate(F.regexp_replace("_low", r"!+(?![a-z@4310!5$7*])", " "), LOOKALIKES, LETTERS)
    hidden = count(plain, f"{_INSULT}|{_STARRED}") - F.col("insults")
    return counted.select(
        "doc_id",
        F.log1p("insults").alias("insults"),
        (F.col("insults") / F.col("n")).alias("insult_rate"),
        F.when(F.col("insults") > 0, count(F.col("_low"), _NEAR)).otherwise(0.0).alias("near_you"),
        (F.col("_masked") / F.col("n")).alias("masked_rate"),
        F.when(F.col("_low").rlike(_DISGUISED), F.greatest(hidden, F.lit(0.0))).otherwise(0.0).alias("masked_insults"),
        (F.col("_capitals") / F.col("_chars")).alias("capitals"),
        (F.col("_marks") / F.col("_chars")).alias("marks"),
        F.log1p("n").alias("words"),
        F.log1p("_learned").alias("learned"),
        (F.col("_learned") / F.col("n")).alias("learned_rate"),
    )


def _vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


@dataclass(frozen=True)
class Model:
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float
    learned: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability of a toxic label, per row of ``docs``."""
        if self.trees is None or self.calibration is None:
            return docs.select("doc_id", F.lit(self.base).alias("score"))
        raw = self.trees.transform(_vector(with_features(docs, self.learned))).select("doc_id", vector_to_array("probability")[1].alias("p"))
        steps = self.calibration.setFeaturesCol("p").setPredictionCol("q").transform(raw)
        # the steps of the calibration are flat: a trace of the trees' own score keeps order inside one
        return steps.select("doc_id", (F.col("q") * 0.999 + F.col("p") * 0.001).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from up to ``rows`` labelled documents; ``labels`` has ``doc_id`` and ``toxic``."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4))
    texts = materialized(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-texts")
    learned = tuple(learned_words(texts.where(part > 0)))
    data = materialized(with_features(texts, learned).join(texts.select("doc_id", "toxic").dropDuplicates(), "doc_id"), "toxicity-training")
    base, classes = data.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.countDistinct("toxic")).first()
    trained, rest = (_vector(data.where(c)) for c in (part > 0, part == 0))
    if classes < 2 or min(x.select("toxic").distinct().count() for x in (trained, rest)) < 2:
        return Model(None, None, base)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(trained)
    held = trees.transform(rest).select("toxic", vector_to_array("probability")[1].alias("p"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="p").fit(held)
    return Model(trees, calibration, base, learned)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum: never learned from, so scores can be judged on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that saw only labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = fit(docs, labels).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
