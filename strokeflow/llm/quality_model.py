"""Quality scores from a logistic regression over hashed word n-grams.

Each word counts as itself and by its shape: its letters shrink to one per run of a
case, other characters stay, and a word that repeats the one before is marked. So
junk made of unseen words, such as "Zork### blib&&&" or one word many times, is still
known by its form. Runs of one and two words and of one to three shapes are hashed
into a fixed number of weights. A text scores the scaled mean of the weights of its
n-grams: one sparse dot product, the same for short and long texts.

Weights are learned by follow-the-regularised-leader updates, which keep the weights
of n-grams that tell nothing at exactly 0 (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013). Learning visits a bounded number of labelled texts in
a fixed order inside one task; scoring reads every text once, where it lies.

Null and empty texts have no n-grams and get the score of the intercept. Repeated
texts get equal scores; of several labels for one id the lowest counts. Without labels
of both classes every score is the share of good labels, or 0.5 if there are none.
Only ``doc_id``, ``text`` and ``quality`` are read, whatever else the tables hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.words import blocks, mix, split, windows

#: Labelled rows that a model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 10_000
#: Number of weights, a power of two; the last one is the intercept.
WEIGHTS = 1 << 20
WORD_GRAMS, SHAPE_GRAMS = 2, 3
#: Times that learning goes through the labelled texts.
PASSES = 2
#: What the mean weight of a text is multiplied by.
SCALE = 20.0


@dataclass(frozen=True)
class Leader:
    """Settings of the updates: step size (``alpha``, ``beta``) and the pull of weights to 0 (``l1``, ``l2``)."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def _shapes(words: pa.Array) -> pa.Array:
    """``words`` with runs of small letters, of capitals and of digits shrunk to one character."""
    for pattern, sign in ((r"\p{Lu}{2,}", "AA"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Nd}+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def _coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and of their shapes."""
    from pandas.util import hash_array

    coded = words.dictionary_encode()
    at = coded.indices.to_numpy()
    hashes = [hash_array(d.to_numpy(zero_copy_only=False).astype(object), categorize=False) for d in (pc.utf8_lower(coded.dictionary), _shapes(coded.dictionary))]
    return hashes[0][at], hashes[1][at]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weights that the n-grams of each text use, text by text, and how many each text has."""
    words, counts = split(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(len(counts), np.int64)
    word, shape = _coded(words)
    first = np.zeros(len(word), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    again = np.concatenate([[False], word[1:] == word[:-1]]) & ~first
    shape = np.where(again, mix(shape, 3), shape)
    found, owners = [], []
    for of, longest, salt in ((word, WORD_GRAMS, 16), (shape, SHAPE_GRAMS, 32)):
        for size in range(1, longest + 1):
            gram, n = windows(of, counts, size, short=False)
            found.append((mix(gram, salt + size) % np.uint64(WEIGHTS - 1)).astype(np.int64))
            owners.append(np.repeat(np.arange(len(n)), n))
    owner = np.concatenate(owners)
    return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(counts))


def _chance(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _learner(settings: Leader):
    """A task that learns from all its rows (text, good) and returns the weights other than 0."""

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pulled = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -pulled / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for block in blocks(batches, text=0):
            gram, counts = grams(block.column(0))
            for one, good in zip(np.split(gram, np.cumsum(counts)[:-1]), block.column(1).to_pylist()):
                at, times = np.unique(one, return_counts=True)
                seen.append((np.append(at, WEIGHTS - 1).astype(np.int32), np.append(SCALE * times / max(1, len(one)), 1).astype(np.float32), good))
        z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
        for _ in range(PASSES):
            for at, value, good in seen:
                w = weights(z[at], n[at])
                step = (_chance(float(w @ value)) - good) * value
                more = n[at] + step * step
                z[at] += step - (np.sqrt(more) - np.sqrt(n[at])) / settings.alpha * w
                n[at] = more
        learned = weights(z, n)
        used = np.flatnonzero(learned)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(learned[used])], names=["at", "weight"])

    return run


@dataclass(frozen=True)
class Model:
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability of a good label, per row of ``docs``."""
        weights = self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                gram, counts = grams(block.column(1))
                upto = np.concatenate([[0.0], np.cumsum(weights[gram])])
                ends = np.concatenate([[0], np.cumsum(counts)])
                mean = (upto[ends[1:]] - upto[ends[:-1]]) / np.maximum(counts, 1)
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(_chance(SCALE * mean + weights[-1]))], names=["doc_id", "score"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, settings: Leader = Leader()) -> Model:
    """A model from up to ``rows`` labelled documents; ``labels`` has ``doc_id`` and ``quality`` (1 is good).

    The chosen labels are few enough to send to every task, so no text is moved but theirs.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    weights = np.zeros(WEIGHTS)
    good, classes = chosen.agg(F.coalesce(F.avg("good"), F.lit(0.5)), F.countDistinct("good")).first()
    if classes < 2:
        weights[-1] = np.log(max(good, 1e-9) / max(1 - good, 1e-9))
        return Model(weights)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "good")
    for row in ordered.mapInArrow(_learner(settings), "at long, weight double").collect():
        weights[row["at"]] = row["weight"]
    return Model(weights)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum: never learned from, so scores can be judged on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that saw only labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    scored = fit(docs, labels).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
