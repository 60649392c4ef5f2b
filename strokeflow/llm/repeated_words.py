"""Removing passages of 20 words that a corpus has held before.

Repeats are the deep inner nodes of a suffix tree: a node whose path spells 20
words or more and that has several leaves is a passage with several places. One
tree over a corpus fits nowhere, so suffixes are split into groups that share a
part of their beginning (see ``anchors``), and a task builds the subtrees of its
groups. It grows them level by level with variable-length prefixes: suffixes that
share a prefix stay together and get a longer one, a suffix alone with its prefix
is a leaf and leaves the group, until 20 words are spelled. The first place of each
remaining node keeps its words.

Words are compared unchanged; a null text has none. First means the smaller id, or
the earlier start in one document. Passages are judged on the input, never across
documents. Ids have to be unique: rows that repeat an id and its text count as one
document; a document without an id stays whole and lends no evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm import anchors
from strokeflow.llm.anchors import Batches
from strokeflow.llm.words import blocks, hashed, split, windows

WINDOW = 20
#: Words that an anchor has, and by which a prefix grows.
STEP = 5


def _find(batches: Batches) -> Batches:
    for block in blocks(batches):
        words, counts = split(block.column(1))
        gram, n = windows(hashed(words), counts, STEP, short=False)
        yield anchors.run_rows(block.column(0), anchors.runs(gram, n, WINDOW - STEP + 1, 1))


def _cut(batches: Batches) -> Batches:
    def items(text: str):
        words = text.encode().split()
        return len(words), lambda a, b: b" ".join(words[a:b])

    yield from anchors.cut_pieces(batches, items, WINDOW)


def deep_nodes(gram: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes below nodes that spell ``WINDOW`` words and have several leaves, and those nodes.

    ``gram`` has the hash of the ``STEP`` words from each place on, ``suffix`` the places where suffixes begin.
    """
    kept, node = np.arange(len(suffix)), np.zeros(len(suffix), np.int64)
    for depth in range(0, WINDOW, STEP):
        label = gram[suffix[kept] + depth]
        order = np.lexsort((label, node))
        new = np.ones(len(order), bool)
        new[1:] = (label[order][1:] != label[order][:-1]) | (node[order][1:] != node[order][:-1])
        child = np.cumsum(new) - 1
        inner = np.bincount(child, minlength=1)[child] > 1
        kept, node = kept[order[inner]], child[inner]
    return kept, node


def _compare(batches: Batches) -> Batches:
    for firsts, copies in anchors.distinct_pieces(batches, both=False):
        if len(firsts) > 1:
            doc, first, n = (np.array([f[k] for f in firsts]) for k in range(3))
            words, counts = split(pa.array([f[4] for f in firsts], pa.binary()).cast(pa.string()))
            gram, grams = windows(hashed(words), counts, STEP, short=False)
            piece = np.repeat(np.arange(len(firsts)), n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            kept, node = deep_nodes(gram, (np.cumsum(grams) - grams)[piece] + step)
            place = (first[piece] + step)[kept]
            order = np.lexsort((place, doc[piece[kept]], node))
            later = np.zeros(len(order), bool)
            later[1:] = node[order][1:] == node[order][:-1]
            gone = kept[order[later]]
            copies += zip(doc[piece[gone]].tolist(), (first[piece] + step)[gone].tolist(), [1] * len(gone))
        yield anchors.repeat_rows(copies)


def _finish(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            gone = anchors.covered(len(words), found, WINDOW) if found.is_valid else np.zeros(0, bool)
            kept = [w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words
            rows.append((len(words), int(gone.sum()), b" ".join(kept)))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), columns[0], columns[1], columns[2].cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the words ``kept``, joined by one space, and the number of words and of removed words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return anchors.repeated_windows(rows, _find, _cut, _compare, _finish, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all earlier-seen 20-word passages are gone, as a digest."""
    left = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
