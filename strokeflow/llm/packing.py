"""Packing tokenised documents into training windows in their own order.

The tokens of a partition form one stream. Where to cut it into windows is a
shortest path over the ends of documents and sentences: a window costs its
padding, a cut inside a document a truncation penalty. The cheapest predecessor
of each end lies at most one window back, so a monotone queue finds it in
constant time. What is left at the end of a partition is cut into windows whose
lengths are powers of two, which need no padding.

Documents are tokenised where they are read: nothing is shuffled, and a task
holds a few megabytes of text at a time (or one document, if that is larger).
Running a partition again gives the same windows. Null and empty texts are just
an end-of-document token; null ids are kept; every row is packed, repeated or not.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm.words import blocks

WINDOW = 4096
#: Costs in tokens of padding: a cut at the end of a sentence, and one anywhere else inside a document.
SENTENCE_CUT, WORD_CUT = 4, 64
#: Distinct words whose tokens a worker remembers.
CACHED_WORDS = 900_000
PIECES = (
    "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class Words:
    """Tokens of texts, found once per distinct word: white space always ends a token, and so does punctuation after a letter."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # of all known words, in a row

    def encode(self, words: pa.Array) -> np.ndarray:
        """The number of each word of ``words``, which are distinct, among the known ones."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        listed = words.to_pylist()
        found = np.fromiter((self.known.get(w, -1) for w in listed), np.int64, len(listed))
        new = found < 0
        if new.any():
            # words of letters only are one run for the tokenizer: many go in one text and are told apart by their last tokens
            plain = new & pc.match_substring_regex(words, r"^\pL+$").to_numpy(zero_copy_only=False)
            order = [listed[i] for i in np.flatnonzero(plain)]
            ids = np.array(self.tokenizer.encode(" ".join(order), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(order):  # not so with this tokenizer
                plain[:], order, ids, ends = False, [], ids[:0], ends[:0]
            rest = [listed[i] for i in np.flatnonzero(new & ~plain)]
            coded = [e.ids for e in self.tokenizer.encode_batch(rest, add_special_tokens=False)]
            more = np.fromiter(chain.from_iterable(coded), np.uint32)
            ends = np.concatenate([ends, len(ids) + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))])
            base = len(self.known)
            self.known.update(zip(order + rest, range(base, base + len(ends))))
            self.ends = np.concatenate([self.ends, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, ids, more])
            found[plain] = base + np.arange(len(order))
            found[new & ~plain] = base + len(order) + np.arange(len(rest))
        return found

    def tokens(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``texts``, each followed by ``end_id``, and how many each text has."""
        spaced = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
        if not pc.any(pc.match_substring(spaced, "<|")).as_py():  # special tokens are told by their case
            spaced = pc.ascii_lower(spaced)
        spaced = pc.replace_substring(spaced, "\u0130", "i\u0307")  # in small letters it ends in a mark, which goes with the punctuation after it
        split = pc.split_pattern(pc.replace_substring_regex(spaced, r"(\pL)([.,!?;:])", r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        found = self.encode(coded.dictionary)[coded.indices.to_numpy()]
        n = self.ends[found + 1] - self.ends[found]
        ends = np.cumsum(n)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[found] - (ends - n), n)
        last = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        upto = np.concatenate([[0], ends])[last]
        return np.insert(self.ids[at], upto, end_id), np.diff(upto, prepend=0) + 1


@lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> Words:
    """The words of this worker, kept from task to task."""
    return Words(tokenizer_json)


def best_cuts(at: np.ndarray, cost: np.ndarray, window: int, whole: bool) -> list[int]:
    """The cheapest cuts of a stream that begins at 0.

    ``at`` holds the places where a cut is allowed, ascending and at most
    ``window`` apart; ``cost`` what each costs. The last cut is the last place if
    ``whole``, else the cheapest within the last window.
    """
    places, costs = [0, *at.tolist()], [0, *cost.tolist()]
    total, before = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + place, index), ascending in both
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - window:
            queue.popleft()
        least, before[j] = queue[0]
        total[j] = t = costs[j] + window - place + least
        while queue and queue[-1][0] >= t + place:
            queue.pop()
        queue.append((t + place, j))
    j = len(places) - 1
    if not whole:
        j = min((i for i in range(1, len(places)) if places[i] > places[-1] - window), key=lambda i: (total[i], -i))
    cuts = []
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def tail(length: int, window: int) -> list[int]:
    """The last ``length`` tokens as windows: powers of two while a cut costs less than the padding it saves."""
    parts = []
    while length & (length - 1) and window - length > WORD_CUT * length.bit_count():
        parts.append(1 << (length.bit_length() - 1))
        length -= parts[-1]
    return [*parts, length] if length else parts


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    cost = np.full(len(ids) + 1, -1)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    at = np.flatnonzero(cost >= 0)
    gaps = np.diff(at, prepend=0)
    for i in np.flatnonzero(gaps > window):  # a sentence longer than a window can be cut at any token
        cost[at[i] - gaps[i] + 1 : at[i]] = WORD_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def pack(batches: Iterable[pa.RecordBatch], words: Words, end_id: int, window: int, partition: int) -> Iterator[pa.RecordBatch]:
    """The pieces of the documents (id, text) of one partition."""
    ends_sentence = np.zeros(max(len(words.last), end_id + 1), bool)
    ends_sentence[[words.tokenizer.encode(mark, add_special_tokens=False).ids[-1] for mark in ".!?"]] = True
    ids = np.zeros(0, np.uint32)  # tokens not yet in a window, and the documents they belong to:
    names: pa.Array | None = None
    left, whole = np.zeros(0, np.int64), np.zeros(0, np.int64)  # tokens of each that are left, and of all
    sequence = partition << 36

    def pieces(cuts: np.ndarray) -> pa.RecordBatch:
        doc_end = np.cumsum(left)
        ends = np.union1d(cuts, doc_end[doc_end <= cuts[-1]])
        starts = np.concatenate([[0], ends[:-1]])
        doc, window_no = np.searchsorted(doc_end, starts, "right"), np.searchsorted(cuts, starts, "right")
        first = np.concatenate([[0], cuts[:-1]])[window_no]
        data = ids[: cuts[-1]].astype("<u4").tobytes()
        return pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(doc)), pa.array(whole[doc] - (doc_end[doc] - starts)), pa.array(ends - starts), pa.array(whole[doc]),
                pa.array(sequence + window_no), pa.array(starts - first), pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
            ],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    for block in blocks(batches):
        new, counts = words.tokens(block.column(1), end_id)
        ids = np.concatenate([ids, new])
        names = block.column(0) if names is None else pa.concat_arrays([names, block.column(0)])
        left, whole = np.concatenate([left, counts]), np.concatenate([whole, counts])
        if len(ids) < 8 * window:
            continue
        doc_end = np.cumsum(left)
        cuts = np.array(best_cuts(*_cut_places(ids, doc_end, ends_sentence, window), window, whole=False))
        yield pieces(cuts)
        sequence += len(cuts)
        ids = ids[cuts[-1] :]
        done = int(np.searchsorted(doc_end, cuts[-1], "right"))
        left, whole, names = np.diff(doc_end[done:], prepend=cuts[-1]), whole[done:], names.slice(done)
    if len(ids):
        cuts = best_cuts(*_cut_places(ids, np.cumsum(left), ends_sentence, window), window, whole=True)
        last = cuts[-2] if len(cuts) > 1 else 0
        yield pieces(np.array([*cuts[:-1], *(last + np.cumsum(tail(cuts[-1] - last, window)))]))


def packed(docs: DataFrame, tokenizer_json: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) as pieces of windows.

    A piece holds the tokens ``ids`` (little-endian, 32 bits each) from ``start``
    on of a document with ``doc_tokens`` tokens, at ``offset`` of the window
    ``sequence_id``. ``tokenizer_json`` is the content of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack(batches, _words(shared.value), end_id, window, TaskContext.get().partitionId())

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of all documents lies in the packed windows, with a checksum of each piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packed(docs, read_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
