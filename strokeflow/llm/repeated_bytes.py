"""Removing every passage of 200 bytes that a corpus holds more than once.

The repeated passages are found in a Burrows-Wheeler order built column by column
over many strings at once. Each round inserts one byte of every string: the order
of the strings by what they end in is updated with a stable counting sort, and so
is the length of what each has in common with its neighbour. A string whose common
part reaches 200 bytes ends a repeated passage there. The strings are pieces of
texts aligned at a shared anchor (see ``anchors``), so a round costs their number,
not the length of all that was inserted before, and no piece exceeds 400 bytes.

Texts are their UTF-8 bytes; null is empty. Passages are judged on the input, never
across documents. Ids have to be unique: rows that repeat an id and its text count
as one document; a document without an id stays whole and lends no evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.llm import anchors
from strokeflow.llm.anchors import Batches
from strokeflow.llm.words import mix

WINDOW, GRAM = 200, 32
#: Bytes hashed at a time; a longer text is taken in overlapping parts.
BLOCK = 1 << 20
#: Follows the last byte of a string; equal to nothing.
END = 256


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on (of what is there, at the end)."""
    out, wide = mix(np.arange(256, dtype=np.uint64))[data], 1
    while wide < GRAM:
        factor = np.uint64((0xD6E8FEB86659FD93 * (2 * wide + 1)) % 2**64)
        after = np.concatenate([out[wide:], np.zeros(min(wide, len(out)), np.uint64)])
        out = out * factor + after
        wide *= 2
    return mix(out)


def _find(batches: Batches) -> Batches:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        parts = [(i, a, min(a + BLOCK + WINDOW - 1, e)) for i, (b, e) in enumerate(zip(ends, ends[1:])) for a in range(b, max(e - WINDOW + 1, b), BLOCK)]
        part, size = 0, 0
        for k, (_, a, e) in enumerate(parts, 1):
            size += e - a
            if size >= BLOCK or k == len(parts):
                own = parts[part:k]
                joined = np.concatenate([data[a:e] for _, a, e in own])
                text, first, n, lead, key = anchors.runs(_grams(joined), np.array([e - a for _, a, e in own]), WINDOW, GRAM)
                doc = np.array([i for i, _, _ in own])
                before = np.array([a - ends[i] for i, a, _ in own])
                yield anchors.run_rows(batch.column(0), (doc[text], first + before[text], n, lead, key))
                part, size = k, 0


def _cut(batches: Batches) -> Batches:
    def items(text: str):
        data = text.encode()
        return len(data), lambda a, b: data[a:b]

    yield from anchors.cut_pieces(batches, items, WINDOW)


def repeated_ends(columns: np.ndarray, window: int) -> np.ndarray:
    """Which strings have, at each column, the last ``window`` symbols in common with another.

    ``columns`` holds a row per column with the symbol of every string; ``END`` is equal to nothing.
    """
    count = columns.shape[1]
    out = np.zeros(columns.shape, bool)
    order = np.arange(count)
    begin = np.zeros(count + 1, np.int32)  # where the common part with the string before begins; one more to end ranges
    for k, column in enumerate(columns):
        symbol = column[order]
        moved = np.argsort(symbol, kind="stable")
        symbol, order = symbol[moved], order[moved]
        new = np.full(count + 1, k + 1, np.int32)
        if count > 1:
            same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] != END)) + 1
            low, high = moved[same - 1] + 1, moved[same]
            new[same] = begin[high]
            apart = low < high  # others stood between: what all have in common is the least
            if apart.any():
                new[same[apart]] = np.maximum.reduceat(begin, np.stack([low[apart], high[apart] + 1], 1).ravel())[::2]
        begin = new
        if k >= window - 1:
            hit = begin <= k - window + 1  # in common with the string before, or with the one after
            out[k, order] = hit[:-1] | hit[1:]
    return out


def _aligned(firsts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as columns, with their anchors in one; and the column in which each piece begins."""
    lead = np.array([f[3] for f in firsts])
    size = np.array([len(f[4]) for f in firsts])
    begin = lead.max() - lead
    columns = np.full(((begin + size).max(), len(firsts)), END, np.uint16)
    string = np.repeat(np.arange(len(firsts)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[string]
    columns[at, string] = np.frombuffer(b"".join(f[4] for f in firsts), np.uint8)
    return columns, begin


def _compare(batches: Batches) -> Batches:
    for firsts, copies in anchors.distinct_pieces(batches, both=True):
        if len(firsts) > 1:
            columns, begin = _aligned(firsts)
            string, end = np.nonzero(repeated_ends(columns, WINDOW).T)
            new = np.ones(len(end), bool)
            new[1:] = (string[1:] != string[:-1]) | (end[1:] != end[:-1] + 1)
            head = np.flatnonzero(new)
            windows = np.diff(head, append=len(end))
            for s, e, n in zip(string[head].tolist(), end[head].tolist(), windows.tolist()):
                copies.append((firsts[s][0], firsts[s][1] + e - (WINDOW - 1) - int(begin[s]), n))
        yield anchors.repeat_rows(copies)


def _finish(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = anchors.covered(len(data), found, WINDOW)
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the bytes ``kept``, and the number of bytes, of removed bytes and of removed runs."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return anchors.repeated_windows(rows, _find, _cut, _compare, _finish, schema)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all repeated 200-byte passages are gone, as a digest."""
    left = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
