"""Bringing equal windows of a corpus together without moving the corpus.

A window is a fixed number of consecutive items (bytes or words) of one document.
Its anchor is the short gram inside it with the least hash, the leftmost of
equals, so equal windows have equal anchors at the same distance. Neighbouring
windows mostly share an anchor; such a run is moved and compared as one piece.

Most anchors occur once, and then their windows do too. One pass counts anchors;
only runs around repeated ones are cut out of the texts and sent, by anchor, to a
task that finds the repeated windows among them. Equal pieces arrive side by side,
so a group of copies takes the memory of one, however large it is.

Around a very frequent anchor, such as one in a licence text, there can be more
different pieces than a task can hold. Its windows are sent one by one instead, each
as a digest and by that digest: equal ones meet, and nothing else has to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
RUNS = "key long, doc_id long, first int, n int, lead int"
PIECES = f"{RUNS}, piece binary"
REPEATS = "doc_id long, first int, n int"
#: Distinct pieces that a task compares at a time, if no single anchor has more.
TOGETHER = 16_000
#: Runs that an anchor has at most if its pieces are to be compared in one task.
FREQUENT = 20_000
#: Stands for ``lead`` in runs and windows of more frequent anchors.
SINGLY = -1
#: Places of copies that a task lists at a time.
LISTED = 500_000
#: Places take this many bits beside the hash that anchors are chosen by.
_PLACE = np.uint64(31)


def runs(gram: np.ndarray, counts: np.ndarray, window: int, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, items before the anchor, and its gram.

    ``gram`` has the hash of the ``size`` items from each place on of all texts in a row, ``counts`` the items of each.
    """
    place = np.arange(len(gram), dtype=np.uint64)
    least, wide, width = (gram >> _PLACE << _PLACE) | place, 1, window - size + 1
    n = np.maximum(counts - window + 1, 0)
    while wide < width and n.any():  # without a whole window in any text there are no runs
        step = min(wide, width - wide)
        least = np.minimum(least[: len(least) - step], least[step:])
        wide += step
    begin = np.cumsum(counts) - counts
    start = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
    text = np.repeat(np.arange(len(counts)), n)
    anchor = (least[start] & np.uint64((1 << 31) - 1)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    text, anchor = text[head], anchor[head]
    return text, start[head] - begin[text], np.diff(head, append=len(start)), anchor - start[head], gram[anchor]


def run_rows(ids: pa.Array, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    text, first, n, lead, key = found
    columns = [pa.array(key.view(np.int64)), ids.take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (first, n, lead))]
    return pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "first", "n", "lead"])


def repeated_windows(
    docs: DataFrame,
    find: Callable[[Batches], Batches],
    cut: Callable[[Batches], Batches],
    compare: Callable[[Batches], Batches],
    finish: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Applies ``finish`` to every row of ``docs`` (doc_id, text) and its repeated windows.

    ``find`` lists the runs of texts (``RUNS``), ``cut`` the pieces of texts with their repeated runs (``PIECES``),
    ``compare`` the repeated windows of pieces that come in order of anchor and content (``REPEATS``).
    """
    found = docs.where("doc_id is not null").mapInArrow(find, RUNS)
    often = found.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key", (F.col("times") > FREQUENT).alias("frequent"))
    shared = found.join(often, "key").withColumn("lead", F.when(F.col("frequent"), SINGLY).otherwise(F.col("lead")))
    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "n", "lead")).alias("runs"))
    pieces = docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, PIECES)
    sorted_ = pieces.repartition("key").withColumn("same", F.xxhash64("piece")).sortWithinPartitions("key", "same", "doc_id", "first")
    repeats = sorted_.select("key", "same", "doc_id", "first", "n", "lead", "piece").mapInArrow(compare, REPEATS)
    removed = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(finish, schema)


def cut_pieces(batches: Batches, items: Callable[[str], tuple[int, Callable[[int, int], bytes]]], window: int) -> Batches:
    """The piece of each run, or its windows ``SINGLY``; ``items`` gives a text's length in items and a function that slices it."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, found in zip(*(batch.column(k) for k in range(3))):
            if not found.is_valid or not text.is_valid:
                continue
            length, part = items(text.as_py())
            for r in {tuple(r.values()) for r in found.as_py()}:
                key, first, n, lead = r
                if first + n + window - 1 > length:
                    continue
                if lead == SINGLY:
                    for k in range(first, first + n):
                        digest = blake2b(part(k, k + window), digest_size=16).digest()
                        rows.append((int.from_bytes(digest[:8], "little", signed=True), doc.as_py(), k, 1, SINGLY, digest[8:]))
                else:
                    rows.append((key, doc.as_py(), first, n, lead, part(first, first + n + window - 1)))
                if len(rows) > 20_000:
                    yield _pieces(rows)
                    rows = []
        if rows:
            yield _pieces(rows)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["key", "doc_id", "first", "n", "lead", "piece"])


def distinct_pieces(batches: Batches, both: bool) -> Iterator[tuple[list[tuple], list[tuple[int, int, int]]]]:
    """Groups of distinct pieces (doc_id, first, n, lead, piece), whole anchors at a time, and the windows of all further copies.

    With ``both``, the windows of a piece that has copies are listed too. Windows that came ``SINGLY`` are only ever copies.
    """
    firsts: list[tuple] = []
    copies: list[tuple[int, int, int]] = []
    last, place, own, listed = None, None, None, False
    for batch in batches:
        key, same, doc, first, n, lead = (batch.column(k).to_numpy().tolist() for k in range(6))
        for i in range(batch.num_rows):
            if (key[i], same[i]) != last:
                if len(firsts) >= TOGETHER and key[i] != last[0]:
                    yield firsts, copies
                    firsts, copies = [], []
                last, own, listed = (key[i], same[i]), (doc[i], first[i], n[i]), False
                if lead[i] != SINGLY:
                    firsts.append((*own, lead[i], batch.column(6)[i].as_py()))
            elif (doc[i], first[i]) != place:  # else a repeated row
                copies.append((doc[i], first[i], n[i]))
                if both and not listed:
                    copies.append(own)
                    listed = True
                if len(copies) >= LISTED:
                    yield [], copies
                    copies = []
            place = (doc[i], first[i])
    yield firsts, copies


def repeat_rows(rows: Iterable[tuple[int, int, int]]) -> pa.RecordBatch:
    doc, first, n = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(doc, pa.int64()), pa.array(first, pa.int32()), pa.array(n, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "n"])


def covered(length: int, found: pa.Scalar, window: int) -> np.ndarray:
    """Which of ``length`` items lie in any of the windows ``found``."""
    edges = np.zeros(length + 1, np.int64)
    if found.is_valid:
        first, n = (found.values.field(k).to_numpy() for k in ("first", "n"))
        np.add.at(edges, np.minimum(first, length), 1)
        np.add.at(edges, np.minimum(first + n + window - 1, length), -1)
    return np.cumsum(edges[:-1]) > 0
