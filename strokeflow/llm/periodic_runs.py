"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are equal,
and no neighbouring word carries that on. Reported are the runs of at least
``LEAST_LENGTH`` words and ``LEAST_TURNS`` periods.

Every run is made of copies of a Lyndon word: under one of the two orders of the
alphabet, the longest Lyndon word that starts at each copy is the copy itself (Bannai et
al., "The Runs Theorem", 2017). The first phase of Baier's suffix sorter ("Linear-time
Suffix Sorting", 2016) groups suffixes by exactly that word, so neighbouring copies lie in
one group. It runs once per order; each chain of copies is extended at both ends, by
the longest common extension of what surrounds it, and gives one run.

Words that no run can hold are left out first: in a run every three-word window
occurs three times or more in its text. The rest falls apart into separate stretches.
Texts are worked on one by one where they lie; nothing is shuffled. A task holds one
block of texts, or one longer text.

Null and empty texts have no words and no runs. Repeated rows get equal results. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strokeflow.llm.words import blocks, split, windows

LEAST_LENGTH, LEAST_TURNS = 6, 4
#: In a run every window of so many words occurs so many times in its text.
WINDOW, TIMES = 3, 3


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """The group of each suffix and the length of the longest Lyndon word at its start.

    Two suffixes are in one group when those words are equal. Groups are taken from the
    highest down. Each suffix of a group is a continuation of the nearest suffix before it
    that is in a lower group: that one's word grows by this group's word, once for each
    suffix that continues it, and it moves to a new group just above its old one.
    """
    n = len(text)
    letters = sorted(set(text))
    number = {letter: k for k, letter in enumerate(letters)}
    group = [number[letter] for letter in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(letters)
    below = list(range(-1, len(letters) - 1))
    above = list(range(1, len(letters) + 1))
    done = [False] * n
    before = [-1] * n
    at = len(letters) - 1
    while at >= 0:
        here = [i for i in members[at] if group[i] == at]
        continued: dict[int, int] = {}
        for i in here:
            done[i] = True
        for i in here:
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                continued[j] = continued.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in continued.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            new = len(length)
            length.append(length[old] + times * length[at])
            higher = above[old]
            below.append(old)
            above.append(higher)
            below[higher] = above[old] = new
            grown = moves[times, old]
            members.append(grown)
            for j in grown:
                group[j] = new
        members[at] = []
        at = below[at]
    return group, [length[g] for g in group]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    size = min(len(a), len(b))
    step, upto = 16, 0
    while upto < size:
        differ = np.flatnonzero(a[upto : upto + step][: size - upto] != b[upto : upto + step][: size - upto])
        if len(differ):
            return upto + int(differ[0])
        upto, step = upto + step, step * 4
    return size


def runs(text: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of ``text``, by start, then period."""
    found = set()
    for order in (text, -text):
        group, length = lyndon_groups(order.tolist())
        for i, g in enumerate(group):
            p = length[i]
            if (i >= p and group[i - p] == g) or i + 2 * p >= len(group) or group[i + p] != g:
                continue  # not the first copy, or only one
            last = i + p
            while last + p < len(group) and group[last + p] == g:
                last += p
            start = i - _common(text[:i][::-1], text[: i + p][::-1])
            end = last + p + _common(text[last + p :], text[last:])
            if end - start >= max(LEAST_LENGTH, LEAST_TURNS * p):
                found.add((start, end - start, p))
    return sorted(found)


def _stretches(words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and last (exclusive) word of each stretch that can hold a run; positions count from the first text."""
    seen, n = windows(words.astype(np.uint64), counts, WINDOW, short=False)
    if not len(seen):
        return
    doc = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(seen)) - np.repeat(np.cumsum(n) - n, n) + (np.cumsum(counts) - counts)[doc]
    order = np.lexsort((seen, doc))
    new = np.ones(len(order), bool)
    new[1:] = (seen[order][1:] != seen[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    often = np.zeros(len(order), bool)
    often[order] = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] >= TIMES
    place, doc = place[often], doc[often]
    if not len(place):
        return
    # a run's windows start at consecutive words
    cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(doc) != 0)) + 1
    for first, last in zip(np.append(0, cut), np.append(cut, len(place)) - 1):
        if place[last] + WINDOW - place[first] >= LEAST_LENGTH:
            yield int(doc[first]), int(place[first]), int(place[last]) + WINDOW


def runs_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """All words of ``texts``, how many each text has, and the runs of those texts that have any."""
    words, counts = split(texts)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if len(words):
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        begin = np.cumsum(counts) - counts
        for doc, first, last in _stretches(codes, counts):
            for start, length, period in runs(codes[first:last]):
                found.setdefault(doc, []).append((first - int(begin[doc]) + start, length, period))
    return words, counts, {doc: sorted(own) for doc, own in found.items()}


def _collapsed(words: pa.Array, counts: np.ndarray, found: dict[int, list[tuple[int, int, int]]]) -> pa.Array:
    """Each text's words joined by spaces, without what repeats the first period of a run."""
    begin = np.concatenate([[0], np.cumsum(counts)])
    keep = np.ones(len(words), bool)
    for doc, own in found.items():
        for start, length, period in own:
            keep[begin[doc] + start + period : begin[doc] + start + length] = False
    upto = np.concatenate([[0], np.cumsum(keep)])
    kept = pa.ListArray.from_arrays(pa.array(upto[begin].astype(np.int32)), words.filter(pa.array(keep)).cast(pa.string()))
    return pc.binary_join(kept, " ")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, counts, found = runs_of(block.column(1))
        rows = [found.get(doc, []) for doc in range(len(counts))]
        listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in rows]
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(listed, _RUNS), _collapsed(words, counts, found)], names=["doc_id", "runs", "collapsed"]
        )


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed``, the text with each run cut to its first period."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_report, schema)


def digests(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run (of equal ones the first, then that of the smallest period) and checksums.

    ``runs_sha256`` covers a line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
