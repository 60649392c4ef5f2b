"""The trie of conversations that begin alike, and what storing each beginning once saves.

Each distinct sequence of first turns (role, text) is a node. Nodes get totals of all
that lies below them by time-forward processing (Chiang et al., "External-Memory Graph
Algorithms", 1995): they are sorted by reverse level order, and each sends its total to its
parent through a priority queue, which holds it until the parent's turn comes.

Conversations are cut into shards by ranges of their turns' checksums, so a shard holds
neighbouring branches of the trie, and a beginning that very many share is spread over many
shards. Sorting and sending happen within the shard's task: Spark's sorts and the queue
both go to disk when they grow. Only nodes on the first and the last branch of a shard can
continue in another one. They keep back what is below them; their parts are added up and
sent on in a second pass, over at most two branches per shard.

Turns follow in order of ``turn``, rows without one first, equal ones in order of a
checksum. Null roles and texts count as empty. Rows without ``conv_id`` are left out. A
conversation may have no turns, see ``conversations``. Turns are told apart by 128 bits of
SHA-256. A task holds those and the word counts of one conversation, but no texts, and
never a list of all conversations that are equal.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush, heapreplace
from itertools import islice
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strokeflow.functions.arith import floor_div
from strokeflow.llm.columns import words_of
from strokeflow.session import materialized

#: Ids of equal conversations are joined to text in ranges of so many.
ID_RANGE = 4096
ROOT = bytes(16)


class SpillingQueue:
    """A priority queue that keeps up to ``room`` items in memory and the rest in sorted temporary files of its task."""

    def __init__(self, room: int = 200_000, block: int = 1_000):
        self.room, self.block = room, block
        self.near: list = []
        self.far: list = []  # next item of each file, its number, the items after it

    def push(self, item: tuple) -> None:
        if len(self.near) >= self.room:
            file = TemporaryFile()
            self.near.sort()
            for k in range(0, len(self.near), self.block):
                pickle.dump(self.near[k : k + self.block], file)
            file.seek(0)
            rest = self._read(file, -(-len(self.near) // self.block))
            heappush(self.far, (next(rest), len(self.far), rest))
            self.near = []
        heappush(self.near, item)

    @staticmethod
    def _read(file, blocks: int) -> Iterator[tuple]:
        with file:
            for _ in range(blocks):
                yield from pickle.load(file)

    def peek(self) -> tuple | None:
        if self.far and not (self.near and self.near[0] <= self.far[0][0]):
            return self.far[0][0]
        return self.near[0] if self.near else None

    def pop(self) -> tuple:
        if self.far and not (self.near and self.near[0] <= self.far[0][0]):
            item, number, rest = self.far[0]
            after = next(rest, None)
            if after is None:
                heappop(self.far)
            else:
                heapreplace(self.far, (after, number, rest))
            return item
        return heappop(self.near)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _schema(**fields: pa.DataType) -> pa.Schema:
    return pa.schema(list(fields.items()))


_KEYS = pa.list_(pa.binary())
_BRANCH = _schema(keys=_KEYS, words=pa.list_(pa.int64()), conv_id=pa.int64(), n=pa.int64(), ends=pa.string())
_BRANCH_SQL = "keys array<binary>, words array<long>, conv_id long, n long, ends string"
_NODE = _schema(
    depth=pa.int64(), key=pa.binary(), top=pa.binary(), words=pa.int64(), conv_id=pa.int64(), n=pa.int64(), ends=pa.string(),
    children=pa.int64(), leaves=pa.int64(), saved=pa.int64(), shared=pa.bool_(),
)
_NODE_SQL = (
    "depth long, key binary, top binary, words long, conv_id long, n long, ends string, children long, leaves long, saved long, shared boolean"
)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation from its ranges of ids, which follow one another."""

    def merged() -> Iterator[tuple]:
        now = None
        for whole, keys, words, least, n, ids in _rows(batches):
            if now and now[0] == whole:
                now[4] += n
                digest.update(b"," + ids.encode())
                continue
            if now:
                yield (*now[1:], digest.hexdigest())
            now, digest = [whole, keys, words, least, n], sha256(ids.encode())
        if now:
            yield (*now[1:], digest.hexdigest())

    return _batches(merged(), _BRANCH)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each branch adds to those before it; the first and the last branch are marked as shared."""
    empty = sha256().hexdigest()

    def found() -> Iterator[tuple]:
        rows = _rows(batches)
        row, before, names = next(rows, None), None, [ROOT]
        while row:
            after = next(rows, None)
            keys, words, conv_id, n, ends = row
            same = 0
            if before is not None:
                while same < min(len(keys), len(before)) and keys[same] == before[same]:
                    same += 1
                del names[same + 1 :]
            for depth in range(0 if before is None else same + 1, len(keys) + 1):
                if depth:
                    names.append(blake2b(names[-1] + keys[depth - 1], digest_size=16).digest())
                last = depth == len(keys)
                mine = (conv_id, n, ends) if last else (None, 0, empty)
                yield depth, names[depth], names[depth - 1] if depth else None, words[depth - 1] if depth else 0, *mine, 0, 0, 0, last and (before is None or after is None)
            row, before = after, keys

    return _batches(found(), _NODE)


def _upward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each node what its children send; they come before it."""

    def totals() -> Iterator[tuple]:
        queue = SpillingQueue()
        for depth, key, top, words, conv_id, n, ends, children, leaves, saved, shared in _rows(batches):
            while (sent := queue.peek()) and sent[:2] == (-depth, key):
                _, _, least, more, below, gain, part = queue.pop()
                shared |= part
                if not part:
                    conv_id = least if conv_id is None else min(conv_id, least)
                    n, children, leaves, saved = n + more, children + 1, leaves + below, saved + gain
            if not shared:
                leaves = leaves or 1
                saved += (n - 1) * words
            if depth:
                queue.push((1 - depth, top, 0, 0, 0, 0, True) if shared else (1 - depth, top, conv_id, n, leaves, saved, False))
            yield depth, key, top, words, conv_id, n, ends, children, leaves, saved, shared

    return _batches(totals(), _NODE)


def _downward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells each node its parent's conversation, unless that is not known yet; parents come before their children."""

    def told() -> Iterator[tuple]:
        queue = SpillingQueue()
        at, parent = None, None
        for row in _rows(batches):
            depth, key, top, _, conv_id, *_, shared = row
            if depth and at != (depth, top):
                while (sent := queue.peek()) and sent[:2] <= (depth, top):
                    at, parent = sent[:2], queue.pop()[2]
                if at != (depth, top):
                    at, parent = (depth, top), ()
            queue.push((depth + 1, key, () if shared else (conv_id,)))
            yield *row, parent[0] if depth and parent else None

    return _batches(told(), _NODE.append(pa.field("parent", pa.int64())))


def _with_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with totals and their parents' conversations, each partition by itself."""
    up = nodes.sortWithinPartitions(F.desc("depth"), "key").mapInArrow(_upward, _NODE_SQL)
    return up.sortWithinPartitions("depth", "top").mapInArrow(_downward, f"{_NODE_SQL}, parent long")


def branches(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct conversation: checksums (``keys``) and word counts of its turns, its smallest id, how many are equal, and the digest of their ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role), F.lit(" "), role, text).cast("binary"), 256)), 1, 16)
    row = F.struct("turn", key.alias("key"), F.size(words_of(text)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    keyed = whole.select("conv_id", F.col("rows.key").alias("keys"), F.col("rows.words").alias("words"))
    named = keyed.withColumns({"whole": F.sha2(F.array_join(F.transform("keys", F.hex), "").cast("binary"), 256), "range": floor_div("conv_id", ID_RANGE)})
    ids = F.sort_array(F.collect_list("conv_id"))
    ranges = named.groupBy("whole", "range").agg(
        F.first("keys").alias("keys"), F.first("words").alias("words"), F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids")
    )
    ordered = ranges.repartition("whole").sortWithinPartitions("whole", "range").drop("range")
    return materialized(ordered.mapInArrow(_branches, _BRANCH_SQL), "trie-branches")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations without turns. Per node: ``conv_id``, the
    smallest of the conversations that begin so; ``depth`` in turns; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves`` below it, itself if it has no children; ``saved_tokens``, the words
    that are not stored again in it and below; ``ends_sha256`` of the ids of those that end here.
    """
    shards = branches(turns, conversations).repartitionByRange("keys").sortWithinPartitions("keys")
    nodes = materialized(_with_totals(shards.mapInArrow(_nodes, _NODE_SQL)), "trie-nodes")
    empty = F.lit(sha256().hexdigest())
    parts = nodes.where("shared").groupBy("depth", "key", "top").agg(
        F.max("words").alias("words"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
        F.coalesce(F.max(F.when(F.col("ends") != empty, F.col("ends"))), empty).alias("ends"),
        F.sum("children").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.lit(False).alias("shared"),
    )
    roots = materialized(_with_totals(parts.repartition(1)), "trie-roots")
    inner = nodes.where("not shared")
    below = inner.where("parent is null").drop("parent").join(roots.select(F.col("key").alias("top"), F.col("conv_id").alias("parent")), "top")
    return inner.where("parent is not null").unionByName(below).unionByName(roots).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
