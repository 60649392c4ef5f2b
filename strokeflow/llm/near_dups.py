"""Near-duplicate documents by weighted DartMinHash signatures and banded joining.

A document is a weighted set: its five-word shingles, each weighing as often as
it occurs. Darts are thrown, by hashing, at the region that each shingle covers;
they fall in the same places for every document. Per coordinate of the signature
the earliest dart inside the document's own regions is kept, so two documents
agree in a coordinate with the probability of their weighted Jaccard similarity.
Only as many darts are thrown as it takes to fill all coordinates once, so a
document costs its length plus a constant, not their product (Christiani,
"DartMinHash: Fast Sketching for Weighted Sets", 2020).

Signatures are cut into bands. Documents that share a band form a bucket, however
large, and are compared with its hub: the member that shares most bands with
others, such as the original of many edited copies. The hub then leaves the bucket.
Documents whose buckets still hold several classes are dealt out anew, by their
rarest shingles: two that are similar enough share one so early in that order that
enough others can follow it, while unlike texts with one template share only common
ones. In these smaller buckets each round takes 32 times as many hubs, first from the
smallest classes, until links have joined all that is left or all were compared. So
no bucket is given up. Every link is verified on the whole texts. Exact copies take
part once.

Classes are the connected components of the links; the smallest id names a class.
Documents without words and null ids are alone in their class. Repeated rows get
equal answers. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.llm.words import blocks, hashed, mix, split, windows
from strokeflow.operators.graph import component_labels
from strokeflow.session import materialized

SHINGLE = 5
#: Two documents are linked from this similarity on, as a fraction.
SIMILAR = (4, 5)
BANDS, ROWS = 24, 5
#: Bins in which cells are counted to tell rare ones from common ones.
BINS = 1 << 16
#: Size of the bitmap that tells tasks which documents to compare.
BITS = 1 << 24


def cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The unit cells that the shingles of each text cover, and how many each text has.

    A shingle that occurs w times covers the cells 0 to w - 1 of its region.
    """
    words, counts = split(texts)
    shingles, n = windows(hashed(words), counts, SHINGLE, short=True)
    doc = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    first = np.ones(len(doc), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    at = np.arange(len(doc))
    copy = at - np.maximum.accumulate(np.where(first, at, 0))
    return mix(shingles + copy.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)), n


def _landed(mean: float) -> np.ndarray:
    """Upper ends, in 64-bit hashes, of the shares of cells with 0, 1, 2 ... darts."""
    upto, share, k = [], np.exp(-mean), 0
    total = share
    while total < 1 - 1e-15 and k < 20 + 12 * mean:
        upto.append(total)
        k += 1
        share *= mean / k
        total += share
    return (np.array(upto) * 2.0**64).astype(np.uint64)


def signatures(cell: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Per text the earliest dart of each coordinate: its time, which also tells it from all others."""
    none = np.iinfo(np.uint64).max
    best = np.full(len(counts) * size, none, np.uint64)
    doc = np.repeat(np.arange(len(counts)), counts)
    # times are cut into layers, each as long as all before; a unit cell gets one dart per unit of time on average
    enough = size * (np.log(size) + 3) / np.maximum(counts, 1)
    last = np.ceil(np.log2(np.maximum(enough, 2.0**-6) * 2**6)).astype(int)
    layer = 0
    while len(cell):
        mean = 2.0 ** (layer - 6 - (layer > 0))
        parts = max(1, int(mean / 16))  # keeps each draw small for texts of a few words
        landed = _landed(mean / parts)
        for part in range(parts):
            own = mix(cell, 1 + layer * 4096 + part)
            n = np.searchsorted(landed, own, "right")
            hit = np.flatnonzero(n)
            hit = np.repeat(hit, n[hit])
            turn = np.arange(len(hit)) - np.repeat(np.cumsum(n[n > 0]) - n[n > 0], n[n > 0])
            dart = mix(own[hit] + turn.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25), 7)
            place = doc[hit] * size + ((dart >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
            when = (np.uint64(layer) << np.uint64(56)) | (dart & np.uint64((1 << 40) - 1)) << np.uint64(12) | np.uint64(part)
            np.minimum.at(best, place, when)
        empty = (best.reshape(-1, size) == none).any(axis=1)
        more = ((last > layer) | empty)[doc]
        cell, doc, layer = cell[more], doc[more], layer + 1
    return best.reshape(-1, size)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        cell, counts = cells(block.column(1))
        signed = signatures(cell, counts, BANDS * ROWS).reshape(len(counts), BANDS, ROWS)
        band = np.zeros(signed.shape[:2], np.uint64)
        for k in range(ROWS):
            band = mix(band + signed[:, :, k], k)
        band = mix(band + np.arange(BANDS, dtype=np.uint64))
        ends = np.concatenate([[0], np.cumsum(counts)])
        whole = [np.concatenate([[0], np.cumsum(mix(cell, salt))]).astype(np.uint64) for salt in (1, 2)]
        same = [(w[ends[1:]] - w[ends[:-1]]).view(np.int64) for w in whole]
        full = counts > 0
        out = pa.ListArray.from_arrays(pa.array(np.arange(0, (full.sum() + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(band[full].reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([block.column(0).filter(pa.array(full)), pa.array(same[0][full]), pa.array(same[1][full]), pa.array(counts[full]), out], names=["doc_id", "s1", "s2", "n", "bands"])


def _sets(asked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sorted cells of the texts whose bit in ``asked`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks([batch.filter(_has_bit(asked, batch.column(2)))]):
                cell, counts = cells(block.column(1))
                small = (cell >> np.uint64(32)).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array([np.sort(small[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["doc_id", "cells"])

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b) with the cells of both, those that are similar enough."""
    part, whole = SIMILAR
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            if whole * min(len(x), len(y)) < part * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(whole * shared >= part * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], names=["a", "b"])


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's cells fall in each bin."""
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        for cells_of in batch.column(1):
            total += np.bincount(np.frombuffer(cells_of.as_buffer(), np.uint32) % BINS, minlength=BINS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "cells"])


def _rarest(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells of each document of which a similar one has at least one, and how many cells are left from each on."""
    part, whole = SIMILAR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes = [], pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) // 4
            for value in batch.column(1):
                cell = np.frombuffer(value.as_buffer(), np.uint32)
                firsts.append(cell[np.lexsort((cell, common[cell % BINS]))][: len(cell) + 1 + -part * len(cell) // whole])
            n = np.array([len(x) for x in firsts], np.int64)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            size = np.repeat(sizes, n)
            columns = [np.repeat(batch.column(0).to_numpy(), n), size, np.concatenate([*firsts, []]).astype(np.int64), size - place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n", "bucket", "left"])

    return run


def _by_rare_cells(sets: DataFrame) -> DataFrame:
    """``sets`` (doc_id, cells) dealt into buckets by their rarest cells.

    Any fixed order of cells gives right buckets, so it is enough to know roughly how
    common a cell is: cells are counted in a fixed number of bins.
    """
    common = np.zeros(BINS, np.int64)
    for row in sets.mapInArrow(_bins, "bin long, cells long").groupBy("bin").agg(F.sum("cells").alias("cells")).collect():
        common[row.bin] = row.cells
    members = materialized(sets.mapInArrow(_rarest(common), "doc_id long, n long, bucket long, left long"), "rare-cells")
    # of buckets with the same members, the one whose cell comes first finds all that the others do
    who = members.groupBy("bucket").agg(F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.count(F.lit(1)).alias("size"), F.sum("left").alias("room"))
    first = who.where("size > 1").groupBy("who", "size").agg(F.max_by("bucket", "room").alias("bucket"))
    return members.join(first.select("bucket"), "bucket")


def _bit() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BITS)).alias("bit")


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each ``doc_id`` in ``ids``; it has the same size for any number of them."""
    asked = np.zeros(BITS // 8, np.uint8)
    number = F.lit(1) + _bit()  # Spark counts from 1 to give each bitmap 32,768 numbers
    maps = ids.groupBy(F.bitmap_bucket_number(number).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    for row in maps.collect():
        asked[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return asked


def _has_bit(asked: np.ndarray, bits: pa.Array) -> pa.Array:
    bit = bits.to_numpy()
    return pa.array((asked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool))


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The cells of the documents in ``ids``, and of a few others.

    Tasks get the ids as a bitmap, so no text is moved. When most bits are set, more others come along.
    """
    return materialized(docs.select("doc_id", "text", _bit()).mapInArrow(_sets(_bitmap(ids)), "doc_id long, cells binary"), "shingle-sets")


def _among(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``sets`` of the documents in ``ids`` and of a few others; no set is moved."""
    asked = _bitmap(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "cells"]).filter(_has_bit(asked, batch.column("bit")))

    return sets.select("doc_id", "cells", _bit()).mapInArrow(run, "doc_id long, cells binary")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of ``pairs`` (a, b), those whose whole texts are similar enough."""
    one = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("cells").alias("x")), "a")
    two = one.join(sets.select(F.col("doc_id").alias("b"), F.col("cells").alias("y")), "b")
    return materialized(two.select("a", "b", "x", "y").mapInArrow(_alike, "a long, b long"), "near-links")


def _named(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their class, their own id while they have none."""
    return members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("name", F.coalesce("label", "doc_id")).drop("label")


def _in_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ids of the ``members`` of buckets that hold several classes."""
    named = materialized(_named(members.select("doc_id", "bucket"), labels), "near-names")
    mixed = named.groupBy("bucket").agg(F.min("name").alias("least"), F.max("name").alias("most")).where("least != most").select("bucket")
    return named.join(mixed, "bucket", "left_semi").select("doc_id").distinct()


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several classes, with their class (``name``) and its size there (``peers``)."""
    named = _named(members, labels)
    groups = materialized(named.groupBy("bucket", "name").agg(F.count(F.lit(1)).alias("peers")), "near-names")
    mixed = groups.groupBy("bucket").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("bucket")
    return materialized(named.join(groups.join(mixed, "bucket", "left_semi"), ["bucket", "name"]), "near-rest")


def joined(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id of its class, of the linked documents among ``sketches`` (doc_id, n, bands)."""
    part, whole = SIMILAR
    band = sketches.select("doc_id", "n", F.explode("bands").alias("bucket"))
    sizes = band.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    band = materialized(band.join(sizes, "bucket"), "bands")
    fame = materialized(band.groupBy("doc_id").agg(F.sum("members").alias("fame")), "near-fame")
    rest = band.select("doc_id", "n", "bucket", F.col("n").alias("left")).join(fame, "doc_id").withColumns({"name": F.col("doc_id"), "peers": F.lit(1).cast("long")})
    asked = sketches.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).where(F.lit(False))
    labels = asked.select(F.col("a").alias("id"), F.col("b").alias("label"))
    sets = _shingle_sets(docs, fame)
    hubs_each = 1
    while not rest.isEmpty():
        turn = F.row_number().over(Window.partitionBy("bucket").orderBy("peers", F.desc("fame"), "doc_id"))
        ranked = rest.withColumn("turn", turn)
        hubs = ranked.where(F.col("turn") <= hubs_each).select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("doc_id", "name", "n", "left", "turn")))
        hubs = materialized(hubs, "near-hubs")
        # each hub is compared with those after it, so two hubs meet once;
        # what two documents can share is at most what is left from this bucket's cell on
        near = (F.col("turn") > F.col("hub_turn")) & (F.col("name") != F.col("hub_name")) & ((part + whole) * F.least("left", "hub_left") >= part * (F.col("n") + F.col("hub_n")))
        pairs = ranked.join(hubs, "bucket").where(near).select(F.least("doc_id", "hub_doc_id").alias("a"), F.greatest("doc_id", "hub_doc_id").alias("b"))
        pairs = materialized(pairs.distinct().join(asked, ["a", "b"], "left_anti"), "near-candidates")
        asked = asked.unionByName(pairs)
        if not pairs.isEmpty():
            links = _verified(pairs, sets)
            if not links.isEmpty():
                edges = links.unionByName(labels.select(F.col("id").alias("a"), F.col("label").alias("b")))
                nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                labels = materialized(component_labels(nodes, edges), "near-labels")
        rest = rest.drop("name", "peers").join(hubs.select("bucket", F.col("hub_doc_id").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        if hubs_each == 1:
            open_ids = materialized(_in_mixed_buckets(rest, labels), "near-open")
            sets = materialized(_among(sets, open_ids), "open-sets")  # no others are compared from here on
            rest = _by_rare_cells(sets.join(open_ids, "doc_id", "left_semi")).join(fame, "doc_id")
        rest = _unsettled(rest, labels)
        hubs_each *= 32
    return labels


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` per row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    sketches = materialized(known.mapInArrow(_sketches, "doc_id long, s1 long, s2 long, n long, bands array<long>"), "sketches")
    firsts = sketches.groupBy("s1", "s2").agg(F.min("doc_id").alias("first"))
    copies = sketches.select("doc_id", "s1", "s2").join(firsts, ["s1", "s2"]).groupBy("doc_id").agg(F.min("first").alias("first"))
    copies = materialized(copies, "copies")
    alone = copies.where("doc_id = first").select("doc_id")
    labels = joined(known, sketches.select("doc_id", "n", "bands").dropDuplicates(["doc_id"]).join(alone, "doc_id", "left_semi"))
    named = copies.join(labels, copies["first"] == labels["id"], "left").select("doc_id", F.coalesce("label", "first").alias("class_id"))
    return docs.select("doc_id").join(named, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their class: one of each group of near duplicates.

    Rows that share an id are one document and stay or go together.
    """
    others = classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return classes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
