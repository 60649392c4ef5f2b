"""Connected components of large graphs with DataFrame joins and aggregates.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) rewrites the edge set until every component is a star
around its smallest node; it needs O(log^2 n) rounds whatever the component
diameter, so long thin regions do not need one round per pixel. Each round is
a few partial aggregates and joins on the edge list. Its result is
written to the shared checkpoint folder and read back, which cuts the lineage and
lets a lost executor recompute only the current round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strokeflow.functions.arith import floor_div
from strokeflow.functions.geometry import INT_MAX, INT_MIN, pixel_key
from strokeflow.session import materialized


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    # Repeated edges are left in: the small star that follows groups them and
    # ends with its own distinct, so removing them here would cost a shuffle.
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node links to exactly one other node, and that one is a
    centre that links nowhere further.

    Small-star output points every edge from the larger id to the smaller, so
    in such a forest each centre is its component's smallest node, and a
    further large-star and small-star round would return the same edges: the
    rounds can stop without a round that only confirms it.
    """
    per_node = edges.groupBy("a").agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    forked = per_node.where(F.col("lo") != F.col("hi")).select("a")
    chained = edges.select(F.col("b").alias("a")).join(per_node.select("a"), "a", "left_semi")
    return forked.unionByName(chained).limit(1).count() == 0


def component_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node id of each node's component.

    ``nodes`` has a ``id`` column of distinct long ids; ``edges`` has ``a`` and
    ``b`` (undirected; self loops and repeats are allowed). Returns ``id,
    label``. Raises if the edges do not settle within ``max_rounds`` rounds.
    """
    current = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    current = materialized(current, "component-edges")
    for _ in range(max_rounds):
        current = materialized(_small_star(_large_star(current)), "component-edges")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    best = current.groupBy("a").agg(F.min("b").alias("label"))
    return nodes.join(best, nodes["id"] == best["a"], "left").select(
        "id", F.coalesce(F.least("label", "id"), F.col("id")).alias("label")
    )


# --- Pixel grids -----------------------------------------------------------------

# The eight neighbour offsets of a pixel.
_EIGHT = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def _label_tiles(pixels: pd.DataFrame, tile: int) -> pd.DataFrame:
    """Connected components inside each tile of ``pixels``, all tiles at once;
    the label is the smallest pixel id of the component within its tile.

    Each tile gets its own block of a padded, x-major position space, so
    positions order a tile's pixels as their ids do and no neighbour step
    leaves the block. Pixels are sorted by position and neighbours found by
    binary search, so memory and work follow the pixels present, not the
    tile area. Each sweep takes the smallest label among the eight
    neighbours, then follows labels to their own labels until they stop
    changing (pointer jumping), so a long winding stroke settles in a few
    sweeps rather than one per pixel of its length.
    """
    tx = pixels["_tx"].to_numpy(dtype="int64")
    ty = pixels["_ty"].to_numpy(dtype="int64")
    new_tile = np.ones(len(tx), dtype=bool)
    new_tile[1:] = (tx[1:] != tx[:-1]) | (ty[1:] != ty[:-1])
    block = np.cumsum(new_tile) - 1
    side = tile + 2
    lx = pixels["x"].to_numpy(dtype="int64") - tx * tile + 1
    ly = pixels["y"].to_numpy(dtype="int64") - ty * tile + 1
    pos = (block * side + lx) * side + ly
    order = np.argsort(pos, kind="stable")
    pos = pos[order]
    ids = pixels["id"].to_numpy(dtype="int64")[order]
    n = len(pos)
    here = np.arange(n)
    near = []
    for dx, dy in _EIGHT:
        want = pos + (dx * side + dy)
        at = np.minimum(np.searchsorted(pos, want), n - 1)
        near.append(np.where(pos[at] == want, at, here))
    lab = here.copy()
    while True:
        best = lab.copy()
        for nb in near:
            np.minimum(best, lab[nb], out=best)
        while True:
            jumped = best[best]
            if np.array_equal(jumped, best):
                break
            best = jumped
        if np.array_equal(best, lab):
            break
        lab = best
    return pd.DataFrame({"id": ids, "local": ids[lab]})


def _label_sorted_tiles(batches, tile: int):
    """Labels a partition's pixels, sorted by tile, batch by batch.

    All complete tiles of a batch are labelled together; the last tile may
    continue in the next batch, so its rows are carried over. Memory stays at
    one batch plus one tile, however many tiles the partition holds.
    """
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        last = (batch["_tx"].iat[-1], batch["_ty"].iat[-1])
        tail = ((batch["_tx"] == last[0]) & (batch["_ty"] == last[1])).to_numpy()
        done, carry = batch[~tail], batch[tail]
        if len(done):
            yield _label_tiles(done, tile)
    if carry is not None and len(carry):
        yield _label_tiles(carry, tile)


def grid_component_labels(pixels: DataFrame, tile: int = 256) -> DataFrame:
    """Smallest pixel id of each pixel's 8-connected region.

    ``pixels`` has distinct ``x, y`` and an ``id`` that orders them. Regions are
    first found inside ``tile`` x ``tile`` tiles: pixels are hash-partitioned
    by tile and sorted, and each Arrow batch labels all its complete tiles in
    one vectorized pass, so a task holds one batch plus one tile (at most
    tile^2 pixels) however dense the data. Only the links between tiles go
    through the distributed star rounds, over a graph whose nodes are
    tile-local regions. Returns ``id, label``.
    """
    tiled = pixels.withColumns({"_tx": floor_div("x", tile), "_ty": floor_div("y", tile)})
    local = (
        tiled.repartition("_tx", "_ty")
        .sortWithinPartitions("_tx", "_ty")
        .mapInPandas(lambda batches: _label_sorted_tiles(batches, tile), "id bigint, local bigint")
    )
    near = []
    for dx, dy in [(1, -1), (1, 0), (1, 1), (0, 1)]:
        nx = F.col("x").cast("bigint") + dx
        ny = F.col("y").cast("bigint") + dy
        crosses = (floor_div(nx, tile) != F.col("_tx")) | (floor_div(ny, tile) != F.col("_ty"))
        inside = nx.between(INT_MIN, INT_MAX) & ny.between(INT_MIN, INT_MAX)
        near.append(
            tiled.where(inside & crosses).select(
                F.col("id").alias("a"), pixel_key(nx.cast("int"), ny.cast("int")).alias("b")
            )
        )
    links = near[0]
    for extra in near[1:]:
        links = links.unionByName(extra)
    local = materialized(local, "tile-regions")
    a_side = local.select(F.col("id").alias("a"), F.col("local").alias("la"))
    b_side = local.select(F.col("id").alias("b"), F.col("local").alias("lb"))
    label_edges = links.join(a_side, "a").join(b_side, "b").select(F.col("la").alias("a"), F.col("lb").alias("b"))
    nodes = label_edges.select(F.col("a").alias("id")).unionByName(label_edges.select(F.col("b").alias("id"))).distinct()
    merged = component_labels(nodes, label_edges).withColumnRenamed("id", "local").withColumnRenamed("label", "_global")
    return local.join(merged, "local", "left").select("id", F.coalesce("_global", "local").alias("label"))
