"""Connected ink regions: drawn pixels joined when they touch (eight neighbours)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.functions.geometry import key_x, key_y, pixel_key
from strokeflow.operators.graph import grid_component_labels
from strokeflow.sources.tables import read_table

# Half of the eight neighbour offsets; the other half is the same edges reversed.
FORWARD_NEIGHBOURS = [(1, -1), (1, 0), (1, 1), (0, 1)]


def regions_of(points: DataFrame, tile: int = 256) -> DataFrame:
    """Each distinct drawn pixel with its region's smallest pixel and size.

    Pixels are keyed by a 64-bit id that orders them by x, then y, so the
    component minimum is the region's smallest pixel. Regions are found per
    tile first and joined across tile borders with distributed star rounds
    (:func:`strokeflow.operators.graph.grid_component_labels`).
    """
    pixels = points.select("x", "y").distinct().select("x", "y", pixel_key().alias("id"))
    labels = grid_component_labels(pixels, tile)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_size"))
    return labels.join(sized, "label").select(
        key_x("id").alias("x"),
        key_y("id").alias("y"),
        key_x("label").alias("region_x"),
        key_y("label").alias("region_y"),
        "region_size",
    )


def ink_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions_of(read_table(spark, tables_dir, "stroke_points"))
