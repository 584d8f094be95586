"""Coordinate ranges of tiles: which snapped latitudes and longitudes land in a tile.

Longitude alone decides a tile's column and pixel column, latitude alone its
row and pixel row, so each axis is solved on its own. The candidates are every
in-range snapped coordinate (3,600,001 longitudes and 1,800,001 latitudes);
they are reduced to the extremes per base pixel, and those per tile index of every level. The
result is bounded by the grid (at most levels x 366 columns plus levels x 187
rows), independent of the data, and is small enough to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import grid as G

# Largest in-range snapped magnitudes: 90 and 180 degrees in 1e-4 degree.
MAX_LAT_E4 = 900000
MAX_LON_E4 = 1800000


def _axis_bounds(
    spark: SparkSession, axis: str, max_zoom: int, tile_size: int
) -> DataFrame:
    if axis == "x":
        limit, tile_sql, pixel = MAX_LON_E4, G.tile_x_sql("v"), G.pixel_sql(G.offset_x_sql("v"), tile_size)
    else:
        limit, tile_sql, pixel = MAX_LAT_E4, G.tile_y_sql("v"), G.pixel_sql(G.offset_y_sql("v"), tile_size)
    candidates = spark.range(-limit, limit + 1).select(F.col("id").alias("v"))
    placed = candidates.select("v", F.expr(tile_sql).alias("t"), F.expr(pixel).alias("p"))
    placed = placed.where(F.col("t") >= 0).groupBy("t", "p").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    levels = placed.select("low", "high", "t", "p", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("z"))
    per_tile = levels.select(
        F.col("z").cast("int").alias("z"),
        G.level_tile("t", "p", "z", tile_size).alias("index"),
        "low", "high",
    )
    return per_tile.groupBy("z", "index").agg(F.min("low").alias("min_e4"), F.max("high").alias("max_e4"))


def tiles_meet_box(
    spark: SparkSession, lat_min_e4: int, lat_max_e4: int, lon_min_e4: int, lon_max_e4: int,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> Column:
    """Condition on ``z, x, y``: the tile's coordinate ranges meet the box.

    It lists the columns and rows of each level as literals, so that it reaches
    the scan. The grid bounds them to a few hundred per level.
    """

    def indexes(axis: str, low: int, high: int) -> dict[int, list[int]]:
        met = _axis_bounds(spark, axis, max_zoom, tile_size).where((F.col("min_e4") <= high) & (F.col("max_e4") >= low))
        return {r["z"]: r["found"] for r in met.groupBy("z").agg(F.sort_array(F.collect_set("index")).alias("found")).collect()}

    columns, rows = indexes("x", lon_min_e4, lon_max_e4), indexes("y", lat_min_e4, lat_max_e4)
    levels = [
        (F.col("z") == z) & F.col("x").isin(columns[z]) & F.col("y").isin(rows[z])
        for z in sorted(columns.keys() & rows.keys())
    ]
    return reduce(Column.__or__, levels, F.lit(False))


def tile_bounds(
    tiles: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM,
    tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Add ``lat_min_e4, lat_max_e4, lon_min_e4, lon_max_e4`` to tiles with ``z, x, y``.

    A bound is null when no in-range coordinate reaches that tile index.
    """
    spark = tiles.sparkSession
    top = max(max_zoom, 0)
    lon = _axis_bounds(spark, "x", top, tile_size).select(
        "z", F.col("index").alias("x"),
        F.col("min_e4").alias("lon_min_e4"), F.col("max_e4").alias("lon_max_e4"),
    )
    lat = _axis_bounds(spark, "y", top, tile_size).select(
        "z", F.col("index").alias("y"),
        F.col("min_e4").alias("lat_min_e4"), F.col("max_e4").alias("lat_max_e4"),
    )
    return tiles.join(F.broadcast(lat), ["z", "y"], "left").join(F.broadcast(lon), ["z", "x"], "left")
