"""Zoom pyramid operators: parents, mosaics, downsampling and the full pyramid.

Level ``z + 1`` is the 2 x 2 OR of level ``z``. Mosaicking four sibling tiles
and halving is the same as halving the global pixel coordinate
``g = x * tile_size + px``, so on sparse pixel rows a level step is a
projection and a ``distinct``, and all levels above the base at once are one
``explode`` and one ``distinct`` (``build_pyramid``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import at_levels, with_parent
from tessera.operators.raster import tile_partitions


def by_block(pixels: DataFrame, max_zoom: int, tile_size: int, partitions: int | None = None) -> DataFrame:
    """Partition base pixels by ``block_x, block_y``, their pixel at ``max_zoom``.

    Pixels of any level up to ``max_zoom`` lie within one block, and a block has at
    most ``4 ** max_zoom`` base pixels. A pixel becomes up to ``max_zoom`` rows that
    are held until they are deduplicated, so the partition count is explicit:
    partitions merged by the size of the base pixels would hold too many.
    """
    block = lambda tile, pixel: F.expr(f"shiftright({G.global_sql(tile, pixel, tile_size)}, {max_zoom})")
    placed = pixels.withColumns({"block_x": block("x", "px"), "block_y": block("y", "py")})
    return placed.repartition(tile_partitions(pixels.sparkSession, partitions), "block_x", "block_y")


def build_pyramid(
    base: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct set pixels ``z, x, y, px, py`` of levels 0..max_zoom from distinct base pixels.

    ``base`` must already be distinct, so level 0 passes through as it is. For
    the other levels the base pixels are shuffled once, by the block that
    becomes one pixel at ``max_zoom``; levels are expanded and deduplicated
    inside each block, in ``partitions`` tasks.
    """
    pixels = base.select("x", "y", "px", "py")
    level0 = pixels.select(F.lit(0).alias("z"), "x", "y", "px", "py")
    if max_zoom < 1:
        return level0
    upper = at_levels(by_block(pixels, max_zoom, tile_size, partitions), max_zoom, tile_size, min_zoom=1).distinct()
    upper = upper.select("z", "x", "y", "px", "py")
    return level0.unionByName(upper)


def density_pyramid(
    located: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Per set pixel of every level, ``n`` = rows of ``located`` (distinct snapped points) on it.

    Points are shuffled once, by the block that becomes one pixel at ``max_zoom``,
    into ``partitions`` tasks. There base pixels are counted first, so the expansion
    runs over pixels, not points. Level 0 is those counts as they are; upper levels sum them.
    """
    points = by_block(located.select("x", "y", "px", "py"), max_zoom, tile_size, partitions)
    hits = points.groupBy("block_x", "block_y", "x", "y", "px", "py").agg(F.count(F.lit(1)).cast("long").alias("n"))
    level0 = hits.select(F.lit(0).alias("z"), "x", "y", "px", "py", "n")
    if max_zoom < 1:
        return level0
    upper = at_levels(hits, max_zoom, tile_size, min_zoom=1)
    upper = upper.groupBy("block_x", "block_y", "z", "x", "y", "px", "py").agg(F.sum("n").cast("long").alias("n"))
    upper = upper.drop("block_x", "block_y")
    return level0.unionByName(upper)


def parent_pixels(pixels: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """The level z+1 pixel above each level-z pixel; up to four pixels share one."""
    g = pixels.select(
        "z",
        F.shiftright(F.expr(G.global_sql("x", "px", tile_size)), 1).alias("gx"),
        F.shiftright(F.expr(G.global_sql("y", "py", tile_size)), 1).alias("gy"),
    )
    return g.select(
        (F.col("z") + 1).cast("int").alias("z"),
        F.expr(f"gx div {tile_size}").cast("int").alias("x"),
        F.expr(f"gy div {tile_size}").cast("int").alias("y"),
        (F.col("gx") % tile_size).cast("int").alias("px"),
        (F.col("gy") % tile_size).cast("int").alias("py"),
    )


def pyramid_step(pixels: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """One level up: the 2 x 2 OR of distinct level-z pixels, as distinct level z+1 pixels."""
    return parent_pixels(pixels, tile_size).distinct()


def group_by_parent(tiles: DataFrame) -> DataFrame:
    """Gather the one to four child tiles of each parent: ``z, x, y, children``.

    ``children`` is sorted by quadrant and holds ``qy, qx`` and the other columns
    of the child tile. A missing child is simply absent.
    """
    fields = ["qy", "qx", *[c for c in tiles.columns if c not in ("z", "x", "y")]]
    return (
        with_parent(tiles)
        .groupBy(F.col("parent_z").alias("z"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y"))
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("children"))
    )


def mosaic(pixels: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Place each pixel into its parent's 2T x 2T mosaic: ``z, x, y`` of the parent, ``mx, my``.

    Distinct pixels map to distinct mosaic positions, so no shuffle is needed.
    """
    return with_parent(pixels).select(
        F.col("parent_z").alias("z"),
        F.col("parent_x").alias("x"),
        F.col("parent_y").alias("y"),
        (F.col("qx") * tile_size + F.col("px")).cast("int").alias("mx"),
        (F.col("qy") * tile_size + F.col("py")).cast("int").alias("my"),
    )


def downsample(mosaics: DataFrame) -> DataFrame:
    """2 x 2 OR of mosaic positions: a parent pixel is set if any of its four positions is."""
    return mosaics.select(
        "z", "x", "y",
        F.shiftright("mx", 1).cast("int").alias("px"),
        F.shiftright("my", 1).cast("int").alias("py"),
    ).distinct()
