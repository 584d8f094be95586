"""Raster operators: hit counts, rasterize, render and fingerprint tiles.

A raster travels as ``idx``, the ascending array of its set pixel indices
``px + py * tile_size``. Grouping by tile happens only after pixels are
deduplicated, which caps a group at ``tile_size^2`` values however many points
fall in one tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import codec
from tessera.functions import grid as G
from tessera.functions import raster as R


#: Points whose pixels one task holds at about most.
POINTS_PER_TASK = 250_000


def tile_hits(located: DataFrame) -> DataFrame:
    """Per set base pixel, ``n`` = how many rows of ``located`` (distinct snapped points) fall on it."""
    return (
        located.groupBy(F.lit(0).alias("z"), "x", "y", "px", "py")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tile_partitions(spark, partitions: int | None = None) -> int:
    """Partition count for per-tile work: explicit, or the session's shuffle partitions.

    Per-tile work (zlib, MD5) costs milliseconds of CPU per tile while the
    sparse rows are tiny, so partitions sized by bytes would put every tile in
    one task. An explicit count keeps adaptive execution from merging them.
    """
    if partitions:
        return partitions
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def point_partitions(points: DataFrame) -> int:
    """Partition count for work that holds the pixels of ``points``: it grows with their number.

    Counting a plain Parquet table reads no more than its footers.
    """
    return max(tile_partitions(points.sparkSession), -(-points.count() // POINTS_PER_TASK))


def spread_tiles(tiles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin tiles over an explicit number of partitions before per-tile CPU work."""
    return tiles.repartition(tile_partitions(tiles.sparkSession, partitions))


def rasterize(
    pixels: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE, partitions: int | None = None
) -> DataFrame:
    """One row per tile with a set pixel: ``z, x, y, idx`` (sorted distinct indices).

    ``pixels`` must already be distinct; ``collect_list`` (not ``collect_set``)
    keeps the deduplication on pixel-level keys, spread over many tasks. The
    grouping exchange is an explicit hash repartition on the tile, so the
    per-tile work that follows (compression, digests) runs in that many tasks.
    """
    n = tile_partitions(pixels.sparkSession, partitions)
    return pixels.repartition(n, "z", "x", "y").groupBy("z", "x", "y").agg(
        F.sort_array(F.collect_list(G.pixel_index("px", "py", tile_size))).alias("idx")
    )


def tile_pixels(tiles: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Back from ``idx`` arrays to one row per set pixel ``z, x, y, px, py``."""
    exploded = tiles.select("z", "x", "y", F.explode("idx").alias("i"))
    return exploded.select(
        "z", "x", "y",
        (F.col("i") % tile_size).cast("int").alias("px"),
        F.expr(f"i div {tile_size}").cast("int").alias("py"),
    )


def render_tiles(tiles: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Add ``raster``: the dense 0/1 bytes of each tile, rendered with built-ins."""
    return tiles.withColumn("raster", R.raster_bytes("idx", tile_size))


def tile_digests(tiles: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """``tile_key, z, x, y, n_pixels, raster_md5`` of sparse tiles.

    The MD5 is taken over the dense raster, rendered one tile at a time inside
    an Arrow UDF so no dense raster is ever materialised as a Spark value.
    """
    return tiles.select(
        G.tile_key().alias("tile_key"), "z", "x", "y",
        F.size("idx").cast("long").alias("n_pixels"),
        codec.raster_md5_udf(tile_size)(F.col("idx")).alias("raster_md5"),
    )
