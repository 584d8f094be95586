"""Building the tile pyramid from points and publishing it as a tile store.

Plan of ``build_tile_store`` (four exchanges at any ``max_zoom``)::

    scan points (lat_e7, lon_e7 only)
      -> snap, tile, pixel (fails on a point north of the grid)
      -> distinct base pixels           [exchange 1, keyed per pixel]
      -> repartition by block           [exchange 2, a block is one pixel at max_zoom]
      -> explode levels, distinct       (closed form, inside each block)
      -> collect idx per tile           [exchange 3, at most tile_size^2 per group]
      -> zlib per tile (Arrow UDF) -> checkpoint
      -> range sort on (z, tile_key)    [exchange 4, samples the checkpoint]
      -> Parquet, one folder per z

Deduplicating before grouping caps every group at one tile's pixels however
skewed the points are. The checkpoint cuts the lineage before the write: a
lost executor re-reads compressed tiles rather than rescanning points, the
range sampler reads the staged tiles instead of recomputing them, and every
failure (such as a point north of the grid) surfaces before anything is
written to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.encoding import compress_tiles, inspect_payloads
from tessera.operators.grid import at_levels, base_pixels, base_tiles_under, locate_pixels, snap_points, with_tile_key
from tessera.operators.pyramid import build_pyramid
from tessera.operators.raster import point_partitions, rasterize
from tessera.session import checkpoint_dir
from tessera.sources.points import read_point_text
from tessera.sources.store import check_target, read_tile_store, write_tile_store


#: Base tiles that are broadcast at most; the whole in-range grid has about 67,000.
MAX_BROADCAST_TILES = 500_000


def pyramid_pixels(
    points: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Distinct set pixels ``z, x, y, px, py`` of all levels, from raw points (repeats allowed)."""
    partitions = point_partitions(points) if max_zoom > 0 else None
    return build_pyramid(base_pixels(points, tile_size), max_zoom, tile_size, partitions)


def pyramid_pixels_in(
    points: DataFrame, tiles: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Distinct set pixels of the pyramid, only in the tiles ``z, x, y`` of ``tiles``.

    Points outside the base tiles below the wanted ones are left out before
    anything is shuffled.
    """
    wanted = tiles.select("z", "x", "y").distinct()
    below = stage(base_tiles_under(wanted, max_zoom))
    if below.count() <= MAX_BROADCAST_TILES:
        below = F.broadcast(below)
    placed = locate_pixels(snap_points(points.select("lat_e7", "lon_e7")), tile_size)
    base = placed.select("x", "y", "px", "py").join(below, ["x", "y"], "left_semi").distinct()
    levels = at_levels(base, max_zoom, tile_size)
    return levels.join(wanted, ["z", "x", "y"], "left_semi").distinct()


def pyramid_tiles(
    points: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Sparse tiles ``z, x, y, idx`` of all levels, from raw points."""
    partitions = point_partitions(points)
    return rasterize(build_pyramid(base_pixels(points, tile_size), max_zoom, tile_size, partitions), tile_size, partitions)


def encode_store(tiles: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Sparse tiles to store rows ``tile_key, z, x, y, payload``."""
    keyed = with_tile_key(tiles).select("tile_key", "z", "x", "y", "idx")
    return compress_tiles(keyed, tile_size)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def publish_tiles(
    tiles: DataFrame, path: str, mode: str = "error", tile_size: int = G.DEFAULT_TILE_SIZE
) -> None:
    """Compress sparse tiles, stage them, then write them as a key-sorted store in one write."""
    check_target(tiles.sparkSession, path, mode)
    write_tile_store(stage(encode_store(tiles, tile_size)), path, mode)


def build_tile_store(
    points: DataFrame,
    path: str,
    tile_size: int = G.DEFAULT_TILE_SIZE,
    max_zoom: int = G.DEFAULT_MAX_ZOOM,
    mode: str = "error",
) -> None:
    """Turn points (``lat_e7``, ``lon_e7``; repeats allowed) into a stored pyramid at ``path``.

    All levels go out in one write, one folder per level; a point north of the
    grid fails the job before anything is written.
    """
    publish_tiles(pyramid_tiles(points, max_zoom, tile_size), path, mode, tile_size)


def build_base_tiles(
    points: DataFrame, path: str, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error"
) -> None:
    """Publish only level 0 as its own table, sorted by ``tile_key``."""
    save_mode = check_target(points.sparkSession, path, mode)
    tiles = rasterize(base_pixels(points, tile_size), tile_size, point_partitions(points))
    staged = stage(encode_store(tiles, tile_size))
    ordered = staged.repartitionByRange("tile_key").sortWithinPartitions("tile_key")
    ordered.write.mode(save_mode).parquet(path)


def store_digests(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """``tile_key, z, x, y, n_pixels, raster_md5`` of stored tiles, from their payloads."""
    return inspect_payloads(store.select("tile_key", "z", "x", "y", "payload"), tile_size).select(
        "tile_key", "z", "x", "y", "n_pixels", "raster_md5"
    )


def read_store_digests(
    spark: SparkSession, path: str, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    return store_digests(read_tile_store(spark, path), tile_size).withColumn("z", F.col("z").cast("int"))


def build_tile_store_from_text(
    spark: SparkSession, folder: str, path: str,
    tile_size: int = G.DEFAULT_TILE_SIZE, max_zoom: int = G.DEFAULT_MAX_ZOOM, mode: str = "error",
) -> None:
    """Strictly read a folder of ``lat,lon`` text files and store the pyramid of their points at ``path``."""
    build_tile_store(read_point_text(spark, folder), path, tile_size, max_zoom, mode)
