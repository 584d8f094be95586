"""Taking one upload back out of a stored pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.encoding import compress_tiles, decode_tiles
from tessera.operators.grid import at_levels, locate_pixels, snap_points
from tessera.operators.pyramid import by_block
from tessera.operators.raster import point_partitions, rasterize
from tessera.plans.build import stage
from tessera.sources.store import STORE_COLUMNS, check_target, write_tile_store


def pixels_of_upload_alone(
    points: DataFrame, upload_id: int, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Pixels ``z, x, y, px, py`` of every level that this upload sets and no other does."""
    placed = locate_pixels(snap_points(points.select("upload_id", "lat_e7", "lon_e7")), tile_size)
    shared = placed.groupBy("x", "y", "px", "py").agg(F.bool_and(F.col("upload_id") == upload_id).alias("alone"))
    levels = at_levels(by_block(shared, max_zoom, tile_size, partitions), max_zoom, tile_size)
    merged = levels.groupBy("block_x", "block_y", "z", "x", "y", "px", "py").agg(F.bool_and("alone").alias("alone"))
    return merged.where("alone").select("z", "x", "y", "px", "py")


def withdraw_upload(
    store: DataFrame, points: DataFrame, upload_id: int, path: str, mode: str = "error",
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Write the store without the pixels only this upload sets; returns ``tile_key, z, action, n_removed``.

    ``action`` is dropped (no pixel left), changed or unchanged. Unchanged
    tiles, and those whose payload does not decode, keep their bytes.
    Withdrawing the same upload again changes nothing.
    """
    check_target(store.sparkSession, path, mode)
    partitions = point_partitions(points)
    gone = rasterize(pixels_of_upload_alone(points, upload_id, max_zoom, tile_size, partitions), tile_size, partitions)
    gone = stage(gone.withColumnRenamed("idx", "gone"))
    rows = store.select(*STORE_COLUMNS)
    touched = decode_tiles(rows.join(gone, ["z", "x", "y"]), tile_size)
    reduced = stage(
        touched.withColumn("rest", F.array_except("idx", "gone"))
        .where(F.size("rest") < F.size("idx"))
        .select("tile_key", "z", "x", "y", F.col("rest").alias("idx"), (F.size("idx") - F.size("rest")).cast("long").alias("n_removed"))
    )
    left = compress_tiles(reduced.where(F.size("idx") > 0).drop("n_removed"), tile_size).select(*STORE_COLUMNS)
    kept = rows.join(reduced.select("tile_key"), "tile_key", "left_anti")
    write_tile_store(stage(kept.unionByName(left)), path, mode)
    changes = reduced.select("tile_key", "n_removed", F.when(F.size("idx") > 0, "changed").otherwise("dropped").alias("action"))
    return rows.select("tile_key", F.col("z").cast("int").alias("z")).join(changes, "tile_key", "left").select(
        "tile_key", "z", F.coalesce("action", F.lit("unchanged")).alias("action"), F.coalesce("n_removed", F.lit(0)).alias("n_removed")
    )
