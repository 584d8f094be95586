"""Reports over GPS points: where they fall, how skewed and how clean they are.

Counting distinct values per tile or per upload goes through Catalyst's
distinct-aggregate rewrite, whose first aggregation is keyed by the distinct
value as well as the group. So a tile holding a quarter of all points, or an
upload holding a tenth of all rows, is spread over many reducers rather than
landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import (
    at_levels,
    locate_pixels,
    located_points,
    snap_points,
    with_tile_key,
)
from tessera.operators.raster import tile_hits
from tessera.plans.build import pyramid_pixels

# Relative standard deviation asked of HyperLogLog++ sketches (1%, so a 5%
# error bound holds with a wide margin).
SKETCH_RSD = 0.01


def tile_pixel_counts(points: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """``tile_key, n_pixels`` per base tile with a set pixel."""
    base = pyramid_pixels(points, 0, tile_size)
    return base.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("n_pixels")).select(
        G.tile_key().alias("tile_key"), "n_pixels"
    )


def base_tile_summary(points: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Per base tile: raw rows, distinct point ids, distinct snapped points and set pixels."""
    rows = locate_pixels(snap_points(points.select("point_id", "lat_e7", "lon_e7")), tile_size)
    summary = rows.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("point_id").alias("n_points"),
        F.countDistinct("lat_e4", "lon_e4").alias("n_snapped"),
        F.countDistinct("px", "py").alias("n_pixels"),
    )
    return summary.select(
        F.concat_ws("-", "x", "y", F.lit("0")).alias("tile_key"),
        *[F.col(c).cast("long") for c in ("n_rows", "n_points", "n_snapped", "n_pixels")],
    )


def tile_pixel_totals(pixels: DataFrame) -> DataFrame:
    """``z, x, y, tile_key, n_pixels`` from distinct pixel rows."""
    return with_tile_key(pixels.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("n_pixels")))


def pyramid_level_summary(
    points: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Per level: tiles, set pixels and the largest tile's pixel count."""
    tiles = tile_pixel_totals(pyramid_pixels(points, max_zoom, tile_size))
    return tiles.groupBy("z").agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.sum("n_pixels").cast("long").alias("n_pixels"),
        F.max("n_pixels").cast("long").alias("max_tile_pixels"),
    )


def densest_tiles(
    points: DataFrame,
    top: int = 5,
    max_zoom: int = G.DEFAULT_MAX_ZOOM,
    tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Top ``top`` tiles per level by set pixels, ties by key as text."""
    tiles = tile_pixel_totals(pyramid_pixels(points, max_zoom, tile_size))
    order = Window.partitionBy("z").orderBy(F.col("n_pixels").desc(), F.col("tile_key").asc())
    ranked = tiles.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "z", F.col("rank").cast("int"), "tile_key", F.col("n_pixels").cast("long")
    )


def hot_tiles_by_points(points: DataFrame, top: int = 20) -> DataFrame:
    """Top ``top`` base tiles by distinct point ids, with their share of all point ids.

    The tile table is bounded by the grid (at most 366 x 187 base tiles), so
    ranking it in one window partition stays small at any data size.
    """
    fixes = snap_points(points.select("point_id", "lat_e7", "lon_e7")).dropDuplicates(["point_id"])
    tiles = (
        fixes.where(G.on_grid("lat_e4")).select("point_id", G.tile_x("lon_e4").alias("x"), G.tile_y("lat_e4").alias("y"))
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("n_points"))
        .withColumn("tile_key", F.concat_ws("-", "x", "y", F.lit("0")))
    )
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("n_points").desc(), F.col("tile_key").asc())
    ranked = tiles.select(
        "tile_key", "n_points",
        F.row_number().over(order).alias("rank"),
        (F.col("n_points") / F.sum("n_points").over(whole)).alias("share"),
    )
    return ranked.where(F.col("rank") <= top).select(
        F.col("rank").cast("int"), "tile_key", F.col("n_points").cast("long"), "share"
    )


def upload_tile_footprint(points: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload id seen in the points: fixes, snapped points, base tiles and recording span."""
    rows = snap_points(points.select("point_id", "upload_id", "lat_e7", "lon_e7", "recorded_at"))
    rows = rows.where(G.on_grid("lat_e4"))
    # Distinct fixes and distinct places are counted apart: together, each row would be held once for every count.
    fixes = rows.select("upload_id", "point_id").distinct().groupBy("upload_id").agg(F.count("point_id").alias("n_points"))
    span = [F.min("first_recorded_at").alias("first_recorded_at"), F.max("last_recorded_at").alias("last_recorded_at")]
    places = (
        rows.groupBy("upload_id", "lat_e4", "lon_e4")
        .agg(F.min("recorded_at").alias("first_recorded_at"), F.max("recorded_at").alias("last_recorded_at"))
        .withColumns({"x": G.tile_x("lon_e4"), "y": G.tile_y("lat_e4")})
        .groupBy("upload_id", "x", "y").agg(F.count_if(F.expr("lat_e4 IS NOT NULL AND lon_e4 IS NOT NULL")).alias("n_snapped"), *span)
        .groupBy("upload_id")
        .agg(F.sum("n_snapped").alias("n_snapped"), F.count_if(F.expr("x IS NOT NULL AND y IS NOT NULL")).alias("n_base_tiles"), *span)
    )
    per_upload = fixes.unionByName(places, allowMissingColumns=True).groupBy("upload_id").agg(
        *[F.sum(c).alias(c) for c in ("n_points", "n_snapped", "n_base_tiles")], *span
    )
    arrivals = uploads.select("upload_id", "uploaded_at")
    return per_upload.join(arrivals, "upload_id", "left").select(
        "upload_id", "uploaded_at",
        *[F.col(c).cast("long") for c in ("n_points", "n_snapped", "n_base_tiles")],
        "first_recorded_at", "last_recorded_at",
    )


def upload_marginal_coverage(
    points: DataFrame, uploads: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """In arrival order, each upload's distinct base pixels and those no earlier upload set.

    Arrival order is ``(uploaded_at, upload_id)``. Pixels are deduplicated per
    upload before the join, and a pixel's first upload is a ``min`` keyed by
    pixel, so no step holds one upload's or one tile's rows in a single task.
    """
    located = locate_pixels(snap_points(points.select("upload_id", "lat_e7", "lon_e7")), tile_size)
    upload_pixels = located.select("upload_id", "x", "y", "px", "py").distinct()
    arrivals = uploads.select("upload_id", "uploaded_at")
    ordered = upload_pixels.join(arrivals, "upload_id")
    first = (
        ordered.groupBy("x", "y", "px", "py")
        .agg(F.min(F.struct("uploaded_at", "upload_id")).alias("first"))
        .groupBy(F.col("first.upload_id").alias("upload_id"))
        .agg(F.count(F.lit(1)).alias("n_new_pixels"))
    )
    totals = ordered.groupBy("upload_id", "uploaded_at").agg(F.count(F.lit(1)).alias("n_pixels"))
    return totals.join(first, "upload_id", "left").select(
        "upload_id", "uploaded_at",
        F.col("n_pixels").cast("long"),
        F.coalesce(F.col("n_new_pixels"), F.lit(0)).cast("long").alias("n_new_pixels"),
    )


def point_quality_report(points: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row profiling repeats, null fixes, out-of-range values, times and unknown uploads."""
    fixes = points.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("upload_id").alias("upload_id"),
        F.first("lat_e7").alias("lat_e7"),
        F.first("lon_e7").alias("lon_e7"),
        F.first("recorded_at").alias("recorded_at"),
    )
    arrivals = uploads.select("upload_id", "uploaded_at", F.lit(True).alias("known"))
    joined = fixes.join(arrivals, "upload_id", "left")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    report = joined.agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_points"),
        n((F.col("lat_e7") == 0) & (F.col("lon_e7") == 0)).alias("n_null_island"),
        n((F.abs("lat_e7") > 900000000) | (F.abs("lon_e7") > 1800000000)).alias("n_out_of_range"),
        n(F.col("recorded_at").isNull()).alias("n_null_time"),
        n(F.col("recorded_at") > F.col("uploaded_at")).alias("n_ahead"),
        n(F.col("known").isNull()).alias("n_unknown_upload"),
    )
    return report.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_points").cast("long"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_points")).cast("long").alias("n_repeated_rows"),
        *[F.col(c).cast("long") for c in
          ("n_null_island", "n_out_of_range", "n_null_time", "n_ahead", "n_unknown_upload")],
    )


def estimate_pyramid_size(
    points: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM,
    tile_size: int = G.DEFAULT_TILE_SIZE,
    rsd: float = SKETCH_RSD,
) -> DataFrame:
    """Per level, HyperLogLog++ estimates of tiles and set pixels, in one pass with no data shuffle.

    Every row is placed at every level inside the scan stage; only the small
    per-level sketches are exchanged.
    """
    located = locate_pixels(snap_points(points.select("lat_e7", "lon_e7")), tile_size)
    levels = at_levels(located.select("x", "y", "px", "py"), max_zoom, tile_size)
    return levels.groupBy("z").agg(
        F.approx_count_distinct(F.xxhash64("x", "y"), rsd).cast("double").alias("est_tiles"),
        F.approx_count_distinct(F.xxhash64("x", "y", "px", "py"), rsd).cast("double").alias("est_pixels"),
    )


def approx_distinct_points_per_tile(points: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per base tile, a HyperLogLog++ estimate of its distinct snapped points.

    Sketches are merged per tile, so even the hottest tile ships one small
    sketch per input partition.
    """
    rows = snap_points(points.select("lat_e7", "lon_e7"))
    rows = rows.where(G.on_grid("lat_e4")).withColumns({"x": G.tile_x("lon_e4"), "y": G.tile_y("lat_e4")})
    return rows.groupBy("x", "y").agg(
        F.approx_count_distinct(F.xxhash64("lat_e4", "lon_e4"), rsd).cast("double").alias("est_snapped")
    ).select(F.concat_ws("-", "x", "y", F.lit("0")).alias("tile_key"), "est_snapped")


def locate_points_all_levels(
    points: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Per distinct snapped point and level: its tile key and pixel."""
    located = located_points(points, tile_size)
    levels = at_levels(located.select("lat_e4", "lon_e4", "x", "y", "px", "py"), max_zoom, tile_size)
    return levels.select("lat_e4", "lon_e4", "z", G.tile_key().alias("tile_key"), "px", "py")


def _base_window_e7(x: int, y: int, z: int, tile_size: int):
    """A conservative lat/lon window (1e-7 degree) holding every point of level-z tile (x, y)."""
    first = (x * tile_size) << z
    last = (((x + 1) * tile_size) << z) - 1
    bx0, bx1 = first // tile_size, last // tile_size
    first = (y * tile_size) << z
    last = (((y + 1) * tile_size) << z) - 1
    by0, by1 = first // tile_size, last // tile_size
    lon_lo = None if bx0 == 0 else (bx0 - 181) * 10_000_000
    lon_hi = (bx1 - 179) * 10_000_000
    lat_lo = (89 - by1) * 10_000_000
    lat_hi = (92 - by0) * 10_000_000
    return lat_lo, lat_hi, lon_lo, lon_hi


def points_in_tile(
    points: DataFrame, tile_key: str, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """The distinct snapped points whose level-z pixel lies in tile ``x-y-z``, with their fix counts.

    A conservative degree window around the tile is applied first, on the raw
    columns, so the Parquet scan skips row groups outside it.
    """
    x, y, z = (int(v) for v in tile_key.split("-"))
    lat_lo, lat_hi, lon_lo, lon_hi = _base_window_e7(x, y, z, tile_size)
    window = F.col("lat_e7").between(lat_lo, lat_hi) & (F.col("lon_e7") <= lon_hi)
    if lon_lo is not None:
        window = window & (F.col("lon_e7") >= lon_lo)
    near = points.select("point_id", "lat_e7", "lon_e7").where(window)
    located = locate_pixels(snap_points(near), tile_size)
    levels = at_levels(located, z, tile_size, min_zoom=z)
    inside = levels.where((F.col("x") == x) & (F.col("y") == y))
    return inside.groupBy("lat_e4", "lon_e4", "px", "py").agg(
        F.countDistinct("point_id").cast("long").alias("n_points")
    )


def hits_of(points: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Per set base pixel, the number of distinct snapped points on it."""
    return tile_hits(located_points(points, tile_size))
