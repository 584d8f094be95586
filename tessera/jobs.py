"""Ready-to-run jobs: each reads the tables under ``tables_dir`` and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
table per name (``gps_points``, ``gps_uploads``, ``point_lines``,
``tile_store``). Jobs that write (stores, ingests, streams) write to fresh
folders inside the session's checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators import bounds, encoding, grid, pyramid, raster
from tessera.operators.sort import sort_tiles as order_tiles
from tessera.operators.sort import with_position
from tessera.plans import areas, build, changes, distance, lines, maintenance, places, reports, shareable, web_map, withdraw
from tessera.session import scratch_path
from tessera.sources import archive
from tessera.sources import points as P
from tessera.sources import store as S
from tessera.streaming import lines as stream_lines
from tessera.streaming import tiles as stream_tiles
from tessera.streaming import trips as trip_stream

# Instants carry a zone ("Z" is UTC), so they do not depend on the session time zone.
# Uploads at or after this instant count as recent (store maintenance jobs).
RECENT_CUTOFF = "2026-07-01 00:00:00Z"
# Recording period of build_tiles_for_period: [start, end).
PERIOD_START = "2026-04-01 00:00:00Z"
PERIOD_END = "2026-07-01 00:00:00Z"
# The period that coverage_change_between_periods compares with the one above: [start, end).
NEXT_PERIOD_START = "2026-07-01 00:00:00Z"
NEXT_PERIOD_END = "2026-10-01 00:00:00Z"
# Region of build_tiles_for_bbox, inclusive, in 1e-7 degree.
BBOX_LAT_E7 = (400000000, 520000000)
BBOX_LON_E7 = (-50000000, 150000000)
# Viewer box of store_tiles_in_bbox, inclusive, in 1e-4 degree.
VIEW_LAT_E4 = (450000, 490000)
VIEW_LON_E4 = (50000, 120000)
# Grid of build_tile_store_custom_grid.
CUSTOM_TILE_SIZE = 257
CUSTOM_MAX_ZOOM = 4
# Stored level that resume_pyramid_from_level rebuilds from.
RESUME_FROM_LEVEL = 3
# Tile drilled into by points_in_tile.
DRILL_TILE_KEY = "188-43-0"
# Upload taken out by withdraw_upload: the large historic import.
WITHDRAWN_UPLOAD = 1


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_table(spark, tables_dir, "gps_points")


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_table(spark, tables_dir, "gps_uploads")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_table(spark, tables_dir, "point_lines")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_table(spark, tables_dir, "tile_store")


def _base_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points(spark, tables_dir)
    return raster.rasterize(grid.base_pixels(points), partitions=raster.point_partitions(points))


def _pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.pyramid_pixels(_points(spark, tables_dir))


# --- points to grid -------------------------------------------------------


def snap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point row snapped to 1e-4 degree."""
    return grid.snap_points(_points(spark, tables_dir).select("point_id", "lat_e7", "lon_e7"))


def dedupe_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapped coordinate once."""
    return grid.distinct_snapped(_points(spark, tables_dir))


def dedupe_point_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point id once (repeated deliveries are whole-row copies)."""
    return _points(spark, tables_dir).dropDuplicates(["point_id"]).select(
        "point_id", "upload_id", "lat_e7", "lon_e7", "recorded_at"
    )


def assign_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tile of each distinct snapped point."""
    return grid.assign_tiles(grid.distinct_snapped(_points(spark, tables_dir)))


def tile_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """float32 in-tile offsets of each distinct snapped point."""
    return grid.tile_offsets(grid.distinct_snapped(_points(spark, tables_dir)))


def locate_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tile and pixel of each distinct snapped point."""
    return grid.located_points(_points(spark, tables_dir))


def with_tile_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the base tiles that hold a point."""
    snapped = grid.snap_points(_points(spark, tables_dir).select("lat_e7", "lon_e7"))
    tiles = grid.assign_tiles(snapped).select("x", "y", F.lit(0).alias("z")).distinct()
    return grid.with_tile_key(tiles)


def with_tile_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses recovered from stored keys alone."""
    return grid.with_tile_address(_store(spark, tables_dir).select("tile_key")).select("tile_key", "x", "y", "z")


def with_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent tile and quadrant of each stored tile."""
    return grid.with_parent(_store(spark, tables_dir).select("tile_key", "z", "x", "y"))


def locate_points_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile key and pixel of every distinct snapped point at every level."""
    return reports.locate_points_all_levels(_points(spark, tables_dir))


def tile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapped coordinate ranges that the grid places in each stored tile."""
    tiles = _store(spark, tables_dir).select("tile_key", "z", "x", "y")
    return bounds.tile_bounds(tiles).select(
        "tile_key", "z", "lat_min_e4", "lat_max_e4", "lon_min_e4", "lon_max_e4"
    )


# --- rasters and pyramid ---------------------------------------------------


def tile_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapped points per set base pixel."""
    return reports.hits_of(_points(spark, tables_dir))


def rasterize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted set pixel indices of every base tile with a point."""
    return _base_tiles(spark, tables_dir)


def group_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child count and child pixel total of every level-1 tile."""
    pixels = grid.base_pixels(_points(spark, tables_dir))
    parents = pyramid.group_by_parent(pixels.groupBy("z", "x", "y").agg(F.count("*").alias("n_pixels")))
    return parents.select(
        "z", "x", "y",
        F.size("children").cast("long").alias("n_children"),
        F.aggregate("children", F.lit(0).cast("long"), lambda acc, c: acc + c["n_pixels"]).alias("n_child_pixels"),
    )


def mosaic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base pixels placed in their level-1 parent's mosaic."""
    return pyramid.mosaic(grid.base_pixels(_points(spark, tables_dir)))


def downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level 1 as the 2 x 2 OR of the level-0 mosaics."""
    return pyramid.downsample(pyramid.mosaic(grid.base_pixels(_points(spark, tables_dir))))


def build_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set pixels of all nine levels."""
    return _pyramid(spark, tables_dir)


def density_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapped points per set pixel of every level."""
    points = _points(spark, tables_dir)
    return pyramid.density_pyramid(grid.located_points(points), partitions=raster.point_partitions(points))


def render_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel count and dense-raster MD5 of every pyramid tile."""
    tiles = build.pyramid_tiles(_points(spark, tables_dir))
    return raster.tile_digests(tiles).select("tile_key", "z", "n_pixels", "raster_md5")


def compress_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """zlib payload of every pyramid tile."""
    tiles = build.pyramid_tiles(_points(spark, tables_dir))
    return encoding.compress_tiles(grid.with_tile_key(tiles).select("tile_key", "z", "idx"))


def sort_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pyramid tile with its 1-based position in (z, key-as-text) order."""
    base = grid.assign_tiles(grid.snap_points(_points(spark, tables_dir).select("lat_e7", "lon_e7"))).select("x", "y")
    tiles = grid.with_tile_key(grid.tiles_at_levels(base.distinct()).distinct())
    return with_position(order_tiles(tiles.select("z", "tile_key")))


# --- publishing stores -------------------------------------------------------


def _built(spark: SparkSession, points: DataFrame, name: str,
           tile_size: int = G.DEFAULT_TILE_SIZE, max_zoom: int = G.DEFAULT_MAX_ZOOM) -> DataFrame:
    path = scratch_path(spark, name)
    build.build_tile_store(points, path, tile_size=tile_size, max_zoom=max_zoom, mode="error")
    return build.read_store_digests(spark, path, tile_size)


def build_tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the nine-level pyramid of all points; rows read back from the store."""
    return _built(spark, _points(spark, tables_dir), "tile-store")


def build_tile_store_custom_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a pyramid of 257-pixel tiles and five levels."""
    return _built(spark, _points(spark, tables_dir), "tile-store-custom",
                  tile_size=CUSTOM_TILE_SIZE, max_zoom=CUSTOM_MAX_ZOOM)


def build_tiles_for_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the pyramid of the fixes recorded in one period."""
    pts = _points(spark, tables_dir).where(
        (F.col("recorded_at") >= F.lit(PERIOD_START).cast("timestamp"))
        & (F.col("recorded_at") < F.lit(PERIOD_END).cast("timestamp"))
    )
    return _built(spark, pts, "tile-store-period")


def build_tiles_for_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the pyramid of the points inside a latitude/longitude box."""
    pts = _points(spark, tables_dir).where(
        F.col("lat_e7").between(*BBOX_LAT_E7) & F.col("lon_e7").between(*BBOX_LON_E7)
    )
    return _built(spark, pts, "tile-store-bbox")


def build_base_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store level 0 only, as its own key-sorted table."""
    path = scratch_path(spark, "base-tiles")
    build.build_base_tiles(_points(spark, tables_dir), path)
    return build.store_digests(spark.read.parquet(path)).select("tile_key", "x", "y", "n_pixels", "raster_md5")


def build_tile_store_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly read dump lines and store their pyramid; a malformed line fails the job."""
    path = scratch_path(spark, "tile-store-lines")
    lines.build_tile_store_from_lines(_lines(spark, tables_dir), path)
    return build.read_store_digests(spark, path)


def build_web_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-shade PNG tiles of all points for web map viewers, zoom 0 to 10; rows without their images."""
    path = scratch_path(spark, "web-map")
    web_map.build_web_map_tiles(_points(spark, tables_dir), path)
    return spark.read.parquet(path).drop("png")


def build_distance_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance to the nearest mapped pixel, as stored rasters of level 4; rows describe the tiles."""
    path = scratch_path(spark, "distance-tiles")
    distance.build_distance_tiles(_points(spark, tables_dir), path, level=4)
    return spark.read.parquet(path).drop("payload")


def archive_points_by_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix once, stored in the order of its base tile."""
    path = scratch_path(spark, "point-archive")
    archive.archive_points(_points(spark, tables_dir), path)
    return spark.read.parquet(path)


def write_tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored tiles as they are; rows read back from the written folders."""
    path = scratch_path(spark, "tile-store-copy")
    S.write_tile_store(_store(spark, tables_dir), path, mode="error")
    return S.read_tile_store(spark, path).select(
        "tile_key", F.col("z").cast("int"), "x", "y", "payload"
    )


def export_tile_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tiles as wide-column key-value cells."""
    return S.export_cells(_store(spark, tables_dir))


# --- reading and checking stores --------------------------------------------


def decode_tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set pixels of every readable stored tile; the unreadable go to a table ``invalid-tiles-*`` in the checkpoint folder."""
    pixels, invalid = maintenance.decode_tile_store(_store(spark, tables_dir))
    invalid.write.parquet(scratch_path(spark, "invalid-tiles"))
    return pixels


def verify_tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and pixel count of every stored tile."""
    return maintenance.verify_tile_store(_store(spark, tables_dir))


def store_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored level: tiles, readable tiles, pixels, bytes and write times."""
    return maintenance.store_level_summary(_store(spark, tables_dir))


def check_pyramid_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored parents against the OR-downsample of their stored children."""
    return maintenance.check_pyramid_consistency(_store(spark, tables_dir))


def diff_tile_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pyramid against a fresh build from all points."""
    return maintenance.diff_tile_stores(_store(spark, tables_dir), _points(spark, tables_dir))


def store_tiles_in_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tiles of every level covering a viewer's box."""
    return maintenance.store_tiles_in_bbox(_store(spark, tables_dir), *VIEW_LAT_E4, *VIEW_LON_E4)


def tiles_to_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles at every level touched by recent uploads."""
    return maintenance.tiles_to_rebuild(
        _points(spark, tables_dir), _uploads(spark, tables_dir), _store(spark, tables_dir), RECENT_CUTOFF
    )


def stale_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tiles that uploads arriving after the tile was written have touched."""
    return changes.stale_tiles(_store(spark, tables_dir), _points(spark, tables_dir), _uploads(spark, tables_dir))


# --- changing stores ----------------------------------------------------------


def upsert_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load tiles rebuilt from recent uploads into a new store version, replacing whole tiles."""
    path = scratch_path(spark, "tile-store-upsert")
    new_keys = maintenance.upsert_recent_tiles(
        _store(spark, tables_dir), _points(spark, tables_dir), _uploads(spark, tables_dir), RECENT_CUTOFF, path
    )
    digests = build.read_store_digests(spark, path)
    origin = new_keys.select("tile_key", F.lit("new").alias("origin"))
    return digests.join(origin, "tile_key", "left").select(
        "tile_key", "z", F.coalesce("origin", F.lit("old")).alias("origin"), "raster_md5"
    )


def merge_points_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OR the pixels of recent uploads into the store, as a new store version."""
    path = scratch_path(spark, "tile-store-merge")
    changed = maintenance.merge_recent_points(
        _store(spark, tables_dir), _points(spark, tables_dir), _uploads(spark, tables_dir), RECENT_CUTOFF, path
    )
    digests = build.read_store_digests(spark, path)
    flag = changed.select("tile_key", F.lit(True).alias("changed"))
    return digests.join(flag, "tile_key", "left").select(
        "tile_key", "z", "n_pixels", "raster_md5", F.coalesce("changed", F.lit(False)).alias("changed")
    )


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile recent uploads touch: stored state and pixels, and what merging them would add."""
    return maintenance.merge_preview(
        _store(spark, tables_dir), _points(spark, tables_dir), _uploads(spark, tables_dir), RECENT_CUTOFF
    )


def repair_tile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild unreadable stored tiles from the points, or drop them."""
    path = scratch_path(spark, "tile-store-repair")
    actions = maintenance.repair_tile_store(_store(spark, tables_dir), _points(spark, tables_dir), path)
    digests = build.read_store_digests(spark, path).select("tile_key", "raster_md5")
    return actions.join(digests, "tile_key", "left").select("tile_key", "z", "action", "raster_md5")


def withdraw_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the historic import out of the store of all points, keeping pixels that other uploads also set."""
    points = _points(spark, tables_dir)
    full, path = scratch_path(spark, "tile-store"), scratch_path(spark, "tile-store-withdrawn")
    build.build_tile_store(points, full)
    actions = withdraw.withdraw_upload(S.read_tile_store(spark, full), points, WITHDRAWN_UPLOAD, path)
    digests = build.read_store_digests(spark, path).select("tile_key", "raster_md5")
    return actions.join(digests, "tile_key", "left").select("tile_key", "z", "action", "n_removed", "raster_md5")


def resume_pyramid_from_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the levels above stored level 3 from it alone, in a new store version.

    Stored tiles of level 3 that do not decode go to a table ``skipped-tiles-*`` in the checkpoint folder.
    """
    path = scratch_path(spark, "tile-store-resume")
    _, skipped = maintenance.resume_pyramid_from_level(_store(spark, tables_dir), RESUME_FROM_LEVEL, path)
    skipped.write.parquet(scratch_path(spark, "skipped-tiles"))
    digests = build.read_store_digests(spark, path)
    return digests.where(F.col("z") > RESUME_FROM_LEVEL)


# --- reports ------------------------------------------------------------------


def tile_pixel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set pixels per base tile."""
    return reports.tile_pixel_counts(_points(spark, tables_dir))


def base_tile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, fixes, snapped points and pixels per base tile."""
    return reports.base_tile_summary(_points(spark, tables_dir))


def pyramid_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles, pixels and the fullest tile per level."""
    return reports.pyramid_level_summary(_points(spark, tables_dir))


def densest_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five tiles per level by set pixels."""
    return reports.densest_tiles(_points(spark, tables_dir))


def hot_tiles_by_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty base tiles by distinct fixes, with their share."""
    return reports.hot_tiles_by_points(_points(spark, tables_dir))


def upload_tile_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes, snapped points, base tiles and recording span per upload."""
    return reports.upload_tile_footprint(_points(spark, tables_dir), _uploads(spark, tables_dir))


def upload_marginal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base pixels each upload adds, in arrival order."""
    return reports.upload_marginal_coverage(_points(spark, tables_dir), _uploads(spark, tables_dir))


def upload_new_tiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and level, in arrival order: tiles it touches and those no earlier upload touched."""
    return changes.upload_new_tiles(_points(spark, tables_dir), _uploads(spark, tables_dir))


def point_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality profile of the points."""
    return reports.point_quality_report(_points(spark, tables_dir), _uploads(spark, tables_dir))


def estimate_pyramid_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based tile and pixel counts per level, before building."""
    return reports.estimate_pyramid_size(_points(spark, tables_dir))


def approx_distinct_points_per_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct snapped points per base tile."""
    return reports.approx_distinct_points_per_tile(_points(spark, tables_dir))


def points_in_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapped points behind the pixels of the busiest base tile."""
    return reports.points_in_tile(_points(spark, tables_dir), DRILL_TILE_KEY)


def coverage_change_between_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile of every level: pixels set by the fixes of one quarter, of the next, and of both."""
    return changes.coverage_change(
        _points(spark, tables_dir), (PERIOD_START, PERIOD_END), (NEXT_PERIOD_START, NEXT_PERIOD_END)
    )


def coverage_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of level-1 pixels, across tile borders."""
    return areas.coverage_areas(_points(spark, tables_dir), level=1)


# --- dump lines ---------------------------------------------------------------


def validate_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected dump line with its reason."""
    return lines.validate_point_lines(_lines(spark, tables_dir))


def ingest_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split dump lines into a points table and a quarantine; returns the points."""
    path = scratch_path(spark, "line-ingest")
    lines.ingest_point_lines(_lines(spark, tables_dir), path)
    return lines.read_ingested(spark, path, lines.ACCEPTED)


def read_points_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dump lines read strictly; fails naming a malformed line."""
    return P.read_points_strict(_lines(spark, tables_dir).select("line_id", "line"))


def busy_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where at least twenty fixes crowd within 0.001 degree, to label them on the map."""
    return places.busy_places(_points(spark, tables_dir))


def build_shareable_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels that at least three uploads share, each fix shown at the finest level where that holds."""
    return shareable.shareable_pixels(_points(spark, tables_dir))


# --- streams ------------------------------------------------------------------


def stream_points_to_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a store current from streamed points; rows are the store after the stream drains."""
    store_path = scratch_path(spark, "stream-store")
    query = stream_tiles.stream_points_to_tiles(
        P.stream_table(spark, tables_dir, "gps_points", P.POINTS_SCHEMA),
        store_path, scratch_path(spark, "stream-store-checkpoint"),
    )
    query.awaitTermination()
    return stream_tiles.store_digests(spark, store_path)


def stream_tile_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of streamed points, the tiles whose raster changed."""
    store_path, feed_path = scratch_path(spark, "feed-store"), scratch_path(spark, "feed")
    query = stream_tiles.stream_points_to_tiles(
        P.stream_table(spark, tables_dir, "gps_points", P.POINTS_SCHEMA),
        store_path, scratch_path(spark, "feed-checkpoint"), feed_path=feed_path,
    )
    query.awaitTermination()
    return stream_tiles.read_change_feed(spark, feed_path)


def stream_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single trips recovered from the fixes as they stream in; rows are the trips after the stream drains."""
    path = scratch_path(spark, "trips")
    query = trip_stream.stream_trips(
        P.stream_table(spark, tables_dir, "gps_points", P.POINTS_SCHEMA), path, scratch_path(spark, "trips-checkpoint")
    )
    query.awaitTermination()
    return trip_stream.current_trips(spark, path).drop("batch")


def stream_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile of a store kept current from streamed points: versions held and when they were written."""
    store_path = scratch_path(spark, "history-store")
    query = stream_tiles.stream_points_to_tiles(
        P.stream_table(spark, tables_dir, "gps_points", P.POINTS_SCHEMA),
        store_path, scratch_path(spark, "history-checkpoint"),
    )
    query.awaitTermination()
    return stream_tiles.store_history(spark, store_path)


def stream_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge streamed dump lines into accepted points and a quarantine; returns the points."""
    path = scratch_path(spark, "stream-lines")
    query = stream_lines.stream_lines_ingest(
        P.stream_table(spark, tables_dir, "point_lines", P.LINES_SCHEMA),
        path, scratch_path(spark, "stream-lines-checkpoint"),
    )
    query.awaitTermination()
    return stream_lines.read_stream_outcome(spark, path, lines.ACCEPTED)
