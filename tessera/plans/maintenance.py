"""Keeping a tile store right: inspect, decode, compare, merge, repair, resume.

Stored payloads are inflated once per job, one tile at a time, in Arrow UDFs
that return sparse indices; everything after that (pixel comparisons,
unions, rollups) runs on pixel rows keyed per pixel, so no tile's raster is
ever shuffled whole more than once.

Every job that changes a store writes a new version to a new path; the input
store is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import codec
from tessera.functions import grid as G
from tessera.operators.bounds import tiles_meet_box
from tessera.operators.encoding import inspect_payloads
from tessera.operators.grid import assign_tiles, at_levels, snap_points, tiles_at_levels, with_tile_address, with_tile_key
from tessera.operators.pyramid import parent_pixels
from tessera.operators.raster import point_partitions, rasterize, spread_tiles
from tessera.plans.build import encode_store, pyramid_pixels, pyramid_pixels_in, pyramid_tiles, stage
from tessera.sources.store import upsert_tiles, write_tile_store

STORE_ROW = ["tile_key", "z", "x", "y", "payload", "written_at"]


def decoded_store(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Store rows with ``status``, ``n_pixels`` and ``idx`` (null unless valid) instead of their payload."""
    info = codec.payload_info_udf(tile_size, with_idx=True)(F.col("payload"))
    cols = [c for c in store.columns if c != "payload"]
    return spread_tiles(store).withColumn("_info", info).select(
        *cols, "_info.status", "_info.n_pixels", "_info.idx"
    )


def valid_pixels(decoded: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Set pixels ``tile_key, z, x, y, px, py`` of valid decoded rows."""
    valid = decoded.where(F.col("status") == codec.VALID).select("tile_key", "z", "x", "y", "idx")
    exploded = valid.select("tile_key", "z", "x", "y", F.explode("idx").alias("i"))
    return exploded.select(
        "tile_key", "z", "x", "y",
        (F.col("i") % tile_size).cast("int").alias("px"),
        F.expr(f"i div {tile_size}").cast("int").alias("py"),
    )


def decode_tile_store(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE):
    """``(pixels, invalid)``: set pixels ``z, x, y, px, py`` of valid payloads, and
    ``tile_key, reason`` (null_payload or bad_payload) for the others.

    The decoded store is staged once, so both outputs come from one inflate.
    """
    decoded = stage(decoded_store(store.select("tile_key", "z", "x", "y", "payload"), tile_size))
    pixels = valid_pixels(decoded, tile_size).select("z", "x", "y", "px", "py")
    invalid = decoded.where(F.col("status") != codec.VALID).select(
        "tile_key", F.col("status").alias("reason")
    )
    return pixels, invalid


def verify_tile_store(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Per row: ``status`` (null_payload, bad_payload, bad_key, empty, ok) and ``n_pixels``."""
    checked = inspect_payloads(store.select("tile_key", "z", "x", "y", "payload"), tile_size)
    status = (
        F.when(F.col("status") == codec.NULL_PAYLOAD, F.lit("null_payload"))
        .when(F.col("status") == codec.BAD_PAYLOAD, F.lit("bad_payload"))
        .when(F.col("tile_key") != G.tile_key(), F.lit("bad_key"))
        .when(F.col("n_pixels") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("tile_key", "z", status.alias("status"), F.col("n_pixels").cast("long"))


def store_level_summary(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Per stored level: rows, valid rows, set pixels, payload bytes and the write-time span."""
    checked = inspect_payloads(store.select("z", "payload", "written_at"), tile_size)
    return checked.groupBy("z").agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.count(F.when(F.col("status") == codec.VALID, F.lit(1))).alias("n_valid"),
        F.coalesce(F.sum("n_pixels"), F.lit(0)).cast("long").alias("n_pixels"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    ).select("z", F.col("n_tiles").cast("long"), F.col("n_valid").cast("long"),
             "n_pixels", "payload_bytes", "first_written_at", "last_written_at")


def check_pyramid_consistency(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Per valid stored tile at z >= 1: how its pixels differ from the 2 x 2 OR of its stored children."""
    decoded = stage(decoded_store(store.select("tile_key", "z", "x", "y", "payload"), tile_size))
    pixels = valid_pixels(decoded, tile_size)
    valid = decoded.where(F.col("status") == codec.VALID)

    parents = valid.where(F.col("z") >= 1).select("tile_key", "z", "x", "y")
    children = valid.select(
        (F.col("z") + 1).cast("int").alias("z"),
        F.shiftright("x", 1).cast("int").alias("x"),
        F.shiftright("y", 1).cast("int").alias("y"),
    ).groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("n_children"))

    # Bit 1: the tile holds the pixel; bit 2: its children imply it.
    stored = pixels.where(F.col("z") >= 1).select("z", "x", "y", "px", "py", F.lit(1).alias("side"))
    expected = parent_pixels(pixels, tile_size).withColumn("side", F.lit(2))
    sides = stored.unionByName(expected).groupBy("z", "x", "y", "px", "py").agg(F.bit_or("side").alias("sides"))
    compared = sides.groupBy("z", "x", "y").agg(
        F.count_if(F.col("sides") != 2).alias("n_pixels"), F.count_if(F.col("sides") != 1).alias("n_expected"),
        F.count_if(F.col("sides") == 2).alias("n_missing"), F.count_if(F.col("sides") == 1).alias("n_extra"),
    )
    out = parents.join(compared, ["z", "x", "y"], "left").join(children, ["z", "x", "y"], "left")
    counts = ["n_children", "n_pixels", "n_expected", "n_missing", "n_extra"]
    out = out.select("tile_key", "z", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn("consistent", (F.col("n_missing") == 0) & (F.col("n_extra") == 0))


def diff_tile_stores(
    store: DataFrame, points: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Per tile key in the store or a fresh build: added, removed, changed, same or unreadable."""
    decoded = stage(decoded_store(store.select("tile_key", "z", "x", "y", "payload"), tile_size))
    # Bit 1: the store holds the pixel; bit 2: the fresh build does.
    stored_px = valid_pixels(decoded, tile_size).select(
        "tile_key", "px", "py", F.lit(1).alias("side"), F.lit(None).cast("int").alias("fz")
    )
    fresh_px = with_tile_key(pyramid_pixels(points, max_zoom, tile_size)).select(
        "tile_key", "px", "py", F.lit(2).alias("side"), F.col("z").alias("fz")
    )
    # Almost every row is a pixel of its own, so they go to an explicit number of tasks before they are grouped.
    both = stored_px.unionByName(fresh_px).repartition(point_partitions(points), "tile_key", "px", "py")
    sides = both.groupBy("tile_key", "px", "py").agg(F.bit_or("side").alias("sides"), F.max("fz").alias("fz"))
    per_tile = sides.groupBy("tile_key").agg(
        F.count_if(F.col("sides") == 2).alias("pixels_added"), F.count_if(F.col("sides") == 1).alias("pixels_removed"),
        F.max("fz").alias("fz"),
    )
    stored_tiles = decoded.select("tile_key", F.col("z").alias("sz"), "status")
    tiles = stored_tiles.join(per_tile, "tile_key", "full_outer")
    unreadable = F.col("status").isNotNull() & (F.col("status") != codec.VALID)
    status = (
        F.when(unreadable, F.lit("unreadable"))
        .when(F.col("status").isNull(), F.lit("added"))
        .when(F.col("fz").isNull(), F.lit("removed"))
        .when((F.col("pixels_added") > 0) | (F.col("pixels_removed") > 0), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    count = lambda c: F.when(unreadable, F.lit(None)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long")
    return tiles.select(
        "tile_key", F.coalesce("sz", "fz").cast("int").alias("z"), status.alias("status"),
        count("pixels_added").alias("pixels_added"), count("pixels_removed").alias("pixels_removed"),
    )


def recent_points(points: DataFrame, uploads: DataFrame, cutoff: str) -> DataFrame:
    """Points whose upload arrived at or after ``cutoff`` (points of unknown uploads are dropped).

    ``cutoff`` is timestamp text; give it a zone (``...Z`` or ``...+02:00``),
    or it is read in the session time zone.
    """
    recent = uploads.where(F.col("uploaded_at") >= F.lit(cutoff).cast("timestamp")).select("upload_id")
    return points.join(recent, "upload_id", "left_semi")


def tiles_to_rebuild(
    points: DataFrame, uploads: DataFrame, store: DataFrame, cutoff: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Every tile at every level touched by a recent point: distinct recent point ids and store presence."""
    fixes = recent_points(points.select("point_id", "upload_id", "lat_e7", "lon_e7"), uploads, cutoff)
    fixes = fixes.dropDuplicates(["point_id"])
    placed = assign_tiles(snap_points(fixes.select("lat_e7", "lon_e7")))
    base = placed.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_points"))
    touched = with_tile_key(tiles_at_levels(base, max_zoom).groupBy("z", "x", "y").agg(F.sum("n_points").alias("n_points")))
    stored = store.select("tile_key").distinct().withColumn("in_store", F.lit(True))
    return touched.join(stored, "tile_key", "left").select(
        "tile_key", "z", "x", "y", F.col("n_points").cast("long"),
        F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
    )


def upsert_recent_tiles(
    store: DataFrame, points: DataFrame, uploads: DataFrame, cutoff: str, path: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error",
) -> DataFrame:
    """Rebuild the tiles of recent uploads and load them into a new store version at ``path``.

    A new tile replaces the stored tile with its key whole; other stored rows
    are copied byte for byte. Returns the new tiles' keys (``tile_key``), staged.
    """
    fresh = recent_points(points.select("upload_id", "lat_e7", "lon_e7"), uploads, cutoff)
    new = stage(encode_store(pyramid_tiles(fresh, max_zoom, tile_size), tile_size)
                .withColumn("written_at", F.current_timestamp()))
    merged = upsert_tiles(store.select(*STORE_ROW), new)
    write_tile_store(merged, path, mode)
    return new.select("tile_key")


def merge_recent_points(
    store: DataFrame, points: DataFrame, uploads: DataFrame, cutoff: str, path: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error",
) -> DataFrame:
    """OR the pixels of recent uploads into the stored tiles; write the result as a new version.

    Only tiles holding new pixels are decoded and re-encoded; an invalid or
    missing stored tile counts as empty. Other rows are copied unchanged.
    Returns the keys of the changed tiles, staged.
    """
    fresh = recent_points(points.select("upload_id", "lat_e7", "lon_e7"), uploads, cutoff)
    new_px = stage(with_tile_key(pyramid_pixels(fresh, max_zoom, tile_size)))
    touched = new_px.select("tile_key").distinct()
    rows = store.select(*STORE_ROW)
    hit = rows.join(touched, "tile_key", "left_semi")
    old_px = valid_pixels(decoded_store(hit, tile_size), tile_size)
    # Each side is distinct, so almost every row is a pixel of its own.
    parts = point_partitions(new_px)
    union = old_px.unionByName(new_px).repartition(parts, "tile_key", "px", "py").distinct()
    changed = stage(encode_store(rasterize(union, tile_size, parts), tile_size)
                    .withColumn("written_at", F.current_timestamp()))
    merged = upsert_tiles(rows, changed)
    write_tile_store(merged, path, mode)
    return changed.select("tile_key")


def merge_preview(
    store: DataFrame, points: DataFrame, uploads: DataFrame, cutoff: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """What ``merge_recent_points`` would do, without encoding or writing anything.

    Per tile touched by a recent upload: the stored row's state (``valid``,
    ``unreadable`` or ``missing``), its set pixels (0 unless valid, as the
    merge counts such tiles empty), the pixels the merge would add and the
    pixel count after it. Only the touched stored tiles are decoded; new pixels
    are matched against stored ones on pixel keys, so no tile is gathered whole.
    """
    fresh = recent_points(points.select("upload_id", "lat_e7", "lon_e7"), uploads, cutoff)
    new_px = with_tile_key(pyramid_pixels(fresh, max_zoom, tile_size)).select("tile_key", "z", "px", "py")
    touched = new_px.select("tile_key", "z").distinct()
    hit = store.select(*STORE_ROW).join(touched.select("tile_key"), "tile_key", "left_semi")
    decoded = stage(decoded_store(hit, tile_size))
    old_px = valid_pixels(decoded, tile_size).select("tile_key", "px", "py")
    added = new_px.join(old_px, ["tile_key", "px", "py"], "left_anti").groupBy("tile_key").agg(
        F.count(F.lit(1)).alias("n_added")
    )
    stored = decoded.select("tile_key", "status", "n_pixels")
    state = (
        F.when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status") == codec.VALID, F.lit("valid"))
        .otherwise(F.lit("unreadable"))
    )
    out = touched.join(stored, "tile_key", "left").join(added, "tile_key", "left")
    before = F.when(F.col("status") == codec.VALID, F.col("n_pixels")).otherwise(F.lit(0)).cast("long")
    n_added = F.coalesce(F.col("n_added"), F.lit(0)).cast("long")
    return out.select(
        "tile_key", F.col("z").cast("int").alias("z"), state.alias("stored"),
        before.alias("n_stored_pixels"), n_added.alias("n_new_pixels"),
        (before + n_added).alias("n_pixels_after"),
    )


def repair_tile_store(
    store: DataFrame, points: DataFrame, path: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error",
) -> DataFrame:
    """Rebuild every unreadable stored tile from the points, drop it if no point maps there.

    Writes the repaired store to ``path`` and returns, per input row,
    ``tile_key, z, action`` (kept, rebuilt, dropped).
    """
    checked = stage(inspect_payloads(store.select(*STORE_ROW), tile_size))
    broken = checked.where(F.col("status") != codec.VALID).select("tile_key")
    wanted = with_tile_address(broken).where(F.col("tile_key") == G.tile_key())
    fresh = pyramid_pixels_in(points, wanted, max_zoom, tile_size)
    rebuilt = stage(encode_store(rasterize(fresh, tile_size), tile_size)
                    .withColumn("written_at", F.current_timestamp()))
    kept = checked.where(F.col("status") == codec.VALID).select(*STORE_ROW)
    write_tile_store(kept.unionByName(rebuilt), path, mode)
    actions = checked.select("tile_key", "z", "status").join(
        rebuilt.select("tile_key", F.lit(True).alias("fresh")), "tile_key", "left"
    )
    action = (
        F.when(F.col("status") == codec.VALID, F.lit("kept"))
        .when(F.col("fresh").isNotNull(), F.lit("rebuilt"))
        .otherwise(F.lit("dropped"))
    )
    return actions.select("tile_key", "z", action.alias("action"))


def resume_pyramid_from_level(
    store: DataFrame, from_level: int, path: str,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error",
):
    """Rebuild levels ``from_level + 1 .. max_zoom`` from stored level ``from_level`` alone.

    Writes a new store version to ``path``: levels ``0 .. from_level`` copied
    unchanged, higher levels replaced. A derived tile equal to the stored one keeps
    its write time, so running again on the result changes nothing. Returns ``(derived, skipped)``: the
    derived store rows and ``tile_key, reason`` of level rows that did not decode.
    """
    rows = store.select(*STORE_ROW)
    level = stage(decoded_store(rows.where(F.col("z") == from_level), tile_size))
    base = valid_pixels(level, tile_size).select("x", "y", "px", "py")
    steps = max_zoom - from_level
    derived_px = at_levels(base, steps, tile_size, min_zoom=1).distinct().withColumn(
        "z", (F.col("z") + from_level).cast("int")
    )
    same = rows.where(F.col("z") > from_level).select("tile_key", "payload", F.col("written_at").alias("before"))
    derived = stage(
        encode_store(rasterize(derived_px, tile_size), tile_size).join(same, ["tile_key", "payload"], "left")
        .select(*STORE_ROW[:-1], F.coalesce("before", F.current_timestamp()).alias("written_at"))
    )
    kept = rows.where(F.col("z") <= from_level)
    write_tile_store(kept.unionByName(derived), path, mode)
    skipped = level.where(F.col("status") != codec.VALID).select("tile_key", F.col("status").alias("reason"))
    return derived, skipped


def store_tiles_in_bbox(
    store: DataFrame, lat_min_e4: int, lat_max_e4: int, lon_min_e4: int, lon_max_e4: int,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Stored tiles of every level whose coordinate ranges meet the box, with payload validity."""
    meets = tiles_meet_box(store.sparkSession, lat_min_e4, lat_max_e4, lon_min_e4, lon_max_e4, max_zoom, tile_size)
    inside = store.where(meets)
    checked = inspect_payloads(inside.select("tile_key", "z", "x", "y", "payload"), tile_size)
    return checked.select("tile_key", "z", "x", "y", (F.col("status") == codec.VALID).alias("valid"))
