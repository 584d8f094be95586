"""How coverage and the store drift over time.

``coverage_change`` compares the pyramids of two recording periods pixel by
pixel. ``stale_tiles`` finds stored tiles that uploads arriving after the tile
was written have touched, and ``upload_new_tiles`` the tiles each upload was
first to touch. Each scans the points once and reduces them with partial
aggregation, keyed per pixel or per (upload, tile), before any per-tile
grouping, so neither a hot tile nor a hot upload lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import assign_tiles, at_levels, locate_pixels, snap_points, tiles_at_levels, with_tile_key

# Bit flags of the two periods in ``coverage_change``.
IN_A = 1
IN_B = 2


def _in_period(start: str, end: str):
    ts = F.col("recorded_at")
    return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))


def coverage_change(
    points: DataFrame, period_a: tuple[str, str], period_b: tuple[str, str],
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Per tile of every level set in either period: pixels set in A, in B and in both.

    A period is ``[start, end)`` on ``recorded_at``, as timestamp text; give it
    a zone (``...Z``), or it is read in the session time zone. Fixes without a
    time fall in neither. Each point row carries a bit per period it falls in. The bits
    are ORed per base pixel, then per level pixel, then counted per tile, in
    one scan and three aggregations with partial aggregation on the map side.
    The span from the earliest start to the latest end is a plain range on
    ``recorded_at``, so it reaches the Parquet scan and skips row groups.

    ``status``: ``new`` (nothing in A), ``gone`` (nothing in B), ``same``
    (identical pixel sets) or ``changed``.
    """
    flag = (
        F.when(_in_period(*period_a), F.lit(IN_A)).otherwise(F.lit(0))
        + F.when(_in_period(*period_b), F.lit(IN_B)).otherwise(F.lit(0))
    )
    ts = F.col("recorded_at")
    span = (ts >= F.least(*[F.lit(p[0]).cast("timestamp") for p in (period_a, period_b)])) & (
        ts < F.greatest(*[F.lit(p[1]).cast("timestamp") for p in (period_a, period_b)])
    )
    flagged = (
        points.where(span)
        .select("lat_e7", "lon_e7", flag.alias("flag"))
        .where(F.col("flag") > 0)
    )
    located = locate_pixels(snap_points(flagged), tile_size)
    base = located.groupBy("x", "y", "px", "py").agg(F.bit_or("flag").alias("flag"))
    levels = at_levels(base, max_zoom, tile_size)
    pixels = levels.groupBy("z", "x", "y", "px", "py").agg(F.bit_or("flag").alias("flag"))

    def n(mask: int):
        return F.count(F.when((F.col("flag").bitwiseAND(F.lit(mask))) == mask, F.lit(1)))

    tiles = pixels.groupBy("z", "x", "y").agg(
        n(IN_A).alias("n_pixels_a"), n(IN_B).alias("n_pixels_b"), n(IN_A | IN_B).alias("n_pixels_both"),
    )
    status = (
        F.when(F.col("n_pixels_a") == 0, F.lit("new"))
        .when(F.col("n_pixels_b") == 0, F.lit("gone"))
        .when((F.col("n_pixels_both") == F.col("n_pixels_a")) & (F.col("n_pixels_both") == F.col("n_pixels_b")),
              F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return with_tile_key(tiles).select(
        "tile_key", "z",
        *[F.col(c).cast("long").alias(c) for c in ("n_pixels_a", "n_pixels_b", "n_pixels_both")],
        status.alias("status"),
    )


def upload_tiles(
    points: DataFrame, uploads: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Distinct ``upload_id, uploaded_at, z, x, y``: the tiles of every level each known upload touches.

    Points are reduced to distinct (upload, base tile) pairs before the levels
    are added.
    Points of uploads missing from ``uploads`` are left out.
    """
    placed = assign_tiles(snap_points(points.select("upload_id", "lat_e7", "lon_e7")))
    touched = tiles_at_levels(placed.select("upload_id", "x", "y").distinct(), max_zoom).distinct()
    return touched.join(uploads.select("upload_id", "uploaded_at"), "upload_id")


def upload_new_tiles(
    points: DataFrame, uploads: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Per upload and level: tiles it touches, and those no earlier upload touched.

    Arrival order is ``(uploaded_at, upload_id)``. A tile's first upload is a
    ``min`` keyed by tile, so neither a hot tile nor a hot upload is gathered
    into one task.
    """
    dated = upload_tiles(points, uploads, max_zoom, tile_size)
    first = (
        dated.groupBy("z", "x", "y")
        .agg(F.min(F.struct("uploaded_at", "upload_id")).alias("first"))
        .groupBy(F.col("first.upload_id").alias("upload_id"), "z")
        .agg(F.count(F.lit(1)).alias("n_new_tiles"))
    )
    totals = dated.groupBy("upload_id", "uploaded_at", "z").agg(F.count(F.lit(1)).alias("n_tiles"))
    return totals.join(first, ["upload_id", "z"], "left").select(
        "upload_id", "uploaded_at", F.col("z").cast("int").alias("z"),
        F.col("n_tiles").cast("long"),
        F.coalesce(F.col("n_new_tiles"), F.lit(0)).cast("long").alias("n_new_tiles"),
    )


def stale_tiles(
    store: DataFrame, points: DataFrame, uploads: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Per distinct stored row: the uploads whose points fall in its tile, and how many arrived after it was written.

    Points of uploads missing from ``uploads`` have no arrival time and are
    left out. ``status``: ``stale`` (an upload arrived after ``written_at``),
    ``current`` (touched, but only by earlier uploads) or ``unsupported`` (no
    point of a known upload falls in the tile).

    The points are reduced to distinct (upload, tile) pairs right after the
    levels are expanded, in the scan stage, so the join with the store sees
    one row per upload and tile, not per point. That join is inner, and
    adaptive execution can split a hot tile's partition; the per-tile counts
    are then joined back onto the stored rows, one row per tile.
    """
    dated = upload_tiles(points, uploads, max_zoom, tile_size)
    stored = store.select("tile_key", "z", "x", "y", "written_at").distinct()
    versions = stored.select("z", "x", "y", "written_at").distinct()
    # Inner join, so adaptive execution may split a tile that very many uploads touch.
    hits = versions.join(dated, ["z", "x", "y"]).groupBy("z", "x", "y", "written_at").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count(F.when(F.col("uploaded_at") > F.col("written_at"), F.lit(1))).alias("n_late_uploads"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    per_tile = stored.join(hits, ["z", "x", "y", "written_at"], "left").withColumns({
        "n_uploads": F.coalesce(F.col("n_uploads"), F.lit(0)),
        "n_late_uploads": F.coalesce(F.col("n_late_uploads"), F.lit(0)),
    })
    status = (
        F.when(F.col("n_uploads") == 0, F.lit("unsupported"))
        .when(F.col("n_late_uploads") > 0, F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    return per_tile.select(
        "tile_key", F.col("z").cast("int").alias("z"), "written_at",
        F.col("n_uploads").cast("long"), F.col("n_late_uploads").cast("long"),
        "last_uploaded_at", status.alias("status"),
    )
