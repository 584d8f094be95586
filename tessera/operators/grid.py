"""Point and tile-address operators: snap, deduplicate, place on the grid, key.

All are narrow projections except ``dedupe_points``, ``base_pixels`` and
``at_levels`` + distinct, which reduce with a partial and a final hash
aggregate keyed at point or pixel level, so a hot tile spreads over reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G


def snap_points(points: DataFrame, lat: str = "lat_e7", lon: str = "lon_e7") -> DataFrame:
    """Replace 1e-7 degree ``lat``/``lon`` by ``lat_e4``/``lon_e4``; one row per input row."""
    rest = [c for c in points.columns if c not in (lat, lon)]
    return points.select(*rest, G.snap(lat).alias("lat_e4"), G.snap(lon).alias("lon_e4"))


def dedupe_points(snapped: DataFrame) -> DataFrame:
    """Each snapped coordinate ``(lat_e4, lon_e4)`` once."""
    return snapped.select("lat_e4", "lon_e4").distinct()


def distinct_snapped(points: DataFrame) -> DataFrame:
    """Distinct snapped coordinates of raw points; the map side collapses repeats first."""
    return dedupe_points(snap_points(points.select("lat_e7", "lon_e7")))


def assign_tiles(snapped: DataFrame) -> DataFrame:
    """Add the base tile ``x``, ``y``; a point north of the grid fails the query."""
    return snapped.where(G.on_grid("lat_e4")).withColumns({"x": G.tile_x("lon_e4"), "y": G.tile_y("lat_e4")})


def tile_offsets(snapped: DataFrame) -> DataFrame:
    """Add float32 ``off_x``, ``off_y`` from the tile's top-left corner."""
    return snapped.withColumns({"off_x": G.offset_x("lon_e4"), "off_y": G.offset_y("lat_e4")})


def locate_pixels(snapped: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Add the base tile ``x``, ``y`` and the pixel ``px``, ``py`` each snapped point sets."""
    return assign_tiles(snapped).withColumns(
        {"px": G.pixel_x("lon_e4", tile_size), "py": G.pixel_y("lat_e4", tile_size)}
    )


def located_points(points: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Distinct snapped points of raw points with their base tile and pixel."""
    return locate_pixels(distinct_snapped(points), tile_size)


def base_pixels(points: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Distinct set base pixels ``(z = 0, x, y, px, py)`` of raw points.

    A pixel is a function of the snapped point, so deduplicating pixels subsumes
    deduplicating points: one shuffle, keyed at pixel level.
    """
    located = locate_pixels(snap_points(points.select("lat_e7", "lon_e7")), tile_size)
    return located.select(F.lit(0).alias("z"), "x", "y", "px", "py").distinct()


def at_levels(
    located: DataFrame,
    max_zoom: int = G.DEFAULT_MAX_ZOOM,
    tile_size: int = G.DEFAULT_TILE_SIZE,
    min_zoom: int = 0,
) -> DataFrame:
    """One row per input row and level ``z``: the level-``z`` tile and pixel of its base pixel.

    ``located`` carries base ``x, y, px, py``; other columns are kept. Uses the
    closed form ``g = x * tile_size + px``, ``x_z = (g >> z) div tile_size``,
    ``px_z = (g >> z) mod tile_size``, which equals ``z`` successive 2 x 2 steps.
    """
    rest = [c for c in located.columns if c not in ("z", "x", "y", "px", "py")]
    levels = located.select(
        *rest, "x", "y", "px", "py",
        F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("z"),
    )
    return levels.select(
        *rest,
        F.col("z").cast("int").alias("z"),
        G.level_tile("x", "px", "z", tile_size).alias("x_z"),
        G.level_tile("y", "py", "z", tile_size).alias("y_z"),
        G.level_pixel("x", "px", "z", tile_size).alias("px_z"),
        G.level_pixel("y", "py", "z", tile_size).alias("py_z"),
    ).withColumnsRenamed({"x_z": "x", "y_z": "y", "px_z": "px", "py_z": "py"})


def tiles_at_levels(base: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM) -> DataFrame:
    """One row per base tile ``x, y`` and level ``z`` with the tile above it; other columns are kept.

    The level-``z`` tile is ``(x >> z, y >> z)``, so no pixel is needed.
    """
    rest = [c for c in base.columns if c not in ("x", "y", "z")]
    levels = base.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda c: F.expr(f"shiftright({c}, z)").cast("int").alias(c)
    return levels.select(*rest, "z", up("x"), up("y"))


def base_tiles_under(tiles: DataFrame, max_zoom: int = G.DEFAULT_MAX_ZOOM) -> DataFrame:
    """Distinct base tiles ``x, y`` that the tiles ``z, x, y`` cover; levels beyond ``max_zoom`` are left out."""
    span = lambda c: F.explode(F.expr(f"sequence(shiftleft(bigint({c}), z), shiftleft(bigint({c}) + 1, z) - 1)")).alias(c)
    known = tiles.where(F.col("z").between(0, max_zoom))
    return known.select("z", "y", span("x")).select("x", span("y")).distinct()


def with_tile_key(tiles: DataFrame) -> DataFrame:
    """Add ``tile_key = 'x-y-z'`` in unpadded decimal."""
    return tiles.withColumn("tile_key", G.tile_key())


def with_tile_address(keyed: DataFrame) -> DataFrame:
    """Add integer ``x``, ``y``, ``z`` parsed from ``tile_key``."""
    return keyed.withColumns(
        {"x": G.key_part("tile_key", 1), "y": G.key_part("tile_key", 2), "z": G.key_part("tile_key", 3)}
    )


def with_parent(tiles: DataFrame) -> DataFrame:
    """Add the parent tile one level up and the quadrant within it."""
    return tiles.withColumns(
        {
            "parent_z": (F.col("z") + 1).cast("int"),
            "parent_x": F.shiftright("x", 1).cast("int"),
            "parent_y": F.shiftright("y", 1).cast("int"),
            "qx": (F.col("x") % 2).cast("int"),
            "qy": (F.col("y") % 2).cast("int"),
        }
    )
