"""Column expressions of the one-degree tile grid.

Coordinates arrive as signed integers in 1e-7 degree (``lat_e7``, ``lon_e7``)
and are snapped to 1e-4 degree (``lat_e4``, ``lon_e4``) by truncation toward
zero. A base tile (``z = 0``) covers one square degree: ``x`` grows east from 0
at -180 degrees, ``y`` grows south from 0 at 91 degrees north. Inside a tile the
offset from its top-left corner is computed in float32, exactly as the grid was
defined, and scaled by ``tile_size - 1`` to a pixel. Level ``z`` halves the
global pixel coordinate ``gx = x * tile_size + px`` ``z`` times.

Every function returns a Spark ``Column`` built from SQL text over named
columns, so the whole grid stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pixels per tile side and number of levels above the base level.
DEFAULT_TILE_SIZE = 1201
DEFAULT_MAX_ZOOM = 8

# 1e-7 degree units per 1e-4 degree unit, and 1e-4 degree units per degree.
E7_PER_E4 = 1000
E4_PER_DEGREE = 10000

# Smallest lat_e7 whose tile row is negative (latitude 91 degrees or more).
NORTH_LIMIT_E7 = 910000000


def snap(col: str) -> Column:
    """1e-7 degree to 1e-4 degree, truncating toward zero (-1999 -> -1)."""
    return F.expr(f"{col} div {E7_PER_E4}")


def tile_x_sql(lon_e4: str) -> str:
    """Tile column of a snapped longitude; 0 counts as east, -180 and below clamp to 0."""
    return (
        f"CAST(CASE WHEN {lon_e4} < 0 THEN greatest(0, 179 + {lon_e4} div {E4_PER_DEGREE}) "
        f"ELSE 180 + {lon_e4} div {E4_PER_DEGREE} END AS INT)"
    )


def tile_y_sql(lat_e4: str) -> str:
    """Tile row of a snapped latitude, counted from 91 degrees north; 0 counts as south."""
    return (
        f"CAST(CASE WHEN {lat_e4} > 0 THEN 90 ELSE 91 END - {lat_e4} div {E4_PER_DEGREE} AS INT)"
    )


def tile_x(lon_e4: str = "lon_e4") -> Column:
    return F.expr(tile_x_sql(lon_e4))


def tile_y(lat_e4: str = "lat_e4") -> Column:
    return F.expr(tile_y_sql(lat_e4))


def on_grid(lat_e4: str = "lat_e4") -> Column:
    """True for every row, failing the query for a point north of the grid.

    As a row filter the check runs whatever columns are read later.
    """
    y = tile_y_sql(lat_e4)
    return F.expr(
        f"CASE WHEN {y} < 0 THEN CAST(raise_error(concat('point north of the tile grid: lat_e4 = ', "
        f"CAST({lat_e4} AS STRING), ' gives tile row ', CAST({y} AS STRING))) AS BOOLEAN) ELSE true END"
    )


def _fraction_sql(v_e4: str) -> str:
    # float32 at every step: |v| / 10000 rounded to float, then mod 1.
    return (
        f"(CAST(CAST(abs({v_e4}) AS FLOAT) / CAST({E4_PER_DEGREE} AS FLOAT) AS FLOAT) "
        f"% CAST(1 AS FLOAT))"
    )


def offset_x_sql(lon_e4: str) -> str:
    """float32 offset from the tile's left edge, flipped in the west."""
    f = _fraction_sql(lon_e4)
    return f"(CASE WHEN {lon_e4} < 0 THEN CAST(1 AS FLOAT) - {f} ELSE {f} END)"


def offset_y_sql(lat_e4: str) -> str:
    """float32 offset from the tile's top edge, flipped in the north."""
    f = _fraction_sql(lat_e4)
    return f"(CASE WHEN {lat_e4} > 0 THEN CAST(1 AS FLOAT) - {f} ELSE {f} END)"


def offset_x(lon_e4: str = "lon_e4") -> Column:
    return F.expr(offset_x_sql(lon_e4))


def offset_y(lat_e4: str = "lat_e4") -> Column:
    return F.expr(offset_y_sql(lat_e4))


def pixel_sql(offset_sql: str, tile_size: int = DEFAULT_TILE_SIZE) -> str:
    """Integer part of float32(offset * (tile_size - 1))."""
    return f"CAST({offset_sql} * CAST({tile_size - 1} AS FLOAT) AS INT)"


def pixel_x(lon_e4: str = "lon_e4", tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    return F.expr(pixel_sql(offset_x_sql(lon_e4), tile_size))


def pixel_y(lat_e4: str = "lat_e4", tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    return F.expr(pixel_sql(offset_y_sql(lat_e4), tile_size))


def global_sql(tile: str, pixel: str, tile_size: int = DEFAULT_TILE_SIZE) -> str:
    """Global pixel coordinate of a base pixel: tile * tile_size + pixel, as BIGINT."""
    return f"(CAST({tile} AS BIGINT) * {tile_size} + {pixel})"


def level_tile(tile: str, pixel: str, z: str, tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    """Tile index at level ``z`` of a base pixel: (g >> z) div tile_size."""
    return F.expr(f"CAST(shiftright({global_sql(tile, pixel, tile_size)}, {z}) div {tile_size} AS INT)")


def level_pixel(tile: str, pixel: str, z: str, tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    """Pixel index at level ``z`` of a base pixel: (g >> z) mod tile_size."""
    return F.expr(f"CAST(shiftright({global_sql(tile, pixel, tile_size)}, {z}) % {tile_size} AS INT)")


def tile_key(x: str = "x", y: str = "y", z: str = "z") -> Column:
    """Text key ``x-y-z`` in unpadded decimal."""
    return F.concat_ws("-", F.col(x).cast("string"), F.col(y).cast("string"), F.col(z).cast("string"))


def key_part(key: str, position: int) -> Column:
    """Integer at 1-based ``position`` of a ``x-y-z`` key."""
    return F.split(F.col(key), "-").getItem(position - 1).try_cast("int")


def pixel_index(px: str = "px", py: str = "py", tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    """Row-major index of a pixel inside its tile: px + py * tile_size."""
    return (F.col(px) + F.col(py) * F.lit(tile_size)).cast("int")
