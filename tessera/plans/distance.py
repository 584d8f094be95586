"""How far every spot lies from the nearest mapped pixel, to find gaps worth surveying.

The exact Euclidean distance is found one axis at a time. Along a map row only
the nearest set pixels matter: those inside a tile's columns, and one to either
side. So a column of tiles needs its own pixels and two numbers for each map row,
however far the nearest pixel lies. Down each pixel column the rows compete as
parabolas, and their lower envelope gives the squared distances.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import at_levels, base_pixels
from tessera.operators.raster import tile_partitions
from tessera.plans.build import stage
from tessera.sources.store import check_target

#: Map rows whose distances along the row are worked out at once.
ROWS = 1024
#: Beyond any pixel of the map.
FAR = 1 << 30
_TILES = "tile_key string, z int, x int, y int, max_d2 long, far_px int, far_py int, raster_md5 string, payload binary"


def along_rows(gy: np.ndarray, gx: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray, start: int, width: int) -> np.ndarray:
    """Distance ``[row, column]`` to the nearest set pixel of the same row, for ``width`` columns from ``start``.

    ``left`` and ``right`` are the nearest set pixels outside these columns, far away if there are none.
    """
    found = np.empty((len(rows), width), np.int64)
    columns = np.arange(start, start + width)
    place = np.searchsorted(rows, gy)
    for a in range(0, len(rows), ROWS):
        part = slice(a, a + ROWS)
        inside = (place >= a) & (place < a + ROWS)
        before = np.repeat(left[part, None], width, axis=1)
        after = np.repeat(right[part, None], width, axis=1)
        at = place[inside] - a, gx[inside] - start
        before[at] = after[at] = gx[inside]
        np.maximum.accumulate(before, axis=1, out=before)
        after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
        found[part] = np.minimum(columns - before, after - columns)
    return found


def down_columns(rows: np.ndarray, across: np.ndarray, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """Squared distances of each wanted row, ascending: the least of ``across ** 2`` plus the squared way to its row."""
    count, width = across.shape
    columns = np.arange(width)
    square = across**2
    lowest = square + rows[:, None] ** 2
    # The rows whose parabolas form the envelope, and where each begins.
    line = np.zeros((count, width), np.int32)
    begin = np.full((count + 1, width), np.inf)
    begin[0] = -np.inf
    top = np.zeros(width, np.int64)
    for q in range(1, count):
        open_to = columns
        meet = np.empty(width)
        while len(open_to):
            v = line[top[open_to], open_to]
            cross = (lowest[q, open_to] - lowest[v, open_to]) / (2 * (rows[q] - rows[v]))
            meet[open_to] = cross
            hidden = cross <= begin[top[open_to], open_to]
            open_to = open_to[hidden]
            top[open_to] -= 1
        top += 1
        line[top, columns] = q
        begin[top, columns] = meet
    for depth in range(1, count + 1):
        begin[depth, top < depth] = np.inf
    at = np.zeros(width, np.int64)
    for y in wanted:
        while (later := begin[at + 1, columns] < y).any():
            at += later
        v = line[at, columns]
        yield square[v, columns] + (y - rows[v]) ** 2


def _tiles_of_strip(level: int, tile_size: int):
    """Function that turns a tile column's pixels and map rows into its finished tiles."""

    def tiles(key: tuple, pixels: pa.Table, edges: pa.Table) -> pa.Table:
        x = key[0].as_py()
        gx, gy = pixels["gx"].to_numpy(), pixels["gy"].to_numpy()
        edges = edges.sort_by("row")
        rows = edges["row"].to_numpy()
        across = along_rows(gy, gx, rows, edges["left"].to_numpy(), edges["right"].to_numpy(), x * tile_size, tile_size)
        present = np.unique(gy // tile_size)
        wanted = (present[:, None] * tile_size + np.arange(tile_size)).ravel()
        found, lines = [], down_columns(rows, across, wanted)
        for y in present.tolist():
            squares = np.stack([next(lines) for _ in range(tile_size)])
            far = int(squares.argmax())
            raster = np.minimum(np.sqrt(squares), 255).astype(np.uint8).tobytes()
            found.append((
                f"{x}-{y}-{level}", level, x, y, int(squares.flat[far]), far % tile_size, far // tile_size,
                hashlib.md5(raster).hexdigest(), zlib.compress(raster),
            ))
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in _TILES.split(", ")]
        return pa.table({n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*found))})

    return tiles


def distance_tiles(points: DataFrame, level: int = 4, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Distance rasters of all tiles with a set pixel at one pyramid level.

    Per tile: the largest squared distance ``max_d2`` in pixels, the first pixel
    that has it (``far_px, far_py``, by row, then column), and the zlib
    ``payload`` of the raster whose bytes are distances rounded down, at most
    255, with its MD5. The nearest pixel may lie in any tile; the map does not
    wrap. A task holds one column of tiles.
    """
    place = lambda tile, pixel: F.expr(G.global_sql(tile, pixel, tile_size))
    pixels = at_levels(base_pixels(points, tile_size), level, tile_size, min_zoom=level)
    pixels = stage(pixels.select("x", place("x", "px").alias("gx"), place("y", "py").alias("gy")).distinct())
    # A map row has at most one entry for each column of tiles.
    spans = pixels.groupBy("gy", "x").agg(F.min("gx").alias("low"), F.max("gx").alias("high"))
    rows = spans.groupBy("gy").agg(F.collect_list(F.struct("x", "low", "high")).alias("spans"))
    # The grid has at most 366 columns of tiles.
    strips = [row["x"] for row in pixels.select("x").distinct().collect()]
    nearest = lambda side, value, most: most(F.transform(F.filter("spans", side), lambda s: s[value]))
    edges = rows.withColumn("strip", F.explode(F.lit(strips).cast("array<int>"))).select(
        "strip", F.col("gy").alias("row"),
        F.coalesce(nearest(lambda s: s["x"] < F.col("strip"), "high", F.array_max), F.lit(-FAR)).cast("long").alias("left"),
        F.coalesce(nearest(lambda s: s["x"] > F.col("strip"), "low", F.array_min), F.lit(FAR)).cast("long").alias("right"),
    )
    # The work is per strip, not per byte, so the tasks must not be merged by their small size.
    parts = tile_partitions(points.sparkSession)
    groups = pixels.repartition(parts, "x").groupBy("x"), edges.repartition(parts, "strip").groupBy("strip")
    return groups[0].cogroup(groups[1]).applyInArrow(_tiles_of_strip(level, tile_size), _TILES)


def build_distance_tiles(
    points: DataFrame, path: str, level: int = 4, tile_size: int = G.DEFAULT_TILE_SIZE, mode: str = "error"
) -> None:
    """Write ``distance_tiles`` as a table sorted by ``tile_key``; a point north of the grid fails before that."""
    save_mode = check_target(points.sparkSession, path, mode)
    tiles = stage(distance_tiles(points, level, tile_size))
    tiles.repartitionByRange("tile_key").sortWithinPartitions("tile_key").write.mode(save_mode).parquet(path)
