"""Places where fixes crowd together, such as stops, depots and car parks.

A snapped point is dense if enough fixes lie within a small radius of it, and a
place is a set of dense points that chains of such radii connect. Fixes are
counted on small blocks of the map, each with a margin of one radius, and a task
counts those of many blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.raster import point_partitions, tile_partitions
from tessera.plans.build import stage
from tessera.plans.clusters import near_groups

#: Radius in 1e-4 degree, and the fixes within it that make a point dense.
RADIUS_E4 = 10
MIN_FIXES = 20
#: Side of a block in 1e-4 degree.
BLOCK_E4 = 256
#: Points from which on a block is laid out as a whole.
CROWDED = 4096
#: Cells that a block spans when dense points are connected, each way.
BLOCK_CELLS = 256


def _below(value: str, size: int) -> str:
    """SQL for the number of the step of ``size`` that holds a value, rounded down also below 0."""
    return f"(({value} - pmod({value}, {size})) div {size})"


def counts_around(counts: np.ndarray, radius: int) -> np.ndarray:
    """Sum over the disc around each cell of a 2-D array, except for a margin of ``radius`` on all sides."""
    height, width = (side - 2 * radius for side in counts.shape)
    sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
    found = np.zeros((height, width), np.int64)
    for dy in range(-radius, radius + 1):
        reach = isqrt(radius * radius - dy * dy)
        rows = sums[radius + dy: radius + dy + height]
        found += rows[:, radius + reach + 1: radius + reach + 1 + width] - rows[:, radius - reach: radius - reach + width]
    return found


def _dense_in_blocks(radius: int, min_fixes: int, size: int):
    """Function that finds the dense points of many blocks from their points and those in their margins."""
    width = size + 4 * radius

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        rows = pa.Table.from_batches(filled)
        lat, lon, n, by, bx = (rows[c].to_numpy() for c in ("lat_e4", "lon_e4", "n", "by", "bx"))
        # Places count from one radius before the block's margin, so that no search leaves its block.
        y, x = lat - by * size + 2 * radius, lon - bx * size + 2 * radius
        block = (by - by.min()) * (bx.max() - bx.min() + 1) + bx - bx.min()
        number = (block * width + y) * width + x
        order = np.argsort(number)
        number, lat, lon, n, y, x, block = (v[order] for v in (number, lat, lon, n, y, x, block))
        inner = (y >= 2 * radius) & (y < size + 2 * radius) & (x >= 2 * radius) & (x < size + 2 * radius)
        _, first, points = np.unique(block, return_index=True, return_counts=True)
        around = np.zeros(len(number), np.int64)
        for start, stop in zip(first[points > CROWDED], (first + points)[points > CROWDED]):
            # A block full of points is laid out as a whole.
            there = slice(start, stop)
            counts = np.zeros((width, width), np.int64)
            counts[y[there], x[there]] = n[there]
            at = np.flatnonzero(inner[there]) + start
            around[at] = counts_around(counts, radius)[y[at] - radius, x[at] - radius]
        few = np.flatnonzero(inner & np.repeat(points <= CROWDED, points))
        sums = np.append(0, np.cumsum(n))
        for dy in range(-radius, radius + 1):
            reach = isqrt(radius * radius - dy * dy)
            middle = number[few] + dy * width
            around[few] += sums[np.searchsorted(number, middle + reach, side="right")] - sums[np.searchsorted(number, middle - reach)]
        found = inner & (around >= min_fixes)
        yield pa.record_batch([pa.array(lat[found]), pa.array(lon[found])], ["lat_e4", "lon_e4"])

    return dense


def dense_points(
    snapped: DataFrame, radius: int = RADIUS_E4, min_fixes: int = MIN_FIXES, block: int = BLOCK_E4, partitions: int | None = None
) -> DataFrame:
    """Points ``lat_e4, lon_e4`` of ``lat_e4, lon_e4, n`` with at least ``min_fixes`` within ``radius``."""
    blocks = lambda c: F.explode(F.expr(f"sequence({_below(f'{c} - {radius}', block)}, {_below(f'{c} + {radius}', block)})"))
    spread = snapped.select("lat_e4", "lon_e4", "n", blocks("lat_e4").alias("by")).withColumn("bx", blocks("lon_e4"))
    held = spread.repartition(tile_partitions(snapped.sparkSession, partitions), "by", "bx")
    return held.mapInArrow(_dense_in_blocks(radius, min_fixes, block), "lat_e4 long, lon_e4 long")


def _with_places(dense: DataFrame, radius: int) -> DataFrame:
    """Dense points with the ``place`` that they belong to."""
    # One number for latitude and longitude, so that a place is named by its first point.
    keyed = stage(dense.withColumn("key", F.expr("lat_e4 * 10000000 + lon_e4")))
    steps = dict.fromkeys(("lat_e4", "lon_e4"), radius)
    found = near_groups(keyed, "key", steps, dict.fromkeys(steps, BLOCK_CELLS), disc=True)
    return found.select("lat_e4", "lon_e4", F.col("group").alias("place"))


def busy_places(points: DataFrame, radius: int = RADIUS_E4, min_fixes: int = MIN_FIXES) -> DataFrame:
    """One row per place: its first dense point, its dense points, and the fixes, uploads and mean position there.

    Each ``point_id`` counts once, and fixes at exactly (0, 0) not at all, since
    they mean that the device had no fix. ``radius`` is in 1e-4 degree.
    """
    fixes = points.select("point_id", "upload_id", "lat_e7", "lon_e7").where("NOT (lat_e7 = 0 AND lon_e7 = 0)")
    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    by_upload = stage(
        fixes.dropDuplicates(["point_id"])
        .groupBy(G.snap("lat_e7").alias("lat_e4"), G.snap("lon_e7").alias("lon_e4"), "upload_id")
        .agg(F.count(F.lit(1)).alias("n"), exact("lat_e7"), exact("lon_e7"))
    )
    snapped = by_upload.groupBy("lat_e4", "lon_e4").agg(F.sum("n").alias("n"))
    places = _with_places(dense_points(snapped, radius, min_fixes, partitions=point_partitions(by_upload)), radius)
    # Uploads are counted apart from points, so that neither count needs the other's rows.
    here = by_upload.join(places, ["lat_e4", "lon_e4"])
    per_upload = here.groupBy("place", "upload_id").agg(
        F.sum("n").alias("n"), F.sum("lat_e7").alias("lat"), F.sum("lon_e7").alias("lon")
    )
    fixes_there = per_upload.groupBy("place").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_uploads"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")
    )
    extent = places.groupBy("place").agg(F.min(F.struct("lat_e4", "lon_e4")).alias("first"), F.count(F.lit(1)).alias("n_snapped"))
    degrees = lambda c: (F.col(c).cast("double") / F.col("n_points") / 1e7).alias(c)
    return extent.join(fixes_there, "place").select(
        F.col("first.lat_e4").alias("first_lat_e4"), F.col("first.lon_e4").alias("first_lon_e4"),
        "n_snapped", "n_points", "n_uploads", degrees("lat"), degrees("lon"),
    )
