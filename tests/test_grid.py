"""Grid placement: edge points, float32 offsets, truncation, keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import grid
from tessera.operators.pyramid import build_pyramid, downsample, mosaic, pyramid_step

# (lat_e7, lon_e7) -> (x, y, px, py) at z = 0, 1 and 8.
EDGE_POINTS = [
    (0, 0, (180, 91, 0, 0), (90, 45, 0, 600), (0, 0, 844, 426)),
    (999, -999, (180, 91, 0, 0), (90, 45, 0, 600), (0, 0, 844, 426)),
    (1000, 1000, (180, 90, 0, 1199), (90, 45, 0, 599), (0, 0, 844, 426)),
    (-1000, -1000, (179, 91, 1199, 0), (89, 45, 1200, 600), (0, 0, 844, 426)),
    (448378000, -5792000, (179, 46, 504, 194), (89, 23, 852, 97), (0, 0, 841, 216)),
    (356762000, 1396503000, (319, 55, 780, 388), (159, 27, 990, 794), (1, 0, 298, 259)),
    (-346037000, -583816000, (121, 125, 742, 724), (60, 62, 971, 962), (0, 0, 570, 589)),
    (-338688000, 1512093000, (331, 124, 251, 1042), (165, 62, 726, 521), (1, 0, 352, 585)),
    (450000000, -10000000, (178, 45, 1200, 1200), (89, 22, 600, 1200), (0, 0, 839, 215)),
    (-450000000, 10000000, (181, 136, 0, 0), (90, 68, 600, 0), (0, 0, 849, 638)),
    (900000000, 1800000000, (360, 0, 0, 1200), (180, 0, 0, 600), (1, 0, 487, 4)),
    (-900000000, -1800000000, (0, 181, 1200, 0), (0, 90, 600, 600), (0, 0, 4, 849)),
    (5000000, -1799999000, (0, 90, 0, 600), (0, 45, 0, 300), (0, 0, 0, 424)),
    (451000000, 451000000, (225, 45, 119, 1080), (112, 22, 660, 1140), (0, 0, 1056, 215)),
    (-451000000, -451000000, (134, 136, 1080, 119), (67, 68, 540, 59), (0, 0, 632, 638)),
    (905000000, 0, (180, 0, 0, 600), (90, 0, 0, 300), (0, 0, 844, 2)),
    (-950000000, 1850000000, (365, 186, 0, 0), (182, 93, 600, 0), (1, 0, 511, 872)),
    (0, -1855000000, (0, 91, 600, 0), (0, 45, 300, 600), (0, 0, 2, 426)),
]


def _points(spark, rows):
    return spark.createDataFrame(rows, "lat_e7 BIGINT, lon_e7 BIGINT")


@pytest.mark.parametrize("point", EDGE_POINTS, ids=[f"{p[0]},{p[1]}" for p in EDGE_POINTS])
def test_edge_point_at_levels(spark, point):
    lat, lon, *expected = point
    located = grid.located_points(_points(spark, [(lat, lon)]))
    levels = grid.at_levels(located.select("x", "y", "px", "py"), 8).where(F.col("z").isin(0, 1, 8))
    got = {r.z: (r.x, r.y, r.px, r.py) for r in levels.collect()}
    assert got == {0: expected[0], 1: expected[1], 8: expected[2]}


def test_point_north_of_grid_fails(spark):
    with pytest.raises(Exception, match="north of the tile grid"):
        grid.located_points(_points(spark, [(1, 1), (910000000, 0)])).collect()


def test_snap_truncates_toward_zero(spark):
    rows = grid.snap_points(_points(spark, [(-1999, 1999), (-999, 999), (-1000, 1000)])).collect()
    assert [(r.lat_e4, r.lon_e4) for r in rows] == [(-1, 1), (0, 0), (-1, 1)]


def _numpy_offsets(v, north_or_west_flip):
    frac = np.mod((np.abs(v).astype(np.float32) / np.float32(10000)).astype(np.float32), np.float32(1))
    return np.where(north_or_west_flip, np.float32(1) - frac, frac).astype(np.float32)


def test_float32_offsets_match_numpy_everywhere(spark):
    """Every in-range snapped longitude and latitude, against NumPy float32."""
    lon = spark.range(-1800000, 1800001).select(F.col("id").alias("lon_e4"), F.lit(0).cast("long").alias("lat_e4"))
    lat = spark.range(-900000, 900001).select(F.lit(0).cast("long").alias("lon_e4"), F.col("id").alias("lat_e4"))
    got_lon = grid.locate_pixels(grid.tile_offsets(lon)).select("lon_e4", "off_x", "px").toPandas()
    got_lat = grid.locate_pixels(grid.tile_offsets(lat)).select("lat_e4", "off_y", "py").toPandas()
    v = got_lon.lon_e4.to_numpy()
    off = _numpy_offsets(v, v < 0)
    assert np.array_equal(got_lon.off_x.to_numpy(np.float32), off)
    assert np.array_equal(got_lon.px.to_numpy(), (off * np.float32(1200)).astype(np.float32).astype(np.int32))
    v = got_lat.lat_e4.to_numpy()
    off = _numpy_offsets(v, v > 0)
    assert np.array_equal(got_lat.off_y.to_numpy(np.float32), off)
    assert np.array_equal(got_lat.py.to_numpy(), (off * np.float32(1200)).astype(np.float32).astype(np.int32))
    # float32 really matters: exact arithmetic would move some pixels.
    exact = np.floor(np.where(v > 0, 1 - np.mod(np.abs(v) / 10000, 1), np.mod(np.abs(v) / 10000, 1)) * 1200)
    assert (exact != got_lat.py.to_numpy()).sum() > 0


def test_keys_round_trip_and_sort_as_text(spark):
    tiles = spark.createDataFrame([(100, 100, 0), (100, 99, 0), (121, 124, 0), (99, 100, 0), (99, 99, 0)],
                                  "x INT, y INT, z INT")
    keyed = grid.with_tile_key(tiles)
    back = grid.with_tile_address(keyed.select("tile_key"))
    assert sorted(tuple(r) for r in back.select("x", "y", "z").collect()) == sorted(tuple(r) for r in tiles.collect())
    from tessera.operators.sort import sort_tiles

    order = [r.tile_key for r in sort_tiles(keyed).collect()]
    assert order == ["100-100-0", "100-99-0", "121-124-0", "99-100-0", "99-99-0"]


def test_pyramid_equals_repeated_steps_and_mosaic(spark, sf001):
    from tessera.sources.points import read_table

    base = grid.base_pixels(read_table(spark, sf001, "gps_points"))
    closed = build_pyramid(base, 8)
    level = base
    for z in range(1, 9):
        level = pyramid_step(level)
        want = closed.where(F.col("z") == z)
        assert level.exceptAll(want).count() == 0 and want.exceptAll(level).count() == 0
    one = downsample(mosaic(base))
    assert one.exceptAll(closed.where("z = 1")).count() == 0
    counts = [r["count"] for r in closed.groupBy("z").count().orderBy("z").collect()]
    assert counts == sorted(counts, reverse=True)


def test_repeats_and_order_change_nothing(spark, sf001):
    from tessera.sources.points import read_table

    pts = read_table(spark, sf001, "gps_points").select("lat_e7", "lon_e7")
    once = build_pyramid(grid.base_pixels(pts))
    twice = build_pyramid(grid.base_pixels(pts.unionAll(pts).repartition(5).orderBy(F.rand(7))))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_empty_input_gives_no_tiles(spark):
    from tessera.plans.build import pyramid_tiles

    assert pyramid_tiles(_points(spark, [])).count() == 0
