"""Reports without an exact SQL statement: sketches and physical order."""

from __future__ import annotations

import pytest

from tessera import jobs


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_estimates_within_five_percent(spark, tables, request):
    d = request.getfixturevalue(tables)
    exact = {r.z: (r.n_tiles, r.n_pixels) for r in jobs.pyramid_level_summary(spark, d).collect()}
    est = {r.z: (r.est_tiles, r.est_pixels) for r in jobs.estimate_pyramid_size(spark, d).collect()}
    assert set(est) == set(exact) == set(range(9))
    for z, (t, p) in exact.items():
        assert abs(est[z][0] - t) <= 0.05 * t and abs(est[z][1] - p) <= 0.05 * p

    exact = {r.tile_key: r.n_snapped for r in jobs.base_tile_summary(spark, d).collect()}
    est = {r.tile_key: r.est_snapped for r in jobs.approx_distinct_points_per_tile(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_sort_positions_follow_physical_order(spark, sf001):
    rows = jobs.sort_tiles(spark, sf001).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.z, r.tile_key) for r in rows]
    assert keys == sorted(keys)


def test_points_in_tile_covers_tile_pixels(spark, sf01):
    from pyspark.sql import functions as F

    drilled = jobs.points_in_tile(spark, sf01)
    pixels = {(r.px, r.py) for r in drilled.select("px", "py").distinct().collect()}
    base = jobs.build_pyramid(spark, sf01).where((F.col("z") == 0) & (F.col("x") == 188) & (F.col("y") == 43))
    assert pixels == {(r.px, r.py) for r in base.collect()}


def test_points_in_upper_tile(spark, sf01):
    from pyspark.sql import functions as F

    from tessera.plans.reports import points_in_tile
    from tessera.sources.points import read_table

    pyramid = jobs.build_pyramid(spark, sf01)
    top = pyramid.where("z = 5").groupBy("x", "y").count().orderBy(F.desc("count")).first()
    key = f"{top.x}-{top.y}-5"
    drilled = points_in_tile(read_table(spark, sf01, "gps_points"), key)
    pixels = {(r.px, r.py) for r in drilled.select("px", "py").distinct().collect()}
    want = pyramid.where((F.col("z") == 5) & (F.col("x") == top.x) & (F.col("y") == top.y))
    assert pixels == {(r.px, r.py) for r in want.collect()}


def test_points_in_tile_window_loses_nothing(spark):
    """The degree window applied before the drill-down never drops a point of the tile."""
    import random

    from pyspark.sql import functions as F

    from tessera.plans.reports import locate_points_all_levels, points_in_tile

    rng = random.Random(7)
    # Made-up points over the whole grid, past the poles and the antimeridian too.
    rows = [(i, rng.randint(-950000000, 909999999), rng.randint(-1855000000, 1855000000)) for i in range(3000)]
    rows += [(3000 + i, lat, lon) for i, (lat, lon) in enumerate(
        [(0, 0), (-1000, -1000), (909999999, 1800000000), (-950000000, -1855000000), (5000000, -1799999000)])]
    pts = spark.createDataFrame(rows, "point_id BIGINT, lat_e7 BIGINT, lon_e7 BIGINT")
    located = locate_points_all_levels(pts).cache()
    keys = [r.tile_key for r in located.select("tile_key", "z").distinct().orderBy("z", "tile_key").collect()]
    picked = rng.sample(keys, 12) + [k for k in keys if k.startswith("0-") or k.endswith("-8")][:6]
    for key in picked:
        want = {(r.lat_e4, r.lon_e4, r.px, r.py) for r in located.where(F.col("tile_key") == key).collect()}
        got = {(r.lat_e4, r.lon_e4, r.px, r.py) for r in points_in_tile(pts, key).collect()}
        assert got == want, key
    located.unpersist()


@pytest.mark.parametrize("name", ["tiles_to_rebuild", "build_tiles_for_period", "coverage_change_between_periods"])
def test_time_cutoffs_do_not_depend_on_session_time_zone(spark, sf01, name):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        utc = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf01).collect())
        spark.conf.set(key, "America/New_York")
        local = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf01).collect())
    finally:
        spark.conf.set(key, before)
    assert local == utc
