"""Bad input fails whatever is read of it; selections without rows give empty results."""

from __future__ import annotations

import pytest

from tessera.operators import grid, pyramid
from tessera.plans import build, maintenance
from tessera.sources import points as P
from tessera.streaming import tiles as stream_tiles

LINES = "line_id long, upload_id long, line string"
POINTS = "lat_e7 long, lon_e7 long"


def test_malformed_line_fails_count_and_selection(spark):
    table = P.read_points_strict(spark.createDataFrame([(1, 1, "1,2"), (2, 1, "lat,lon")], LINES))
    for read in (table.count, table.select("line_id", "lon_e7").collect):
        with pytest.raises(Exception, match="malformed point line 2"):
            read()


def test_malformed_text_line_fails_count(spark, workdir):
    spark.createDataFrame([("1,2",), ("oops",)], "line string").write.text(f"{workdir}/text")
    with pytest.raises(Exception, match="oops"):
        P.read_point_text(spark, f"{workdir}/text").select("lon_e7").count()


def test_point_north_of_grid_fails_without_reading_y(spark):
    points = spark.createDataFrame([(910_000_000, 0), (10, 10)], POINTS)
    for table in (grid.assign_tiles(grid.snap_points(points)), grid.located_points(points).select("lat_e4", "x")):
        with pytest.raises(Exception, match="north of the tile grid"):
            table.count()


def test_store_without_points_is_empty(spark, workdir):
    build.build_tile_store(spark.createDataFrame([], POINTS), f"{workdir}/store")
    assert build.read_store_digests(spark, f"{workdir}/store").count() == 0
    assert stream_tiles.store_digests(spark, f"{workdir}/none").count() == 0


def test_existing_target_fails_before_any_point_is_read(spark, workdir):
    spark.range(1).write.parquet(f"{workdir}/taken")
    bad = spark.createDataFrame([(910_000_000, 0)], POINTS)
    with pytest.raises(FileExistsError):
        build.build_tile_store(bad, f"{workdir}/taken")
    with pytest.raises(ValueError):
        build.build_base_tiles(bad, f"{workdir}/new", mode="append")


def test_long_comma_run_and_digits_beyond_16_bits(spark):
    wide = "".join(chr(0x1D7CE + d) for d in (4, 2))
    judged = P.judge_lines(spark.createDataFrame([(1, 1, "7,8" + "," * 200_000 + "x,"), (2, 1, f"-{wide},5")], LINES))
    assert [tuple(r) for r in judged.orderBy("line_id").select("lat_e7", "lon_e7", "reason").collect()] == [(7, 8, None), (-42, 5, None)]


def test_second_resume_changes_nothing(spark, workdir, sf001):
    store = P.read_table(spark, sf001, "tile_store")
    maintenance.resume_pyramid_from_level(store, 3, f"{workdir}/one")
    once = build.read_tile_store(spark, f"{workdir}/one").select("tile_key", "payload", "written_at")
    maintenance.resume_pyramid_from_level(build.read_tile_store(spark, f"{workdir}/one"), 3, f"{workdir}/two")
    twice = build.read_tile_store(spark, f"{workdir}/two").select(once.columns)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_levels_are_not_shuffled(spark):
    pixels = spark.createDataFrame([(3, 4, 5, 6)], "x int, y int, px int, py int").distinct()
    plan = pyramid.build_pyramid(pixels)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("z#" in line for line in shuffles)
