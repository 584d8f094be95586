"""Physical plans keep the properties the jobs rely on at scale.

No cartesian or nested-loop joins, no row-at-a-time Python UDFs, scans that
read only the needed columns with filters pushed into Parquet, and pixel-keyed
deduplication before any per-tile grouping.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators import raster
from tessera.operators.grid import located_points
from tessera.operators.pyramid import by_block, density_pyramid
from tessera.operators.raster import tile_partitions
from tessera.plans import build
from tessera.plans.withdraw import pixels_of_upload_alone
from tessera.sources.points import read_table

# Jobs that only plan (no write), so their returned frame is the whole job.
LAZY_JOBS = [
    "snap_points", "dedupe_points", "dedupe_point_rows", "assign_tiles", "tile_offsets", "locate_pixels",
    "with_tile_key", "with_tile_address", "with_parent", "locate_points_all_levels", "tile_bounds",
    "tile_hits", "rasterize", "group_by_parent", "mosaic", "downsample", "build_pyramid",
    "density_pyramid", "render_tiles", "compress_tiles", "sort_tiles", "export_tile_cells",
    "verify_tile_store", "store_level_summary", "store_tiles_in_bbox", "tiles_to_rebuild",
    "tile_pixel_counts", "base_tile_summary", "pyramid_level_summary", "densest_tiles",
    "hot_tiles_by_points", "upload_tile_footprint", "upload_marginal_coverage", "point_quality_report",
    "estimate_pyramid_size", "approx_distinct_points_per_tile", "points_in_tile", "validate_point_lines",
    "coverage_change_between_periods", "stale_tiles", "merge_preview",
    "upload_new_tiles_by_level",
]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Print scan metadata (pushed filters, read schema) untruncated."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_or_row_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def _exchange_keys(plan: str) -> list[list[str]]:
    keys = []
    for m in re.finditer(r"Exchange hashpartitioning\(([^)]*)\)", plan):
        cols = [re.sub(r"#\d+L?", "", c.strip()) for c in m.group(1).split(",")]
        keys.append([c for c in cols if not c.isdigit()])
    return keys


def test_store_build_reads_two_columns_and_dedupes_per_pixel(spark, sf001):
    tiles = build.encode_store(build.pyramid_tiles(read_table(spark, sf001, "gps_points")))
    plan = _plan(tiles)
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert set(scans) == {"struct<lat_e7:bigint,lon_e7:bigint>"}
    # Level 0 and the upper levels share the base-pixel shuffle: one scan once executed.
    tiles.collect()
    final = _plan(tiles).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
    keys = _exchange_keys(plan)
    # Printed top-down: the tile grouping, then base pixels by block, then base pixels by pixel.
    assert keys[-1] == ["x", "y", "px", "py"] or set(keys[-1]) == {"z", "x", "y", "px", "py"}
    assert set(keys[-2]) == {"block_x", "block_y"}
    assert set(keys[0]) == {"z", "x", "y"}
    assert "ArrowEvalPython" in plan


def test_period_and_box_filters_reach_the_scan(spark, sf001):
    for name, column in [("build_tiles_for_period", "recorded_at"), ("build_tiles_for_bbox", "lat_e7")]:
        pts = read_table(spark, sf001, "gps_points")
        if name == "build_tiles_for_period":
            pts = pts.where((F.col("recorded_at") >= F.lit(jobs.PERIOD_START).cast("timestamp"))
                            & (F.col("recorded_at") < F.lit(jobs.PERIOD_END).cast("timestamp")))
        else:
            pts = pts.where(F.col("lat_e7").between(*jobs.BBOX_LAT_E7) & F.col("lon_e7").between(*jobs.BBOX_LON_E7))
        plan = _plan(build.pyramid_pixels(pts))
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
        assert f"GreaterThanOrEqual({column}" in pushed


def test_drill_down_and_coverage_change_push_their_ranges(spark, sf001):
    plan = _plan(jobs.points_in_tile(spark, sf001))
    assert "GreaterThanOrEqual(lat_e7" in re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    plan = _plan(jobs.coverage_change_between_periods(spark, sf001))
    assert "GreaterThanOrEqual(recorded_at" in re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)


def test_viewer_box_reaches_the_store_scan(spark, sf001):
    plan = _plan(jobs.store_tiles_in_bbox(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert re.search(r"(In|EqualTo)\(x,", pushed) and re.search(r"(In|EqualTo)\(y,", pushed)


def test_comparing_stores_joins_no_pixels(spark, sf001):
    for name in ("diff_tile_stores", "check_pyramid_consistency"):
        joins = re.findall(r"Join.*", _plan(getattr(jobs, name)(spark, sf001)))
        assert not [j for j in joins if "px" in j]


def test_levels_are_deduplicated_in_an_explicit_number_of_tasks(spark, sf001):
    """Few bytes of base pixels become many rows, so partitions must not be merged by their size."""
    pixels = build.base_pixels(read_table(spark, sf001, "gps_points"))
    blocks = by_block(pixels, 8, 1201)
    assert blocks.rdd.getNumPartitions() == tile_partitions(spark)


def test_store_comparison_deals_pixels_to_an_explicit_number_of_tasks(spark, sf001):
    keys = re.findall(r"hashpartitioning\(([^)]*)\), REPARTITION_BY_NUM", _plan(jobs.diff_tile_stores(spark, sf001)))
    assert ["tile_key", "px", "py"] in [re.sub(r"#\d+L?", "", k).split(", ")[:3] for k in keys]


def test_upload_footprint_holds_each_fix_once(spark, sf001):
    """Counting several distinct values in one aggregation would copy every row for each of them."""
    assert "Expand" not in _plan(jobs.upload_tile_footprint(spark, sf001))


def test_tasks_that_hold_pixels_grow_with_the_points(spark, monkeypatch):
    """A fixed number of tasks would each hold ever more pixels."""
    monkeypatch.setattr(raster, "POINTS_PER_TASK", 10)
    points = spark.range(1000).selectExpr("id AS point_id", "id % 3 AS upload_id", "id * 100000 AS lat_e7", "id * 70000 AS lon_e7")
    parts = raster.point_partitions(points)
    assert parts == 100 > tile_partitions(spark)
    located = located_points(points)
    for df, keys in [
        (build.pyramid_pixels(points), {"block_x"}), (build.pyramid_tiles(points), {"block_x", "z"}),
        (density_pyramid(located, partitions=parts), {"block_x"}), (pixels_of_upload_alone(points, 1, partitions=parts), {"block_x"}),
    ]:
        dealt = re.findall(r"hashpartitioning\((\w+)#[^)]* (\d+)\), REPARTITION_BY_NUM", _plan(df))
        assert {key for key, n in dealt if int(n) == parts} == keys
