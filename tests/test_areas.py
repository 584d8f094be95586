"""Coverage areas against a flood fill over the whole map."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.functions import grid as G
from tessera.operators.grid import located_points
from tessera.plans import areas


def flood(counts: dict[tuple[int, int], int], size: int):
    """Areas of set pixels (gy, gx) with their point counts, as rows of ``coverage_areas``."""
    left, rows = set(counts), []
    while left:
        waiting, area = [left.pop()], []
        while waiting:
            gy, gx = waiting.pop()
            area.append((gy, gx))
            near = {(gy + i, gx + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            waiting += near
        ys, xs = zip(*area)
        tiles = {(y // size, x // size) for y, x in area}
        rows.append((*min(area), min(xs), max(xs), max(ys), len(area), len(tiles), sum(counts[p] for p in area)))
    return sorted(rows)


def check(spark, points, level, size):
    counts = defaultdict(int)
    for r in located_points(points, size).collect():
        counts[(r["y"] * size + r["py"]) >> level, (r["x"] * size + r["px"]) >> level] += 1
    found = areas.coverage_areas(points, level, size)
    assert found.columns == ["first_gy", "first_gx", "min_gx", "max_gx", "max_gy", "n_pixels", "n_tiles", "n_points"]
    rows = sorted(map(tuple, found.collect()))
    assert rows == flood(counts, size)
    return rows


@pytest.mark.parametrize(("level", "size"), [(0, 5), (1, 5), (2, 9), (1, 40)])
def test_areas_equal_a_flood_fill(spark, level, size):
    rng = np.random.default_rng(level + size)
    spread = rng.integers(-40_000_000, 40_000_000, (1500, 2)).tolist()
    # A spiral over many tiles: one long area.
    turns = [(int(3e5 * a * math.cos(a / 9)), int(3e5 * a * math.sin(a / 9))) for a in np.arange(0, 90, 0.05)]
    points = spark.createDataFrame([tuple(map(int, p)) for p in spread + turns * 2], "lat_e7 long, lon_e7 long")
    rows = check(spark, points, level, size)
    # Base tiles have a blank line between them, so areas cross borders from level 1 on.
    assert level == 0 or max(r[6] for r in rows) > 3


def test_areas_of_a_table(spark, sf001):
    points = spark.read.parquet(f"{sf001}/gps_points.parquet")
    assert len(check(spark, points, 1, G.DEFAULT_TILE_SIZE)) > 100


def test_no_points_no_areas(spark):
    assert areas.coverage_areas(spark.createDataFrame([], "lat_e7 long, lon_e7 long")).count() == 0


def test_labels_of_a_full_tile_and_a_snake():
    full = areas.label_pixels(np.arange(300 * 300), 300)
    assert not full.any()
    snake = np.zeros((99, 99), bool)
    snake[::2] = True
    snake[1::4, -1] = snake[3::4, 0] = True
    assert not areas.label_pixels(np.flatnonzero(snake), 99).any()
