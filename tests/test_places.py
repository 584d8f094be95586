"""Busy places and the shareable map against plain Python over all fixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tessera.functions import grid as G
from tessera.operators.grid import locate_pixels, snap_points
from tessera.plans.places import busy_places, counts_around
from tessera.plans.shareable import shareable_pixels

SCHEMA = "point_id long, upload_id long, lat_e7 long, lon_e7 long"


def made_up_fixes(seed: int) -> list[tuple]:
    """Crowds on both sides of the equator and of block borders, a chain of dense points, stray fixes and repeats."""
    rng = np.random.default_rng(seed)
    spots = [(0, 0), (-256_000, 255_000), (2_560_000, -3_000), (40_000, 900_000)]
    places = [rng.normal(spot, 6_000, (150, 2)) for spot in spots] + [rng.integers(-400_000, 400_000, (300, 2))]
    places += [np.repeat([[7_000_000, 10_000 * i]], 20, axis=0) for i in range(60)]
    places += [np.repeat([[7_100_000, 11_000 * i]], 20, axis=0) for i in range(3)] + [np.zeros((30, 2))]
    rows = [(i, int(rng.integers(0, 6)), int(a), int(b)) for i, (a, b) in enumerate(np.concatenate(places))]
    return rows + rows[::5]


def snapped(value: int) -> int:
    return abs(value) // 1000 * (1 if value > 0 else -1)


def places_by_hand(rows, radius: int, least: int) -> list[tuple]:
    fixes = defaultdict(list)
    for row in {r for r in rows if (r[2], r[3]) != (0, 0)}:
        fixes[snapped(row[2]), snapped(row[3])].append(row)
    at = np.array(sorted(fixes))
    counts = np.array([len(fixes[tuple(p)]) for p in at.tolist()])
    near = lambda p, of: ((of - p) ** 2).sum(axis=1) <= radius * radius
    dense = at[[counts[near(p, at)].sum() >= least for p in at]]
    left, found = set(range(len(dense))), []
    while left:
        waiting, place = [left.pop()], []
        while waiting:
            i = waiting.pop()
            place.append(tuple(dense[i].tolist()))
            new = left.intersection(np.flatnonzero(near(dense[i], dense)).tolist())
            left -= new
            waiting += new
        there = [f for p in place for f in fixes[p]]
        mean = [sum(f[i] for f in there) / len(there) / 1e7 for i in (2, 3)]
        found.append((*min(place), len(place), len(there), len({f[1] for f in there}), *mean))
    return sorted(found)


@pytest.mark.parametrize(("radius", "least"), [(10, 20), (3, 5), (1, 2)])
def test_places_equal_a_search_over_all_points(spark, radius, least):
    rows = made_up_fixes(radius)
    found = sorted(map(tuple, busy_places(spark.createDataFrame(rows, SCHEMA), radius, least).collect()))
    expected = places_by_hand(rows, radius, least)
    assert [r[:5] for r in found] == [r[:5] for r in expected] and len(found) > 5
    assert np.allclose([r[5:] for r in found], [r[5:] for r in expected], rtol=1e-12, atol=1e-12)


def test_counts_around_a_single_cell_form_a_disc():
    counts = np.zeros((15, 15), int)
    counts[7, 7] = 4
    around = counts_around(counts, 3)
    y, x = np.mgrid[-4:5, -4:5]
    assert (around == np.where(x * x + y * y <= 9, 4, 0)).all()


@pytest.mark.parametrize(("least", "size"), [(3, G.DEFAULT_TILE_SIZE), (2, 700), (5, 40)])
def test_shareable_map_shows_every_fix_at_most_once(spark, least, size):
    rows = made_up_fixes(least)
    points = spark.createDataFrame(rows, SCHEMA)
    located = locate_pixels(snap_points(points.distinct()), size).collect()
    left = [(r["x"] * size + r["px"], r["y"] * size + r["py"], r["upload_id"]) for r in located]
    expected = []
    for z in range(9):
        pixels = defaultdict(list)
        for gx, gy, upload in left:
            pixels[gx >> z, gy >> z].append((gx, gy, upload))
        left = []
        for (gx, gy), there in pixels.items():
            uploads = len({f[2] for f in there})
            if uploads >= least:
                expected.append((z, gx // size, gy // size, gx % size, gy % size, len(there), uploads))
            else:
                left += there
    assert sorted(map(tuple, shareable_pixels(points, least, tile_size=size).collect())) == sorted(expected)
    assert len({r[0] for r in expected}) > 1


def test_no_fixes_no_places(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert busy_places(empty).count() == 0
    assert shareable_pixels(empty).count() == 0
