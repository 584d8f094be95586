"""Matching uploads against a comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from tessera.operators.grid import locate_pixels, snap_points
from tessera.plans.matching import matching_uploads

SCHEMA = "upload_id long, lat_e7 long, lon_e7 long"


def test_matches_equal_a_comparison_of_all_pairs(spark):
    # Made-up uploads: copies that lost more and more fixes, exact copies of single fixes, and strangers.
    rng = np.random.default_rng(4)
    rows = []
    for route in range(12):
        fixes = rng.integers(-900_000, 900_000, (200, 2)) + route * 10_000_000
        for copy in range(8):
            rows += [(route * 10 + copy, int(a), int(b)) for a, b in fixes[: 200 - 22 * copy]]
    rows += [(1000 + i, 5_000_000, 5_000_000) for i in range(9)] + rows[::7]
    points = spark.createDataFrame(rows, SCHEMA)
    pixels = defaultdict(set)
    for r in locate_pixels(snap_points(points)).collect():
        pixels[r["upload_id"]].add((r["x"], r["y"], r["px"], r["py"]))
    expected = {}
    for a, b in combinations(sorted(pixels), 2):
        common = len(pixels[a] & pixels[b])
        if common >= 0.5 * len(pixels[a] | pixels[b]):
            expected[a, b] = (common, common / len(pixels[a] | pixels[b]))
    found = matching_uploads(points).collect()
    assert len({(r["upload_a"], r["upload_b"]) for r in found}) == len(found) >= 0.97 * len(expected) > 200
    assert all(expected[r["upload_a"], r["upload_b"]] == (r["n_common"], r["similarity"]) for r in found)


def test_no_fixes_no_matches(spark):
    assert matching_uploads(spark.createDataFrame([], SCHEMA)).count() == 0
