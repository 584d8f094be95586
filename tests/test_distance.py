"""Distance tiles against the distances to all set pixels of small maps."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from tessera.operators.grid import located_points
from tessera.plans import distance


@pytest.mark.parametrize(("level", "size", "count"), [(1, 7, 60), (2, 16, 400), (3, 30, 1)])
def test_distances_equal_brute_force(spark, workdir, level, size, count):
    rng = np.random.default_rng(size)
    spread = rng.integers(-80_000_000, 80_000_000, (count, 2)).tolist()
    points = spark.createDataFrame([tuple(p) for p in spread * 2], "lat_e7 long, lon_e7 long")
    mapped = sorted({((r["x"] * size + r["px"]) >> level, (r["y"] * size + r["py"]) >> level) for r in located_points(points, size).collect()})
    xs, ys = np.array(mapped).T
    path = os.path.join(workdir, "distance")
    distance.build_distance_tiles(points, path, level, size)
    rows = spark.read.parquet(path).collect()
    assert {(r["x"], r["y"]) for r in rows} == {(x // size, y // size) for x, y in mapped}
    for r in rows:
        py, px = np.mgrid[:size, :size]
        gx, gy = r["x"] * size + px, r["y"] * size + py
        squares = ((gx[..., None] - xs) ** 2 + (gy[..., None] - ys) ** 2).min(axis=-1)
        far = int(squares.argmax())
        assert (r["tile_key"], r["z"]) == (f"{r['x']}-{r['y']}-{level}", level)
        assert (r["max_d2"], r["far_py"], r["far_px"]) == (squares.max(), far // size, far % size)
        raster = bytes(min(int(np.sqrt(v)), 255) for v in squares.ravel())
        assert zlib.decompress(r["payload"]) == raster and r["raster_md5"] == hashlib.md5(raster).hexdigest()


def test_no_points_no_distances(spark):
    assert distance.distance_tiles(spark.createDataFrame([], "lat_e7 long, lon_e7 long")).count() == 0


def test_north_point_fails_before_writing(spark, workdir):
    points = spark.createDataFrame([(915_000_000, 0)], "lat_e7 long, lon_e7 long")
    with pytest.raises(Exception, match="north of the tile grid"):
        distance.build_distance_tiles(points, f"{workdir}/none")
    assert not os.path.exists(f"{workdir}/none")
