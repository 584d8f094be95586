"""Web map tiles, the point archive and withdrawn uploads, on small rows against Python models."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import pytest

from tessera.plans import build, web_map, withdraw
from tessera.sources.archive import archive_points
from tessera.sources.store import read_tile_store

SCHEMA = "point_id long, upload_id long, lat_e7 long, lon_e7 long, recorded_at timestamp"
# Made-up fixes: shared and single pixels, a repeated row, the null fix, a pole and both map edges.
ROWS = [
    (1, 1, 455000000, 72000000, None), (2, 2, 455000000, 72000000, None), (3, 1, 455100000, 72000000, None),
    (3, 1, 455100000, 72000000, None), (4, 1, -338000000, -705000000, None), (5, 2, 0, 0, None), (6, 1, 0, 0, None),
    (7, 2, -900000000, 10, None), (8, 2, 455001000, 72001000, None), (9, 1, 850511999, 1799999999, None),
    (10, 2, -850511000, -1800000000, None), (11, 1, 10000000, 1855000000, None),
]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def toward_zero(value: int) -> int:
    return int(math.copysign(abs(value) // 1000, value))


def test_web_map_tiles(spark, points, workdir):
    hits = defaultdict(Counter)
    for lat, lon in {(toward_zero(r[2]), toward_zero(r[3])) for r in ROWS}:
        if abs(lat) <= 850511 and -1800000 <= lon < 1800000:
            for zoom in range(4):
                n, phi = 256 << zoom, math.radians(lat / 10000)
                gx = (lon + 1800000) * n // 3600000
                gy = math.floor((1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * n)
                hits[f"{zoom}/{gx // 256}/{gy // 256}"][gx % 256 + gy % 256 * 256] += 1
    web_map.build_web_map_tiles(points, f"{workdir}/web", max_zoom=3)
    got = {r["tile_key"]: r for r in spark.read.parquet(f"{workdir}/web").collect()}
    assert got.keys() == hits.keys()
    for key, pixels in hits.items():
        raster = bytes(min(pixels[i], 255) for i in range(65536))
        row = got[key]
        assert (row["n_points"], row["n_pixels"]) == (sum(pixels.values()), len(pixels))
        assert row["raster_md5"] == hashlib.md5(raster).hexdigest()
        lines = zlib.decompress(bytes(row["png"])[41:-16])
        assert b"".join(lines[i + 1: i + 257] for i in range(0, len(lines), 257)) == raster


def test_archive_keeps_each_fix_once_and_fails_before_writing(spark, points, workdir):
    archive_points(points, f"{workdir}/archive")
    back = spark.read.parquet(f"{workdir}/archive")
    assert sorted(r[:5] for r in back.collect()) == sorted(set(ROWS))
    with pytest.raises(FileExistsError):
        archive_points(points, f"{workdir}/archive")
    with pytest.raises(Exception, match="north of the tile grid"):
        archive_points(spark.createDataFrame([(1, 1, 915000000, 0, None)], SCHEMA), f"{workdir}/north")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{workdir}/north")


def test_withdrawn_upload_leaves_the_store_of_the_others(spark, points, workdir):
    build.build_tile_store(points, f"{workdir}/all")
    build.build_tile_store(points.where("upload_id <> 1"), f"{workdir}/others")
    rows = lambda path: {r["tile_key"]: r["raster_md5"] for r in build.read_store_digests(spark, path).collect()}
    actions = withdraw.withdraw_upload(read_tile_store(spark, f"{workdir}/all"), points, 1, f"{workdir}/less").collect()
    before, after = rows(f"{workdir}/all"), rows(f"{workdir}/less")
    assert after == rows(f"{workdir}/others")
    for r in actions:
        key = r["tile_key"]
        assert r["action"] == ("dropped" if key not in after else "unchanged" if after[key] == before[key] else "changed")
        assert (r["n_removed"] > 0) == (r["action"] != "unchanged")
    assert {r["tile_key"] for r in actions} == before.keys()
    again = withdraw.withdraw_upload(read_tile_store(spark, f"{workdir}/less"), points, 1, f"{workdir}/again")
    assert {r["action"] for r in again.collect()} == {"unchanged"}
