"""Store jobs against brute-force Python models of the stored and fresh tiles."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import fresh_pixels, md5_of, store_rows, stored_pixels, valid_raster
from compare import duck
from tessera import jobs
from tessera.plans import build, maintenance
from tessera.plans.oracle import TILE_BOUNDS_SQL, grid_sql
from tessera.sources import store as S
from tessera.sources.points import read_table

RECENT = ("SELECT point_id, lat_e7, lon_e7 FROM gps_points WHERE upload_id IN (SELECT upload_id FROM "
          "gps_uploads WHERE uploaded_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')")


def _files_sorted(path):
    """Every z folder's files hold keys in text order, and files follow one another in order."""
    folders = sorted(glob.glob(os.path.join(path, "z=*")))
    assert folders
    for folder in folders:
        keys = []
        for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            file_keys = pq.read_table(f, columns=["tile_key"]).column("tile_key").to_pylist()
            assert file_keys == sorted(file_keys)
            keys.extend(file_keys)
        assert keys == sorted(keys) and len(keys) == len(set(keys))
    return [int(os.path.basename(f)[2:]) for f in folders]


def test_write_tile_store_modes_and_order(spark, sf01, workdir):
    store = read_table(spark, sf01, "tile_store")
    path = os.path.join(workdir, "store")
    S.write_tile_store(store, path, mode="error")
    assert _files_sorted(path)
    with pytest.raises(Exception, match="already exists"):
        S.write_tile_store(store, path, mode="error")
    S.write_tile_store(store, path, mode="overwrite")
    back = S.read_tile_store(spark, path)
    want = {r["tile_key"]: (r["z"], r["x"], r["y"], r["payload"]) for r in store_rows(sf01)}
    got = {r.tile_key: (r.z, r.x, r.y, r.payload) for r in back.collect()}
    assert got == want


def test_build_tile_store_steps(spark, sf01, workdir):
    points = read_table(spark, sf01, "gps_points")
    path = os.path.join(workdir, "built")
    build.build_tile_store(points, path)
    assert _files_sorted(path) == list(range(9))
    first = sorted(tuple(r) for r in build.read_store_digests(spark, path).collect())
    with pytest.raises(Exception, match="already exists"):
        build.build_tile_store(points, path)
    build.build_tile_store(points, path, mode="overwrite")
    assert sorted(tuple(r) for r in build.read_store_digests(spark, path).collect()) == first
    for row in S.read_tile_store(spark, path).limit(5).collect():
        assert row.payload[:2] == b"\x78\x9c"


def test_build_fails_before_writing_on_north_point(spark, sf001, workdir):
    points = read_table(spark, sf001, "gps_points").select("lat_e7", "lon_e7")
    bad = points.unionByName(spark.createDataFrame([(915000000, 5)], "lat_e7 BIGINT, lon_e7 BIGINT"))
    path = os.path.join(workdir, "never")
    with pytest.raises(Exception, match="north of the tile grid"):
        build.build_tile_store(bad, path)
    assert not os.path.exists(path)


def test_decode_of_built_store_gives_pyramid(spark, sf001, workdir):
    path = os.path.join(workdir, "built")
    points = read_table(spark, sf001, "gps_points")
    build.build_tile_store(points, path)
    pixels, invalid = maintenance.decode_tile_store(S.read_tile_store(spark, path).withColumn("z", F.col("z").cast("int")))
    want = build.pyramid_pixels(points)
    assert invalid.count() == 0
    assert pixels.exceptAll(want).count() == 0 and want.exceptAll(pixels).count() == 0


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_decode_verify_and_level_summary(spark, tables, request):
    d = request.getfixturevalue(tables)
    valid, invalid = stored_pixels(d)
    got = sorted(tuple(r) for r in jobs.decode_tile_store(spark, d).collect())
    want = sorted((z, x, y, i % 1201, i // 1201) for z, x, y, s in valid.values() for i in s)
    assert got == want
    _, report = maintenance.decode_tile_store(read_table(spark, d, "tile_store"))
    assert {r.tile_key for r in report.collect()} == invalid

    rows = store_rows(d)
    expected = {}
    for r in rows:
        a = valid_raster(r["payload"])
        if r["payload"] is None:
            status = "null_payload"
        elif a is None:
            status = "bad_payload"
        elif r["tile_key"] != f"{r['x']}-{r['y']}-{r['z']}":
            status = "bad_key"
        elif not a.any():
            status = "empty"
        else:
            status = "ok"
        expected[r["tile_key"]] = (r["z"], status, None if a is None else int(a.sum()))
    got = {r.tile_key: (r.z, r.status, r.n_pixels) for r in jobs.verify_tile_store(spark, d).collect()}
    assert got == expected

    levels = {}
    for r in rows:
        a = valid_raster(r["payload"])
        n, v, px, b, lo, hi = levels.get(r["z"], (0, 0, 0, 0, None, None))
        t = r["written_at"]
        levels[r["z"]] = (n + 1, v + (a is not None), px + (0 if a is None else int(a.sum())),
                          b + len(r["payload"] or b""), t if lo is None or t < lo else lo,
                          t if hi is None or t > hi else hi)
    got = {r.z: (r.n_tiles, r.n_valid, r.n_pixels, r.payload_bytes) for r in jobs.store_level_summary(spark, d).collect()}
    assert got == {z: v[:4] for z, v in levels.items()}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_check_pyramid_consistency(spark, tables, request):
    d = request.getfixturevalue(tables)
    valid, _ = stored_pixels(d)
    by_addr = {(z, x, y): s for z, x, y, s in valid.values()}
    expected = {}
    for key, (z, x, y, s) in valid.items():
        if z < 1:
            continue
        children = [(z - 1, 2 * x + i, 2 * y + j) for i in (0, 1) for j in (0, 1)]
        children = [c for c in children if c in by_addr]
        exp = set()
        for cz, cx, cy in children:
            for i in by_addr[(cz, cx, cy)]:
                gx, gy = (cx * 1201 + i % 1201) >> 1, (cy * 1201 + i // 1201) >> 1
                if gx // 1201 == x and gy // 1201 == y:
                    exp.add(gx % 1201 + (gy % 1201) * 1201)
        expected[key] = (z, len(children), len(s), len(exp), len(exp - s), len(s - exp), exp == s)
    got = {r.tile_key: (r.z, r.n_children, r.n_pixels, r.n_expected, r.n_missing, r.n_extra, r.consistent)
           for r in jobs.check_pyramid_consistency(spark, d).collect()}
    assert got == expected


def test_diff_tile_stores(spark, sf01):
    valid, invalid = stored_pixels(sf01)
    fresh = fresh_pixels(sf01)
    expected = {}
    for key in set(valid) | set(invalid) | set(fresh):
        if key in invalid:
            z = next(r["z"] for r in store_rows(sf01) if r["tile_key"] == key)
            expected[key] = (z, "unreadable", None, None)
        elif key not in valid:
            expected[key] = (fresh[key][0], "added", len(fresh[key][3]), 0)
        elif key not in fresh:
            expected[key] = (valid[key][0], "removed", 0, len(valid[key][3]))
        else:
            a, b = fresh[key][3], valid[key][3]
            expected[key] = (valid[key][0], "same" if a == b else "changed", len(a - b), len(b - a))
    got = {r.tile_key: (r.z, r.status, r.pixels_added, r.pixels_removed) for r in jobs.diff_tile_stores(spark, sf01).collect()}
    assert got == expected


def test_repair_tile_store(spark, sf01):
    valid, invalid = stored_pixels(sf01)
    fresh = fresh_pixels(sf01)
    expected = {}
    for r in store_rows(sf01):
        k = r["tile_key"]
        if k in valid:
            expected[k] = (r["z"], "kept", md5_of(valid[k][3]))
        elif k in fresh:
            expected[k] = (r["z"], "rebuilt", md5_of(fresh[k][3]))
        else:
            expected[k] = (r["z"], "dropped", None)
    got = {r.tile_key: (r.z, r.action, r.raster_md5) for r in jobs.repair_tile_store(spark, sf01).collect()}
    assert got == expected


def test_upsert_and_merge(spark, sf01):
    new = fresh_pixels(sf01, grid_sql("SELECT z, x, y, px, py FROM pixels", source=RECENT))
    rows = store_rows(sf01)
    expected = {k: (v[0], "new", md5_of(v[3])) for k, v in new.items()}
    for r in rows:
        if r["tile_key"] not in new:
            a = valid_raster(r["payload"])
            expected[r["tile_key"]] = (r["z"], "old", None if a is None else md5_of(a.nonzero()[0]))
    got = {r.tile_key: (r.z, r.origin, r.raster_md5) for r in jobs.upsert_tiles(spark, sf01).collect()}
    assert got == expected

    valid, _ = stored_pixels(sf01)
    expected = {}
    for r in rows:
        a = valid_raster(r["payload"])
        expected[r["tile_key"]] = (r["z"], None if a is None else int(a.sum()),
                                   None if a is None else md5_of(a.nonzero()[0]), False)
    for k, (z, x, y, s) in new.items():
        merged = s | (valid[k][3] if k in valid else set())
        expected[k] = (z, len(merged), md5_of(merged), True)
    got = {r.tile_key: (r.z, r.n_pixels, r.raster_md5, r.changed) for r in jobs.merge_points_into_store(spark, sf01).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_merge_preview_matches_model(spark, tables, request):
    d = request.getfixturevalue(tables)
    new = fresh_pixels(d, grid_sql("SELECT z, x, y, px, py FROM pixels", source=RECENT))
    valid, invalid = stored_pixels(d)
    expected = {}
    for k, (z, x, y, s) in new.items():
        state = "valid" if k in valid else "unreadable" if k in invalid else "missing"
        old = valid[k][3] if k in valid else set()
        expected[k] = (z, state, len(old), len(s - old), len(s | old))
    got = {r.tile_key: (r.z, r.stored, r.n_stored_pixels, r.n_new_pixels, r.n_pixels_after)
           for r in jobs.merge_preview(spark, d).collect()}
    assert got == expected
    assert {"valid", "missing"} <= {v[1] for v in expected.values()}


def test_resume_pyramid_from_level(spark, sf01):
    valid, _ = stored_pixels(sf01)
    level = {(x, y): s for z, x, y, s in valid.values() if z == 3}
    expected = {}
    for z in range(4, 9):
        nxt = {}
        for (x, y), s in level.items():
            for i in s:
                gx, gy = (x * 1201 + i % 1201) >> 1, (y * 1201 + i // 1201) >> 1
                nxt.setdefault((gx // 1201, gy // 1201), set()).add(gx % 1201 + (gy % 1201) * 1201)
        level = nxt
        for (x, y), s in level.items():
            expected[f"{x}-{y}-{z}"] = (z, x, y, len(s), md5_of(s))
    got = {r.tile_key: (r.z, r.x, r.y, r.n_pixels, r.raster_md5) for r in jobs.resume_pyramid_from_level(spark, sf01).collect()}
    assert got == expected


def test_resume_twice_leaves_store_unchanged(spark, sf01, workdir):
    store = read_table(spark, sf01, "tile_store")
    first, second = os.path.join(workdir, "one"), os.path.join(workdir, "two")
    maintenance.resume_pyramid_from_level(store, 3, first)
    once = S.read_tile_store(spark, first)
    maintenance.resume_pyramid_from_level(once.withColumn("z", F.col("z").cast("int")), 3, second)
    a = build.read_store_digests(spark, first).collect()
    b = build.read_store_digests(spark, second).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    kept = {r.tile_key for r in once.where("z <= 3").collect()}
    assert kept == {r["tile_key"] for r in store_rows(sf01) if r["z"] <= 3}


def test_export_cells_sorted(spark, sf01):
    cells = jobs.export_tile_cells(spark, sf01).collect()
    keys = [bytes(c.row_key) for c in cells]
    assert keys == sorted(keys)
    want = {r["tile_key"].encode(): r["payload"] for r in store_rows(sf01) if r["payload"] is not None}
    assert {bytes(c.row_key): bytes(c.value) for c in cells} == want
    assert all(bytes(c.family) == b"tile" and bytes(c.qualifier) == b"gps" for c in cells)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_store_tiles_in_bbox(spark, tables, request):
    d = request.getfixturevalue(tables)
    bounds = duck(d).sql(TILE_BOUNDS_SQL).fetchall()
    payload = {r["tile_key"]: r for r in store_rows(d)}
    expected = {}
    for key, z, lat_lo, lat_hi, lon_lo, lon_hi in bounds:
        if None in (lat_lo, lat_hi, lon_lo, lon_hi):
            continue
        if lat_lo <= 490000 and lat_hi >= 450000 and lon_lo <= 120000 and lon_hi >= 50000:
            r = payload[key]
            expected[key] = (z, r["x"], r["y"], valid_raster(r["payload"]) is not None)
    got = {r.tile_key: (r.z, r.x, r.y, r.valid) for r in jobs.store_tiles_in_bbox(spark, d).collect()}
    assert got == expected


def test_tile_bounds_example(spark):
    from tessera.operators.bounds import tile_bounds

    t = spark.createDataFrame([("180-91-0", 0, 180, 91)], "tile_key STRING, z INT, x INT, y INT")
    r = tile_bounds(t).collect()[0]
    assert (r.lat_min_e4, r.lat_max_e4, r.lon_min_e4, r.lon_max_e4) == (-9999, 0, 0, 9999)
