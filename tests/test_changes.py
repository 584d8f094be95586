"""Coverage change and stale tiles, on small hand-built rows, against Python models."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import types as T

from tessera.plans import build, changes

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()), T.StructField("upload_id", T.LongType()),
    T.StructField("lat_e7", T.LongType()), T.StructField("lon_e7", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])
UPLOADS = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("uploaded_at", T.TimestampType())])
STORE = T.StructType([
    T.StructField("tile_key", T.StringType()), T.StructField("z", T.IntegerType()),
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("payload", T.BinaryType()), T.StructField("written_at", T.TimestampType()),
])


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


# Made-up fixes: two nearby places, one far away, west and south of the origin,
# a repeated row, a fix without a time and a fix of an upload nobody knows.
ROWS = [
    (1, 10, 455000000, 72000000, ts("2026-05-01")),
    (2, 11, 455000000, 72000000, ts("2026-08-01")),
    (3, 11, 455000000, 72000500, ts("2026-08-02")),
    (4, 10, 455001000, 72000000, ts("2026-06-30")),
    (4, 10, 455001000, 72000000, ts("2026-06-30")),
    (5, 12, -338000000, -705000000, ts("2026-05-15")),
    (6, 12, -338000000, -705000000, None),
    (7, 13, 123456789, -1799999999, ts("2026-09-30")),
    (8, 99, 455000000, 72000000, ts("2026-07-01")),
]

A = ("2026-04-01 00:00:00", "2026-07-01 00:00:00")
B = ("2026-07-01 00:00:00", "2026-10-01 00:00:00")


def _pixel_sets(spark, rows):
    """tile_key -> set of (px, py), from the pyramid of ``rows``."""
    if not rows:
        return {}
    df = spark.createDataFrame(rows, POINTS)
    out = defaultdict(set)
    for r in build.pyramid_pixels(df).collect():
        out[f"{r.x}-{r.y}-{r.z}"].add((r.px, r.py))
    return out


def _in(row, period):
    return row[4] is not None and ts(period[0]) <= row[4] < ts(period[1])


def test_coverage_change_matches_pixel_sets(spark):
    for a, b in [(A, B), (A, ("2026-06-01 00:00:00", "2026-10-01 00:00:00"))]:
        pa = _pixel_sets(spark, [r for r in ROWS if _in(r, a)])
        pb = _pixel_sets(spark, [r for r in ROWS if _in(r, b)])
        want = {}
        for key in set(pa) | set(pb):
            sa, sb = pa.get(key, set()), pb.get(key, set())
            status = ("new" if not sa else "gone" if not sb else "same" if sa == sb else "changed")
            want[key] = (int(key.split("-")[2]), len(sa), len(sb), len(sa & sb), status)
        got = changes.coverage_change(spark.createDataFrame(ROWS, POINTS), a, b).collect()
        assert {r.tile_key: (r.z, r.n_pixels_a, r.n_pixels_b, r.n_pixels_both, r.status) for r in got} == want
        assert len(got) == len(want)
        assert {"new", "gone", "same"} <= {w[4] for w in want.values()}


def test_stale_tiles_matches_upload_tiles(spark):
    uploads = [(10, ts("2026-05-02")), (11, ts("2026-08-03")), (12, ts("2026-05-16")), (13, ts("2026-10-01"))]
    arrived = dict(uploads)
    per_upload = {u: set(_pixel_sets(spark, [r for r in ROWS if r[1] == u])) for u in arrived}
    written = ts("2026-07-15")
    touched = sorted(set().union(*per_upload.values()))
    keys = touched[::2] + ["0-0-0"]
    store = [(k, int(k.split("-")[2]), int(k.split("-")[0]), int(k.split("-")[1]), None, written) for k in keys]
    store.append(store[0])
    got = changes.stale_tiles(
        spark.createDataFrame(store, STORE), spark.createDataFrame(ROWS, POINTS),
        spark.createDataFrame(uploads, UPLOADS),
    ).collect()
    want = {}
    for k in keys:
        by = [u for u, tiles in per_upload.items() if k in tiles]
        late = [u for u in by if arrived[u] > written]
        status = "unsupported" if not by else "stale" if late else "current"
        want[k] = (len(by), len(late), max((arrived[u] for u in by), default=None), status)
    assert len(got) == len(keys)
    assert {r.tile_key: (r.n_uploads, r.n_late_uploads, r.last_uploaded_at, r.status) for r in got} == want
    assert {"unsupported", "stale", "current"} <= {w[3] for w in want.values()}


def test_upload_new_tiles_breaks_arrival_ties_by_id(spark):
    # Made-up uploads: 21 and 20 arrive at the same instant, 22 later; all touch one place.
    rows = [(1, 21, 455000000, 72000000, None), (2, 20, 455000000, 72000000, None),
            (3, 22, 455000000, 72000000, None), (4, 22, -338000000, -705000000, None),
            (5, 77, 100000000, 100000000, None)]
    uploads = [(20, ts("2026-05-01")), (21, ts("2026-05-01")), (22, ts("2026-06-01"))]
    got = {(r.upload_id, r.z): (r.n_tiles, r.n_new_tiles) for r in changes.upload_new_tiles(
        spark.createDataFrame(rows, POINTS), spark.createDataFrame(uploads, UPLOADS)).collect()}
    far = set(_pixel_sets(spark, [rows[3]]))
    near = set(_pixel_sets(spark, [rows[0]]))
    for z in range(9):
        assert got[(20, z)] == (1, 1) and got[(21, z)] == (1, 0)
        level_far = {k for k in far if k.endswith(f"-{z}")}
        level_near = {k for k in near if k.endswith(f"-{z}")}
        assert got[(22, z)] == (len(level_far | level_near), len(level_far - level_near))
    assert all(u != 77 for u, _ in got)


def test_zoned_periods_hold_in_any_session_time_zone(spark):
    # Made-up fix at 02:00 UTC on the cutoff day, the evening before in New York.
    rows = [(1, 10, 455000000, 72000000, dt.datetime(2026, 7, 1, 2, 0, tzinfo=dt.timezone.utc))]
    a = ("2026-04-01 00:00:00Z", "2026-07-01 00:00:00Z")
    b = ("2026-07-01 00:00:00Z", "2026-10-01 00:00:00Z")
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set(key, zone)
            got = changes.coverage_change(spark.createDataFrame(rows, POINTS), a, b).collect()
            assert {(r.n_pixels_a, r.n_pixels_b, r.status) for r in got} == {(0, 1, "new")}, zone
    finally:
        spark.conf.set(key, before)
