"""Trips against a search over all pairs of fixes, in batches, from late fixes and after restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import numpy as np

from tessera.plans import trips
from tessera.sources.points import POINTS_SCHEMA
from tessera.streaming import trips as streaming

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "point_id long, upload_id long, lat_e7 long, lon_e7 long, recorded_at timestamp"


def snapped(value: int) -> int:
    return abs(value) // 1000 * (1 if value > 0 else -1)


def brute(rows) -> list[tuple]:
    """Rows of ``summarize_trips`` from comparing every fix with every other."""
    fixes = sorted({r for r in rows if r[4] is not None and (r[2], r[3]) != (0, 0)})
    left, found = set(range(len(fixes))), []
    upload, lat, lon = (np.array([f[i] for f in fixes]) for i in (1, 2, 3))
    time = np.array([round((f[4] - START) / timedelta(microseconds=1)) for f in fixes])
    while left:
        waiting, trip = [left.pop()], []
        while waiting:
            i = waiting.pop()
            trip.append(fixes[i])
            near = (upload == upload[i]) & (abs(time - time[i]) <= 60_000_000)
            near &= (abs(lat - lat[i]) <= 100_000) & (abs(lon - lon[i]) <= 100_000)
            new = left.intersection(np.flatnonzero(near).tolist())
            left -= new
            waiting += new
        first, last = min(trip, key=lambda f: (f[4], f[0])), min(trip, key=lambda f: (-(f[4] - START), f[0]))
        places = {(snapped(f[2]), snapped(f[3])) for f in trip}
        found.append((min(trip)[0], first[1], first[4], last[4], *first[2:4], *last[2:4], len(trip), len(places)))
    return sorted(found)


def made_up_fixes() -> list[tuple]:
    """Loggers that move through one another, steps of exactly the limits, a crowd in one cell, repeats and odd rows."""
    rng = np.random.default_rng(5)
    rows = []
    for logger in range(12):
        at = rng.integers(-300_000, 300_000, 2)
        second = float(rng.integers(0, 600))
        for _ in range(60):
            rows.append((logger % 2, *at.tolist(), second))
            at, second = at + rng.integers(-90_000, 90_000, 2), second + float(rng.choice([5, 30, 59.999999, 60, 60.000001]))
    rows += [(7, 100_000 * i, -100_000 * i, 60.0 * i) for i in range(40)]
    rows += [(8, 100_001 * i, 0, 60.0 * i) for i in range(1, 9)]
    rows += [(9, *rng.integers(0, 99_999, 2).tolist(), float(rng.integers(0, 59))) for _ in range(400)]
    rows += [(9, 150_000, 150_000, 100.0), (9, 0, 0, 30.0)]
    fixes = [(i * 7 % 2003, u, int(a), int(b), START + timedelta(seconds=s)) for i, (u, a, b, s) in enumerate(rows)]
    return fixes + fixes[::9] + [(5000, 7, 100_000, -100_000, None)]


def as_rows(found) -> list[tuple]:
    utc = lambda v: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
    return sorted(tuple(map(utc, r)) for r in found.collect())


def test_trips_equal_a_search_over_all_pairs(spark):
    rows = made_up_fixes()
    fixes = trips.usable_fixes(spark.createDataFrame(rows, SCHEMA)).dropDuplicates(["point_id"])
    found = as_rows(trips.summarize_trips(trips.assign_trips(fixes)))
    assert found == brute(rows)
    assert len(found) > 20 and max(r[8] for r in found) > 100


def test_corners_keep_the_extremes_of_every_direction():
    places = np.random.default_rng(3).integers(0, 40, (3000, 3))
    corners = places[trips.corner_rows(places)]
    assert len(corners) < 300
    for signs in [(1, 1, 1), (1, -1, 1), (-1, -1, 0), (0, 1, -1), (0, 0, 1)]:
        turned, kept = places * signs, corners * signs
        assert all((kept >= p).all(axis=1).any() for p in turned)


def test_stream_joins_trips_by_late_fixes_and_survives_restarts(spark, workdir):
    rows = made_up_fixes()
    order = np.random.default_rng(1).permutation(len(rows))
    source, state, progress = (os.path.join(workdir, n) for n in ("source", "trips", "progress"))
    parts = [[rows[i] for i in part] for part in np.array_split(order, 3)]

    def run():
        stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        streaming.stream_trips(stream, state, progress).awaitTermination()
        return as_rows(streaming.current_trips(spark, state).drop("batch"))

    seen = []
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        seen += part
        assert run() == brute(seen)
    # The last batch runs again, as after a stop before it was committed.
    streaming.apply_fixes(spark.createDataFrame(parts[-1], SCHEMA), 2, state)
    assert as_rows(streaming.current_trips(spark, state).drop("batch")) == brute(rows)


def test_no_fixes_no_trips(spark, workdir):
    empty = spark.createDataFrame([], SCHEMA)
    assert trips.summarize_trips(trips.assign_trips(empty)).count() == 0
    streaming.apply_fixes(empty, 0, workdir)
    assert streaming.current_trips(spark, workdir).count() == 0
