"""Streams: many micro-batches, restarts and a replayed batch give the batch results."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, spark_rows
from tessera.plans.oracle import BUILD_TILE_STORE_SQL
from tessera.sources.points import LINES_SCHEMA, POINTS_SCHEMA
from tessera.streaming import tiles as stream_tiles
from tessera.streaming.versions import compact_in_place, current_store


def _split(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the table as `parts` files in row order; returns the file paths."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _forget(commit: str) -> None:
    """Drop one commit record (and its checksum file) of a checkpoint this test made."""
    os.remove(commit)
    crc = os.path.join(os.path.dirname(commit), f".{os.path.basename(commit)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_points_stream_restarts_and_replay(spark, sf001, workdir):
    staging, source = os.path.join(workdir, "staging"), os.path.join(workdir, "source")
    files = _split(f"{sf001}/gps_points.parquet", staging, 5)
    os.makedirs(source)
    store, ckpt, feed = (os.path.join(workdir, n) for n in ("store", "ckpt", "feed"))

    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    stream_tiles.stream_points_to_tiles(_stream(spark, source, POINTS_SCHEMA), store, ckpt, feed).awaitTermination()
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    stream_tiles.stream_points_to_tiles(_stream(spark, source, POINTS_SCHEMA), store, ckpt, feed).awaitTermination()

    # Forget that the last batch was committed, as if the job stopped right after writing it.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) == 5
    _forget(commits[-1])
    stream_tiles.stream_points_to_tiles(_stream(spark, source, POINTS_SCHEMA), store, ckpt, feed).awaitTermination()

    con = duck(sf001)
    assert_same(stream_tiles.store_digests(spark, store), con, BUILD_TILE_STORE_SQL)
    changes = stream_tiles.read_change_feed(spark, feed).collect()
    assert {c.batch_id for c in changes} == set(range(5))
    assert all(c.n_pixels_after > c.n_pixels_before for c in changes)
    final = {r.tile_key for r in stream_tiles.store_digests(spark, store).collect()}
    assert {c.tile_key for c in changes} == final
    batches = {}
    for c in changes:
        batches.setdefault(c.tile_key, []).append(c.batch_id)
    history = {r.tile_key: (r.n_versions, r.first_batch, r.last_batch)
               for r in stream_tiles.store_history(spark, store).collect()}
    assert history == {k: (len(v), min(v), max(v)) for k, v in batches.items()}
    assert max(h[0] for h in history.values()) > 1
    compacted = os.path.join(workdir, "compacted")
    stream_tiles.compact_store(spark, store, compacted)
    from tessera.plans.build import read_store_digests

    assert_same(read_store_digests(spark, compacted), con, BUILD_TILE_STORE_SQL)


def test_points_stream_stops_on_north_point(spark, sf001, workdir):
    source = os.path.join(workdir, "source")
    _split(f"{sf001}/gps_points.parquet", source, 1)
    import pyarrow as pa

    # A made-up fix north of the grid, in a second file.
    bad = pa.table({"point_id": [1], "upload_id": [1], "lat_e7": [915000000], "lon_e7": [0],
                    "recorded_at": pa.array([None], pa.timestamp("us", tz="UTC"))})
    pq.write_table(bad, os.path.join(source, "part-999.parquet"))
    store, ckpt = os.path.join(workdir, "store"), os.path.join(workdir, "ckpt")
    query = stream_tiles.stream_points_to_tiles(_stream(spark, source, POINTS_SCHEMA), store, ckpt)
    with pytest.raises(Exception, match="north of the tile grid"):
        query.awaitTermination()
    assert os.path.exists(os.path.join(store, "batch=0"))
    assert not os.path.exists(os.path.join(store, "batch=1"))


def _names(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def test_compaction_under_a_running_stream(spark, sf001, workdir):
    staging, source = os.path.join(workdir, "staging"), os.path.join(workdir, "source")
    files = _split(f"{sf001}/gps_points.parquet", staging, 5)
    os.makedirs(source)
    store, ckpt, feed = (os.path.join(workdir, n) for n in ("store", "ckpt", "feed"))
    run = lambda **more: stream_tiles.stream_points_to_tiles(
        _stream(spark, source, POINTS_SCHEMA), store, ckpt, feed, **more).awaitTermination()

    for f in files[:3]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run(compact_every=2)
    assert _names(store) == ["_snapshots", "batch=2"] and _names(f"{store}/_snapshots") == ["upto=1"]

    # A compaction that stopped while it wrote its snapshot changes nothing for readers and batches.
    before = spark_rows(stream_tiles.store_digests(spark, store))
    current_store(spark, store).limit(3).write.partitionBy("z").parquet(f"{store}/_snapshots/upto=2")
    _forget(f"{store}/_snapshots/upto=2/_SUCCESS")
    assert spark_rows(stream_tiles.store_digests(spark, store)) == before
    for f in files[3:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run()

    # One that stopped before it removed what it replaced is completed by the next call.
    left = compact_in_place(spark, store, remove=False)
    assert {os.path.basename(p) for p in left} == {"batch=2", "batch=3", "batch=4", "upto=1", "upto=2"}
    con = duck(sf001)
    assert_same(stream_tiles.store_digests(spark, store), con, BUILD_TILE_STORE_SQL)
    # The broken snapshot was not written by this library in this process, so it is reported, not removed.
    assert [os.path.basename(p) for p in compact_in_place(spark, store)] == ["upto=2"]
    assert _names(store) == ["_snapshots"] and _names(f"{store}/_snapshots") == ["upto=2", "upto=4"]

    # The last batch comes again after the compaction, once with and once without its change feed.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    reported = spark_rows(stream_tiles.read_change_feed(spark, feed))
    _forget(commits[-1])
    run()
    assert spark_rows(stream_tiles.read_change_feed(spark, feed)) == reported
    _forget(commits[-1])
    _forget(os.path.join(feed, "batch=4", "_SUCCESS"))
    run()
    again = stream_tiles.read_change_feed(spark, feed).where("batch_id = 4").collect()
    assert {r[1] for r in reported if r[0] == 4} <= {r.tile_key for r in again}
    assert all(r.n_pixels_before is None and r.n_pixels_after > 0 for r in again)
    assert _names(store) == ["_snapshots"]
    assert_same(stream_tiles.store_digests(spark, store), con, BUILD_TILE_STORE_SQL)


def test_a_batch_reads_only_the_snapshot_and_later_batches(spark, workdir):
    store = os.path.join(workdir, "store")
    point = lambda i: spark.createDataFrame([(i * 10_000_000, 0)], "lat_e7 long, lon_e7 long")
    for i in range(4):
        stream_tiles.apply_points(point(i), i, store, max_zoom=1)
        if i == 2:
            compact_in_place(spark, store, remove=False)
    read = current_store(spark, store).inputFiles()
    assert read and not any("batch=0" in f or "batch=1" in f or "batch=2" in f for f in read if "_snapshots" not in f)
    assert {r.n_versions for r in stream_tiles.store_history(spark, store).where("z = 0").collect()} == {1, 2}
    assert compact_in_place(spark, os.path.join(workdir, "none")) == []
