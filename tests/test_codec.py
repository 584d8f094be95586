"""Rendering, compressing and decoding rasters."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from brute import md5_of, valid_raster
from tessera.functions import codec
from tessera.functions.raster import raster_bytes
from tessera.operators.encoding import compress_tiles, decode_tiles, inspect_payloads
from tessera.operators.raster import render_tiles, tile_digests

KNOWN = [([0], "45a2b365b8f2277de62e6c03fc614562"),
         ([0, 1200, 1201, 1442400], "7bda3d785edc8836902ef684f3c0ecfa")]


def _tiles(spark, idx_lists):
    rows = [(0, i, 0, idx) for i, idx in enumerate(idx_lists)]
    return spark.createDataFrame(rows, "z INT, x INT, y INT, idx ARRAY<INT>")


def test_known_raster_digests_builtin_and_udf(spark):
    tiles = _tiles(spark, [k[0] for k in KNOWN])
    builtin = render_tiles(tiles).select("x", F.md5("raster").alias("m"), F.length("raster").alias("n"))
    got = {r.x: (r.m, r.n) for r in builtin.collect()}
    assert got == {i: (k[1], 1442401) for i, k in enumerate(KNOWN)}
    udf = {r.x: r.raster_md5 for r in tile_digests(tiles).collect()}
    assert udf == {i: k[1] for i, k in enumerate(KNOWN)}


def test_builtin_render_handles_full_and_last_pixel(spark):
    tiles = _tiles(spark, [[1442400], list(range(0, 1442401, 997))])
    got = {r.x: r.m for r in render_tiles(tiles).select("x", F.md5("raster").alias("m")).collect()}
    assert got == {0: md5_of([1442400]), 1: md5_of(range(0, 1442401, 997))}


def test_compress_round_trip(spark):
    lists = [[0], [5, 77, 1201 * 600 + 600, 1442400], list(range(1000, 3000))]
    payloads = compress_tiles(_tiles(spark, lists)).orderBy("x").collect()
    for row, idx in zip(payloads, lists):
        assert row.payload[:2] == b"\x78\x9c"
        raster = valid_raster(row.payload)
        assert raster is not None and sorted(raster.nonzero()[0].tolist()) == idx
    decoded = decode_tiles(compress_tiles(_tiles(spark, lists))).orderBy("x").collect()
    assert [list(r.idx) for r in decoded] == lists


def _payload_rows(spark):
    good = zlib.compress(bytes(1442401))
    ones = bytearray(1442401)
    ones[3] = ones[9] = 1
    # Made-up broken payloads for the test: truncated stream, wrong length, byte value 2, garbage.
    twos = bytearray(1442401)
    twos[0] = 2
    rows = [("null", None), ("empty", good), ("two", zlib.compress(bytes(ones))),
            ("truncated", zlib.compress(bytes(ones))[:-7]), ("short", zlib.compress(bytes(100))),
            ("long", zlib.compress(bytes(1442402))), ("bytetwo", zlib.compress(bytes(twos))),
            ("garbage", b"not a zlib stream")]
    return spark.createDataFrame(rows, "tile_key STRING, payload BINARY")


def test_payload_checks(spark):
    got = {r.tile_key: (r.status, r.n_pixels) for r in inspect_payloads(_payload_rows(spark)).collect()}
    assert got == {
        "null": (codec.NULL_PAYLOAD, None), "empty": (codec.VALID, 0), "two": (codec.VALID, 2),
        "truncated": (codec.BAD_PAYLOAD, None), "short": (codec.BAD_PAYLOAD, None),
        "long": (codec.BAD_PAYLOAD, None), "bytetwo": (codec.BAD_PAYLOAD, None),
        "garbage": (codec.BAD_PAYLOAD, None),
    }
    md5 = {r.tile_key: r.raster_md5 for r in inspect_payloads(_payload_rows(spark)).collect()}
    assert md5["two"] == md5_of([3, 9]) and md5["empty"] == hashlib.md5(bytes(1442401)).hexdigest()


@pytest.mark.parametrize("tile_size", [257, 1201])
def test_custom_tile_size_round_trip(spark, tile_size):
    last = tile_size * tile_size - 1
    tiles = _tiles(spark, [[0, last]])
    payload = compress_tiles(tiles, tile_size).collect()[0].payload
    assert len(zlib.decompress(payload)) == tile_size * tile_size
    assert list(decode_tiles(compress_tiles(tiles, tile_size), tile_size).collect()[0].idx) == [0, last]
