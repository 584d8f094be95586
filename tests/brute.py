"""Brute-force Python models of stored tiles, for checking store jobs on small tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from compare import duck
from tessera.plans.oracle import BUILD_PYRAMID_SQL

SIZE = 1201 * 1201


def valid_raster(payload):
    """The inflated raster (uint8 array) or None when the payload is not a valid raster."""
    if payload is None:
        return None
    d = zlib.decompressobj()
    try:
        data = d.decompress(payload)
    except zlib.error:
        return None
    if not d.eof or len(data) != SIZE:
        return None
    a = np.frombuffer(data, dtype=np.uint8)
    return None if (a > 1).any() else a


def md5_of(idx) -> str:
    a = np.zeros(SIZE, dtype=np.uint8)
    a[sorted(idx)] = 1
    return hashlib.md5(a.tobytes()).hexdigest()


def store_rows(tables_dir: str):
    return pq.read_table(f"{tables_dir}/tile_store.parquet").to_pylist()


def stored_pixels(tables_dir: str):
    """tile_key -> (z, x, y, set of idx) for valid stored rows; and the invalid keys."""
    valid, invalid = {}, set()
    for r in store_rows(tables_dir):
        a = valid_raster(r["payload"])
        if a is None:
            invalid.add(r["tile_key"])
        else:
            valid[r["tile_key"]] = (r["z"], r["x"], r["y"], set(np.flatnonzero(a).tolist()))
    return valid, invalid


def fresh_pixels(tables_dir: str, sql: str = BUILD_PYRAMID_SQL):
    """tile_key -> (z, x, y, set of idx) of the pyramid of a point selection."""
    tiles = defaultdict(set)
    addr = {}
    for z, x, y, px, py in duck(tables_dir).sql(sql).fetchall():
        key = f"{x}-{y}-{z}"
        tiles[key].add(px + py * 1201)
        addr[key] = (z, x, y)
    return {k: (*addr[k], v) for k, v in tiles.items()}
