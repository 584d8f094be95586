"""zlib codec of tile rasters, as Arrow-batched pandas UDFs.

A raster is ``tile_size * tile_size`` bytes, row-major, each 0 or 1. Spark has
no zlib SQL function, so these are the only Python that runs on executors. Each
call renders or inflates one tile at a time, so a batch never holds more than
one dense raster; sparse pixel indices are what crosses the Arrow boundary.

The module is pickled by value, so executors need only numpy, pandas and zlib,
not this package.
"""

from __future__ import annotations

import hashlib
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payload states, in the order they are checked.
NULL_PAYLOAD = "null_payload"
BAD_PAYLOAD = "bad_payload"
VALID = "valid"

PAYLOAD_INFO = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("n_pixels", T.LongType()),
        T.StructField("raster_md5", T.StringType()),
    ]
)


class Canvas:
    """One zeroed raster reused for every tile of a batch.

    A tile is drawn by setting its pixels, used while drawn, then cleared by
    resetting the same pixels. Reusing the buffer avoids allocating and
    copying a fresh ``tile_size * tile_size`` array per tile, which costs as
    much as compressing it.
    """

    def __init__(self, tile_size: int):
        self.raster = np.zeros(tile_size * tile_size, dtype=np.uint8)

    def apply(self, idx, fn):
        """``fn(raster)`` with the pixels ``idx`` set; the raster is clear again afterwards."""
        pos = None if idx is None or not len(idx) else np.asarray(idx, dtype=np.int64)
        if pos is None:
            return fn(self.raster)
        self.raster[pos] = 1
        try:
            return fn(self.raster)
        finally:
            self.raster[pos] = 0


def set_pixels(raster: np.ndarray, n_set: int) -> np.ndarray:
    """Ascending indices (int32) of the nonzero bytes of a raster with ``n_set`` of them.

    Sparse rasters are scanned eight bytes at a time and only the nonzero
    words are expanded, which is several times faster than a byte scan.
    """
    whole = len(raster) // 8 * 8
    if n_set * 64 > len(raster) or whole == 0:
        return np.flatnonzero(raster).astype(np.int32)
    hit = np.flatnonzero(raster[:whole].view(np.uint64))
    row, col = np.nonzero(raster[:whole].reshape(-1, 8)[hit])
    head = hit[row] * 8 + col
    tail = np.flatnonzero(raster[whole:]) + whole
    return np.concatenate([head, tail]).astype(np.int32)


def inflate(payload, tile_size: int):
    """Inflated raster as a uint8 array, or None if the payload is not a valid raster.

    Valid means: a complete zlib stream that inflates to exactly
    ``tile_size * tile_size`` bytes, each 0 or 1. Output is capped one byte past
    the expected size, so a hostile stream cannot exhaust memory.
    """
    size = tile_size * tile_size
    try:
        inflater = zlib.decompressobj()
        data = inflater.decompress(bytes(payload), size + 1)
    except zlib.error:
        return None
    if not inflater.eof or len(data) != size:
        return None
    raster = np.frombuffer(data, dtype=np.uint8)
    if raster.max() > 1:
        return None
    return raster


def compress_udf(tile_size: int):
    """UDF: set pixel indices (ARRAY<INT>) -> zlib stream of the dense raster (BINARY)."""

    @F.pandas_udf(T.BinaryType())
    def compress_raster(idx: pd.Series) -> pd.Series:
        canvas = Canvas(tile_size)
        return pd.Series([canvas.apply(v, zlib.compress) for v in idx], dtype=object)

    return compress_raster


def payload_info_udf(tile_size: int, with_idx: bool = False):
    """UDF: payload (BINARY) -> struct(status, n_pixels, raster_md5[, idx]).

    status is ``null_payload``, ``bad_payload`` or ``valid``; the other fields
    are null unless the payload is valid. ``idx`` holds the ascending set pixel
    indices, so a store can be checked and decoded with one inflate per tile.
    """
    schema = PAYLOAD_INFO
    if with_idx:
        schema = T.StructType(PAYLOAD_INFO.fields + [T.StructField("idx", T.ArrayType(T.IntegerType()))])

    @F.pandas_udf(schema)
    def payload_info(payload: pd.Series) -> pd.DataFrame:
        status, n_pixels, md5, idx = [], [], [], []
        for p in payload:
            raster = None if p is None else inflate(p, tile_size)
            if raster is None:
                status.append(NULL_PAYLOAD if p is None else BAD_PAYLOAD)
                n_pixels.append(None)
                md5.append(None)
                idx.append(None)
                continue
            n_set = int(np.count_nonzero(raster))
            status.append(VALID)
            n_pixels.append(n_set)
            md5.append(hashlib.md5(raster).hexdigest())
            idx.append(set_pixels(raster, n_set) if with_idx else None)
        out = {
            "status": pd.Series(status, dtype=object),
            "n_pixels": pd.Series(n_pixels, dtype="Int64"),
            "raster_md5": pd.Series(md5, dtype=object),
        }
        if with_idx:
            out["idx"] = pd.Series(idx, dtype=object)
        return pd.DataFrame(out)

    return payload_info


def payload_pixels_udf(tile_size: int):
    """UDF: payload (BINARY) -> ascending set pixel indices (ARRAY<INT>), null if invalid."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def payload_pixels(payload: pd.Series) -> pd.Series:
        out = []
        for p in payload:
            raster = None if p is None else inflate(p, tile_size)
            out.append(None if raster is None else set_pixels(raster, int(np.count_nonzero(raster))))
        return pd.Series(out, dtype=object)

    return payload_pixels


def raster_md5_udf(tile_size: int):
    """UDF: set pixel indices (ARRAY<INT>) -> lowercase hex MD5 of the dense raster."""

    @F.pandas_udf(T.StringType())
    def raster_md5(idx: pd.Series) -> pd.Series:
        canvas = Canvas(tile_size)
        return pd.Series([canvas.apply(v, lambda r: hashlib.md5(r).hexdigest()) for v in idx], dtype=object)

    return raster_md5


def compress(idx: Column, tile_size: int) -> Column:
    return compress_udf(tile_size)(idx)


def payload_info(payload: Column, tile_size: int) -> Column:
    return payload_info_udf(tile_size)(payload)


def payload_pixels(payload: Column, tile_size: int) -> Column:
    return payload_pixels_udf(tile_size)(payload)
