"""Grey-shade tiles as PNG images, in an Arrow-batched pandas UDF.

The module is pickled by value, so executors need only numpy and pandas.
"""

from __future__ import annotations

import hashlib
import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(shades: np.ndarray) -> bytes:
    """A square array of bytes as an 8-bit greyscale PNG."""
    size = len(shades)

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    rows = np.zeros((size, size + 1), np.uint8)  # each row starts with filter type 0
    rows[:, 1:] = shades
    header = struct.pack(">IIBBBBB", size, size, 8, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def shade_udf(size: int):
    """UDF: pixel indices and their shades (two ARRAY<INT>) -> struct(raster_md5, png)."""

    @F.pandas_udf("raster_md5 string, png binary")
    def shade(idx: pd.Series, value: pd.Series) -> pd.DataFrame:
        out = []
        for i, v in zip(idx, value):
            raster = np.zeros(size * size, np.uint8)
            raster[i] = v
            out.append((hashlib.md5(raster).hexdigest(), encode(raster.reshape(size, size))))
        return pd.DataFrame(out, columns=["raster_md5", "png"])

    return shade
