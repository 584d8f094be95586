"""Built-in expressions over sparse rasters (``idx``: ascending set pixel indices).

A dense raster is rendered without leaving the JVM: each gap between set
indices becomes a run of ``00`` hex pairs followed by ``01``, the runs are
joined, the tail is padded and the hex text is decoded to bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.grid import DEFAULT_TILE_SIZE


def raster_bytes_sql(idx: str = "idx", tile_size: int = DEFAULT_TILE_SIZE) -> str:
    last = tile_size * tile_size - 1
    return (
        "unhex(concat("
        f"array_join(transform({idx}, (v, i) -> concat(repeat('00', v - IF(i = 0, -1, {idx}[i - 1]) - 1), '01')), ''), "
        f"repeat('00', {last} - coalesce(try_element_at({idx}, -1), -1))))"
    )


def raster_bytes(idx: str = "idx", tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    """Dense 0/1 raster (BINARY, tile_size^2 bytes) of a sorted index array column."""
    return F.expr(raster_bytes_sql(idx, tile_size))


def raster_md5(idx: str = "idx", tile_size: int = DEFAULT_TILE_SIZE) -> Column:
    """Lowercase hex MD5 of the dense raster of a sorted index array column."""
    return F.md5(raster_bytes(idx, tile_size))
