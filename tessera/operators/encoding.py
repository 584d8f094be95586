"""Tile encoding operators: zlib payloads in, zlib payloads out.

Compression renders each tile from its sparse ``idx`` inside the UDF, so only
indices cross into Python; decoding returns indices, never dense rasters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import codec
from tessera.functions import grid as G
from tessera.operators.raster import spread_tiles


def compress_tiles(tiles: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Replace ``idx`` by ``payload``, the zlib stream (default level) of the dense raster."""
    rest = [c for c in tiles.columns if c != "idx"]
    return tiles.select(*rest, codec.compress(F.col("idx"), tile_size).alias("payload"))


def inspect_payloads(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Add ``status`` (null_payload, bad_payload, valid), ``n_pixels`` and ``raster_md5``."""
    info = codec.payload_info(F.col("payload"), tile_size)
    return spread_tiles(store).withColumn("_info", info).select(
        *store.columns, "_info.status", "_info.n_pixels", "_info.raster_md5"
    )


def decode_tiles(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Add ``idx``, the sorted set pixel indices of each payload; null when it does not decode."""
    return spread_tiles(store).withColumn("idx", codec.payload_pixels(F.col("payload"), tile_size))


def invalid_payloads(store: DataFrame, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """``tile_key, reason`` for every row whose payload is null or is not a valid raster."""
    checked = inspect_payloads(store.select("tile_key", "payload"), tile_size)
    return checked.where(F.col("status") != codec.VALID).select(
        "tile_key", F.col("status").alias("reason")
    )
