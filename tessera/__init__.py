"""tessera: GPS points to multi-resolution map tiles, as Spark DataFrame jobs.

Points are snapped to a 1e-4 degree lattice, placed on one-degree base tiles of
``tile_size`` x ``tile_size`` yes/no pixels, rolled up into ``max_zoom`` coarser
levels by 2 x 2 OR, and stored as zlib rasters keyed ``x-y-z`` in a key-sorted
Parquet table with one folder per level.

Rasters are held as rows of set pixels, so nearly all work runs as built-in
Spark SQL expressions; only zlib (de)compression runs in Arrow-batched Python.
"""

from tessera.functions.grid import DEFAULT_MAX_ZOOM, DEFAULT_TILE_SIZE

__all__ = ["DEFAULT_MAX_ZOOM", "DEFAULT_TILE_SIZE"]
