"""An archive of fixes laid out by base tile, for jobs that read one region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import assign_tiles, snap_points
from tessera.sources.store import check_target

FIX_COLUMNS = ["point_id", "upload_id", "lat_e7", "lon_e7", "recorded_at"]


def archive_points(points: DataFrame, path: str, mode: str = "error") -> None:
    """Write every fix once, with its base tile ``x, y``, ordered by tile.

    Files cover ranges of ``(x, y, point_id)``, so a filter on ``x`` and ``y``
    skips distant tiles by the files' statistics, and a tile that holds a large
    share of all fixes is spread over several files. A first pass over the
    coordinates fails on a point north of the grid before anything is written.
    """
    save_mode = check_target(points.sparkSession, path, mode)
    assign_tiles(snap_points(points.select("lat_e7", "lon_e7"))).agg(F.max("y")).collect()
    placed = points.select(*FIX_COLUMNS).dropDuplicates(["point_id"]).withColumns(
        {"lat_e4": G.snap("lat_e7"), "lon_e4": G.snap("lon_e7")}
    )
    order = ["x", "y", "point_id"]
    archive = assign_tiles(placed).select(*FIX_COLUMNS, "x", "y").repartitionByRange(*order).sortWithinPartitions(*order)
    archive.write.mode(save_mode).parquet(path)
