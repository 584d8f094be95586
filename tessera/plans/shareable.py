"""A map fit for publishing, which never shows where a single upload went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import locate_pixels, snap_points
from tessera.operators.raster import point_partitions
from tessera.plans.build import stage

#: Different uploads that must share a pixel before it is shown.
MIN_UPLOADS = 3


def shareable_pixels(
    points: DataFrame, min_uploads: int = MIN_UPLOADS,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Pixels ``z, x, y, px, py`` that at least ``min_uploads`` uploads share, with the fixes shown there.

    Every fix is shown once, at the finest level where enough uploads share its
    pixel with it. Fixes that a finer level shows do not count at coarser ones,
    so no difference between levels gives an upload away. What too few uploads
    share even at the coarsest level is withheld. Each ``point_id`` counts once.
    """
    # Most fixes come once, so they are dealt to enough tasks before any is held.
    fixes = points.select("point_id", "upload_id", "lat_e7", "lon_e7").repartition(point_partitions(points), "point_id")
    once = fixes.dropDuplicates(["point_id"])
    pixel = lambda tile, px, name: F.expr(G.global_sql(tile, px, tile_size)).alias(name)
    left = locate_pixels(snap_points(once), tile_size).groupBy(pixel("x", "px", "gx"), pixel("y", "py", "gy"), "upload_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    shown = []
    for z in range(max_zoom + 1):
        # Rows are fixes per pixel and upload: a pixel not shown has fewer than min_uploads of them.
        left = stage(left)
        shared = stage(
            left.groupBy("gx", "gy").agg(F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_uploads"))
            .where(F.col("n_uploads") >= min_uploads)
        )
        shown.append(shared.withColumn("z", F.lit(z)))
        up = lambda c: F.shiftright(c, 1).alias(c)
        left = left.join(shared, ["gx", "gy"], "left_anti").groupBy(up("gx"), up("gy"), "upload_id").agg(F.sum("n").alias("n"))
    part = lambda c, sign, name: F.expr(f"CAST({c} {sign} {tile_size} AS INT)").alias(name)
    return reduce(DataFrame.unionByName, shown).select(
        "z", part("gx", "div", "x"), part("gy", "div", "y"), part("gx", "%", "px"), part("gy", "%", "py"),
        "n_points", "n_uploads",
    )
