"""Uploads that follow the same routes, such as files sent again under a new id."""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import locate_pixels, snap_points
from tessera.plans.build import stage

#: Smallest similarity of a match, and the largest share of matches at that similarity that may be missed.
MIN_SIMILARITY = 0.5
MISSED = 0.001


def matching_uploads(
    points: DataFrame, min_similarity: float = MIN_SIMILARITY, missed: float = MISSED, tile_size: int = G.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Pairs of uploads whose base pixels overlap: ``upload_a < upload_b, n_common, similarity``.

    Similarity is the pixels in both uploads by the pixels in either. Candidates
    agree in one of several pairs of least hashes of their pixels, as two sets of
    pixels do the more often the more similar they are. There are as many pairs
    of hashes as ``missed`` asks for. Candidates are then compared exactly, so
    every row is a match.
    """
    located = locate_pixels(snap_points(points.select("upload_id", "lat_e7", "lon_e7")), tile_size)
    place = lambda tile, pixel, name: F.expr(G.global_sql(tile, pixel, tile_size)).alias(name)
    pixels = stage(located.select("upload_id", place("x", "px", "gx"), place("y", "py", "gy")).distinct())
    bands = ceil(log(missed) / log(1 - min_similarity**2)) if min_similarity < 1 else 1
    least = lambda i: F.min(F.xxhash64(F.lit(i), "gx", "gy"))
    keys = [F.struct(F.lit(i).alias("band"), least(2 * i).alias("h"), least(2 * i + 1).alias("k")) for i in range(bands)]
    signed = pixels.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"), F.array(*keys).alias("bands"))
    keyed = stage(signed.select("upload_id", "n", F.explode("bands").alias("key")))
    side = lambda s: keyed.select("key", F.col("upload_id").alias(f"upload_{s}"), F.col("n").alias(f"n_{s}"))
    # Sets of too different sizes cannot be similar enough.
    alike = F.least("n_a", "n_b") >= F.lit(min_similarity) * F.greatest("n_a", "n_b")
    candidates = side("a").join(side("b"), "key").where("upload_a < upload_b").where(alike).drop("key").distinct()
    of = lambda s: pixels.withColumnRenamed("upload_id", f"upload_{s}")
    common = candidates.join(of("a"), "upload_a").join(of("b"), ["upload_b", "gx", "gy"])
    counted = common.groupBy("upload_a", "upload_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_common"))
    similarity = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    found = counted.select("upload_a", "upload_b", "n_common", similarity.alias("similarity"))
    return found.where(F.col("similarity") >= min_similarity)
