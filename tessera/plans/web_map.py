"""Grey-shade tiles in the Web Mercator grid that common map viewers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators.grid import distinct_snapped
from tessera.operators.raster import tile_partitions
from tessera.sources.store import check_target

TILE_SIZE = 256
#: Latitudes the square map covers, in 1e-4 degree, and longitudes from west to east.
MAP_LAT_E4 = (-850511, 850511)
MAP_LON_E4 = (-1800000, 1799999)


def web_map_pixels(points: DataFrame, max_zoom: int) -> DataFrame:
    """``zoom, x, y, i, n``: distinct snapped points on each pixel ``i = px + py * 256`` of every zoom.

    Points are placed and counted at the finest zoom only; a coarser pixel
    coordinate is the finer one shifted right. The counts are shuffled once
    more, by blocks that become one pixel ``max_zoom`` levels up, and summed
    inside each block.
    """
    side = TILE_SIZE << max_zoom
    on_map = distinct_snapped(points).where(F.col("lat_e4").between(*MAP_LAT_E4) & F.col("lon_e4").between(*MAP_LON_E4))
    phi = F.radians(F.col("lat_e4") / 10000)
    placed = on_map.select(
        F.expr(f"(lon_e4 + 1800000) * {side}L div 3600000").alias("gx"),
        F.floor((1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2 * side).alias("gy"),
    )
    finest = placed.groupBy("gx", "gy").agg(F.count("*").alias("n"))
    blocks = finest.withColumns({"bx": F.shiftright("gx", max_zoom), "by": F.shiftright("gy", max_zoom)}).repartition("bx", "by")
    levels = blocks.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda c: F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c)
    summed = levels.select("bx", "by", "zoom", up("gx"), up("gy"), "n").groupBy("bx", "by", "zoom", "gx", "gy").agg(F.sum("n").alias("n"))
    tile = lambda c: F.expr(f"int({c} div {TILE_SIZE})")
    return summed.select(
        "zoom", tile("gx").alias("x"), tile("gy").alias("y"),
        (F.col("gx") % TILE_SIZE + F.col("gy") % TILE_SIZE * TILE_SIZE).cast("int").alias("i"), "n",
    )


def build_web_map_tiles(points: DataFrame, path: str, max_zoom: int = 10, mode: str = "error") -> None:
    """Write one row per tile that holds a point: key, counts, digest of its shades, and its PNG image.

    A pixel's shade is the number of distinct snapped points on it, at most 255.
    """
    save_mode = check_target(points.sparkSession, path, mode)
    pixels = web_map_pixels(points, max_zoom).repartition(tile_partitions(points.sparkSession), "zoom", "x", "y")
    tiles = pixels.groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("n_points"), F.count("*").alias("n_pixels"),
        F.collect_list(F.struct("i", F.least("n", F.lit(255)).cast("int").alias("shade"))).alias("p"),
    )
    drawn = tiles.withColumn("image", png.shade_udf(TILE_SIZE)(F.col("p.i"), F.col("p.shade")))
    drawn.select(
        F.concat_ws("/", "zoom", "x", "y").alias("tile_key"), "zoom", "x", "y", "n_points", "n_pixels", "image.*"
    ).write.mode(save_mode).parquet(path)
