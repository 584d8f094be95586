"""Connected areas of the map, followed across tile borders.

Each tile labels its own areas. Only pixels on tile borders are then matched
with their neighbours, which links the areas of adjacent tiles, and the parts
that chains of links connect add up to one area.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.operators.grid import located_points
from tessera.operators.pyramid import density_pyramid
from tessera.operators.raster import point_partitions
from tessera.plans.build import stage
from tessera.plans.components import connected_components

_PART = (
    "x int, y int, part long, first_gy long, first_gx long, min_gx long, max_gx long, max_gy long, "
    "n_pixels long, n_points long, border array<struct<gx:long,gy:long>>"
)


def label_pixels(index: np.ndarray, tile_size: int) -> np.ndarray:
    """For each pixel of an ascending row-major index, the position of the first pixel of its 8-connected area."""
    width = tile_size + 2
    place = index // tile_size * width + index % tile_size + 1
    at = np.full(width * (tile_size + 1), -1, np.int64)
    at[place] = np.arange(len(index))
    links = []
    for step in (1, width - 1, width, width + 1):
        near = at[place + step]
        links.append(np.stack([np.flatnonzero(near >= 0), near[near >= 0]]))
    one, other = np.concatenate(links, axis=1)
    label = np.arange(len(index))
    while len(one):
        # Areas that touch take the smaller label; then every pixel looks up the label of its label.
        np.minimum.at(label, np.maximum(label[one], label[other]), np.minimum(label[one], label[other]))
        while (label[label] != label).any():
            label = label[label]
        apart = label[one] != label[other]
        one, other = one[apart], other[apart]
    return label


def _parts_of_tile(tile_size: int):
    """Function that turns the pixels ``x, y, px, py, n`` of one tile into its areas."""

    def parts(key: tuple, pixels: pa.Table) -> pa.Table:
        x, y = key[0].as_py(), key[1].as_py()
        index = pixels["py"].to_numpy().astype(np.int64) * tile_size + pixels["px"].to_numpy()
        order = np.argsort(index)
        index, n = index[order], pixels["n"].to_numpy()[order]
        label = label_pixels(index, tile_size)
        by_area = np.argsort(label, kind="stable")
        firsts, starts = np.unique(label[by_area], return_index=True)
        gx, gy = x * tile_size + index % tile_size, y * tile_size + index // tile_size
        over = lambda f, values: f.reduceat(values[by_area], starts)
        inside = lambda p: (p > 0) & (p < tile_size - 1)
        edge = by_area[~(inside(index % tile_size) & inside(index // tile_size))[by_area]]
        ends = np.searchsorted(label[edge], firsts, side="right")
        border = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(gx[edge]), pa.array(gy[edge])], ["gx", "gy"]),
        )
        count = len(firsts)
        columns = {
            "x": pa.array(np.full(count, x), pa.int32()), "y": pa.array(np.full(count, y), pa.int32()),
            "part": (gy[firsts] << 32) + gx[firsts], "first_gy": gy[firsts], "first_gx": gx[firsts],
            "min_gx": over(np.minimum, gx), "max_gx": over(np.maximum, gx), "max_gy": over(np.maximum, gy),
            "n_pixels": over(np.add, np.ones(len(index), np.int64)), "n_points": over(np.add, n), "border": border,
        }
        return pa.table(columns)

    return parts


def _touching(parts: DataFrame, tile_size: int) -> DataFrame:
    """Links ``a, b`` between areas of adjacent tiles: border pixels are matched to the right and downwards."""
    pixels = parts.select("part", F.explode("border").alias("p")).select("part", "p.gx", "p.gy")
    right = F.when(F.col("gx") % tile_size == tile_size - 1, F.expr("array((1, -1), (1, 0), (1, 1))"))
    down = F.when(F.col("gy") % tile_size == tile_size - 1, F.expr("array((-1, 1), (0, 1), (1, 1))"))
    none = F.expr("filter(array((1, 1)), s -> false)")
    steps = F.explode(F.concat(F.coalesce(right, none), F.coalesce(down, none)))
    reach = pixels.select(F.col("part").alias("a"), "gx", "gy", steps.alias("s")).select(
        "a", (F.col("gx") + F.col("s.col1")).alias("gx"), (F.col("gy") + F.col("s.col2")).alias("gy")
    )
    return reach.join(pixels.withColumnRenamed("part", "b"), ["gx", "gy"]).select("a", "b")


def coverage_areas(points: DataFrame, level: int = 1, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """Every connected area of the set pixels of one pyramid level; a lone pixel is an area.

    Pixels touch if both global coordinates differ by at most one. Per area:
    its first pixel by row, then column (``first_gy, first_gx``), its extent, and
    its pixels, tiles and distinct snapped points. A tile is labelled as a
    whole, so a task holds at most ``tile_size ** 2`` pixels.
    """
    pixels = density_pyramid(located_points(points, tile_size), level, tile_size, point_partitions(points)).where(F.col("z") == level)
    parts = stage(pixels.select("x", "y", "px", "py", "n").groupBy("x", "y").applyInArrow(_parts_of_tile(tile_size), _PART))
    roots = connected_components(_touching(parts, tile_size))
    whole = parts.drop("border").join(roots.withColumnRenamed("node", "part"), "part", "left")
    first = F.min(F.struct("first_gy", "first_gx"))
    # An area lies in few tiles more often than not, so its parts are counted per tile before tiles are.
    return whole.groupBy(F.coalesce("root", "part").alias("area")).agg(
        first.alias("first"), F.min("min_gx").alias("min_gx"), F.max("max_gx").alias("max_gx"), F.max("max_gy").alias("max_gy"),
        F.sum("n_pixels").alias("n_pixels"), F.countDistinct("x", "y").alias("n_tiles"), F.sum("n_points").alias("n_points"),
    ).select("first.first_gy", "first.first_gx", "min_gx", "max_gx", "max_gy", "n_pixels", "n_tiles", "n_points")
