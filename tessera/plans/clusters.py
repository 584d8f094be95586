"""Groups of points that chains of small steps connect, however long the chains.

The map is cut into large blocks. A block also gets the points up to one step
beyond its upper borders, so any two near points meet in some block. Each task
connects the points of its blocks by itself. Only points that lie in several
blocks are compared across tasks: they tie the parts of one group together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.raster import point_partitions
from tessera.plans.components import connected_components
from tessera.session import scratch_path

#: Points of a cell that are compared as they are, without thinning them out.
FEW = 16
#: Pairs of points that are compared at once.
PAIRS = 2_000_000
# Where a row stands: inside its block, in it and in others too, or beyond its border.
_INSIDE, _SHARED, _BEYOND = 0, 1, 2


def connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of the nodes 0 to n - 1 reaches over the links ``a, b``."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root


def _near_cells(
    a: np.ndarray, b: np.ndarray, first: np.ndarray, size: np.ndarray, places: np.ndarray, near: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Which of the pairs of cells ``a, b`` hold two near points; a cell's points are ``size`` rows from ``first`` on."""
    pairs = size[a] * size[b]
    ends, found = np.cumsum(pairs), np.zeros(len(a), bool)
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        some = np.repeat(np.arange(start, stop), pairs[start:stop])
        place = np.arange(len(some)) - (ends - pairs)[some] + done
        p, q = first[a[some]] + place // size[b[some]], first[b[some]] + place % size[b[some]]
        found[some[near(np.abs(places[p] - places[q]))]] = True
        start = stop
    return found


def group_points(
    block: np.ndarray, places: np.ndarray, side: np.ndarray, reach: int, near: Callable[[np.ndarray], np.ndarray],
    thin: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Number of the group of each point, of which only those of one block can be near.

    ``places`` count from the block's corner. Points within a cell of ``side``
    are always near, and no two near points are more than ``reach`` cells apart.
    """
    cells = places // side + reach
    widths = cells.max(axis=0) + reach + 1
    strides = np.append(np.cumprod(widths[:0:-1])[::-1], 1)
    number = block * np.prod(widths) + cells @ strides
    order = np.argsort(number, kind="stable")
    known, first, size = np.unique(number[order], return_index=True, return_counts=True)
    cell = np.empty(len(order), np.int64)
    cell[order] = np.repeat(np.arange(len(known)), size)
    if thin is not None:
        kept = order.copy()
        for i in np.flatnonzero(size > FEW):
            rows = order[first[i]: first[i] + size[i]]
            corners = rows[thin(places[rows] - places[rows[0]])]
            kept[first[i]: first[i] + len(corners)], size[i] = corners, len(corners)
        order = kept
    steps = np.stack(np.meshgrid(*[np.arange(-reach, reach + 1)] * places.shape[1], indexing="ij"), -1).reshape(-1, places.shape[1])
    links, sorted_places = [], places[order]
    # The other half of the steps sees the same pairs from the other side.
    for step in steps[len(steps) // 2 + 1:]:
        wanted = known + step @ strides
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        a = np.flatnonzero(known[at] == wanted)
        linked = _near_cells(a, at[a], first, size, sorted_places, near)
        links.append(np.stack([a[linked], at[a[linked]]]))
    return connect(len(known), *np.concatenate(links, axis=1))[cell]


def near_groups(
    points: DataFrame, key: str, radius: dict[str, int], cells: dict[str, int], apart: str | None = None,
    disc: bool = False, thin: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Add ``group``, the smallest ``key`` of all points that a point reaches in small steps.

    ``points`` is a staged table with a distinct integer ``key``. Two points are
    near if they differ by at most ``radius`` in each of its columns, or with
    ``disc`` by that distance in all; with ``apart`` only if they share its value.
    A block is as many cells wide as ``cells`` says. ``thin`` picks the points of
    a crowded cell that can have near points outside it.
    """
    names, steps = list(radius), np.array(list(radius.values()))
    side = np.array([isqrt(r * r // 2) + 1 for r in steps.tolist()]) if disc else steps + 1
    reach = int(max((steps - 1) // side + 1))
    widths = side * np.array([cells[c] for c in names])
    near = (lambda d: (d * d).sum(axis=1) <= steps[0] ** 2) if disc else (lambda d: (d <= steps).all(axis=1))
    value = {c: f"unix_micros({c})" if points.schema[c].dataType.typeName() == "timestamp" else c for c in names}
    below = lambda v, size: f"(({v} - pmod({v}, {size}L)) div {size}L)"
    spread, blocks = points, [f"_{c}" for c in names]
    for c, r, width in zip(names, steps, widths):
        lowest = below(f"({value[c]} - {r}L)", width)
        spread = spread.withColumn(f"_{c}", F.explode(F.expr(f"sequence({lowest}, {below(value[c], width)})")))
    same = [apart] if apart else []

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        rows = pa.Table.from_batches(filled)
        column = lambda c: rows[c].cast(pa.int64()).to_numpy()
        at = np.stack([column(c) for c in blocks], axis=1)
        of = np.stack([*map(column, same), *at.T])
        order = np.lexsort(of)
        block = np.empty(len(order), np.int64)
        block[order] = np.append(0, (np.diff(of[:, order]) != 0).any(axis=0).cumsum())
        places = np.stack([column(c) for c in names], axis=1) - at * widths
        found = group_points(block, places, side, reach, near, thin)
        keys = column(key)
        smallest = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(smallest, found, keys)
        # A point less than a step above a lower border is also in the block below.
        where = np.where((places >= widths).any(axis=1), _BEYOND, np.where((places < steps).any(axis=1), _SHARED, _INSIDE))
        tied = np.zeros(len(keys), bool)
        tied[found[where != _INSIDE]] = True
        yield from (
            rows.drop_columns(blocks).append_column("group", pa.array(smallest[found]))
            .append_column("where", pa.array(where.astype(np.int8))).append_column("tied", pa.array(tied[found])).to_batches(100_000)
        )

    schema = spread.drop(*blocks).schema.add("group", "long").add("where", "byte").add("tied", "boolean")
    path = scratch_path(points.sparkSession, "groups")
    tasks = point_partitions(points)
    spread.repartition(tasks, *same, *blocks).mapInArrow(group, schema).write.parquet(path)
    parts = points.sparkSession.read.schema(schema).parquet(path)
    roots = connected_components(parts.where(F.col("where") != _INSIDE).select(F.col("group").alias("a"), F.col(key).alias("b")))
    whole = roots.join(roots.groupBy("root").agg(F.min("node").alias("whole")), "root").select(F.col("node").alias("group"), "whole")
    own = parts.where(F.col("where") != _BEYOND)
    tied = own.where("tied").join(whole, "group", "left").withColumn("group", F.coalesce("whole", "group"))
    columns = [*points.columns, "group"]
    return own.where("NOT tied").select(columns).unionByName(tied.select(columns))
