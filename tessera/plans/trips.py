"""Trips: fixes of one upload that chains of small steps in time and place connect.

An upload may mix the fixes of several loggers, so neither its order nor gaps in
its times tell trips apart. Fixes are put into cells of one step in time,
latitude and longitude. Two fixes of a cell are always linked, so only adjacent
cells have to be compared. For that a crowded cell needs just its corner fixes:
those that no other fix of the cell exceeds in all three directions at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid as G
from tessera.plans.clusters import near_groups

#: Largest step in time, in seconds, and in latitude and longitude, in 1e-7 degree.
MAX_SECONDS = 60
MAX_STEP_E7 = 100_000
FIX_COLUMNS = ["point_id", "upload_id", "lat_e7", "lon_e7", "recorded_at"]
CELL = ["upload_id", "ct", "cy", "cx"]
#: Steps that a block of fixes spans: about a day, and a degree each way.
BLOCK_STEPS = {"recorded_at": 1440, "lat_e7": 100, "lon_e7": 100}


def usable_fixes(points: DataFrame) -> DataFrame:
    """Fixes that can belong to a trip: those with a time, and not at exactly (0, 0), which means no fix."""
    return points.select(FIX_COLUMNS).where("recorded_at IS NOT NULL AND NOT (lat_e7 = 0 AND lon_e7 = 0)")


def with_cells(fixes: DataFrame, max_seconds: int = MAX_SECONDS, max_step_e7: int = MAX_STEP_E7) -> DataFrame:
    """Add the cell ``ct, cy, cx`` of each fix."""
    below = lambda value, size: F.expr(f"({value} - pmod({value}, {size})) div {size}")
    return fixes.withColumns({
        "ct": below("unix_micros(recorded_at)", f"{max_seconds * 1_000_000}L"),
        "cy": below("lat_e7", max_step_e7), "cx": below("lon_e7", max_step_e7),
    })


def corner_rows(places: np.ndarray) -> np.ndarray:
    """Rows of ``places`` that no other row reaches or exceeds in all columns, for any choice of their directions."""
    kept = np.zeros(len(places), bool)
    for signs in np.stack(np.meshgrid(*[[1, -1]] * places.shape[1]), -1).reshape(-1, places.shape[1]):
        turned, left = places * signs, np.arange(len(places))
        while len(left):
            # The row with the largest sum is a corner; all rows that it exceeds are none.
            top = left[np.argmax(turned[left].sum(axis=1))]
            kept[top] = True
            left = left[(turned[left] > turned[top]).any(axis=1)]
    return np.flatnonzero(kept)


def assign_trips(fixes: DataFrame, max_seconds: int = MAX_SECONDS, max_step_e7: int = MAX_STEP_E7) -> DataFrame:
    """Add ``trip_id``, the smallest ``point_id`` of the trip, to staged fixes that each come once.

    Fixes are linked if they share ``upload_id`` and differ by at most
    ``max_seconds`` and, in latitude and in longitude, ``max_step_e7``; there is
    no step across 180 degrees. A fix without links is a trip of its own.
    """
    steps = {"recorded_at": max_seconds * 1_000_000, "lat_e7": max_step_e7, "lon_e7": max_step_e7}
    found = near_groups(fixes, "point_id", steps, BLOCK_STEPS, apart="upload_id", thin=corner_rows)
    return found.withColumnRenamed("group", "trip_id")


def summarize_trips(fixes: DataFrame) -> DataFrame:
    """One row per ``trip_id``: when and where it starts and ends, its fixes and distinct snapped points."""
    start = F.min(F.struct("recorded_at", "point_id", "lat_e7", "lon_e7")).alias("s")
    # Of several fixes at the last moment the one with the smallest point_id counts, so its order is turned.
    end = F.max(F.struct("recorded_at", F.bitwise_not("point_id").alias("turned"), "lat_e7", "lon_e7")).alias("e")
    # Places are counted apart, so that no fix is held together with the start and end of its trip.
    places = fixes.select("trip_id", G.snap("lat_e7").alias("lat"), G.snap("lon_e7").alias("lon")).distinct()
    trips = fixes.groupBy("trip_id").agg(F.min("upload_id").alias("upload_id"), start, end, F.count(F.lit(1)).alias("n_points"))
    return trips.join(places.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_snapped")), "trip_id").select(
        "trip_id", "upload_id", F.col("s.recorded_at").alias("started_at"), F.col("e.recorded_at").alias("ended_at"),
        F.col("s.lat_e7").alias("start_lat_e7"), F.col("s.lon_e7").alias("start_lon_e7"),
        F.col("e.lat_e7").alias("end_lat_e7"), F.col("e.lon_e7").alias("end_lon_e7"), "n_points", "n_snapped",
    )
