"""Trips kept current from streamed fixes.

Each micro-batch looks up the trips near its fixes, splits their fixes and the
new ones into trips again, and writes what came out as folder ``batch=<id>`` of
two tables: ``fixes``, with the trip of each fix, and ``trips``. Trips that the
batch does not come near cannot change. The current row of a trip is that of its
last batch; a trip that has become part of another gets a row without points.

The tables are the stream's only state. A batch reads earlier batches only and
replaces only its own folders, so a batch that runs again after a stop gives the
same result. Whatever lies outside the times that a batch touches is skipped
by the times stored in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.build import stage
from tessera.plans.trips import (
    CELL, FIX_COLUMNS, MAX_SECONDS, MAX_STEP_E7, assign_trips, summarize_trips, usable_fixes, with_cells,
)
from tessera.session import scratch_path
from tessera.sources import folders

TRIPS_SCHEMA = (
    "trip_id long, upload_id long, started_at timestamp, ended_at timestamp, start_lat_e7 long, start_lon_e7 long, "
    "end_lat_e7 long, end_lon_e7 long, n_points long, n_snapped long"
)
_FIXES_SCHEMA = "point_id long, upload_id long, lat_e7 long, lon_e7 long, recorded_at timestamp, trip_id long"


def _read(spark: SparkSession, root: str, table: str, schema: str, before_batch: int | None) -> DataFrame:
    """Rows of all finished batches, or of those before one, with their ``batch``."""
    path = f"{root}/{table}"
    found = folders.numbered(spark, path, "batch=")
    parts = [p for n, p in found.items() if (before_batch is None or n < before_batch) and folders.is_complete(spark, p)]
    if not parts:
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").option("basePath", path).parquet(*parts)


def current_trips(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """Every trip as the last batch left it, with that ``batch``."""
    rows = _read(spark, path.rstrip("/"), "trips", TRIPS_SCHEMA, before_batch)
    names = [c for c in rows.columns if c not in ("trip_id", "batch")]
    last = rows.groupBy("trip_id").agg(F.max(F.struct("batch", *names)).alias("last"))
    return last.where("last.n_points IS NOT NULL").select("trip_id", *[f"last.{c}" for c in names], "last.batch")


def _trips_near(fixes: DataFrame, batch_id: int, root: str, max_seconds: int, max_step_e7: int) -> DataFrame:
    """Current trips with a fix in or beside a cell of ``fixes``."""
    spark = fixes.sparkSession
    if _read(spark, root, "trips", TRIPS_SCHEMA, batch_id).isEmpty():
        return current_trips(spark, root, batch_id)
    margin = F.expr(f"INTERVAL {2 * max_seconds} SECONDS")
    first, last = fixes.agg(F.min("recorded_at") - margin, F.max("recorded_at") + margin).first()
    stored = _read(spark, root, "fixes", _FIXES_SCHEMA, batch_id).where(F.col("recorded_at").between(first, last))
    around = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) for c in CELL[1:]]
    cells = with_cells(fixes, max_seconds, max_step_e7).select(CELL).distinct()
    cells = cells.select("upload_id", around[0], "cy", "cx").select("upload_id", "ct", around[1], "cx")
    cells = cells.select("upload_id", "ct", "cy", around[2]).distinct()
    hit = with_cells(stored, max_seconds, max_step_e7).join(cells, CELL, "left_semi").select("trip_id", "batch").distinct()
    return stage(current_trips(spark, root, batch_id).join(hit, ["trip_id", "batch"], "left_semi"))


def _staged(fixes: DataFrame) -> DataFrame:
    """Fixes written once, as Parquet, which takes about half the room of a checkpoint."""
    path = scratch_path(fixes.sparkSession, "fixes")
    fixes.write.parquet(path)
    return fixes.sparkSession.read.schema(fixes.schema).parquet(path)


def apply_fixes(
    batch: DataFrame, batch_id: int, path: str, max_seconds: int = MAX_SECONDS, max_step_e7: int = MAX_STEP_E7
) -> None:
    """Add one batch of fixes to the trips at ``path``; running it again changes nothing."""
    spark, root = batch.sparkSession, path.rstrip("/")
    fixes = _staged(usable_fixes(batch).dropDuplicates(["point_id"]))
    if fixes.isEmpty():
        return
    near = _trips_near(fixes, batch_id, root, max_seconds, max_step_e7)
    first, last = near.agg(F.min("started_at"), F.max("ended_at")).first()
    if first is not None:
        stored = _read(spark, root, "fixes", _FIXES_SCHEMA, batch_id).where(F.col("recorded_at").between(first, last))
        members = stored.join(near.select("trip_id", "batch"), ["trip_id", "batch"], "left_semi").select(FIX_COLUMNS)
        # A fix that arrives again is among the members already.
        fixes = _staged(fixes.unionByName(members).dropDuplicates(["point_id"]))
    assigned = assign_trips(fixes, max_seconds, max_step_e7)
    assigned.sortWithinPartitions("recorded_at").write.mode("overwrite").parquet(f"{root}/fixes/batch={batch_id}")
    written = spark.read.schema(_FIXES_SCHEMA).parquet(f"{root}/fixes/batch={batch_id}")
    trips = summarize_trips(written)
    joined = near.select("trip_id").join(written.select("trip_id").distinct(), "trip_id", "left_anti")
    trips.unionByName(joined, allowMissingColumns=True).write.mode("overwrite").parquet(f"{root}/trips/batch={batch_id}")


def stream_trips(
    points: DataFrame, path: str, checkpoint_location: str, processing_time: str | None = None,
    max_seconds: int = MAX_SECONDS, max_step_e7: int = MAX_STEP_E7,
) -> StreamingQuery:
    """Start a query that keeps the trips at ``path`` current with streamed fixes.

    Late fixes extend or join trips already written. Progress lives in
    ``checkpoint_location``; restart with the same location to go on. Without
    ``processing_time`` the query ends once it has read what is there.
    """
    writer = points.select(FIX_COLUMNS).writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda batch, batch_id: apply_fixes(batch, batch_id, path, max_seconds, max_step_e7)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
