"""Streaming maintenance of a tile pyramid, and its change feed.

Points arrive through any streaming source. Each micro-batch (``foreachBatch``)
places its points at every level, decodes only the stored tiles it touches,
ORs the new pixels in and writes just the tiles that changed, as folder
``batch=<id>`` of a versioned store. The store is its own state: the current
raster of a tile is its row in the highest batch folder. Writing a batch
replaces only its own folder, so a batch re-run after a restart (same id, same
offsets from the checkpoint) gives the same files, and nothing is lost or
applied twice. ``compact_in_place`` folds the versions into a snapshot that the
stream carries on from, ``compact_store`` into a separate store.

Per batch a change feed row is written for every changed tile, with its pixel
counts before and after, for map viewers to drop cached renderings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import codec
from tessera.functions import grid as G
from tessera.operators.encoding import compress_tiles
from tessera.operators.grid import with_tile_key
from tessera.operators.raster import point_partitions, rasterize, spread_tiles
from tessera.operators.sort import sort_tiles
from tessera.plans.build import pyramid_pixels, stage
from tessera.plans.maintenance import decoded_store, valid_pixels
from tessera.sources import folders
from tessera.sources.store import STORE_SCHEMA, write_tile_store
from tessera.streaming.versions import compact_in_place, current_store, latest_snapshot, stored_versions


def apply_points(
    batch: DataFrame, batch_id: int, store_path: str, feed_path: str | None = None,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
) -> None:
    """OR one batch of points into the versioned store at ``store_path`` (idempotent per id).

    A batch that a snapshot already holds changes nothing.
    """
    spark = batch.sparkSession
    root = store_path.rstrip("/")
    held = latest_snapshot(spark, root)
    replayed = held is not None and batch_id <= held
    if replayed and (feed_path is None or folders.is_complete(spark, f"{feed_path.rstrip('/')}/batch={batch_id}")):
        return
    new_px = stage(with_tile_key(pyramid_pixels(batch.select("lat_e7", "lon_e7"), max_zoom, tile_size)))
    if replayed:
        _report_touched(new_px, batch_id, root, feed_path, tile_size)
        return
    parts = point_partitions(new_px)
    touched = new_px.select("tile_key").distinct()
    before = current_store(spark, store_path, before_batch=batch_id, keys=touched)
    if before is not None:
        hit = before.select("tile_key", "z", "x", "y", "payload")
        decoded = decoded_store(hit, tile_size)
        old_px = valid_pixels(decoded, tile_size)
        old_counts = decoded.select("tile_key", F.coalesce("n_pixels", F.lit(0)).alias("n_before"))
        union = old_px.unionByName(new_px).repartition(parts, "tile_key", "px", "py").distinct()
    else:
        union = new_px
        old_counts = None
    tiles = rasterize(union.select("z", "x", "y", "px", "py"), tile_size, parts)
    tiles = with_tile_key(tiles).withColumn("n_after", F.size("idx").cast("long"))
    if old_counts is not None:
        tiles = tiles.join(old_counts, "tile_key", "left")
    else:
        tiles = tiles.withColumn("n_before", F.lit(None).cast("long"))
    changed = tiles.where(F.col("n_before").isNull() | (F.col("n_after") > F.col("n_before")))
    changed = stage(
        compress_tiles(changed.select("tile_key", "z", "x", "y", "idx", "n_before", "n_after"), tile_size)
        .withColumn("written_at", F.current_timestamp())
    )
    out = changed.select("tile_key", "z", "x", "y", "payload", "written_at")
    folders.about_to_create(spark, f"{root}/batch={batch_id}")
    sort_tiles(out).write.mode("overwrite").partitionBy("z").parquet(f"{root}/batch={batch_id}")
    if feed_path is not None:
        feed = changed.select(
            F.lit(batch_id).cast("long").alias("batch_id"), "tile_key", "z", "x", "y",
            F.coalesce("n_before", F.lit(0)).cast("long").alias("n_pixels_before"),
            F.col("n_after").alias("n_pixels_after"),
        )
        feed.write.mode("overwrite").parquet(f"{feed_path.rstrip('/')}/batch={batch_id}")


def _report_touched(pixels: DataFrame, batch_id: int, store_path: str, feed_path: str, tile_size: int) -> None:
    """Change feed of a batch whose tiles were compacted before its feed was written.

    What the tiles held before is gone, so every tile that the batch touches is
    reported, with a null count before.
    """
    tiles = current_store(pixels.sparkSession, store_path, keys=pixels.select("tile_key").distinct())
    decoded = decoded_store(tiles.select("tile_key", "z", "x", "y", "payload"), tile_size)
    decoded.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "tile_key", "z", "x", "y",
        F.lit(None).cast("long").alias("n_pixels_before"), F.col("n_pixels").cast("long").alias("n_pixels_after"),
    ).write.mode("overwrite").parquet(f"{feed_path.rstrip('/')}/batch={batch_id}")


def stream_points_to_tiles(
    points: DataFrame, store_path: str, checkpoint_location: str, feed_path: str | None = None,
    max_zoom: int = G.DEFAULT_MAX_ZOOM, tile_size: int = G.DEFAULT_TILE_SIZE,
    available_now: bool = True, processing_time: str | None = None, compact_every: int | None = None,
) -> StreamingQuery:
    """Start a query keeping the versioned store at ``store_path`` current with streamed points.

    ``points`` is a streaming DataFrame with ``lat_e7`` and ``lon_e7``. Progress
    lives in ``checkpoint_location``; restart with the same location to resume.
    After every ``compact_every`` batches the store is compacted in place, so a
    batch reads at most one snapshot and that many earlier batches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_points(batch, batch_id, store_path, feed_path, max_zoom, tile_size)
        if compact_every is not None and (batch_id + 1) % compact_every == 0:
            compact_in_place(batch.sparkSession, store_path)

    writer = points.select("lat_e7", "lon_e7").writeStream.option("checkpointLocation", checkpoint_location)
    writer = writer.foreachBatch(apply)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_change_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    feed = spark.read.parquet(feed_path)
    return feed.select("batch_id", "tile_key", "z", "x", "y", "n_pixels_before", "n_pixels_after")


def compact_store(spark: SparkSession, store_path: str, path: str, mode: str = "error") -> None:
    """Write the latest version of every tile as one key-sorted store at ``path``."""
    latest = current_store(spark, store_path)
    write_tile_store(latest.drop("batch"), path, mode)


def store_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Per tile of a versioned store: versions held, first and last batch and write time.

    Reads keys, batches and times only, never payloads, so it is cheap to run
    before deciding whether a compaction is due.
    """
    versions = stored_versions(spark, store_path)
    return versions.groupBy("tile_key", "z").agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min("batch").cast("long").alias("first_batch"),
        F.max("batch").cast("long").alias("last_batch"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    ).select("tile_key", F.col("z").cast("int").alias("z"), "n_versions", "first_batch", "last_batch",
             "first_written_at", "last_written_at")


def store_digests(spark: SparkSession, store_path: str, tile_size: int = G.DEFAULT_TILE_SIZE) -> DataFrame:
    """``tile_key, z, x, y, n_pixels, raster_md5`` of the latest version of every tile."""
    latest = current_store(spark, store_path)
    if latest is None:
        latest = spark.createDataFrame([], STORE_SCHEMA)
    info = codec.payload_info(F.col("payload"), tile_size)
    return spread_tiles(latest).withColumn("_i", info).select(
        "tile_key", F.col("z").cast("int"), "x", "y", "_i.n_pixels", "_i.raster_md5"
    )
