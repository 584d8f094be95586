"""The versioned tile store behind a stream, and compacting it in place.

A store holds folders ``batch=<id>`` with the tiles that each batch changed, and
snapshots ``_snapshots/upto=<id>`` with the current version of every tile after
that batch. What counts is the latest complete snapshot and the batches after
it. A snapshot takes effect in one step, when Spark's marker of a finished write
appears in it. Until then the older folders count, from then on they are out of
use, so a compaction may stop anywhere.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sort import sort_tiles
from tessera.sources import folders
from tessera.sources.store import holds_no_rows

VERSION_COLUMNS = ["tile_key", "z", "x", "y", "payload", "written_at", "batch"]


def _read_or_none(spark: SparkSession, paths: list[str], base: str) -> DataFrame | None:
    """The tiles in ``paths``, with the partition columns that their folders below ``base`` name."""
    if not paths:
        return None
    try:
        return spark.read.option("basePath", base).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" or holds_no_rows(error):
            return None
        raise


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    found = None
    for part in parts:
        if part is not None:
            found = part if found is None else found.unionByName(part)
    return found


def _batches(spark: SparkSession, store_path: str) -> dict[int, str]:
    return folders.numbered(spark, store_path, "batch=")


def _snapshots(spark: SparkSession, store_path: str) -> dict[int, str]:
    return folders.numbered(spark, f"{store_path.rstrip('/')}/_snapshots", "upto=")


def latest_snapshot(spark: SparkSession, store_path: str) -> int | None:
    """Last batch that the latest complete snapshot holds, or None without one."""
    return max((n for n, path in _snapshots(spark, store_path).items() if folders.is_complete(spark, path)), default=None)


def current_store(
    spark: SparkSession, store_path: str, before_batch: int | None = None, keys: DataFrame | None = None
) -> DataFrame | None:
    """Current version of every tile, or None before the first batch.

    ``before_batch`` limits the versions to earlier batches; ``keys`` limits the
    tiles. The latest batch per key is found on keys alone, so payloads are read
    for the winning versions only. Only the latest snapshot and later batches are
    read, however old the store is.
    """
    upto = latest_snapshot(spark, store_path)
    later = [
        path for n, path in _batches(spark, store_path).items()
        if (upto is None or n > upto) and (before_batch is None or n < before_batch)
    ]
    parts = [_read_or_none(spark, later, store_path)]
    if upto is not None:
        snapshot = _snapshots(spark, store_path)[upto]
        parts.append(_read_or_none(spark, [snapshot], snapshot))
    parts = [part.select(*VERSION_COLUMNS) if part is not None else None for part in parts]
    versions = _union(parts)
    if versions is None:
        return None
    if keys is not None:
        versions = versions.join(keys, "tile_key", "left_semi")
    latest = versions.groupBy("tile_key").agg(F.max("batch").alias("batch"))
    return versions.join(latest, ["tile_key", "batch"], "left_semi").select(*VERSION_COLUMNS)


def stored_versions(spark: SparkSession, store_path: str) -> DataFrame | None:
    """``tile_key, z, batch, written_at`` of every tile version in storage, those out of use included."""
    columns = ["tile_key", "z", "batch", "written_at"]
    found = [_read_or_none(spark, list(_batches(spark, store_path).values()), store_path)]
    found += [_read_or_none(spark, [path], path) for path in _snapshots(spark, store_path).values()]
    return _union([part.select(*columns) if part is not None else None for part in found])


def compact_in_place(spark: SparkSession, store_path: str, remove: bool = True) -> list[str]:
    """Fold all finished batches into one snapshot and remove the versions it replaces.

    The stream goes on from its own checkpoint, on the compacted store. Run it
    between batches: from the stream itself (``compact_every``) or while it is
    stopped. Running it again after a stop completes it. With ``remove=False``
    replaced versions stay for readers still at work, until the next call.

    Folders that an earlier process wrote are not removed. They are out of use
    and returned, for their owner to delete.
    """
    root = store_path.rstrip("/")
    batches = _batches(spark, root)
    finished = max((n for n, path in batches.items() if folders.is_complete(spark, path)), default=None)
    upto = latest_snapshot(spark, root)
    if finished is not None and (upto is None or finished > upto):
        tiles = current_store(spark, root, before_batch=finished + 1)
        target = f"{root}/_snapshots/upto={finished}"
        if tiles is not None:
            folders.about_to_create(spark, target)
            sort_tiles(tiles).write.mode("overwrite").partitionBy("z").parquet(target)
            upto = finished
    if upto is None:
        return []
    replaced = [path for n, path in batches.items() if n <= upto]
    replaced += [path for n, path in _snapshots(spark, root).items() if n != upto]
    return [path for path in replaced if not (remove and folders.remove_created(spark, path))]
