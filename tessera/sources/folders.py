"""Folders on the file system that holds a path, and which of them this process created.

Only folders created here may be removed again; anything else is left to whoever made it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_created: set[str] = set()


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target)


def numbered(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders ``<prefix><number>`` directly under ``path``, by number; none if ``path`` does not exist."""
    files, target = _open(spark, path)
    if not files.exists(target):
        return {}
    names = [entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory()]
    return {int(n[len(prefix):]): f"{path.rstrip('/')}/{n}" for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()}


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` was committed; the marker appears in one step, after all files."""
    return exists(spark, f"{folder}/_SUCCESS")


def about_to_create(spark: SparkSession, folder: str) -> None:
    """Remember ``folder`` as created by this process, unless it is there already."""
    if not exists(spark, folder):
        _created.add(folder)


def remove_created(spark: SparkSession, folder: str) -> bool:
    """Remove ``folder`` if this process created it; otherwise leave it and return False."""
    if folder not in _created:
        return False
    files, target = _open(spark, folder)
    files.delete(target, True)
    _created.discard(folder)
    return True
