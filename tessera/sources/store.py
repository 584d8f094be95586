"""The tile store: a Parquet table of zlib rasters keyed ``x-y-z``.

Layout: one folder per level (``z=0`` .. ``z=8``), rows in every file ordered
by ``tile_key`` compared as text, files globally ordered by ``(z, tile_key)``.
A filter on ``z`` prunes folders; one on ``tile_key`` or ``x``/``y`` is pushed
into the Parquet scan and skips row groups by their statistics.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sort import sort_tiles

STORE_COLUMNS = ["tile_key", "z", "x", "y", "payload"]

_MODES = {"error": "errorifexists", "errorifexists": "errorifexists", "overwrite": "overwrite"}


STORE_SCHEMA = "tile_key STRING, x INT, y INT, payload BINARY, written_at TIMESTAMP, z INT"


def holds_no_rows(error: AnalysisException) -> bool:
    """Whether a read failed because the folder exists but holds no data files."""
    return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"


def read_tile_store(spark: SparkSession, path: str) -> DataFrame:
    """A stored tile table: a single Parquet file or a folder written by ``write_tile_store``.

    A store built from no points has no files and reads as an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if holds_no_rows(error):
            return spark.createDataFrame([], STORE_SCHEMA)
        raise


def check_target(spark: SparkSession, path: str, mode: str) -> str:
    """Spark's name of a save mode; an unknown mode or a refused target fails before any work starts."""
    if mode not in _MODES:
        raise ValueError(f"save mode must be 'error' or 'overwrite', not {mode!r}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if _MODES[mode] == "errorifexists" and files.exists(target):
        raise FileExistsError(f"{path} already exists; use mode 'overwrite' to replace it")
    return _MODES[mode]


def write_tile_store(store: DataFrame, path: str, mode: str = "error") -> None:
    """Write tiles key-sorted, one folder per level.

    ``mode`` is 'error' (refuse an existing target) or 'overwrite' (replace it).
    Rows are range-partitioned and sorted on ``(z, tile_key)``, so the writer
    needs no sort of its own and every file is in key order.
    """
    sort_tiles(store).write.mode(check_target(store.sparkSession, path, mode)).partitionBy("z").parquet(path)


def upsert_tiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every new tile, plus every old tile whose key has no new tile; tiles are replaced whole."""
    kept = old.join(new.select("tile_key"), "tile_key", "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def export_cells(store: DataFrame, family: str = "tile", qualifier: str = "gps") -> DataFrame:
    """Wide-column cells ``row_key, family, qualifier, value`` (all BINARY), ordered by row key.

    Rows without a payload give no cell; payloads pass through unchecked.
    """
    cells = store.where(F.col("payload").isNotNull()).select(
        F.encode("tile_key", "UTF-8").alias("row_key"),
        F.lit(family.encode("utf-8")).alias("family"),
        F.lit(qualifier.encode("utf-8")).alias("qualifier"),
        F.col("payload").alias("value"),
    )
    return cells.repartitionByRange("row_key").sortWithinPartitions("row_key")
