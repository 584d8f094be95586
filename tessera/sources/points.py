"""Point sources: GPS point tables, raw dump lines and text files.

The strict readers fail the whole read on the first malformed line they meet
and name it; the lenient ones split lines into accepted points and a
quarantine with one reason per rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import lines as L

POINTS_SCHEMA = "point_id BIGINT, upload_id BIGINT, lat_e7 BIGINT, lon_e7 BIGINT, recorded_at TIMESTAMP"
UPLOADS_SCHEMA = "upload_id BIGINT, file_name STRING, source STRING, uploaded_at TIMESTAMP, note STRING"
LINES_SCHEMA = "line_id BIGINT, upload_id BIGINT, line STRING"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``tables_dir`` (one file or folder per table)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), asked of its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Table ``name`` under ``tables_dir`` as a streaming source of its Parquet files.

    A table stored as a folder is streamed as such; a table stored as a single
    file is picked out of its folder by name, since file streams watch folders.
    A micro-batch takes at most ``max_files_per_batch`` new files, so a large
    backlog is worked off in bounded batches rather than one huge one.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def judge_lines(lines: DataFrame, check_grid: bool = True) -> DataFrame:
    """Add ``lat_e7``, ``lon_e7`` and ``reason`` (null for an accepted line) to a ``line`` table."""
    return lines.withColumns(L.parsed_columns("line", check_grid))


def accepted_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).drop("reason", "line")


def rejected_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).drop("lat_e7", "lon_e7")


def read_points_strict(lines: DataFrame, check_grid: bool = False) -> DataFrame:
    """``line_id, lat_e7, lon_e7`` per line; the read fails naming a malformed line's ``line_id``.

    The check filters rows inside the scan stage, so a bad line stops the job
    before anything downstream starts, whatever columns are read.
    """
    judged = judge_lines(lines, check_grid)
    failure = F.raise_error(
        F.concat(F.lit("malformed point line "), F.col("line_id").cast("string"),
                 F.lit(": "), F.col("reason"))
    )
    return judged.where(_sound(failure)).select("line_id", "lat_e7", "lon_e7")


def _sound(failure: Column) -> Column:
    """True for an accepted line; a rejected one raises ``failure``."""
    return F.when(F.col("reason").isNotNull(), failure.cast("boolean")).otherwise(F.lit(True))


def read_point_text(spark: SparkSession, path: str) -> DataFrame:
    """Strictly parse ``lat,lon`` text files into ``lat_e7, lon_e7``.

    A malformed line fails the read with its file and text in the message.
    Files are split and read in parallel by the text source.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file"))
    judged = judge_lines(text, check_grid=False)
    failure = F.raise_error(
        F.concat(F.lit("malformed point line in "), F.col("file"), F.lit(": '"),
                 F.substring("line", 1, 200), F.lit("' ("), F.col("reason"), F.lit(")"))
    )
    return judged.where(_sound(failure)).select("lat_e7", "lon_e7")
