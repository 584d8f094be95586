"""Streaming validation of raw dump lines into an accepted sink and a quarantine.

Each line is judged alone, by the same expressions as the batch reader, so a
malformed line never stops the stream. Every micro-batch writes its accepted
points and rejected lines into its own folder ``batch=<id>`` of one table
(``outcome=accepted`` / ``outcome=rejected`` inside), replacing only that
folder: a batch re-run after a restart writes the same lines once more in the
same place, so no line is duplicated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.lines import ACCEPTED, INGESTED_SCHEMA, REJECTED
from tessera.sources.points import judge_lines


def _write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    judged = judge_lines(batch.select("line_id", "upload_id", "line"), check_grid=True)
    accepted = F.col("reason").isNull()
    out = judged.select(
        "line_id", "upload_id", "lat_e7", "lon_e7",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def stream_lines_ingest(
    lines: DataFrame, path: str, checkpoint_location: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query judging streamed ``line_id, upload_id, line`` rows into the table at ``path``."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda df, batch_id: _write_batch(df, batch_id, path)
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_outcome(spark: SparkSession, path: str, outcome: str = ACCEPTED) -> DataFrame:
    """Accepted points (``line_id, upload_id, lat_e7, lon_e7``) or quarantined lines."""
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("outcome") == outcome)
    if outcome == ACCEPTED:
        return rows.select("line_id", "upload_id", "lat_e7", "lon_e7")
    return rows.select("line_id", "upload_id", "line", "reason")
