"""Total order of tile tables: by level, then by key compared as text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_tiles(tiles: DataFrame) -> DataFrame:
    """Range-partition on ``(z, tile_key)`` and sort each partition the same way.

    Partition i holds keys below those of partition i + 1, so the files of a
    write are globally ordered; keys compare by character code ('100-99-0'
    precedes '99-99-0').
    """
    return tiles.repartitionByRange("z", "tile_key").sortWithinPartitions("z", "tile_key")


def with_position(ordered: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in the physical order of ``ordered``.

    ``ordered`` is staged once, so its partitions are fixed; a row's position is
    the row count of all earlier partitions plus its index in its own. Only one
    count per partition is gathered, so no step sees all rows at once.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.session import checkpoint_dir

    checkpoint_dir(ordered.sparkSession)
    staged = ordered.checkpoint(eager=True)
    ids = staged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn("pos", (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).cast("long"))
        .drop("_part", "_mid", "_before")
    )
