"""Documents with the same text, found by progressive refinement.

White space does not count. A first pass notes the length of each text and a
hash of its beginning. Texts whose length nobody shares are unique; among the
rest, so are those whose beginning nobody of that length shares. Only what is
left is read again in full, and grouped by a digest of the whole text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bytes_of, small_side, stage

#: Bytes of a text without white space that count as its beginning.
OPENING = 256
#: Slots that groups of equal length and beginning fall into; their numbers are broadcast.
SLOTS = 1 << 20
#: A group with more than this share of all rows is told to its rows by broadcast; there are fewer than 1 / share.
HOT_SHARE = 1e-4
BLANKS = b" \t\n\v\f\r"


def outline(text: Column) -> Column:
    """``length`` of a text in bytes without white space, and a hash of the first of them as ``opening``."""

    @F.arrow_udf("struct<length:bigint,opening:bigint>")
    def of_batch(texts: pa.Array) -> pa.Array:
        lengths, openings = [], []
        for text in bytes_of(texts):
            solid = text.translate(None, BLANKS)
            lengths.append(len(solid))
            openings.append(xxhash.xxh64_intdigest(solid[:OPENING]) - (1 << 63))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(openings, pa.int64())], ["length", "opening"])

    return of_batch(text)


def solid_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without white space, in UTF-8; a null text counts as empty."""

    @F.arrow_udf("string")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(text.translate(None, BLANKS)).hexdigest() for text in bytes_of(texts)], pa.string())

    return of_batch(text)


def _slot(outline: str) -> Column:
    return F.pmod(F.xxhash64(f"{outline}.length", f"{outline}.opening"), F.lit(SLOTS))


def _shared_slots(outlines: DataFrame) -> DataFrame:
    """Slots of the groups of at least two texts that agree in length and beginning; at most ``SLOTS`` rows."""
    lengths = stage(outlines.groupBy("outline.length").count().where("count > 1").select("length"))
    alike = outlines.select("outline.*").join(small_side(lengths), "length", "left_semi")
    groups = alike.groupBy("length", "opening").count().where("count > 1").select(F.struct("length", "opening").alias("outline"))
    return stage(groups.select(_slot("outline").alias("slot")).distinct())


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """``key, keep_id, group_size, kept, digest``, one row per row of ``docs``.

    Texts are equal if they differ in white space only; null counts as empty. Of
    equal texts the row with the most characters stays, then the one with the
    smallest key (null last), then one of the rows that repeat it. ``keep_id`` is
    that row's key. ``digest`` names the text and is null where the text turned
    out to be unique before it was read in full, unless ``digest_all`` asks for
    it. Other columns are left out; an empty table gives an empty result.
    """
    outlines = stage(docs.select(outline(F.col(text)).alias("outline")))
    slots = F.broadcast(_shared_slots(outlines)).withColumn("shared", F.lit(True))
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), outline(F.col(text)).alias("outline")).withColumn(
        "slot", _slot("outline")
    ).join(slots, "slot", "left")
    # Texts that need no digest reach the digest as empty ones.
    shared = F.coalesce("shared", F.lit(False))
    needed = F.col("text") if digest_all else F.when(shared, F.col("text"))
    read = stage(marked.select(
        "key", shared.alias("shared"), F.coalesce(F.length("text"), F.lit(0)).alias("size"), solid_digest(needed).alias("digest")
    )).withColumn("row", F.monotonically_increasing_id())

    rank = F.struct((-F.col("size")).alias("size"), F.col("key").isNull().alias("no_key"), "key", "row")
    groups = stage(
        read.where("shared").groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
        .select("digest", F.col("first.key").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")
    )
    hot = F.col("group_size") > HOT_SHARE * read.count()
    common = F.broadcast(groups.where(hot))
    rare = read.where("shared").join(common, "digest", "left_anti").join(groups.where(~hot), "digest", "left")
    found = read.where("shared").join(common, "digest").unionByName(rare).unionByName(read.where("not shared"), allowMissingColumns=True)
    digest = F.col("digest") if digest_all else F.when(F.col("shared"), F.col("digest"))
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), digest.alias("digest"),
    )
