"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.build import stage

__all__ = ["WORD", "bytes_of", "crc_remainder", "first_by_hash", "small_side", "stage"]

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def bytes_of(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; a null text counts as empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def crc_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key written as text: a split that never changes between runs."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def first_by_hash(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows of a staged table: those with the smallest hashes of the key.

    Hashes spread evenly, so a ceiling passes about twice the rows wanted. Only
    those are sorted, however many partitions the table has.
    """
    hashed = F.xxhash64(key)
    share = min(1.0, 2 * (max_rows + 100) / max(rows.count(), 1))
    return rows.where(hashed <= F.lit(int(share * (2**64 - 2**12)) - 2**63 if share < 1 else 2**63 - 1)).orderBy(hashed, key).limit(max_rows)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a staged, narrow table for broadcast if it has at most ``max_rows`` rows.

    A larger one is returned unmarked, and its join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
