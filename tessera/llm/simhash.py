"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits. To
find such pairs without comparing all, each fingerprint is cut into 32 segments
of two bits and embedded as the vector of their bit counts. The Manhattan
distance of two such vectors never exceeds the number of differing bits, so
fingerprints within 3 bits have vectors within distance 3, and in one half of
the segments within distance 1. A grid over the vectors of each half turns that
into an equality join: a fingerprint appears in its own cell and in the cells
one step up in one segment. Inside a cell, pairs within the Manhattan bound are
verified on the exact bits.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bytes_of, small_side, stage
from tessera.plans.components import connected_components

#: Seed of the shingle hash.
HASH_SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints of one cell that one task compares at once; a fuller cell is split into pairs of blocks.
CELL_BLOCK = 4096
#: The low bit of each two-bit segment.
LOW_BITS = 0x5555555555555555


def simhash(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total, ones = 0, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    while hashes := [digest(s, HASH_SEED) for s in islice(shingles, BLOCK)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int = 3):
    """Column of SimHash fingerprints (``long``) of a text column.

    A-Z count as lower case. A shingle is ``shingle_words`` words joined by
    spaces, repeats included; a shorter text is one shingle. Texts that are
    null, empty or white space have fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in bytes_of(texts)], pa.int64())

    return of_batch(text)


def spanning_links(prints: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints joined by chains of pairs within ``max_bits`` bits.

    ``counts`` are the segments' bit counts in unary, so that a differing-bit
    count between two of them is their Manhattan distance. A breadth-first
    search compares each reached fingerprint with those not reached yet; the
    links it follows are as many as there are fingerprints, however dense the
    cell is.
    """
    left = np.arange(len(prints))
    links, queue = [], []
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
        i = queue.pop()
        near = np.bitwise_count(counts[left] ^ counts[i]) <= max_bits
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[i]) <= max_bits
        if near.any():
            found = left[near]
            links += [(int(prints[i]), int(prints[j])) for j in found]
            queue += found.tolist()
            left = left[~near]
    return links


def _cells(prints: DataFrame) -> DataFrame:
    """Rows ``cell, fp, counts, home``: each fingerprint in its own and the next cells of both halves."""
    low = F.lit(LOW_BITS)
    upper = F.shiftrightunsigned("fp", 1)
    either, both = F.col("fp").bitwiseOR(upper).bitwiseAND(low), F.col("fp").bitwiseAND(upper).bitwiseAND(low)
    counted = prints.withColumn("counts", either.bitwiseOR(F.shiftleft(both, 1)))
    halves = counted.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "own", F.when(F.col("half") == 0, F.col("counts").bitwiseAND(F.lit(0xFFFFFFFF)))
        .otherwise(F.shiftrightunsigned("counts", 32))
    )
    # Step -1 is the fingerprint's own cell; step i raises the count of segment i by one, if it is below two.
    steps = halves.withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(15))))
    segment = F.expr("shiftrightunsigned(own, 2 * greatest(step, 0)) & 3")
    raised = F.expr("own | shiftleft(if((shiftrightunsigned(own, 2 * greatest(step, 0)) & 1) = 0, 1L, 2L), 2 * greatest(step, 0))")
    home = F.col("step") < 0
    return steps.where(home | (segment < 3)).select(
        (F.when(home, F.col("own")).otherwise(raised) * 2 + F.col("half")).alias("cell"), "fp", "counts", home.alias("home")
    )


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that connect all pairs within ``max_bits`` bits.

    Not every close pair is listed, but any two are joined by a chain of listed
    ones, each within the distance.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds pairs within 3 bits")
    cells = _cells(prints)
    blocks = F.ceil(F.col("count") / CELL_BLOCK).cast("int")
    full = small_side(stage(cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK).select("cell", blocks.alias("blocks"))))
    dealt = cells.join(full, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = dealt.groupBy("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("fp", "counts")).alias("members"), F.max("home").alias("home")
    ).where((F.size("members") > 1) & F.col("home"))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def connect(prints: pa.Array, counts: pa.Array) -> pa.Array:
        ends, a, b = [0], [], []
        for p, c in zip(prints, counts):
            links = spanning_links(p.values.to_numpy().view(np.uint64), c.values.to_numpy().view(np.uint64), max_bits)
            a += [x for x, _ in links]
            b += [y for _, y in links]
            ends.append(len(a))
        pairs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(pairs, ["a", "b"]))

    found = groups.select(F.explode(connect(F.col("members.fp"), F.col("members.counts"))).alias("link"))
    return found.select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``key, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest key among the documents reachable over
    links between fingerprints that differ in at most ``max_bits`` bits, the
    document itself included. Documents without words share fingerprint 0 and
    are linked like any other. Repeated rows stay repeated; an empty table gives
    an empty result. Other columns are left out.
    """
    prints = stage(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fp")))
    distinct = stage(prints.groupBy("fp").agg(F.min("key").alias("first")))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest key of each group of near duplicates, with all its columns.

    A document without a key stays only if no other of its group has one. A key
    may stand on documents of several groups; each group keeps its own. Of
    rows that repeat key and text one stays.
    """
    row = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("row")
    groups = near_duplicates(docs.select(row, F.col(text).alias("text")), "row", "text", shingle_words, max_bits)
    first = groups.where(F.col("row") == F.col("component_id")).select("row")
    return docs.select(F.struct("*").alias("doc"), row).join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
