"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget in proportion to its weight, but at most
``max_copies`` times its own words. A budget of 2.4 times a source's words means
two complete copies of the source, then a weighted sample of the remaining 0.4.

The sample draws an exponential key ``-ln(u) / quality`` for each document and
takes the smallest keys until their words fill the budget (Efraimidis and
Spirakis), so better documents are likelier to be taken. The running sum is
exact yet never sorts a whole source in one task: keys fall into ordered bins,
the bins' word counts are summed up first, and only the one bin in which the
budget runs out is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, small_side, stage

#: Ordered bins per factor e of the keys. On this scale none holds over 1 in 2,700 documents of equal quality.
KEY_BINS = 1000
#: Quality below which a document's chance falls no further.
LEAST_QUALITY = 1e-3


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Letters among the characters of a text that are not white space; 0 without any."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    visible = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    return F.coalesce(F.try_divide(letters, visible), F.lit(0.0))


def source_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_copies: float
) -> DataFrame:
    """Add ``target`` to rows ``source, source_size``: the words the mix should take of each source.

    ``weights`` are dealt to the sources in code point order, null last,
    repeating. Budgets above ``max_copies`` times a source's size are cut to
    that, and the excess goes to the other sources by weight until none is
    above: sorted by cap per weight, the capped sources come first, so running
    sums give the final level at once. The windows see one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(max_copies)
    ranked = sources.withColumn(
        "_w", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_ratio", cap / F.col("_w"))
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(whole) * float(budget)
    levels = ranked.withColumn("_level", (total - capped_before) / weight_left)
    first_free = F.first(F.when(F.col("_ratio") >= F.col("_level"), F.col("_level")), ignorenulls=True).over(whole)
    return levels.withColumn("_free", first_free).select(
        "source", "source_size",
        F.when(F.col("_free").isNull(), cap).otherwise(F.least(cap, F.col("_free") * F.col("_w"))).alias("target"),
    )


def _draw(size: Column, quality: Column, key: str, source: str, seed: int) -> Column:
    """What the sample needs of a document: source, size, exponential key and the key's bin."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weight = F.greatest(F.nanvl(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(LEAST_QUALITY))
    draw = -F.log(uniform) / weight
    return F.struct(
        F.col(source).alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        draw.alias("key"),
        F.floor(F.log(F.greatest(draw, F.lit(1e-300))) * KEY_BINS).cast("int").alias("bin"),
    )


def _cuts(draws: DataFrame, weights: Sequence[float], budget: float, max_copies: float) -> DataFrame:
    """Per source: size, target, complete copies, and the last key of the fractional copy."""
    bins = stage(draws.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_copies)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = small_side(stage(targets.select(
        F.col("source").alias("of"), "source_size", "target", copies.alias("copies"),
        F.greatest(F.col("target") - copies * F.col("source_size"), F.lit(0.0)).alias("rest"),
    )))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    running = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    runs_out = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    last = small_side(stage(
        running.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where(runs_out)
        .select("of", F.col("bin").alias("last_bin"), "before", "rest")
    ))
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2
    edge = (
        draws.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("taken", middle <= F.col("rest"))
        .groupBy(F.col("source").alias("edge_of"), "last_bin")
        .agg(F.max(F.when(F.col("taken"), F.col("key"))).alias("last_key"))
    )
    return budgets.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left").select(
        F.col("of").alias("_source"), "source_size", "target", "copies", "last_bin", "last_key"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.0,
    max_copies: float = 3,
    seed: int = 11,
) -> DataFrame:
    """Add a struct column ``mix`` saying how often the mix takes each document.

    ``mix`` holds ``size`` (the document's words), ``source_size``, ``target``
    (its source's word budget), ``copies`` (times it is taken) and ``taken``
    (words taken, repeats counted). ``budget`` is the mix's size as a share of
    all words. All rows stay, in no order; a column named ``mix`` is replaced.

    A null size counts as 0 and such documents follow their key like others. A
    missing or non-positive quality counts as very low. Rows with the same key
    value draw the same number, so repeated rows are taken or left together.
    A null source is a source of its own. An empty table stays empty. Reruns
    give the same mix.
    """
    if not weights or any(w <= 0 or not math.isfinite(w) for w in weights):
        raise ValueError("weights must be positive numbers")
    draw = _draw(size, quality, key, source, seed)
    draws = stage(docs.select(draw.alias("d")).select("d.*"))
    cuts = small_side(stage(_cuts(draws, weights, budget, max_copies)))
    drawn = docs.drop("mix").withColumn("mix", draw)
    cuts = cuts.select("_source", F.struct("source_size", "target", "copies", "last_bin", "last_key").alias("_cut"))
    joined = drawn.join(cuts, drawn["mix.source"].eqNullSafe(cuts["_source"]), "left")
    mix, cut = F.col("mix"), F.col("_cut")
    extra = (mix["bin"] < cut["last_bin"]) | ((mix["bin"] == cut["last_bin"]) & (mix["key"] <= cut["last_key"]))
    copies = (cut["copies"] + F.coalesce(extra, F.lit(False)).cast("long")).cast("long")
    return joined.withColumn("mix", F.struct(
        mix["size"].alias("size"), cut["source_size"].alias("source_size"), cut["target"].alias("target"),
        copies.alias("copies"), (mix["size"] * copies).alias("taken"),
    )).drop("_source", "_cut")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``mix.copies`` says, without the ``mix`` column."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("mix.copies").cast("int")))
    return mixed.withColumn("mix", times).drop("mix")
