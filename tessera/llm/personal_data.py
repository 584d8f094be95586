"""Personal data: pattern matches, and words that give the matched people away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checksum. Masking them is not enough if a word, such as a name,
appears only beside one of them: whoever sees the word can tell who was masked.
So the corpus is asked how much each word of an item's documents says about it.
The measure is what remains unknown of the item to whoever sees the word: the
surprisal of the item given the word, over all documents. At 0 bits the word
occurs only with the item. Words that leave few bits are removed, those that
leave some more are generalised.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import small_side, stage
from tessera.plans.components import connected_components

# The patterns match from the first character of a run, and never give back what a run took:
# the matches are those of the plain patterns, found in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "term", "hint")
#: What stands for a span of each kind in a cleaned text.
MASKS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "", "[WORD]")
#: Spans that are gathered in one list before lists are joined.
BLOCK = 64
#: Hashes of a document's words that stand for it when near copies are told, and the share that copies have in common.
SKETCH, ALIKE = 32, 0.75
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: Column, kind: int) -> Column:
    """Matches of a pattern with their positions, which follow from the lengths of matches and gaps."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["hit"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    spans = _fold(parts, SPANS, lambda at, block: F.aggregate(block, _start(at, SPANS), add))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def _start(at: Column, kind: str) -> Column:
    return F.struct(at.alias("at"), F.array().cast(kind).alias("found"))


def _fold(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """Join what ``step`` finds in blocks of an array, each from the position ``at`` where the one before ended.

    A list that grows item by item is copied with each; in blocks, the work stays in proportion to the items.
    """
    def blocks(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))

    def add(done: Column, block: Column) -> Column:
        both = lambda found: F.struct(found["at"].alias("at"), F.concat(done["found"], F.array(found["found"])).alias("found"))
        return _once(step(done["at"], block), both)

    start = _start(F.lit(0), f"array<{kind}>")
    return _once(items, lambda items: F.aggregate(blocks(items), start, add, lambda done: F.flatten(done["found"])))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _low_part(part: Column) -> Column:
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) <= 3) & (F.concat(F.lit("0"), F.substring(short, 1, 3)).cast("int") <= 255)


def base_spans(text: Column) -> Column:
    """Array of structs ``start, kind, end, value`` of a text's pattern matches, by start, then kind.

    Positions count code points from 0, ends excluded; ``kind`` indexes
    ``KINDS``. IP parts are at most 255, cards have 14 to 19 digits and a right
    checksum, phone numbers 10 to 15 digits. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(SPANS)
    find = lambda pattern, kind: _spans(text, F.lit(pattern), kind)
    email = F.when(text.contains("@"), find(EMAIL, 0)).otherwise(none)
    ip = F.filter(find(IP, 1), lambda s: F.forall(F.split(s["value"], r"\."), _low_part))
    card = F.filter(find(CARD, 2), lambda s: F.length(_digits(s["value"])).between(14, 19) & F.call_function("luhn_check", _digits(s["value"])))
    phone = F.when(text.contains("+"), F.filter(find(PHONE, 3), lambda s: F.length(_digits(s["value"])).between(10, 15))).otherwise(none)
    numbers = F.when(text.rlike("[0-9][^0-9]?[0-9]"), F.concat(ip, card)).otherwise(none)
    return F.array_sort(F.concat(email, numbers, phone))


def _standing_words(text: Column) -> Column:
    """Distinct lower-case words of three letters or more that stand whole in a text, not inside an address."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\S)\p{L}{3,}+(?=[.,;:!?]*+(?!\S))"), F.lit(0)))


def _all_words(text: Column) -> Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word")


def _copy_groups(holding: DataFrame) -> DataFrame:
    """``context, group``: documents told apart by their sets of words, and one number for all that are near copies.

    A document's sketch are the lowest hashes of its words. Documents that share
    one of the lowest four are compared with the first of them.
    """
    sketch = F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, SKETCH)
    seen = stage(holding.groupBy("context").agg(F.first(sketch).alias("sketch")))
    keyed = seen.select("context", "sketch", F.explode(F.slice("sketch", 1, 4)).alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct("context", "sketch")).alias("first"))
    shared = F.size(F.array_intersect("sketch", "first.sketch"))
    alike = shared >= ALIKE * F.greatest(F.size("sketch"), F.size("first.sketch"))
    links = keyed.join(first, "key").where(alike & (F.col("context") != F.col("first.context")))
    roots = connected_components(links.select(F.col("context").alias("a"), F.col("first.context").alias("b")))
    return seen.select("context").join(roots.withColumnRenamed("node", "context"), "context", "left").select(
        "context", F.coalesce("root", "context").alias("group")
    )


def disclosing_terms(
    docs: DataFrame, text: str = "text", remove_from: float = 0.9, generalise_from: float = 0.7
) -> DataFrame:
    """``digest, terms, hints``: for each text, by its MD5, the words that are to be removed and to be generalised.

    Thresholds are given as the chance of the item in a document that holds the
    word; 0.9 leaves 0.15 bits unknown. They decide, however rare the item and
    wherever in its documents the word stands, once both are in two documents
    that are no near copies: within a single one, every word found nowhere else
    would give the item away. Counts are over all documents; texts without such
    words are left out.
    """
    values = F.array_distinct(F.transform(base_spans(F.col(text)), lambda s: F.lower(s["value"])))
    holding = stage(
        docs.select(values.alias("items"), F.col(text).alias("text")).where(F.size("items") > 0)
        .select("items", _standing_words(F.col("text")).alias("words"))
    ).withColumn("context", F.xxhash64(F.array_sort("words")))
    each = holding.join(small_side(stage(_copy_groups(holding))), "context").select(F.explode("items").alias("item"), "group", "words")
    differ = [F.min("group").alias("one"), F.max("group").alias("other")]
    items = small_side(stage(each.groupBy("item").agg(*differ).where("one < other").select("item")))
    beside = each.join(items, "item").select("item", "group", F.explode("words").alias("word"))
    together = stage(beside.groupBy("item", "word").agg(F.count("*").alias("both"), *differ).where("one < other").drop("one", "other"))
    words = small_side(stage(together.select("word").distinct()))
    every = docs.select(F.md5(text).alias("digest"), _all_words(F.col(text)))
    # Words are counted before they are looked up: each adds up where its documents lie, and the join has a row per word.
    counts = every.groupBy("word").agg(F.count("*").alias("with_word")).join(words, "word")
    levels = together.join(counts, "word").groupBy("word").agg(F.max(F.col("both") / F.col("with_word")).alias("level"))
    telling = small_side(stage(levels.where(F.col("level") >= generalise_from)))
    strong = F.col("level") >= remove_from
    return every.join(telling, "word").groupBy("digest").agg(
        F.array_sort(F.collect_set(F.when(strong, F.col("word")))).alias("terms"),
        F.array_sort(F.collect_set(F.when(~strong, F.col("word")))).alias("hints"),
    )


def find_personal_data(docs: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """Add ``personal``: all spans of a document, as ``base_spans`` gives them, with those of telling words.

    ``thresholds`` go to ``disclosing_terms``. Rows stay as they are, repeated
    ones included; a null or empty text has no spans; an empty table stays
    empty. A column named ``personal`` is replaced.
    """
    # It grows with the texts, so Spark decides by its size how to join it.
    telling = stage(disclosing_terms(docs, text, **thresholds))
    docs = docs.drop("personal")
    if telling.isEmpty():
        return docs.withColumn("personal", base_spans(F.col(text)))
    value = F.col(f"doc.`{text}`")

    def of_words(words: str, kind: int) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
        found = _spans(F.coalesce(value, F.lit("")), pattern, kind)
        return F.when(F.size(words) > 0, found).otherwise(F.array().cast(SPANS))

    joined = docs.select(F.struct("*").alias("doc"), F.md5(text).alias("digest")).join(telling, "digest", "left")
    spans = F.concat(base_spans(value), of_words("terms", 4), of_words("hints", 5))
    return joined.select("doc.*", F.array_sort(spans).alias("personal"))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its mask; of overlapping spans the first gives the mask for all."""
    kind = "array<string>"
    masks = F.array(*[F.lit(m) for m in MASKS])

    def mask(at: Column, block: Column) -> Column:
        # Positions are counted from the start of a string, so each block works on its own piece of the text.
        last = F.array_max(F.transform(block, lambda s: s["end"]))
        piece = F.substring(text, at + 1, F.greatest(last - at, F.lit(0)))

        def add(done: Column, span: Column) -> Column:
            kept = F.substring(done["piece"], done["at"] - done["from"] + 1, span["start"] - done["at"])
            parts = F.when(span["start"] >= done["at"], F.concat(done["found"], F.array(kept, F.get(masks, span["kind"])))).otherwise(done["found"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("found"), done["from"].alias("from"), done["piece"].alias("piece"))

        start = F.struct(at.alias("at"), F.array().cast(kind).alias("found"), at.alias("from"), piece.alias("piece"))
        return F.aggregate(block, start, add, lambda done: F.struct(done["at"].alias("at"), done["found"].alias("found")))

    def whole(spans: Column) -> Column:
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        masked = F.concat(F.array_join(_fold(spans, kind, mask), ""), F.substring(text, end + 1, F.length(text)))
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return _once(spans, whole)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
