"""Language identification with n-gram filters that answer for all languages at once.

Every language has a Bloom filter of the letter sequences (four bytes of UTF-8)
that are typical of it. The filters are bit-sliced: a slot holds one bit per
language, so three lookups and an AND tell which languages hold an n-gram. A
text's n-grams are counted per language, the counts are corrected for the
filters' false positives, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stage

UNKNOWN = "und"
HASHES = 3
#: Bytes of text turned into n-grams at once.
BLOCK = 1 << 20
#: An n-gram is typical of a language if it makes up at least this share of its n-grams; so at most 50,000 are.
LEAST_SHARE = 2e-5
#: ... and if no other language uses it this many times as often. Foreign passages thus add nothing.
MOST_OFTEN_ELSEWHERE = 4.0

_LETTER = regex.compile(r"\p{L}").search


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The four-byte n-grams of a lower-case text as integers, in blocks."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    for start in range(0, max(len(data) - 3, 0), BLOCK):
        part = data[start: start + BLOCK + 3].astype(np.uint32)
        yield part[:-3] << 24 | part[1:-2] << 16 | part[2:-1] << 8 | part[3:]


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``slots[s, w]`` has a bit for each language of word ``w``."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for each language's n-grams, sized to about one false positive in a hundred."""
        languages = sorted(grams)
        most = max([len(g) for g in grams.values()], default=1)
        bits = max(10, int(np.ceil(np.log2(10 * most))))
        slots = np.zeros((1 << bits, (len(languages) + 63) // 64), np.uint64)
        for i, language in enumerate(languages):
            for at in LanguageFilters.places(grams[language], bits):
                slots[at, i // 64] |= np.uint64(1 << (i % 64))
        full = [((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
        return LanguageFilters(languages, slots, np.array(full) ** HASHES)

    @staticmethod
    def places(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        """Slots of n-grams under each hash function."""
        wide = grams.astype(np.uint64)
        for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
            yield ((wide * np.uint64(odd)) >> np.uint64(64 - bits)).astype(np.int64)

    def counts(self, text: str) -> np.ndarray:
        """N-grams of a text found in each language, less the expected false positives."""
        bits, total = int(np.log2(len(self.slots))), 0
        found = np.zeros(len(self.languages))
        for grams in ngrams(text):
            masks = None
            for at in self.places(grams, bits):
                masks = self.slots[at] if masks is None else masks & self.slots[at]
            total += len(grams)
            for i in range(len(found)):
                found[i] += np.count_nonzero(masks[:, i // 64] & np.uint64(1 << (i % 64)))
        return np.maximum(found - total * self.false_positives, 0) / np.maximum(1 - self.false_positives, 1e-9)


def fit_filters(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Learn the filters from all rows of ``docs`` that have a text and a language.

    N-grams are counted per language over whole texts. What reaches the driver
    is bounded by ``LEAST_SHARE`` for each language, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for language in sorted(set(languages)):
                waiting, size = [], 0
                for i in [*np.flatnonzero(languages == language).tolist(), None]:
                    for grams in ngrams(batch.column(0)[i].as_py()) if i is not None else ():
                        waiting.append(grams)
                        size += len(grams)
                    if waiting and (i is None or size > 4 * BLOCK):
                        values, n = np.unique(np.concatenate(waiting), return_counts=True)
                        names = pa.array([language] * len(values), pa.string())
                        yield pa.record_batch([names, pa.array(values.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])
                        waiting, size = [], 0

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    grams = stage(known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total")).collect()
    if not totals:
        return LanguageFilters.build({})
    total = F.create_map(*[F.lit(x) for row in totals for x in (row["lang"], float(row["total"]))])
    shares = grams.withColumn("share", F.col("n") / total[F.col("lang")]).where(F.col("share") >= LEAST_SHARE)
    highest = shares.groupBy("gram").agg(F.max("share").alias("highest"))
    typical = shares.join(highest, "gram").where(F.col("share") * MOST_OFTEN_ELSEWHERE >= F.col("highest"))
    frame = typical.select("lang", "gram").toPandas()
    learned = {row["lang"]: np.zeros(0, np.uint32) for row in totals}
    learned |= {name: part.to_numpy().astype(np.uint32) for name, part in frame.groupby("lang")["gram"]}
    return LanguageFilters.build(learned)


def predict_language(text: Column, filters: LanguageFilters) -> Column:
    """Struct column ``lang_pred, score`` for a text column.

    ``score`` is the winner's part of all corrected counts. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if no
    language was learned. A text with letters but no known n-gram gets the
    first language by name, with score 0; so do ties.
    """

    @F.arrow_udf("lang_pred string, score double")
    def of_batch(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for value in texts:
            text = value.as_py()
            if not text or not filters.languages or not _LETTER(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = filters.counts(text)
            best = int(counts.argmax())
            names.append(filters.languages[best])
            scores.append(float(counts[best] / counts.sum()) if counts[best] > 0 else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return of_batch(text)
