"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import exact_copies, jobs

DOCS = "doc_id long, text string, digest string, slot int"


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), (size, doc_id) == min(group), hashlib.sha256(solid.encode()).hexdigest())
        for solid, group in groups.items() for size, doc_id in group
    )


def test_copies_match_brute_force(spark, workdir):
    rng = random.Random(5)
    long = "".join(rng.choices("abcé 😀\n", k=40_000))
    texts = [None, "", " \n\t\x0b\x0c\r ", "a b", "ab", " a  b", "a b", "A b", "\x1ca b", long, long + "x", long + "y", long.replace(" ", "  ")]
    # The last ones agree in length and beginning only.
    texts += [f"{'same start ' * 60}{i:05d}" for i in range(50)] + ["copy of many"] * 400
    rows = list(enumerate(rng.sample(texts * 2, 2 * len(texts))))
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], DOCS).repartition(6)
    docs.write.parquet(f"{workdir}/documents.parquet")
    found = jobs.find_exact_copies(spark, workdir)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == brute(rows)
    some = exact_copies.exact_copies(docs)
    assert sorted(tuple(r)[:4] for r in some.collect()) == [r[:4] for r in brute(rows)]
    assert all((r["digest"] is None) <= (r["group_size"] == 1) for r in some.collect())


def test_unique_texts_are_not_read_in_full(spark):
    docs = spark.createDataFrame([(i, "x" * i, None, 0) for i in range(1, 60)], DOCS)
    assert exact_copies.exact_copies(docs).where(F.col("digest").isNotNull()).count() == 0


def test_repeated_rows_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "t", None, 0)] * 3 + [(None, "t", None, 0), (None, "other", None, 0)], DOCS)
    found = exact_copies.exact_copies(docs)
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in found.where("group_size > 1").collect()) == [(0, 1, 4), (1, 1, 4), (1, 1, 4), (1, 1, 4)]
    assert found.where("kept").count() == 2
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
