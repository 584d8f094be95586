"""The corpus pipeline: what each stage does to the documents of the one before, and the whole run."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tessera.llm import bpe


def test_stages_and_run(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality rules", "near duplicates", "personal data", "source mix", "token ids"]
    keys = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    apply = lambda name, given: stages[name](spark, given, sf001).cache()

    good = apply("quality rules", docs)
    assert good.columns == docs.columns and keys(good) < keys(docs)
    alone = apply("near duplicates", good.unionByName(good))
    assert alone.columns == docs.columns and alone.count() == len(keys(alone)) <= good.count()
    masked = apply("personal data", alone)
    assert masked.columns == docs.columns and keys(masked) == keys(alone)
    assert masked.where("text rlike '[A-Za-z0-9]@[A-Za-z0-9-]+[.][A-Za-z]'").isEmpty()
    mixed = apply("source mix", masked)
    assert mixed.columns == docs.columns and keys(mixed) <= keys(masked)
    assert mixed.groupBy("doc_id").count().where("count > 3").isEmpty()

    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.columns == ["doc_id", "source", "token_ids", "n_tokens"] and keys(encoded) == keys(mixed)
    row = encoded.orderBy("doc_id").first()
    text = mixed.where(f"doc_id = {row['doc_id']}").first()["text"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    assert np.frombuffer(row["token_ids"], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
