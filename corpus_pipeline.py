"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before kept; its result is written as Parquet and read again, so a
failure costs one stage. All stages but the last return the columns of
``documents``. Tables other than the documents come from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, personal_data, quality_rules, simhash
from tessera.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data, and the words that give it away, in every text."""
    found = personal_data.find_personal_data(docs)
    masked = personal_data.mask_spans(F.col("text"), F.col("personal"))
    return found.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weight; a document may be taken up to three times."""
    text = F.col("text")
    return mixing.repeat_documents(
        mixing.mix_sources(docs, mixing.word_count(text), mixing.letter_share(text), weights=(5, 2, 1), max_copies=3)
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers."""
    ids = bpe.Codec(docs, bpe.default_tokenizer()).encode(F.col("text"))
    encoded = docs.select("doc_id", "source", ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; intermediate tables go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
