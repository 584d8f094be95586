"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_copies, language_id, language_model, mixing, nearest, personal_data, prefix_trie, quality_rules, quality_votes, simhash, url_rules, whitening
from tessera.llm.common import crc_remainder, stage


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1, repeating."""
    text = F.col("text")
    sized = stage(_read(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(text).alias("size"), mixing.letter_share(text).alias("quality")
    ))
    mixed = mixing.mix_sources(sized, F.col("size"), F.col("quality"), weights=(5, 2, 1), budget=1.0, max_copies=3)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    stats = stage(_read(spark, tables_dir, "documents").select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats")))
    judged = quality_rules.judge_statistics(stats, _read(spark, tables_dir, "labels"))
    counts = [f"stats.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, F.col("failed").alias("base_failed"), "kept", "anomaly")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    held_out = crc_remainder("doc_id", 4) == 2
    voters = quality_votes.fit_voters(docs.where(~held_out), _read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_votes.quality_score(F.col("text"), voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to.

    ``tokenizer_file`` defaults to the word-level tokenizer in the folder that TOKENIZER_DIR names.
    """
    docs = _read(spark, tables_dir, "documents")
    codec = bpe.Codec(docs, tokenizer_file or bpe.default_tokenizer())
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest.nearest_neighbours(_read(spark, tables_dir, "embeddings"), "id % 100 = 0", k=10)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL by site rules, then by rules on unwanted hosts and paths."""
    sites = [
        url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "example.net", "/en/"),
        url_rules.site_rule("block", "example.com", "/de/"), url_rules.site_rule("allow", "org", "/fr/"),
    ]
    unwanted, known = url_rules.unwanted_pages()
    judged = url_rules.judge_urls(_read(spark, tables_dir, "pages").select("page_id", "url"), [*sites, *unwanted], known)
    rule = F.col("judged.rule")
    return judged.select(
        "page_id", "judged.host", "judged.path", F.when(rule.isin([s.name for s in sites]), rule).alias("rule"),
        "judged.verdict", rule.alias("decided_by"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = crc_remainder("doc_id", 3) == 1
    filters = language_id.fit_filters(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.predict_language(F.col("text"), filters).alias("p")
    ).select("doc_id", "held_out", "p.lang_pred", "p.score")


def find_personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    spans = personal_data.find_personal_data(docs).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"] < 4)
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])],
        F.sha2(personal_data.describe_spans(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.describe_spans(F.col("personal")).alias("spans"),
    )


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models learned from nine tenths of them."""
    return language_model.score_texts(_read(spark, tables_dir, "documents"), crc_remainder("doc_id", 10) == 0)


def build_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, each opening with up to five turns of its family's first one."""
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return prefix_trie.conversation_trie(_read(spark, tables_dir, "conversations"), shared, family=100, most_shared=5)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every vector, one row each."""
    found = whitening.whiten(_read(spark, tables_dir, "embeddings"), components=16)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error"
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the document of it that stays."""
    found = exact_copies.exact_copies(_read(spark, tables_dir, "documents"), digest_all=True)
    return found.withColumnRenamed("digest", "text_sha256")
