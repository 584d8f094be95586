"""Language-model scores by online logistic mixing of hashed-context bit predictors.

A word is coded in ten binary decisions: five for how frequent it is in the
training texts, five for a hash of its letters. What remains is its share of the
words with that code. Each decision is predicted in three contexts (none, the
word before, the two words before) by its counts in all training texts. Contexts
are told apart by wide hashes of the words themselves, and their table grows with
the corpus: it is spread over the cluster, and texts get only the counts they ask for.
Their log odds are mixed with weights that a gate selects by the decision's
place. The mix is refined by an adaptive correction that depends on the word
before. Weights and corrections learn online from the first word of a text to its
last. They start from weights that all training texts set, each read with its own
words left out of the counts. Texts do not depend on each other, so many are read
side by side.

Words unknown to the training texts are one symbol, as in the smoothed unigram
score given beside. How likely it is follows from leaving each training word's
own occurrence out: a word seen once is unknown without it.

Word counts can outgrow any one machine, so they are never broadcast: texts are
tokenised in chunks with a vocabulary each, and every chunk gets the counts of its
own vocabulary. A chunk is one row of compressed numbers, which keeps what is
staged and shuffled at about the size of the texts' own Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources import folders

CLASS_BITS, HASH_BITS = 5, 5
BITS = CLASS_BITS + HASH_BITS
CONTEXTS = 3
#: Words tokenised with one vocabulary, at least.
CHUNK = 2_000_000
#: Words of the texts read side by side: many, so that a long text seldom goes on alone.
STEP = 500_000
LEARNING_RATE, REFINING_RATE = 0.02, 0.03
#: Log odds are kept in steps of one part in so many.
ODDS_STEPS = 10

DEPTH = np.arange(BITS, dtype=np.int32)
#: Whether each decision on the way to a code is a one (1) or a zero (-1).
SIGNS = np.where(np.arange(1 << BITS)[:, None] >> (BITS - 1 - DEPTH) & 1, 1, -1).astype(np.float16)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _press(values: np.ndarray) -> bytes:
    """Numbers as planes of bytes, lowest first, compressed: most high bytes are zero."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def _release(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is many times faster here than the hash table of ``np.unique``."""
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _places(found_in: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted array, looked up in order, so that neighbours share the processor's cache."""
    order = np.argsort(values, axis=None)
    places = np.empty(values.size, np.int64)
    places[order] = np.searchsorted(found_in, values.ravel()[order])
    return places.reshape(values.shape)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each table written here as soon as it is written."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Stage a table; also returns its folder, to be removed once later tables hold all that is needed."""
    spark = df.sparkSession
    path = scratch_path(spark, f"language-model-{name}")
    folders.about_to_create(spark, path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), path


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _tokenise(docs: DataFrame) -> DataFrame:
    """Chunks of texts as places in the chunk's vocabulary, and the vocabularies with their training counts.

    ``docs`` has the columns key, held_out and text.
    """
    kind = docs.schema[0].dataType.simpleString()
    texts = f"array<struct<key: {kind}, held_out: boolean, bytes: bigint, n_tokens: bigint>>"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 24, 0
        words, rows, tokens, lengths = _Vocabulary(), [], [], []

        def finish() -> Iterator[pa.RecordBatch]:
            # Texts of like length are read side by side, so that few steps serve a long one alone.
            by_length = np.argsort([-len(t) for t in tokens], kind="stable")
            about = pa.Table.from_batches(rows).take(by_length)
            ids, sizes = np.concatenate([tokens[i] for i in by_length]), np.array([len(tokens[i]) for i in by_length])
            training = np.repeat(~about["held_out"].to_numpy(), sizes)
            # Frequent words get low places, which compress well.
            order = np.argsort(-np.bincount(ids), kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            counts = np.bincount(ids[training], minlength=len(order))[order]
            columns = [pa.concat_arrays(about[c].chunks) for c in range(2)] + [pa.array(np.array(lengths)[by_length], pa.int64()), pa.array(sizes, pa.int64())]
            structs = pa.StructArray.from_arrays(columns, ["key", "held_out", "bytes", "n_tokens"])
            yield row(1, texts=pa.ListArray.from_arrays([0, len(structs)], structs), tokens=pa.array([_press(place[ids])], pa.binary()))
            names = list(words)
            for a in range(0, len(names), 100_000):
                some = order[a: a + 100_000]
                yield row(len(some), at=pa.array(np.arange(a, a + len(some)), pa.int32()), word=pa.array([names[i] for i in some], pa.binary()), n=pa.array(counts[a: a + len(some)]))

        def row(length: int, **columns: pa.Array) -> pa.RecordBatch:
            kinds = {"texts": text_kind, "tokens": pa.binary(), "at": pa.int32(), "word": pa.binary(), "n": pa.int64()}
            found = [columns.get(name, pa.nulls(length, kind)) for name, kind in kinds.items()]
            return pa.record_batch([pa.array(np.full(length, chunk, np.int64)), *found], ["chunk", *kinds])

        for batch in batches:
            text_kind = pa.list_(pa.struct([
                ("key", batch.schema.field(0).type), ("held_out", pa.bool_()), ("bytes", pa.int64()), ("n_tokens", pa.int64()),
            ]))
            about, start = batch.select([0, 1]).rename_columns(["key", "held_out"]), 0
            for i, value in enumerate(batch.column(2).cast(pa.large_binary())):
                text = value.as_py() or b""
                tokens.append(np.array([*map(words.__getitem__, text.lower().split()), words[b""]], np.int32))
                lengths.append(len(text))
                size += len(tokens[-1])
                if size >= CHUNK:
                    rows.append(about.slice(start, i + 1 - start))
                    yield from finish()
                    words, rows, tokens, lengths = _Vocabulary(), [], [], []
                    chunk, size, start = chunk + 1, 0, i + 1
            if start < batch.num_rows:
                rows.append(about.slice(start))
        if tokens:
            yield from finish()

    return docs.mapInArrow(tokenise, f"chunk long, texts {texts}, tokens binary, at int, word binary, n long")


def _codes(count: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Frequency class and hash of words; all zero for those that the training texts lack."""
    level = np.minimum(np.frexp(count)[1], (1 << CLASS_BITS) - 1)
    return np.where(count > 0, level << HASH_BITS | low, 0).astype(np.uint16)


def _encode(staged: DataFrame, words: DataFrame, total: int, distinct: int, in_code: np.ndarray) -> DataFrame:
    """One row per chunk: its texts with their unigram scores, their words, and each word's name and codes."""
    def encode(texts: pa.Table, words: pa.Table) -> pa.Table:
        at = words["at"].to_numpy()
        count, names = np.zeros(len(at), np.int64), np.zeros(len(at), np.uint64)
        count[at], names[at] = words["count"].to_numpy(), words["name"].to_numpy().view(np.uint64)
        low = (names & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
        code, without = _codes(count, low), _codes(count - 1, low)
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
        share = np.where(count > 0, np.log10(np.maximum(count, 1) / in_code[code]), 0.0)
        about = texts["texts"].combine_chunks().flatten()
        ids, sizes = _release(texts["tokens"][0].as_py(), np.int32), about.field("n_tokens").to_numpy()
        starts = np.cumsum(sizes) - sizes
        scores = [np.add.reduceat(of_word[ids], starts) for of_word in ((count > 0).astype(np.int64), base, share)]
        fields = ["key", "held_out", "bytes", "n_tokens"]
        about_all = pa.StructArray.from_arrays([*map(about.field, fields), *map(pa.array, scores)], [*fields, "n_known", "base_score", "share"])
        packed = [pa.array([_press(x)], pa.binary()) for x in (ids, names, code, without)]
        return pa.table([texts["chunk"], pa.ListArray.from_arrays([0, len(about_all)], about_all), *packed], ["chunk", "texts", "tokens", "names", "codes", "unseen"])

    kind = staged.schema["texts"].dataType.elementType["key"].dataType.simpleString()
    about = f"key: {kind}, held_out: boolean, bytes: bigint, n_tokens: bigint, n_known: bigint, base_score: double, share: double"
    texts = staged.where("tokens is not null").select("chunk", "texts", "tokens").groupBy("chunk")
    return texts.cogroup(words.select("chunk", "at", "count", "name").groupBy("chunk")).applyInArrow(
        encode, f"chunk long, texts array<struct<{about}>>, tokens binary, names binary, codes binary, unseen binary"
    )


def _decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's decisions, and which of them are taken: an unknown word has no hash."""
    return (codes[:, None] >> (BITS - 1 - DEPTH)) & 1, (codes[:, None] >= 1 << HASH_BITS) | (DEPTH < CLASS_BITS)


def _previous(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The values one and two words before, 0 at the start of a text."""
    joined = np.concatenate(values)
    starts = np.cumsum([0, *map(len, values)])[:-1]
    one, two = np.zeros_like(joined), np.zeros_like(joined)
    one[1:], two[2:] = joined[:-1], joined[:-2]
    one[starts] = two[starts] = 0
    two[np.minimum(starts + 1, len(two) - 1)] = 0
    return one, two


def _groups(codes: list[np.ndarray]) -> Iterator[slice]:
    """Slices of the texts with about ``STEP`` words each; a text's own state takes the room of some words."""
    start = size = 0
    for i, c in enumerate(codes):
        size += len(c) + 50
        if size >= STEP or i + 1 == len(codes):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _contexts(names: list[np.ndarray], width: int) -> np.ndarray:
    """Hashes ``[context, word]`` of the word and the two words before each word; the lowest ``BITS`` bits are free for its code."""
    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    before, before_that = _previous(names)
    one = mix(before + np.uint64(1))
    two = mix(one + mix(before_that + np.uint64(2)))
    return np.stack([mix(one), two]) >> np.uint64(64 - width) << np.uint64(BITS)


class _Chunk:
    """The texts of one row of ``_encode``, and the pairs of context and code that they count and ask for."""

    def __init__(self, row: dict[str, pa.Scalar], width: int) -> None:
        self.number, self.width = row["chunk"].as_py(), width
        self.about = row["texts"].values
        self.names, self.codes, self.unseen = (
            _release(row[c].as_py(), kind) for c, kind in (("names", np.uint64), ("codes", np.uint16), ("unseen", np.uint16))
        )
        self.training = ~self.about.field("held_out").to_numpy(zero_copy_only=False)
        self.texts = np.split(_release(row["tokens"].as_py(), np.int32), np.cumsum(self.about.field("n_tokens").to_numpy())[:-1])

    def groups(self) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
        """Slices of the texts, their words and the contexts of these."""
        for some in _groups(self.texts):
            yield some, self.texts[some], _contexts([self.names[t] for t in self.texts[some]], self.width)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs, sorted, with how often the training texts hold each."""
        asked, seen = [], []
        for some, texts, contexts in self.groups():
            ids = np.concatenate(texts)
            counted = np.repeat(self.training[some], [len(t) for t in texts])
            found, n = np.unique(contexts[:, counted] | self.unseen[ids[counted]].astype(np.uint64), return_counts=True)
            seen.append((found, n.astype(np.uint32)))
            asked = [_distinct(np.concatenate([*asked, _distinct(contexts | self.codes[ids].astype(np.uint64)), seen[-1][0]]))]
        pairs = asked[0]
        counts = np.zeros(len(pairs), np.uint32)
        for found, n in seen:
            counts[np.searchsorted(pairs, found)] += n
        return pairs, counts

    def inputs(self, answers: pa.Table, plain: np.ndarray, own: int = 0) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Slices of the texts, their codes, the codes aimed at, and the log odds ``[context, word, decision]`` of these.

        With ``own`` training texts are looked at as if each word's own occurrence were not counted.
        """
        pairs = self.pairs[0]
        odds = _unpack_odds(pairs, answers.sort_by("bucket")["parts"].to_pylist(), own)
        for some, texts, contexts in self.groups():
            ids = np.concatenate(texts)
            aims = self.codes[ids]
            if own:
                aims = np.where(np.repeat(self.training[some], [len(t) for t in texts]), self.unseen[ids], aims)
            found = odds[_places(pairs, contexts | aims.astype(np.uint64))].astype(np.float16) / np.float16(ODDS_STEPS)
            yield some, [self.codes[t] for t in texts], aims, np.concatenate([plain[own, aims][None], found]) * SIGNS[aims]


def _starts_node(pairs: np.ndarray, depth: int) -> np.ndarray:
    """Whether each sorted pair is the first one with its context and its first ``depth`` decisions."""
    node = pairs >> np.uint64(BITS - depth)
    return np.append(True, node[1:] != node[:-1])


def _sums(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts ``[depth, pair]`` of all sorted pairs that share a pair's context and its first decisions."""
    sums = np.empty((BITS + 1, len(pairs)), np.float32)
    for depth in range(BITS + 1):
        first = np.flatnonzero(_starts_node(pairs, depth))
        sums[depth] = np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    return sums


def _odds(sums: np.ndarray, own: int = 0) -> np.ndarray:
    """Log odds ``[decision, pair]`` in favour of each pair's own code, with ``own`` of its occurrences left out."""
    taken, other = np.maximum(sums[1:] - own, 0) + 0.3, sums[:-1] - sums[1:] + 0.3
    return np.log(taken / other)


def _pack_sums(pairs: np.ndarray, sums: np.ndarray) -> list[bytes]:
    """The sums of sorted pairs, as what was counted against each decision and then for the pair itself.

    Most of these are zero, and pairs that share their first decisions share one number.
    """
    parts = [*(sums[:-1] - sums[1:]), sums[-1]]
    return [_press(part[_starts_node(pairs, min(depth + 1, BITS))].astype(np.int64)) for depth, part in enumerate(parts)]


def _unpack_odds(pairs: np.ndarray, packed: list[list[bytes]], own: int = 0) -> np.ndarray:
    """Log odds ``[pair, decision]`` in steps, from the packed sums of successive slices of the pairs; see ``_odds``."""
    odds = np.empty((len(pairs), BITS), np.int8)
    below = np.zeros(len(pairs), np.float32)
    for depth in range(BITS, -1, -1):
        part = np.concatenate([_release(parts[depth], np.int64) for parts in packed]).astype(np.float32)
        above = below + part[np.cumsum(_starts_node(pairs, min(depth + 1, BITS))) - 1]
        if depth < BITS:
            odds[:, depth] = np.clip(np.rint(_odds(np.stack([above, below]), own)[0] * ODDS_STEPS), -127, 127)
        below = above
    return odds


def _count_contexts(coded: DataFrame, words: int, width: int) -> DataFrame:
    """The sums that each chunk asks for, over all training texts; columns: chunk, bucket, parts.

    Packed sums take less room than the odds that follow from them, with and without a word's own occurrence.

    Pairs of context and code are counted within a chunk, then added up in
    buckets by the context's hash; the buckets' number grows with the words.
    """
    bucket_bits = max(3, (words >> 21).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _Chunk({name: batch[name][i] for name in batch.schema.names}, width)
                pairs, counts = chunk.pairs
                buckets, first = np.unique(pairs >> np.uint64(width + BITS - bucket_bits), return_index=True)
                cuts = list(zip(first, np.append(first[1:], len(pairs))))
                yield pa.record_batch([
                    pa.array([chunk.number] * len(cuts), pa.int64()), pa.array(buckets.astype(np.int64)),
                    pa.array([_press(np.diff(pairs[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                    pa.array([_press(counts[a:b]) for a, b in cuts], pa.binary()),
                ], ["chunk", "bucket", "pairs", "counts"])
                # Make room before the next chunk is unpacked.
                del chunk, pairs, counts

    def answer(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(_release(x.as_py(), np.uint64), dtype=np.uint64) for x in rows["pairs"]]
        pairs = _distinct(np.concatenate(asked))
        counts = np.zeros(len(pairs), np.int64)
        places = [np.searchsorted(pairs, a) for a in asked]
        for place, n in zip(places, rows["counts"]):
            counts[place] += _release(n.as_py(), np.uint32)
        sums = _sums(pairs, counts)
        parts = pa.array([_pack_sums(a, sums[:, place]) for a, place in zip(asked, places)], pa.list_(pa.binary()))
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "parts": parts})

    asked = coded.mapInArrow(ask, "chunk long, bucket long, pairs binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, parts array<binary>")


def _read(
    weights: np.ndarray, codes: list[np.ndarray], inputs: np.ndarray, targets: list[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each text's decisions, and the weights learned from each.

    ``weights`` are those ``[context, decision]`` with which every text starts,
    ``inputs`` the log odds ``[context, word, decision]``.
    """
    aims = np.concatenate(targets or codes).astype(np.int32)
    before = _previous(codes)[0]
    bits, taken = _decisions(aims)
    # 1 or -1 for a decision taken, 0 for one that an unknown word lacks.
    signs = np.where(taken, 2 * bits - 1, 0).astype(np.float32)
    level = before >> HASH_BITS
    lengths = np.array([len(c) for c in codes])
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = starts[order], lengths[order]
    learned = np.repeat(weights[:, None].astype(np.float32), len(firsts), axis=1)
    refine = np.zeros((len(firsts), 1 << CLASS_BITS, BITS), np.float32)
    right = np.empty(signs.shape, np.float32)
    rows = np.arange(len(firsts))
    for step in range(int(lengths.max(initial=0))):
        open_to = int(np.searchsorted(-lengths, -step, side="left"))
        at, row = firsts[:open_to] + step, rows[:open_to]
        x, sign, gate = inputs[:, at].astype(np.float32), signs[at], level[at]
        fix = refine[row, gate]
        odds = fix.copy()
        for weight, value in zip(learned, x):
            odds += weight[:open_to] * value
        odds *= -sign
        chance = 1 / (1 + np.exp(np.minimum(odds, 15)))
        right[at] = chance
        wrong = sign * (1 - chance)
        refine[row, gate] = fix + REFINING_RATE * wrong
        wrong *= LEARNING_RATE
        for weight, value in zip(learned, x):
            weight[:open_to] += wrong * value
    right[signs == 0] = 1
    logs = np.log(right.prod(axis=1, dtype=np.float64))
    return np.add.reduceat(logs, starts), learned.swapaxes(0, 1)[np.argsort(order)]


def _starting_weights(coded: DataFrame, answers: DataFrame, width: int, plain: np.ndarray) -> np.ndarray:
    """Mean of the weights learned from every training text; even ones if there is none.

    The texts of a chunk that are read later start from what the earlier ones have learned.
    """
    even = np.full((CONTEXTS, BITS), 0.3)

    def learn(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, weights = _Chunk({name: texts[name][0] for name in texts.column_names}, width), even
        n, sums = 0, np.zeros(even.shape)
        for some, codes, aims, inputs in chunk.inputs(answers, plain, own=1):
            learned = _read(weights, codes, inputs, [aims])[1][chunk.training[some]]
            if len(learned):
                weights = learned.mean(axis=0, dtype=float)
                n, sums = n + len(learned), sums + weights * len(learned)
        return pa.table({"n": pa.array([n], pa.int64()), "sums": pa.array([sums.ravel().tolist()])})

    found = coded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(learn, "n long, sums array<double>")
    totals = found.agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(CONTEXTS * BITS)]).first()
    return np.array(totals[1:]).reshape(even.shape) / totals[0] if totals[0] else even


def _count_words(staged: DataFrame) -> DataFrame:
    """Each chunk's words with their counts in all training texts and a hash as their name; ``first`` marks one row per word."""
    same = Window.partitionBy("word")
    return staged.where("word is not null").select(
        "chunk", "at", "n", F.sum("n").over(same).alias("count"), F.xxhash64("word").alias("name"),
        (F.row_number().over(same.orderBy("chunk")) == 1).alias("first"),
    )


def _code_sizes(words: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of distinct training words, and of training tokens by code with and without their own occurrence."""
    low = F.col("name").bitwiseAND(F.lit((1 << HASH_BITS) - 1))

    def code(count: Column) -> Column:
        level = F.least(F.length(F.bin(count)), F.lit((1 << CLASS_BITS) - 1))
        return F.when(count > 0, level * (1 << HASH_BITS) + low).otherwise(0)

    # At most two rows for each of 1,024 codes.
    sizes = words.where("count > 0").groupBy(code(F.col("count")).alias("code"), code(F.col("count") - 1).alias("unseen")).agg(
        F.sum("n").alias("n"), F.sum(F.col("first").cast("long")).alias("words")
    ).toPandas()
    n = sizes["n"].to_numpy(float)
    by_code, by_unseen = (np.bincount(sizes[c].to_numpy(int), n, 1 << BITS) for c in ("code", "unseen"))
    return int(sizes["words"].sum()), by_code, by_unseen


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is false or null.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``. Words are lower-cased in A-Z, and an end follows the last.
    ``base_score`` is the log10 probability under unigram counts smoothed by 0.1,
    ``score`` that of the mixing model; ``bits_per_byte`` is the latter in bits
    per byte of text. Null and empty texts are an end alone. Repeated rows are
    scored alike and count as often as they occur. Without training texts all
    words are unknown and every decision starts even. Other columns are left out.
    """
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    with _shuffles_removed(spark):
        staged, tokens_folder = _write(_tokenise(docs.select(F.col(key).alias("key"), held.alias("held_out"), F.col(text).alias("text"))), "tokens")
        words, words_folder = _write(_count_words(staged), "words")
        distinct, by_code, by_unseen = _code_sizes(words)
        total = int(by_code.sum())
        coded, _ = _write(_encode(staged, words, total, distinct, np.maximum(by_code, 1)), "codes")
        for folder in (tokens_folder, words_folder):
            folders.remove_created(spark, folder)
        # Wide enough that one context in some thousands shares its hash with another.
        width = min(64 - BITS, (2 * total).bit_length() + 12)
        answers, _ = _write(_count_contexts(coded, total, width), "contexts")
        codes = np.arange(1 << BITS, dtype=np.uint64)
        plain = np.stack([_odds(_sums(codes, by_unseen), own).T for own in (0, 1)]).astype(np.float16)
        weights = _starting_weights(coded, answers, width, plain)

    def decide(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk({name: texts[name][0] for name in texts.column_names}, width)
        logs = [_read(weights, codes, inputs)[0] for _, codes, _, inputs in chunk.inputs(answers, plain)]
        return pa.Table.from_batches([pa.RecordBatch.from_struct_array(chunk.about)]).append_column("decided", pa.array(np.concatenate(logs)))

    about = coded.schema["texts"].dataType.elementType.add("decided", "double")
    texts = coded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(decide, about)
    score = F.col("share") + F.col("decided") / np.log(10)
    scored = texts.select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", score.alias("score"), "bytes"
    )
    return scored.withColumn("bits_per_byte", F.try_divide(-F.col("score") * float(np.log2(10)), F.col("bytes"))).drop("bytes")
