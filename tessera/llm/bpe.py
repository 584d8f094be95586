"""Byte-pair encoding and decoding with a lexicon of frequent words.

Merging is slow, and most words of a corpus are repeats of a few. So the most
frequent words are encoded once and compiled into a minimal acyclic transducer:
an automaton that shares prefixes and suffixes, and whose arcs carry numbers
that add up to a word's place in a table of token ids. The automaton is written
to the shared folder, shipped to every executor and memory-mapped there. Words
outside the lexicon are merged exactly, so the ids never depend on it.

This serves tokenizers whose model is a BPE over whole words: text is put in
NFC and lower case, split by the tokenizer's pattern, and white space dropped.
"""

from __future__ import annotations

import io
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.build import stage
from tessera.session import scratch_path

#: Words kept in a worker's memory before it starts afresh.
MEMORY_WORDS = 500_000
#: Characters of texts whose new words are looked up together.
BLOCK_CHARS = 500_000


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def build_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their token ids into one flat integer array.

    Words are added in order; a state is merged with an equal one as soon as no
    further word can pass through it, which keeps the automaton minimal. Layout:
    number of states, arcs and words; arcs sorted by ``state * 256 + byte`` as
    (key, target, skip); final states; offsets of the words' ids; the ids.
    """
    ordered = sorted(words)
    known: dict[tuple, int] = {}
    sizes: list[int] = []  # words below each finished state

    def finish(node: list) -> int:
        signature = (node[0], tuple(node[1].items()))
        if signature not in known:
            known[signature] = len(known)
            sizes.append(node[0] + sum(sizes[target] for target in node[1].values()))
        return known[signature]

    path: list[list] = [[False, {}]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = finish(path.pop())
            path[-1][1][last[len(path) - 1]] = done

    for word in ordered:
        shared = len(os.path.commonprefix([word, last]))
        close(shared)
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    root = finish(path[0])
    arcs, final = [], np.zeros(len(known), np.int64)
    for (ends, targets), state in known.items():
        final[state], skip = ends, int(ends)
        for byte, target in targets:
            arcs.append((state * 256 + byte, target, skip))
            skip += sizes[target]
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    ids = [words[w] for w in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    head = np.array([len(known), len(table), len(ordered), root], np.int64)
    return np.concatenate([head, *table.T, final, ends, np.array([i for x in ids for i in x], np.int64)])


class Lexicon:
    """Looks words up in the array of ``build_lexicon``, many at a time."""

    def __init__(self, data: np.ndarray) -> None:
        states, arcs, words, self.root = map(int, data[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        parts = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = parts

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        found = np.full(len(words), -1)
        for i in range(int(lengths.max(initial=0)) + 1):
            ended = alive[lengths[alive] == i]
            found[ended] = np.where(self.final[state[ended]] > 0, place[ended], -1)
            alive = alive[lengths[alive] > i]
            if not len(alive):
                break
            key = state[alive] * 256 + letters[starts[alive] + i]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            right = self.keys[arc] == key
            alive, arc = alive[right], arc[right]
            state[alive] = self.targets[arc]
            place[alive] += self.skips[arc]
        return found

    def tokens(self, place: int) -> np.ndarray:
        return self.ids[self.ends[place]: self.ends[place + 1]]


class WordBpe:
    """Splits, encodes and decodes texts as the tokenizer in a ``tokenizers`` JSON text does."""

    def __init__(self, definition: str, lexicon: Lexicon | None = None) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters_known: set[str] = set()
        self.lexicon = lexicon
        splits = [p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]).findall
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        size = max([*rules["model"]["vocab"].values(), *self.special.values()]) + 1
        self.names = np.full(size, "", object)
        for name, i in [*rules["model"]["vocab"].items(), *self.special.items()]:
            self.names[i] = name
        # Byte-level BPE writes each byte as a visible character: itself if printable, else one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.memory: dict[str, bytes] = {}  # token ids of words

    @staticmethod
    def parts(text: str) -> list[str]:
        """A text cut at blanks and line feeds.

        No word and no special token spans these characters, and they affect no
        neighbour's normal form, so each part has its words whatever surrounds it.
        """
        return text.replace("\n", " ").split(" ")

    def is_known(self, text: str) -> bool:
        """Whether Python's Unicode tables know all characters of a text."""
        if text.isascii():
            return True
        new = set(text) - self.letters_known
        self.letters_known |= {c for c in new if unicodedata.category(c) != "Cn"}
        return new <= self.letters_known

    def pieces(self, part: str) -> list[str]:
        """Words of a text or a part of it, in order; special tokens come as they are.

        So do parts with characters that are newer than Python's Unicode tables:
        the tokenizer itself, whose tables may know them, encodes these parts.
        """
        if self.is_known(part):
            return self._words_of(part)
        found = []
        for piece in self.parts(part):
            found += self._words_of(piece) if self.is_known(piece) else [piece]
        return found

    def _words_of(self, part: str) -> list[str]:
        if not any(name in part for name in self.special):
            return self.words(self.normal(part))
        found = []
        for i, plain in enumerate(self.cut(part)):
            found += [plain] if i % 2 else self.words(self.normal(plain))
        return found

    @staticmethod
    def normal(text: str) -> str:
        """NFC and lower case, letter by letter: a capital sigma never becomes a final one."""
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, word: str) -> list[int]:
        """Token ids of one word by the merges."""
        if word in self.special:
            return [self.special[word]]
        if not self.is_known(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]

    def learn(self, words: Iterable[str]) -> None:
        """Put the ids of new words in memory, from the lexicon or else by merging."""
        new = list(words)
        places = self.lexicon.find([w.encode() for w in new]).tolist() if self.lexicon and new else [-1] * len(new)
        for word, place in zip(new, places):
            ids = self.merge(word) if place < 0 else self.lexicon.tokens(place)
            self.memory[word] = pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        block, size = [], 0
        for text in texts:
            block.append(self.pieces(text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> list[bytes]:
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        self.learn(set().union(*block).difference(self.memory))
        return [b"".join(map(self.memory.__getitem__, words)) for words in block]

    def decode(self, ids: bytes) -> str:
        """Names of the tokens, joined by spaces: the tokenizer defines no other decoder."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")])


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write bytes to the shared folder and ship them to every executor; returns the name to open them by."""
    path = scratch_path(spark, name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(data)
    stream.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def _load(definition: str, lexicon: str | None) -> WordBpe:
    with open(SparkFiles.get(definition), encoding="utf-8") as file:
        text = file.read()
    return WordBpe(text, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")) if lexicon else None)


def count_words(texts: DataFrame, definition: str) -> DataFrame:
    """``word, n`` over a one-column table of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, parts = _load(definition, None), Counter()

        def flush() -> pa.RecordBatch:
            counts = Counter()
            for part, n in parts.items():
                for word in coder.pieces(part):
                    counts[word] += n
            parts.clear()
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                parts.update(coder.parts(text.as_py() or ""))
                if len(parts) > MEMORY_WORDS:
                    yield flush()
        yield flush()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words of ``word, n``: at most ``most``, and none that occurs once.

    Words are first counted by steps of their frequency, so the driver receives
    only those that it keeps, from however many partitions. A step that would
    exceed ``most`` is left out whole.
    """
    step = F.floor(F.log2("n") * 32)
    repeated = stage(counts.where("n > 1").withColumn("step", step))
    first, total = None, 0
    for row in repeated.groupBy("step").count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > most:
            break
        first = row["step"]
    return [] if first is None else [r["word"] for r in repeated.where(F.col("step") >= first).select("word").collect()]


class Codec:
    """Columns that encode and decode, for one tokenizer and the lexicon of one corpus.

    ``tokenizer_file`` is read by the driver. The lexicon holds up to
    ``lexicon_words`` of the most frequent words of all texts of ``docs``; it
    decides speed, never results. A null text counts as empty; an empty one has no ids.
    """

    def __init__(self, docs: DataFrame, tokenizer_file: str, text: str = "text", lexicon_words: int = 50_000) -> None:
        spark = docs.sparkSession
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = file.read()
        self.definition = share_file(spark, "tokenizer", definition.encode())
        top = frequent_words(count_words(docs.select(text), self.definition), lexicon_words)
        coder = WordBpe(definition)
        buffer = io.BytesIO()
        np.save(buffer, build_lexicon({word.encode(): coder.merge(word) for word in top}))
        self.lexicon = share_file(spark, "lexicon", buffer.getvalue())

    def encode(self, text: Column) -> Column:
        """Token ids as a binary column of little-endian unsigned 32-bit integers."""
        definition, lexicon = self.definition, self.lexicon

        @F.arrow_udf("binary")
        def of_batch(texts: pa.Array) -> pa.Array:
            coder = _load(definition, lexicon)
            return pa.array(coder.encode(t.as_py() or "" for t in texts), pa.binary())

        return of_batch(text)

    def decode(self, ids: Column) -> Column:
        """Text of a binary column of token ids; null ids give an empty text."""
        definition, lexicon = self.definition, self.lexicon

        @F.arrow_udf("string")
        def of_batch(batch: pa.Array) -> pa.Array:
            coder = _load(definition, lexicon)
            return pa.array([coder.decode(i.as_py() or b"") for i in batch], pa.string())

        return of_batch(ids)
