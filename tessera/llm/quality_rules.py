"""Quality rules: fixed limits on text statistics, then an isolation forest over them.

Documents that are too short or mostly repeat themselves fail at once. For the
rest, an isolation forest judges the statistics together: random splits isolate
an unusual document after few cuts, so a short mean path marks it. The forest
learns from documents labelled good, and its threshold is the one that rejects
most documents labelled bad while at most ``max_good_loss`` of the good ones go.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bytes_of, first_by_hash, stage

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

#: Whole-number statistics of a text, in the order of the struct that ``text_statistics`` returns.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_lower", "n_digits", "n_marks", "n_same_as_last", "n_distinct_words")


def _repeated_words(ids: np.ndarray) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice."""
    if len(ids) <= WINDOW:
        return 0
    # Rank pairs, then pairs of pairs, and so on: equal ranks mean equal windows, without hashing.
    ranks, width = ids, 1
    while width < WINDOW:
        joined = ranks[:-width] * len(ids) + ranks[width:]
        ordered = np.sort(joined)
        if not (ordered[1:] == ordered[:-1]).any():
            return 0
        ranks, width = np.unique(joined, return_inverse=True)[1].astype(np.int64), width * 2
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The statistics named in ``COUNTS``, of a whole text."""
    words = text.split()
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    of = lambda wanted: int(chars[list(wanted)].sum())
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words), len(text) - of(range(0x80, 0xC0)) - of(b" \t\n\v\f\r"), of(SYMBOLS),
        len(lines) - len(set(lines)), _repeated_words(ids), len(lines), of(range(65, 91)), of(range(97, 123)),
        of(b"0123456789"), of(b"!?.,;:"), int((ids[1:] == ids[:-1]).sum()), len(seen),
    )


def text_statistics(text: Column) -> Column:
    """Struct of the statistics in ``COUNTS`` for a text column; a null text has none of anything."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(t) for t in bytes_of(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    return of_batch(text)


def features(rows: np.ndarray) -> np.ndarray:
    """Scale-free features of rows of statistics: shares and mean lengths rather than totals.

    One repeated line, such as a heading that also closes the text, is usual.
    Beyond a symbol in every other word, more symbols say nothing more.
    """
    c = dict(zip(COUNTS, rows.astype(np.float64).T))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    return np.stack([
        np.log(chars / words), np.minimum(c["n_symbols"] / words, 0.5), c["n_upper"] / letters, c["n_digits"] / chars,
        np.minimum(c["n_marks"] / words, 3), np.maximum(c["n_dup_lines"] - 1, 0) / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
        c["n_same_as_last"] / words, c["n_distinct_words"] / words ** 0.85, (c["n_upper"] + c["n_lower"]) / chars,
    ], axis=1)


@dataclass
class IsolationForest:
    """Random trees as arrays ``[tree, node]``; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    normal: float

    @staticmethod
    def fit(
        rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 5
    ) -> IsolationForest:
        """Grow trees over ``sample`` of the ``rows`` each, down to single rows or the usual depth.

        Splits fall anywhere in the box from ``low`` to ``high``, not only
        between the rows: a statistic that is zero in all good documents still
        gets splits, and a document beyond them lands in an empty, shallow leaf.
        """
        rng, levels = np.random.default_rng(seed), int(np.ceil(np.log2(sample)))
        size = 2 ** (levels + 1) - 1
        feature, split = np.full((trees, size), -1), np.zeros((trees, size))
        depth = np.zeros((trees, size))
        open_to = np.flatnonzero(high > low)
        for t in range(trees):
            todo = [(0, 0, rows[rng.permutation(len(rows))[:sample]], low, high)]
            while todo:
                node, level, part, low_here, high_here = todo.pop()
                if level == levels or len(part) < 2 or not len(open_to):
                    depth[t, node] = level + mean_path(len(part))
                    continue
                f = rng.choice(open_to)
                at = rng.uniform(low_here[f], high_here[f])
                feature[t, node], split[t, node] = f, at
                left = part[:, f] <= at
                below, above = high_here.copy(), low_here.copy()
                below[f] = above[f] = at
                todo += [(2 * node + 1, level + 1, part[left], low_here, below),
                         (2 * node + 2, level + 1, part[~left], above, high_here)]
        return IsolationForest(feature, split, depth, mean_path(min(sample, len(rows))) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1; higher means isolated sooner."""
        total, at_row = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[at_row, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.normal)


def mean_path(n: int) -> float:
    """Mean number of random splits that isolate one of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _rows(stats: pa.StructArray) -> np.ndarray:
    return np.stack([stats.field(name).to_numpy(zero_copy_only=False) for name in COUNTS], axis=1)


def fails_limits(stats: Column) -> Column:
    """Too few words, or too many inside repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def anomaly(stats: Column, forest: IsolationForest | None) -> Column:
    """Column of anomaly scores, 0 to 1, for a column of ``text_statistics``; 0 without a forest."""
    if forest is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def of_batch(batch: pa.Array) -> pa.Array:
        return pa.array(forest.score(features(_rows(batch))), pa.float64())

    return of_batch(stats)


def fit_rules(
    stats: DataFrame, labels: DataFrame, key: str = "doc_id", max_fit_rows: int = 20_000, max_good_loss: float = 0.002
) -> tuple[IsolationForest | None, float]:
    """Fit the forest and its threshold; ``stats`` has the key and a column ``stats``.

    The trees learn from the good ones among at most ``max_fit_rows`` labelled
    documents that pass the fixed limits, chosen by a hash of the key. The threshold uses all
    labelled documents, counted in bins of the score. Without good documents
    there is no forest, and only the fixed limits decide. Without bad ones
    the threshold is the strictest that ``max_good_loss`` allows.
    """
    labelled = stage(
        stats.join(labels.select(F.col(key), F.col("quality")).where("quality is not null"), key).where(~fails_limits(F.col("stats")))
    )
    sample = first_by_hash(labelled, key, max_fit_rows).select("quality", "stats.*").toPandas()
    rows, good = features(sample[list(COUNTS)].to_numpy()), (sample["quality"] == 1).to_numpy()
    if not good.any():
        return None, 1.0
    forest = IsolationForest.fit(rows[good], rows.min(axis=0), rows.max(axis=0))
    bins = 2000
    counted = np.zeros((2, bins + 1))
    binned = labelled.select("quality", F.floor(anomaly(F.col("stats"), forest) * bins).cast("int").alias("bin"))
    for row in binned.groupBy("quality", "bin").count().collect():
        counted[int(row["quality"] == 1), row["bin"]] += row["count"]
    above = counted[:, ::-1].cumsum(axis=1)[:, ::-1]
    allowed = np.flatnonzero(above[1] <= max_good_loss * counted[1].sum())
    if not len(allowed):
        return forest, 1.0
    best = allowed[np.flatnonzero(above[0][allowed] == above[0][allowed].max())[-1]]
    return forest, float(best / bins)


def judge_statistics(stats: DataFrame, labels: DataFrame, key: str = "doc_id", **fit) -> DataFrame:
    """Add ``failed`` (fixed limits), ``anomaly`` and ``kept`` to rows of the key and ``stats``.

    ``labels`` holds the key and ``quality`` (1 good, 0 bad); ``fit`` goes to
    ``fit_rules``. Repeated rows are judged alike; a text without words fails.
    An empty table stays empty.
    """
    forest, limit = fit_rules(stats, labels, key, **fit)
    judged = stage(stats.select(key, "stats", anomaly(F.col("stats"), forest).alias("anomaly")))
    failed = fails_limits(F.col("stats"))
    return judged.withColumn("failed", failed).withColumn("kept", ~failed & (F.col("anomaly") < limit))


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", **fit
) -> DataFrame:
    """The documents that pass the limits and the forest, with all their columns.

    The texts are read twice, to fit and to filter, so that none is shuffled.
    """
    stats = stage(docs.select(key, text_statistics(F.col(text)).alias("stats")))
    forest, limit = fit_rules(stats, labels, key, **fit)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(t) for t in bytes_of(texts)], np.int64).reshape(-1, len(COUNTS))
        words, repeated = rows[:, COUNTS.index("n_words")], rows[:, COUNTS.index("n_repeat_words")]
        kept = (words >= MIN_WORDS) & (100 * repeated <= MAX_REPEAT_PERCENT * words)
        if forest is not None:
            kept &= forest.score(features(rows)) < limit
        return pa.array(kept)

    return docs.where(good(F.col(text)))
