"""URL filtering by pattern rules that are looked up by their rarest word.

Running every rule on every URL costs rules times URLs. Instead each rule is
filed under the one of its literal words that is rarest among the URLs. A URL's
own words then fetch the few rules that could match, and only those run their
regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[a-z0-9]+"


#: Longest label that a host name may have.
MAX_LABEL = 63


@dataclass(frozen=True)
class Rule:
    """A pattern with a verdict; of several that match, the one with the highest rank decides.

    ``pattern`` is searched in the lower-case host followed by the path; with
    ``apart``, words that run together in the host have hyphens between them
    there, and the path is in lower case. ``words`` are words that every URL it
    matches must hold, at least one.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0
    apart: bool = False


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start with ``path``; longer rules rank higher."""
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    whole = host + path
    # The last word of the path may go on in the URL, so only words that end inside the rule count.
    closed = path if path.endswith("/") else path.rpartition("/")[0]
    return Rule(whole, verdict, pattern, tuple(re.findall(WORD, host + " " + closed.lower())), 1000 + len(whole))


def host_rule(verdict: str, *words: str) -> Rule:
    """A rule for hosts that hold these words one after the other, such as ``free-bets`` or ``myfreebets``."""
    return Rule(f"host {' '.join(words)}", verdict, rf"\A[^/]*(?<![a-z0-9]){'-'.join(words)}(?![a-z0-9])", words, apart=True)


def path_rule(verdict: str, *words: str) -> Rule:
    """A rule for paths with a segment made of these words alone, such as ``/buy-pills/``."""
    return Rule(f"path {' '.join(words)}", verdict, rf"/{'[-_+]'.join(words)}(?=/|\Z)", words, apart=True)


def read_rules(lines: Iterable[str], verdict: str = "block") -> tuple[list[Rule], set[str]]:
    """Rules from lines such as ``host free bets`` or ``path casino``, and the words that hosts are split into.

    The latter are the words of host rules and of lines that start with ``with``.
    """
    rules, known = [], set()
    for line in lines:
        kind, *words = line.partition("#")[0].split() or [""]
        if kind == "path":
            rules.append(path_rule(verdict, *words))
        elif kind in ("host", "with"):
            known.update(words)
            rules += [host_rule(verdict, *words)] if kind == "host" else []
        elif kind:
            raise ValueError(f"a rule starts with host, path or with: {line!r}")
    return rules, known


def unwanted_pages() -> tuple[list[Rule], set[str]]:
    """The rules on unwanted kinds of pages that come with the library, and the words that hosts are split into."""
    return read_rules(Path(__file__).with_name("unwanted_urls.txt").read_text().splitlines())


@lru_cache(1 << 12)
def words_apart(host: str, known: frozenset[str]) -> str:
    """A host with hyphens between words that run together, where a label's part is made of known words alone."""

    def split(match: re.Match) -> str:
        run = match[0]
        if len(run) > MAX_LABEL or run in known:
            return run
        # Fewest words that make up the first i characters.
        ways: list[tuple[str, ...] | None] = [()] + [None] * len(run)
        for end in range(1, len(run) + 1):
            found = [(*ways[a], run[a:end]) for a in range(end) if ways[a] is not None and run[a:end] in known]
            ways[end] = min(found, key=len, default=None)
        return "-".join(ways[-1] or (run,))

    return re.sub(WORD, split, host)


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count_words(urls: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """URL rows that hold each of the rules' words whole; one small row per word reaches the driver."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("host_path"), F.lit(WORD), F.lit(0)))).alias("word")
    counts = urls.select(found).where(F.col("word").isin(sorted(words))).groupBy("word").count().collect()
    return {row["word"]: row["count"] for row in counts}


class RuleIndex:
    """Rules filed under their rarest word."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int], known: Iterable[str] = ()) -> None:
        self.by_word: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        self.known = frozenset(known)
        for rule in rules:
            if not rule.words:
                raise ValueError(f"rule {rule.name!r} has no word to be found by")
            word = min(rule.words, key=lambda w: (counts.get(w, 0), w))
            self.by_word.setdefault(word, []).append((rule, re.compile(rule.pattern)))

    def judge(self, host: str, path: str) -> Rule | None:
        """The matching rule of the highest rank, the first by name among equals."""
        whole, apart = host + path, words_apart(host, self.known) + path.lower()
        best = None
        for word in {*re.findall(WORD, host), *re.findall(WORD, apart)} & self.by_word.keys():
            for rule, pattern in self.by_word[word]:
                if (best is None or (-rule.rank, rule.name) < (-best.rank, best.name)) and pattern.search(apart if rule.apart else whole):
                    best = rule
        return best


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], known: Iterable[str] = (), url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add a struct column ``judged``: ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``known`` words are told apart where they run together in hosts. ``rule``
    names the deciding rule; without one it is null and the verdict is
    ``otherwise``. Null URLs and such without ``://`` have an empty host and
    path. Rows stay as they are, repeated ones included; a column named
    ``judged`` is replaced.
    """
    split = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = pages.select(split.alias("s")).select(F.concat("s.host", "s.path").alias("host_path"))
    index = RuleIndex(rules, _count_words(parts, {w for r in rules for w in r.words}), known)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def of_batch(batch: pa.Array) -> pa.Array:
        hosts, paths = batch.field("host"), batch.field("path")
        best = [index.judge(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        names = pa.array([r and r.name for r in best], pa.string())
        verdicts = pa.array([r.verdict if r else otherwise for r in best], pa.string())
        return pa.StructArray.from_arrays([hosts, paths, names, verdicts], ["host", "path", "rule", "verdict"])

    return pages.withColumn("judged", of_batch(split))
