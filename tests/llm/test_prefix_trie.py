"""The conversation trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tessera.llm import jobs, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, first int"


def brute(rows):
    """All nodes of the rebuilt conversations, by their sequence of turns."""
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        turns = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    rows = [
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    ]
    return sorted(rows, key=repr)


def check(spark, workdir, rows):
    path = f"{workdir}/{len(rows)}"
    spark.createDataFrame(rows, TURNS).repartition(5).write.parquet(f"{path}/conversations.parquet")
    found = jobs.build_conversation_trie(spark, path)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute(rows)


def test_trie_matches_brute_force(spark, workdir):
    # Made-up turns: few texts, so that conversations share beginnings; some conversations repeat whole ones.
    rng = random.Random(4)
    texts = ["hello", "hello there", "", None, "Ünï 😀", "no", "yes " * 5000]
    rows = []
    for c in [*range(0, 260), 600, 601, 777, 10**12]:
        n = rng.choice([1, 2, 3, 7, 9])
        turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for t in range(n)]
        rows += [(*t, "mine", 1) for t in turns]
    rows += [(5, None, "user", "before all", "mine", 1), (5, 0, None, None, "mine", 1), *rows[40:44], (None, 0, "user", "no key", "mine", 1)]
    check(spark, workdir, rows)


def test_long_and_shared_conversations(spark, workdir):
    rows = [(c, t, "user", f"turn {t if t != 270 else c}", None, 0) for c in (0, 1, 2, 100) for t in range(300)]
    rows += [(c, 0, "user", "alone", None, 0) for c in range(200, 1200)]
    check(spark, workdir, rows)


def test_empty_table(spark, workdir):
    spark.createDataFrame([], TURNS).write.parquet(f"{workdir}/conversations.parquet")
    assert jobs.build_conversation_trie(spark, workdir).count() == 0


@pytest.mark.parametrize("width", [3, 17, 49, 256])
def test_children_keep_their_nodes_in_every_layout(width):
    children = prefix_trie.Children()
    order = random.Random(width).sample(range(256), width)
    nodes = {b: prefix_trie.Node(bytes([b])) for b in order}
    for b in order:
        children.put(b, nodes[b])
    other = prefix_trie.Node(b"other")
    children.put(order[0], other)
    nodes[order[0]] = other
    assert all(children.get(b) is nodes.get(b) for b in range(256))
    assert sorted(map(id, children)) == sorted(map(id, nodes.values()))
