"""Conversations that begin alike, as a trie of their turns.

Every turn becomes an id of fixed width: the length of its text, big-endian, and
the start of a digest of role and text. A conversation is the concatenation of
its ids. Each task grows adaptive radix trees over such keys: a node holds its
children in a layout that fits their number, and bytes without a branch are one
edge. Only depths on turn borders are reported. Tries of different tasks are
merged by a digest of each node's path, so a beginning that millions of
conversations share costs one row a task.

Sums over subtrees need no walk over the merged trie. A node belongs to its
smallest conversation, so each conversation owns the lower end of its path.
What it owns counts for every node above on that path, and a second pass of
trees over the parts not owned adds that up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stage

#: Bytes of a turn id: four of text length, twelve of digest.
WIDTH = 16
#: Path of the node without turns.
ROOT = bytes(WIDTH)
#: Turns in one key; a longer conversation goes on in a further tree below the last of them.
SEGMENT = 256
#: Bytes of keys in the trees that a task holds at once.
BLOCK = 1 << 22
#: Conversation ids joined to one text before the groups of ids are hashed.
CHUNK = 1 << 14
#: Characters of a text that order turns of equal number and role; beyond them their ids do.
TIE_CHARACTERS = 32

SEGMENTS = "conv_id long, start long, root binary, key binary, last boolean, end binary"
NODES = "path binary, parent binary, depth long, size long, first long, members long, ends long, saved long, leaves long"


def turn_id(role: Column, text: Column) -> Column:
    """Fixed-width id of a turn; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256)
    return F.unhex(F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.substring(digest, 1, 2 * (WIDTH - 4))))


def below(path: bytes, turn: bytes) -> bytes:
    """Path digest of the node that ``turn`` leads to from the node at ``path``."""
    return hashlib.blake2b(path + turn, digest_size=WIDTH).digest()


class Children:
    """Child nodes by their first byte, in a layout that grows with their number.

    Up to 16 children are found in a string of their bytes, up to 48 through an
    index of 256 slots, and more in a table of 256.
    """

    __slots__ = ("index", "nodes")

    def __init__(self) -> None:
        self.index: bytearray | None = bytearray()
        self.nodes: list[Node | None] = []

    def get(self, byte: int) -> Node | None:
        if self.index is None:
            return self.nodes[byte]
        if len(self.nodes) > 16:
            slot = self.index[byte]
            return self.nodes[slot - 1] if slot else None
        slot = self.index.find(byte)
        return self.nodes[slot] if slot >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one with this byte."""
        if self.index is None:
            self.nodes[byte] = node
            return
        wide = len(self.nodes) > 16
        slot = self.index[byte] - 1 if wide else self.index.find(byte)
        if slot >= 0:
            self.nodes[slot] = node
            return
        self.nodes.append(node)
        if wide and len(self.nodes) <= 48:
            self.index[byte] = len(self.nodes)
        elif not wide:
            self.index.append(byte)
        if len(self.nodes) == 17:
            slots = bytearray(256)
            for i, b in enumerate(self.index):
                slots[b] = i + 1
            self.index = slots
        elif len(self.nodes) == 49:
            table: list[Node | None] = [None] * 256
            for b, i in enumerate(self.index):
                if i:
                    table[b] = self.nodes[i - 1]
            table[byte] = node
            self.index, self.nodes = None, table

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """A branch or end of keys; ``label`` holds the bytes on the edge that leads to it."""

    __slots__ = ("label", "children", "first", "members", "ends", "saved", "leaves")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: Children | None = None
        self.first: int | None = None
        self.members = self.ends = self.saved = self.leaves = 0

    def count(self, conv_id: int, saved: int, leaves: int) -> None:
        self.first = conv_id if self.first is None else min(self.first, conv_id)
        self.members += 1
        self.saved += saved
        self.leaves += leaves

    def split(self, length: int) -> Node:
        """A new node after the first ``length`` bytes of this node's edge, with this node as its only child."""
        upper = Node(self.label[:length])
        upper.first, upper.members, upper.saved, upper.leaves = self.first, self.members, self.saved, self.leaves
        self.label = self.label[length:]
        upper.children = Children()
        upper.children.put(self.label[0], self)
        return upper


def insert(root: Node, key: bytes, conv_id: int, ends: bool, saved: int = 0, leaves: int = 0) -> None:
    """Add a conversation's key to a tree; its numbers count for every node on its path."""
    node, at = root, 0
    node.count(conv_id, saved, leaves)
    while at < len(key):
        if node.children is None:
            node.children = Children()
        child = node.children.get(key[at])
        if child is None:
            child = Node(key[at:])
            node.children.put(key[at], child)
        elif not key.startswith(child.label, at):
            pairs = zip(child.label, memoryview(key)[at:])
            shared = next((i for i, (a, b) in enumerate(pairs) if a != b), len(key) - at)
            child = child.split(shared)
            node.children.put(key[at], child)
        at += len(child.label)
        node = child
        node.count(conv_id, saved, leaves)
    node.ends += ends


def aligned_nodes(root: Node, path: bytes, start: int) -> Iterator[tuple]:
    """Rows of ``NODES`` for every turn-aligned depth below ``root``, which lies at ``path``, ``start`` turns deep.

    The node without turns is reported too; other roots belong to the tree above.
    """
    if path == ROOT:
        yield ROOT, None, 0, 0, root.first, root.members, root.ends, root.saved, root.leaves
    waiting = [(node, path, b"", start) for node in root.children or ()]
    while waiting:
        node, path, tail, depth = waiting.pop()
        edge = tail + node.label
        whole = len(edge) - len(edge) % WIDTH
        for at in range(0, whole, WIDTH):
            turn = edge[at: at + WIDTH]
            parent, path, depth = path, below(path, turn), depth + 1
            ends = node.ends if at + WIDTH == len(edge) else 0
            yield path, parent, depth, int.from_bytes(turn[:4]), node.first, node.members, ends, node.saved, node.leaves
        waiting += [(child, path, edge[whole:], depth) for child in node.children or ()]


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trees over blocks of keys ``start, root, key, conv_id, ends, saved, leaves``."""

    def nodes() -> Iterator[tuple]:
        trees: dict[bytes, tuple[Node, int]] = {}
        held = 0
        for start, root, key, conv_id, ends, saved, leaves in _rows(batches):
            if root not in trees:
                trees[root] = Node(b""), start
            insert(trees[root][0], key, conv_id, ends, saved, leaves)
            held += len(key) + WIDTH
            if held >= BLOCK:
                for path, (tree, depth) in trees.items():
                    yield from aligned_nodes(tree, path, depth)
                trees, held = {}, 0
        for path, (tree, depth) in trees.items():
            yield from aligned_nodes(tree, path, depth)

    return _batches(nodes(), _schema(NODES))


def _keys(turns: DataFrame, family: int, most_shared: int) -> DataFrame:
    """Rows ``SEGMENTS``: every conversation rebuilt, in keys of at most ``SEGMENT`` turns.

    A family's first conversation comes first in its task, so its opening turns
    are at hand for the others and no join is needed.
    """

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments() -> Iterator[tuple]:
            head_of, head = None, []
            conv_id, own, start, root, path, key = None, 0, 0, ROOT, ROOT, []
            for base, conv, shared, turn in _rows(batches):
                if conv != conv_id:
                    if conv_id is not None:
                        yield conv_id, start, root, b"".join(key), True, path
                    if base != head_of:
                        head_of, head = base, []
                    conv_id, own, start, root, path, key = conv, 0, 0, ROOT, ROOT, []
                    if conv != base:
                        key = head[:shared]
                        for given in key:
                            path = below(path, given)
                own += 1
                if conv == base:
                    if own <= most_shared:
                        head.append(turn)
                elif own <= shared:
                    continue
                if len(key) == SEGMENT:
                    yield conv_id, start, root, b"".join(key), False, path
                    start, root, key = start + SEGMENT, path, []
                key.append(turn)
                path = below(path, turn)
            if conv_id is not None:
                yield conv_id, start, root, b"".join(key), True, path

        return _batches(segments(), _schema(SEGMENTS), 1 << 12)

    text = F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        (F.col("conv_id") - F.col("conv_id") % family).alias("base"), "conv_id", "shared", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.left(text, F.lit(TIE_CHARACTERS)).alias("opening"),
        turn_id(F.col("role"), F.col("text")).alias("id"),
    )
    order = ["base", F.col("conv_id") != F.col("base"), "conv_id", F.asc_nulls_first("turn"), "role", "opening", "id"]
    ordered = rows.repartition("base").sortWithinPartitions(*order)
    return ordered.select("base", "conv_id", "shared", "id").mapInArrow(rebuild, SEGMENTS)


def _id_digests(ends: DataFrame) -> DataFrame:
    """``path, ends_sha256``: digest of the ascending ``conv_id`` of each ``path``, joined by commas.

    Ids are joined to texts of up to ``CHUNK`` ids where they lie, in order of
    path and id; one task then hashes the few texts of a path, however many ids it has.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            at, ids = None, []
            for path, conv_id in _rows(batches):
                if ids and (path != at or len(ids) == CHUNK):
                    yield at, ids[0], ",".join(map(str, ids))
                    ids = []
                at = path
                ids.append(conv_id)
            if ids:
                yield at, ids[0], ",".join(map(str, ids))

        return _batches(texts(), _schema("path binary, low long, ids string"), 1 << 10)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            at, digest = None, None
            for path, ids in _rows(batches):
                if path != at:
                    if at is not None:
                        yield at, digest.hexdigest()
                    at, digest = path, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if at is not None:
                yield at, digest.hexdigest()

        return _batches(digests(), _schema("path binary, ends_sha256 string"))

    texts = ends.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        join, "path binary, low long, ids string"
    )
    return texts.repartition("path").sortWithinPartitions("path", "low").select("path", "ids").mapInArrow(
        hash_texts, "path binary, ends_sha256 string"
    )


def conversation_trie(turns: DataFrame, shared: Column | None = None, family: int = 1, most_shared: int = 0) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turn, role, text``.

    Turns are ordered by number, null first, then by role and text; repeated
    rows are turns of their own. A null role or text counts as empty. Rows
    without ``conv_id`` are left out, as are other columns. An empty table gives
    an empty result.

    With ``family``, the first ``shared`` turns (at most ``most_shared``) of a
    conversation are taken from the one whose id is the next lower multiple of
    ``family``; its own turns follow after as many of them. If that
    conversation is missing or shorter, so is the beginning.

    Result: ``conv_id`` (smallest member) and ``depth`` (turns) name a node;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``,
    the childless nodes in its subtree, itself included; ``saved_tokens``, the
    characters that a cache of shared beginnings saves in its subtree;
    ``ends_sha256``, a digest of the ids of the members that end there.
    """
    given = turns.select("conv_id", "turn", "role", "text", (F.lit(0) if shared is None else shared).cast("int").alias("shared"))
    keys = stage(_keys(given, family, most_shared))
    none = F.lit(0).cast("long")
    found = keys.select("start", "root", "key", "conv_id", "last", none.alias("saved"), none.alias("leaves")).mapInArrow(grow, NODES)
    nodes = stage(found.groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        ((F.sum("members") - 1) * F.first("size")).alias("saved"),
        (F.sum("members") == F.sum("ends")).cast("long").alias("leaves"),
    ))
    # A conversation's own nodes, from its end upwards: each gathers what lies below it.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned = stage(nodes.withColumns({
        "saved": F.sum("saved").over(upwards), "leaves": F.sum("leaves").over(upwards),
        "top": F.lead("depth").over(upwards).isNull(),
    }))
    tops = owned.where("top and depth > 0").select("conv_id", F.col("depth").alias("top"), "saved", "leaves")
    rest = F.least(F.col("top") - 1 - F.col("start"), F.lit(SEGMENT)).cast("int")
    above = keys.join(tops, "conv_id").where((rest > 0) | (F.col("start") == 0)).select(
        "start", "root", F.expr("key").substr(F.lit(1), rest * WIDTH).alias("key"), "conv_id", F.lit(False).alias("last"), "saved", "leaves"
    ).mapInArrow(grow, NODES)
    parents = owned.where("top and depth > 1").select("path", F.col("parent").alias("up")).join(
        nodes.select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id")), "up"
    )
    # All findings about a node meet in one grouping by its path.
    parts = [
        owned.select("path", "conv_id", "depth", F.when(~F.col("top"), F.col("conv_id")).alias("parent_conv_id"), "n_convs", "saved", "leaves"),
        above.select("path", "saved", "leaves"),
        parents.select("path", "parent_conv_id"),
        owned.where("depth > 0").select(F.col("parent").alias("path"), F.lit(1).cast("long").alias("children")),
        _id_digests(keys.where("last").select(F.col("end").alias("path"), "conv_id")),
    ]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    first = nodes.agg(F.min("conv_id")).first()[0]
    whole = merged.groupBy("path").agg(
        F.max("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.coalesce(F.sum("children"), none).alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
    # Nodes of one turn hang below the node without turns, whose smallest member is the smallest of all.
    parent = F.when(F.col("depth") == 1, F.lit(first).cast("long")).otherwise(F.col("parent_conv_id"))
    return whole.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
