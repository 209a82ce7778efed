"""Trie of conversations by shared beginnings, to find prompts worth caching and threads that branch.

Every turn becomes a fixed-width id, so a conversation is a string of bytes, and conversations that
begin alike have keys that begin alike. An adaptive radix tree over these keys holds them compactly:
a node's children lie in the smallest layout that fits, and a run of bytes without a branch is one
node. Only byte depths that fall between two turns are nodes of the trie.

A popular beginning may belong to a third of all conversations, so the trie isn't divided by its
branches. Spark sorts all keys, and each task builds trees over stretches of neighbouring keys. A node
lies inside one stretch unless it is on the path of the stretch's first or last key. Only these few
border nodes are added up across stretches, less what two stretches both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import checkpoint, join_small

# Wide enough that no two of a trillion different turns are likely to share an id.
TURN_BYTES = 12
# A stretch ends after so many conversations or bytes of keys.
STRETCH_ROWS = 50_000
STRETCH_BYTES = 1 << 24

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "all_chars long, distinct_chars long, ends_sha256 string, "
          # Of border nodes, and the parent also of nodes below them:
          "node binary, parent binary, is_first boolean, is_last boolean, chars_before long, ends array<long>, "
          # Of the root, once for each stretch:
          "part int, stretch int, first_path array<binary>, first_chars array<long>, last_path array<binary>")
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "int": pa.int32(),
          "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
_FIELDS = [(name, _ARROW[kind]) for name, kind in (field.split() for field in _NODES.split(", "))]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each an id of role and text and the text's
    length in code points. Missing turn numbers come first, turns of one number are ordered by id, and
    repeated rows are turns of their own. A null role or text is empty. Rows without a ``conv_id``
    belong to no conversation. Texts are read once and not shuffled."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", F.substring(digest, 1, TURN_BYTES).alias("id"), F.length(text).cast("long").alias("chars"))
    return (conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["chars"])).alias("turns")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations that ``conversation_turns`` returned.

    A node is named by ``conv_id``, the smallest id of the conversations that begin with it, and
    ``depth``, its number of turns; the root has depth 0 and a null ``parent_conv_id``. ``n_convs``
    counts its conversations, ``n_children`` the nodes one turn deeper, and ``n_leaves`` the nodes
    without children from it downwards. ``saved_chars`` is what a cache of beginnings spares from the
    node downwards: each text counts once less than it has conversations. ``ends_sha256`` is a digest of the
    ids of the conversations that end at the node, ascending and joined by commas. A conversation
    without turns ends at the root. Without conversations there is no node.
    """
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    keyed = conversations.select("conv_id", key.alias("key"), F.transform("turns", lambda t: t["chars"]).alias("chars"))
    built = checkpoint(keyed.orderBy("key", "conv_id").mapInArrow(_build, _NODES))
    border = checkpoint(_merge_border(built))

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
             (F.col("all_chars") - F.col("distinct_chars")).alias("saved_chars"), "ends_sha256"]
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_conv_id"))
    inner = built.where("node is null")
    below = border.unionByName(inner.where("parent is not null"), allowMissingColumns=True).drop("parent_conv_id")
    below = join_small(below, parents, "parent", "left").withColumnRenamed("border_conv_id", "parent_conv_id")
    return inner.where("parent is null").select(names).unionByName(below.select(names))


def _merge_border(built: DataFrame) -> DataFrame:
    """Border nodes added up over all stretches that have them."""
    order = Window.orderBy("part", "stretch")  # one row for each stretch
    common = F.array_intersect("first_path", F.coalesce(F.lag("last_path").over(order), F.array().cast("array<binary>")))
    going_on = F.array_intersect("last_path", F.coalesce(F.lead("first_path").over(order), F.array().cast("array<binary>")))
    stretches = built.where("first_path is not null").select(
        "part", "stretch", (F.size(common) - 1).alias("shared"), "first_chars",
        (F.size(going_on) == F.size("last_path")).alias("goes_on"))
    stretches = stretches.select("part", "stretch", "shared", F.get("first_chars", F.col("shared")).alias("shared_chars"), "goes_on")

    # Down to the depth ``shared``, the path of the first key was already counted by the stretch before.
    again = F.col("is_first") & (F.col("depth") <= F.col("shared"))
    # The last key ended in a leaf only if the next stretch doesn't begin with it.
    no_leaf = F.col("is_last") & F.col("goes_on")
    nodes = join_small(built.where("node is not null"), stretches, ["part", "stretch"])
    merged = nodes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - (again & (F.col("depth") < F.col("shared"))).cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - no_leaf.cast("long")).alias("n_leaves"),
        F.sum("all_chars").alias("all_chars"),
        F.sum(F.col("distinct_chars") - F.when(again, F.col("shared_chars") - F.col("chars_before")).otherwise(0)).alias("distinct_chars"))
    # A digest needs the ids one after the other; they pass by without being held.
    ends = built.where("node is not null").select("node", F.explode("ends").alias("end"))
    digests = (ends.repartition("node").sortWithinPartitions("node", "end")
               .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    return merged.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result():
        return pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})

    node = digest = None
    for batch in batches:
        nodes, ends = batch["node"].to_pylist(), batch["end"].to_pylist()
        starts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(nodes)]):
            ids = ",".join(map(str, ends[start:end])).encode()
            if nodes[start] == node:
                digest.update(b"," + ids)
            else:
                if digest:
                    yield result()
                node, digest = nodes[start], hashlib.sha256(ids)
    if digest:
        yield result()


class RadixNode:
    """A node of the radix tree over sorted keys: the rows from ``first`` to ``last`` have it, and the
    first ``n_ends`` of them end there.

    Up to 16 children lie in a list beside their first bytes, up to 48 in a list behind an index of 256
    bytes, and more have a slot for every byte.
    """

    __slots__ = ("path", "first", "last", "n_ends", "bytes", "index", "slots", "low", "tops", "below", "leaves", "all",
                 "distinct", "start", "parent")

    def __init__(self, path: bytes, row: int):
        self.path, self.first, self.last, self.n_ends = path, row, row, 0
        self.bytes, self.index, self.slots = bytearray(), None, []

    def child(self, byte: int) -> RadixNode | None:
        if self.bytes is not None:
            at = self.bytes.find(byte)
            return self.slots[at] if at >= 0 else None
        if self.index is not None:
            at = self.index[byte]
            return self.slots[at - 1] if at else None
        return self.slots[byte]

    def add(self, byte: int, child: RadixNode) -> None:
        if self.bytes is not None and len(self.slots) == 16:
            self.index = bytearray(256)
            for at, own in enumerate(self.bytes, 1):
                self.index[own] = at
            self.bytes = None
        elif self.index is not None and len(self.slots) == 48:
            self.slots = [self.slots[at - 1] if at else None for at in self.index]
            self.index = None
        if self.bytes is not None:
            self.bytes.append(byte)
        elif self.index is not None:
            self.index[byte] = len(self.slots) + 1
        else:
            self.slots[byte] = child
            return
        self.slots.append(child)

    def split(self, size: int) -> None:
        """Leave ``size`` bytes of the path here and move the rest, with all below, into a child."""
        rest = RadixNode(self.path[size:], self.first)
        rest.last, rest.n_ends, rest.bytes, rest.index, rest.slots = self.last, self.n_ends, self.bytes, self.index, self.slots
        self.path, self.n_ends, self.bytes, self.index, self.slots = self.path[:size], 0, bytearray(), None, []
        self.add(rest.path[0], rest)

    def insert(self, key: bytes, row: int) -> None:
        """Add the next of the sorted keys, which is ``row``."""
        node, at = self, 0
        while at < len(key):
            node.last = row
            child = node.child(key[at])
            if child is None:
                child = RadixNode(key[at:], row)
                node.add(key[at], child)
            elif not key.startswith(child.path, at):
                child.split(next(i for i, byte in enumerate(child.path) if key[at + i] != byte))
            node, at = child, at + len(child.path)
        node.last = row
        node.n_ends += 1


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, stretch = TaskContext.get().partitionId(), 0
    ids, keys, chars, size = [], [], [], 0
    for batch in batches:
        for conv_id, key, own in zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "chars"))):
            ids.append(conv_id)
            keys.append(key)
            chars.append(own)
            size += len(key)
            if len(ids) == STRETCH_ROWS or size > STRETCH_BYTES:
                yield from _nodes(part, stretch, ids, keys, chars)
                stretch, ids, keys, chars, size = stretch + 1, [], [], [], 0
    if ids:
        yield from _nodes(part, stretch, ids, keys, chars)


def _path(key: bytes) -> list[bytes]:
    """A digest of every beginning of a key, from the empty one on."""
    digest, path = hashlib.sha256(), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        path.append(digest.digest()[:16])
        digest.update(key[at:at + TURN_BYTES])
    return path


def _nodes(part: int, stretch: int, ids: list[int], keys: list[bytes], chars: list[list[int]]) -> Iterator[pa.RecordBatch]:
    """The trie's nodes over one stretch of conversations, sorted by key and id."""
    root = RadixNode(b"", 0)
    for row, key in enumerate(keys):
        root.insert(key, row)
    root.start = 0
    tree = [root]
    for node in tree:  # grows while it is read: parents come before their children
        for child in filter(None, node.slots):
            child.start = node.start + len(node.path)
            tree.append(child)

    def depths(node: RadixNode) -> range:
        if node is root:
            return range(1)
        return range(node.start // TURN_BYTES + 1, (node.start + len(node.path)) // TURN_BYTES + 1)

    for node in reversed(tree):
        children = list(filter(None, node.slots))
        node.low = min([*ids[node.first:node.first + node.n_ends], *(c.low for c in children)])
        node.below = sum(c.tops for c in children)
        node.leaves = sum(c.leaves for c in children) or 1
        node.all, node.distinct = sum(c.all for c in children), sum(c.distinct for c in children)
        own = depths(node)
        # A node that ends within a turn is none of the trie's; the nodes below it are its parent's children.
        node.tops = 1 if own else node.below
        new = sum(chars[node.first][max(own.start - 1, 0):own.stop - 1]) if own else 0
        node.all += new * (node.last - node.first + 1)
        node.distinct += new

    paths = _path(keys[0]), _path(keys[-1])
    first_chars = np.cumsum([0, *chars[0]]).tolist()
    nothing = hashlib.sha256().hexdigest()
    rows = []
    root.parent = (None, None)
    for node in tree:
        n, low, parent = node.last - node.first + 1, node.low, node.parent
        total, distinct = node.all, node.distinct
        is_first, is_last = node.first == 0, node.last == len(ids) - 1
        path = paths[0] if is_first else paths[1] if is_last else None
        own = depths(node)
        for depth in own:
            if depth:
                length = chars[node.first][depth - 1]
            else:
                length = 0
            last = depth == own.stop - 1
            ends = ids[node.first:node.first + node.n_ends] if last else []
            row = (low, depth, parent[0], n, node.below if last else 1, node.leaves, total, distinct)
            if path:
                row += (None, path[depth], path[depth - 1] if depth else None, is_first, is_last,
                        first_chars[depth - 1] if is_first and depth else 0, ends, part, stretch)
            else:
                digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else nothing
                row += (digest, None, parent[1], None, None, None, None, None, None)
            rows.append(row + ((paths[0], first_chars, paths[1]) if depth == 0 else (None, None, None)))
            total, distinct = total - n * length, distinct - length
            # Ids of border nodes aren't final, so nodes below them name their parent by its digest.
            parent = (None, path[depth]) if path else (low, None)
        for child in filter(None, node.slots):
            child.parent = parent
        if len(rows) >= 10_000:
            yield _record_batch(rows)
            rows = []
    if rows:
        yield _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), _FIELDS)], names=[n for n, _ in _FIELDS])
