"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns and dealt in ranges, so each range (a
shard) holds neighbouring branches of the trie.  A node belongs to several
shards only if it lies on the path of a splitter, the conversation at which
one shard ends and the next begins.  These paths form the trie's skeleton.
Each shard learns how far its splitters are shared, finishes all its other
nodes in one pass over its rows, and adds its part to the skeleton's nodes;
adding up the parts finishes these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

ROOT_DEPTH = 0
MEASURES = ("n_convs", "n_children", "n_leaves", "repeated", "once")
NODES = "node binary, parent binary, conv_id bigint, parent_conv_id bigint, depth bigint, " + ", ".join(
    f"{m} bigint" for m in MEASURES) + ", ends binary, ends_sha256 string, shard int"
NODE_TYPE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    *[(m, pa.int64()) for m in MEASURES], ("ends", pa.binary()), ("ends_sha256", pa.string()), ("shard", pa.int32())])


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: each conversation as array<struct(key binary, chars int)> in order of its turns.

    Rows with a null ``turn`` come first, and rows of one turn are ordered by
    role and text.  A null role or text counts as empty.  ``key`` is the same
    only for equal roles and texts.  Rows without a ``conv_id`` are left out."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    placed = turns.where(F.col("conv_id").isNotNull()).select("conv_id", place.alias("place"), key.alias("key"), F.length(text).alias("chars"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "key", "chars")))
    return placed.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["key"], t["chars"])).alias("turns"))


def with_shared_start(lists: DataFrame, head_id: Column, length: Column, longest: int) -> DataFrame:
    """Conversations whose first ``length`` turns are those of conversation ``head_id``, and whose own ones follow after as many.

    A head that is absent gives no turns and a shorter one all it has;
    ``longest`` bounds ``length``."""
    heads = lists.select(F.col("conv_id").alias("head"), F.slice("turns", 1, longest).alias("first"))
    heads = heads.join(lists.select(head_id.alias("head")).distinct(), "head", "left_semi")
    own = lists.select("conv_id", head_id.alias("head"), length.cast("int").alias("length"), "turns").join(heads, "head", "left")
    rest = F.slice("turns", F.col("length") + 1, F.greatest(F.size("turns"), F.lit(1)))
    first = F.coalesce(F.slice("first", 1, F.col("length")), F.slice("turns", 1, 0))
    return own.select("conv_id", F.concat(first, rest).alias("turns"))


def shared_length(a: Column, b: Column) -> Column:
    """How many first elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def sorted_shards(lists: DataFrame) -> DataFrame:
    """The conversations with their ``shard`` and how many turns it shares with the shards ``before`` and ``after`` it; -1 without one."""
    in_order = ["turns", "conv_id"]
    dealt = saved(lists.repartitionByRange(*in_order).withColumn("shard", F.spark_partition_id()), "trie-shards")
    edge = F.struct(*in_order)
    edges = dealt.groupBy("shard").agg(F.min(edge)["turns"].alias("first"), F.max(edge)["turns"].alias("last"))
    along = Window.orderBy("shard")
    splitters = edges.select(
        "shard", F.coalesce(shared_length(F.lag("last").over(along), F.col("first")), F.lit(-1)).alias("before"),
        F.coalesce(shared_length(F.col("last"), F.lead("first").over(along)), F.lit(-1)).alias("after"))
    # One row of three numbers per shard.
    return dealt.join(F.broadcast(splitters), "shard")


class Node:
    """An open node of the trie while the rows below it pass."""

    __slots__ = ("name", "chars", "is_new", "least", "ends", "waiting", *MEASURES)

    def __init__(self, name: bytes, chars: int, is_new: bool):
        self.name, self.chars, self.is_new = name, chars, is_new
        self.least: int | None = None
        self.ends: list[int] = []
        self.waiting: list[list] = []
        self.n_convs = self.n_children = self.n_leaves = self.repeated = self.once = 0


class ShardTrie:
    """Builds the nodes of one shard from its sorted rows.

    ``repeated`` adds up the characters of a subtree's last turns once for
    every member and ``once`` once for every node.  Each node is counted as a
    child and in ``once`` by the first shard that holds it, and as a leaf by
    the last one, so that the parts of several shards add up."""

    def __init__(self, shard: int, before: int, after: int):
        self.shard, self.before, self.after = shard, before, after
        self.path: list[tuple] = []
        self.at_start = True
        self.nodes = [Node(b"", 0, before < ROOT_DEPTH)]
        self.done: list[list] = []

    def add(self, conv_id: int, turns: list[tuple]) -> None:
        same = 0
        for old, new in zip(self.path, turns):
            if old != new:
                break
            same += 1
        self.close(same)
        for depth, (key, chars) in enumerate(turns[same:], same + 1):
            name = hashlib.md5(self.nodes[-1].name + key).digest()
            self.nodes.append(Node(name, chars, not (self.at_start and depth <= self.before)))
        self.path, self.at_start = turns, False
        last = self.nodes[-1]
        last.ends.append(conv_id)
        last.n_convs += 1
        last.least = conv_id if last.least is None else min(last.least, conv_id)

    def close(self, depth: int, at_end: bool = False) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.nodes) - 1 > depth:
            self.finish(self.nodes.pop(), self.nodes[-1], at_end)

    def finish(self, node: Node, parent: Node | None, at_end: bool) -> None:
        depth = len(self.nodes)
        goes_on = at_end and depth <= self.after
        node.repeated += node.n_convs * node.chars
        node.once += node.chars if node.is_new else 0
        if not node.waiting and not goes_on:
            node.n_leaves += 1
        shared = goes_on or not node.is_new
        for child in node.waiting:
            child[3] = None if shared else node.least
            child[1] = node.name if shared else None
        self.done += node.waiting
        ends = ",".join(map(str, node.ends)).encode()
        row = [node.name if shared else None, None, node.least, None, depth, *[getattr(node, m) for m in MEASURES],
               ends if shared else None, None if shared else hashlib.sha256(ends).hexdigest(), self.shard]
        if parent is None:
            self.done.append(row)
            return
        parent.waiting.append(row)
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
        parent.n_convs += node.n_convs
        parent.n_children += node.is_new
        for measure in ("n_leaves", "repeated", "once"):
            setattr(parent, measure, getattr(parent, measure) + getattr(node, measure))

    def end(self) -> None:
        self.close(ROOT_DEPTH, at_end=True)
        self.finish(self.nodes.pop(), None, at_end=True)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the shards in a partition, whose rows come sorted."""
    trie = None

    def flush() -> pa.RecordBatch:
        rows, trie.done = trie.done, []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODE_TYPE.types)], schema=NODE_TYPE)

    for batch in batches:
        keys, chars = batch["keys"].to_pylist(), batch["chars"].to_pylist()
        for shard, before, after, conv_id, k, n in zip(*[batch[c].to_pylist() for c in ("shard", "before", "after", "conv_id")], keys, chars):
            if trie is None or trie.shard != shard:
                if trie is not None:
                    trie.end()
                    yield flush()
                trie = ShardTrie(shard, before, after)
            trie.add(conv_id, list(zip(k, n)))
        if trie is not None and trie.done:
            yield flush()
    if trie is not None:
        trie.end()
        yield flush()


def end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the parts of each node's list of ends, which come in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ends)
            else:
                digest.update(b"," + ends)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns in ``lists`` (``conv_id``, ``turns`` as from ``turn_lists``).

    Returns ``conv_id`` (the least that begins so), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters of last turns below and including the node that
    are stored once instead of for every member) and ``ends_sha256`` (of the ids
    that end here, ascending, with commas).  Conversations without turns belong
    to the root.  An empty table has no nodes.
    """
    shards = sorted_shards(lists).select(
        "shard", "before", "after", "conv_id", F.transform("turns", lambda t: t["key"]).alias("keys"), F.transform("turns", lambda t: t["chars"]).alias("chars"))
    in_order = shards.repartitionByRange("shard").sortWithinPartitions("shard", "keys", "conv_id")
    nodes = saved(in_order.mapInArrow(shard_nodes, NODES), "trie-nodes")

    parts = nodes.where(F.col("node").isNotNull())
    pieces = parts.where(F.length("ends") > 0).select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = pieces.drop("shard").mapInArrow(end_digests, "node binary, ends_sha256 string")
    skeleton = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(m).alias(m) for m in MEASURES])
    nothing = hashlib.sha256(b"").hexdigest()
    skeleton = skeleton.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
    skeleton = saved(skeleton, "trie-skeleton")

    columns = ["parent", "parent_conv_id", "conv_id", "depth", *MEASURES, "ends_sha256"]
    whole = nodes.where(F.col("node").isNull()).select(columns).unionByName(skeleton.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns))
    parents = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("skeleton_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "skeleton_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("repeated") - F.col("once")).alias("saved_tokens"), "ends_sha256")
