"""The trie of conversations that begin with the same turns, for sharing work on common prefixes.

Each conversation is a path of turn ids.  Paths with one head (the turns down to a trie node) lie in
that node's container.  A container with too many paths is burst: its node joins the upper trie
and its paths move on to one container per next turn.  Containers left are dealt to shards, where
their paths are sorted and swept into nodes; the upper nodes then add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.llm.storage import stored

CONTAINER_PATHS = 4096  # distinct paths of a container that is not burst
DIGEST_IDS = 100_000  # conversation ids written to one piece of a digest
ROOT = bytes(16)
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, top boolean"


def _next_node(node: Column, turn: Column) -> Column:
    """The node that a turn leads to: a digest of all turns on the way."""
    return F.unhex(F.md5(F.concat(node, turn)))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation its turns in order: ``conv_id``, their ``ids``, their ``sizes`` in bytes and its last ``node``.

    A path is one row, so a conversation may have as many turns as fit one row at 24 bytes each.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.unhex(digest).alias("id"), F.octet_length(text).cast("long").alias("size"))
    paths = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    paths = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "full")
    paths = paths.select("conv_id", F.coalesce("turns.id", F.array()).cast("array<binary>").alias("ids"),
                         F.coalesce("turns.size", F.array()).cast("array<long>").alias("sizes"))
    return paths.withColumn("node", F.aggregate("ids", F.lit(ROOT), _next_node))


def burst(paths: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers of at most ``most`` paths, and the nodes of burst ones level by level from the root.

    A container's paths share their first ``depth`` turns, which lead to the node ``head``.
    """
    level = paths.withColumns({"head": F.lit(ROOT), "parent": F.lit(None).cast("binary"), "depth": F.lit(0)})
    kept, upper = [], []
    while True:
        heads = level.groupBy("head").agg(F.count(F.lit(1)).alias("paths"))
        large = stored(heads.where((F.col("paths") > most) | (F.col("head") == F.lit(ROOT))).select("head"), "burst-heads")
        if large.isEmpty():
            kept.append(level)
            return stored(kept[0] if len(kept) == 1 else _union(kept), "containers"), upper
        kept.append(level.join(large, "head", "left_anti").select(level.columns))
        level = level.join(large, "head").select(level.columns)
        # Paths that end at the node stay with it.
        ends = F.size("ids") == F.col("depth")
        size = F.when(F.col("depth") > 0, F.try_element_at("sizes", F.greatest("depth", F.lit(1)))).otherwise(0)
        upper.append(stored(level.groupBy("head", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.max(size).alias("size")), "burst-nodes"))
        turn = F.try_element_at("ids", F.col("depth") + 1)
        level = stored(level.where(~ends).select(
            "ids", "sizes", "n", "conv_id", _next_node(F.col("head"), turn).alias("head"), F.col("head").alias("parent"),
            (F.col("depth") + 1).alias("depth")), "suffixes")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


class _Sweep:
    """Turns sorted paths into nodes; only the nodes on the current path are held."""

    def __init__(self):
        self.open: list[list] = []  # turn id, then the node's columns; children are counted as they close
        self.done: list[tuple] = []
        self.top = None

    def close(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` nodes below the head on."""
        while len(self.open) > depth:
            _, size, node, parent, level, conv, n, children, leaves, saved = self.open.pop()
            leaves, saved = leaves or 1, saved + (n - 1) * size
            self.done.append((node, parent, level, conv, n, children, leaves, saved, not self.open))
            if self.open:
                above = self.open[-1]
                above[5], above[6] = min(above[5], conv), above[6] + n
                above[7], above[8], above[9] = above[7] + 1, above[8] + leaves, above[9] + saved

    def add(self, head: bytes, parent: bytes, depth: int, ids: list[bytes], sizes: list[int], n: int, conv: int) -> None:
        if self.top != head:
            self.close(0)
            self.top = head
        same = 0
        while same < min(len(self.open), len(ids) - depth + 1) and self.open[same][0] == ids[depth - 1 + same]:
            same += 1
        self.close(same)
        for at in range(depth + same, len(ids) + 1):
            above = self.open[-1][2] if self.open else parent
            node = hashlib.md5(above + ids[at - 1]).digest() if self.open else head
            self.open.append([ids[at - 1], sizes[at - 1], node, above, at, conv, 0, 0, 0, 0])
        last = self.open[-1]
        last[5], last[6] = min(last[5], conv), last[6] + n

    def take(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in NODE.split(", ")]
        columns = list(zip(*self.done)) or [()] * len(names)
        kinds = [pa.binary(), pa.binary()] + [pa.int64()] * 6 + [pa.bool_()]
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def sweep_containers(containers: DataFrame) -> DataFrame:
    """The nodes below and at the heads of all containers."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Sweep()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                state.add(*row)
            yield state.take()
        state.close(0)
        yield state.take()

    shards = containers.repartition("head").sortWithinPartitions("head", "ids")
    return shards.select("head", "parent", "depth", "ids", "sizes", "n", "conv_id").mapInArrow(sweep, NODE)


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are sorted and joined in pieces by many tasks, so that a node where very many conversations end
    hands only a few long pieces to the task that hashes them in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([node], pa.binary()), pa.array([held[0]], pa.int64()), pa.array([",".join(map(str, held))])],
                ["node", "first", "ids"],
            )

        for batch in batches:
            for at, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (at != node or len(held) == DIGEST_IDS):
                    yield piece()
                    held = []
                node = at
                held.append(conv)
        if held:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for at, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if state and at == node:
                    state.update(b",")
                else:
                    if state:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = at, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ranged = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = stored(ranged.mapInArrow(join, "node binary, first long, ids string"), "conversation-ends")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, container_paths: int = CONTAINER_PATHS
) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, other columns are ignored;
    ``conversations`` may list further ``conv_id`` that have no turns.  Turns are ordered by ``turn``,
    null first, ties by role and a digest of
    the text; repeated rows are turns of their own; null roles and texts are
    empty.  Rows without a conv_id belong to no conversation.  Two turns are equal if their roles and
    texts are.  Returns for each node ``conv_id`` (its smallest member; members are the
    conversations that start with its turns), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes from it down), ``saved_tokens`` (from it down, the bytes
    of a node's last text for every member but one), ``ends_sha256`` (digest of the ids of the members that
    end there) and the keys ``node`` and ``parent``.  An empty table has no nodes.
    """
    paths = stored(conversation_paths(turns, turns.select("conv_id") if conversations is None else conversations), "paths")
    distinct = paths.groupBy("ids", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    containers, upper = burst(stored(distinct, "distinct-paths"), container_paths)
    nodes = [stored(sweep_containers(containers), "nodes")]
    tops, nodes[0] = nodes[0].where("top").drop("top"), nodes[0].drop("top")
    for level in reversed(upper):
        below = (tops if len(nodes) == 1 else tops.unionByName(nodes[-1])).groupBy(F.col("parent").alias("head")).agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        number = lambda value, missing: F.coalesce(value, F.lit(missing)).cast("long")
        nodes.append(stored(level.join(below, "head", "left").select(
            F.col("head").alias("node"), "parent", F.col("depth").cast("long").alias("depth"), "conv_id", "n_convs",
            number("n_children", 0).alias("n_children"), number("n_leaves", 1).alias("n_leaves"),
            (number("saved", 0) + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        ), "upper-nodes"))
    trie = _union(nodes)
    parents = trie.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    trie = trie.join(parents, "parent", "left").join(ends_digest(paths), "node", "left")
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", none).alias("ends_sha256"), "node", "parent")
