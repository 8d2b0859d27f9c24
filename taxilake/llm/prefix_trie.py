"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that begin
with it. Nodes are told apart by two 64-bit hashes of their turns and places, which a running
aggregate gives for every prefix of a conversation, so no conversation is ever held as a whole.

Totals over subtrees are passed upwards by time-forward processing. Nodes are sorted
externally in reverse level order, deepest first, and stream by; each node sends its totals to
its parent through a priority queue ordered like the nodes, so that they arrive when the parent
does. The queue spills sorted runs to the task's scratch space. A shard holds whole subtrees of
a bounded number of turns. The totals of the shards' topmost nodes are summed for each node
above them, and these few upper nodes are then processed in the same way across all shards.

Turns are ordered by number, null first, then by role and the text's first 64 characters; null
roles and texts are empty. Repeated rows are turns of their own. Turns without a conversation id belong to no
conversation. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.common import rows_of, saved

TOTALS = ("n_children", "n_leaves", "saved_chars")
STREAM = ("shard", "depth", "a", "b", "parent_a", "parent_b", "own_saved", "top", *TOTALS)
PASSED = "a long, b long, depth long, parent_a long, parent_b long, top boolean, n_children long, n_leaves long, saved_chars long"


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` in memory, and the rest in sorted runs."""

    def __init__(self, limit: int = 1_000_000):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            # The run is an unnamed file of this task, gone when the task ends.
            file = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                pickle.dump(entry, file)
            file.seek(0)
            self.heap = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def peek(self) -> tuple | None:
        """The smallest item, left in the queue."""
        return min([*self.heap[:1], *(run[0] for run in self.runs[:1])], default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, file = heapq.heappop(self.runs)
            self._advance(file)
            return item
        return heapq.heappop(self.heap)


def pass_totals(queue_limit: int):
    """Stream nodes in order of shard and reverse level, and add up what their children send."""

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_limit)
        names = [column.split()[0] for column in PASSED.split(", ")]
        types = [pa.bool_() if "boolean" in column else pa.int64() for column in PASSED.split(", ")]
        for part in parts:
            rows = []
            for shard, depth, a, b, parent_a, parent_b, saving, top, children, leaves, saved_chars in rows_of([part], *STREAM):
                place = (shard, -depth, a, b)
                while (sent := queue.peek()) is not None and sent[:4] == place:
                    _, _, _, _, more_leaves, more_saved = queue.pop()
                    children, leaves, saved_chars = children + 1, leaves + more_leaves, saved_chars + more_saved
                leaves, saved_chars = leaves or 1, saved_chars + saving
                if not top:
                    queue.push((shard, 1 - depth, parent_a, parent_b, leaves, saved_chars))
                rows.append((a, b, depth, parent_a, parent_b, top, children, leaves, saved_chars))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return stream


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per conversation and prefix of it, the empty one included.

    ``a`` and ``b`` name the prefix, ``parent_a`` and ``parent_b`` the one before; ``chars`` is the length of
    its last text and ``below`` the number of turns after it.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Texts stay behind: what is sorted has their hashes and lengths only.
    rows = rows.select(
        "conv_id", F.col("turn").alias("place"), F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(7), "text", "role").alias("y"),
        "role", F.substring("text", 1, 64).alias("begin"), F.length("text").cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("place"), "role", "begin", "x", "y")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "turns": F.count("*").over(Window.partitionBy("conv_id"))})
    rows = rows.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    rows = rows.withColumns({"a": F.bit_xor("x").over(upto), "b": F.bit_xor("y").over(upto)})
    rows = rows.select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"),
        "chars", (F.col("turns") - F.col("depth")).alias("below"),
    )
    counts = turns.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        counts = counts.unionByName(conversations.select("conv_id", F.lit(0).alias("n")))
    nothing, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = counts.where("conv_id is not null").groupBy("conv_id").agg(F.sum("n").alias("below"))
    return rows.unionByName(
        roots.withColumns({"depth": nothing, "a": nothing, "b": nothing, "parent_a": null, "parent_b": null, "chars": nothing})
    )


def trie_nodes(members: DataFrame, queue_limit: int = 1_000_000) -> DataFrame:
    """Every node of the trie over stored ``prefixes``.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent, ``n_convs`` the number of
    members, ``n_leaves`` the childless nodes in the subtree and ``saved_chars`` the characters that need not be
    stored or computed again there, as all members but one find them done.
    """
    key, parent = ["a", "b"], ["parent_a", "parent_b"]
    nodes = members.groupBy("depth", *key, *parent, "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("below") + 1).alias("weight")
    )
    nodes = saved(nodes, "trie-nodes")
    # A node weighs as much as there are prefixes that begin with it. With the square root of the whole weight
    # as bound, shards and each level of the part above them stay equally small.
    root = nodes.where("depth = 0").first()
    bound = math.isqrt(root.weight) if root else 0
    nodes = nodes.withColumn("upper", F.col("weight") > bound)
    above = nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), F.col("upper").alias("under_upper")
    )
    nodes = nodes.join(above, parent, "left").withColumns(
        { "under_upper": F.coalesce("under_upper", F.lit(True)), "own_saved": (F.col("n_convs") - 1) * F.col("chars")}
    )
    nodes = saved(nodes, "linked-nodes")

    # A shard is the subtree of a small node below an upper one. The members of that node name its shard, and
    # through its smallest member every node below finds it.
    tops = nodes.where("not upper and under_upper").select(*key)
    shards = members.join(tops, key, "left_semi").select("conv_id", F.xxhash64(*key).alias("shard"))
    nothing = F.lit(0).cast("long")
    fresh = {name: nothing for name in TOTALS}
    lower = nodes.where("not upper").join(shards, "conv_id").withColumn("top", F.col("under_upper")).withColumns(fresh)
    order = ("shard", F.desc("depth"), "a", "b")
    lower = lower.select(*STREAM).repartition("shard").sortWithinPartitions(*order)
    lower = saved(lower.mapInArrow(pass_totals(queue_limit), PASSED), "subtree-totals")

    sent = lower.where("top and depth > 0").groupBy(*parent).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars")
    )
    upper = nodes.where("upper").join(sent.withColumnsRenamed({"parent_a": "a", "parent_b": "b"}), key, "left")
    upper = upper.withColumns({"shard": nothing, "top": F.col("depth") == 0} | {name: F.coalesce(name, nothing) for name in TOTALS})
    upper = upper.select(*STREAM).repartition(1).sortWithinPartitions(*order).mapInArrow(pass_totals(queue_limit), PASSED)

    totals = lower.unionByName(upper).select(*key, *TOTALS)
    return nodes.join(totals, key).select("a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS)


def ends_digest(members: DataFrame, chunk: int = 50_000) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256``: the SHA-256 of the ids of conversations that end at a node.

    Ids are written in decimal, ascending, joined by commas. They are sorted across the cluster and joined in
    chunks first, so that the one task that must read all of a node's ids in turn gets a few long texts.
    """
    def joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(key: tuple, ids: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"a": pa.array([key[0]], pa.int64()), "b": pa.array([key[1]], pa.int64()), "first": pa.array([ids[0]], pa.int64()), "ids": [",".join(map(str, ids))]}
            )

        key, ids = None, []
        for a, b, conv_id in rows_of(parts, "a", "b", "conv_id"):
            if ids and ((a, b) != key or len(ids) >= chunk):
                yield out(key, ids)
                ids = []
            key = (a, b)
            ids.append(conv_id)
        if ids:
            yield out(key, ids)

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(key: tuple, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": pa.array([key[0]], pa.int64()), "b": pa.array([key[1]], pa.int64()), "ends_sha256": [state.hexdigest()]})

        key, state = None, None
        for a, b, ids in rows_of(parts, "a", "b", "ids"):
            if (a, b) == key:
                state.update(b"," + ids.encode())
            else:
                if key:
                    yield out(key, state)
                key, state = (a, b), hashlib.sha256(ids.encode())
        if key:
            yield out(key, state)

    ends = members.where("below = 0").select("a", "b", "conv_id")
    chunks = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(joined, "a long, b long, first long, ids string")
    return chunks.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row per node, with a digest of where conversations end.

    ``conversations`` (conv_id) may name further conversations that have no turns.
    """
    members = saved(prefixes(turns, conversations), "prefixes")
    nodes = trie_nodes(members).join(ends_digest(members), ["a", "b"], "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
