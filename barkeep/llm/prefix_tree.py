"""The tree of openings that conversations share.

Every distinct sequence of first turns is a node, from the empty root down.
Shared openings show what a prefix cache saves, and where a batch of training
conversations branches.

Conversations are written as paths of turn digests, sorted, and dealt out in
ranges. Within a range, neighbours in the sort order are joined by union-find,
longest common opening first. Every join of two components makes a branching
node, and the turns between two branchings make a chain of nodes. Only openings
of a range's first or last conversation can continue in another range. Those
nodes are contracted to partial sums and merged by their key across the ranges.

A range holds a bounded number of turns, and equal conversations may spread over
several ranges, so no opening however common lands in one task. The ids of equal
conversations are hashed as one stream, in constant memory.

Null roles and texts count as empty. A conversation without turns, or with null
turns, ends at the root. Rows that repeat a ``conv_id`` are members of their own.
An empty table has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barkeep.session import remove_staged, stage

DIGEST_BYTES = 16
# Turns in one range, about: bounds the memory of a task.
RANGE_TURNS = 250_000
# Ids in one piece of a list that several ranges share.
PIECE_IDS = 500

_NODES = pa.schema([
    ("part", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("branch", pa.int32()),
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("size", pa.int64()),
    ("ends_sha256", pa.string()), ("ends", pa.list_(pa.string()))])
_ENDS = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, sizes)``: the turns' digests in a row, and their texts' lengths."""
    turns = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                    F.coalesce(t["text"], F.lit("")).alias("text")))
    # The role's length keeps the pairs ("ab", "c") and ("a", "bc") apart.
    digest = F.transform("turns", lambda t: F.left(F.sha2(F.concat(
        F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"), 256),
        F.lit(2 * DIGEST_BYTES)))
    sizes = F.transform("turns", lambda t: F.length(t["text"]).cast("long"))
    return conversations.select("conv_id", turns.alias("turns")).select(
        "conv_id", F.unhex(F.coalesce(F.array_join(digest, ""), F.lit(""))).alias("path"),
        F.coalesce(sizes, F.array().cast("array<long>")).alias("sizes"))


def _common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    if a[:high * DIGEST_BYTES] == b[:high * DIGEST_BYTES]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST_BYTES] == b[:middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class Components:
    """Union-find over sorted paths; each component is the subtree under its top node."""

    FIELDS = ("depth", "above", "parent", "first", "last", "low", "ends", "kids", "leaves", "saved")

    def __init__(self, lengths: list[int], ids: list[int], turns_below) -> None:
        n = len(ids)
        self.n, self.turns_below = n, turns_below
        self.depth, self.first, self.last, self.low = list(lengths), list(range(n)), list(range(n)), list(ids)
        self.above, self.parent = [-1] * n, [-1] * n
        self.ends, self.kids, self.leaves, self.saved = [1] * n, [0] * n, [0] * n, [0] * n
        self.owner, self.top = list(range(n)), list(range(n))

    def find(self, row: int) -> int:
        owner = self.owner
        while owner[row] != row:
            owner[row] = row = owner[owner[row]]
        return row

    def inside(self, node: int) -> bool:
        """Whether no conversation outside this range can be under the node."""
        return self.first[node] > 0 and self.last[node] < self.n - 1

    def under(self, node: int, depth: int) -> int:
        """The node of ``depth`` above ``node``, which may be itself."""
        if self.depth[node] == depth:
            return node
        made = len(self.depth)
        for field, value in zip(self.FIELDS, (depth, -1, -1, self.first[node], self.last[node], self.low[node],
                                              0, 0, 0, 0), strict=True):
            getattr(self, field).append(value)
        self.hang(node, made)
        return made

    def hang(self, node: int, parent: int) -> None:
        """Put a finished node under its parent, which adds up what can't change any more."""
        self.parent[node], self.above[node] = parent, self.depth[parent]
        if self.inside(node):
            if not self.kids[node]:
                self.leaves[node] = 1
            copies = self.last[node] - self.first[node]
            self.kids[parent] += 1
            self.leaves[parent] += self.leaves[node]
            self.saved[parent] += self.saved[node] + copies * self.turns_below(
                self.first[node], self.depth[parent], self.depth[node])

    def join(self, row: int, depth: int) -> None:
        """Merge the component of ``row`` with that of the row before it; they share ``depth`` turns."""
        left, right = self.find(row - 1), self.find(row)
        node, other = self.under(self.top[left], depth), self.top[right]
        if self.depth[other] == depth:  # the same conversation again
            self.ends[node] += self.ends[other]
            self.depth[other] = self.above[other]
        else:
            self.hang(other, node)
        self.last[node] = self.last[other]
        self.low[node] = min(self.low[node], self.low[other])
        self.owner[right], self.top[left] = left, node


def _chain_keys(path: bytes) -> list[bytes]:
    """A key for each opening of a path, from none of its turns to all."""
    running = hashlib.blake2b(digest_size=DIGEST_BYTES)
    keys = [running.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        running.update(path[at:at + DIGEST_BYTES])
        keys.append(running.digest())
    return keys


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted range of paths."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    rows = pa.Table.from_batches(found)
    n = rows.num_rows
    paths, ids = rows["path"].to_pylist(), rows["conv_id"].to_numpy()
    sizes = pa.concat_arrays(rows["sizes"].chunks).flatten().to_numpy(zero_copy_only=False)
    lengths = np.array([len(p) // DIGEST_BYTES for p in paths])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    total = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    found = Components(lengths.tolist(), ids.tolist(),
                       lambda row, a, b: int(total[starts[row] + b] - total[starts[row] + a]))
    common = np.array([_common_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    for edge in np.argsort(-common, kind="stable").tolist():
        found.join(edge + 1, int(common[edge]))
    found.under(found.top[found.find(0)], 0)

    at = {name: np.array(getattr(found, name), dtype=np.int64) for name in Components.FIELDS}
    node = np.repeat(np.arange(len(at["depth"])), at["depth"] - at["above"])
    place = np.arange(len(node)) - np.searchsorted(node, node)
    depth = at["above"][node] + 1 + place
    first, last, above = at["first"][node], at["last"][node], at["parent"][node]
    deepest, topmost = depth == at["depth"][node], place == 0
    spread = (first == 0) | (last == n - 1)
    members = last - first + 1
    turn = starts[first] + np.maximum(depth - 1, 0)
    below = np.where(depth == 0, 0, total[starts[first] + at["depth"][node]] - total[turn])
    size = np.where(depth == 0, 0, np.concatenate([sizes, [0]])[turn])

    chains = _chain_keys(paths[0]), _chain_keys(paths[-1])
    key = [chains[f > 0][d] if s else None for f, d, s in zip(first.tolist(), depth.tolist(), spread.tolist())]
    wide = spread | topmost & ((at["first"][above] == 0) | (at["last"][above] == n - 1))
    parent_first = np.where(topmost, at["first"][above], first)
    parent_key = [chains[f > 0][d - 1] if w and d else None
                  for f, d, w in zip(parent_first.tolist(), depth.tolist(), wide.tolist())]

    digests, pieces = [hashlib.sha256(b"").hexdigest()] * len(node), [None] * len(node)
    for i in np.flatnonzero(deepest & (at["ends"][node] > 0)).tolist():
        ending = ids[first[i]:first[i] + at["ends"][node[i]]]
        if spread[i]:
            pieces[i] = [_joined(ending[j:j + PIECE_IDS]) for j in range(0, len(ending), PIECE_IDS)]
        else:
            digests[i] = hashlib.sha256(_joined(ending).encode()).hexdigest()

    hanging = deepest | ~spread
    columns = {
        "part": np.full(len(node), TaskContext.get().partitionId()), "key": key, "parent_key": parent_key,
        "branch": np.where(~spread, -1, (first > 0) * 2 + ((first == 0) & (last < n - 1))), "depth": depth,
        "conv_id": at["low"][node],
        "parent_conv_id": pa.array(np.where(topmost, at["low"][above], at["low"][node]), mask=depth == 0),
        "n_convs": members, "n_children": np.where(deepest, at["kids"][node], ~spread),
        "n_leaves": np.where(hanging, at["leaves"][node], 0),
        "saved_tokens": np.where(hanging, at["saved"][node], 0) + np.where(spread, 0, (members - 1) * below),
        "size": size, "ends_sha256": digests, "ends": pieces}
    yield from pa.table([pa.array(columns[f.name]).cast(f.type) for f in _NODES], schema=_NODES).to_batches(10_000)


def _hash_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which come in order and joined by commas."""
    current, running = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
            if key != current:
                if running:
                    done.append((current, running.hexdigest()))
                current, running = key, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, d)) for d in done], schema=_ENDS)
    if running:
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, (current, running.hexdigest())))], schema=_ENDS)


def _merge_ranges(spread: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole nodes from the partial ones of several ranges, and each range's view of them.

    Sums over a subtree are taken per range first: what hangs under a node
    there, and what the range's own openings below it add. Each merged node adds
    its own share in the first range that holds it.
    """
    merged = spread.groupBy("key").agg(
        F.min("part").alias("home"), F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
        F.first("size").alias("size"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.sum("n_children").alias("kids"))
    more = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = merged.join(more, "key", "left").withColumn(
        "n_children", F.col("kids") + F.coalesce("more", F.lit(0))).drop("kids", "more")
    seen = (spread.select("part", "key", "branch", "n_leaves", "saved_tokens")
            .join(merged, "key"))
    at_home = F.col("part") == F.col("home")
    leaves = F.col("n_leaves") + (at_home & (F.col("n_children") == 0)).cast("long")
    saved = F.col("saved_tokens") + F.when(at_home, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)
    lower = Window.partitionBy("part").orderBy(F.desc("depth")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("part", "branch").orderBy(F.desc("depth")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)

    def subtree(value):
        return F.when(F.col("branch") == 0, F.sum(value).over(lower)).otherwise(F.sum(value).over(same))

    sums = (seen.select("key", subtree(leaves).alias("leaves"), subtree(saved).alias("saved"))
            .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(sums, "key").join(parents, "parent_key", "left"), seen.select(
        "part", F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_conv_id"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over ``(conv_id, turns)``, ``turns`` an array of ``(role, text)``.

    A node is named by ``conv_id``, its smallest member, and ``depth``.
    ``n_leaves`` counts the childless nodes of its subtree. ``saved_tokens``
    sums, over the subtree, the length of each node's last text times its
    members but one. ``ends_sha256`` is the digest of the ids, ascending and
    comma-joined, of the conversations that end at the node.

    The result reads tables under the session's checkpoint folder.
    """
    spark = conversations.sparkSession
    paths, paths_dir = stage(turn_paths(conversations), "turn-paths")
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // RANGE_TURNS + 1)
    nodes, _ = stage(
        paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_range_nodes, from_arrow_schema(_NODES)), "tree-ranges")
    remove_staged(spark, paths_dir)

    spread = nodes.where(F.col("key").isNotNull())
    merged, seen = _merge_ranges(spread)
    ends = (spread.select("key", "part", F.posexplode("ends").alias("at", "piece"))
            .repartition("key").sortWithinPartitions("key", "part", "at").select("key", "piece")
            .mapInArrow(_hash_streams, from_arrow_schema(_ENDS)))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    across = merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    within = nodes.where(F.col("key").isNull()).join(seen, ["part", "parent_key"], "left").withColumn(
        "parent_conv_id", F.coalesce("whole_conv_id", "parent_conv_id"))
    return within.select(*COLUMNS).unionByName(across.select(*COLUMNS))
