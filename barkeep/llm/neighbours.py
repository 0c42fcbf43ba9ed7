"""Nearest neighbours by beam search over robustly pruned graphs, one for each shard.

Equal vectors share one node, which keeps their smallest ids; hashing spreads
the distinct vectors over shards of bounded size. In a shard, a greedy search
for each vector proposes its neighbours, and pruning with a relaxed distance
keeps those that no kept neighbour is much closer to, so the edges point many
ways. The queries then pass through every shard's task, and the nearest of all
shards are ranked by exact distance in double precision.

Vectors that are null, zero, or hold null or non-finite components take no part.
Rows that repeat an id with the same vector count once. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.session import stage

SHARD_VECTORS = 5000
DEGREE = 24
BEAM = 64
RELAXED = 1.2
BATCH = 512


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM):
    """For each query the ``beam`` nearest nodes found: (nodes, squared distances), nearest first."""
    m, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((m, len(vectors) + 1), bool)
    seen[:, -1] = True
    starts = np.linspace(0, len(vectors) - 1, min(8, len(vectors))).astype("i8")
    nodes = np.full((m, beam), -1)
    nodes[:, :len(starts)] = starts
    far = np.full((m, beam), np.inf, "f4")
    far[:, :len(starts)] = ((queries[:, None] - vectors[starts]) ** 2).sum(2)
    seen[rows, starts] = True
    done = nodes < 0
    while True:
        best = np.where(done, np.inf, far).argmin(1)
        active = np.flatnonzero(~done[np.arange(m), best])
        if not len(active):
            break
        done[active, best[active]] = True
        near = graph[nodes[active, best[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = ((vectors[near] - queries[active, None]) ** 2).sum(2)
        distance[~fresh] = np.inf
        all_far = np.concatenate([far[active], distance], 1)
        order = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], 1), order, 1)
    order = np.argsort(far, 1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)


def prune(vectors: np.ndarray, own: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each node of ``own`` among its ``options`` (-1: none)."""
    far = ((vectors[options] - vectors[own][:, None]) ** 2).sum(2)
    far[(options < 0) | (options == own[:, None])] = np.inf
    order = np.argsort(far, 1, kind="stable")
    options, far = np.take_along_axis(options, order, 1), np.take_along_axis(far, order, 1)
    far[:, 1:][options[:, 1:] == options[:, :-1]] = np.inf
    points = vectors[options]
    kept = np.full((len(own), DEGREE), -1)
    for slot in range(DEGREE):
        best = far.argmin(1)
        rows = np.flatnonzero(np.isfinite(far[np.arange(len(own)), best]))
        if not len(rows):
            break
        kept[rows, slot] = options[rows, best[rows]]
        between = ((points[rows] - points[rows, best[rows]][:, None]) ** 2).sum(2)
        left = far[rows]
        left[RELAXED ** 2 * between <= left] = np.inf
        left[np.arange(len(rows)), best[rows]] = np.inf
        far[rows] = left
    return kept


def build_graph(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """The pruned neighbours of each vector, -1 where there are fewer."""
    n, random = len(vectors), np.random.default_rng(seed)
    graph = np.full((n, DEGREE), -1)
    if n > 1:
        graph[:, :DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2))
    order = random.permutation(n)
    for start in range(0, n, BATCH):
        own = order[start:start + BATCH]
        found, _ = beam_search(vectors, graph, vectors[own])
        graph[own] = prune(vectors, own, np.concatenate([found, graph[own]], 1))
        # Each new neighbour may link back; incoming links are added in equal rounds and pruned.
        source, target = np.repeat(own, DEGREE), graph[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        first = np.searchsorted(target, target)
        turn = (np.arange(len(target)) - first) // DEGREE
        for number in range(int(turn.max(initial=-1)) + 1):
            now = turn == number
            nodes, inverse = np.unique(target[now], return_inverse=True)
            back = np.full((len(nodes), DEGREE), -1)
            back[inverse, (np.arange(len(target)) - first)[now] % DEGREE] = source[now]
            graph[nodes] = prune(vectors, nodes, np.concatenate([graph[nodes], back], 1))
    return graph


def _smallest_ids(k: int):
    """Collapse equal vectors within a batch, keeping their ``k`` smallest ids."""
    def run(batches):
        for batch in batches:
            ids = {}
            vectors = batch.column("vector")
            for number, vector in zip(batch.column("vec_id").to_pylist(), vectors):
                ids.setdefault(np.array(vector.as_py(), "f8").tobytes(), set()).add(number)
            yield pa.RecordBatch.from_pydict({
                "vector": pa.array([np.frombuffer(v) for v in ids], pa.list_(pa.float64())),
                "ids": pa.array([sorted(i)[:k] for i in ids.values()], pa.list_(pa.int64()))})
    return run


def nearest(table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of each row that ``is_query`` marks."""
    rows = (table.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query")))
    distinct, _ = stage(
        rows.select("vec_id", "vector").mapInArrow(_smallest_ids(k + 1), "vector array<double>, ids array<long>")
        .groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1)
                               .alias("ids")), "distinct-vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    nodes = distinct.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                            F.lit(None).cast("long").alias("query_id"), "vector", "ids")
    queries = (rows.where("is_query").select("vec_id", "vector").distinct()
               .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                       F.col("vec_id").alias("query_id"), "vector", F.lit(None).cast("array<long>").alias("ids")))

    def search(batches):
        held, index = [], None
        for batch in batches:
            is_node = pc.is_null(batch.column("query_id"))
            held.append(batch.filter(is_node))
            asked = batch.filter(pc.invert(is_node))
            if not asked.num_rows:
                continue
            index = index or _index(pa.Table.from_batches(held), k)
            held = []
            if not len(index[0]):
                return
            for start in range(0, asked.num_rows, BATCH):
                some = asked.slice(start, BATCH)
                yield _ranked(*index, some.column("query_id").to_numpy(), _matrix(some.column("vector")), k)

    # One task for each shard: its vectors come first, then the queries in a stream.
    found = (nodes.unionByName(queries).repartitionById(shards, "shard").sortWithinPartitions("query_id", "vector")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors) -> np.ndarray:
    """A column of equally long arrays, one row for each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _index(shard: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a shard, the ids of each (-1: fewer than ``k + 1``), and their graph."""
    if not shard.num_rows:
        return np.empty((0, 0)), np.empty((0, k + 1), "i8"), np.empty((0, DEGREE), "i8")
    vectors = _matrix(shard["vector"].combine_chunks())
    ids = np.array([i + [-1] * (k + 1 - len(i)) for i in shard["ids"].to_pylist()], "i8")
    return vectors, ids, build_graph(vectors.astype("f4"))


def _ranked(vectors, ids, graph, own, queries, k) -> pa.RecordBatch:
    """The ``k`` nearest ids of one shard for each query, by exact distance."""
    nodes, _ = beam_search(vectors.astype("f4"), graph, queries.astype("f4"))
    score = np.sqrt(((vectors[nodes] - queries[:, None]) ** 2).sum(2))
    score[nodes < 0] = np.inf
    near = ids[nodes].reshape(len(own), -1)
    score = np.repeat(score, ids.shape[1], 1)
    score[(near < 0) | (near == own[:, None])] = np.inf
    order = np.lexsort((near, score))[:, :k]
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    good = np.isfinite(score)
    return pa.RecordBatch.from_pydict({"query_id": np.repeat(own, good.sum(1)), "vec_id": near[good],
                                       "score": score[good]})
