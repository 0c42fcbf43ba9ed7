"""Sampled segmentations against exact probabilities, and graph search against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barkeep.llm import neighbours, segment


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with a SentencePiece model")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_draws_follow_the_probabilities_without_replacement(model_path):
    vocabulary = segment.Vocabulary(model_path)

    def ways(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            if hit := vocabulary.pieces.get(text[:n]):
                yield from (((hit[0], *ids), hit[1] + rest) for ids, rest in ways(text[n:]))

    chance = {ids: math.exp(p) for ids, p in ways(" thet")}
    total = sum(chance.values())
    chance = {ids: p / total for ids, p in chance.items()}
    n = 3000
    keys = [xxhash.xxh64_intdigest(str(i)) for i in range(n)]
    drawn = segment.sample(["thet"] * n, keys, segment.Lattices(vocabulary), 2)
    first, second = (Counter(tuple(d[0][k].tolist()) for d in drawn) for k in (0, 1))
    for ids, p in chance.items():
        assert abs(first[ids] / n - p) < 0.03
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(second[ids] / n - after) < 0.04
    assert all(tuple(d[0][0]) != tuple(d[0][1]) for d in drawn)
    weighted = sum(math.exp(p) / i for d in drawn for p, i in zip(d[1], d[2])) / n
    assert abs(weighted - 1) < 0.02


def test_round_trip_of_odd_texts(spark, model_path):
    texts = [None, "", " ", "a", "  two  spaces \n\n▁é🙂\tend ", "a" * 5000, "same", "same"]
    docs = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = segment.decode(segment.encode(docs, model_path, samples=3), model_path).collect()
    assert len(got) == len(texts)
    assert all(r.lossless and (r.decoded or "") == (r.text or "") for r in got)
    assert all(len({tuple(p) for p in r.pieces}) == len(r.pieces) for r in got)


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)).astype("f4")
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=10).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    assert {q for q, _ in found} == set(range(0, 1500, 100))
    assert [found[100, r] for r in range(1, 11)] == [(100 + r, 0.0) for r in range(1, 11)]
    hits = 0
    for query in range(0, 1500, 100):
        far = np.sqrt(((vectors.astype("f8") - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        best = set(np.lexsort((np.arange(1500), far))[:10].tolist())
        hits += len(best & {found[query, r][0] for r in range(1, 11)})
    assert hits >= 0.9 * 150


def test_graphs_are_not_copied_for_each_block_of_queries(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=3)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    near = np.argsort(((vectors[100] - vectors) ** 2).sum(1))[1:4].tolist()
    assert [r.vec_id for r in found.where("query_id = 100").orderBy("rank").collect()] == near
