"""Graph search against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import neighbours
from matchlake.llm.neighbours import _blocks, greedy_search, nearest, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, vector int, node string"


def all_pairs(rows, k):
    rows = {(i, tuple(v)) for i, v in rows}
    answers = set()
    for q, x in rows:
        if q % 5 == 0:
            hits = sorted((-float(np.dot(x, v)), i) for i, v in rows if i != q and len(v) == len(x))[:k]
            answers |= {(q, n + 1, i, round(-s, 9)) for n, (s, i) in enumerate(hits)}
    return answers


def test_few_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in rng.integers(-4, 5, 4) + 0.5]) for i in range(60)]
    good += [(100 + i, [1.0, 2.0, 0.0, 0.0]) for i in range(40)] + good[:5] + [(200, [1.0, 1.0]), (201, [2.0, 0.0])]
    odd = [(300, None), (305, []), (310, [0.0] * 4), (315, [1.0, None, 0.0, 0.0]), (320, [float("nan")] * 4),
           (325, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in good + odd], SCHEMA).repartition(3)
    found = {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest(rows, "vec_id % 5 = 0", 7).collect()}
    assert found == all_pairs(good, 7)
    assert nearest(rows.limit(0), "true").count() == 0


def test_ties_go_to_the_smaller_id(spark):
    signs = [(63 - i, [1.0 if i >> b & 1 else -1.0 for b in range(6)]) for i in range(64)]
    # every vector meets the query 1000 with the same product
    wide = [(1000, [1.0, 0.0])] + [(999 - i, [1.0, float(i + 1)]) for i in range(700) if (999 - i) % 5]
    for rows, k in ((signs, 3), (wide, 4)):
        found = nearest(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(5), "vec_id % 5 = 0", k)
        assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found.collect()} == all_pairs(rows, k)


def test_blocks_are_full_however_the_rows_are_partitioned(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(3 + i % 2).tolist()) for i in range(1000)]
    nodes = spark.createDataFrame(rows, "node long, vector array<double>").repartition(40)
    blocks = [r["count"] for r in _blocks(nodes, 10, 1).groupBy("block", F.size("vector")).count().collect()]
    assert blocks == [10] * 100


def test_recall_over_many_blocks(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 24))
    x = centres[rng.integers(0, 30, 3000)] + 0.7 * rng.standard_normal((3000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    graph = neighbour_graph(nodes, block_size=200)
    found = {r.node: set(r.near[:20]) for r in greedy_search(nodes.where("node % 20 = 0"), graph, nodes).collect()}
    scores = x @ x.T
    np.fill_diagonal(scores, -9)
    hits = [len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) for q in range(0, 3000, 20)]
    assert np.mean(hits) / 20 >= 0.95


def test_graph_rounds_compare_few_candidates_for_each_vector(spark, monkeypatch):
    def stored(df, name):
        table = materialise(df, name)
        if name == "candidates":
            counts.append(table.count())
        return table

    counts, materialise = [], neighbours.materialise
    monkeypatch.setattr(neighbours, "materialise", stored)
    x = np.random.default_rng(4).standard_normal((2000, 16))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    neighbour_graph(nodes, block_size=50, settled=0.2)
    assert counts and max(counts) <= 9 * len(x)
