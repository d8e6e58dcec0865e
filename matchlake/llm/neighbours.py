"""Nearest neighbours by inner product on a graph that Spark joins improve.

NN-descent: a neighbour of a neighbour is probably a neighbour.  Vectors are
sorted by the signs of random projections and cut into blocks of like ones; the
first graph links each vector to its best within four neighbouring blocks in two such orders.  Then every round
joins the vectors of a block with the first neighbours of their first neighbours, once for
each block rather than for each vector, and keeps the best, until the lists settle.  A search walks the
finished graph greedily from a query's own place until its list stays the same.

Equal vectors are one node of the graph, so thousands of copies cost no more
than one.  Rows without an id and vectors that are NULL, empty, zero or hold
NULL or non-finite components take no part; repeated rows count once; vectors
of different length are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import materialise

_LISTS = "node long, block long, near array<long>, scores array<double>"
#: Candidates that one task compares with a block at a time, and scores that it holds.
_CANDIDATES = 100_000
_CELLS = 4_000_000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def _best(searchers: pa.Table, nodes: np.ndarray, vectors: np.ndarray, width: int) -> pa.Table:
    """The `width` nodes with the largest inner product for each searcher, best first, without itself.

    Of nodes with equal products, the smaller numbers come first.
    """
    own, queries = searchers.column("node").to_numpy(), _matrix(searchers.column("vector"))
    order = np.argsort(nodes)
    nodes, places = nodes[order], vectors[order]
    vectors = places.T
    itself = np.minimum(np.searchsorted(nodes, own), len(nodes) - 1)
    near, scores, sizes = [], [], []
    for a in range(0, len(own), max(1, _CELLS // len(nodes))):
        found = queries[a:a + max(1, _CELLS // len(nodes))] @ vectors
        here = np.arange(len(found))
        at = itself[a:a + len(found)]
        found[here, at] = np.where(nodes[at] == own[a:a + len(found)], -np.inf, found[here, at])
        edge = np.partition(found, max(0, len(nodes) - width), axis=1)[:, max(0, len(nodes) - width)]
        row, column = np.nonzero((found >= edge[:, None]) & (found > -np.inf))  # all ties at the edge
        value = found[row, column]
        best = np.lexsort((column, -value, row))
        count = np.bincount(row, minlength=len(found))
        best = best[np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) < width]
        row, column = row[best], column[best]
        near.append(nodes[column])
        # summed pair by pair: a matrix product may differ in the last digit from block to block
        scores.append(np.einsum("ij,ij->i", queries[a + row], places[column]))
        sizes.append(np.minimum(count, width))
    ends = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32))
    return pa.table({"node": own, "block": searchers.column("block"),
                     "near": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(near))),
                     "scores": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(scores)))})


def _blocks(nodes: DataFrame, size: int, seed: int) -> DataFrame:
    """node, vector and block: at most `size` vectors of one length whose projections have like signs."""
    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column("vector"):
                v = vector.values.to_numpy()
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(seed).standard_normal((len(v), 32))
                codes.append(int.from_bytes(np.packbits(v @ planes[len(v)] > 0).tobytes(), "big"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int64())],
                                             ["node", "vector", "code"])

    planes: dict[int, np.ndarray] = {}
    vector_type = nodes.schema["vector"].dataType.simpleString()
    coded = materialise(nodes.select("node", "vector").mapInArrow(
        signs, f"node long, vector {vector_type}, code long").withColumn("length", F.size("vector")), "codes")
    order = ["length", "code", "node"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, at = None, 0
        for batch in batches:
            places = []
            for n in batch.column("length").to_pylist():
                length, at = n, at + 1 if n == length else 0
                places.append(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                             ["node", "vector", "length", "part", "place"])

    # a vector's rank is its place in its partition and the number of vectors in earlier ones
    parts = max(1, coded.count() // (8 * size))
    placed = materialise(coded.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .select("node", "vector", "length", F.spark_partition_id().alias("part"))
                         .mapInArrow(number, f"node long, vector {vector_type}, length int, part int, place long"), "places")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    rank = F.expr(f"(before + place) div {size}")
    return materialise(placed.join(before, ["length", "part"])
                       .select("node", "vector", (F.shiftleft(F.col("length").cast("long"), 32) + rank).alias("block")), "blocks")


def _merged(lists: DataFrame, width: int) -> DataFrame:
    """One list for each node from several, best first."""
    hits = F.transform(F.arrays_zip("scores", "near"), lambda h: F.struct((-h["scores"]).alias("minus"), h["near"].alias("near")))
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(hits)))), 1, width)
    return (lists.groupBy("node").agg(F.min("block").alias("block"), best.alias("best"))
            .select("node", "block", F.col("best.near").alias("near"),
                    F.transform("best.minus", lambda m: -m).alias("scores")))


def _region() -> Column:
    """Four neighbouring blocks, whose vectors are all compared for the first graph."""
    return F.shiftright("block", 2).alias("region")


def _within(blocks: DataFrame, width: int) -> DataFrame:
    def compare(block: pa.Table) -> pa.Table:
        return _best(block, block.column("node").to_numpy(), _matrix(block.column("vector")), width)

    return blocks.groupBy(_region()).applyInArrow(compare, _LISTS)


def _step(lists: DataFrame, graph: DataFrame, vectors: DataFrame, width: int, fan: int) -> DataFrame:
    """Better lists: what they had, and the best of the first `fan` neighbours of a block's first `fan` nodes.

    So a vector adds at most `fan` squared candidates to its block, however many vectors
    there are.  A block with many candidates meets them in parts, in several tasks.
    """
    first = lists.select(F.col("block").alias("asking"), F.explode(F.slice("near", 1, fan)).alias("node")).distinct()
    beyond = (first.join(graph.select("node", "near"), "node")
              .select("asking", F.explode(F.slice("near", 1, fan)).alias("node")))
    wanted = materialise(beyond.distinct(), "candidates")
    parts = wanted.groupBy("asking").agg(F.ceil(F.count("*") / _CANDIDATES).cast("int").alias("parts"))
    found = (wanted.join(parts, "asking").join(vectors.select("node", "vector"), "node")
             .select("asking", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
                     F.col("node").alias("other"), F.col("vector").alias("place")))
    searchers = (lists.select("node", "block").join(vectors.select("node", "vector"), "node")
                 .join(parts.withColumnRenamed("asking", "block"), "block")
                 .select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("piece"), "node", "vector"))

    def improve(asking: pa.Table, others: pa.Table) -> pa.Table:
        if not len(asking) or not len(others):
            return pa.table({"node": pa.array([], pa.int64()), "block": pa.array([], pa.int64()),
                             "near": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})
        return _best(asking, others.column("other").to_numpy(), _matrix(others.column("place")), width)

    better = (searchers.groupBy("block", "piece").cogroup(found.groupBy("asking", "part"))
              .applyInArrow(improve, _LISTS))
    return materialise(_merged(better.unionByName(lists.select(*better.columns)), width), "lists")


def neighbour_graph(nodes: DataFrame, width: int = 32, block_size: int = 1000, settled: float = 0.01, fan: int = 3,
                    seed: int = 7) -> DataFrame:
    """node, block, near (its `width` best nodes found, best first) and scores, for nodes (node, vector).

    Two orders of the vectors link the blocks of the first graph to each other.
    Rounds end when one changes at most a share of `settled` of all list entries.
    """
    blocks = _blocks(nodes, block_size, seed)
    lists = _within(blocks, width // 2)
    if blocks.select(_region()).distinct().count() > 1:
        others = _within(_blocks(nodes, block_size, seed + 1), width // 2).drop("block")
        lists = _merged(lists.unionByName(others, allowMissingColumns=True), width)
    else:
        lists = _within(blocks, width)
    graph = materialise(lists, "lists")
    while True:
        better = _step(graph, graph, nodes, width, fan)
        new, total = (better.join(graph.select("node", F.col("near").alias("old")), "node")
                      .agg(F.sum(F.size(F.array_except("near", "old"))), F.sum(F.size("near"))).first())
        graph = better
        if (new or 0) <= settled * (total or 0):
            return graph


def greedy_search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, width: int = 160,
                  block_size: int = 4000) -> DataFrame:
    """node, near and scores of the queried nodes (node), each list followed through the graph until it is stable."""
    asked = nodes.join(queries.select("node").distinct(), "node", "left_semi")
    lists = materialise(_blocks(asked, block_size, 0).select("node", "block")
                        .join(graph.select("node", "near", "scores"), "node"), "queries")
    seen = None
    while True:
        lists = _step(lists, graph, nodes, width, width)
        total = lists.agg(F.sum(F.aggregate("scores", F.lit(0.0), lambda a, b: a + b)), F.sum(F.size("near"))).first()
        if seen and total[1] == seen[1] and abs((total[0] or 0) - (seen[0] or 0)) <= 1e-9 * abs(seen[0] or 0):
            return lists.select("node", "near", "scores")
        seen = total


def nearest(rows: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the `k` nearest rows found of each row that `is_query` selects.

    Ties go to the smaller id.  A row with the query's own id never answers it.
    """
    usable = (F.exists(vector_col, lambda x: x != 0)
              & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (rows.where(F.col(id_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                    F.expr(is_query).alias("asks")).distinct())
    copies = Window.partitionBy("vector").orderBy("vec_id")
    firsts = (rows.select("vec_id", "vector").withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    # numbered in the order of their least ids, so that ties between nodes go to the smaller id
    nodes = materialise(firsts.orderBy("ids").withColumn("node", F.monotonically_increasing_id()), "nodes")
    asking = materialise(rows.where("asks").select("vec_id", "vector").join(nodes.select("vector", "node"), "vector")
                         .select(F.col("vec_id").alias("query_id"), "node"), "asking")
    found = greedy_search(asking, neighbour_graph(nodes), nodes, max(160, k + 1))
    own = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    ids = nodes.select(F.col("node").alias("other"), "ids")
    answers = (found.select("node", F.explode(F.slice(F.arrays_zip("near", "scores"), 1, k + 1)).alias("hit"))
               .select("node", F.col("hit.near").alias("other"), F.col("hit.scores").alias("score"))
               .union(nodes.join(asking.select("node").distinct(), "node", "left_semi")
                      .select("node", F.col("node").alias("other"), own.alias("score")))
               .join(ids, "other").select("node", "score", F.explode("ids").alias("vec_id")))
    ranked = answers.groupBy("node").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k + 1).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (asking.join(ranked, "node").select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")))
