"""Documents whose sets of word shingles overlap, found by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of 4-word shingles
reaches a threshold.  A link guarantees a number T of shingles that both sets
hold, so the inverted lists of one set's shingles show every partner at least T
times.  As in DivideSkip, short lists are merged and counted, long ones only
probed: with L long lists left out, a partner still shows up T - L times in the
short ones.

1. Sets that are equal count as one.  Lists are first kept for a beginning of
   each set in hash order, long enough to guarantee T = 1 + 5 % of the set's
   size.  Short lists are merged by a join and a count of each pair.
2. Sets with so many long lists that T - L could be 0 search once more among
   themselves, with lists of all their shingles and T the whole guaranteed
   overlap.
3. What is left are sets nearly all of whose shingles are frequent among these,
   such as many different near copies of one text.  They are dealt into blocks,
   and every two blocks meet in one task, where lists are merged and probed in
   memory.  A task returns at most one link for each of its sets, enough to
   tie together what belongs together.

Every candidate of the first two steps is checked on whole sets.  No step drops
a list or a pair: a long list only moves the sets that need it to the next step.

Defined results for odd input: a NULL text or one without words has an empty set
and links with nothing; a text of fewer than four words is one shingle; rows
that repeat an id or a text are separate rows with equal sets; a NULL id joins
its group but never names it, unless the group has no other.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.rolling import gram_hashes, slices, word_hashes
from matchlake.llm.storage import materialise

#: Inverted lists of more sets than this are probed, not merged.
LONG_LIST = 16
#: Sets of one block of the last step.
BLOCK = 2000
_BATCH_BYTES = 1 << 21


def shingle_sets(texts: list[bytes], k: int = 4) -> list[np.ndarray]:
    """The distinct 64-bit hashes of each text's k-word shingles in rising order, A-Z lower-cased."""
    words, firsts = word_hashes([t.lower() for t in texts])
    grams = gram_hashes(words, k)
    return [np.unique(grams[a:b - k + 1]) if b - a >= k else gram_hashes(words[a:b], b - a) if b > a else grams[:0]
            for a, b in zip(firsts[:-1], firsts[1:])]


def overlap_needed(n, percent: int):
    """The least overlap of a set of n shingles with any partner."""
    return (n * percent + 99) // 100


def _sets_of(docs: DataFrame, k: int, percent: int, whole: bool) -> DataFrame:
    """doc_id, node (a hash of the set, NULL if empty), n and tokens of every row.

    `tokens` is the whole set, or the beginning that guarantees 1 + n / 20 common ones.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in slices(texts, _BATCH_BYTES):
                sets = shingle_sets(texts[a:b], k)
                nodes = [int.from_bytes(blake2b(s, digest_size=8).digest(), "little", signed=True) if len(s) else None
                         for s in sets]
                sizes = [len(s) for s in sets]
                if not whole:
                    sets = [s[:len(s) - overlap_needed(len(s), percent) + 1 + len(s) // 20] for s in sets]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), tokens],
                    ["doc_id", "node", "n", "tokens"])

    return docs.mapInArrow(compute, "doc_id long, node long, n long, tokens array<long>")


def _needed(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100)


def _merge_short_lists(sets: DataFrame, percent: int, whole: bool) -> tuple[DataFrame, DataFrame]:
    """(candidate pairs a < b, nodes of sets with too many long lists) from node, n and tokens."""
    def common(n: Column) -> Column:
        """Common tokens that a set of n shingles guarantees with its partners."""
        return _needed(n, percent) if whole else 1 + F.floor(n / 20)

    postings = sets.select("node", "n", F.explode("tokens").alias("token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    shared = materialise(postings.join(lists, "token").distinct(), "shared-shingles")
    probed = shared.where(F.col("length") > LONG_LIST).groupBy("node", "n").agg(F.count("*").alias("long"))
    # the beginning of a smaller partner's set may guarantee less than this one's
    sure = common(F.col("n") if whole else _needed(F.col("n"), percent))
    crowded = probed.where(F.col("long") >= sure).select("node")

    short = shared.where(F.col("length") <= LONG_LIST).select("token", "node", "n")
    a, b = short.alias("a"), short.alias("b")
    counted = (a.join(b, F.expr(f"a.token = b.token AND a.node < b.node AND"
                                f" 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"))
               .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                        F.least("a.n", "b.n").alias("least_n")).agg(F.count("*").alias("common")))
    long = probed.select("node", "long")
    counted = (counted.join(long.toDF("a", "long_a"), "a", "left").join(long.toDF("b", "long_b"), "b", "left")
               .fillna(0, ["long_a", "long_b"]))
    enough = F.col("common") >= common(F.col("least_n")) - F.least("long_a", "long_b")
    return counted.where(enough).select("a", "b"), crowded


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("tokens").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def occurs_often(lists: list[list[int]], least: int) -> dict[int, int]:
    """How often each number occurs in the sorted lists, for numbers in at least `least` of them.

    Half of the guaranteed occurrences are left to the longest lists.  A heap merges
    the others; a number that occurs there often enough is looked up in the long ones
    by bisection, until it can't reach `least` any more.
    """
    lists = sorted(lists, key=len)
    cut = len(lists) - (least - 1) // 2
    found: dict[int, int] = {}
    last, times = None, 0
    for number in (*heapq.merge(*lists[:cut]), None):
        if number == last:
            times += 1
            continue
        if last is not None and times >= least - (len(lists) - cut):
            for left, long in zip(range(len(lists) - cut, 0, -1), lists[cut:]):
                if times + left < least:
                    break
                at = bisect_left(long, last)
                times += at < len(long) and long[at] == last
            if times >= least:
                found[last] = times
        last, times = number, 1
    return found


def _links_of_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, from every two blocks of node and tokens."""
    blocks = -(-sets.count() // BLOCK)
    block = F.pmod("node", F.lit(blocks))
    dealt = (sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "tokens"))

    def search(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        tokens = [t.values.to_pylist() for t in table.column("tokens").combine_chunks()]
        order = sorted(range(len(nodes)), key=lambda i: len(tokens[i]))
        index, sizes, group, links = defaultdict(list), [], list(range(len(nodes))), []

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for place, i in enumerate(order):
            n = len(tokens[i])
            lists = [index[t] for t in tokens[i] if t in index]
            least = overlap_needed(n, percent)
            for other, common in occurs_often(lists, least).items() if len(lists) >= least else ():
                if 100 * common >= percent * (n + sizes[other] - common) and root(place) != root(other):
                    group[root(place)] = root(other)
                    links.append((nodes[i], nodes[order[other]]))
            sizes.append(n)
            for t in tokens[i]:
                index[t].append(place)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("i", "j").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable by links) of every row.

    Two documents link when 100 * common shingles >= `percent` * all their shingles.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialise(_sets_of(docs, shingle_words, percent, whole=False), "shingle-beginnings")
    pairs, crowded = _merge_short_lists(rows.where("n > 0"), percent, whole=False)
    pairs, crowded = materialise(pairs, "pairs"), materialise(crowded, "crowded")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowded).distinct()
    ids = rows.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("wanted")).select("wanted")
    texts = docs.join(ids.distinct(), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = materialise(_sets_of(texts, shingle_words, percent, whole=True).where("n > 0").dropDuplicates(["node"]),
                       "shingle-sets")
    links = _similar(pairs, sets, percent)

    again = sets.join(crowded, "node", "left_semi")
    pairs, crowded = _merge_short_lists(again, percent, whole=True)
    links = links.union(_similar(pairs, sets, percent))
    rest = materialise(sets.join(crowded, "node", "left_semi"), "crowded-sets")
    links = links.union(_links_of_blocks(rest, percent))

    groups = connected_components(links)
    firsts = (rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(firsts.join(names, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
