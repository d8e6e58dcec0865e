"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint has 64 bits, one set where more than half of the hashes of the
text's word shingles have it set.  Two documents are linked if their
fingerprints differ in at most `max_distance` bits; groups are the connected
components of the links.

Search: a fingerprint is eight bytes, each at its position.  Bits that differ
spoil at most `max_distance` bytes, so linked fingerprints share at least
8 - max_distance of them.  A posting list for a single byte would hold one in
256 of all fingerprints, so lists are kept for sets of positions instead, chosen
so that any guaranteed number of shared bytes covers a set.  Fingerprints that
meet in a list get their shared bytes tallied; pairs with too few are dropped,
the rest are verified bit by bit.  Documents of equal fingerprint count as one
here, so exact copies never form pairs.

Defined results for odd input: a NULL text or one without words has fingerprint
0, linked like any other; a NULL id joins its group but never names it, unless
the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.storage import materialise

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text, A-Z lower-cased, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[shingle_words - 1:])) or [(0, ends[-1])]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(spans), _SHINGLES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b - 1], seed) for a, b in spans[i:i + _SHINGLES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (bigint with the bits of the unsigned number) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.fromiter((fingerprint(t or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any `shared` of the eight positions hold one set."""
    if shared < 4:
        return list(combinations(range(8), shared))
    groups = ((0, 1, 2), (3, 4, 5), (6, 7))
    sets = [g for g in groups if len(g) == 3]
    for i, group in enumerate(groups):
        sets += [(*pair, other) for pair in combinations(group, 2) for other in groups[(i + 1) % 3]]
    return sets


def similar_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in at most `max_distance` (0 to 7) bits."""
    sets = posting_positions(8 - max_distance)

    def key(n: int) -> Column:
        mask = sum(255 << (8 * p) for p in sets[n])
        mask -= (mask >> 63) << 64
        return F.struct(F.lit(n).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))

    postings = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(F.array(*[key(n) for n in range(len(sets))])).alias("key"))
                .select("fingerprint", "key.list", "key.bytes"))
    differing = "(a.fingerprint ^ b.fingerprint)"
    tally = " + ".join(f"if({differing} & {(255 << 8 * p) - ((p == 7) << 64)}L = 0, {1 << p}, 0)" for p in range(8))
    # the first list in which two fingerprints meet, by the set of bytes that they share
    first = [next((n for n, s in enumerate(sets) if all(shared >> p & 1 for p in s)), -1) for shared in range(256)]
    meets = f"element_at(array({', '.join(map(str, first))}), 1 + {tally}) = a.list"
    return postings.alias("a").join(postings.alias("b"), F.expr(
        f"a.list = b.list AND a.bytes = b.bytes AND a.fingerprint < b.fingerprint"
        f" AND bit_count({tally}) >= {8 - max_distance} AND bit_count({differing}) <= {max_distance} AND {meets}"),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id (the least doc_id of the document's group) of every row."""
    prints = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = connected_components(similar_fingerprints(prints, max_distance))
    firsts = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
              .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(firsts.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
