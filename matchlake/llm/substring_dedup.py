"""Removal of word passages that repeat earlier text, by seed and extend.

A passage of `min_words` words that occurs again is removed where it occurs
later; the first occurrence stays.  "Earlier" means a smaller document id or,
inside one document, an earlier start.

1. Seeds.  Every text is winnowed: of the `seed_words`-word runs inside each
   window of `min_words` words, the one with the least hash is an anchor.  The
   choice depends on the window's words alone, so equal windows share it.
2. Anchors that occur once cannot start a match.  The repeated ones set bits in
   a filter of fixed size, which goes to all tasks.  A wrong bit costs some
   extra rows, never a result.
3. Extend.  Around a repeated anchor the match may reach to either side, as far
   as `min_words` words allow.  Each of these placements is one window; windows
   of one anchor that agree in all words meet after a shuffle by anchor, and all
   but the first are repeats.  Work grows with the occurrences, not with their
   pairs, and windows that repeat inside one batch are settled there, so a
   passage in a third of all documents sends one row per batch.
4. Neighbouring windows merge into maximal repeats, which are cut out.

Defined results for odd input: a NULL or empty text has no words; a NULL id sorts
before all others; rows that repeat an id and a text are one document, each
returned with the same result; equal ids with different texts are different
documents, ordered by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.rolling import gram_hashes, mix, slices, word_hashes

_BATCH_BYTES = 1 << 20


def _anchored_windows(texts: list[bytes], min_words: int, seed_words: int):
    """Every window of the texts: its text, start, place among all windows, and its anchor's place and hash."""
    words, firsts = word_hashes(texts)
    seeds = gram_hashes(words, seed_words)
    per_window = min_words - seed_words + 1
    if len(seeds) < per_window:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(np.uint64), words
    starts = np.arange(len(seeds) - per_window + 1)
    text = np.searchsorted(firsts, starts, side="right") - 1
    inside = starts + min_words <= firsts[text + 1]
    anchors = starts + sliding_window_view(seeds, per_window).argmin(axis=1)
    starts, text, anchors = starts[inside], text[inside], anchors[inside]
    return text, starts - firsts[text], starts, anchors, seeds[anchors], words


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _repeated_anchor_bits(docs: DataFrame, min_words: int, seed_words: int, filter_bits: int) -> np.ndarray:
    """A bit set for each anchor that occurs twice or more, as 64-bit words."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _as_bytes(batch.column("text"))
            for a, b in slices(texts, _BATCH_BYTES):
                _, _, _, places, seeds, _ = _anchored_windows(texts[a:b], min_words, seed_words)
                if len(places):
                    once = np.flatnonzero(np.diff(places, prepend=-1))
                    values, counts = np.unique(seeds[once], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], ["seed", "n"])

    slot = F.col("seed").bitwiseAND(F.lit((1 << filter_bits) - 1))
    found = (docs.select("text").mapInArrow(anchors, "seed long, n long")
             .groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
             .select(F.shiftright(slot, 6).alias("word"),
                     F.expr("shiftleft(1L, cast(seed & 63 AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (filter_bits - 6), dtype=np.uint64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _has_bit(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slots = values & np.uint64(len(bits) * 64 - 1)
    return (bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _later_in_batch(windows: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Marks windows whose words occur earlier in the batch; `order` holds the sort columns, last first."""
    by = np.lexsort((*order, windows))
    group = np.r_[True, windows[by][1:] != windows[by][:-1]]
    first = by[np.flatnonzero(group)][np.cumsum(group) - 1]
    later = np.zeros(len(windows), dtype=bool)
    later[by] = np.logical_or.reduce([c[by] != c[first] for c in order])
    return later


def repeated_windows(docs: DataFrame, min_words: int = 20, seed_words: int = 8,
                     filter_bits: int = 26) -> DataFrame:
    """Windows of `min_words` words that occur earlier: doc_id, version, repeats (start, n).

    `docs` has doc_id (bigint), version (int) and text.  `repeats` lists runs of
    n consecutive window starts.
    """
    bits = docs.sparkSession.sparkContext.broadcast(
        _repeated_anchor_bits(docs, min_words, seed_words, filter_bits))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _as_bytes(batch.column("text"))
            ids = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            versions = batch.column("version").to_numpy()
            for a, b in slices(texts, _BATCH_BYTES):
                text, start, at, place, seed, words = _anchored_windows(texts[a:b], min_words, seed_words)
                keep = _has_bit(bits.value, seed)
                if not keep.any():
                    continue
                text, start, at, place, seed = (x[keep] for x in (text, start, at, place, seed))
                window = gram_hashes(words, min_words)[at]
                doc, version = ids[a:b][text], versions[a:b][text]
                later = _later_in_batch(window, start, version, doc)
                run = np.r_[True, (np.diff(at) != 1) | (np.diff(place) != 0) | (np.diff(text) != 0)
                            | (later[1:] != later[:-1])]
                heads = np.flatnonzero(run)
                sizes = np.diff(np.r_[heads, len(run)])
                lone = later[heads]
                spread = mix(doc[heads].view(np.uint64) * np.uint64(3) + start[heads].astype(np.uint64))
                lists = np.r_[0, np.cumsum(np.where(lone, 0, sizes))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(lone, spread, seed[heads]).view(np.int64)),
                    pa.array(doc[heads]), pa.array(version[heads]),
                    pa.array(start[heads].astype(np.int32)), pa.array(sizes.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(window[~later].view(np.int64))),
                ], ["seed", "doc_id", "version", "start", "n", "windows"])

    placed = (docs.mapInArrow(extend, "seed long, doc_id long, version int, start int, n int, windows array<long>")
              .repartition("seed")
              .select("seed", "doc_id", "version", "start", "n", F.posexplode_outer("windows").alias("at", "window")))
    same = Window.partitionBy("seed", "window").orderBy("doc_id", "version", F.col("start") + F.col("at"))
    return (placed.withColumn("nth", F.rank().over(same))
            .where("window IS NULL OR nth > 1")
            .select("doc_id", "version", (F.col("start") + F.coalesce("at", F.lit(0))).alias("start"),
                    F.when(F.col("window").isNull(), F.col("n")).otherwise(1).alias("n"))
            .groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("start", "n")).alias("repeats")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   min_words: int = 20, seed_words: int = 8, filter_bits: int = 26, carry: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, spans of removed words (first, end), and the kept text.

    `kept` joins the words that stay by one space.  The columns named in `carry`
    come along unchanged in the struct `carried`.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    carried = docs.schema["carried"].dataType.simpleString()
    docs = docs.withColumn("version", F.hash("text"))
    repeats = repeated_windows(docs, min_words, seed_words, filter_bits)
    joined = (docs.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("d")
              .join(repeats.alias("r"), F.expr("d.key = r.doc_id AND d.version = r.version"), "left")
              .select("d.doc_id", "d.text", "d.carried", "r.repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("repeats")
            counts, removed, spans, kept = [], [], [], []
            for i, text in enumerate(_as_bytes(batch.column("text"))):
                words = text.split()
                found = []
                if lists[i].is_valid:
                    runs = lists[i].values
                    starts, sizes = runs.field("start").to_numpy(), runs.field("n").to_numpy()
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + sizes + min_words - 1, -1)
                    covered = np.cumsum(edge) > 0
                    found = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
                counts.append(len(words))
                removed.append(sum(end - first for first, end in found))
                spans.append([{"first": first, "end": end} for first, end in found])
                for first, end in reversed(found):
                    del words[first:end]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                pa.array(kept, pa.binary()).cast(pa.string()), batch.column("carried"),
            ], ["doc_id", "n_words", "n_removed", "spans", "kept", "carried"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, "
                                  f"spans array<struct<first:int,end:int>>, kept string, carried {carried}")
