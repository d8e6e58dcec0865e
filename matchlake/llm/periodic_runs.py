"""Periodic runs of words: stretches that repeat a passage over and over.

A run is a longest stretch of words in which words one period apart are equal and
which holds several periods.  Each earlier occurrence of a word lies on a diagonal,
its lag.  As words pass by, the diagonals that match grow; one that stops matching
ends a run of that period if it has grown long enough.

Frequent words would keep a diagonal alive for each pair of their occurrences, so
diagonals are kept sparse.  A run of period q holds runs of k equal words for every
k up to its length less q, and for k >= q the nearest earlier occurrence of such k
words inside it is exactly q back.  It is therefore enough to follow one diagonal
for each word, that of the nearest earlier occurrence of the k words from there on,
for a few k that grow threefold and serve the periods up to k.  A longer multiple of
the period is never the nearest, so each run is found once, with its least period.
Work grows with n log n for any text, even one word repeated a million times.

Defined results for odd input: a NULL text or one without words has no runs and an
empty collapsed text; ids are passed through, NULL and repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.rolling import gram_hashes, mix, slices, word_hashes

_BATCH_BYTES = 1 << 21


def find_runs(words: np.ndarray, firsts: np.ndarray, min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """Runs of at least `min_length` words and `min_periods` (2 or more) periods, as rows (text, start, length, period).

    `words` holds the word hashes of all texts, `firsts` the place of each text's first
    word and one more at the end.  Rows are in order of text, start and period.
    """
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    code = mix(text.astype(np.uint64))
    ends = firsts[1:][text]
    places = np.arange(len(words))
    found, least = [np.zeros((0, 4), dtype=np.int64)], 1
    longest = int(np.diff(firsts).max(initial=0))
    while len(places) and max(min_length, min_periods * least) <= longest:
        k = max(min_length, min_periods * least) - least
        places = places[places + k <= ends[places]]
        keys = gram_hashes(words, k)[places] ^ code[places]
        order = np.argsort(keys, kind="stable")
        equal = keys[order][1:] == keys[order][:-1]
        lag = np.zeros(len(places), dtype=np.int64)
        lag[order[1:][equal]] = (places[order[1:]] - places[order[:-1]])[equal]

        changes = (np.diff(places) != 1) | (np.diff(lag) != 0)
        heads = np.flatnonzero(np.r_[len(places) > 0, changes])
        tails = np.r_[heads[1:], len(places)][:len(heads)] - 1
        period = lag[heads]
        start = places[heads] - period
        length = places[tails] + k - start
        run = (period >= least) & (period <= k) & (length >= np.maximum(min_length, min_periods * period))
        start = start[run]
        found.append(np.stack([text[start], start - firsts[text[start]], length[run], period[run]], axis=1))

        # longer repeats can only begin where these k words occur more than once
        again = np.zeros(len(places), dtype=bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        places = places[again]
        least = k + 1
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text without those that a run repeats, joined by one space."""
    words = text.split()
    if len(runs):
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, runs[:, 1] + runs[:, 3], 1)
        np.add.at(edge, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period) and the collapsed text of every row.

    The collapsed text keeps the first period of each run.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in slices(texts, _BATCH_BYTES):
                runs = find_runs(*word_hashes(texts[a:b]), min_length, min_periods)
                edges = np.searchsorted(runs[:, 0], np.arange(b - a + 1))
                rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)],
                                                  ["start", "length", "period"])
                kept = [_collapse(t, runs[i:j]) for t, i, j in zip(texts[a:b], edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), rows),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
