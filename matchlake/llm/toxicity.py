"""Toxicity of documents by the words and word pairs that stand in toxic documents rather than in ordinary ones.

Words and pairs of neighbouring words are units.  The evidence of a unit is the
logarithm of how much likelier toxic documents hold it than ordinary ones.  Both
shares are shrunk as if `_PRIOR` more documents in the usual mix had held the
unit, so a unit seen once tells a little and a unit seen often tells much.
Units with more evidence for ordinary text tell nothing.

A text is as toxic as its worst unit: a few insults make a long text toxic, and
the mean over all its words would hide them.  A pair that is too rare to tell
leaves the verdict to its words.  Long texts hold more units that look bad by
chance, so a logistic regression on the worst evidence and the length of the
text gives the score.  It is fitted to labelled documents whose units were not
counted.

Counts are exact and kept in a table by 64-bit hash.  The units that most texts
hold go to every task, up to a fixed number of them.  The others are joined, but
only where they can matter: a text's frequent units already prove some evidence,
and bit maps of fixed size tell which rare units have more than that.  The
greatest evidence stays exact.

Defined results for odd input: NULL and empty texts have no evidence and get the
score of that; repeated rows are scored alike; without labels every score is
0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.labelled import fit_logistic
from matchlake.llm.rolling import gram_hashes, slices, word_hashes
from matchlake.llm.storage import materialise

_BATCH_BYTES = 1 << 19
_PRIOR = 8.0
_MAP_BITS = 20  # a bit map has 2**20 numbers of 64 bits
#: Rare units have a bit map for each of these levels: more evidence than a unit of so many toxic texts and no others.
_LEVELS = np.array([0, 1, 2, 4])
# ASCII letters and digits and all bytes of other characters; the rest separates words
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word and pair of words, the text that holds it, and each text's number of words."""
    words, firsts = word_hashes([t.lower().translate(_LETTERS) for t in texts])
    lengths = np.diff(firsts)
    owners = np.repeat(np.arange(len(texts)), lengths)
    within = owners[1:] == owners[:-1]
    return np.r_[words, gram_hashes(words, 2)[within]], np.r_[owners, owners[1:][within]], lengths


def _distinct(units: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every unit once for each text that holds it, in the order of the texts."""
    order = np.lexsort((units, owners))
    units, owners = units[order], owners[order]
    new = np.ones(len(units), dtype=bool)
    new[1:] = (units[1:] != units[:-1]) | (owners[1:] != owners[:-1])
    return units[new], owners[new]


def _mapped(bits: np.ndarray, units: np.ndarray, level: np.ndarray | int = 0) -> np.ndarray:
    """Whether the bit map of this level may hold each unit; it never misses one."""
    return (bits[level, units >> np.uint64(64 - _MAP_BITS)] >> (units & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_maps(units: DataFrame, *held: Column) -> np.ndarray:
    """For each condition, a bit map of the units that meet it, put together by Spark."""
    bit = F.expr("shiftleft(1L, int(unit & 63))")
    found = (units.groupBy(F.shiftrightunsigned("unit", 64 - _MAP_BITS).alias("place"))
             .agg(*[F.bit_or(F.when(h, bit).otherwise(0)).alias(f"level_{i}") for i, h in enumerate(held)]).toArrow())
    bits = np.zeros((len(held), 1 << _MAP_BITS), dtype=np.uint64)
    for i in range(len(held)):
        bits[i, found.column("place").to_numpy()] = found.column(f"level_{i}").to_numpy().view(np.uint64)
    return bits


def _holders(texts: DataFrame, name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """In how many texts each unit occurs; with `wanted`, only units that this bit map may hold."""
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in slices(column, _BATCH_BYTES):
                units, owners, _ = _units(column[a:b])
                if shared is not None:
                    keep = _mapped(shared.value, units)
                    units, owners = units[keep], owners[keep]
                found, counts = np.unique(_distinct(units, owners)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["unit", "n"])

    return texts.select("text").mapInArrow(count, "unit long, n long").groupBy("unit").agg(F.sum("n").alias(name))


@dataclass(frozen=True)
class Evidence:
    """Units that tell of toxicity: the frequent ones as arrays, the rest as a table with a bit map for each level."""

    units: np.ndarray
    values: np.ndarray
    rare: DataFrame
    levels: np.ndarray
    bits: np.ndarray

    def worst(self, docs: DataFrame) -> DataFrame:
        """The greatest evidence and the number of words of each distinct text, by the text's hash."""
        found = docs.select(_key(), _look_up(self)(F.col("text")).alias("found"))
        found = materialise(found.select("text_key", "found.*"), "evidence")
        joined = (found.select("text_key", F.explode("others").alias("unit")).join(self.rare, "unit")
                  .select("text_key", F.lit(0).cast("long").alias("words"), "evidence"))
        return (found.select("text_key", "words", F.col("worst").alias("evidence")).unionByName(joined)
                .groupBy("text_key").agg(F.max("words").alias("words"), F.max("evidence").alias("worst")))


def _key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _look_up(evidence: Evidence) -> Callable[[Column], Column]:
    """Per text: its words, the worst frequent unit, and the rare units that may be worse."""
    shared = evidence.rare.sparkSession.sparkContext.broadcast(
        (evidence.units, evidence.values, evidence.levels, evidence.bits))

    @F.arrow_udf("struct<words: long, worst: double, others: array<long>>")
    def look_up(column: pa.Array) -> pa.Array:
        known, values, levels, bits = shared.value
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        words, worst = [np.zeros(0, np.int64)], [np.zeros(0)]
        others, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for a, b in slices(texts, _BATCH_BYTES):
            units, owners, lengths = _units(texts[a:b])
            order = np.argsort(units)  # sorted units are found several times faster in a large table
            units, owners = units[order], owners[order]
            at = np.searchsorted(known, units)
            hit = known[at] == units
            most = np.zeros(b - a)
            np.maximum.at(most, owners[hit], values[at[hit]])
            level = np.searchsorted(levels, most, side="right") - 1
            rest = ~hit & _mapped(bits, units, level[owners])
            rest_units, rest_owners = _distinct(units[rest], owners[rest])
            words.append(lengths)
            worst.append(most)
            others.append(rest_units.view(np.int64))
            sizes.append(np.bincount(rest_owners, minlength=b - a))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
                                         pa.array(np.concatenate(others)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(worst)), lists],
                                          ["words", "worst", "others"])

    return look_up


def _least_holders(units: DataFrame, most: int) -> int:
    """The least number of texts that at most `most` units are found in."""
    sizes = units.groupBy("held").count().toArrow()
    held, counts = sizes.column("held").to_numpy(), sizes.column("count").to_numpy()
    order = np.argsort(-held)
    fitting = int((np.cumsum(counts[order]) <= most).sum())
    return int(held[order][fitting]) + 1 if fitting < len(held) else 0


def weigh(counted: DataFrame, frequent: float | None = None, most: int = 1 << 20) -> Evidence:
    """The evidence of all units of the labelled texts.

    Units in a share of `frequent` of them go to every task; without it, the `most`
    units that are in most texts, or somewhat fewer, as equally frequent ones stay together.
    """
    sizes = dict(counted.groupBy("label").count().collect())
    toxic_texts, ordinary_texts = sizes.get(1, 0), sizes.get(0, 0)
    total = toxic_texts + ordinary_texts
    # a unit that no toxic text holds has no evidence, so only the others are counted in ordinary texts
    toxic = materialise(_holders(counted.where("label = 1"), "toxic"), "toxic-units")
    ordinary = _holders(counted.where("label = 0"), "ordinary", _bit_maps(toxic, F.lit(True)))
    odds = [F.col(c) * (total / max(n, 1)) + _PRIOR for c, n in (("toxic", toxic_texts), ("ordinary", ordinary_texts))]
    units = materialise(
        toxic.withColumn("ordinary", F.lit(0).cast("long"))
        .unionByName(ordinary.withColumn("toxic", F.lit(0).cast("long")))
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .select("unit", F.round(F.log(odds[0] / odds[1]), 9).alias("evidence"),
                (F.col("toxic") + F.col("ordinary")).alias("held"))
        .where(F.col("evidence") > 0 if toxic_texts and ordinary_texts else F.lit(False)), "units")
    is_frequent = F.col("held") >= (_least_holders(units, most) if frequent is None else frequent * total)
    known = units.where(is_frequent).select("unit", "evidence").toArrow()
    hashes = known.column("unit").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rare = units.where(~is_frequent).select("unit", "evidence")
    levels = np.round(np.log1p(_LEVELS * (total / max(toxic_texts, 1)) / _PRIOR), 9)
    # the last entry stands behind all hashes and tells nothing
    return Evidence(np.r_[hashes[order], np.uint64(2**64 - 1)], np.r_[known.column("evidence").to_numpy()[order], 0.0],
                    rare, levels, _bit_maps(rare, *[F.col("evidence") > float(level) for level in levels]))


@dataclass(frozen=True)
class ToxicityModel:
    """The evidence of words and word pairs, and the calibration."""

    evidence: Evidence
    weights: np.ndarray

    def scores(self, docs: DataFrame) -> DataFrame:
        """`text_key` (xxhash64 of the text) and `score` of each distinct text."""
        worst, length, constant = map(float, self.weights)
        z = F.col("worst") * worst + F.log1p("words") * length + constant
        return self.evidence.worst(docs).select("text_key", (1 / (1 + F.exp(-z))).alias("score"))

    def score(self, docs: DataFrame) -> DataFrame:
        """The documents with their `score`, 0 to 1; higher: more likely toxic."""
        return docs.withColumn("text_key", _key()).join(self.scores(docs), "text_key").drop("text_key")


def fit_toxicity(labelled: DataFrame, calibration_rows: int = 20_000) -> ToxicityModel:
    """A model from doc_id, text and label (1: toxic).

    One document in five is kept out of the counts; of these, up to
    `calibration_rows`, chosen by the hash of their text, calibrate the score.
    """
    labelled = materialise(labelled.select("text", "label", (F.xxhash64("doc_id") % 5 == 0).alias("apart")), "labelled")
    evidence = weigh(labelled.where("NOT apart"))
    apart = labelled.where("apart")
    rows = (apart.select(_key(), "label").join(evidence.worst(apart), "text_key")
            .orderBy("text_key", "label").limit(calibration_rows)
            .select("worst", F.log1p("words").alias("length"), "label").toArrow())
    features = np.c_[rows.column("worst").to_numpy(), rows.column("length").to_numpy()]
    return ToxicityModel(evidence, fit_logistic(features, rows.column("label").to_numpy()))
