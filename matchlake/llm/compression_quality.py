"""Text quality by compression with two dictionaries.

One zstandard dictionary is built from good labelled text, one from bad.  A text
is cut into blocks, so that the dictionaries matter from its start to its end,
and every block is compressed with both.  The difference of the compressed
sizes, divided by their sum, is calibrated to a score.

Defined results for odd input: NULL and empty texts have a difference of 0 and
get its calibrated score; repeated rows are scored alike; without labels of both
classes every score is the smoothed share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchlake.llm.labelled import fit_logistic

_BLOCK_BYTES = 1024
_LEVEL = 3


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + _BLOCK_BYTES] for i in range(0, len(text), _BLOCK_BYTES)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """Content for a dictionary: blocks taken in turn from all texts, so that each text has its part."""
    parts, total, at = [], 0, 0
    while total < size and any(len(t) > at for t in texts):
        for text in texts:
            parts.append(text[at:at + 256])
            total += len(parts[-1])
            if total >= size:
                break
        at += 256
    return b"\n".join(parts)[:size]


class _Sizes:
    """Compressed sizes of a text under both dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self._compressors = [zstandard.ZstdCompressor(
            level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=self._prepared(d)) for d in dictionaries]

    @staticmethod
    def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=_LEVEL)
        return data

    def difference(self, text: bytes | None) -> float:
        """(bad - good) / (bad + good) of the compressed sizes; above 0 the text is closer to good ones."""
        if not text:
            return 0.0
        bad, good = (sum(len(c.compress(b)) for b in _blocks(text)) for c in self._compressors)
        return (bad - good) / (bad + good)


@dataclass(frozen=True)
class CompressionModel:
    """The dictionaries of bad and good text, and the calibration."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score of each text, 0 to 1; higher: better."""
        shared = SparkSession.active().sparkContext.broadcast(self.dictionaries)

        @F.arrow_udf(DoubleType())
        def difference(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            sizes = _Sizes(shared.value)
            for batch in texts:
                yield pa.array([sizes.difference(t.as_py()) for t in batch.cast(pa.binary())], pa.float64())

        slope, constant = map(float, self.weights)
        return 1 / (1 + F.exp(-(difference(text) * slope + constant)))


def fit_compression(labelled: DataFrame, dictionary_bytes: int = 1 << 18, text_bytes: int = 4096) -> CompressionModel:
    """A model from a bounded sample of labelled documents: doc_id, text and label (1: good).

    Half of the sample fills the dictionaries, the other half calibrates.  Of each
    sampled text the learner reads `text_bytes` bytes from its middle; scoring
    reads whole texts.
    """
    size = F.length("text")
    rows = (labelled.select(F.xxhash64("doc_id").alias("key"), "label", F.substring(
        F.col("text"), F.greatest(F.lit(1), F.floor((size - text_bytes) / 2).cast("int")), F.lit(text_bytes))
        .alias("text")).where("length(text) > 0").toArrow().sort_by("key"))
    texts = [t.encode() for t in rows.column("text").to_pylist()]
    labels = rows.column("label").to_numpy()
    half = len(texts) // 2
    dictionaries = tuple(_dictionary([t for t, y in zip(texts[:half], labels) if y == label], dictionary_bytes)
                         or b"no text" for label in (0, 1))
    sizes = _Sizes(dictionaries)
    found = np.array([[sizes.difference(t)] for t in texts[half:]]).reshape(-1, 1)
    return CompressionModel(dictionaries, fit_logistic(found, labels[half:]))
