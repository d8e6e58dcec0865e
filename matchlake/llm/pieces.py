"""Ids of whole texts under a SentencePiece model, and texts of ids.

Texts are cut before each mark of a space that follows other characters; no
piece crosses such a place, so words are encoded on their own and each distinct
word once, as long as its ids are kept.  Words of equal length form one matrix.  The hash of every
substring follows from prefix hashes, and a binary search finds it among the
sorted hashes of the pieces.

Unigram models: a Viterbi pass moves all words of a matrix ahead together; the
maximum over piece lengths at each position is kept with its backpointer.
BPE models rank merges rather than score whole segmentations, so a Viterbi pass
would give other ids than the model defines.  There the same lookup rates every
neighbouring pair, and each word merges its best pair until none is a piece.

A NULL text gives NULL, an empty one no ids.  Characters without a piece become
byte pieces, or the unknown id if the model has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 20
_SLICE_BYTES = 1 << 22
# words whose ids a process keeps for later texts, and the longest of them
_WORDS_KEPT = 300_000
_LONGEST_KEPT = 64


class PieceModel:
    """The pieces of a model file, sorted by their hashes."""

    def __init__(self, path: str, unigram: bool = False):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.unigram, self.unknown = unigram, model.unk_id()
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in ids if model.is_control(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.longest = max(len(self.texts[i]) for i in plain)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, _FACTOR)], dtype=np.uint64)
        keys = np.array([self._hash(self.texts[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.scores = np.array([model.get_score(i) for i in plain])[order]
        self.least = self.scores.min() - 10
        self.seen: dict[str, bytes] = {}
        self.written = [bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in self.silent
                        else self.texts[i].replace(_SPACE, " ").encode() for i in ids]

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(_FACTOR) + ord(c) + 1) % (1 << 64)
        return value

    def _find(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place among the sorted pieces of each row's substrings start to end, and whether they are pieces."""
        length = end - start
        usable = (length > 0) & (length <= self.longest)
        power = self.powers[np.where(usable, length, 0)]
        keys = np.take_along_axis(prefix, end, 1) - np.take_along_axis(prefix, start, 1) * power
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, usable & (self.keys[at] == keys)

    def _viterbi(self, prefix: np.ndarray) -> np.ndarray:
        """For each word the positions at which its best segmentation cuts it."""
        n, size = prefix.shape[0], prefix.shape[1] - 1
        best, back = np.zeros((n, size + 1)), np.zeros((n, size + 1), int)
        for end in range(1, size + 1):
            start = np.broadcast_to(np.arange(max(0, end - self.longest), end), (n, min(end, self.longest)))
            at, known = self._find(prefix, start, np.full_like(start, end))
            gain = np.where(known, self.scores[at], np.where(start == end - 1, self.least, -np.inf))
            total = np.take_along_axis(best, start, 1) + gain
            pick = total.argmax(axis=1)[:, None]
            best[:, end] = np.take_along_axis(total, pick, 1)[:, 0]
            back[:, end] = np.take_along_axis(start, pick, 1)[:, 0]
        cuts, at, rows = np.zeros((n, size + 1), bool), np.full(n, size), np.arange(n)
        while at.any():
            cuts[rows, at] = True
            at = back[rows, at]
        cuts[:, 0] = True
        return cuts

    def _merge(self, prefix: np.ndarray) -> np.ndarray:
        """For each word the positions that are left after merging its best pair again and again."""
        n, size = prefix.shape[0], prefix.shape[1] - 1
        cuts, rows = np.ones((n, size + 1), bool), np.arange(n)
        bounds = np.broadcast_to(np.arange(size + 1), (n, size + 1)).copy()
        at, known = self._find(prefix, bounds[:, :-2], bounds[:, 2:])
        scores = np.where(known, self.scores[at], -np.inf)
        while len(rows) and scores.shape[1]:
            pick = scores.argmax(axis=1)
            merging = scores[np.arange(len(rows)), pick] > -np.inf
            rows, bounds, scores, pick = rows[merging], bounds[merging], scores[merging], pick[merging]
            if not len(rows):
                break
            every = np.arange(len(rows))
            cuts[rows, bounds[every, pick + 1]] = False
            keep = np.arange(bounds.shape[1]) != pick[:, None] + 1
            bounds = bounds[keep].reshape(len(rows), -1)
            scores = scores[keep[:, 1:-1]].reshape(len(rows), -1)
            if not scores.shape[1]:
                break
            # only the pairs on both sides of the merged piece are new
            for side in (pick - 1, pick):
                side = np.clip(side, 0, scores.shape[1] - 1)[:, None]
                at, known = self._find(prefix[rows], np.take_along_axis(bounds, side, 1),
                                       np.take_along_axis(bounds, side + 2, 1))
                np.put_along_axis(scores, side, np.where(known, self.scores[at], -np.inf), 1)
        return cuts

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length, four bytes each."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        prefix = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            prefix[:, i + 1] = prefix[:, i] * _FACTOR + codes[:, i] + np.uint64(1)
        row, cut = np.nonzero(self._viterbi(prefix) if self.unigram else self._merge(prefix))
        inner = row[1:] == row[:-1]
        row, start, end = row[:-1][inner], cut[:-1][inner], cut[1:][inner]
        at, known = self._find(prefix[row], start[:, None], end[:, None])
        ids, known = self.ids[at[:, 0]].astype(np.int32), known[:, 0]
        flat, ends = ids.tobytes(), np.cumsum(np.bincount(row, minlength=len(words))) * ids.itemsize
        result = [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for r in np.unique(row[~known]).tolist():
            span = slice(*np.searchsorted(row, [r, r + 1]))
            found: list[int] = []
            for a, b, i, k in zip(start[span].tolist(), end[span].tolist(), ids[span].tolist(), known[span].tolist()):
                if k:
                    found.append(i)
                elif self.bytes:
                    found += [self.bytes[c] for c in words[r][a:b].encode()]
                elif not found or found[-1] != self.unknown:
                    found.append(self.unknown)
            result[r] = np.array(found, np.int32).tobytes()
        return result

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text."""
        split = [None if t is None else _WORDS.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        if len(self.seen) > _WORDS_KEPT:
            self.seen.clear()
        by_length: dict[int, list[str]] = {}
        for word in set().union(*filter(None, split)).difference(self.seen):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, _CELLS // length)
            for i in range(0, len(words), step):
                self.seen.update(zip(words[i:i + step], self._word_ids(words[i:i + step])))
        ids = [None if words is None else np.frombuffer(b"".join(map(self.seen.__getitem__, words)), np.int32)
               for words in split]
        for word in (w for length, words in by_length.items() if length > _LONGEST_KEPT for w in words):
            del self.seen[word]
        return ids

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        if ids is None:
            return None
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str, unigram: bool = False) -> PieceModel:
    """The model of a file, kept for the life of the process."""
    return PieceModel(path, unigram)


def _lists(column: pa.Array) -> Iterator[list[int] | None]:
    """The lists of a column, made from its values at once; they are many."""
    values, first = column.flatten().to_numpy().tolist(), 0
    for size in column.value_lengths().to_pylist():
        yield None if size is None else values[first:first + size]
        first += size or 0


def _mapped(rows: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # about as many bytes at a time, whatever the length of the texts
            step = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                values = pa.array(convert(part.column("value")), arrow)
                yield pa.RecordBatch.from_arrays([part.column("row"), values], ["row", "made"])

    arrow = pa.string() if kind == "string" else pa.list_(pa.int32())
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != target]).alias("row"),
                         F.col(source).alias("value"))
    made = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, made {kind}")
    return made.select("row.*", F.col("made").alias(target))


def encode_pieces(rows: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids",
                  unigram: bool = False) -> DataFrame:
    """The rows with the ids of their texts; a column of that name is replaced."""
    return _mapped(rows, text_col, ids_col, "array<int>", lambda texts: piece_model(model, unigram).encode(texts.to_pylist()))


def decode_pieces(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """The rows with the texts of their ids; a column of that name is replaced."""
    return _mapped(rows, ids_col, text_col, "string",
                   lambda ids: [piece_model(model).decode(i) for i in _lists(ids)])
