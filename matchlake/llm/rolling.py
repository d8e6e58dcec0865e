"""Vectorised hashes of words and word runs over batches of texts.

A batch of texts is joined into one byte buffer.  Words are maximal runs of
bytes other than space and \\x09-\\x0D.  Every word gets a 64-bit hash of its
bytes, and a run of k words gets a 64-bit hash of its word hashes; both come
from prefix sums of a polynomial modulo 2**64, so no Python loop visits a word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# bytes that a word may hold: all but space and \x09-\x0D
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# one fixed random 64-bit code for each byte value
_BYTE_CODE = np.random.default_rng(20_240_229).integers(0, 1 << 64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for every run; equal runs get equal hashes."""
    size = 1 << max(10, int(len(codes)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and each text's first word (one more at the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_starts[1:])
    return _run_hashes(_BYTE_CODE[data], starts, ends), np.searchsorted(starts, text_starts)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of k words, by its first word; runs may cross texts."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return _run_hashes(words, starts, starts + k)


def slices(texts: list[bytes], most: int):
    """Cut a batch into (first, last) ranges of about `most` bytes, a text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)
