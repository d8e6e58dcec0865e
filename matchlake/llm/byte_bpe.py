"""Ids of whole texts under a byte-level BPE vocabulary in a tokenizers file."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# the split pattern of byte-level vocabularies
_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_GAP = 100_000
_GAP = re.compile(r"\s{%d}" % _LONG_GAP)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes texts to little-endian 32-bit ids, without special tokens around them.

    The rank-based encoder returns the tokenizer's ids in a third of the time.
    Texts that hold the string of an added token go through the tokenizer, and so do
    those with a very long run of white space, on which the other's pattern gives up.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        letters = _byte_letters()
        added = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._ranks = tiktoken.Encoding("ids", pat_str=_TOKENS, special_tokens={}, mergeable_ranks={
            bytes(map(letters.__getitem__, token)): i
            for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()})

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if self._added.search(text) or (len(text) > _LONG_GAP and _GAP.search(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._ranks.encode_ordinary(text)
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a file, kept for the life of the process."""
    return ByteEncoder(path)
