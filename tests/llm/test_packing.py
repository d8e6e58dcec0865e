"""Packing loses no id, leaves no gap and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchlake.llm.byte_bpe import byte_encoder
from matchlake.llm.packing import OpenWindows, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer():
    rng = random.Random(1)
    parts = ["a", "Don't", " ", "  ", "\n", "\r\n", "\t", "é", "日本", "12", "...", "\x1c", " ", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(800)]
    tokenizer, encoder = Tokenizer.from_file(PATH), byte_encoder(PATH)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_and_padding(docs_of):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(["on ", "the\n", "x9 ", "é"], k=rng.choice([0, 5, 60, 400])))) for i in range(400)]
    rows += [(900, None), (901, "word " * 5000), (902, ""), (902, "")]
    tokenizer = Tokenizer.from_file(PATH)
    got = pack(docs_of(rows), PATH, length=512, open_windows=8).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert docs.pop(902) == [(0, [1], 1)] * 2
    for doc_id, text in rows[:-2]:
        ids = [i for _, piece, _ in sorted(docs[doc_id]) for i in piece]
        assert ids == tokenizer.encode(text or "").ids + [1] and docs[doc_id][0][2] == len(ids)
    total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
        total += end
    assert total / (512 * len(sequences)) > 0.95


def test_open_windows_stay_bounded():
    windows, rng, closed = OpenWindows(100, 4), random.Random(3), []
    for i in range(500):
        done = windows.place(i, rng.randint(1, 100))
        assert len(windows.rest()) <= 4
        closed += [done] if done else []
    items = [i for w in closed + windows.rest() for i, _ in w]
    assert sorted(items) == list(range(500))


def test_empty_table(docs_of):
    assert pack(docs_of([]), PATH).count() == 0


def test_very_long_white_space(docs_of):
    gaps = [" " * 1_000_000, "\n" * 1_000_000, "\t \r\n" * 100_000]
    rows = [(i, f"one{gap}two {gap}") for i, gap in enumerate(gaps)]
    whole = Tokenizer.from_file(PATH)
    want = {i: len(whole.encode(t, add_special_tokens=False).ids) + 1 for i, t in rows}
    assert {r.doc_id: r.doc_tokens for r in pack(docs_of(rows), PATH).collect()} == want
