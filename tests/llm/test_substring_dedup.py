"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

from matchlake.llm.substring_dedup import remove_repeats


def expected(rows, size):
    """Words left of each document when every window's first place is known."""
    seen, docs = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - size + 1):
            first = seen.setdefault(tuple(words[start:start + size]), (doc_id, start))
            if first != (doc_id, start):
                gone.update(range(start, start + size))
        docs.append((doc_id, len(words), len(gone),
                     b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return docs


def test_equals_brute_force(docs_of):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (6, 9, 30, 70)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts.append(rng.choice(passages) if rng.random() < 0.5
                         else "\n".join(str(rng.randint(0, 10 ** 6)) for _ in range(rng.randint(1, 25))))
        rows.append((i * 7 % 120, rng.choice([" ", "  ", "\t\n"]).join(parts)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "x " * 500), (204, "é ü " * 40), (205, "x " * 500)]
    for size, seed in ((10, 4), (20, 8)):
        got = remove_repeats(docs_of(rows), min_words=size, seed_words=seed)
        assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept").collect())) == expected(rows, size)


def test_repeated_rows_are_one_document(docs_of):
    text = " ".join(map(str, range(30)))
    got = remove_repeats(docs_of([(1, text), (1, text), (None, text), (3, "a b")]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 30), (1, 30), (3, 0)]


def test_empty_table(docs_of):
    assert remove_repeats(docs_of([])).count() == 0
