"""Periodic runs against a direct search of every period."""

from __future__ import annotations

import random
from hashlib import sha256

from matchlake.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words, min_length=6, min_periods=4):
    """All runs (start, length, period), period by period; a multiple of a found period is the same run."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j > i and j - i + q >= max(min_length, min_periods * q):
                found.setdefault((i - q, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(11)
    yield from [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a\ta\x0b a\x0c\ra\na  a a",
                "x a b a b a b a y", "é é é é é é   é", "A a A a A a A a a"]
    for _ in range(150):
        yield " ".join(rng.choice("ab") for _ in range(rng.randint(1, 60)))
    for _ in range(150):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(1, 3)):
            passage = [rng.choice("abcdefgh") for _ in range(rng.choice((1, 2, 3, 5, 6, 16, 18, 19, 40)))]
            words += (passage * 7)[:rng.randint(3, 7) * len(passage) + rng.randint(-1, 2)]
            words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))]
        yield " ".join(words)


def test_runs_equal_a_search_of_every_period(docs_of):
    rows = dict(enumerate(texts()))
    got = {r.doc_id: r for r in periodic_runs(docs_of(rows.items())).collect()}
    assert got.keys() == rows.keys()
    for i, text in rows.items():
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        assert got[i].collapsed == plain_collapse(words, want)


def test_one_word_repeated_often(docs_of):
    row = periodic_runs(docs_of([(1, "so " * 300_000 + "it ends")])).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "so it ends"


def test_digests_of_the_longest_run(docs_of):
    rows = [(5, "a a a a a a b c b c b c b c b c"), (None, None), (6, "x y z"), (6, "x y z")]
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(docs_of(rows)).collect()}
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert got[5] == (2, 6, 10, 2, 5000, digest("0,6,1\n6,10,2\n"), digest("a b c"))
    assert got[None] == (0, None, None, None, None, digest(""), digest(""))
    assert got[6] == (0, None, None, None, None, digest(""), digest("x y z"))
    assert run_digests(docs_of(rows).where("false")).count() == 0
