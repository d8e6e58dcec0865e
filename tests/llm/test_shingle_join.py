"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from matchlake.llm import shingle_join
from matchlake.llm.shingle_join import occurs_often, similar_documents


def plain_groups(rows, percent=85):
    """doc_id -> (shingles, least doc_id reachable), comparing every two documents."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            a, b = root(a), root(b)
            group[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, words, most):
    words = list(words)
    for _ in range(rng.randint(0, most)):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 999)}"
    return words


def made_up_documents(rng):
    """Near copies around the threshold, shared passages, short, empty and repeated texts."""
    word = lambda: f"w{rng.randint(0, 5000)}"
    notice = [word() for _ in range(40)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"),
            (1006, "a b c d"), (1007, "a b c d")]
    bases = [[word() for _ in range(n)] for n in (60, 150, 400)]
    for i in range(240):
        if i % 3 == 0:
            words = edited(rng, rng.choice(bases), 12)
        elif i % 3 == 1:
            words = notice + [word() for _ in range(rng.randint(0, 60))]
        else:
            words = [word() for _ in range(rng.randint(1, 80))]
        rows.append((i, " ".join(words)))
    return rows + [(2000 + i, rows[20 + i % 7][1]) for i in range(40)]


def test_groups_equal_all_pairs(docs_of, monkeypatch):
    rows = made_up_documents(random.Random(5))
    want = plain_groups(rows)
    assert len({c for _, c in want.values()}) < len(want) - 60
    for long_list, block in ((16, 2000), (3, 25)):
        monkeypatch.setattr(shingle_join, "LONG_LIST", long_list)
        monkeypatch.setattr(shingle_join, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs_of(rows)).collect()}
        assert got == want


def test_merging_and_probing_counts_every_list():
    rng = random.Random(2)
    for _ in range(200):
        lists = [sorted(rng.sample(range(30), rng.randint(1, 25))) for _ in range(rng.randint(1, 12))]
        least = rng.randint(1, len(lists))
        times = {x: sum(x in one for one in lists) for x in range(30)}
        assert occurs_often(lists, least) == {x: t for x, t in times.items() if t >= least}


def test_odd_rows(docs_of):
    rows = [(None, "one two three four five"), (7, "one two three four five"), (None, "alone"), (3, "x y"), (3, "p q r"),
            (4, "X Y")]
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs_of(rows)).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (None, 1, None), (3, 1, 3), (3, 1, 3), (4, 1, 3)], key=str)
    assert similar_documents(docs_of(rows).where("false")).count() == 0
