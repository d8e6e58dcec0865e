"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from matchlake.llm.components import connected_components
from matchlake.llm.simhash import fingerprint, near_duplicates, posting_positions, similar_fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_posting_lists_cover_every_guaranteed_match():
    for shared in range(1, 9):
        sets = [set(s) for s in posting_positions(shared)]
        assert all(any(s <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_groups_equal_all_pairs(docs_of):
    rng = random.Random(3)
    base = [[str(rng.randint(0, 999)) for _ in range(400)] for _ in range(8)]
    rows = [(-1, None), (500, ""), (501, "A b"), (502, "a B"), (503, "Ä b"), (504, "one two three four five")]
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(400)] = "new" + str(rng.randint(0, 99))
        rows.append((i, " ".join(words)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(fingerprint((t or "").encode()) == prints[i] for i, t in rows)
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for i, j in combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    got = near_duplicates(docs_of(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints


def test_links_near_and_far(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(50)]
    for v in values[:50]:
        values.append(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    for most in (0, 3, 4, 6):
        want = {frozenset(p) for p in combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= most}
        got = similar_fingerprints(frame, most).collect()
        assert {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in got} == want and len(got) == len(want)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


def test_empty_table(docs_of):
    assert near_duplicates(docs_of([])).count() == 0
