"""SimHash groups against comparing all pairs, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from streamtally.llm import simhash


def plain_groups(values: list[int]) -> dict[int, int]:
    """The smallest connected value of each one; values are linked at two or fewer differing bits."""
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {v: new if g == old else g for v, g in group.items()}
    return group


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_word_is_within_three_bits_of_its_codeword():
    nearest, words = simhash.nearest_codewords(), np.arange(1 << 23)
    assert (np.bincount(nearest) == 1 << 11).all() and nearest.max() == (1 << 12) - 1
    ones = [np.bincount(nearest, words >> bit & 1) > 1 << 10 for bit in range(23)]
    codewords = sum(one.astype(np.int64) << bit for bit, one in enumerate(ones))
    assert np.bitwise_count(words ^ codewords[nearest]).max() == 3


@pytest.mark.parametrize("crowded", [5, simhash.CROWDED])
def test_links(spark, crowded):
    rng = random.Random(crowded)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        values |= {centre} | {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(rng.randrange(8))}
    values |= {1 << a | 1 << b for a in range(12) for b in range(a)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.find_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), crowded).collect()
    group = {v: v for v in values}
    for a, b in [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]:
        assert 0 < (a ^ b).bit_count() <= 2
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {v: new if g == old else g for v, g in group.items()}
    assert group == plain_groups(sorted(values))


def test_near_duplicates(spark):
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(500)}" for _ in range(3000))
    texts = [long, long + " end", "Start " + long, long.upper(), None, "", " \n", "one", "ONE", "a b", "a b c", "A\tb  c", "É é", "é É", "x " * 40_000]
    rows = spark.createDataFrame([*enumerate(texts), (None, long), (0, long)], "doc_id long, text string").selectExpr("*", "'x' as fingerprint")
    found = simhash.near_duplicates(rows).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(sorted(set(prints)))
    smallest = {g: min(i for i, p in enumerate(prints) if groups[p] == g) for g in groups.values()}
    expected = [(i, f"{prints[i or 0]:016x}", smallest[groups[prints[i or 0]]]) for i in [*range(len(texts)), None, 0]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert smallest[groups[prints[1]]] == 0 and simhash.near_duplicates(rows.limit(0)).count() == 0
