"""The prefix trie against a plain one, on small made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from streamtally.llm import prefix_trie as tries

TURNS = "conv_id long, turn long, role string, text string, parent_conv_id string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The expected rows, from the last turns upwards."""
    members, children, totals, found = defaultdict(list), defaultdict(list), {}, set()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        own, below = members[prefix], [totals[c] for c in children[prefix]]
        words = len(prefix[-1][1].split()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(own) - 1) * words, sum(b[2] for b in below) + 1)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        leaves, saved, nodes = totals[prefix]
        found.add((min(own), len(prefix), parent, len(own), len(children[prefix]), leaves, saved, sha256(ends.encode()).hexdigest(), nodes))
    return found


@pytest.mark.parametrize("chunk_nodes", [3, tries.CHUNK_NODES])
def test_trie(spark, chunk_nodes, monkeypatch):
    monkeypatch.setattr(tries, "PART_ROWS", 4)  # so that long conversations and popular nodes are read in parts
    rng = random.Random(chunk_nodes)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes no", "a b c", ""])) for _ in range(rng.randrange(5))] for c in range(40)}
    talks |= {90 + c: [("user", "same"), ("assistant", "to all")] for c in range(15)} | {200: [("user", f"turn {k % 3}") for k in range(30)], 201: []}
    talks[202] = talks[200][:20] + [("user", "other end")]
    rows = [(c, t, role or None, text or None, None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "no conversation", "x")]
    ids = spark.createDataFrame([(c,) for c in [*talks, 201, None]], "conv_id long")
    found = tries.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids, chunk_nodes).collect()
    assert len(found) == len(plain_trie(talks)) and set(map(tuple, found)) == plain_trie(talks)


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, "user", "a b", None)] * 2 + [(2, 1, "user", "a b", None), (-3, 5, None, None, None)], TURNS)
    assert set(map(tuple, tries.prefix_trie(rows).collect())) == plain_trie({1: [("user", "a b")] * 2, 2: [("user", "a b")], -3: [("", "")]})
    assert tries.prefix_trie(rows.limit(0)).count() == 0
