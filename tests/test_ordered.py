"""Running rankings against a plain recount after every step."""

from __future__ import annotations

import random

import pytest

from streamtally.operators.ordered import running_top


@pytest.mark.parametrize("width", [3, 7, 1000])
def test_running_top(spark, width):
    rng = random.Random(width)
    rows, want = [], set()
    for key in (None, 1, 2):
        totals: dict[str, int] = {}
        for step in range(60 if key else 4):
            for name in {rng.choice(["a", "b", "é", "z", *map(str, range(12))]) for _ in range(rng.randrange(4))}:
                totals[name] = totals.get(name, 0) + rng.randrange(1, 4)
                rows.append(((key,), step, name, totals[name]))
            if step % 2 or key == 2:
                rows.append(((key,), step, None, None))
                best = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:3]
                want |= {(key, step, rank, name, total) for rank, (name, total) in enumerate(best, 1)}
    changes = spark.createDataFrame(rows, "of struct<key:int>, step long, name string, total long").repartition(3)
    found = running_top(changes, 3, width).select("of.key", "step", "rank", "name", "total").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert running_top(changes.limit(0), 3, width).count() == 0
