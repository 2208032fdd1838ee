"""Parts of texts are shuffled as few packed rows, from which the same parts come back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from streamtally.llm import similar


def test_packed_parts():
    random = np.random.default_rng(1)
    keys, classes = (random.integers(0, 1 << 64, 5000, dtype=np.uint64) for _ in range(2))
    batch = similar.packed(keys, classes, 3)
    assert batch.num_rows == 3 and batch.nbytes < 15 * len(keys)
    found = []
    for i in range(3):
        row = pa.Table.from_batches([batch.slice(i, 1)])
        own, owners = similar.unpacked(pa.concat_tables([row, row]))
        assert len(own) == 2 * (keys % np.uint64(3) == batch["meeting"][i].as_py()).sum()
        found += zip(own.tolist(), owners.tolist())
    low = keys & np.uint64((1 << 8 * similar.KEY_BYTES) - 1)
    assert sorted(found) == sorted(2 * list(zip(low.tolist(), classes.tolist())))
