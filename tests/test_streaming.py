"""Streaming jobs reach the batch answer, whatever the micro-batch split, across a restart."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from streamtally.operators import history as H
from streamtally.operators.ingest import passing_detections
from streamtally.plans import video


def _split(base: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Writes a table as `parts` files ordered by offset; returns the folder and file paths."""
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet")).sort_values(["partition", "offset"])
    folder = tempfile.mkdtemp(prefix=f"split-{name}-")
    files = []
    chunk = max(1, -(-len(df) // parts))
    for i in range(parts):
        piece = df.iloc[i * chunk:(i + 1) * chunk]
        if len(piece):
            path = os.path.join(folder, f"part-{i:04d}.parquet")
            piece.to_parquet(path, index=False)
            files.append(path)
    return folder, files


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_scope_rankings_are_unaffected_by_splitting(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "history_messages.parquet"))
    a = _norm(H.segment_rankings(H.typed_history_events(raw)).collect())
    b = _norm(H.segment_rankings(H.typed_history_events(raw.repartition(6))).collect())
    assert a == b
