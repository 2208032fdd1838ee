"""The tracker recovers synthetic trajectories and keeps videos independent."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamtally.operators import tracking, tracks


def _trajectories(video: str, seed: int, frames: int = 40) -> pd.DataFrame:
    """Made-up boxes: three objects moving in straight lines, one hidden for a few frames."""
    rng = np.random.default_rng(seed)
    rows = []
    starts = [(10.0, 10.0, 3.0, 1.0, 0), (300.0, 50.0, -2.0, 2.0, 2), (100.0, 300.0, 1.0, -1.5, 0)]
    for f in range(frames):
        for k, (x, y, vx, vy, cls) in enumerate(starts):
            if k == 2 and 15 <= f < 19:
                continue
            jitter = rng.normal(0, 0.5, 2)
            x1, y1 = x + vx * f + jitter[0], y + vy * f + jitter[1]
            rows.append((video, f, x1, y1, x1 + 40, y1 + 80, k + 100, 0.6 + 0.3 * rng.random(), cls))
    return pd.DataFrame(rows, columns=["video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2", "raw_track_id",
                                       "confidence", "class_id"])


def test_tracker_recovers_trajectories():
    boxes = _trajectories("v", 1)
    out = tracking.track_frames(tracking.Tracker(), boxes.drop(columns=["raw_track_id"]))
    assert len(out) == len(boxes)
    merged = out.merge(boxes, on=["video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2"])
    for _, g in merged.groupby("raw_track_id_y"):
        assert g["raw_track_id_x"].nunique() == 1
    assert merged["raw_track_id_x"].nunique() == 3


def test_tracks_do_not_depend_on_other_videos(spark):
    a, b = _trajectories("a", 1), _trajectories("b", 2)
    both = spark.createDataFrame(pd.concat([a, b]), tracking.BOX_SCHEMA)
    alone = spark.createDataFrame(a, tracking.BOX_SCHEMA)
    key = ["video_uuid", "sampled_frame_id", "x1", "y1", "raw_track_id"]
    got_both = sorted(tuple(r) for r in tracking.track_objects(both).filter("video_uuid = 'a'").select(*key).collect())
    got_alone = sorted(tuple(r) for r in tracking.track_objects(alone).select(*key).collect())
    assert got_both == got_alone


def test_retracking_agrees_with_recorded_ids(spark, sf001):
    boxes = spark.read.parquet(os.path.join(sf001, "detector_boxes.parquet"))
    ours = tracks.filter_detections(tracking.track_objects(boxes)).toPandas()
    theirs = tracks.filter_detections(boxes.distinct()).toPandas()
    m = ours.merge(theirs, on=["video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2", "class_id"])
    assert len(m) >= 0.95 * len(theirs)
    purity = m.groupby(["video_uuid", "raw_track_id_x"])["raw_track_id_y"].agg(lambda s: s.value_counts().iloc[0])
    assert purity.sum() >= 0.95 * len(m)


def _partition(df: pd.DataFrame, id_col: str) -> set:
    """The identities as a partition of boxes (ids themselves may differ)."""
    groups = df.groupby(id_col).apply(lambda g: frozenset(zip(g.sampled_frame_id, g.x1.round(3))),
                                      include_groups=False)
    return set(groups)


def test_chunked_tracking_matches_one_pass(spark):
    data = pd.concat([_trajectories("a", 3, frames=60), _trajectories("b", 4, frames=60)])
    df = spark.createDataFrame(data, tracking.BOX_SCHEMA)
    one = tracking.track_objects(df, chunk_frames=1000).toPandas()
    chunked = tracking.track_objects(df, chunk_frames=16).toPandas()
    for v in ("a", "b"):
        assert _partition(one[one.video_uuid == v], "raw_track_id") == \
            _partition(chunked[chunked.video_uuid == v], "raw_track_id")


@pytest.mark.parametrize("chunk_frames", [3, 8])
def test_chunks_give_the_identities_of_a_single_pass(spark, sf001, chunk_frames):
    boxes = spark.read.parquet(os.path.join(sf001, "detector_boxes.parquet"))
    # made-up boxes that stand still over many chunks, far behind the others and from frames far apart
    still = pd.DataFrame([("still", f, 5.0, 5.0, 50.0, 50.0, 1, 0.9, 0) for f in [*range(40), 500, 501]], columns=boxes.columns)
    boxes = boxes.union(spark.createDataFrame(still, boxes.schema))
    found = [sorted(map(tuple, tracks.detection_records(tracking.track_objects(boxes, chunk_frames=n)).select(
        "video_uuid", "sampled_frame_id", "track_id", F.col("bbox_xyxy").cast("string")).collect())) for n in (1 << 20, chunk_frames)]
    assert len(found[0]) > 100 and found[0] == found[1]
    assert {t for v, _, t, _ in found[1] if v == "still"} == {1}
