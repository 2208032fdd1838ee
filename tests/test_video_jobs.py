"""Video-topic jobs against plain-Python oracles, on the bundled and the odd tables."""

from __future__ import annotations

import os

import pytest
from streamtally.plans import video

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _norm(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sample_frames_examples(spark):
    from streamtally.operators import frames as fr
    df = spark.createDataFrame(
        [("a", 2, 11.0), ("a", 0, 11.0), ("b", 2, 25.0), ("b", 4, 25.0), ("c", 8, 35.0), ("c", 4, 35.0),
         ("d", 3, None), ("e", 3, 0.0)],
        "video_uuid string, original_frame_id bigint, fps double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in fr.sample_frames(df, 10).collect()}
    assert got[("b", 2)] == (1, 80) and got[("b", 4)] == (2, 160)
    assert got[("c", 8)] == (2, 229) and got[("c", 4)] == (1, 114)
    assert got[("d", 3)] == (3, 0) and got[("e", 3)] == (3, 0)
    five = {(r[0], r[1]): (r[2], r[3]) for r in fr.sample_frames(df, 5).collect()}
    assert five[("a", 2)] == (1, 182) and five[("a", 0)] == (0, 0)
    ds = {(r[0], r[2]): (r[1], r[3]) for r in fr.sample_dataset(df.filter("video_uuid = 'a'"), 5.0).collect()}
    assert ds[("a", 2)] == (1, 181)


def test_renumber_tracks_example(spark):
    from streamtally.operators import tracks
    boxes = spark.createDataFrame(
        [("v", 0, 0.0, 0.0, 1.0, 1.0, 3, 0.9, 2), ("v", 0, 0.0, 0.0, 1.0, 1.0, 9, 0.9, 0),
         ("v", 1, 0.0, 0.0, 1.0, 1.0, 4, 0.9, 0), ("v", 1, 0.0, 0.0, 1.0, 1.0, 5, 0.5, 0),
         ("v", 2, 0.0, 0.0, 1.0, 1.0, 6, 0.95, 16)],
        "video_uuid string, sampled_frame_id bigint, x1 float, y1 float, x2 float, y2 float, raw_track_id bigint, "
        "confidence float, class_id int")
    got = {r["raw_track_id"]: r["track_id"] for r in tracks.renumber_tracks(tracks.filter_detections(boxes)).collect()}
    assert got == {9: 1, 3: 2, 4: 3}
