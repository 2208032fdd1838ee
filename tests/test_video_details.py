"""More video-topic jobs against plain-Python versions, on the bundled and the odd tables."""

from __future__ import annotations

import base64
import binascii
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from streamtally.operators import frames
from streamtally.plans import video

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def _latest(es):
    return max(es, key=lambda e: (e["partition"], e["offset"]))


def test_track_summary_and_top_tracks(spark, base):
    lifetimes = video.track_lifetimes(spark, base).collect()
    per_video = defaultdict(list)
    for r in lifetimes:
        per_video[r["video_uuid"]].append(r)
    want_summary = [(v, len(rs), sum(r["frame_count"] for r in rs) / len(rs), max(r["frame_count"] for r in rs))
                    for v, rs in per_video.items()]
    got_summary = [tuple(r) for r in video.track_summary(spark, base).collect()]
    assert _norm((v, n, round(m, 9), x) for v, n, m, x in got_summary) == \
        _norm((v, n, round(m, 9), x) for v, n, m, x in want_summary)

    def tid(gid):
        tail = gid.rsplit(":", 1)[-1]
        return int(tail) if re.fullmatch(r"[+-]?[0-9]+", tail) else None

    want_top = []
    for v, rs in per_video.items():
        ranked = sorted(rs, key=lambda r: (-r["frame_count"], tid(r["global_id"]) is None,
                                           tid(r["global_id"]) or 0, r["class_name"], r["global_id"]))
        want_top += [(v, i + 1, r["global_id"], tid(r["global_id"]), r["class_name"], r["frame_count"])
                     for i, r in enumerate(ranked[:12])]
    assert _norm(video.top_tracks(spark, base).collect()) == _norm(want_top)


def test_output_path_stems(spark):
    names = {"gate 2 (copy).mp4": "gate_2__copy_", "a/b.c/улица-7.tar.gz": "улица-7_tar", "end.": "end", ".mp4": "_mp4",
             "": "video", None: "video", "plain": "plain", "two\nlines.avi": "two_lines", "..": "_"}
    df = spark.createDataFrame([("v", n) for n in names], "video_uuid string, video_name string")
    got = {r["video_name"]: r for r in frames.output_paths(df).collect()}
    assert {n: r["safe_stem"] for n, r in got.items()} == names
    assert got["end."]["video_path"] == "end__v__annotated.mp4" and got["end."]["frames_dir"] == "end__v/frames"
