"""Jobs on single records against plain Python: validation, shaping of boxes, log rows, meetings, and supplied detectors."""

from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from streamtally.plans import video


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_detection_records(spark, base):
    names = {0: "person", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}
    boxes = [r for r in spark.read.parquet(f"{base}/detector_boxes.parquet").collect()
             if r.class_id in names and r.confidence is not None and np.float32(r.confidence) > np.float32(0.5)]
    ids = {(r.video_uuid, r.raw_track_id): r.track_id for r in video.renumber_tracks(spark, base).collect()}
    want = Counter()
    for r in boxes:
        track = ids[r.video_uuid, r.raw_track_id]
        want[r.video_uuid, r.sampled_frame_id, track, f"{r.video_uuid}:{names[r.class_id]}:{track}", names[r.class_id],
             round(r.confidence, 4), *(round(x, 2) for x in (r.x1, r.y1, r.x2, r.y2))] += 1
    assert Counter((*r[:6], *r.bbox_xyxy) for r in video.detection_records(spark, base).collect()) == want
