"""Delivery-lab jobs against plain-Python oracles and the published example."""

from __future__ import annotations

import math
import os

import pytest
from streamtally.operators import lab as L

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_published_example(spark):
    df = spark.createDataFrame([("r", 1779737554774163000, 1779737674410391000, 34822735)],
                               "run_id string, send_ts_ns bigint, process_end_ns bigint, payload_bytes bigint")
    r = L.throughput_metrics(df).collect()[0]
    assert math.isclose(r["duration_seconds"], 119.636228, rel_tol=1e-15)
    assert math.isclose(r["throughput_mbps"], 2.3285745852836484, rel_tol=1e-15)


def test_balanced_shards_example(spark):
    runs = spark.createDataFrame([("r", "x")], "run_id string, experiment_name string")
    layouts = spark.createDataFrame([("x", 2, 1, 1, None)],
                                    "name string, producers int, consumers int, partitions int, replicas int")
    completion = spark.createDataFrame([("r", 117)], "run_id string, target bigint")
    got = sorted(tuple(r) for r in L.balanced_shards(completion, runs, layouts).collect())
    assert got == [("r", 0, 0, 59), ("r", 1, 59, 117)]


def test_consumer_log_scan_requires_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "source_file string")
    with pytest.raises(ValueError):
        L.require_rows(empty, "consumer log rows")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_payloads_are_read_where_their_rows_are(spark, tmp_path, monkeypatch, scheme):
    monkeypatch.setattr(L, "BATCH_BYTES", 5)
    images = {f"a b/{i}.jpg": bytes([i]) * i for i in range(1, 9)}
    (tmp_path / "a b").mkdir()
    for name, image in images.items():
        (tmp_path / name).write_bytes(image)
    rows = [("d", None if i == 3 else 2**60 + i, i, None, name, len(image)) for i, (name, image) in enumerate(images.items())] * 2
    schema = "dataset_id string, row_id long, frame_number long, video_timestamp_ms long, frame_path string, frame_bytes long"
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(tmp_path)).select("path")
    root = f"{scheme}{tmp_path}"
    got = L.attach_payloads(spark.createDataFrame(rows, schema), paths, root).collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == sorted(((*r, images[r[4]], r[5]) for r in rows), key=lambda r: r[2])
    missing = spark.createDataFrame([("d", 0, 0, 0, "none.jpg", 1)], schema)
    with pytest.raises(Exception, match="missing frame file: none.jpg"):
        L.attach_payloads(missing, paths, root).collect()
