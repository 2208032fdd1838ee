"""What jobs write beside the rows they return: every table, file and message is read back."""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
import pytest

from streamtally.operators import lab as L
from streamtally.operators import tracks
from streamtally.plans import history, video


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_object_counts_table(spark, base, tmp_path):
    got = video.object_counts_report(spark, base, str(tmp_path / "out"))
    assert bag(spark.read.parquet(str(tmp_path / "out" / "object_counts.parquet"))) == bag(got)


def test_alignment_tables(spark, base, tmp_path):
    out = str(tmp_path / "out")
    aligned = video.frame_alignment(spark, base, out)
    assert bag(spark.read.parquet(f"{out}/gaps.parquet")) == bag(video.missing_frames(spark, base))
    assert bag(spark.read.parquet(f"{out}/summary.parquet")) == bag(video.alignment_summary(spark, base))
    files = {}
    for r in aligned.selectExpr("_metadata.file_path AS file", "video_uuid", "sampled_frame_id").collect():
        files.setdefault(r["file"], []).append((r["video_uuid"], r["sampled_frame_id"]))
    assert files and all(keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1])) for keys in files.values())


def test_alignment_summary_counts(spark, base):
    aligned, gaps = video.frame_alignment(spark, base).collect(), video.missing_frames(spark, base).collect()
    written = Counter(r["video_uuid"] for r in aligned)
    missing = Counter(r["video_uuid"] for r in gaps)
    bare = Counter(r["video_uuid"] for r in aligned if not r["has_detections"])
    got = [tuple(r) for r in video.alignment_summary(spark, base).collect()]
    assert sorted(got) == sorted((v, n, missing[v], bare[v]) for v, n in written.items())


def test_detection_event_messages(spark, base, tmp_path):
    events = video.detection_events_from_boxes(spark, base, str(tmp_path / "out")).collect()
    want = {(e["video_uuid"], e["sampled_frame_id"]): e.asDict(recursive=True) for e in events}
    messages = spark.read.parquet(str(tmp_path / "out" / "topic")).collect()
    assert len(messages) == len(want) == len(events)
    for m in messages:
        value = json.loads(bytes(m["value"]))
        assert bytes(m["key"]).decode() == value["video_uuid"]
        assert value == want[value["video_uuid"], value["sampled_frame_id"]]


def test_ranking_tables(spark, base, tmp_path):
    out = str(tmp_path / "out")
    ranking = history.history_top_domains(spark, base, out).collect()
    totals = {r["file_path"]: (r["sent"], r["countable"], r["skipped"]) for r in history.run_totals(spark, base).collect()}
    top = {(r["file_path"], r["rank"]): (r["root_domain"], r["visits"]) for r in history.top_domains(spark, base).collect()}
    assert {(r["file_path"], r["rank"]): (r["root_domain"], r["visits"]) for r in ranking} == top
    assert all((r["sent"], r["countable"], r["skipped"]) == totals[r["file_path"]] for r in ranking)
    assert bag(spark.read.parquet(f"{out}/totals.parquet")) == bag(history.run_totals(spark, base))
    assert bag(spark.read.parquet(f"{out}/errors.parquet")) == bag(history.history_file_errors(spark, base))


def test_published_history(spark, base, tmp_path):
    records = history.history_publish(spark, base, str(tmp_path / "out")).collect()
    messages = spark.read.parquet(str(tmp_path / "out" / "topic")).selectExpr("*", "_metadata.file_path AS file").collect()
    assert Counter((r["file_path"], r["position"], r["key"]) for r in records) == Counter(
        (m["file_path"], m["position"], bytes(m["key"]).decode()) for m in messages)
    assert len({(m["file_path"], m["file"]) for m in messages}) == len({m["file_path"] for m in messages})


def test_csv_file_per_snapshot(spark, base, tmp_path):
    lines = {}
    for r in history.history_db_export(spark, base, str(tmp_path / "out")).collect():
        lines.setdefault(r["snapshot"], []).append((r["line_no"], r["line"]))
    files = [f.read_text(encoding="utf-8") for f in (tmp_path / "out" / "csv").rglob("*.txt")]
    assert Counter(files) == Counter("".join(f"{text}\n" for _, text in sorted(rows)) for rows in lines.values())


def test_newer_report_takes_the_place_of_the_earlier_one(spark, tmp_path):
    out = str(tmp_path / "reports")
    first = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "run_id string, messages long, topic string")
    L.write_reports(first, out)
    L.write_reports(first.where("run_id = 'a'").selectExpr("run_id", "messages + 4 AS messages", "topic"), out)
    assert sorted(map(tuple, L.read_reports(spark, out, first.schema).collect())) == [("a", 5, None), ("b", 2, "x")]
    assert spark.read.json(out).count() == 2
