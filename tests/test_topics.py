"""Stored topics: offsets of published records, loads that add only what is new, and reports over published messages."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from streamtally.plans import history, video
from streamtally.sources.tables import read_table, read_table_or_empty
from streamtally.sources.topics import ENVELOPE_SCHEMA, newer_records, next_offsets, topic_scan, write_topic


def test_offsets_of_published_records(spark, tmp_path):
    messages = spark.range(1000).repartitionByRange(7, "id").select(
        F.when(F.col("id") % 10 > 0, F.encode((F.col("id") % 10).cast("string"), "UTF-8")).alias("key"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("value"), F.col("id").alias("number"))
    target = str(tmp_path / "own.parquet")
    write_topic(messages, target, "own", partitions=3)
    known = next_offsets(spark.read.parquet(target)).collect()
    write_topic(messages.where("number < 100"), target, "own", partitions=3)
    write_topic(messages.limit(0), target, "own", partitions=3)
    records = topic_scan(spark, str(tmp_path), ["own"], ["own"]).collect()
    offsets, by_key = defaultdict(list), defaultdict(list)
    for r in sorted(records, key=lambda r: r.offset):
        offsets[r.partition].append(r.offset)
        by_key[r.key and bytes(r.key)].append((r.partition, int(r.value)))
    assert all(found == list(range(len(found))) for found in offsets.values()) and len(offsets) == 3
    for key, found in by_key.items():
        if key is not None:
            assert len({p for p, _ in found}) == 1 and [v for _, v in found] == [*range(int(key), 1000, 10), *range(int(key), 100, 10)]
    later = newer_records(spark.read.parquet(target), spark.createDataFrame(known)).collect()
    assert sorted(int(r.value) for r in later) == list(range(100))


def test_counts_of_published_boxes(spark, odd, tmp_path):
    found = {r.video_uuid: r for r in video.tracked_boxes_report(spark, odd, str(tmp_path)).collect()}
    messages = read_table_or_empty(spark, str(tmp_path / "topic"), ENVELOPE_SCHEMA).collect()
    seen, names, counts = defaultdict(set), defaultdict(list), defaultdict(int)
    for value in (json.loads(m.value) for m in messages):
        names[value["video_uuid"]].append((value["sampled_frame_id"], value["video_name"]))
        for level in (value["video_uuid"], None):
            counts[level] += 1
            seen[level] |= {(d["class_name"], d["global_track_id"]) for d in value["detections"]}
    assert set(found) == {*names, None}
    for level, r in found.items():
        people, cars = (sum(c == name for c, _ in seen[level]) for name in ("person", "car"))
        assert (r.unique_people, r.unique_cars, r.messages_processed) == (people, cars, counts[level])
        usable = [n for _, n in sorted(names[level], key=lambda x: x[0]) if n not in ("", "unknown", None)]
        assert (r.video_name, r.last_sampled_frame_id) == ((usable or ["unknown"])[0], max(f for f, _ in names[level])) if level else (None, None)


def test_history_topic_is_in_file_order(spark, odd, tmp_path):
    history.history_publish(spark, odd, str(tmp_path))
    records = read_table(spark, str(tmp_path), "records").count()
    topic = spark.read.parquet(str(tmp_path / "topic")).orderBy("offset").select("file_path", "position", "offset", "partition").collect()
    assert [r.offset for r in topic] == list(range(records)) and {r.partition for r in topic} == {0}
    places = defaultdict(list)
    for r in topic:
        places[r.file_path].append(r.position)
    assert all(found == sorted(found) for found in places.values())
