"""Jobs over the two video topics, each a function of (spark, base_dir).

`base_dir` is a folder holding the input tables as `<name>.parquet`. Each job
reads only the tables it needs. Jobs with an `out_dir` write their results
there (by default to a new folder under the checkpoint folder) and return the
written rows; the others return a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import frames, ingest, objects, tracking, tracks
from streamtally.session import materialize
from streamtally.sources import topics
from streamtally.sources.results import results_folder, saved
from streamtally.sources.tables import read_table, read_table_or_empty, read_topics

FRAMES = "frame_messages"
DETECTIONS = "detection_messages"
HISTORY = "history_messages"


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FRAMES)


def _detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DETECTIONS)


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, typed detection events."""
    return ingest.passing_detections(_detections(spark, base_dir))


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.decode_events(read_topics(spark, base_dir, [FRAMES, DETECTIONS, HISTORY]))


def validate_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_frames(_frames(spark, base_dir))


def validate_eos(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_eos(_frames(spark, base_dir))


def validate_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_detections(_detections(spark, base_dir))


def check_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.check_keys(read_topics(spark, base_dir, [FRAMES, DETECTIONS]))


def route_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.route_events(_frames(spark, base_dir), _detections(spark, base_dir))


def explode_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.explode_detections(events(spark, base_dir)).select(
        "topic", "partition", "offset", "position", "video_uuid", "sampled_frame_id", "class_name",
        "identity", "track_id", "confidence", "bbox")


def unique_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.unique_objects(events(spark, base_dir))


def unique_objects_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.unique_objects_total(events(spark, base_dir))


def object_counts_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-video and overall distinct people and cars from the detections topic, written as `object_counts`."""
    folder = results_folder(spark, "object-counts", out_dir)
    return saved(objects.object_counts(events(spark, base_dir)), folder, "object_counts")


def traffic_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.traffic_timeline(events(spark, base_dir))


def near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.near_misses(events(spark, base_dir))


def detection_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.detection_delay(_passing_frames(spark, base_dir), events(spark, base_dir))


def running_unique_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return objects.running_unique_objects(events(spark, base_dir))


# ---- frames topic ------------------------------------------------------------

def _frame_recs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.frame_records(_frames(spark, base_dir))


def _passing_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.passing_frames(_frames(spark, base_dir))


def latest_per_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.latest_per_frame(_passing_frames(spark, base_dir), events(spark, base_dir))


def merge_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.merge_streams(_frame_recs(spark, base_dir), events(spark, base_dir))


def _slim_records(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid records of both topics without images and items, stored: all branches of a job share one parse."""
    recs = _frame_recs(spark, base_dir).select(
        ingest.FENCE, "record_type", "video_uuid", "sampled_frame_id", "last_sampled_frame_id", "partition", "offset",
        "original_frame_id", "timestamp_ms", "video_name", "width")
    ev = frames.with_object_count(events(spark, base_dir)).select(
        "video_uuid", "sampled_frame_id", "partition", "offset", "object_count")
    return materialize(recs), materialize(ev)


def _aligned(recs: DataFrame, ev: DataFrame) -> DataFrame:
    return frames.frame_alignment(ingest.fenced(recs, F.col("record_type") == "frame"), ev).drop("width")


def frame_alignment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frames beside their detection records.

    Writes the tables `aligned` (in frame order per video), `gaps` and `summary`.
    """
    folder = results_folder(spark, "frame-alignment", out_dir)
    recs, ev = _slim_records(spark, base_dir)
    in_order = _aligned(recs, ev).repartitionByRange("video_uuid", "sampled_frame_id").sortWithinPartitions(
        "video_uuid", "sampled_frame_id")
    aligned = saved(in_order, folder, "aligned")
    gaps = saved(frames.missing_frames(recs, ev), folder, "gaps")
    saved(frames.alignment_summary(aligned, gaps), folder, "summary")
    return aligned


def missing_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.missing_frames(*_slim_records(spark, base_dir))


def alignment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    recs, ev = _slim_records(spark, base_dir)
    return frames.alignment_summary(_aligned(recs, ev), frames.missing_frames(recs, ev))


def sequence_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.sequence_boundaries(_frame_recs(spark, base_dir))


def progress_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.progress_checkpoints(events(spark, base_dir), 25)


def sample_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.sample_frames(frames.decoded_frames(_passing_frames(spark, base_dir)), 1)


def sample_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.sample_dataset(frames.decoded_frames(_passing_frames(spark, base_dir)), 1.0, 0)


def frame_dataset_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each frame's image to its path under the folder, and the table `manifest`."""
    folder = results_folder(spark, "frame-dataset", out_dir)
    passing = _passing_frames(spark, base_dir)
    images = frames.with_images(frames.frame_dataset_manifest(passing), passing)
    return saved(frames.write_frame_files(images, folder), folder, "manifest")


def payload_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.payload_encoding(_passing_frames(spark, base_dir))


def video_eos_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.video_eos_markers(_frame_recs(spark, base_dir))


def partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.partition_progress(read_topics(spark, base_dir, [FRAMES, DETECTIONS]))


def video_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.video_status(events(spark, base_dir), _frame_recs(spark, base_dir))


def output_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return frames.output_paths(_passing_frames(spark, base_dir))


def overlay_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = frames.with_object_count(events(spark, base_dir))
    return frames.overlay_plan(frames.frame_alignment(_passing_frames(spark, base_dir), ev, ("objects", "items")))


# ---- tracker boxes and track statistics -------------------------------------

def _boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detector_boxes")


def filter_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.filter_detections(_boxes(spark, base_dir))


def renumber_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.renumber_tracks(tracks.filter_detections(_boxes(spark, base_dir)))


def label_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.label_classes(_boxes(spark, base_dir))


def detection_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.detection_records(_boxes(spark, base_dir))


def detection_events_from_boxes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detection events of the detector's boxes: the table `events`, and as keyed messages in `topic`."""
    folder = results_folder(spark, "detection-events", out_dir)
    found = saved(tracks.detection_events_from_boxes(_boxes(spark, base_dir), _passing_frames(spark, base_dir)),
                  folder, "events")
    # in frame order, which the offsets of a video's records then follow
    in_order = found.repartitionByRange("video_uuid", "sampled_frame_id").sortWithinPartitions("video_uuid", "sampled_frame_id")
    topics.write_topic(tracks.detection_event_messages(in_order), os.path.join(folder, "topic"), "detections.tracked")
    return found


def tracked_boxes_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct people and cars per video and overall in the detector's boxes, counted from the messages published for them."""
    folder = results_folder(spark, "tracked-boxes", out_dir)
    detection_events_from_boxes(spark, base_dir, folder)
    published = read_table_or_empty(spark, os.path.join(folder, "topic"), topics.ENVELOPE_SCHEMA)
    return saved(objects.object_counts(ingest.passing_detections(published)), folder, "object_counts")


def track_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    # stored, as the topic would be parsed once for the objects and once for the names
    ev = materialize(events(spark, base_dir).select("topic", "partition", "offset", "timestamp", "video_uuid", "video_name",
                                                    "sampled_frame_id", "detections"))
    return tracks.track_lifetimes(objects.explode_detections(ev), ev)


def track_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.track_summary(track_lifetimes(spark, base_dir))


def top_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.top_tracks(track_lifetimes(spark, base_dir), 12)


def track_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.track_colors(objects.explode_detections(events(spark, base_dir)))


def sequence_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.sequence_ids(_frame_recs(spark, base_dir))


def compare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.compare_runs(_frame_recs(spark, base_dir), events(spark, base_dir))


def detection_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.detection_text(events(spark, base_dir))


def topic_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored record of the three topics, from the earliest offset."""
    return topics.topic_scan(spark, base_dir, [FRAMES, DETECTIONS, HISTORY],
                             ["raw.frames", "detections.tracked", "browser.history.visits"], "earliest")


def track_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-tracks the detector boxes per video and shapes each tracked box with its track and global ids."""
    tracked = tracking.track_objects(_boxes(spark, base_dir))
    return tracks.detection_records(tracked)
