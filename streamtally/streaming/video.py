"""Live jobs over the video topics: quarantine of bad records and per-video status.

Quarantine is stateless: each micro-batch is validated with the batch
checks and written, keyed by batch id, to a good and a rejected table.
Video status keeps one small state row per video with
`applyInPandasWithState` (counts, first name, last frame, marker); it emits
'started', 'in_progress' and 'finalized' events and, every batch a video
changes, its current status row. A video without an end marker is finalized
when it has been idle for a while in a live run, or else when the stream has
stopped: its last status row is then its final one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators import ingest
from streamtally.session import ship_package
from streamtally.streaming.runner import file_sink, read_table_or_empty, run_to_end, write_batch

QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, error string"
GOOD_SCHEMA = "topic string, partition int, offset bigint, video_uuid string, record_type string"
RECORDS_SCHEMA = GOOD_SCHEMA + ", error string, outcome string"


class StopOnBadRecord(RuntimeError):
    """Raised by the quarantine sink in 'stop' mode at the first failing record."""


def validated(frames_stream: DataFrame | None, detections_stream: DataFrame | None) -> DataFrame:
    """Both topics' records with the batch validation's error text and record type."""
    parts = []
    if frames_stream is not None:
        parts.append(ingest.frame_records(frames_stream).select(
            "topic", "partition", "offset", "video_uuid", "record_type", "error"))
    if detections_stream is not None:
        parts.append(ingest.detection_records(detections_stream).select(
            "topic", "partition", "offset", "video_uuid",
            F.when(F.col("error").isNull(), F.lit("detection")).alias("record_type"), "error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_quarantine(records: DataFrame, state_dir: str, out_dir: str, on_error: str = "skip",
                     available_now: bool = True) -> None:
    """Splits validated records into good and rejected rows; 'stop' fails at the first bad record.

    'skip' writes every record once, to the folder outcome=good or
    outcome=rejected. In 'stop' mode each batch writes the rows of a partition that
    precede its first failing offset to the good table, the failing row to
    the rejected table, and then stops the query.
    """
    if on_error not in ("skip", "stop"):
        raise ValueError("on_error must be 'skip' or 'stop'")
    if on_error == "skip":
        outcome = F.when(F.col("error").isNull(), F.lit("good")).otherwise(F.lit("rejected"))
        sink = file_sink(records.withColumn("outcome", outcome), os.path.join(out_dir, "records"))
        run_to_end(sink.partitionBy("outcome"), state_dir, available_now)
        return
    good_table, bad_table = os.path.join(out_dir, "good"), os.path.join(out_dir, "rejected")

    def sink(batch: DataFrame, batch_id: int) -> None:
        failing = batch.filter(F.col("error").isNotNull())
        first_bad = failing.groupBy("topic", "partition").agg(F.min("offset").alias("_first_bad"))
        ok = (batch.filter(F.col("error").isNull()).join(first_bad, ["topic", "partition"], "left")
              .filter(F.col("_first_bad").isNull() | (F.col("offset") < F.col("_first_bad"))))
        write_batch(ok.select("topic", "partition", "offset", "video_uuid", "record_type"), good_table, batch_id)
        stops = failing.select("topic", "partition", "offset", "error").join(
            first_bad, ["topic", "partition"]).filter(F.col("offset") == F.col("_first_bad")).drop("_first_bad")
        write_batch(stops, bad_table, batch_id)
        first = stops.orderBy("topic", "partition", "offset").limit(1).collect()
        if first:
            r = first[0]
            raise StopOnBadRecord(f"bad record at {r['topic']}/{r['partition']}@{r['offset']}: {r['error']}")

    run_to_end(records.writeStream.foreachBatch(sink), state_dir, available_now)


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that failed validation, with the reason."""
    stopped = read_table_or_empty(spark, os.path.join(out_dir, "rejected"), QUARANTINE_SCHEMA)
    skipped = (read_table_or_empty(spark, os.path.join(out_dir, "records"), RECORDS_SCHEMA)
               .filter("outcome = 'rejected'").select("topic", "partition", "offset", "error"))
    return skipped.unionByName(stopped)


def good(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that passed validation."""
    stopped = read_table_or_empty(spark, os.path.join(out_dir, "good"), GOOD_SCHEMA)
    skipped = (read_table_or_empty(spark, os.path.join(out_dir, "records"), RECORDS_SCHEMA)
               .filter("outcome = 'good'").select("topic", "partition", "offset", "video_uuid", "record_type"))
    return skipped.unionByName(stopped)


STATUS_OUTPUT = ("event string, video_uuid string, video_name string, frames_processed bigint, "
                 "detections_emitted bigint, last_sampled_frame_id bigint, reason string, batch_order bigint")
STATUS_STATE = ("frames bigint, dets bigint, first_name string, last_frame bigint, last_off bigint, "
                "marker_seen boolean, marker_name string, marker_last bigint, seq bigint")


def status_inputs(frames_stream: DataFrame, detections_stream: DataFrame) -> DataFrame:
    """Valid detection events and valid end markers of both topics, in one tagged stream."""
    ev = ingest.passing_detections(detections_stream).select(
        F.lit("event").alias("kind"), "timestamp", "topic", "partition", "offset", "video_uuid", "video_name",
        "sampled_frame_id", F.col("items").cast("bigint").alias("items"))
    mk = ingest.passing_eos(frames_stream).select(
        F.lit("marker").alias("kind"), "timestamp", "topic", "partition", "offset", "video_uuid", "video_name",
        F.col("last_sampled_frame_id").alias("sampled_frame_id"), F.lit(None).cast("bigint").alias("items"))
    return ev.unionByName(mk)


def make_status_folder(every: int, idle_seconds: int | None = None):
    """The state function: per video, folds events and markers into counts and emits status rows."""

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (video,) = key
        if state.exists:
            frames, dets, first_name, last_frame, last_off, marker_seen, marker_name, marker_last, seq = state.get
        else:
            frames, dets, first_name, last_frame, last_off = 0, 0, None, None, None
            marker_seen, marker_name, marker_last, seq = False, None, None, 0
        if state.hasTimedOut:
            if not marker_seen:
                yield status_rows([("finalized", video, first_name, frames, dets, last_frame, "shutdown_before_eos")], seq)
            return
        rows = pd.concat(list(batches), ignore_index=True)
        out: list[tuple] = []
        events = rows[rows["kind"] == "event"].sort_values(["offset", "partition"], kind="stable")
        for rec in events.itertuples(index=False):
            frames += 1
            dets += int(rec.items) if pd.notna(rec.items) else 0
            if frames == 1:
                first_name = rec.video_name
            if last_off is None or rec.offset >= last_off:
                last_off, last_frame = int(rec.offset), (None if pd.isna(rec.sampled_frame_id)
                                                         else int(rec.sampled_frame_id))
            if frames == 1:
                out.append(("started", video, first_name, frames, dets, last_frame, None))
            if frames == 1 or (every > 0 and frames % every == 0):
                out.append(("in_progress", video, first_name, frames, dets, last_frame, None))
        markers = rows[rows["kind"] == "marker"].sort_values(["offset", "partition"], kind="stable")
        for rec in markers.itertuples(index=False):
            if not marker_seen:
                marker_seen, marker_name = True, rec.video_name
                marker_last = None if pd.isna(rec.sampled_frame_id) else int(rec.sampled_frame_id)
                out.append(("finalized", video, marker_name, frames, dets, marker_last, "eos"))
        seq += 1
        if marker_seen:
            current = ("status", video, marker_name, frames, dets, marker_last, "eos")
        else:
            current = ("status", video, first_name, frames, dets, last_frame, "shutdown_before_eos")
        out.append(current)
        state.update((frames, dets, first_name, last_frame, last_off, marker_seen, marker_name, marker_last, seq))
        if idle_seconds:
            state.setTimeoutDuration(idle_seconds * 1000)
        yield status_rows(out, seq)

    return fold


def status_rows(rows: list[tuple], batch_order: int) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["event", "video_uuid", "video_name", "frames_processed",
                                     "detections_emitted", "last_sampled_frame_id", "reason"])
    return df.assign(batch_order=batch_order).astype(
        {"frames_processed": "Int64", "detections_emitted": "Int64", "last_sampled_frame_id": "Int64", "batch_order": "Int64"})


def start_video_status(inputs: DataFrame, state_dir: str, out_dir: str, every: int = 25, idle_seconds: int = 60,
                       available_now: bool = True) -> None:
    """Runs per-video status over the tagged stream; events and status rows go to one table."""
    ship_package(inputs.sparkSession)
    # an idle limit needs processing-time timeouts, which keep a query running
    idle = None if available_now else idle_seconds
    timeout = GroupStateTimeout.NoTimeout if idle is None else GroupStateTimeout.ProcessingTimeTimeout
    statuses = inputs.groupBy("video_uuid").applyInPandasWithState(
        make_status_folder(every, idle), STATUS_OUTPUT, STATUS_STATE, "append", timeout)
    run_to_end(file_sink(statuses, os.path.join(out_dir, "status")), state_dir, available_now)


def status_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All events of a stopped stream: started, in_progress, and one finalized event for each video."""
    rows = read_table_or_empty(spark, os.path.join(out_dir, "status"), STATUS_OUTPUT).drop("batch_order")
    return rows.filter(F.col("event").isin("started", "in_progress")).unionByName(
        final_status(spark, out_dir).withColumn("event", F.lit("finalized")))


def final_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each video's last status row: end-marker status, or shutdown status for videos never closed."""
    rows = read_table_or_empty(spark, os.path.join(out_dir, "status"), STATUS_OUTPUT).filter(
        F.col("event") == "status")
    w = Window.partitionBy("video_uuid").orderBy(F.desc("batch_order"))
    return (rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("video_uuid", "video_name", "frames_processed", "detections_emitted",
                    "last_sampled_frame_id", "reason"))
