"""Live tracking of detector boxes per video, and the live delivery log of the lab.

Tracking keeps one `Tracker` state per video (ids, live and lost boxes) in
`applyInPandasWithState`. Boxes are tracked in frame order, one whole frame at
a time: the newest frame waits until a later one arrives, so that the way its
boxes are spread over micro-batches changes nothing. In a live run it goes out
when boxes have reached the frame of the video's end marker, or after `idle`
seconds without input, which also ends the video's tracks. Ids are never used
again. A run over the available input has no idle limit: `tracked_boxes`
completes it from the stored state, and the next run goes on from there.

The delivery log stamps each sent lab message with the time a consumer
handled it and keeps live per-run throughput and latency aggregates.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators import ingest
from streamtally.operators.lab import run_id_from_path
from streamtally.operators.tracking import BOX_SCHEMA, Tracker, TrackerParams, track_frames
from streamtally.session import ship_package
from streamtally.streaming.runner import (file_sink, read_latest_batch, read_table_or_empty, run_to_end,
                                          stored_states, table_stream, write_batch)

TRACK_STATE = "next_id bigint, step bigint, tracks string, waiting string, last_frame bigint"
WAITING_COLUMNS = ["sampled_frame_id", "x1", "y1", "x2", "y2", "confidence", "class_id"]
BOX_COLUMNS = ["video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2", "raw_track_id", "confidence", "class_id"]


def tracking_inputs(boxes_stream: DataFrame, frames_stream: DataFrame) -> DataFrame:
    """Boxes and end markers of the same videos as one tagged stream."""
    boxes = boxes_stream.select(F.lit("box").alias("kind"), "video_uuid", "sampled_frame_id", "x1", "y1", "x2",
                                "y2", "confidence", "class_id")
    eos = ingest.passing_eos(frames_stream).select(
        F.lit("eos").alias("kind"), "video_uuid", F.col("last_sampled_frame_id").alias("sampled_frame_id"),
        *[F.lit(None).cast("float").alias(c) for c in ("x1", "y1", "x2", "y2", "confidence")],
        F.lit(None).cast("int").alias("class_id"))
    return boxes.unionByName(eos)


def waiting_boxes(video: str, stored: str) -> pd.DataFrame:
    return pd.DataFrame(json.loads(stored), columns=WAITING_COLUMNS).assign(video_uuid=video)


def make_live_tracker(params: TrackerParams, idle_seconds: int | None):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *stored, waiting, last_frame = state.get if state.exists else (1, 0, "[]", "[]", None)
        tracker, boxes = Tracker.from_state(*stored, params=params), waiting_boxes(key[0], waiting)
        complete = state.hasTimedOut
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True).dropna(subset=["sampled_frame_id"])
            markers = rows.loc[rows["kind"] == "eos", "sampled_frame_id"]
            if last_frame is None and len(markers):
                last_frame = int(markers.iloc[0])
            new = rows[(rows["kind"] == "box") & (rows["confidence"] >= params.low)].drop(columns=["kind"])
            boxes = pd.concat([boxes, new], ignore_index=True) if len(boxes) else new
            complete = bool(idle_seconds and last_frame is not None and len(boxes)
                            and boxes["sampled_frame_id"].max() >= last_frame)
        held = boxes["sampled_frame_id"] == (None if complete else boxes["sampled_frame_id"].max())
        tracked = track_frames(tracker, boxes[~held])
        if state.hasTimedOut:
            tracker.tracks = []
        state.update((*tracker.to_state(), json.dumps(boxes.loc[held, WAITING_COLUMNS].astype(object).values.tolist()),
                      last_frame))
        if idle_seconds and not state.hasTimedOut:
            state.setTimeoutDuration(idle_seconds * 1000)
        yield tracked.reindex(columns=BOX_COLUMNS)

    return fold


def start_tracking(inputs: DataFrame, state_dir: str, out_dir: str, params: TrackerParams | None = None,
                   idle_seconds: int = 30, available_now: bool = True) -> None:
    ship_package(inputs.sparkSession)
    # an idle limit needs processing-time timeouts, which keep a query running
    idle = None if available_now else idle_seconds
    timeout = GroupStateTimeout.NoTimeout if idle is None else GroupStateTimeout.ProcessingTimeTimeout
    tracked = inputs.groupBy("video_uuid").applyInPandasWithState(
        make_live_tracker(params or TrackerParams(), idle), BOX_SCHEMA, TRACK_STATE, "append", timeout)
    run_to_end(file_sink(tracked, os.path.join(out_dir, "tracked")), state_dir, available_now)


def tracked_boxes(spark: SparkSession, state_dir: str, out_dir: str, params: TrackerParams | None = None) -> DataFrame:
    """All boxes written so far, and those of each video's newest frame, which still waits."""
    params = params or TrackerParams()

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for states in batches:
            for s in states.itertuples(index=False):
                tracker = Tracker.from_state(s.next_id, s.step, s.tracks, params=params)
                yield track_frames(tracker, waiting_boxes(s.video_uuid, s.waiting)).reindex(columns=BOX_COLUMNS)

    written = read_table_or_empty(spark, os.path.join(out_dir, "tracked"), BOX_SCHEMA)
    return written.unionByName(stored_states(spark, state_dir).where("waiting != '[]'").mapInPandas(finish, BOX_SCHEMA))


LOG_SCHEMA = ("partition int, offset bigint, run_id string, producer_id string, row_id bigint, frame_number bigint, frame_path string, "
              "send_ts_ns bigint, process_start_ns bigint, process_end_ns bigint, payload_bytes bigint")
LIVE_SCHEMA = ("run_id string, messages bigint, total_bytes bigint, start_send_ts_ns bigint, "
               "end_process_ts_ns bigint, max_latency_ns bigint, latency_sum_ns decimal(38,0)")


SENT_FIELDS = ["run_id", "producer_id", "row_id", "frame_number", "send_ts_ns", "payload_bytes"]


def sent_messages(producer_logs: DataFrame) -> DataFrame:
    """What producers sent, as keyed JSON messages."""
    sent = producer_logs.withColumn("run_id", run_id_from_path("source_file"))
    value = F.to_json(F.struct(*SENT_FIELDS), {"ignoreNullFields": "false"})
    return sent.select(F.encode(F.col("frame_number").cast("string"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def handle_messages(messages: DataFrame) -> DataFrame:
    """Decodes each message, with the wall-clock nanoseconds at which that started and ended."""
    ship_package(messages.sparkSession)
    fields = [f for f in LOG_SCHEMA.split(", ") if f.split()[0] != "frame_path"]

    def handle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for partition, offset, value in batch.itertuples(index=False):
                start = time.time_ns()
                message = json.loads(value)
                rows.append({"partition": partition, "offset": offset, **message, "process_start_ns": start, "process_end_ns": time.time_ns()})
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields])

    return messages.select("partition", "offset", "value").mapInPandas(handle, ", ".join(fields))


def start_delivery_log(messages: DataFrame, manifest: DataFrame, runs: DataFrame, state_dir: str, out_dir: str,
                       available_now: bool = True) -> None:
    """Per handled message of the topic: its place, send and handling times and bytes; plus live per-run aggregates.

    The log is written first, and a second query aggregates the log table as
    it grows, so both stages see the same handling times. The manifest
    supplies each message's frame file (a stream-static join on the run's
    dataset and frame number).
    """
    datasets = runs.select("run_id", "dataset_id")
    frames = manifest.select("dataset_id", "frame_number", "frame_path").dropDuplicates(["dataset_id", "frame_number"])
    logged = (handle_messages(messages).join(datasets, "run_id", "left").join(frames, ["dataset_id", "frame_number"], "left")
              .select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")]))
    log_table = os.path.join(out_dir, "log")
    run_to_end(file_sink(logged, log_table), os.path.join(state_dir, "log"), available_now)
    handled = table_stream(messages.sparkSession, log_table, max_files_per_trigger=100, schema=LOG_SCHEMA)
    latency = F.col("process_end_ns") - F.col("send_ts_ns")
    live = handled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("payload_bytes").cast("bigint").alias("total_bytes"),
        F.min("send_ts_ns").alias("start_send_ts_ns"), F.max("process_end_ns").alias("end_process_ts_ns"),
        F.max(latency).alias("max_latency_ns"), F.sum(latency.cast("decimal(38,0)")).alias("latency_sum_ns"))
    live_table = os.path.join(out_dir, "live")
    run_to_end(live.writeStream.outputMode("complete").foreachBatch(lambda b, i: write_batch(b, live_table, i)),
               os.path.join(state_dir, "live"), available_now)


def delivery_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table_or_empty(spark, os.path.join(out_dir, "log"), LOG_SCHEMA)


def live_throughput(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-run throughput and latency from the live aggregates, in the batch report's units."""
    agg = read_latest_batch(spark, os.path.join(out_dir, "live"), LIVE_SCHEMA)
    duration = F.greatest((F.col("end_process_ts_ns") - F.col("start_send_ts_ns")) / F.lit(1e9), F.lit(1e-9))
    return agg.select("run_id", "messages", "total_bytes", duration.alias("duration_seconds"),
                      (F.col("total_bytes") * 8 / (duration * F.lit(1e6))).alias("throughput_mbps"),
                      (F.col("max_latency_ns") / F.lit(1e9)).alias("max_latency_seconds"),
                      (F.col("latency_sum_ns").cast("double") / F.col("messages") / F.lit(1e9))
                      .alias("avg_latency_seconds"))
