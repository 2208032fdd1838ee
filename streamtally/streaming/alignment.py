"""Live pairing of frames with their detection records, in frame order per video.

State per video (`applyInPandasWithState`) holds a cursor, the buffered
frames and detection records ahead of it (metadata only, never images), the
end marker's last id and the highest ids seen. Rules:

* before the end marker, the cursor advances only when both the frame and
  its detection record are there (an empty detection list counts);
* after the end marker, a frame goes out without detections once a later
  detection record has been seen, and a gap directly at the cursor is
  skipped once a later frame has been seen;
* when a video has had no input for `idle` seconds of a live run, a missing
  end marker is assumed at the highest id seen and everything buffered goes
  out;
* a repeated record replaces the buffered one; one behind the cursor, or of a
  closed video, is reported as late and never emitted as a frame.

No record is dropped for its broker time, so a backlog, a replay or a slow
partition gives the same frames. A video is closed (summary row) when the
cursor passes its last id; its small state stays, so that redelivered records
can't open it again. A run over the available input has no idle limit:
`aligned_rows` closes what is still open from the stored state, and the next
run goes on where this one stopped.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators import ingest
from streamtally.session import ship_package
from streamtally.streaming.runner import file_sink, read_table_or_empty, run_to_end, stored_states

OUTPUT_SCHEMA = ("kind string, video_uuid string, sampled_frame_id bigint, original_frame_id bigint, "
                 "timestamp_ms bigint, video_name string, has_detections boolean, objects int, frame_offset bigint, "
                 "detection_offset bigint, frames_written bigint, missing_frames bigint, missing_detections bigint")
STATE_SCHEMA = "cursor bigint, eos_last bigint, max_frame bigint, max_det bigint, written bigint, " \
               "gaps bigint, no_dets bigint, frames string, dets string, closed boolean"
COLUMNS = [f.split()[0] for f in OUTPUT_SCHEMA.split(", ")]


def alignment_inputs(frames_stream: DataFrame, detections_stream: DataFrame) -> DataFrame:
    """Tagged metadata of valid frames, end markers and detection records of both topics."""
    fr = ingest.frame_records(frames_stream)
    frames = ingest.fenced(fr, F.col("record_type").isNotNull()).select(
        F.when(F.col("record_type") == "frame", F.lit("frame")).otherwise(F.lit("eos")).alias("kind"),
        "video_uuid", "partition", "offset", "timestamp",
        F.when(F.col("record_type") == "frame", F.col("sampled_frame_id"))
        .otherwise(F.col("last_sampled_frame_id")).alias("sampled_frame_id"),
        "original_frame_id", "timestamp_ms", "video_name", F.lit(None).cast("int").alias("objects"))
    dets = ingest.passing_detections(detections_stream).filter(F.col("sampled_frame_id").isNotNull()).select(
        F.lit("detection").alias("kind"), "video_uuid", "partition", "offset", "timestamp", "sampled_frame_id",
        F.lit(None).cast("bigint").alias("original_frame_id"), F.lit(None).cast("bigint").alias("timestamp_ms"),
        "video_name", F.size("objects").cast("int").alias("objects"))
    return frames.unionByName(dets)


def _row(kind, video, sfid=None, frame=None, det=None, summary=None):
    f = frame or {}
    return (kind, video, sfid, f.get("orig"), f.get("ts"), f.get("name"),
            None if kind != "frame" else det is not None,
            None if kind != "frame" else (det["objects"] if det else 0),
            f.get("offset"), det["offset"] if det else None, *(summary or (None, None, None)))


class Alignment:
    """One video's cursor and the records buffered ahead of it."""

    def __init__(self, video: str, stored: tuple | None = None):
        self.video = video
        self.out: list[tuple] = []
        (self.cursor, self.eos_last, self.max_frame, self.max_det, self.written, self.gaps, self.no_dets,
         frames, dets, self.closed) = stored or (0, None, -1, -1, 0, 0, 0, "{}", "{}", False)
        self.frames = {int(k): v for k, v in json.loads(frames).items()}
        self.dets = {int(k): v for k, v in json.loads(dets).items()}

    def to_state(self) -> tuple:
        return (self.cursor, self.eos_last, self.max_frame, self.max_det, self.written, self.gaps, self.no_dets,
                json.dumps(self.frames), json.dumps(self.dets), self.closed)

    def take(self, rows: pd.DataFrame) -> None:
        """Buffers new records; those that come too late are reported."""
        for r in rows.sort_values(["offset", "partition"], kind="stable").itertuples(index=False):
            sfid = _int(r.sampled_frame_id)
            if sfid is None:
                continue
            if r.kind == "eos":
                if self.eos_last is None:
                    self.eos_last = sfid
            elif self.closed or sfid < self.cursor:
                self.out.append(_row("late", self.video, sfid))
            elif r.kind == "frame":
                self.frames[sfid] = dict(offset=int(r.offset), orig=_int(r.original_frame_id), ts=_int(r.timestamp_ms),
                                         name=r.video_name)
                self.max_frame = max(self.max_frame, sfid)
            else:
                self.dets[sfid] = dict(offset=int(r.offset), objects=int(r.objects))
                self.max_det = max(self.max_det, sfid)

    def advance(self, ended: bool) -> None:
        """Emits what the rules allow; `ended` says that no more records are expected."""
        if ended and self.eos_last is None:
            self.eos_last = max(self.max_frame, self.max_det)
        while not self.closed:
            f, d = self.frames.get(self.cursor), self.dets.get(self.cursor)
            if self.eos_last is not None and self.cursor > self.eos_last:
                self.out.append(_row("summary", self.video, summary=(self.written, self.gaps, self.no_dets)))
                self.frames, self.dets, self.closed = {}, {}, True
                return
            if f is not None and d is not None:
                self.out.append(_row("frame", self.video, self.cursor, f, d))
                self.written += 1
            elif self.eos_last is None:
                return
            elif f is not None and (self.max_det > self.cursor or ended):
                self.out.append(_row("frame", self.video, self.cursor, f, None))
                self.written += 1
                self.no_dets += 1
            elif f is None and (self.max_frame > self.cursor or ended):
                self.out.append(_row("gap", self.video, self.cursor))
                self.gaps += 1
            else:
                return
            self.frames.pop(self.cursor, None)
            self.dets.pop(self.cursor, None)
            self.cursor += 1

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame(self.out, columns=COLUMNS)


def _int(value) -> int | None:
    return None if pd.isna(value) else int(value)


def make_aligner(idle_seconds: int | None):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        video = Alignment(key[0], state.get if state.exists else None)
        if not state.hasTimedOut:
            video.take(pd.concat(list(batches), ignore_index=True))
        video.advance(ended=state.hasTimedOut)
        state.update(video.to_state())
        if idle_seconds and not video.closed:
            state.setTimeoutDuration(idle_seconds * 1000)
        yield video.rows()

    return fold


def start_alignment(inputs: DataFrame, state_dir: str, out_dir: str, idle_seconds: int = 60,
                    available_now: bool = True) -> None:
    ship_package(inputs.sparkSession)
    idle = None if available_now else idle_seconds
    timeout = GroupStateTimeout.NoTimeout if idle is None else GroupStateTimeout.ProcessingTimeTimeout
    aligned = inputs.groupBy("video_uuid").applyInPandasWithState(
        make_aligner(idle), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)
    run_to_end(file_sink(aligned, os.path.join(out_dir, "aligned")), state_dir, available_now)


def close_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that end each video of a batch of stored states."""
    for states in batches:
        for key, *stored in states.astype(object).where(states.notna(), None).itertuples(index=False):
            video = Alignment(key, tuple(stored))
            video.advance(ended=True)
            yield video.rows()


def aligned_rows(spark: SparkSession, state_dir: str, out_dir: str) -> DataFrame:
    """All rows written so far, and those that close the videos still open when the run stopped."""
    written = read_table_or_empty(spark, os.path.join(out_dir, "aligned"), OUTPUT_SCHEMA)
    return written.unionByName(stored_states(spark, state_dir).where("not closed").mapInPandas(close_open, OUTPUT_SCHEMA))
