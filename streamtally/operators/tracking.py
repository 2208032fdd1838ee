"""Multi-object tracking of detector boxes, independently per video.

The association step follows the two-stage scheme of ByteTrack (Zhang et
al., ECCV 2022): confident boxes are matched first to all live and recently
lost tracks by IoU weighted with the box score, then low-score boxes rescue
the remaining live tracks; unmatched confident boxes start new tracks, and
tracks unseen for `buffer` tracker steps are dropped. Matching is greedy on
the score-weighted IoU, and motion is a constant-velocity prediction of the
box. Frames without boxes do not step the tracker. One id counter serves all
classes of a video.

Spark runs the tracker over chunks of each video; only box coordinates, scores
and classes enter the shuffle, never images. A chunk first starts without any
tracks and is run again from where the chunk before it really ended, until all
starts agree with these ends. The same `Tracker` object, with its state as
plain lists, backs the streaming job.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOX_SCHEMA = ("video_uuid string, sampled_frame_id bigint, x1 float, y1 float, x2 float, y2 float, "
              "raw_track_id bigint, confidence float, class_id int")


@dataclass
class TrackerParams:
    high: float = 0.5          # confident boxes (first association, new tracks)
    low: float = 0.1           # lowest score considered at all (second association)
    new_track: float = 0.5     # score needed to start a track
    match_iou: float = 0.2     # minimum IoU for the first association (1 - match threshold 0.8)
    low_match_iou: float = 0.5  # minimum IoU for the second association
    buffer: int = 30           # tracker steps a lost track is kept
    fuse_score: bool = True


@dataclass
class Tracker:
    params: TrackerParams = field(default_factory=TrackerParams)
    next_id: int = 1
    step: int = 0
    # each track: [id, x1, y1, x2, y2, vx1, vy1, vx2, vy2, last_step, lost]
    tracks: list[list[float]] = field(default_factory=list)

    def to_state(self) -> tuple[int, int, str]:
        return self.next_id, self.step, json.dumps(self.tracks)

    @classmethod
    def from_state(cls, next_id: int, step: int, tracks_json: str, params: TrackerParams) -> "Tracker":
        tracks = json.loads(tracks_json) if tracks_json else []
        return cls(params=params, next_id=int(next_id), step=int(step), tracks=[list(t) for t in tracks])

    def update(self, boxes: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Assigns a track id (or -1) to each box of one frame and advances the tracker by one step."""
        p = self.params
        self.step += 1
        ids = np.full(len(boxes), -1, dtype=np.int64)
        pred = np.array([[t[1] + t[5], t[2] + t[6], t[3] + t[7], t[4] + t[8]] for t in self.tracks]).reshape(-1, 4)
        high = np.where(scores >= p.high)[0]
        low = np.where((scores >= p.low) & (scores < p.high))[0]
        free_tracks = set(range(len(self.tracks)))

        def associate(det_idx: np.ndarray, track_idx: list[int], min_iou: float, fuse: bool) -> None:
            if len(det_idx) == 0 or not track_idx:
                return
            iou = _iou(boxes[det_idx], pred[track_idx])
            weight = iou * scores[det_idx][:, None] if fuse else iou
            order = np.dstack(np.unravel_index(np.argsort(-weight, axis=None), weight.shape))[0]
            used_d, used_t = set(), set()
            for di, ti in order:
                if iou[di, ti] < min_iou:
                    continue
                if di in used_d or ti in used_t:
                    continue
                used_d.add(di)
                used_t.add(ti)
                self._hit(track_idx[ti], boxes[det_idx[di]])
                ids[det_idx[di]] = int(self.tracks[track_idx[ti]][0])
                free_tracks.discard(track_idx[ti])

        associate(high, sorted(free_tracks), p.match_iou, p.fuse_score)
        live = [i for i in sorted(free_tracks) if not self.tracks[i][10]]
        associate(low, live, p.low_match_iou, False)
        for i in free_tracks:
            self.tracks[i][10] = 1.0
        for di in high:
            if ids[di] == -1 and scores[di] >= p.new_track:
                b = boxes[di]
                self.tracks.append([float(self.next_id), *map(float, b), 0.0, 0.0, 0.0, 0.0, float(self.step), 0.0])
                ids[di] = self.next_id
                self.next_id += 1
        self.tracks = [t for t in self.tracks if self.step - t[9] <= p.buffer]
        return ids

    def _hit(self, i: int, box: np.ndarray) -> None:
        t = self.tracks[i]
        gap = max(1.0, self.step - t[9])
        vel = [(float(box[k]) - t[1 + k]) / gap for k in range(4)]
        self.tracks[i] = [t[0], *map(float, box), *vel, float(self.step), 0.0]


def _iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x1 = np.maximum(a[:, None, 0], b[None, :, 0])
    y1 = np.maximum(a[:, None, 1], b[None, :, 1])
    x2 = np.minimum(a[:, None, 2], b[None, :, 2])
    y2 = np.minimum(a[:, None, 3], b[None, :, 3])
    inter = np.clip(x2 - x1, 0, None) * np.clip(y2 - y1, 0, None)
    area_a = np.clip(a[:, 2] - a[:, 0], 0, None) * np.clip(a[:, 3] - a[:, 1], 0, None)
    area_b = np.clip(b[:, 2] - b[:, 0], 0, None) * np.clip(b[:, 3] - b[:, 1], 0, None)
    union = area_a[:, None] + area_b[None, :] - inter
    return np.where(union > 0, inter / np.where(union > 0, union, 1), 0.0)


def track_frames(tracker: Tracker, boxes: pd.DataFrame) -> pd.DataFrame:
    """Runs the tracker over one video's boxes in frame order; returns the boxes given a track id."""
    out = []
    for frame_id, g in boxes.sort_values(["sampled_frame_id"], kind="stable").groupby("sampled_frame_id", sort=True):
        g = g.sort_values(["class_id", "x1", "y1", "x2", "y2"], kind="stable")
        ids = tracker.update(g[["x1", "y1", "x2", "y2"]].to_numpy(dtype=np.float64),
                             g["confidence"].to_numpy(dtype=np.float64))
        kept = g.assign(raw_track_id=ids)
        out.append(kept[kept["raw_track_id"] >= 0])
    if not out:
        return boxes.iloc[0:0].assign(raw_track_id=pd.Series(dtype="int64"))
    return pd.concat(out, ignore_index=True)


CHUNK_SCHEMA = ("video_uuid string, chunk bigint, sampled_frame_id bigint, x1 float, y1 float, x2 float, y2 float, "
                "confidence float, class_id int, local_id bigint, start string, end string, end_ids array<bigint>")
_KEY_BITS = 24


def track_objects(boxes: DataFrame, params: TrackerParams | None = None, chunk_frames: int = 4096) -> DataFrame:
    """Tracker ids for detector boxes (raw ids in the input are ignored), independently per video.

    A video is tracked in chunks of `chunk_frames` frame ids so that one
    endless camera is spread over many tasks; identities are those of a
    single pass. All chunks run at once, then again those whose start was not
    the end of the chunk before. Most tracks end within a chunk, so few
    rounds are needed. Tracks that a chunk inherits are linked to the chunk
    before, and links are followed back to where each identity started.
    Exact repeated boxes are removed first. The output has the box layout
    with `raw_track_id` set, ready for renumbering and shaping.
    """
    from streamtally.session import materialize, ship_package

    ship_package(boxes.sparkSession)
    prm = params or TrackerParams()
    cols = ["video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2", "confidence", "class_id"]
    chunked = boxes.select(*cols).distinct().filter(F.col("confidence") >= F.lit(prm.low).cast("float")).withColumn(
        "chunk", F.floor(F.col("sampled_frame_id") / F.lit(chunk_frames)))
    out_cols = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf) or not len(starts):
            return pd.DataFrame(columns=out_cols)
        start = starts["start"].iloc[0]
        # inherited tracks are numbered from 1; steps count from the start of the chunk
        tracks = [[float(i), *track] for i, track in enumerate(json.loads(start), 1)]
        tracker = Tracker(params=prm, next_id=len(tracks) + 1, tracks=tracks)
        tracked = track_frames(tracker, pdf).rename(columns={"raw_track_id": "local_id"})
        end = json.dumps([[*t[1:9], t[9] - tracker.step, t[10]] for t in tracker.tracks])
        state = {"video_uuid": pdf["video_uuid"].iloc[0], "chunk": pdf["chunk"].iloc[0], "start": start, "end": end,
                 "end_ids": [int(t[0]) for t in tracker.tracks]}
        rows = pd.concat([tracked.reindex(columns=out_cols).astype(object), pd.DataFrame([state], dtype=object)], ignore_index=True)
        return rows[out_cols].astype(object).where(rows[out_cols].notna(), None)

    key = ["video_uuid", "chunk"]
    before = Window.partitionBy("video_uuid").orderBy("chunk")
    starts = chunked.select(*key).distinct().withColumn("start", F.lit("[]"))
    done = None
    while True:
        # chunks that start right stay as they are
        named = starts.select(F.col("video_uuid").alias("of"), F.col("chunk").alias("part"), "start")
        rows = chunked.join(starts.select(*key), key, "left_semi")
        again = materialize(rows.groupBy(*key).cogroup(named.groupBy("of", "part")).applyInPandas(run, CHUNK_SCHEMA))
        done = again if done is None else materialize(done.join(starts.select(*key), key, "left_anti").unionByName(again))
        states = done.filter("end is not null").select(
            *key, "start", F.lag("end", 1, "[]").over(before).alias("right_start"),
            F.lag("chunk").over(before).alias("parent_chunk"), F.lag("end_ids").over(before).alias("parent_ids"))
        starts = materialize(states.filter("start != right_start").select(*key, F.col("right_start").alias("start")))
        if starts.isEmpty():
            break
    links = states.select(*key, "parent_chunk", F.posexplode("parent_ids").alias("place", "parent_id")).select(
        *key, (F.col("place") + 1).cast("bigint").alias("local_id"), "parent_chunk", "parent_id")
    roots = _resolve_roots(links)
    mine = done.filter("end is null")
    raw_id = F.coalesce("root_chunk", "chunk") * F.lit(1 << _KEY_BITS) + F.coalesce("root_id", "local_id")
    return mine.join(roots, [*key, "local_id"], "left").select(
        "video_uuid", "sampled_frame_id", "x1", "y1", "x2", "y2", raw_id.alias("raw_track_id"), "confidence", "class_id")


def _resolve_roots(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """For each linked local track, the (chunk, id) where its identity started.

    Links point from a track to one track of an earlier chunk; pointers are
    doubled (each round replaces a pointer by its target's pointer) until no
    pointer moves, so a chain over k chunks needs about log2(k) rounds.
    """
    from streamtally.session import materialize

    ptr = links.select("video_uuid", "chunk", "local_id", F.col("parent_chunk").alias("root_chunk"),
                       F.col("parent_id").alias("root_id"))
    for _ in range(max_rounds):
        nxt = ptr.alias("a").join(
            ptr.alias("b"),
            (F.col("a.video_uuid") == F.col("b.video_uuid")) & (F.col("a.root_chunk") == F.col("b.chunk"))
            & (F.col("a.root_id") == F.col("b.local_id")), "left").select(
            F.col("a.video_uuid").alias("video_uuid"), F.col("a.chunk").alias("chunk"),
            F.col("a.local_id").alias("local_id"),
            F.coalesce(F.col("b.root_chunk"), F.col("a.root_chunk")).alias("root_chunk"),
            F.coalesce(F.col("b.root_id"), F.col("a.root_id")).alias("root_id"),
            F.col("b.chunk").isNotNull().alias("moved"))
        nxt = materialize(nxt)
        if nxt.filter("moved").limit(1).count() == 0:
            return nxt.drop("moved")
        ptr = nxt.drop("moved")
    raise RuntimeError("track links did not converge")
