"""Tracker boxes to detection events, and track statistics from the detections topic.

Box jobs filter first (a pushed-down predicate on the scan), renumber raw
tracker ids per video by first appearance with the skew-safe running count
of `ordered`, and build each frame's detection list with a per-frame
aggregate (one frame holds at most a few hundred boxes). Track statistics
deduplicate (video, identity, frame) before counting, so redeliveries and
long tracks collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions import text as T
from streamtally.operators import ordered
from streamtally.operators.ingest import fenced
from streamtally.operators.objects import chosen_video_name
from streamtally.session import materialize

# Detector class ids the tracker reports, with their names.
CLASS_NAMES = {0: "person", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}
DEFAULT_THRESHOLD = 0.5
MAX_DETECTIONS = 100


def class_name(class_id: Column | str) -> Column:
    c = F.col(class_id) if isinstance(class_id, str) else class_id
    expr = None
    for k, v in CLASS_NAMES.items():
        expr = (F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v)))
    return expr.otherwise(c.cast("string"))


def filter_detections(boxes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Boxes scoring strictly above the threshold (as float32) for the tracked classes."""
    return boxes.filter((F.col("confidence") > F.lit(threshold).cast("float"))
                        & F.col("class_id").isin(*CLASS_NAMES.keys()))


def renumber_tracks(kept: DataFrame) -> DataFrame:
    """Dense per-video track ids from 1, ordered by each identity's first (frame, class, raw id)."""
    firsts = kept.groupBy("video_uuid", "raw_track_id").agg(
        F.min(F.struct("sampled_frame_id", "class_id", "raw_track_id")).alias("_first"))
    firsts = firsts.select("video_uuid", "raw_track_id", F.col("_first.sampled_frame_id").alias("first_frame"),
                           F.col("_first.class_id").alias("_first_class"), F.lit(1).alias("_one"))
    numbered = ordered.running(firsts, ["video_uuid"], ["first_frame", "_first_class", "raw_track_id"],
                               ordered.offset_bucket("first_frame"), {"track_id": ("sum", "_one")})
    return numbered.select("video_uuid", "raw_track_id", F.col("track_id").cast("bigint").alias("track_id"),
                           "first_frame")


def label_classes(boxes: DataFrame) -> DataFrame:
    return boxes.groupBy("class_id").agg(F.count(F.lit(1)).alias("boxes")).select(
        "class_id", class_name("class_id").alias("class_name"), "boxes")


def _shaped(kept: DataFrame, ids: DataFrame) -> DataFrame:
    j = kept.join(ids.select("video_uuid", "raw_track_id", "track_id"), ["video_uuid", "raw_track_id"], "inner")
    name = class_name("class_id")
    return j.select(
        "video_uuid", "sampled_frame_id", "class_id", "track_id", "x1", "y1", "x2", "y2",
        F.concat_ws(":", F.col("video_uuid"), name, F.col("track_id").cast("string")).alias("global_track_id"),
        name.alias("class_name"),
        T.float32_round(F.col("confidence"), 4).alias("confidence"),
        F.array(*[T.float32_round(F.col(c), 2) for c in ("x1", "y1", "x2", "y2")]).alias("bbox_xyxy"))


def detection_records(boxes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each surviving box as a detection record with global id and rounded score and corners."""
    kept = filter_detections(boxes, threshold)
    return _shaped(kept, renumber_tracks(kept)).select(
        "video_uuid", "sampled_frame_id", "track_id", "global_track_id", "class_name", "confidence", "bbox_xyxy")


def detection_events_from_boxes(boxes: DataFrame, frames: DataFrame,
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per frame of a boxed video: its detection list (sorted, capped at 100) and frame metadata."""
    kept = filter_detections(boxes.distinct(), threshold)
    shaped = _shaped(kept, renumber_tracks(kept))
    record = F.struct(
        F.struct("class_id", "track_id", "x1", "y1", "x2", "y2").alias("k"),
        F.struct("track_id", "global_track_id", "class_name", "confidence", "bbox_xyxy").alias("r"))
    # Only the first 100 boxes of a frame survive; the ranked limit is applied per task before the
    # shuffle, so no frame ever gathers more than 100 records.
    w = Window.partitionBy("video_uuid", "sampled_frame_id").orderBy("class_id", "track_id", "x1", "y1", "x2", "y2")
    capped = shaped.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= MAX_DETECTIONS)
    per_frame = capped.groupBy("video_uuid", "sampled_frame_id").agg(F.collect_list(record).alias("_items"))
    per_frame = per_frame.select(
        "video_uuid", "sampled_frame_id",
        F.transform(F.slice(F.array_sort("_items"), 1, MAX_DETECTIONS), lambda x: x["r"]).alias("_dets"))
    boxed_videos = boxes.select("video_uuid").distinct()
    f = (frames.join(boxed_videos, "video_uuid", "left_semi")
         .groupBy("video_uuid", "sampled_frame_id")
         .agg(F.max(F.struct("offset", "partition", "video_name", "original_frame_id", "timestamp_ms")).alias("_f")))
    empty = F.array().cast("array<struct<track_id:bigint,global_track_id:string,class_name:string,"
                           "confidence:double,bbox_xyxy:array<double>>>")
    return (f.join(per_frame, ["video_uuid", "sampled_frame_id"], "left")
            .select("video_uuid", F.col("_f.video_name").alias("video_name"), "sampled_frame_id",
                    F.col("_f.original_frame_id").alias("original_frame_id"),
                    F.col("_f.timestamp_ms").alias("timestamp_ms"),
                    F.coalesce(F.col("_dets"), empty).alias("detections")))


def detection_event_messages(events: DataFrame) -> DataFrame:
    """Detection events as keyed JSON messages (key = video_uuid), null fields kept."""
    value = F.to_json(F.struct("video_uuid", "video_name", "sampled_frame_id", "original_frame_id", "timestamp_ms",
                               "detections"), {"ignoreNullFields": "false"})
    return events.select(F.encode("video_uuid", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                         "video_uuid", "sampled_frame_id")


def track_lifetimes(objs: DataFrame, events: DataFrame) -> DataFrame:
    """Per (video, identity): distinct frames seen, first and last frame, class and video name."""
    frames_seen = (objs.filter(F.col("sampled_frame_id").isNotNull())
                   .groupBy("video_uuid", "identity", "sampled_frame_id")
                   .agg(F.min("class_name").alias("class_name")))
    life = frames_seen.groupBy("video_uuid", "identity").agg(
        F.count(F.lit(1)).alias("frame_count"), F.min("sampled_frame_id").alias("first_frame"),
        F.max("sampled_frame_id").alias("last_frame"), F.min("class_name").alias("class_name"))
    names = events.groupBy("video_uuid").agg(chosen_video_name().alias("video"))
    return (life.join(names, "video_uuid", "left")
            .select("video_uuid", "video", F.col("identity").alias("global_id"), "class_name", "frame_count",
                    "first_frame", "last_frame"))


def track_summary(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.groupBy("video_uuid").agg(
        F.count(F.lit(1)).alias("unique_tracks"), F.avg("frame_count").alias("mean_life"),
        F.max("frame_count").alias("max_life"))


def top_tracks(lifetimes: DataFrame, n: int = 12) -> DataFrame:
    tail = F.substring_index(F.col("global_id"), ":", -1)
    track_id = F.when(F.regexp_like(tail, F.lit(r"^[+-]?[0-9]+$")), tail.try_cast("bigint"))
    w = Window.partitionBy("video_uuid").orderBy(F.desc("frame_count"), F.asc_nulls_last("track_id"),
                                                 F.asc("class_name"), F.asc("global_id"))
    return (lifetimes.withColumn("track_id", track_id)
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("video_uuid", F.col("rank").cast("int").alias("rank"), "global_id", "track_id",
                    "class_name", "frame_count"))


def track_colors(objs: DataFrame) -> DataFrame:
    ids = objs.select(F.col("identity").alias("global_id")).distinct()
    blue, green, red = T.track_color(F.col("global_id"))
    return ids.select("global_id", blue.cast("int").alias("blue"), green.cast("int").alias("green"),
                      red.cast("int").alias("red"))


def sequence_ids(frame_recs: DataFrame) -> DataFrame:
    vids = fenced(frame_recs, F.col("record_type").isNotNull()).select("video_uuid").distinct()
    return vids.select("video_uuid", T.sha256_prefix_id(F.col("video_uuid")).alias("sequence_id"))


#: Frame ids in a stretch, the unit that compare_runs opens when two runs differ (as a power of two).
STRETCH_BITS = 12


def _digest(*columns: str | Column) -> Column:
    """Aggregate: one digest of a group's rows, whatever their order."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*columns)))), 256)


def _unlike(pairs: DataFrame, parts: DataFrame, place: str, value: str) -> DataFrame:
    """For each pair of runs, the places at which their values differ: a and b, null where a run has none.

    Columns that pairs has besides the two runs restrict the places looked at.
    """
    within = [c for c in pairs.columns if c not in ("video_a", "video_b")]
    null = F.lit(None).cast("string")
    sides = [parts.withColumnRenamed("video_uuid", run).join(pairs, [run, *within]).select("video_a", "video_b", place, a.alias("a"), b.alias("b"))
             for run, a, b in (("video_a", F.col(value), null), ("video_b", null, F.col(value)))]
    both = sides[0].unionByName(sides[1]).groupBy("video_a", "video_b", place).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return both.where(~F.col("a").eqNullSafe(F.col("b")))


def compare_runs(frame_recs: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of ingestions of the same source: frames in each, missing from each, differing frames.

    Object lists are compared as multisets of (class, track id, score, box),
    ignoring global ids, so the ingestion uuid inside them never matters.
    Digests form a tree: one for each run, one for each stretch of its frames
    and one for each frame. Runs with equal digests are done; in others, only
    stretches that differ are opened.
    """
    paths = (fenced(frame_recs, F.col("record_type") == "frame").groupBy("video_uuid")
             .agg(F.min("source_path").alias("source_path")))
    items = F.array_sort(F.transform(
        "objects", lambda o: F.struct(o["class_name"], o["track_id"], o["confidence"], o["bbox"])))
    # to_json tells every null and boundary between fields apart, which a hash of the fields alone doesn't
    digest = F.sha2(F.to_json(items, {"ignoreNullFields": "false"}), 256)
    # a run whose records all lack a frame id still counts as a run
    content = materialize(
        events.select("video_uuid", "sampled_frame_id", "partition", "offset", digest.alias("items"))
        .groupBy("video_uuid", "sampled_frame_id").agg(F.max_by("items", F.struct("partition", "offset")).alias("items")))
    frames = content.where("sampled_frame_id is not null").withColumn("stretch", F.shiftright("sampled_frame_id", STRETCH_BITS))
    stretches = materialize(frames.groupBy("video_uuid", "stretch").agg(
        _digest("sampled_frame_id", "items").alias("digest"), F.count("*").alias("frames")))
    whole = stretches.groupBy("video_uuid").agg(_digest("stretch", "digest").alias("digest"), F.sum("frames").alias("frames"))
    runs = materialize(content.select("video_uuid").distinct().join(paths, "video_uuid").join(whole, "video_uuid", "left").select(
        "source_path", "video_uuid", "digest", F.coalesce("frames", F.lit(0)).alias("frames")))
    pairs = (runs.alias("a").join(runs.alias("b"), (F.col("a.source_path") == F.col("b.source_path"))
                                  & (F.col("a.video_uuid") < F.col("b.video_uuid"))).select(
        "a.source_path", F.col("a.video_uuid").alias("video_a"), F.col("b.video_uuid").alias("video_b"),
        F.col("a.frames").alias("frames_a"), F.col("b.frames").alias("frames_b"),
        (~F.col("a.digest").eqNullSafe(F.col("b.digest"))).alias("differ")))
    opened = _unlike(pairs.where("differ").select("video_a", "video_b"), stretches, "stretch", "digest")
    unlike = _unlike(opened.select("video_a", "video_b", "stretch"), frames, "sampled_frame_id", "items")
    counts = unlike.groupBy("video_a", "video_b").agg(
        F.count_if(F.col("a").isNull()).alias("missing_a"), F.count_if(F.col("b").isNull()).alias("missing_b"),
        F.count_if(F.col("a") != F.col("b")).alias("mismatch_frames"))
    return pairs.join(counts, ["video_a", "video_b"], "left").select(
        "source_path", "video_a", "video_b", "frames_a", "frames_b",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_a", "missing_b", "mismatch_frames")])


def _two_places(x: Column) -> Column:
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def detection_text(events: DataFrame) -> DataFrame:
    """Each valid detection message rendered as the console's text block.

    Absent fields print 'None', an absent score prints 0.00 and an absent box
    prints []; items that are not JSON objects are left out.
    """
    def item(o: Column) -> Column:
        corners = F.transform(F.coalesce(o["bbox"], F.array().cast("array<double>")),
                              lambda v: F.bround(v, 0).cast("bigint").cast("string"))
        return F.concat(
            F.lit("{id="), F.coalesce(o["track_id"], F.lit("None")),
            F.lit(", global_id="), F.coalesce(o["gid_text"], F.lit("None")),
            F.lit(", class="), F.coalesce(o["class_text"], F.lit("None")),
            F.lit(", conf="), _two_places(F.coalesce(o["confidence"], F.lit(0.0))),
            F.lit(", bbox=["), F.array_join(corners, ","), F.lit("]}"))

    body = F.when(F.size("objects") == 0, F.lit("[]")).otherwise(
        F.concat(F.lit("[\n  "), F.array_join(F.transform("objects", item), ",\n  "), F.lit("\n]")))
    text = F.concat(F.lit("video_uuid="), F.coalesce("video_uuid", F.lit("None")),
                    F.lit(" video="), F.coalesce("video_name", F.lit("None")),
                    F.lit(" frame="), F.coalesce("sampled_frame_text", F.lit("None")),
                    F.lit(" detections="), body)
    return events.select("topic", "partition", "offset", text.alias("text"))


# Reference SQL (DuckDB) for the box jobs, over the raw tables by name.
LABEL_CLASSES_SQL = """
SELECT class_id,
       CASE class_id WHEN 0 THEN 'person' WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle' WHEN 5 THEN 'bus'
                     WHEN 7 THEN 'truck' ELSE CAST(class_id AS VARCHAR) END AS class_name,
       count(*) AS boxes
FROM detector_boxes GROUP BY class_id
"""

FILTER_DETECTIONS_SQL = """
SELECT * FROM detector_boxes WHERE confidence > CAST(0.5 AS FLOAT) AND class_id IN (0, 2, 3, 5, 7)
"""

RENUMBER_TRACKS_SQL = """
WITH kept AS (""" + FILTER_DETECTIONS_SQL + """),
f AS (SELECT video_uuid, raw_track_id,
             min(struct_pack(fr := sampled_frame_id, cl := class_id, rt := raw_track_id)) AS fst
      FROM kept GROUP BY video_uuid, raw_track_id)
SELECT video_uuid, raw_track_id,
       row_number() OVER (PARTITION BY video_uuid ORDER BY fst.fr, fst.cl, raw_track_id) AS track_id,
       fst.fr AS first_frame
FROM f
"""


def tracked_object_counts(records: DataFrame) -> DataFrame:
    """Distinct tracked people and cars per video, plus an overall row (video_uuid null).

    `records` are shaped detection records (video_uuid, sampled_frame_id,
    global_track_id, class_name); identities are deduplicated per video
    first, so repeats collapse before the per-video and overall counts.
    """
    ids = (records.filter(F.col("class_name").isin("person", "car"))
           .select("video_uuid", "class_name", "global_track_id").distinct())
    frames = records.groupBy("video_uuid").agg(F.count_distinct("sampled_frame_id").alias("frames"))
    per_video = (ids.groupBy("video_uuid").agg(F.count_if(F.col("class_name") == "person").alias("unique_people"),
                                               F.count_if(F.col("class_name") == "car").alias("unique_cars"))
                 .join(frames, "video_uuid", "right")
                 .select("video_uuid", "frames", F.coalesce("unique_people", F.lit(0)).alias("unique_people"),
                         F.coalesce("unique_cars", F.lit(0)).alias("unique_cars")))
    overall = ids.select("class_name", "global_track_id").distinct().agg(
        F.count_if(F.col("class_name") == "person").alias("unique_people"),
        F.count_if(F.col("class_name") == "car").alias("unique_cars"))
    total_frames = frames.agg(F.sum("frames").cast("bigint").alias("frames"))
    stacked = (overall.select("unique_people", "unique_cars", F.lit(0).cast("bigint").alias("frames"))
               .unionByName(total_frames.select(F.lit(0).cast("bigint").alias("unique_people"),
                                                F.lit(0).cast("bigint").alias("unique_cars"), "frames")))
    overall_row = stacked.agg(F.sum("frames").cast("bigint").alias("frames"),
                              F.sum("unique_people").cast("bigint").alias("unique_people"),
                              F.sum("unique_cars").cast("bigint").alias("unique_cars"))
    return per_video.unionByName(overall_row.select(F.lit(None).cast("string").alias("video_uuid"), "frames",
                                                    "unique_people", "unique_cars"))
