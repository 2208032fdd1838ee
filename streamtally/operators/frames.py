"""Frame-topic jobs: deduplication, alignment with detections, gaps, sampling and audits.

Every job projects the metadata it needs before the first exchange, so images
stay out of shuffles; only `with_images` moves them, once, to the files they
are written to.
Redeliveries are resolved by an aggregate per (video, frame) keeping the
copy with the highest (partition, offset). Per-video ordered scans (sequence
boundaries, progress) use the two-level running aggregates of `ordered`, so
one busy camera is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions import json_values as J
from streamtally.functions import text as T
from streamtally.operators import ordered
from streamtally.operators.ingest import fenced
from streamtally.session import ship_package
from streamtally.sources.results import file_system

GAP_CHUNK = 4096
_B64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def latest(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the columns of the row with the greatest `order`, plus `copies`."""
    payload = [c for c in cols if c not in order and c not in keys]
    rank = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    picked = df.groupBy(*keys).agg(
        F.max(rank).alias("_k"),
        *([F.max_by(F.struct(*[F.col(c).alias(c) for c in payload]), rank).alias("_v")] if payload else []),
        F.count(F.lit(1)).alias("copies"))
    return picked.select(*keys, *[F.col(f"_k._o{i}").alias(c) for i, c in enumerate(order)],
                         *[F.col(f"_v.{c}").alias(c) for c in payload], "copies")


def latest_per_frame(frames: DataFrame, events: DataFrame) -> DataFrame:
    """Per (topic, video, frame id): the latest delivered copy (highest partition, offset) and copy count."""
    f = frames.select("topic", "video_uuid", "sampled_frame_id", "partition", "offset")
    d = (events.filter(F.col("sampled_frame_id").isNotNull())
         .select("topic", "video_uuid", "sampled_frame_id", "partition", "offset"))
    return latest(f.unionByName(d), ["topic", "video_uuid", "sampled_frame_id"], ["partition", "offset"], [])


def merge_streams(frame_recs: DataFrame, events: DataFrame) -> DataFrame:
    """Tagged bag union of passing frames, end markers and detection events."""
    f = fenced(frame_recs, F.col("record_type").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "video_uuid",
        F.when(F.col("record_type") == "frame", F.lit("frame")).otherwise(F.lit("end_of_stream")).alias("kind"),
        F.when(F.col("record_type") == "frame", F.col("sampled_frame_id"))
        .otherwise(F.col("last_sampled_frame_id")).alias("sampled_frame_id"))
    d = events.select("topic", "partition", "offset", "timestamp", "video_uuid", F.lit("detection").alias("kind"),
                      "sampled_frame_id")
    return f.unionByName(d)


def with_object_count(events: DataFrame) -> DataFrame:
    """Adds the number of items in each detection list that are objects."""
    is_object = lambda x: F.coalesce(J.is_object_kind(J.kind(x)), F.lit(False))
    return events.withColumn("object_count", F.size(F.filter("detections", is_object)))


def frame_alignment(frames: DataFrame, events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every deduplicated frame beside its deduplicated detection record, if any.

    Events need `object_count`; their columns in `keep` follow as detection_<name>.
    """
    f = latest(frames, ["video_uuid", "sampled_frame_id"], ["partition", "offset"],
               ["original_frame_id", "timestamp_ms", "video_name", "width"])
    d = latest(events, ["video_uuid", "sampled_frame_id"], ["partition", "offset"], ["object_count", *keep])
    d = d.select("video_uuid", "sampled_frame_id", F.col("offset").alias("detection_offset"), "object_count",
                 *[F.col(c).alias(f"detection_{c}") for c in keep])
    return f.join(d, ["video_uuid", "sampled_frame_id"], "left").select(
        "video_uuid", "sampled_frame_id", "original_frame_id", "timestamp_ms", "video_name",
        F.col("detection_offset").isNotNull().alias("has_detections"),
        F.coalesce("object_count", F.lit(0)).cast("int").alias("objects"),
        F.col("offset").alias("frame_offset"), "detection_offset", "width", *[f"detection_{c}" for c in keep])


def last_frame_ids(frame_recs: DataFrame, events: DataFrame) -> DataFrame:
    """Per video: last id from its latest end marker, else the highest frame id seen on either topic."""
    marker = (fenced(frame_recs, F.col("record_type") == "end_of_stream")
              .groupBy("video_uuid").agg(F.max_by("last_sampled_frame_id", F.struct("offset", "partition"))
                                         .alias("marker_last")))
    seen = (fenced(frame_recs, F.col("record_type") == "frame").select("video_uuid", "sampled_frame_id")
            .unionByName(events.select("video_uuid", "sampled_frame_id"))
            .groupBy("video_uuid").agg(F.max("sampled_frame_id").alias("seen_last")))
    videos = (fenced(frame_recs, F.col("record_type").isNotNull()).select("video_uuid")
              .unionByName(events.select("video_uuid")).distinct())
    return (videos.join(marker, "video_uuid", "left").join(seen, "video_uuid", "left")
            .select("video_uuid", F.when(F.col("marker_last").isNotNull(), F.col("marker_last"))
                    .otherwise(F.col("seen_last")).alias("last")))


def missing_frames(frame_recs: DataFrame, events: DataFrame, chunk: int = GAP_CHUNK) -> DataFrame:
    """Per video, ids in 0..last with no passing frame record.

    Ids are handled in fixed chunks: each chunk compares its id range with the
    set of present ids in it (at most `chunk` values), so output and memory
    per row stay bounded even for a camera with a very long id range.
    """
    last = last_frame_ids(frame_recs, events).filter(F.col("last") >= 0)
    present = (fenced(frame_recs, F.col("record_type") == "frame")
               .select("video_uuid", "sampled_frame_id").filter(F.col("sampled_frame_id") >= 0)
               .withColumn("chunk", F.floor(F.col("sampled_frame_id") / chunk))
               .groupBy("video_uuid", "chunk").agg(F.collect_set("sampled_frame_id").alias("ids")))
    chunks = last.select("video_uuid", "last",
                         F.explode(F.sequence(F.lit(0).cast("bigint"),
                                              F.floor(F.col("last") / chunk).cast("bigint"))).alias("chunk"))
    j = chunks.join(present, ["video_uuid", "chunk"], "left")
    lo = F.col("chunk") * chunk
    hi = F.least(F.col("last"), lo + chunk - 1)
    gaps = F.array_except(F.sequence(lo.cast("bigint"), hi.cast("bigint")),
                          F.coalesce(F.col("ids"), F.array().cast("array<bigint>")))
    return j.select("video_uuid", F.explode(gaps).alias("sampled_frame_id"))


def alignment_summary(aligned: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per video with aligned frames: frames written, frames missing, frames without detections."""
    written = aligned.groupBy("video_uuid").agg(
        F.count(F.lit(1)).alias("frames_written"),
        F.count_if(~F.col("has_detections")).alias("missing_detections"))
    missing = gaps.groupBy("video_uuid").agg(F.count(F.lit(1)).alias("missing_frames"))
    return (written.join(missing, "video_uuid", "left")
            .select("video_uuid", "frames_written",
                    F.coalesce("missing_frames", F.lit(0)).cast("bigint").alias("missing_frames"),
                    "missing_detections"))


def detection_delay(frames: DataFrame, events: DataFrame) -> DataFrame:
    """Per video: how long its frames waited for their detection record, from the earliest delivery of each."""
    def first(records: DataFrame, name: str) -> DataFrame:
        return records.filter(F.col("sampled_frame_id").isNotNull()).groupBy("video_uuid", "sampled_frame_id").agg(
            F.unix_micros(F.min("timestamp")).alias(name))

    delay = F.col("found") - F.col("sent")
    return first(frames, "sent").join(first(events, "found"), ["video_uuid", "sampled_frame_id"], "left").groupBy("video_uuid").agg(
        F.count(F.lit(1)).alias("frames"), F.count("found").alias("answered"), F.count_if(F.col("found").isNull()).alias("waiting"),
        (F.sum(delay) / F.count("found") / 1e6).alias("mean_delay_seconds"), (F.max(delay) / 1e6).alias("max_delay_seconds"))


def sequence_boundaries(frame_recs: DataFrame) -> DataFrame:
    """Start and end flags of each video's record sequence on the frames topic (offset order)."""
    p = fenced(frame_recs, F.col("record_type").isNotNull()).select(
        "topic", "partition", "offset", "video_uuid", "record_type")
    is_eos = F.col("record_type") == "end_of_stream"
    scanned = ordered.running(p, ["video_uuid"], ["offset", "partition"], ordered.offset_bucket("offset"),
                              {"_prev": ("max", F.struct("offset", "partition", is_eos.alias("eos")))},
                              inclusive=False)
    return scanned.select("topic", "partition", "offset", "video_uuid", "record_type",
                          (F.col("_prev").isNull() | F.coalesce(F.col("_prev.eos"), F.lit(False))).alias("is_start"),
                          is_eos.alias("is_end"))


def progress_checkpoints(events: DataFrame, every: int = 25) -> DataFrame:
    """Running per-video frames processed and detections emitted, at position 1 and every `every`."""
    p = events.select("video_uuid", "offset", "partition", "sampled_frame_id", F.lit(1).alias("_one"),
                      F.coalesce("items", F.lit(0)).alias("_items"))
    scanned = ordered.running(p, ["video_uuid"], ["offset", "partition"], ordered.offset_bucket("offset"),
                              {"frames_processed": ("sum", "_one"), "detections_emitted": ("sum", "_items")})
    fp = F.col("frames_processed")
    keep = (fp == 1) | (F.lit(every > 0) & (F.pmod(fp, F.lit(max(every, 1))) == 0))
    return scanned.filter(keep).select(
        "video_uuid", fp.cast("bigint").alias("frames_processed"),
        F.col("detections_emitted").cast("bigint").alias("detections_emitted"),
        F.col("sampled_frame_id").alias("last_sampled_frame_id"), "offset")


def decoded_frames(frames: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Stand-in decoded frames: one per (video, original_frame_id), the copy with the highest offset."""
    extra = cols or []
    return latest(frames.filter(F.col("original_frame_id").isNotNull()), ["video_uuid", "original_frame_id"],
                  ["offset", "partition"], ["fps", *extra])


def stride(fps: Column, rate: Column | float) -> Column:
    r = rate if isinstance(rate, Column) else F.lit(rate)
    return F.greatest(F.lit(1), F.bround(fps / r, 0)).cast("bigint")


def sample_frames(decoded: DataFrame, rate: int = 1) -> DataFrame:
    """Every k-th frame, k = max(1, round-half-even(fps / rate)); renumbered and with rounded media time."""
    good_fps = F.col("fps").isNotNull() & (F.col("fps") > 0)
    k = F.when(good_fps, stride(F.col("fps"), float(rate))).otherwise(F.lit(1).cast("bigint"))
    idx = F.col("original_frame_id")
    return (decoded.withColumn("_k", k).filter(F.pmod(idx, F.col("_k")) == 0)
            .select("video_uuid", "original_frame_id",
                    F.floor(idx / F.col("_k")).cast("bigint").alias("sampled_frame_id"),
                    F.when(good_fps, F.bround(idx / F.col("fps") * F.lit(1000.0), 0)).otherwise(F.lit(0))
                    .cast("bigint").alias("timestamp_ms")))


def sample_dataset(decoded: DataFrame, rate: float = 1.0, max_frames: int = 0) -> DataFrame:
    """Fractional-rate sampling with 30 fps fallback, dense row ids per video and an optional cap."""
    fps = F.when(F.col("fps").isNotNull() & (F.col("fps") > 0), F.col("fps")).otherwise(F.lit(30.0))
    idx = F.col("original_frame_id")
    kept = (decoded.withColumn("_fps", fps).withColumn("_k", stride(F.col("_fps"), float(rate)))
            .filter(F.pmod(idx, F.col("_k")) == 0).withColumn("_one", F.lit(1)))
    numbered = ordered.running(kept, ["video_uuid"], ["original_frame_id"],
                               ordered.offset_bucket("original_frame_id"), {"_n": ("sum", "_one")})
    out = numbered.select("video_uuid", (F.col("_n") - 1).cast("bigint").alias("row_id"),
                          idx.alias("frame_number"),
                          F.floor(idx / F.col("_fps") * F.lit(1000.0)).cast("bigint").alias("video_timestamp_ms"))
    if max_frames > 0:
        out = out.filter(F.col("row_id") < max_frames)
    return out


def strict_base64(text: Column) -> Column:
    """True for standard-alphabet base64 with length a multiple of 4 and '=' padding only at the end."""
    return F.coalesce(F.regexp_like(text, F.lit(_B64)) & (F.pmod(F.length(text), F.lit(4)) == 0), F.lit(False))


def decoded_length(text: Column) -> Column:
    pad = F.length(text) - F.length(F.regexp_replace(text, "=", ""))
    return (F.length(text) / 4 * 3 - pad).cast("bigint")


def payload_encoding(frames: DataFrame) -> DataFrame:
    """Per passing frame: strict base64 validity, decoded image size and stored message size."""
    valid = strict_base64(F.col("image_base64"))
    return frames.select("topic", "partition", "offset", valid.alias("valid_base64"),
                         F.when(valid, decoded_length(F.col("image_base64"))).alias("image_bytes"),
                         F.octet_length("value").cast("bigint").alias("payload_bytes"))


def frame_dataset_manifest(frames: DataFrame) -> DataFrame:
    """Manifest of exportable frames (strict base64 only), numbered per video in frame order.

    `partition` and `offset` name the record that holds the image.
    """
    text = F.col("image_base64")
    sized = frames.withColumn("frame_bytes", F.when(strict_base64(text), decoded_length(text)))
    ok = (decoded_frames(sized, ["timestamp_ms", "frame_bytes"]).filter(F.col("frame_bytes").isNotNull())
          .withColumn("_one", F.lit(1)))
    numbered = ordered.running(ok, ["video_uuid"], ["original_frame_id"],
                               ordered.offset_bucket("original_frame_id"), {"_n": ("sum", "_one")})
    row_id = (F.col("_n") - 1).cast("bigint")
    return numbered.select(
        "video_uuid", row_id.alias("row_id"), F.col("original_frame_id").alias("frame_number"),
        F.col("timestamp_ms").alias("video_timestamp_ms"),
        F.concat(F.col("video_uuid"), F.lit("/frames/frame_"), F.lpad(row_id.cast("string"), 7, "0"),
                 F.lit(".jpg")).alias("frame_path"), "frame_bytes", "partition", "offset")


def with_images(manifest: DataFrame, frames: DataFrame) -> DataFrame:
    """The manifest with the decoded image of each row's record."""
    images = frames.select("partition", "offset", F.unbase64("image_base64").alias("image"))
    return manifest.join(images, ["partition", "offset"]).drop("partition", "offset")


def write_frame_files(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Writes each row's image to out_dir/frame_path; returns the manifest without the images.

    The tasks write the files, so a task that is run again writes the same
    files again. out_dir may be any file system that pyarrow opens.
    """
    ship_package(manifest.sparkSession)
    schema = manifest.drop("image").schema

    def write(batches):
        files, root = file_system(out_dir)
        for batch in batches:
            for path, image in zip(batch.column("frame_path").to_pylist(), batch.column("image")):
                target = f"{root}/{path}"
                files.create_dir(target.rpartition("/")[0])
                with files.open_output_stream(target, compression=None) as file:
                    file.write(image.as_buffer())
            yield batch.select(schema.names)

    return manifest.mapInArrow(write, schema)


def video_eos_markers(frame_recs: DataFrame) -> DataFrame:
    """Each video's end marker rebuilt from its passing frames (-1, -1, 0 when it has none)."""
    passing = fenced(frame_recs, F.col("record_type").isNotNull())
    frames = passing.filter(F.col("record_type") == "frame")
    stats = frames.groupBy("video_uuid").agg(
        F.max("sampled_frame_id").alias("last_sampled_frame_id"),
        F.max(F.struct("original_frame_id", "fps")).alias("_last"))
    names = passing.groupBy("video_uuid").agg(
        F.min(F.struct("offset", "partition", "video_name", "source_path")).alias("_first"))
    fps = F.col("_last.fps")
    last_orig = F.col("_last.original_frame_id")
    ts = F.when(fps.isNotNull() & (fps > 0) & last_orig.isNotNull(),
                F.bround(last_orig / fps * F.lit(1000.0), 0)).otherwise(F.lit(0)).cast("bigint")
    return (names.join(stats, "video_uuid", "left")
            .select(F.lit("end_of_stream").alias("event_type"), "video_uuid",
                    F.col("_first.video_name").alias("video_name"), F.col("_first.source_path").alias("source_path"),
                    F.coalesce("last_sampled_frame_id", F.lit(-1)).cast("bigint").alias("last_sampled_frame_id"),
                    F.coalesce(last_orig, F.lit(-1)).cast("bigint").alias("last_original_frame_id"),
                    F.when(F.col("_last").isNull(), F.lit(0).cast("bigint")).otherwise(ts).alias("timestamp_ms")))


def partition_progress(envelope: DataFrame) -> DataFrame:
    """Per topic partition: next offset to commit, record count and the key of its last record."""
    key = F.col("key").cast("string")
    return envelope.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
        F.max_by(key, F.col("offset")).alias("_last_key")).select(
        "topic", "partition", "next_offset", "records",
        F.when(F.col("_last_key") != "", F.col("_last_key")).alias("last_video_uuid"))


def video_status(events: DataFrame, frame_recs: DataFrame) -> DataFrame:
    """Final status per video: counts of processed events, and whether an end marker closed it."""
    ev = events.groupBy("video_uuid").agg(
        F.count(F.lit(1)).alias("frames_processed"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("detections_emitted"),
        F.min(F.struct("offset", "partition", "video_name")).alias("_first"),
        F.max(F.struct("offset", "partition", "sampled_frame_id")).alias("_last"))
    mk = (fenced(frame_recs, F.col("record_type") == "end_of_stream").groupBy("video_uuid")
          .agg(F.min(F.struct("offset", "partition", "video_name", "last_sampled_frame_id")).alias("_marker")))
    j = ev.join(mk, "video_uuid", "full_outer")
    has_marker = F.col("_marker").isNotNull()
    return j.select(
        "video_uuid",
        F.when(has_marker, F.col("_marker.video_name")).otherwise(F.col("_first.video_name")).alias("video_name"),
        F.coalesce("frames_processed", F.lit(0)).cast("bigint").alias("frames_processed"),
        F.coalesce("detections_emitted", F.lit(0)).cast("bigint").alias("detections_emitted"),
        F.when(has_marker, F.col("_marker.last_sampled_frame_id"))
        .otherwise(F.col("_last.sampled_frame_id")).alias("last_sampled_frame_id"),
        F.when(has_marker, F.lit("eos")).otherwise(F.lit("shutdown_before_eos")).alias("reason"))


def output_paths(frames: DataFrame) -> DataFrame:
    """Safe file stem and output paths per (video_uuid, video_name)."""
    pairs = frames.select("video_uuid", "video_name").distinct()
    name = F.coalesce(F.col("video_name"), F.lit(""))
    base = F.regexp_extract(name, r"([^/]*)\z", 1)
    stem = F.regexp_replace(base, r"(?s)(?<!^)\.[^.]*\z", "")
    stem = F.when(stem == "", F.lit("video")).otherwise(stem)
    safe = F.regexp_replace(stem, r"(?U)[^\p{L}\p{N}_-]", "_")
    return pairs.select("video_uuid", "video_name", safe.alias("safe_stem")).select(
        "video_uuid", "video_name", "safe_stem",
        F.concat("safe_stem", F.lit("__"), "video_uuid", F.lit("__annotated.mp4")).alias("video_path"),
        F.concat("safe_stem", F.lit("__"), "video_uuid", F.lit("/frames")).alias("frames_dir"))


def overlay_plan(aligned: DataFrame) -> DataFrame:
    """Header and box shapes with label text, anchor and colour for each aligned frame."""
    header = aligned.select(
        "video_uuid", "sampled_frame_id", F.lit("header").alias("kind"), F.lit(-1).alias("position"),
        F.lit(8).alias("x1"), F.lit(8).alias("y1"),
        F.least(F.coalesce(F.col("width"), F.lit(0)) - 8, F.lit(780)).cast("int").alias("x2"),
        F.lit(38).alias("y2"),
        F.concat(F.lit("video="), F.coalesce("video_name", F.lit("None")), F.lit(" uuid="),
                 F.substring("video_uuid", 1, 8), F.lit(" sampled_frame="),
                 F.col("sampled_frame_id").cast("string"), F.lit(" dets="),
                 F.coalesce(F.col("detection_items"), F.lit(0)).cast("string")).alias("text"),
        F.lit(14).alias("text_x"), F.lit(30).alias("text_y"),
        F.lit(0).alias("blue"), F.lit(0).alias("green"), F.lit(0).alias("red"))
    items = (aligned.select("video_uuid", "sampled_frame_id", F.explode("detection_objects").alias("o"))
             .filter(F.size("o.bbox") == 4))
    corner = [F.bround(F.col("o.bbox")[i], 0).cast("int") for i in range(4)]
    conf = F.regexp_replace(F.format_number(F.coalesce(F.col("o.confidence"), F.lit(0.0)), 2), ",", "")
    label = F.concat(F.coalesce(F.col("o.class_text"), F.lit("unknown")), F.lit(" id="),
                     F.coalesce(F.col("o.track_id"), F.lit("?")), F.lit(" "), conf)
    blue, green, red = T.track_color(F.coalesce(F.col("o.gid_text"), F.lit("unknown")))
    boxes = items.select(
        "video_uuid", "sampled_frame_id", F.lit("box").alias("kind"), F.col("o.position").alias("position"),
        corner[0].alias("x1"), corner[1].alias("y1"), corner[2].alias("x2"), corner[3].alias("y2"),
        label.alias("text"), corner[0].alias("text_x"), F.greatest(corner[1] - 8, F.lit(16)).alias("text_y"),
        blue.cast("int").alias("blue"), green.cast("int").alias("green"), red.cast("int").alias("red"))
    return header.unionByName(boxes)


# Reference SQL (DuckDB) for the partition audit, over the raw topic tables by name.
PARTITION_PROGRESS_SQL = """
WITH t AS (SELECT topic, "partition", "offset", key FROM frame_messages
           UNION ALL SELECT topic, "partition", "offset", key FROM detection_messages)
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS records,
       nullif(decode(arg_max(key, "offset")), '') AS last_video_uuid
FROM t GROUP BY topic, "partition"
"""
