"""Typing and validation of the three topics.

Each record of a topic is parsed once, typed with native variant
expressions, and given an `error` text (null when it passes). Failing rows
are kept with their reason rather than dropped, so one job can write the
good table and the quarantine table from the same pass. Nothing here
shuffles: every check is a per-row projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions import json_values as J

# Required keys of a frame record, in the order they are reported when missing.
FRAME_KEYS = ["event_type", "video_uuid", "video_name", "source_path", "sampled_frame_id",
              "original_frame_id", "timestamp_ms", "fps", "width", "height", "image_format",
              "image_base64"]
# Required keys of an end-of-stream record, in reporting order.
EOS_KEYS = ["event_type", "video_uuid", "video_name", "source_path", "last_sampled_frame_id",
            "last_original_frame_id", "timestamp_ms"]
# Required keys of a detection event, in reporting order.
DETECTION_KEYS = ["video_uuid", "video_name", "sampled_frame_id", "detections"]

NOT_OBJECT = "not a JSON object"
TOO_LARGE = "JSON object over 128 MiB"
UNKNOWN_TYPE = "unknown event_type"
BAD_UUID = "bad video_uuid"
KEY_MISMATCH = "key mismatch"
ONLY_JPEG = "Only image_format=jpeg is supported"
NOT_A_LIST = "detections must be a list"


def _missing_message(prefix: str, missing: Column) -> Column:
    return F.when(F.size(missing) > 0, F.concat(F.lit(prefix), F.array_join(missing, ", ")))


FENCE = "_task"


def parsed(envelope: DataFrame) -> DataFrame:
    """Adds `_v` (the parsed value), `_obj` (whether it is a readable JSON object), `_unread` (why not) and a fence column.

    The fence is the task's partition id, a nondeterministic value. Filters
    that also test it cannot be pushed below the parse: otherwise Catalyst
    substitutes every typed field's full expression into the filter and
    re-parses the JSON once per field referenced.
    """
    v = J.parse_value("value")
    return (envelope.select("*", v.alias("_v"), F.spark_partition_id().alias(FENCE))
            .withColumn("_obj", J.is_json_object("value", F.col("_v")))
            .withColumn("_unread", F.when(~F.col("_obj"), F.when(J.is_too_large("value", F.col("_v")), TOO_LARGE).otherwise(NOT_OBJECT))))


def fenced(df: DataFrame, condition: Column) -> DataFrame:
    """Filters on a condition over typed columns without pushing it below the parse."""
    return df.filter(condition & (F.col(FENCE) >= 0)).drop(FENCE)


def _uuid_checks(uuid: Column) -> tuple[Column, Column]:
    key = J.key_text("key")
    bad = uuid.isNull() | (uuid == "")
    mismatch = key.isNotNull() & (key != "") & (key != uuid)
    return bad, mismatch


def decode_events(envelope: DataFrame) -> DataFrame:
    """Per record: is the value a JSON object, its event_type string and its keys in document order."""
    p = parsed(envelope)
    v = F.col("_v")
    obj = F.col("_obj")
    return p.select(
        "topic", "partition", "offset",
        obj.alias("is_object"),
        F.when(obj, J.as_string(J.field(v, "event_type"))).alias("event_type"),
        F.when(obj, F.json_object_keys(J.value_text("value"))).alias("keys"),
        F.col("_unread").alias("error"),
    )


def frame_records(envelope: DataFrame) -> DataFrame:
    """Types every frames-topic record and names the first failed check in `error`.

    Checks, in order: JSON object; event_type exactly 'frame' or
    'end_of_stream'; required keys of that type present; jpeg format
    (frames); non-empty video_uuid; a non-empty key equal to the video_uuid.
    """
    p = parsed(envelope)
    v = F.col("_v")
    event_type = J.as_string(J.field(v, "event_type"))
    uuid = J.as_text(J.field(v, "video_uuid"))
    is_frame = event_type == "frame"
    is_eos = event_type == "end_of_stream"
    missing = F.when(is_frame, J.missing_keys(v, FRAME_KEYS)).otherwise(J.missing_keys(v, EOS_KEYS))
    bad, mismatch = _uuid_checks(F.col("video_uuid"))
    typed = p.select(
        "topic", "partition", "offset", "timestamp", "key", "value", "_obj", "_unread", FENCE,
        F.when(F.col("_obj"), uuid).alias("video_uuid"),
        event_type.alias("_event_type"),
        F.coalesce(is_frame | is_eos, F.lit(False)).alias("_known"),
        missing.alias("_missing"),
        J.as_string(J.field(v, "image_format")).alias("image_format"),
        J.as_text(J.field(v, "video_name")).alias("video_name"),
        J.as_text(J.field(v, "source_path")).alias("source_path"),
        J.as_integral(J.field(v, "sampled_frame_id")).alias("sampled_frame_id"),
        J.as_integral(J.field(v, "original_frame_id")).alias("original_frame_id"),
        J.as_integral(J.field(v, "last_sampled_frame_id")).alias("last_sampled_frame_id"),
        J.as_integral(J.field(v, "last_original_frame_id")).alias("last_original_frame_id"),
        J.as_integral(J.field(v, "timestamp_ms")).alias("timestamp_ms"),
        J.as_double(J.field(v, "fps")).alias("fps"),
        J.as_integral(J.field(v, "width")).alias("width"),
        J.as_integral(J.field(v, "height")).alias("height"),
        J.as_string(J.field(v, "image_base64")).alias("image_base64"),
    )
    error = (F.when(~F.col("_obj"), F.col("_unread"))
             .when(~F.col("_known"), F.lit(UNKNOWN_TYPE))
             .when(F.size("_missing") > 0, _missing_message("Missing required fields: ", F.col("_missing")))
             .when((F.col("_event_type") == "frame") & ~F.coalesce(F.col("image_format") == "jpeg", F.lit(False)),
                   F.lit(ONLY_JPEG))
             .when(bad, F.lit(BAD_UUID))
             .when(mismatch, F.lit(KEY_MISMATCH)))
    return (typed.withColumn("error", error)
            .withColumn("record_type", F.when(F.col("error").isNull(), F.col("_event_type")))
            .drop("_obj", "_unread", "_known", "_missing", "_event_type"))


def passing_frames(envelope: DataFrame) -> DataFrame:
    """Typed frame records that pass every check (image kept as base64 text)."""
    return fenced(frame_records(envelope), F.col("record_type") == "frame")


def passing_eos(envelope: DataFrame) -> DataFrame:
    """Typed end-of-stream records that pass every check."""
    return fenced(frame_records(envelope), F.col("record_type") == "end_of_stream")


def object_items(detections: Column, video_uuid: Column) -> Column:
    """The object items of a detection list, typed, each keeping its 0-based list position.

    Fields: position, class_name (lower-cased text, '' if absent), class_text
    (as sent), track_id (text of a number or string, null if absent),
    global_track_id (string or null), gid_text (text of the global id, null
    if absent), confidence (number or null), bbox (list of numbers or null),
    identity. Each field's JSON type is computed once per item.
    """
    names = ["class_name", "track_id", "global_track_id", "confidence", "bbox_xyxy"]

    def raw(x: Column, i: Column) -> Column:
        cols = [J.kind(x).alias("k"), i.alias("position")]
        for n in names:
            cols += [J.field(x, n).alias(f"{n}_v")]
        return F.struct(*cols)

    def kinds(s: Column) -> Column:
        return F.struct(s["k"].alias("k"), s["position"].alias("position"),
                        *[s[f"{n}_v"].alias(f"{n}_v") for n in names],
                        *[J.kind(s[f"{n}_v"]).alias(f"{n}_k") for n in names])

    def typed(s: Column) -> Column:
        cls_text = J.as_text(s["class_name_v"], s["class_name_k"])
        return F.struct(
            s["position"].alias("position"),
            F.lower(F.coalesce(cls_text, F.lit(""))).alias("class_name"),
            cls_text.alias("class_text"),
            J.as_text(s["track_id_v"], s["track_id_k"]).alias("track_id"),
            J.as_string(s["global_track_id_v"], s["global_track_id_k"]).alias("global_track_id"),
            J.as_text(s["global_track_id_v"], s["global_track_id_k"]).alias("gid_text"),
            J.as_double(s["confidence_v"], s["confidence_k"]).alias("confidence"),
            J.number_list(s["bbox_xyxy_v"], s["bbox_xyxy_k"]).alias("bbox"))

    def with_identity(s: Column) -> Column:
        gid = s["global_track_id"]
        identity = F.when(gid.isNotNull() & (gid != ""), gid).otherwise(
            F.concat_ws(":", video_uuid, s["class_name"], F.coalesce(s["track_id"], F.lit("unknown"))))
        return F.struct(*[s[c].alias(c) for c in ("position", "class_name", "class_text", "track_id",
                                                  "global_track_id", "gid_text", "confidence", "bbox")],
                        identity.alias("identity"))

    objs = F.filter(F.transform(detections, raw), lambda s: F.coalesce(J.is_object_kind(s["k"]), F.lit(False)))
    return F.transform(F.transform(F.transform(objs, kinds), typed), with_identity)


def item_columns(item: Column, video_uuid: Column) -> dict[str, Column]:
    """Typed fields of one detection-list item (a variant), as plain column expressions.

    Same rules as object_items, for use after exploding the raw list, where
    Spark generates code for them instead of interpreting a lambda per item.
    """
    cls_v, track_v, gid_v = J.field(item, "class_name"), J.field(item, "track_id"), J.field(item, "global_track_id")
    cls_text = J.as_text(cls_v)
    cls = F.lower(F.coalesce(cls_text, F.lit("")))
    track = J.as_text(track_v)
    gid = J.as_string(gid_v)
    identity = F.when(gid.isNotNull() & (gid != ""), gid).otherwise(
        F.concat_ws(":", video_uuid, cls, F.coalesce(track, F.lit("unknown"))))
    return {
        "is_object": F.coalesce(J.is_object_kind(J.kind(item)), F.lit(False)),
        "class_name": cls, "class_text": cls_text, "track_id": track, "global_track_id": gid,
        "gid_text": J.as_text(gid_v), "confidence": J.as_double(J.field(item, "confidence")),
        "bbox": J.number_list(J.field(item, "bbox_xyxy")), "identity": identity,
    }


def detection_records(envelope: DataFrame) -> DataFrame:
    """Types every detections-topic record and names the first failed check in `error`.

    Checks, in order: JSON object; the four required keys; detections is a
    list; non-empty video_uuid; a non-empty key equal to the video_uuid.
    `objects` holds the typed object items of passing rows, `detections` the
    raw list (array of variants) for jobs that explode it.
    """
    p = parsed(envelope)
    v = F.col("_v")
    typed = p.select(
        "topic", "partition", "offset", "timestamp", "key", "value", "_obj", "_unread", FENCE,
        F.when(F.col("_obj"), J.as_text(J.field(v, "video_uuid"))).alias("video_uuid"),
        J.as_text(J.field(v, "video_name")).alias("video_name"),
        J.as_integral(J.field(v, "sampled_frame_id")).alias("sampled_frame_id"),
        J.as_text(J.field(v, "sampled_frame_id")).alias("sampled_frame_text"),
        J.as_integral(J.field(v, "original_frame_id")).alias("original_frame_id"),
        J.as_integral(J.field(v, "timestamp_ms")).alias("timestamp_ms"),
        J.missing_keys(v, DETECTION_KEYS).alias("_missing"),
        J.as_list(J.field(v, "detections")).alias("_detections"),
    )
    bad, mismatch = _uuid_checks(F.col("video_uuid"))
    error = (F.when(~F.col("_obj"), F.col("_unread"))
             .when(F.size("_missing") > 0,
                   _missing_message("Missing required fields in detection message: ", F.col("_missing")))
             .when(F.col("_detections").isNull(), F.lit(NOT_A_LIST))
             .when(bad, F.lit(BAD_UUID))
             .when(mismatch, F.lit(KEY_MISMATCH)))
    out = typed.withColumn("error", error)
    ok = F.col("error").isNull()
    return (out
            .withColumn("items", F.when(ok, F.size("_detections")))
            .withColumn("objects", F.when(ok, object_items(F.col("_detections"), F.col("video_uuid"))))
            .withColumn("detections", F.when(ok, F.col("_detections")))
            .drop("_obj", "_unread", "_missing", "_detections"))


def passing_detections(envelope: DataFrame) -> DataFrame:
    """Typed detection events that pass every check, with typed object items."""
    return fenced(detection_records(envelope), F.col("error").isNull())


def validate_frames(envelope: DataFrame) -> DataFrame:
    """Frame-shape check of every JSON-object record of the frames topic."""
    p = fenced(parsed(envelope), F.col("_obj"))
    v = F.col("_v")
    missing = J.missing_keys(v, FRAME_KEYS)
    event_type = J.as_string(J.field(v, "event_type"))
    fmt = J.as_string(J.field(v, "image_format"))
    error = (F.when(F.size(missing) > 0, _missing_message("Missing required fields: ", missing))
             .when(~F.coalesce(event_type == "frame", F.lit(False)), F.lit("Expected event_type=frame"))
             .when(~F.coalesce(fmt == "jpeg", F.lit(False)), F.lit(ONLY_JPEG)))
    return p.select("topic", "partition", "offset", error.alias("error"))


def validate_eos(envelope: DataFrame) -> DataFrame:
    """End-of-stream-shape check of every JSON-object record of the frames topic."""
    p = fenced(parsed(envelope), F.col("_obj"))
    v = F.col("_v")
    missing = J.missing_keys(v, EOS_KEYS)
    event_type = J.as_string(J.field(v, "event_type"))
    error = (F.when(F.size(missing) > 0, _missing_message("Missing required fields: ", missing))
             .when(~F.coalesce(event_type == "end_of_stream", F.lit(False)),
                   F.lit("Expected event_type=end_of_stream")))
    return p.select("topic", "partition", "offset", error.alias("error"))


def validate_detections(envelope: DataFrame) -> DataFrame:
    """Detection-event-shape check of every JSON-object record of the detections topic."""
    p = fenced(parsed(envelope), F.col("_obj"))
    v = F.col("_v")
    missing = J.missing_keys(v, DETECTION_KEYS)
    error = (F.when(F.size(missing) > 0,
                    _missing_message("Missing required fields in detection message: ", missing))
             .when(J.as_list(J.field(v, "detections")).isNull(), F.lit(NOT_A_LIST)))
    return p.select("topic", "partition", "offset", error.alias("error"))


def check_keys(envelope: DataFrame) -> DataFrame:
    """Per JSON-object record: key text, video_uuid, and 'bad video_uuid' / 'key mismatch'."""
    p = fenced(parsed(envelope), F.col("_obj"))
    uuid = J.as_text(J.field(F.col("_v"), "video_uuid"))
    keyed = p.select("topic", "partition", "offset", J.key_text("key").alias("key_text"),
                     uuid.alias("video_uuid"), "key")
    bad, mismatch = _uuid_checks(F.col("video_uuid"))
    return keyed.select("topic", "partition", "offset", "key_text", "video_uuid",
                        F.when(bad, F.lit(BAD_UUID)).when(mismatch, F.lit(KEY_MISMATCH)).alias("error"))


def route_events(frames_envelope: DataFrame, detections_envelope: DataFrame) -> DataFrame:
    """Handler of each JSON-object record: 'frames', 'eos', 'detections', or null (skipped)."""
    f = fenced(parsed(frames_envelope), F.col("_obj"))
    event_type = J.as_string(J.field(F.col("_v"), "event_type"))
    frames = f.select("topic", "partition", "offset",
                      F.when(event_type == "frame", F.lit("frames"))
                      .when(event_type == "end_of_stream", F.lit("eos")).alias("route"))
    d = fenced(parsed(detections_envelope), F.col("_obj"))
    dets = d.select("topic", "partition", "offset", F.lit("detections").alias("route"))
    return frames.unionByName(dets)
