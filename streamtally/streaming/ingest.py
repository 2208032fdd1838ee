"""Loads the two video topics into typed tables, with failing records in quarantine.

Each topic is parsed once and stored as one table, partitioned by what became
of the record: `frame` and `end_of_stream`, or `detection`, for typed rows,
and `quarantine` for records that fail a check, with the reason and the
original value. Spark's file sink commits each micro-batch once, so a load
that stops goes on from its checkpoint with no row lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import ingest
from streamtally.streaming.runner import file_sink, run_to_end

QUARANTINE = "quarantine"
_RECORD = ["topic", "partition", "offset", "timestamp", "key", "video_uuid", "video_name", "sampled_frame_id",
           "original_frame_id", "timestamp_ms", "error"]


def _failed_value():
    return F.when(F.col("error").isNotNull(), F.col("value")).alias("value")


def frame_rows(envelope: DataFrame) -> DataFrame:
    """Typed frames (image kept as base64 text), end markers and failing records of the frames topic."""
    return ingest.frame_records(envelope).select(
        *_RECORD, "source_path", "last_sampled_frame_id", "last_original_frame_id", "fps", "width", "height",
        "image_format", F.when(F.col("error").isNull(), F.col("image_base64")).alias("image_base64"), _failed_value(),
        F.coalesce("record_type", F.lit(QUARANTINE)).alias("outcome"))


def detection_rows(envelope: DataFrame) -> DataFrame:
    """Typed detection events, whose list keeps the items that are objects, and failing records."""
    return ingest.detection_records(envelope).select(
        *_RECORD, "items", F.col("objects").alias("detections"), _failed_value(),
        F.when(F.col("error").isNull(), F.lit("detection")).otherwise(F.lit(QUARANTINE)).alias("outcome"))


def load(rows: DataFrame, state_dir: str, table: str, available_now: bool = True) -> None:
    """Adds the stream's new records to the table; state_dir remembers which it has."""
    run_to_end(file_sink(rows, table).partitionBy("outcome"), state_dir, available_now)


def loaded(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """The table that `load` wrote from rows of this layout."""
    return spark.read.schema(rows.schema).parquet(table)
