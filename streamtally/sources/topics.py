"""Topic sources and sinks in the envelope layout (key, value, topic, partition, offset, timestamp).

A topic is read either from a Kafka cluster (when the connector is on the
classpath) or from Parquet files holding the same columns. Publishing turns
typed rows into keyed UTF-8 JSON values with null fields kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import ordered
from streamtally.sources.tables import read_table, read_table_or_empty

#: Records that lie together in a stored topic of large values; readers hold that many at once.
LARGE_VALUES_TOGETHER = 16

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def topic_scan(spark: SparkSession, base_dir: str, tables: list[str], topics: list[str],
               start: str = "earliest") -> DataFrame:
    """Batch read of the named topics from their envelope tables.

    'earliest' returns every stored record; 'latest' returns nothing in a batch
    read (only records that arrive after a stream starts are 'latest').
    """
    frames = [read_table(spark, base_dir, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.filter(F.col("topic").isin(*topics))
    if start == "latest":
        out = out.limit(0)
    elif start != "earliest":
        raise ValueError("start must be 'earliest' or 'latest'")
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")


def kafka_stream(spark: SparkSession, bootstrap: str, topics: list[str], start: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of topics from Kafka in the envelope layout (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def envelope_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of envelope rows from a folder of Parquet files (new files are new records)."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def frame_messages(frames: DataFrame) -> DataFrame:
    """Typed frames as keyed JSON messages with exactly the 12 frame fields, nulls kept."""
    value = F.to_json(F.struct(
        F.lit("frame").alias("event_type"), "video_uuid", "video_name", "source_path", "sampled_frame_id",
        "original_frame_id", "timestamp_ms", F.col("fps").cast("double").alias("fps"), "width", "height",
        "image_format", "image_base64"), {"ignoreNullFields": "false"})
    return frames.select(F.encode("video_uuid", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                         "video_uuid", "sampled_frame_id")


def next_offsets(records: DataFrame) -> DataFrame:
    """topic, partition and next_offset of each partition that has records."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def newer_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """The records (also of a stream) that come after those counted in known, a table of next_offsets."""
    known = known.select("topic", "partition", "next_offset")
    return records.join(known, ["topic", "partition"], "left").where(
        F.col("offset") >= F.coalesce("next_offset", F.lit(0))).select(*records.columns)


def write_topic(messages: DataFrame, target: str, topic: str | Column, partitions: int | Column = 6, bootstrap: str | None = None,
                value: Column | None = None) -> None:
    """Publishes key/value messages in their order: to Kafka (with bootstrap), or as stored records under the folder target.

    Stored records have the envelope's columns and those of messages, and can
    be read like any topic. The key picks the partition (an empty one: the
    value), so records of one key keep their order. Offsets have no gaps and
    go on from those already there; one writer at a time may add to a folder.
    As columns, topic and partitions differ from message to message. A value
    given as a column is computed from the others when a record is written, so
    large values cross no shuffle; messages then all need keys.
    """
    if value is not None and bootstrap:
        messages = messages.withColumn("value", value)
    if bootstrap:
        messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
        return
    keyed = F.col("key") if value is not None else F.when(F.octet_length("key") > 0, F.col("key")).otherwise(F.col("value"))
    rest = [c for c in messages.columns if c not in ("topic", "partition", "offset", "timestamp")]
    placed = messages.select(*rest, F.lit(topic).alias("topic"), F.pmod(F.xxhash64(keyed), F.lit(partitions)).cast("int").alias("partition"),
                             F.current_timestamp().alias("timestamp"), F.monotonically_increasing_id().alias("_at"))
    # counted within each task's rows first, then over the tasks before
    counted = ordered.running(placed, ["topic", "partition"], ["_at"], F.shiftright("_at", 33), {"offset": ("sum", F.lit(1))}, inclusive=False)
    known = next_offsets(read_table_or_empty(messages.sparkSession, target, ENVELOPE_SCHEMA))
    records = counted.join(known, ["topic", "partition"], "left").withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0)))
    if value is not None:
        records = records.withColumn("value", value)
    writer = records.select(*[c.split()[0] for c in ENVELOPE_SCHEMA.split(", ")], *[c for c in rest if c not in ("key", "value")]).write.mode("append")
    if value is not None:
        writer = writer.option("parquet.block.row.count.limit", LARGE_VALUES_TOGETHER)
    writer.parquet(target)
