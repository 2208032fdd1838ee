"""Message-delivery lab: log cleaning, throughput and latency per run, run bookkeeping.

Every metric is one `groupBy("run_id")` with partial aggregation, so the
shuffle carries one partial row per (task, run) regardless of log volume.
Layouts and the run registry are small dimension tables joined by key.
Nanosecond times stay in 64-bit integers; differences are taken before any
division, and latency sums are accumulated as decimals so they cannot
overflow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.functions import text as T
from streamtally.operators.media import BATCH_BYTES
from streamtally.session import ship_package
from streamtally.sources.results import file_system

_INT_TEXT = r"^-?[0-9]+\z"


def run_id_from_path(path: Column | str) -> Column:
    """The path element after 'runs/' in a log file path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(c, r"(?:^|/)runs/([^/]+)", 1), F.lit(""))


def last_path_element(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def parse_long(text: Column | str) -> Column:
    """Optional '-' and decimal digits fitting in 64 bits, as bigint; anything else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.regexp_like(c, F.lit(_INT_TEXT)), c.try_cast("bigint"))


def consumer_log_scan(logs: DataFrame) -> DataFrame:
    """Bag union of all consumer logs tagged with run id and file name; values unchanged."""
    return logs.select(run_id_from_path("source_file").alias("run_id"),
                       last_path_element("source_file").alias("consumer_file"),
                       "consumer_id", "topic", "partition", "offset", "row_id", "send_ts_ns",
                       "process_end_ns", "payload_bytes")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fails when df has no rows (checked with a one-row probe), else returns it unchanged."""
    if df.limit(1).count() == 0:
        raise ValueError(f"no {what} found")
    return df


def clean_logs(logs: DataFrame) -> DataFrame:
    """Consumer-log rows with integer send time, end time and bytes; rows failing any are dropped."""
    send, end, size = parse_long("send_ts_ns"), parse_long("process_end_ns"), parse_long("payload_bytes")
    return (logs.select(run_id_from_path("source_file").alias("run_id"), "source_file", "consumer_id", "topic",
                        "partition", "offset", "row_id", send.alias("send_ts_ns"),
                        parse_long("process_start_ns").alias("process_start_ns"),
                        end.alias("process_end_ns"), size.alias("payload_bytes"))
            .filter(F.col("send_ts_ns").isNotNull() & F.col("process_end_ns").isNotNull()
                    & F.col("payload_bytes").isNotNull()))


def throughput_metrics(clean: DataFrame, *least: str) -> DataFrame:
    """Per run: messages, bytes, time span, Mbps, maximum and mean latency; then the smallest value of each column in `least`."""
    latency_ns = F.col("process_end_ns") - F.col("send_ts_ns")
    agg = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("payload_bytes").cast("bigint").alias("total_bytes"),
        F.min("send_ts_ns").alias("start_send_ts_ns"),
        F.max("process_end_ns").alias("end_process_ts_ns"),
        F.max(latency_ns).alias("_max_latency_ns"),
        F.avg(latency_ns.cast("decimal(38,0)")).alias("_avg_latency_ns"),
        *[F.min(c).alias(c) for c in least],
    )
    duration = F.greatest((F.col("end_process_ts_ns") - F.col("start_send_ts_ns")) / F.lit(1e9), F.lit(1e-9))
    return agg.select(
        "run_id", "messages", "total_bytes", "start_send_ts_ns", "end_process_ts_ns",
        duration.alias("duration_seconds"),
        (F.col("total_bytes") * F.lit(8) / (duration * F.lit(1e6))).alias("throughput_mbps"),
        (F.col("_max_latency_ns") / F.lit(1e9)).alias("max_latency_seconds"),
        (F.col("_avg_latency_ns").cast("double") / F.lit(1e9)).alias("avg_latency_seconds"), *least,
    )


def _layout_columns(layouts: DataFrame) -> DataFrame:
    return layouts.select(F.col("name").alias("experiment_name"), "producers", "consumers", "partitions",
                          F.coalesce("replicas", F.lit(1)).cast("int").alias("replicas"))


def experiment_summary(clean: DataFrame, runs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per run with clean rows: metrics beside its experiment layout and topic."""
    named = runs.select("run_id", "experiment_name")
    return (throughput_metrics(clean, "topic").join(named, "run_id", "left")
            .join(_layout_columns(layouts), "experiment_name", "left")
            .select("run_id", "experiment_name", "topic", "producers", "consumers", "partitions", "replicas",
                    "messages", "total_bytes", "start_send_ts_ns", "end_process_ts_ns", "duration_seconds",
                    "throughput_mbps", "max_latency_seconds", "avg_latency_seconds"))


def experiment_labels(runs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per run of a known layout: 'P#-C#-T#-R#' label and the run's topic name."""
    stamp = T.utc_text(F.col("started_at"), "yyyyMMdd_HHmmss")
    lay = _layout_columns(layouts)
    return runs.join(lay, "experiment_name", "inner").select(
        "run_id",
        F.format_string("P%d-C%d-T%d-R%d", "producers", "consumers", "partitions", "replicas").alias("label"),
        F.concat(F.lit("video-lab-"), F.translate("experiment_name", "_", "-"), F.lit("-"),
                 F.translate(stamp, "_", "-")).alias("topic"))


def throughput_report(clean: DataFrame, runs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Experiment summaries with their layout labels (null label for an unknown layout)."""
    labels = experiment_labels(runs, layouts).select("run_id", "label")
    return experiment_summary(clean, runs, layouts).join(labels, "run_id", "left").select(
        "run_id", "experiment_name", "topic", "label", "producers", "consumers", "partitions", "replicas",
        "messages", "total_bytes", "start_send_ts_ns", "end_process_ts_ns", "duration_seconds",
        "throughput_mbps", "max_latency_seconds", "avg_latency_seconds")


def runs_without_clean_rows(logs: DataFrame, clean: DataFrame) -> DataFrame:
    """Runs that have log rows but none that survive cleaning, with the reason."""
    all_runs = logs.select(run_id_from_path("source_file").alias("run_id")).distinct()
    return (all_runs.join(clean.select("run_id").distinct(), "run_id", "left_anti")
            .select("run_id", F.lit("no usable consumer-log rows").alias("error")))


SUMMARY_SCHEMA = ("run_id string, experiment_name string, topic string, producers int, consumers int, partitions int, "
                  "replicas int, messages bigint, total_bytes bigint, duration_seconds double, throughput_mbps double, "
                  "max_latency_seconds double, avg_latency_seconds double")


def append_summary(rows: DataFrame, table: str) -> DataFrame:
    """Adds rows to the summary table in place, by column name, and returns the whole table.

    Nothing in the table changes and repeats are kept; columns that some rows lack are null there.
    """
    known = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    rows.select(*[c for c in known if c in rows.columns]).write.mode("append").parquet(table)
    return rows.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(table)


def run_completion(runs: DataFrame, layouts: DataFrame, manifest: DataFrame, logs: DataFrame) -> DataFrame:
    """Per run: target, processed, completion, consumer parallelism and expected seconds."""
    sizes = manifest.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("dataset_rows"))
    handled = (logs.select(run_id_from_path("source_file").alias("run_id"))
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("processed")))
    lay = _layout_columns(layouts)
    j = (runs.join(sizes, "dataset_id", "left").join(handled, "run_id", "left")
         .join(lay, "experiment_name", "left"))
    rows = F.coalesce("dataset_rows", F.lit(0)).cast("bigint")
    req = F.col("requested_messages").cast("bigint")
    target = F.when(req.isNotNull() & (req > 0), F.least(req, rows)).otherwise(rows)
    parallel = F.when(F.col("consumers").isNotNull(),
                      F.greatest(F.lit(1), F.least("consumers", "partitions"))).cast("int")
    return j.select(
        "run_id", rows.alias("dataset_rows"), target.cast("bigint").alias("target"),
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        parallel.alias("parallelism"), "service_seconds").select(
        "run_id", "dataset_rows", "target", "processed", (F.col("processed") >= F.col("target")).alias("complete"),
        "parallelism",
        (F.col("target") * F.col("service_seconds") / F.col("parallelism")).alias("expected_seconds"))


def balanced_shards(completion: DataFrame, runs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Contiguous producer shards of each run's target rows; the first total mod n are one longer."""
    lay = _layout_columns(layouts)
    j = (completion.select("run_id", "target").join(runs.select("run_id", "experiment_name"), "run_id")
         .join(lay.select("experiment_name", "producers"), "experiment_name", "inner")
         .filter(F.col("producers") > 0))
    base = F.floor(F.col("target") / F.col("producers"))
    extra = F.pmod(F.col("target"), F.col("producers"))
    shards = j.select("run_id", "target", base.alias("base"), extra.alias("extra"),
                      F.explode(F.sequence(F.lit(0), F.col("producers") - 1)).alias("shard"))
    start = F.col("shard") * F.col("base") + F.least(F.col("shard"), F.col("extra"))
    size = F.col("base") + F.when(F.col("shard") < F.col("extra"), 1).otherwise(0)
    return shards.select("run_id", F.col("shard").cast("int").alias("shard"), start.cast("bigint").alias("start_row"),
                         (start + size).cast("bigint").alias("end_row"))


def manifest_range_scan(manifest: DataFrame, start: int = 0, end: int = -1) -> DataFrame:
    """Manifest rows with row_id in [start, end); a negative end has no upper bound."""
    cond = F.col("row_id") >= F.lit(start)
    if end >= 0:
        cond = cond & (F.col("row_id") < F.lit(end))
    return manifest.filter(cond).select("dataset_id", "row_id", "frame_number", "video_timestamp_ms",
                                        "frame_path", "frame_bytes")


def delivery_audit(producer_logs: DataFrame, consumer_logs: DataFrame) -> DataFrame:
    """Per run: sent, handled, lost, redelivered and unexpected messages (by row id)."""
    sent = (producer_logs.select(run_id_from_path("source_file").alias("run_id"), "row_id").distinct()
            .withColumn("_sent", F.lit(True)))
    handled = (consumer_logs.select(run_id_from_path("source_file").alias("run_id"), "row_id")
               .groupBy("run_id", "row_id").agg(F.count(F.lit(1)).alias("_handled")))
    j = sent.join(handled, ["run_id", "row_id"], "full_outer")
    return j.groupBy("run_id").agg(
        F.count_if(F.col("_sent").isNotNull()).alias("sent"),
        F.coalesce(F.sum("_handled"), F.lit(0)).cast("bigint").alias("handled"),
        F.count_if(F.col("_sent").isNotNull() & F.col("_handled").isNull()).alias("lost"),
        F.count_if(F.col("_handled") >= 2).alias("redelivered"),
        F.count_if(F.col("_sent").isNull() & F.col("_handled").isNotNull()).alias("unexpected"))


def consumer_backlog(producer_logs: DataFrame, consumer_logs: DataFrame) -> DataFrame:
    """Per run and second since its first message: messages sent, handled and still waiting, and the longest delay.

    A message counts once, from its first sending to its first handling. Only
    seconds in which something happened are kept, so the running sums are small.
    """
    of = lambda logs, time: logs.select(run_id_from_path("source_file").alias("run_id"), "row_id", time.alias("at"))
    sent = of(producer_logs, F.col("send_ts_ns")).groupBy("run_id", "row_id").agg(F.min("at").alias("sent"))
    done = of(consumer_logs, parse_long("process_end_ns")).filter("at IS NOT NULL").groupBy("run_id", "row_id").agg(F.min("at").alias("done"))
    start = sent.groupBy("run_id").agg(F.min("sent").alias("start"))
    second = lambda at: F.expr(f"({at} - start) DIV 1000000000").alias("second")
    one, none = F.lit(1).alias("sent"), F.lit(0).alias("sent")
    messages = sent.join(done, ["run_id", "row_id"], "left").join(start, "run_id").withColumn(
        "done", F.when(F.col("done").isNotNull(), F.greatest("done", "sent")))
    no_delay = F.lit(None).cast("bigint").alias("delay")
    happened = messages.select("run_id", second("sent"), one, F.lit(0).alias("done"), no_delay).union(
        messages.filter("done IS NOT NULL").select("run_id", second("done"), none, F.lit(1), F.col("done") - F.col("sent")))
    seconds = happened.groupBy("run_id", "second").agg(F.sum("sent").alias("sent"), F.sum("done").alias("done"), F.max("delay").alias("delay"))
    waiting = F.sum(F.col("sent") - F.col("done")).over(Window.partitionBy("run_id").orderBy("second"))
    return seconds.select("run_id", "second", "sent", "done", waiting.alias("waiting"), (F.col("delay") / F.lit(1e9)).alias("max_delay_seconds"))


def layout_comparison(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Per layout and service time, over all runs: throughput, latency, and speed-up over a single consumer.

    report: rows of throughput_report; those of unknown layouts are left out.
    """
    known = report.filter(F.col("label").isNotNull()).join(runs.select("run_id", "service_seconds"), "run_id")
    single = known.filter("producers = 1 AND consumers = 1 AND partitions = 1").groupBy("service_seconds").agg(
        F.avg("throughput_mbps").alias("baseline"))
    layouts = known.groupBy("experiment_name", "service_seconds").agg(
        F.first("label").alias("label"), F.greatest(F.lit(1), F.least(F.first("consumers"), F.first("partitions"))).cast("int").alias("parallelism"),
        F.count(F.lit(1)).alias("runs"), F.avg("throughput_mbps").alias("avg_throughput_mbps"), F.max("max_latency_seconds").alias("max_latency_seconds"))
    speedup = F.col("avg_throughput_mbps") / F.nullif("baseline", F.lit(0.0))
    return layouts.join(single, "service_seconds", "left").select(
        "experiment_name", "service_seconds", "label", "parallelism", "runs", "avg_throughput_mbps", "max_latency_seconds",
        speedup.alias("speedup"), (speedup / F.col("parallelism")).alias("efficiency"))


def attach_payloads(manifest: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Each manifest row with the bytes of the file its frame_path names (relative to root) and their length.

    `files` is a binaryFile listing of root; rows are joined by relative path,
    and a manifest row whose file is missing fails the job with its path. Only
    paths are joined: the tasks that return the images read them, a few
    megabytes at a time, so no image crosses a shuffle.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    prefix = re.sub("^file:/*", "/", root).rstrip("/") + "/"
    full = F.regexp_replace(F.col("path"), "^file:/*", "/")
    listed = files.select(F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).alias("frame_path"), "path")
    path = F.when(F.col("path").isNull(), F.raise_error(F.concat(F.lit("missing frame file: "), F.col("frame_path")))).otherwise(F.col("path"))
    # joined paths are small, and would all go to one task if Spark dealt them by size
    named = manifest.join(listed, "frame_path", "left").select(
        "dataset_id", "row_id", "frame_number", "video_timestamp_ms", "frame_path", "frame_bytes", path.alias("path")) \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, images, size = 0, [], 0
            for end, file_path in enumerate(batch["path"].to_pylist(), 1):
                system, place = file_system(file_path)
                with system.open_input_stream(place) as file:
                    images.append(file.read())
                size += len(images[-1])
                if size > BATCH_BYTES or end == batch.num_rows:
                    rows = batch.slice(start, end - start)
                    yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(images, pa.binary())], [*rows.schema.names[:-1], "image"])
                    start, images, size = end, [], 0

    schema = StructType(named.schema.fields[:-1]).add("image", "binary")
    return named.mapInArrow(run, schema).withColumn("image_bytes", F.octet_length("image").cast("bigint"))


def write_reports(summary: DataFrame, out_dir: str) -> DataFrame:
    """Writes one JSON report per run, the file out_dir/run_id=<id>/report.json; a later report of a run is written in its place."""
    ship_package(summary.sparkSession)
    rest = [c for c in summary.columns if c != "run_id"]
    reports = summary.select("run_id", F.to_json(F.struct(*rest), {"ignoreNullFields": "false"}).alias("report"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(out_dir)
        for batch in batches:
            for run_id, report in zip(batch["run_id"], batch["report"]):
                folder = f"{root}/run_id={quote(run_id, safe=' ')}"
                files.create_dir(folder)
                with files.open_output_stream(f"{folder}/report.json") as file:
                    file.write(f"{report}\n".encode())
            yield batch[["run_id"]]

    reports.mapInPandas(write, "run_id string").count()
    return summary.select("run_id", F.concat(F.lit("run_id="), F.col("run_id")).alias("path"))


def read_reports(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The reports of all runs, as rows of the given schema."""
    return spark.read.schema(schema).json(out_dir).select(*schema.names)


# Reference SQL (DuckDB) stating what the lab jobs return, over the raw tables by name.
_CLEAN_CTE = """
WITH c AS (
  SELECT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, source_file, consumer_id, topic,
         "partition", "offset", row_id,
         CASE WHEN regexp_full_match(send_ts_ns, '-?[0-9]+') THEN TRY_CAST(send_ts_ns AS BIGINT) END AS send_ts_ns,
         CASE WHEN regexp_full_match(process_start_ns, '-?[0-9]+')
              THEN TRY_CAST(process_start_ns AS BIGINT) END AS process_start_ns,
         CASE WHEN regexp_full_match(process_end_ns, '-?[0-9]+')
              THEN TRY_CAST(process_end_ns AS BIGINT) END AS process_end_ns,
         CASE WHEN regexp_full_match(payload_bytes, '-?[0-9]+')
              THEN TRY_CAST(payload_bytes AS BIGINT) END AS payload_bytes
  FROM consumer_logs),
clean AS (SELECT * FROM c WHERE send_ts_ns IS NOT NULL AND process_end_ns IS NOT NULL AND payload_bytes IS NOT NULL)
"""

CLEAN_LOGS_SQL = _CLEAN_CTE + """
SELECT run_id, source_file, consumer_id, topic, "partition", "offset", row_id, send_ts_ns, process_start_ns,
       process_end_ns, payload_bytes FROM clean
"""

THROUGHPUT_METRICS_SQL = _CLEAN_CTE + """
SELECT run_id, count(*) AS messages, CAST(sum(payload_bytes) AS BIGINT) AS total_bytes,
       min(send_ts_ns) AS start_send_ts_ns, max(process_end_ns) AS end_process_ts_ns,
       greatest((max(process_end_ns) - min(send_ts_ns)) / 1e9, 1e-9) AS duration_seconds,
       sum(payload_bytes) * 8 / (greatest((max(process_end_ns) - min(send_ts_ns)) / 1e9, 1e-9) * 1e6)
         AS throughput_mbps,
       max((process_end_ns - send_ts_ns) / 1e9) AS max_latency_seconds,
       avg(CAST(process_end_ns - send_ts_ns AS HUGEINT)) / 1e9 AS avg_latency_seconds
FROM clean GROUP BY run_id
"""

DELIVERY_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, row_id
           FROM producer_logs),
     h AS (SELECT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, row_id, count(*) AS n
           FROM consumer_logs GROUP BY 1, 2),
     j AS (SELECT coalesce(p.run_id, h.run_id) AS run_id, p.row_id AS sent_id, h.n
           FROM p FULL OUTER JOIN h ON p.run_id = h.run_id AND p.row_id = h.row_id)
SELECT run_id, count(sent_id) AS sent, CAST(coalesce(sum(n), 0) AS BIGINT) AS handled,
       count(*) FILTER (WHERE sent_id IS NOT NULL AND n IS NULL) AS lost,
       count(*) FILTER (WHERE n >= 2) AS redelivered,
       count(*) FILTER (WHERE sent_id IS NULL AND n IS NOT NULL) AS unexpected
FROM j GROUP BY run_id
"""

RUN_COMPLETION_SQL = """
WITH sizes AS (SELECT dataset_id, count(*) AS dataset_rows FROM frame_manifest GROUP BY dataset_id),
     handled AS (SELECT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, count(*) AS processed
                 FROM consumer_logs GROUP BY 1),
     j AS (SELECT r.run_id, coalesce(s.dataset_rows, 0) AS dataset_rows,
                  CASE WHEN r.requested_messages > 0
                       THEN least(CAST(r.requested_messages AS BIGINT), coalesce(s.dataset_rows, 0))
                       ELSE coalesce(s.dataset_rows, 0) END AS target,
                  coalesce(h.processed, 0) AS processed,
                  CASE WHEN l.name IS NOT NULL THEN greatest(1, least(l.consumers, l.partitions)) END AS parallelism,
                  r.service_seconds
           FROM lab_runs r LEFT JOIN sizes s ON r.dataset_id = s.dataset_id
           LEFT JOIN handled h ON r.run_id = h.run_id LEFT JOIN lab_layouts l ON l.name = r.experiment_name)
SELECT run_id, dataset_rows, target, processed, processed >= target AS complete, parallelism,
       target * service_seconds / parallelism AS expected_seconds FROM j
"""

MANIFEST_RANGE_SCAN_SQL = """
SELECT dataset_id, row_id, frame_number, video_timestamp_ms, frame_path, frame_bytes
FROM frame_manifest WHERE row_id >= 0
"""

EXPERIMENT_LABELS_SQL = """
SELECT r.run_id,
       format('P{}-C{}-T{}-R{}', l.producers, l.consumers, l.partitions, CAST(coalesce(l.replicas, 1) AS INTEGER))
         AS label,
       'video-lab-' || replace(r.experiment_name, '_', '-') || '-'
         || replace(strftime(timezone('UTC', r.started_at), '%Y%m%d_%H%M%S'), '_', '-') AS topic
FROM lab_runs r JOIN lab_layouts l ON l.name = r.experiment_name
"""

BALANCED_SHARDS_SQL = """
WITH comp AS (""" + RUN_COMPLETION_SQL + """),
j AS (SELECT c.run_id, c.target, l.producers FROM comp c JOIN lab_runs r ON r.run_id = c.run_id
      JOIN lab_layouts l ON l.name = r.experiment_name WHERE l.producers > 0),
s AS (SELECT run_id, target, producers, unnest(range(producers)) AS shard FROM j)
SELECT run_id, CAST(shard AS INTEGER) AS shard,
       shard * (target // producers) + least(shard, target % producers) AS start_row,
       shard * (target // producers) + least(shard, target % producers) + (target // producers)
         + CASE WHEN shard < target % producers THEN 1 ELSE 0 END AS end_row
FROM s
"""

EXPERIMENT_SUMMARY_SQL = _CLEAN_CTE + """,
m AS (SELECT run_id, count(*) AS messages, CAST(sum(payload_bytes) AS BIGINT) AS total_bytes,
             min(send_ts_ns) AS start_send_ts_ns, max(process_end_ns) AS end_process_ts_ns,
             greatest((max(process_end_ns) - min(send_ts_ns)) / 1e9, 1e-9) AS duration_seconds,
             sum(payload_bytes) * 8 / (greatest((max(process_end_ns) - min(send_ts_ns)) / 1e9, 1e-9) * 1e6)
               AS throughput_mbps,
             max((process_end_ns - send_ts_ns) / 1e9) AS max_latency_seconds,
             avg(CAST(process_end_ns - send_ts_ns AS HUGEINT)) / 1e9 AS avg_latency_seconds,
             min(topic) AS topic
      FROM clean GROUP BY run_id)
SELECT m.run_id, r.experiment_name, m.topic, l.producers, l.consumers, l.partitions,
       CASE WHEN l.name IS NOT NULL THEN CAST(coalesce(l.replicas, 1) AS INTEGER) END AS replicas,
       m.messages, m.total_bytes, m.start_send_ts_ns, m.end_process_ts_ns, m.duration_seconds, m.throughput_mbps,
       m.max_latency_seconds, m.avg_latency_seconds
FROM m LEFT JOIN lab_runs r ON r.run_id = m.run_id LEFT JOIN lab_layouts l ON l.name = r.experiment_name
"""

THROUGHPUT_REPORT_SQL = """
WITH s AS (""" + EXPERIMENT_SUMMARY_SQL + """),
lb AS (""" + EXPERIMENT_LABELS_SQL + """)
SELECT s.run_id, s.experiment_name, s.topic, lb.label, s.producers, s.consumers, s.partitions, s.replicas,
       s.messages, s.total_bytes, s.start_send_ts_ns, s.end_process_ts_ns, s.duration_seconds, s.throughput_mbps,
       s.max_latency_seconds, s.avg_latency_seconds
FROM s LEFT JOIN lb ON lb.run_id = s.run_id
"""

CONSUMER_BACKLOG_SQL = """
WITH s AS (SELECT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, row_id, min(send_ts_ns) AS sent
           FROM producer_logs GROUP BY ALL),
d AS (SELECT regexp_extract(source_file, '(?:^|/)runs/([^/]+)', 1) AS run_id, row_id, min(TRY_CAST(process_end_ns AS BIGINT)) AS done
      FROM consumer_logs WHERE regexp_full_match(process_end_ns, '-?[0-9]+') GROUP BY ALL),
m AS (SELECT run_id, sent, greatest(done, sent) AS done, done IS NULL AS open, min(sent) OVER (PARTITION BY run_id) AS start
      FROM s LEFT JOIN d USING (run_id, row_id)),
e AS (SELECT run_id, (sent - start) // 1000000000 AS second, 1 AS sent, 0 AS done, NULL AS delay FROM m
      UNION ALL SELECT run_id, (done - start) // 1000000000, 0, 1, done - sent FROM m WHERE NOT open),
g AS (SELECT run_id, second, sum(sent) AS sent, sum(done) AS done, max(delay) / 1e9 AS delay FROM e GROUP BY ALL)
SELECT run_id, second, sent::BIGINT, done::BIGINT, (sum(sent - done) OVER (PARTITION BY run_id ORDER BY second))::BIGINT, delay FROM g
"""

LAYOUT_COMPARISON_SQL = """
WITH r AS (SELECT t.*, l.service_seconds FROM (""" + THROUGHPUT_REPORT_SQL + """) t JOIN lab_runs l USING (run_id) WHERE label IS NOT NULL),
b AS (SELECT service_seconds, avg(throughput_mbps) AS base FROM r
      WHERE producers = 1 AND consumers = 1 AND partitions = 1 GROUP BY ALL),
g AS (SELECT experiment_name, service_seconds, label, greatest(1, least(consumers, partitions)) AS parallelism, count(*) AS runs,
             avg(throughput_mbps) AS mbps, max(max_latency_seconds) AS latency FROM r GROUP BY ALL)
SELECT experiment_name, service_seconds, label, parallelism, runs, mbps, latency,
       mbps / nullif(base, 0), mbps / nullif(base, 0) / parallelism FROM g LEFT JOIN b USING (service_seconds)
"""
