"""Browser-history jobs, each a function of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamtally.functions import text as T
from streamtally.functions import urls as U
from streamtally.operators import history as H
from streamtally.session import materialize
from streamtally.sources.csv_files import csv_records
from streamtally.sources.results import results_folder, saved
from streamtally.sources.tables import read_table
from streamtally.sources.topics import write_topic

DEFAULT_RUN_TOKEN = "ingest-1"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_lines")


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.enrich_visits(H.history_csv_scan(_lines(spark, base_dir)))


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.typed_history_events(read_table(spark, base_dir, "history_messages"))


def history_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.history_csv_scan(_lines(spark, base_dir))


def history_file_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.header_errors(_lines(spark, base_dir))


def number_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.number_visits(_lines(spark, base_dir))


def enrich_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _visits(spark, base_dir)


def domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.domain_counts(_visits(spark, base_dir))


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir)
    return H.run_totals(lines, H.enrich_visits(H.history_csv_scan(lines)))


def top_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.top_domains(H.domain_counts(_visits(spark, base_dir)), 5)


def leaderboard_text(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir)
    top = H.top_domains(H.domain_counts(H.enrich_visits(H.history_csv_scan(lines))), 5)
    return H.leaderboard_text(lines, top)


def global_top_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.global_top_domains(H.domain_counts(_visits(spark, base_dir)), 5)


def history_top_domains(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five most visited root domains of each file, with its totals.

    Writes the tables `ranking`, `totals` and `errors` (files without a URL column).
    """
    return _ranked_files(_lines(spark, base_dir), results_folder(spark, "top-domains", out_dir))


def _ranked_files(lines: DataFrame, folder: str) -> DataFrame:
    visits = materialize(H.enrich_visits(H.history_csv_scan(lines)).select("file_path", "root_domain", "countable"))
    totals = saved(H.run_totals(lines, visits), folder, "totals")
    saved(H.header_errors(lines), folder, "errors")
    return saved(H.history_top_domains(visits, totals, 5), folder, "ranking")


def csv_top_domains(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """What history_top_domains returns and writes, for the CSV files under path."""
    return _ranked_files(materialize(csv_records(spark, path)), results_folder(spark, "top-domains", out_dir))


def profile_report(visits: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The five most visited root domains of each browser profile, from all of its snapshots together.

    visits: rows of visit_urls. Each profile's history is written as a CSV file
    under `csv`; the ranking and the totals come from these files.
    """
    spark = visits.sparkSession
    folder = results_folder(spark, "profile-report", out_dir)
    merged = H.profile_visits(visits)
    H.write_csv_exports(H.export_lines(merged, merged), os.path.join(folder, "csv"))
    records = materialize(csv_records(spark, os.path.join(folder, "csv"), "snapshot"))
    return _ranked_files(records, folder).withColumnRenamed("file_path", "profile")


def assign_run_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.assign_run_ids(_lines(spark, base_dir), DEFAULT_RUN_TOKEN)


def history_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each file as a run of records: the table `records`, and as keyed messages in `topic`."""
    folder = results_folder(spark, "history-topic", out_dir)
    records = saved(H.history_publish(_lines(spark, base_dir), DEFAULT_RUN_TOKEN), folder, "records")
    write_topic(H.history_messages_to_topic(records), os.path.join(folder, "topic"), "browser.history.visits", partitions=1)
    return records


def scope_active_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.scope_active_run(_events(spark, base_dir)).select("offset", "segment", "run_id", "root_domain")


def domain_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.domain_snapshots(_events(spark, base_dir), every=25, n=5)


def reconcile_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.reconcile_runs(_events(spark, base_dir))


def segment_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.segment_rankings(_events(spark, base_dir), 5)


def _url_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_urls")


def normalize_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return _url_rows(spark, base_dir).select("snapshot", "id", "url", U.normalize_url("url").alias("normalized_url"))


def url_hostnames(spark: SparkSession, base_dir: str) -> DataFrame:
    return _url_rows(spark, base_dir).select("snapshot", "id", "url", U.url_hostname("url").alias("hostname"))


def root_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return _url_rows(spark, base_dir).select("snapshot", "id", "url", U.root_domain("url").alias("root_domain"))


def browser_times(spark: SparkSession, base_dir: str) -> DataFrame:
    v = read_table(spark, base_dir, "history_visits")
    return v.select("snapshot", "id", "visit_time", T.browser_time_text("visit_time").alias("visit_time_text"))


def visit_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.visit_urls(read_table(spark, base_dir, "history_visits"), _url_rows(spark, base_dir))


def recent_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.recent_visits(H.visit_urls(read_table(spark, base_dir, "history_visits"),
                                        _url_rows(spark, base_dir)), 1000)


def history_db_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recent visits of each snapshot as CSV: the table `lines`, and one file per snapshot under `csv`."""
    folder = results_folder(spark, "history-export", out_dir)
    lines = saved(H.history_db_export(read_table(spark, base_dir, "history_visits"), _url_rows(spark, base_dir), 1000),
                  folder, "lines")
    H.write_csv_exports(lines, os.path.join(folder, "csv"))
    return lines


def domain_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.domain_trends(H.profile_visits(visit_urls(spark, base_dir)))
