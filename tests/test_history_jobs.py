"""Browser-history jobs against plain-Python oracles and the documented examples."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from streamtally.operators import history as H
from streamtally.plans import history

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _norm(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_long_quoted_fields(spark):
    title = 'a, ""b"" ' * 100_000
    lines = spark.createDataFrame([("f", 1, "url,title"), ("f", 2, f'example.com,"{title}"'), ("f", 3, 'example.org,"x""')],
                                  "file_path string, line_no long, line string")
    got = {r.url: r.title for r in H.history_csv_scan(lines).collect()}
    assert got["example.com"] == title.replace('""', '"').strip() and set(got) == {"example.com", "example.org"}


def test_scope_active_run_example(spark):
    rows = [(0, "visit", "x"), (1, "run_started", "a"), (2, "visit", "a"), (3, "visit", "b"),
            (4, "end_of_stream", "b"), (5, "visit", "a"), (6, "end_of_stream", "a"), (7, "visit", "a")]
    df = spark.createDataFrame([("t", 0, o, e, r, "com") for o, e, r in rows],
                               "topic string, partition int, offset bigint, event_type string, run_id string, "
                               "root_domain string")
    got = sorted((r["offset"], r["segment"]) for r in H.scope_active_run(df).collect())
    assert got == [(0, None), (2, 1), (5, 1)]


def test_number_visits_ignores_split(spark, base):
    a = _norm(tuple(r) for r in history.number_visits(spark, base).collect())
    lines = spark.read.parquet(os.path.join(base, "history_lines.parquet")).repartition(7)
    b = _norm(tuple(r) for r in H.number_visits(lines).collect())
    assert a == b


def test_recent_visits_and_export(spark, base):
    joined = history.visit_urls(spark, base).collect()
    by_snap = defaultdict(list)
    for r in joined:
        by_snap[r["snapshot"]].append(r)
    want = []
    for s, rs in by_snap.items():
        rs.sort(key=lambda r: (-r["visit_time"], r["url"], (r["title"] is not None, r["title"] or ""), r["visit_id"]))
        want += [(s, i + 1, r["visit_id"]) for i, r in enumerate(rs[:1000])]
    got = _norm((r["snapshot"], r["rank"], r["visit_id"]) for r in history.recent_visits(spark, base).collect())
    assert got == _norm(want)
    lines = history.history_db_export(spark, base).collect()
    assert all(r["line"] == "visit_time,title,url" for r in lines if r["line_no"] == 1)


def test_history_db_export_lines(spark, base):
    import csv
    import io
    from datetime import datetime, timedelta, timezone

    def browser_text(us):
        if not us:
            return ""
        t = datetime(1601, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=us)
        return t.isoformat()

    lines = history.history_db_export(spark, base).collect()
    ranked = history.recent_visits(spark, base).collect()
    want = {}
    for r in ranked:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([browser_text(r["visit_time"]), r["title"] or "", r["url"] or ""])
        want[(r["snapshot"], r["rank"] + 1)] = buf.getvalue()
    got = {(r["snapshot"], r["line_no"]): r["line"] for r in lines if r["line_no"] > 1}
    assert got == want


def test_assign_run_ids_are_stable_and_distinct(spark, base):
    lines = spark.read.parquet(os.path.join(base, "history_lines.parquet"))
    a = {r["file_path"]: r["run_id"] for r in H.assign_run_ids(lines, "token-a").collect()}
    again = {r["file_path"]: r["run_id"] for r in H.assign_run_ids(lines, "token-a").collect()}
    b = {r["file_path"]: r["run_id"] for r in H.assign_run_ids(lines, "token-b").collect()}
    assert a == again
    assert len(set(a.values())) == len(a)
    assert not set(a.values()) & set(b.values())


def test_topic_is_parsed_once_for_all_branches(spark, sf001):
    for job in (history.scope_active_run, history.segment_rankings, history.domain_snapshots):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" not in plan
