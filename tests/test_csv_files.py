"""CSV files read in byte ranges of every size give the records that a plain CSV reader finds."""

from __future__ import annotations

import csv
import random

import pytest

from streamtally.operators import history as H
from streamtally.plans import history
from streamtally.sources.csv_files import csv_records


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up history files whose fields hold commas, quotes and line breaks."""
    rng, root = random.Random(3), tmp_path_factory.mktemp("csv")
    piece = lambda: rng.choice(["", "a", ",", '"', "\n", "\n\n", "é, ", '"\n"', "\r\n"])
    for name, end, n in (("a.csv", "\n", 60), ("b c.csv", "\r\n", 25), ("only-header.csv", "\n", 0)):
        with open(root / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(["Title", "url", "time"])
            writer.writerows([f"t{i}" + "".join(piece() for _ in range(rng.randrange(6))), f"http://h{i}.x{i % 3}/", ""] for i in range(n))
    (root / "long.csv").write_text('url,title\nhttp://a.b/,"' + "long, \n" * 15_000 + '"\nhttp://c.d/,last', encoding="utf-8")
    return root


def test_records_for_every_range_size(spark, folder):
    expected = set()
    for path in folder.iterdir():
        with open(path, encoding="utf-8", newline="") as file:
            for i, row in enumerate(csv.DictReader(file), 1):
                expected.add((path.name.replace(" ", "%20"), i, row["url"], (row.get("Title") or row.get("title")).strip()))
    for size in ("64", "333", "5000", "128m"):
        if size in ("64", "333"):  # the long file would give thousands of tasks
            chosen = str(folder / "[abo]*.csv")
        else:
            chosen = str(folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            found = H.history_csv_scan(csv_records(spark, chosen)).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        found = {(r.file_path.rsplit("/", 1)[1], r.sequence, r.url, r.title) for r in found}
        assert found == {e for e in expected if chosen == str(folder) or e[0] != "long.csv"}


def test_ranking_of_files(spark, folder):
    ranked = {(r.file_path.rsplit("/", 1)[1], r["rank"]): (r.root_domain, r.visits, r.sent) for r in history.csv_top_domains(spark, str(folder)).collect()}
    assert ranked["a.csv", 1] == ("x0", 20, 60) and ranked["long.csv", 2] == ("d", 1, 2) and ("only-header.csv", 1) not in ranked


def test_profile_report(spark, tmp_path):
    urls = [(s, i, u, t) for s in ("ann@2026-01-01", "ann@2026-02-01", "b@c@1", "plain") for i, u, t in (
        (1, "http://a.com/", 'said "hi"\n, then'), (2, "http://b.org/", None), (3, "about:blank", ""))]
    visits = [("ann@2026-01-01", 1, 1, 5), ("ann@2026-01-01", 2, 2, 6), ("ann@2026-02-01", 2, 1, 7), ("ann@2026-02-01", 3, 3, 8),
              ("b@c@1", 1, 2, 5), ("b@c@1", 2, 9, 5), ("plain", 1, 3, 0)]
    joined = H.visit_urls(spark.createDataFrame(visits, "snapshot string, id long, url long, visit_time long"),
                          spark.createDataFrame(urls, "snapshot string, id long, url string, title string"))
    found = history.profile_report(joined, str(tmp_path / "out"))
    assert found.columns[:2] == ["profile", "rank"]
    assert sorted(map(tuple, found.collect())) == [("ann", 1, "com", 2, 3, 2, 1), ("b@c", 1, "org", 1, 1, 1, 0)]
    assert len(list((tmp_path / "out" / "csv").rglob("*.txt"))) == 3
