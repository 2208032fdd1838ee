"""Column functions on small hand-made inputs, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.functions import text as T
from streamtally.functions import urls as U


def _one_col(spark, values, name="x", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_url_hostnames_cases(spark):
    # made-up URLs; the user name and password in the first one are invented for the test
    cases = {
        "https://User:p@WWW.Example.COM.:80/x": "www.example.com",
        "About:blank": "about",
        "http://192.0.2.1/": None,
        "http://[::1]:80/": None,
        "ftp://example.com": None,
        "https://.../": None,
        "example.com/?next=http://example.org": None,
        "https://999.1.1.1/": "999.1.1.1",
        "  shop.example.co.uk/a\t": "shop.example.co.uk",
        "localhost:8080": "localhost",
        "https://приклад.укр/": "приклад.укр",
        "": None,
        "mailto:x@example.org": "example.org",
        "chrome://settings": None,
        "https://my_host.example/": "my_host.example",
    }
    df = _one_col(spark, list(cases)).select("x", U.url_hostname("x").alias("h"))
    got = {r["x"]: r["h"] for r in df.collect()}
    assert got == cases


def test_root_domains_cases(spark):
    cases = {
        "shop.example.co.uk/a": "uk",
        "localhost:8080": "localhost",
        "https://приклад.укр/": "укр",
        "https://999.1.1.1/": "1",
        "HTTPS://WWW.EXAMPLE.COM": "com",
        "about:blank": None,
        "https://example.com./x": "com",
    }
    df = _one_col(spark, list(cases)).select("x", U.root_domain("x").alias("r"))
    assert {r["x"]: r["r"] for r in df.collect()} == cases


def test_normalize_urls_cases(spark):
    cases = {
        " example.com ": "https://example.com",
        " \texample.com ": "https://example.com",
        "": "",
        "   ": "",
        "About:blank": "https://About:blank",
        "about:blank": "about:blank",
        "mailto:x@example.org": "https://mailto:x@example.org",
        "file:///tmp/x": "file:///tmp/x",
        "http://a.b": "http://a.b",
    }
    df = _one_col(spark, list(cases)).select("x", U.normalize_url("x").alias("n"))
    assert {r["x"]: r["n"] for r in df.collect()} == cases


def test_browser_times(spark):
    df = _one_col(spark, [13350000000123456, 13350000000000000, 0, None], dtype="bigint")
    got = {r["x"]: r["t"] for r in df.select("x", T.browser_time_text("x").alias("t")).collect()}
    assert got[13350000000123456] == "2024-01-17T21:20:00.123456+00:00"
    assert got[13350000000000000] == "2024-01-17T21:20:00+00:00"
    assert got[0] == "" and got[None] == ""


def test_sequence_id_and_colors(spark):
    df = _one_col(spark, ["v1", "v1:person:1"])
    got = {r["x"]: r for r in df.select("x", T.sha256_prefix_id("x").alias("s"),
                                         *[c.alias(n) for c, n in zip(T.track_color("x"), "bgr")]).collect()}
    assert got["v1"]["s"] == 270148260391220810
    assert (got["v1:person:1"]["b"], got["v1:person:1"]["g"], got["v1:person:1"]["r"]) == (241, 123, 230)


def test_csv_record_quoting(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', "plain"), (None, "line\nbreak", "")], "a string, b string, c string")
    got = [r["l"] for r in df.select(T.csv_record("a", "b", "c").alias("l")).collect()]
    assert got == ['"a,b","say ""hi""",plain', ',"line\nbreak",']


def test_float32_rounding_matches_python(spark):
    import numpy as np

    values = [0.12345, 2.675, 0.5, 1.005, 123.455, 0.00005, 0.69275]
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    got = [r["r"] for r in df.select(T.float32_round(F.col("x"), 2).alias("r")).collect()]
    want = [round(float(np.float32(v)), 2) for v in values]
    assert got == want
