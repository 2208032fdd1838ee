"""Browser-history jobs: CSV lines to visits, domain rankings and run bookkeeping.

Input CSV files arrive as a table of text lines (file_path, line_no, line).
Each file's header row is resolved once into column positions, a small
per-file table joined back to the data lines. Visits are counted with
map-side partial aggregates per (file, domain); rankings are per-file top-n
with a bounded window group limit. Ordered scans (run scope, snapshot
cadence) use the skew-safe two-level running aggregates of `ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions import json_values as J
from streamtally.functions import text as T
from streamtally.functions import urls as U
from streamtally.operators import ordered
from streamtally.operators.ingest import fenced, parsed
from streamtally.session import materialize

# Header names tried for each role, in order, matched case-insensitively;
# failing that, the first header containing the role's token is used.
URL_HEADERS = ["url", "address", "location", "href"]
TITLE_HEADERS = ["title", "page_title", "page title", "name"]
TIME_HEADERS = ["visit_time", "visit time", "last_visit_time", "last visit time", "time", "date"]
ROLE_TOKENS = {"url": "url", "title": "title", "time": "time"}

NO_VISITS_TEXT = "No countable web visits received yet."
UNCOUNTABLE_KEY = "__uncountable__"
RUN_KEY = "__run__"
EOS_KEY = "__eos__"


# One comma-led CSV field: a quoted field (doubled quotes inside, anything after it up to the next
# comma; one never closed runs to the end) or an unquoted run of non-commas. Lines are matched with a
# comma prepended. Possessive repeats are loops, where others call themselves and overflow on long fields.
_CSV_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.substring(f, F.lit(2), F.length(f) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _csv_fields(line: Column) -> Column:
    """A CSV line (comma separated, '"' quoting with doubled quotes) as array<string>."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1), _unquote)


def _role_index(names: Column, candidates: list[str], token: str) -> Column:
    """1-based index of the header taking a role, or null."""
    picks = [F.nullif(F.array_position(names, F.lit(c)), F.lit(0)) for c in candidates]
    fuzzy = F.nullif(F.array_position(F.transform(names, lambda n: n.contains(token)), F.lit(True)), F.lit(0))
    return F.coalesce(*picks, fuzzy)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the 1-based positions of the url, title and time columns (url null: unusable file)."""
    header = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.regexp_replace("line", r"^\x{FEFF}", "").alias("line"))
    names = F.transform(_csv_fields(F.col("line")), lambda n: F.lower(U.strip_ws(F.coalesce(n, F.lit("")))))
    return header.select(
        "file_path",
        _role_index(names, URL_HEADERS, ROLE_TOKENS["url"]).alias("url_idx"),
        _role_index(names, TITLE_HEADERS, ROLE_TOKENS["title"]).alias("title_idx"),
        _role_index(names, TIME_HEADERS, ROLE_TOKENS["time"]).alias("time_idx"),
    )


def header_errors(lines: DataFrame) -> DataFrame:
    """Files whose header has no URL column, with the reason."""
    return (file_headers(lines).filter(F.col("url_idx").isNull())
            .select("file_path", F.lit("no URL column in CSV header").alias("error")))


def number_visits(lines: DataFrame) -> DataFrame:
    """Data lines of usable files numbered from 1 in line order (empty lines skipped)."""
    usable = file_headers(lines).filter(F.col("url_idx").isNotNull()).select("file_path")
    data = (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(usable, "file_path", "left_semi")
            .select("file_path", "line_no", F.lit(1).alias("_one")))
    numbered = ordered.running(data, ["file_path"], ["line_no"], ordered.offset_bucket("line_no"),
                               {"sequence": ("sum", "_one")})
    return numbered.select("file_path", "line_no", F.col("sequence").cast("bigint").alias("sequence"))


def history_csv_scan(lines: DataFrame) -> DataFrame:
    """Parsed visits per usable file: sequence, url, title, visit_time (trimmed, '' when absent)."""
    heads = file_headers(lines).filter(F.col("url_idx").isNotNull())
    data = (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(heads, "file_path", "inner")
            .select("file_path", "line_no", "url_idx", "title_idx", "time_idx",
                    _csv_fields(F.col("line")).alias("f"), F.lit(1).alias("_one")))

    def pick(idx: str) -> Column:
        return U.strip_ws(F.coalesce(F.when(F.col(idx).isNotNull(), F.try_element_at("f", F.col(idx).cast("int"))), F.lit("")))

    parsed = data.select("file_path", "line_no", "_one", pick("url_idx").alias("url"),
                         pick("title_idx").alias("title"), pick("time_idx").alias("visit_time"))
    numbered = ordered.running(parsed, ["file_path"], ["line_no"], ordered.offset_bucket("line_no"),
                               {"sequence": ("sum", "_one")})
    return numbered.select("file_path", F.col("sequence").cast("bigint").alias("sequence"),
                           "url", "title", "visit_time")


def enrich_visits(scanned: DataFrame) -> DataFrame:
    """Adds hostname, root_domain and countable to parsed visits; nothing is dropped."""
    return scanned.select("file_path", "sequence", "url", "title", "visit_time",
                          U.url_hostname("url").alias("hostname"),
                          U.root_domain("url").alias("root_domain")).withColumn(
        "countable", F.col("root_domain").isNotNull())


def domain_counts(visits: DataFrame) -> DataFrame:
    """Visits per (file, non-empty root domain); repeats count."""
    return (visits.filter(F.col("root_domain").isNotNull() & (F.col("root_domain") != ""))
            .groupBy("file_path", "root_domain").agg(F.count(F.lit(1)).alias("visits")))


def run_totals(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Per usable file: sent, countable, skipped (zeros for a file with no data rows)."""
    files = file_headers(lines).filter(F.col("url_idx").isNotNull()).select("file_path")
    counts = visits.groupBy("file_path").agg(F.count(F.lit(1)).alias("sent"),
                                             F.count_if("countable").alias("countable"))
    return (files.join(counts, "file_path", "left")
            .select("file_path", F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
                    F.coalesce("countable", F.lit(0)).cast("bigint").alias("countable"))
            .withColumn("skipped", F.col("sent") - F.col("countable")))


def rank_domains(counts: DataFrame, group: list[str], n: int = 5) -> DataFrame:
    """Top n domains per group by visits descending, then domain ascending (code point order)."""
    w = Window.partitionBy(*group).orderBy(F.desc("visits"), F.asc("root_domain"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def top_domains(counts: DataFrame, n: int = 5) -> DataFrame:
    return rank_domains(counts, ["file_path"], n).select("file_path", "rank", "root_domain", "visits")


def leaderboard_text(lines: DataFrame, top: DataFrame) -> DataFrame:
    """Per usable file: ranked lines padded to the widest domain shown, or a fixed notice."""
    files = file_headers(lines).filter(F.col("url_idx").isNotNull()).select("file_path")
    per_file = top.groupBy("file_path").agg(
        F.max(F.char_length("root_domain")).alias("width"),
        F.array_sort(F.collect_list(F.struct("rank", "root_domain", "visits"))).alias("rows"))
    text = F.array_join(F.transform("rows", lambda r: F.concat(
        r["rank"].cast("string"), F.lit(". "), F.rpad(r["root_domain"], F.col("width"), " "), F.lit(" "),
        r["visits"].cast("string"), F.lit(" visits"))), "\n")
    return (files.join(per_file, "file_path", "left")
            .select("file_path", F.when(F.col("rows").isNull(), F.lit(NO_VISITS_TEXT)).otherwise(text)
                    .alias("text")))


def global_top_domains(counts: DataFrame, n: int = 5) -> DataFrame:
    """Most visited root domains over all files, with the number of files visiting each.

    Per-(file, domain) counts are merged per domain (a two-level aggregate, so a
    dominant domain is pre-reduced per file); only the n best rows are ranked.
    """
    per_domain = counts.groupBy("root_domain").agg(F.sum("visits").cast("bigint").alias("visits"),
                                                   F.count(F.lit(1)).alias("files"))
    best = per_domain.orderBy(F.desc("visits"), F.asc("root_domain")).limit(n)
    w = Window.orderBy(F.desc("visits"), F.asc("root_domain"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "root_domain", "visits", "files")


def history_top_domains(visits: DataFrame, totals: DataFrame, n: int = 5) -> DataFrame:
    """Per file: top n countable root domains with the file's sent/countable/skipped totals."""
    return top_domains(domain_counts(visits), n).join(totals, "file_path", "inner").select(
        "file_path", "rank", "root_domain", "visits", "sent", "countable", "skipped")


def assign_run_ids(files: DataFrame, run_token: str) -> DataFrame:
    """One run identity per (ingestion token, file): reproducible, distinct across files and tokens."""
    return files.select("file_path").distinct().select(
        "file_path", T.uuid_from_hash(F.lit(run_token), F.col("file_path")).alias("run_id"))


def history_publish(lines: DataFrame, run_token: str) -> DataFrame:
    """Each usable file as a run: start marker, keyed visits in sequence order, end marker with totals."""
    visits = materialize(enrich_visits(history_csv_scan(lines)))
    totals = materialize(run_totals(lines, visits))
    runs = assign_run_ids(totals, run_token)
    null_s, null_l, null_b = (F.lit(None).cast(t) for t in ("string", "bigint", "boolean"))
    starts = totals.join(runs, "file_path").select(
        "file_path", F.lit(0).cast("bigint").alias("position"), F.lit(RUN_KEY).alias("key"),
        F.lit("run_started").alias("event_type"), "run_id", null_l.alias("sequence"), null_s.alias("url"),
        null_s.alias("title"), null_s.alias("visit_time"), null_s.alias("hostname"),
        null_s.alias("root_domain"), null_b.alias("countable"), null_l.alias("sent_count"),
        null_l.alias("countable_count"), null_l.alias("skipped_count"))
    body = visits.join(runs, "file_path").select(
        "file_path", F.col("sequence").alias("position"),
        F.coalesce("root_domain", F.lit(UNCOUNTABLE_KEY)).alias("key"), F.lit("visit").alias("event_type"),
        "run_id", "sequence", "url", "title", "visit_time", "hostname", "root_domain", "countable",
        null_l.alias("sent_count"), null_l.alias("countable_count"), null_l.alias("skipped_count"))
    ends = totals.join(runs, "file_path").select(
        "file_path", (F.col("sent") + 1).alias("position"), F.lit(EOS_KEY).alias("key"),
        F.lit("end_of_stream").alias("event_type"), "run_id", null_l.alias("sequence"), null_s.alias("url"),
        null_s.alias("title"), null_s.alias("visit_time"), null_s.alias("hostname"),
        null_s.alias("root_domain"), null_b.alias("countable"), F.col("sent").alias("sent_count"),
        F.col("countable").alias("countable_count"), F.col("skipped").alias("skipped_count"))
    return starts.unionByName(body).unionByName(ends)


def history_messages_to_topic(published: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """Keyed JSON messages of published runs, nulls kept, one partition per file in position order."""
    at = emitted_at if emitted_at is not None else F.date_format(F.current_timestamp(),
                                                                "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    value = F.when(F.col("event_type") == "visit", F.to_json(F.struct(
        "event_type", "run_id", "sequence", "url", "title", "visit_time", "hostname", "root_domain",
        "countable"), {"ignoreNullFields": "false"})).when(
        F.col("event_type") == "run_started", F.to_json(F.struct(
            "event_type", "run_id", F.col("file_path").alias("source_file"), at.alias("emitted_at")),
            {"ignoreNullFields": "false"})).otherwise(F.to_json(F.struct(
                "event_type", "run_id", F.col("file_path").alias("source_file"), "sent_count",
                "countable_count", "skipped_count", at.alias("emitted_at")), {"ignoreNullFields": "false"}))
    return (published.select("file_path", "position", F.encode("key", "UTF-8").alias("key"),
                             F.encode(value, "UTF-8").alias("value"))
            .repartition("file_path").sortWithinPartitions("file_path", "position"))


# ---- topic-side history jobs -------------------------------------------------

def typed_history_events(envelope: DataFrame) -> DataFrame:
    """JSON-object records of the history topic with event_type, run_id, root_domain and counts."""
    p = fenced(parsed(envelope.select("topic", "partition", "offset", "value")), F.col("_obj"))
    fv = F.col("_v")
    return p.select(
        "topic", "partition", "offset",
        J.as_string(J.field(fv, "event_type")).alias("event_type"),
        J.as_text(J.field(fv, "run_id")).alias("run_id"),
        J.as_string(J.field(fv, "root_domain")).alias("root_domain"),
        J.as_integral(J.field(fv, "sent_count")).alias("sent_count"),
        J.as_integral(J.field(fv, "countable_count")).alias("countable_count"),
        J.as_integral(J.field(fv, "skipped_count")).alias("skipped_count"),
    )


def _segments(events: DataFrame) -> DataFrame:
    """Each record with its segment (offset of the latest start at or before it) and active run.

    Several branches of the jobs below read this, so it is stored.
    """
    is_start = F.col("event_type") == "run_started"
    scanned = ordered.running(
        events, ["topic", "partition"], ["offset"], ordered.offset_bucket("offset"),
        {"_seg": ("max", F.when(is_start, F.struct(F.col("offset").alias("o"), F.col("run_id").alias("r"))))})
    return materialize(scanned.withColumn("segment", F.col("_seg.o")).withColumn("active_run", F.col("_seg.r"))
                       .drop("_seg"))


def _accepted_eos(seg: DataFrame) -> DataFrame:
    """Per segment: offset of its accepted end marker (first of the active run, or any if none)."""
    eos = F.col("event_type") == "end_of_stream"
    matches = F.col("active_run").isNull() | (F.col("run_id") == F.col("active_run"))
    return (seg.filter(eos & matches)
            .groupBy("topic", "partition", "segment").agg(F.min("offset").alias("eos_offset")))


def scope_active_run(events: DataFrame) -> DataFrame:
    """Visits of the latest started run of each segment, up to its accepted end marker.

    Returned with topic, partition, offset, segment, run_id, root_domain.
    """
    return _scoped_visits(_segments(events))


def _scoped_visits(seg: DataFrame) -> DataFrame:
    accepted = _accepted_eos(seg)
    visits = seg.filter(F.col("event_type") == "visit")
    joined = visits.alias("v").join(
        accepted.alias("a"),
        (F.col("v.topic") == F.col("a.topic")) & (F.col("v.partition") == F.col("a.partition"))
        & F.col("v.segment").eqNullSafe(F.col("a.segment")), "left")
    keep = F.col("v.active_run").isNull() | (F.col("v.run_id") == F.col("v.active_run"))
    before_end = F.col("a.eos_offset").isNull() | (F.col("v.offset") < F.col("a.eos_offset"))
    return joined.filter(keep & before_end).select(
        F.col("v.topic").alias("topic"), F.col("v.partition").alias("partition"),
        F.col("v.offset").alias("offset"), F.col("v.segment").alias("segment"),
        F.col("v.run_id").alias("run_id"), F.col("v.root_domain").alias("root_domain"))


def _accepted_end_markers(seg: DataFrame) -> DataFrame:
    """Accepted end markers: topic, partition, segment, eos_offset, run_id."""
    accepted = _accepted_eos(seg)
    markers = seg.filter(F.col("event_type") == "end_of_stream").select(
        "topic", "partition", F.col("offset").alias("eos_offset"), "run_id")
    return accepted.join(markers, ["topic", "partition", "eos_offset"], "inner")


def segment_rankings(events: DataFrame, n: int = 5) -> DataFrame:
    """Top n root domains of each accepted segment, keyed by the end marker's offset."""
    seg = _segments(events)
    kept = _scoped_visits(seg).filter(F.col("root_domain").isNotNull() & (F.col("root_domain") != ""))
    ends = _accepted_end_markers(seg)
    counts = (kept.groupBy("topic", "partition", "segment", "root_domain").agg(F.count(F.lit(1)).alias("visits")))
    closed = counts.alias("c").join(
        ends.alias("e"), (F.col("c.topic") == F.col("e.topic")) & (F.col("c.partition") == F.col("e.partition"))
        & F.col("c.segment").eqNullSafe(F.col("e.segment")), "inner").select(
        F.col("e.eos_offset").alias("eos_offset"), F.col("e.run_id").alias("run_id"),
        F.col("c.root_domain").alias("root_domain"), F.col("c.visits").alias("visits"))
    return rank_domains(closed, ["eos_offset"], n).select("eos_offset", "run_id", "rank", "root_domain", "visits")


def domain_snapshots(events: DataFrame, every: int = 25, n: int = 5) -> DataFrame:
    """Top n domains of each segment after every `every` kept visits (counts so far).

    Domains have rows only for the stretches of `every` visits in which they occur.
    """
    kept = scope_active_run(events).withColumn("_one", F.lit(1))
    if every <= 0:
        return kept.limit(0).select(F.col("segment"), F.lit(0).cast("bigint").alias("processed"),
                                    F.lit(0).alias("rank"), "root_domain", F.lit(0).cast("bigint").alias("visits"))
    seg_key = F.coalesce(F.col("segment"), F.lit(-1))
    kept = kept.withColumn("_seg", seg_key)
    numbered = ordered.running(kept, ["topic", "partition", "_seg"], ["offset"], ordered.offset_bucket("offset"),
                               {"processed": ("sum", "_one")})
    numbered = materialize(numbered.select("topic", "partition", "_seg", "segment", "root_domain", "processed",
                                           F.ceil(F.col("processed") / F.lit(every)).alias("checkpoint")))
    added = (numbered.filter(F.col("root_domain").isNotNull() & (F.col("root_domain") != ""))
             .groupBy("topic", "partition", "_seg", "segment", "root_domain", "checkpoint").agg(F.count(F.lit(1)).alias("added")))
    totals = ordered.running(added, ["topic", "partition", "_seg", "root_domain"], ["checkpoint"],
                             ordered.offset_bucket("checkpoint"), {"visits": ("sum", "added")})
    of = F.struct("topic", "partition", "segment").alias("of")
    asked = numbered.filter(F.col("processed") % every == 0).select(
        of, F.col("checkpoint").alias("step"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("total"))
    changes = totals.select(of, F.col("checkpoint").alias("step"), F.col("root_domain").alias("name"), F.col("visits").alias("total"))
    return ordered.running_top(materialize(changes.unionByName(asked)), n).select(
        "of.segment", (F.col("step") * every).cast("bigint").alias("processed"), "rank",
        F.col("name").alias("root_domain"), F.col("total").alias("visits"))


def reconcile_runs(events: DataFrame) -> DataFrame:
    """Per run with an end marker: producer totals from its last marker beside what arrived in its window."""
    events = materialize(events.select("event_type", "run_id", "offset", "root_domain", "sent_count", "countable_count", "skipped_count"))
    eos = (events.filter(F.col("event_type") == "end_of_stream")
           .groupBy("run_id").agg(F.max_by(F.struct("offset", "sent_count", "countable_count", "skipped_count"),
                                           F.col("offset")).alias("m")))
    markers = eos.select("run_id", F.col("m.offset").alias("eos_offset"),
                         F.col("m.sent_count").alias("producer_sent"),
                         F.col("m.countable_count").alias("producer_countable"),
                         F.col("m.skipped_count").alias("producer_skipped"))
    starts = events.filter(F.col("event_type") == "run_started").select("run_id", F.col("offset").alias("s"))
    lower = (markers.join(starts, "run_id", "left")
             .filter(F.col("s").isNull() | (F.col("s") < F.col("eos_offset")))
             .groupBy("run_id").agg(F.max("s").alias("start_offset")))
    bounds = markers.join(lower, "run_id", "left")
    visits = events.filter(F.col("event_type") == "visit").select("run_id", "offset", "root_domain")
    inside = (visits.join(bounds.select("run_id", "eos_offset", "start_offset"), "run_id", "inner")
              .filter((F.col("offset") < F.col("eos_offset")) &
                      (F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset")))))
    received = inside.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("root_domain").isNotNull() & (F.col("root_domain") != "")).alias("received_countable"))
    return (bounds.join(received, "run_id", "left")
            .select("run_id", "producer_sent", "producer_countable", "producer_skipped",
                    F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
                    F.coalesce("received_countable", F.lit(0)).cast("bigint").alias("received_countable"))
            .withColumn("received_skipped", F.col("received") - F.col("received_countable"))
            .withColumn("missing", F.col("producer_sent") - F.col("received")))


# ---- browser-profile snapshots -------------------------------------------------

def visit_urls(visits: DataFrame, url_rows: DataFrame) -> DataFrame:
    """Visits joined to their URL rows within the same snapshot (misses dropped)."""
    v = visits.select("snapshot", F.col("id").alias("visit_id"), "visit_time", F.col("url").alias("url_id"))
    u = url_rows.select("snapshot", F.col("id").alias("url_id"), "url", "title")
    return v.join(u, ["snapshot", "url_id"], "inner").select(
        "snapshot", "visit_id", "visit_time", "url_id", "url", "title")


def recent_visits(joined: DataFrame, limit: int = 1000) -> DataFrame:
    """Newest visits per snapshot (ties by url, title nulls first, visit id); limit 0 keeps all.

    With a limit, Spark keeps only the best `limit` rows per snapshot in each
    task before the shuffle (a window group limit). Without one, ranks are
    running counts over day-wide buckets of visit time, so one large
    snapshot is ranked by many tasks.
    """
    order = [F.desc("visit_time"), F.asc("url"), F.asc_nulls_first("title"), F.asc("visit_id")]
    if limit > 0:
        w = Window.partitionBy("snapshot").orderBy(*order)
        ranked = (joined.withColumn("rank", F.row_number().over(w).cast("bigint"))
                  .filter(F.col("rank") <= limit))
    else:
        day_us = 86_400_000_000
        bucket = F.floor(-F.col("visit_time") / F.lit(day_us))
        ranked = ordered.running(joined.withColumn("_one", F.lit(1)), ["snapshot"], order, bucket,
                                 {"rank": ("sum", "_one")}).withColumn("rank", F.col("rank").cast("bigint"))
    return ranked.select("snapshot", "rank", "visit_id", "visit_time", "title", "url")


def profile_visits(joined: DataFrame) -> DataFrame:
    """Visits of each browser profile (as `snapshot`) over all of its snapshots, which are named <profile>@<date>.

    A visit that several snapshots hold is taken from the one with the greatest name.
    """
    profile = F.regexp_replace("snapshot", r"@[^@]*\z", "").alias("profile")
    newest = joined.groupBy(profile, "visit_id").agg(
        F.max(F.struct("snapshot", "visit_time", "url_id", "url", "title")).alias("v"))
    return newest.select(F.col("profile").alias("snapshot"), "visit_id", "v.visit_time", "v.url_id", "v.url", "v.title")


def domain_trends(visits: DataFrame) -> DataFrame:
    """Per root domain and day: visits, profiles, and the visits of the week up to that day and of the week before.

    visits: rows of profile_visits. They are counted per day before the weeks are added up.
    """
    day = F.expr("CAST(visit_time DIV 86400000000 AS INT)")
    daily = visits.select("snapshot", U.root_domain("url").alias("root_domain"), "visit_time").filter(
        "root_domain != '' AND visit_time != 0").groupBy("root_domain", day.alias("day_no")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("snapshot").alias("profiles"))
    days = Window.partitionBy("root_domain").orderBy("day_no")
    week = lambda first, last: F.coalesce(F.sum("visits").over(days.rangeBetween(first, last)), F.lit(0))
    return daily.select("root_domain", F.date_add(F.lit("1601-01-01").cast("date"), F.col("day_no")).alias("day"), "visits", "profiles",
                        week(-6, 0).alias("visits_7d"), week(-13, -7).alias("previous_7d"))


def export_lines(snapshots: DataFrame, joined: DataFrame, limit: int = 0) -> DataFrame:
    """Per snapshot, the CSV records of its newest visits (limit 0: all): header, then one record per rank."""
    data = recent_visits(joined, limit).select(
        "snapshot", (F.col("rank") + 1).alias("line_no"), T.csv_record(T.browser_time_text("visit_time"), "title", "url").alias("line"))
    header = snapshots.select("snapshot").distinct().select(
        "snapshot", F.lit(1).cast("bigint").alias("line_no"), F.lit("visit_time,title,url").alias("line"))
    return header.unionByName(data)


def history_db_export(visits: DataFrame, url_rows: DataFrame, limit: int = 1000) -> DataFrame:
    """Per snapshot, the CSV lines of its recent visits."""
    return export_lines(visits.select("snapshot").unionByName(url_rows.select("snapshot")), visit_urls(visits, url_rows), limit)


def write_csv_exports(lines: DataFrame, out_dir: str) -> None:
    """Writes one CSV text file per snapshot (lines in order) under a new folder out_dir/snapshot=<name>/."""
    (lines.repartition("snapshot").sortWithinPartitions("snapshot", "line_no")
     .select("snapshot", "line").write.partitionBy("snapshot").text(out_dir))


# Reference SQL (DuckDB) for the snapshot jobs, over the raw tables by name.
VISIT_URLS_SQL = """
SELECT v.snapshot, v.id AS visit_id, v.visit_time, v.url AS url_id, u.url, u.title
FROM history_visits v JOIN history_urls u ON u.snapshot = v.snapshot AND u.id = v.url
"""

RECENT_VISITS_SQL = """
WITH j AS (""" + VISIT_URLS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot ORDER BY visit_time DESC, url ASC,
                                   title ASC NULLS FIRST, visit_id ASC) AS rank FROM j)
SELECT snapshot, rank, visit_id, visit_time, title, url FROM r WHERE rank <= 1000
"""

BROWSER_TIMES_SQL = """
SELECT snapshot, id, visit_time,
       CASE WHEN visit_time IS NULL OR visit_time = 0 THEN ''
            ELSE strftime(make_timestamp(visit_time - 11644473600000000), '%Y-%m-%dT%H:%M:%S')
                 || CASE WHEN (visit_time - 11644473600000000) % 1000000 <> 0
                         THEN '.' || lpad(CAST(((visit_time - 11644473600000000) % 1000000 + 1000000) % 1000000
                                               AS VARCHAR), 6, '0')
                         ELSE '' END
                 || '+00:00' END AS visit_time_text
FROM history_visits
"""


SNAPSHOT_ROW_SCHEMA = ("snapshot string, kind string, id bigint, url_id bigint, visit_time bigint, url string, "
                       "title string")


def history_db_scan(files: DataFrame) -> DataFrame:
    """Visit and URL rows of browser-profile database files (binaryFile rows), tagged by snapshot path.

    Each file is opened with the standard sqlite3 module inside the task
    that reads it, deserialised straight from the file's bytes into an
    in-memory database (nothing is written to the worker's disk); 'visits'
    rows carry id, url_id and visit_time, 'urls' rows carry id, url and title.
    """
    from streamtally.session import ship_package

    ship_package(files.sparkSession)

    def run(batches):
        import sqlite3

        import pandas as pd

        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(bytes(content))
                    for vid, url_id, vt in con.execute("SELECT id, url, visit_time FROM visits"):
                        out.append((path, "visits", vid, url_id, vt, None, None))
                    for uid, url, title in con.execute("SELECT id, url, title FROM urls"):
                        out.append((path, "urls", uid, None, None, url, title))
                finally:
                    con.close()
            frame = pd.DataFrame(out, columns=["snapshot", "kind", "id", "url_id", "visit_time", "url", "title"],
                                 dtype=object)
            yield frame.astype({"id": "Int64", "url_id": "Int64", "visit_time": "Int64"})

    return files.select("path", "content").mapInPandas(run, SNAPSHOT_ROW_SCHEMA)
