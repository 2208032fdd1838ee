"""Reports over time against plain Python: traffic per minute, detection delays and domain trends."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from streamtally.operators import history as H
from streamtally.plans import history, video


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_traffic_timeline(spark, base):
    messages = [r for r in video.events(spark, base).select("topic", "partition", "offset", "video_uuid", "sampled_frame_id", "timestamp_ms").collect()
                if r.sampled_frame_id is not None and r.timestamp_ms is not None]
    minute = {r[:3]: (r.video_uuid, r.timestamp_ms // 60_000) for r in messages}
    frames, seen, per_frame = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in messages:
        frames[minute[r[:3]]].add(r.sampled_frame_id)
    for o in video.explode_detections(spark, base).select("topic", "partition", "offset", "class_name", "identity", "sampled_frame_id").collect():
        if o[:3] in minute:
            seen[minute[o[:3]], o.class_name].add(o.identity)
            per_frame[minute[o[:3]], o.class_name, o.sampled_frame_id].add(o.identity)
    expected = {(*m, len(ids), *(len(seen[m, c]) for c in ("person", "car")), *(max(len(per_frame[m, c, f]) for f in ids) for c in ("person", "car")))
                for m, ids in frames.items()}
    found = video.traffic_timeline(spark, base).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_detection_delay(spark, base):
    def first(records):
        times = defaultdict(list)
        for r in records.select("video_uuid", "sampled_frame_id", "timestamp").collect():
            if r.sampled_frame_id is not None:
                times[r.video_uuid, r.sampled_frame_id].append(r.timestamp)
        return {k: min(v) for k, v in times.items()}

    sent, found = first(video._passing_frames(spark, base)), first(video.events(spark, base))
    delays, waiting = defaultdict(list), defaultdict(int)
    for key, time in sent.items():
        waiting[key[0]] += key not in found
        delays[key[0]] += [(found[key] - time) / timedelta(microseconds=1)] if key in found else []
    rows = {r.video_uuid: r for r in video.detection_delay(spark, base).collect()}
    assert set(rows) == {v for v, _ in sent}
    for v, r in rows.items():
        assert (r.answered, r.waiting, r.frames) == (len(delays[v]), waiting[v], len(delays[v]) + waiting[v])
        if delays[v]:
            assert r.mean_delay_seconds == pytest.approx(sum(delays[v]) / len(delays[v]) / 1e6) and r.max_delay_seconds == max(delays[v]) / 1e6
        else:
            assert r.mean_delay_seconds is None and r.max_delay_seconds is None


def test_domain_trends(spark, base):
    visits = H.profile_visits(history.visit_urls(spark, base))
    domains = {r.url: r.root_domain for r in history.root_domains(spark, base).collect()}
    counts, profiles = defaultdict(int), defaultdict(set)
    for v in visits.collect():
        if domains[v.url] and v.visit_time:
            key = domains[v.url], date(1601, 1, 1) + timedelta(microseconds=v.visit_time)
            counts[key] += 1
            profiles[key].add(v.snapshot)
    week = lambda d, day, first: sum(counts.get((d, day - timedelta(k)), 0) for k in range(first, first + 7))
    expected = {(d, day, n, len(profiles[d, day]), week(d, day, 0), week(d, day, 7)) for (d, day), n in counts.items()}
    assert set(map(tuple, history.domain_trends(spark, base).collect())) == expected and expected
