"""Message writers: keyed JSON values that keep nulls and parse back to the typed rows."""

from __future__ import annotations

import json
import os

from streamtally.operators import history as H
from streamtally.plans import history


def test_history_messages_keep_nulls_and_order(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    published = history.history_publish(spark, base)
    msgs = H.history_messages_to_topic(published).collect()
    by_file = {}
    for m in msgs:
        by_file.setdefault(m["file_path"], []).append(m)
    for rows in by_file.values():
        positions = [r["position"] for r in rows]
        assert positions == sorted(positions)
        first, last = json.loads(rows[0]["value"]), json.loads(rows[-1]["value"])
        assert first["event_type"] == "run_started" and bytes(rows[0]["key"]) == b"__run__"
        assert last["event_type"] == "end_of_stream" and bytes(rows[-1]["key"]) == b"__eos__"
        visits = [json.loads(r["value"]) for r in rows[1:-1]]
        assert all("root_domain" in v for v in visits)
        assert all(bytes(r["key"]).decode() == (json.loads(r["value"])["root_domain"] or "__uncountable__")
                   for r in rows[1:-1])
