"""Live top root domains of the active history run.

The history topic is ordered within each partition, and the run scope is a
sequential rule (a start marker opens a segment, the first accepted end
marker closes it), so state is kept per topic partition with
`applyInPandasWithState`. The state is small: the open segment, its active
run, the number of visits processed and the per-domain counts. Each
micro-batch's rows for a partition are sorted by offset and folded into the
state; rankings at accepted end markers and every-N snapshots are emitted as
rows of one table, told apart by kind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators.history import typed_history_events
from streamtally.session import ship_package
from streamtally.streaming.runner import file_sink, read_table_or_empty, run_to_end

OUTPUT_SCHEMA = ("kind string, segment bigint, eos_offset bigint, run_id string, processed bigint, rank int, "
                 "root_domain string, visits bigint")
STATE_SCHEMA = "segment bigint, has_segment boolean, active string, closed boolean, processed bigint, counts string"
RANKING_SCHEMA = "eos_offset bigint, run_id string, rank int, root_domain string, visits bigint"
SNAPSHOT_SCHEMA = "segment bigint, processed bigint, rank int, root_domain string, visits bigint"


def _top(counts: dict[str, int], n: int) -> list[tuple[int, str, int]]:
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [(i + 1, d, c) for i, (d, c) in enumerate(ranked[:n])]


def make_scope_folder(every: int, n: int):
    """The state function: folds a partition's records, in offset order, into the run-scope state."""

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            segment, has_segment, active, closed, processed, counts_text = state.get
            counts = json.loads(counts_text)
        else:
            segment, has_segment, active, closed, processed, counts = None, False, None, False, 0, {}
        rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        out: list[tuple] = []
        for rec in rows.itertuples(index=False):
            kind = rec.event_type
            if kind == "run_started":
                segment, has_segment, active, closed, processed, counts = int(rec.offset), True, rec.run_id, False, 0, {}
            elif kind == "visit":
                if closed or not (active is None or rec.run_id == active):
                    continue
                processed += 1
                domain = rec.root_domain
                if isinstance(domain, str) and domain != "":
                    counts[domain] = counts.get(domain, 0) + 1
                if every > 0 and processed % every == 0:
                    for rank, d, c in _top(counts, n):
                        out.append(("snapshot", segment if has_segment else None, None, active, processed,
                                    rank, d, c))
            elif kind == "end_of_stream":
                if closed or not (active is None or rec.run_id == active):
                    continue
                for rank, d, c in _top(counts, n):
                    out.append(("final", segment if has_segment else None, int(rec.offset), rec.run_id, processed,
                                rank, d, c))
                closed = True
        state.update((segment, has_segment, active, closed, processed, json.dumps(counts)))
        cols = ["kind", "segment", "eos_offset", "run_id", "processed", "rank", "root_domain", "visits"]
        yield pd.DataFrame(out, columns=cols).astype({"segment": "Int64", "eos_offset": "Int64",
                                                      "processed": "Int64", "rank": "Int32", "visits": "Int64"})

    return fold


def start_top_domains(envelope_stream: DataFrame, state_dir: str, out_dir: str, every: int = 25, n: int = 5,
                      available_now: bool = True) -> None:
    """Runs the scoped ranking over a history-topic stream; rankings and snapshots go to two tables."""
    ship_package(envelope_stream.sparkSession)
    events = typed_history_events(envelope_stream).select("topic", "partition", "offset", "event_type", "run_id",
                                                          "root_domain")
    ranked = events.groupBy("topic", "partition").applyInPandasWithState(
        make_scope_folder(every, n), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    run_to_end(file_sink(ranked, os.path.join(out_dir, "ranked")), state_dir, available_now)


def rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final rankings at accepted end markers."""
    rows = read_table_or_empty(spark, os.path.join(out_dir, "ranked"), OUTPUT_SCHEMA)
    return rows.filter(F.col("kind") == "final").select("eos_offset", "run_id", "rank", "root_domain", "visits")


def snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running top-n snapshots after every N processed visits (the side output)."""
    rows = read_table_or_empty(spark, os.path.join(out_dir, "ranked"), OUTPUT_SCHEMA)
    return rows.filter(F.col("kind") == "snapshot").select("segment", "processed", "rank", "root_domain", "visits")
