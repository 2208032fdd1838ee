"""Chat formatting: picks the best branch of each reply tree and writes it as one training text.

Messages name the message that they reply to. Self-joins follow these links
from every message to its root, doubling the distance each time, so a thread
of a thousand messages takes ten joins; they give the length and the total
score of every path. The best leaf of a conversation is the one with the
highest total score (ties: the shortest path, then the smallest id), and the
same links, halved again, list the messages of its path.

In the text, marks surround each turn. Control strings of common chat formats
inside a message get a backslash after their first character, which reading
removes again, so no message can pass for a mark. The loss mask covers what
assistants say.

Defined cases: a null text or role is empty; a reply to a missing message
starts a tree; messages that reply to each other in a ring have no root and
are left out; repeated rows of a plain conversation are turns of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.graph import stored
from streamtally.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
_REST = r"/?s>|/?INST\]|/?<?/?SYS>>|\|\w+\|>"
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*)(?={_REST})"), re.compile(rf"([<\[])\\(\\*)(?={_REST})")
FORMATTED = "conv_id {}, formatted string, loss_spans array<array<int>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The text of (role, text) turns, and where in it the assistants' texts lie."""
    formatted, length, spans = [], 0, []
    for role, text in turns:
        head = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append([length + len(head), length + len(head) + len(body)])
        formatted.append(head + body + END)
        length += len(formatted[-1])
    return "".join(formatted), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that format_turns was given."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def as_replies(conversations: DataFrame) -> DataFrame:
    """Rows with conv_id, turn, role and text as messages of which each replies to the one before."""
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select("conv_id", order.alias("id"), (order - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame) -> DataFrame:
    """conv_id, id and place (from 1 at the root) of the messages on each conversation's best path."""
    met = lambda a, b, on, how: a.alias("a").join(b.alias("b"), F.expr(f"a.conv_id <=> b.conv_id and a.{on} = b.id"), how)
    score, one = F.coalesce("a.score", F.lit(0.0)), F.lit(1).cast("long")
    steps = [stored(met(messages, messages, "parent_id", "left").select(
        "a.conv_id", "a.id", F.col("b.id").alias("up"), score.alias("total"), one.alias("place")))]
    # paths that have reached their root are only looked up from then on
    complete, open_before = steps[0].where("up is null"), None
    while (still_open := steps[-1].where("up is not null").count()) not in (0, open_before):
        open_before, rest = still_open, steps[-1].where("up is not null")
        steps.append(stored(met(rest, complete.union(rest), "up", "left").select(
            "a.conv_id", "a.id", "b.up", (F.col("a.total") + F.coalesce("b.total", F.lit(0.0))).alias("total"),
            (F.col("a.place") + F.coalesce("b.place", F.lit(0))).alias("place"))))
        complete = complete.union(steps[-1].where("up is null"))
    replied = steps[0].where("up is not null").select("conv_id", F.col("up").alias("id")).distinct()
    leaves = met(complete, replied, "id", "left_anti")
    best = F.max(F.struct("total", (-F.col("place")).alias("place"), (-F.col("id")).alias("id"))).alias("best")
    path = leaves.groupBy("conv_id").agg(best).select("conv_id", (-F.col("best.id")).alias("id"), (-F.col("best.place")).alias("place"))
    for k, step in reversed(list(enumerate(steps[:-1]))):
        above = met(path, step.where("up is not null"), "id", "inner").select(
            "a.conv_id", F.col("b.up").alias("id"), (F.col("a.place") - (1 << k)).alias("place"))
        path = stored(path.union(above))
    return path


def format_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, formatted (the text of its best path) and loss_spans (character ranges to learn from)."""
    ship_package(messages.sparkSession)
    path = best_branches(messages)
    chosen = messages.alias("m").join(path.alias("p"), F.expr("m.conv_id <=> p.conv_id and m.id = p.id")).select(
        "m.conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = chosen.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([t for t, _ in texts], pa.string()),
                                              pa.array([s for _, s in texts], pa.list_(pa.list_(pa.int32())))], ["conv_id", "formatted", "loss_spans"])

    return turns.mapInArrow(write, FORMATTED.format(messages.schema["conv_id"].dataType.simpleString()))


def summaries(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds when read back: turns, learned text and lengths, with digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns, learned = read_turns(text), "".join(unescape(text[a:b]) for a, b in spans)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                rows.append((len(turns), digest.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
