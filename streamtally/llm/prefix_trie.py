"""Prefix trie of conversations: what conversations have in common at their start, and what storing it once would save.

A node stands for the first d turns of one or more conversations. Figures for
whole subtrees come from an Euler tour, so the depth of the trie does not
matter: each node has an arc that enters it and one that leaves it, and each
arc names the next. Ranking this list adds up the weights of the arcs from
each one to the end; the difference between a node's two arcs is its subtree's.

Nodes are numbered along conversations, so most arcs lead to a near number.
Ranking first follows the arcs within ranges of CHUNK_NODES nodes, each in a
task of its own, which leaves only the arcs between ranges. These double their
reach in each round until all have come to the end of the tour.

Long or popular conversations are no bottleneck: the turns of one are read in
parts, and so are the children of one node and the members that end there.

Defined cases: a null role or text is empty; turns are ordered by turn (null
first), those that tie by a hash of their content; repeated rows are turns of
their own; rows without a conv_id belong to no conversation; without any
conversation there are no nodes. 128-bit hashes stand for sequences of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.graph import numbered, stored
from streamtally.session import ship_package

CHUNK_NODES = 1 << 15
#: Rows of one key that are sorted together.
PART_ROWS = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"
SUMS = ["nodes", "leaves", "saved"]


def prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """For each conversation and depth d from 0: hashes of its first d and d - 1 turns, and the words of the last one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    starts = members.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")])
    rows = numbered(said.union(starts), ["conv_id", "said", "turn", "a", "b"], "number")
    lengths = rows.groupBy("conv_id").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    depth = F.col("number") - F.col("first")
    at_place = lambda x, y: F.when(depth > 0, F.xxhash64(depth, x, y)).otherwise(F.lit(0).cast("long"))
    rows = rows.join(lengths, "conv_id").select(
        "conv_id", "number", depth.alias("depth"), (depth == F.col("rows") - 1).alias("ends"), "words", "rows",
        F.expr(f"(number - first) div {PART_ROWS}").alias("part"), at_place("a", "b").alias("a"), at_place("b", "a").alias("b"))

    # hashes of turns at their places, combined along each conversation: within parts, then over the parts before
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.where(F.col("rows") > PART_ROWS).groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    carried = totals.select("conv_id", "part", F.bit_xor("a").over(earlier).alias("carried_a"), F.bit_xor("b").over(earlier).alias("carried_b"))
    whole = lambda c: F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"carried_{c}", F.lit(0)))
    return stored(rows.join(carried, ["conv_id", "part"], "left").select(
        "conv_id", "number", "depth", "ends", "words", whole("a").alias("a"), whole("b").alias("b"),
        whole("a").bitwiseXOR(F.col("a")).alias("up_a"), whole("b").bitwiseXOR(F.col("b")).alias("up_b")))


def id_digests(ends: DataFrame) -> DataFrame:
    """For each node, a digest of the ids of the conversations that end there, in order, joined by commas."""
    parts = ends.groupBy("depth", "a", "b", F.expr(f"number div {PART_ROWS}").alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "conv_id"))), lambda x: x["conv_id"].cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def made(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], ["depth", "a", "b", "ends_sha256"])

        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, sha256(ids.encode())
            yield made(done)
        if node:
            yield made([(*node, digest.hexdigest())])

    ordered = parts.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "part").select("depth", "a", "b", "ids")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def follow(chunk: pa.Table) -> pa.Table:
    """Arcs of a range of nodes, with their sums up to where the tour leaves the range."""
    chunk = chunk.sort_by("arc")
    first, to = chunk.column("arc")[0].as_py(), chunk.column("next").to_numpy().copy()
    sums = [chunk.column(c).to_numpy().copy() for c in SUMS]
    while (inside := np.flatnonzero((to >= first) & (to < first + len(to)))).size:
        at = to[inside] - first
        for values in sums:
            values[inside] += values[at]
        to[inside] = to[at]
    return pa.table([chunk.column("arc"), to, *sums], ["arc", "next", *SUMS])


def rank_tour(arcs: DataFrame, chunk_nodes: int = CHUNK_NODES) -> DataFrame:
    """arcs (arc, next or -1, weights) with each weight summed up from the arc to the end; arcs are numbered without gaps."""
    chunk = lambda arc: F.expr(f"{arc} div {2 * chunk_nodes}")
    near = stored(arcs.groupBy(chunk("arc").alias("chunk")).applyInArrow(follow, "arc long, next long, " + ", ".join(f"{c} long" for c in SUMS)))
    added = [(F.col(f"x.{c}") + F.coalesce(f"y.{c}", F.lit(0))).alias(c) for c in SUMS]
    far = stored(near.join(near.where("next >= 0").select(F.col("next").alias("arc")).distinct(), "arc", "left_semi"))
    while not far.where("next >= 0").isEmpty():
        far = stored(far.alias("x").join(far.alias("y"), F.expr("x.next = y.arc"), "left").select(
            "x.arc", F.coalesce("y.next", F.lit(-1).cast("long")).alias("next"), *added))
    return near.alias("x").join(far.alias("y"), F.expr("x.next = y.arc"), "left").select("x.arc", *added)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, chunk_nodes: int = CHUNK_NODES) -> DataFrame:
    """The nodes of the trie of turns (conv_id, turn, role, text).

    members has the conv_id of every conversation, also of those without turns
    (default: those that have turns). A node is named by its depth and the
    smallest conv_id under it. saved_tokens are the words that its subtree
    would not repeat if each node's last turn were stored once.
    """
    ship_package(turns.sparkSession)
    rows = prefixes(turns, turns if members is None else members)
    found = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    nodes = numbered(found.join(id_digests(rows.where("ends")), ["depth", "a", "b"], "left"), ["conv_id", "depth"], "node")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = stored(nodes.join(above, ["depth", "up_a", "up_b"]).select(
        "node", "parent", "parent_conv_id", F.expr(f"node div {PART_ROWS}").alias("part")))
    parts = children.groupBy("parent", "part").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    after = parts.select("parent", "part", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("later"))
    beside = F.lead("node").over(Window.partitionBy("parent", "part").orderBy("node"))
    siblings = children.withColumn("beside", beside).join(after, ["parent", "part"]).select(
        "node", "parent", "parent_conv_id", F.coalesce("beside", "later").alias("sibling"))
    families = parts.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    nodes = stored(nodes.join(siblings, "node", "left").join(families, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
        (2 * F.col("node")).alias("enter"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("inward"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("onward")))

    none = F.lit(0).cast("long")
    enter = F.struct(F.col("enter").alias("arc"), F.col("inward").alias("next"), F.lit(1).cast("long").alias("nodes"),
                     (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("saved"))
    leave = F.struct((F.col("enter") + 1).alias("arc"), F.col("onward").alias("next"), none.alias("nodes"), none.alias("leaves"), none.alias("saved"))
    ranked = rank_tour(nodes.select(F.inline(F.array(enter, leave))), chunk_nodes)
    subtree = lambda c: F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c)))
    subtrees = ranked.groupBy(F.expr("arc div 2").alias("node")).agg(
        subtree("nodes").alias("n_nodes"), subtree("leaves").alias("n_leaves"), subtree("saved").alias("saved_tokens"))
    return nodes.join(subtrees, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "n_nodes")
