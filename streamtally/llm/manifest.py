"""Merkle manifest of a dataset: one digest that stands for all rows, and for each row a witness that it is among them.

The rows of each tree are its leaves, in order. Runs of ARITY nodes are hashed
into one until a single node remains; the roots of all trees, in order, are the
leaves of one more tree, whose root stands for the dataset.

Leaves are appended one by one. A subtree whose run is still open has partial
witnesses for its leaves; when the run is complete, each of them is extended by
the digests on both sides. Trees are built in blocks of ARITY ** BLOCK_LEVELS
leaves, each in a task of its own. Roots of blocks, and then of trees, are
appended to the next tree in the same way, and their witnesses extend those of
the leaves below, so each task holds one block whatever the size of a tree.

Defined cases: nulls have a mark of their own in a leaf's digest, unlike any
text; leaves that tie in order are ordered by digest; repeated rows are leaves
of their own; a tree of one leaf has that leaf as its root; an empty table has
no rows and no root. Columns of the input named as an output give way to it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from streamtally.llm.graph import numbered, stored
from streamtally.session import ship_package

ARITY = 8
BLOCK_LEVELS = 4
STEP = StructType([StructField("before", StringType()), StructField("after", StringType())])


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row: the length in bytes and the text of each value, or a dash for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def levels(size: int) -> int:
    """Levels above `size` leaves, up to the one with a single node."""
    above = 0
    while size > 1:
        size, above = -(-size // ARITY), above + 1
    return above


def grow(digests: list[str], height: int, witnesses: list[list[tuple[str, str]]] | None = None) -> str:
    """The root, `height` levels up, of leaves appended in order; each leaf's witness gets a step for every level."""
    open_runs: list[list[tuple[str, range]]] = [[] for _ in range(height + 1)]

    def append(level: int, digest: str, leaves: range) -> None:
        open_runs[level].append((digest, leaves))
        if level < height and len(open_runs[level]) == ARITY:
            complete(level)

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        together = "".join(digest for digest, _ in run)
        if witnesses is not None:
            for k, (digest, leaves) in enumerate(run):
                step = together[:k * len(digest)], together[(k + 1) * len(digest):]
                for leaf in leaves:
                    witnesses[leaf].append(step)
        append(level + 1, sha256(together.encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    for leaf, digest in enumerate(digests):
        append(0, digest, range(leaf, leaf + 1))
    for level in range(height):
        if open_runs[level]:
            complete(level)
    return open_runs[height][0][0]


def witnessed(nodes: DataFrame, largest: int) -> DataFrame:
    """nodes (tree, place, size of the tree, digest) with subroot, root and witness up to the root of all trees."""
    width = ARITY ** BLOCK_LEVELS
    nodes = nodes.withColumn("block", F.expr(f"place div {width}"))

    def height(block: pa.Table) -> int:
        return min(levels(block.column("size")[0].as_py()), BLOCK_LEVELS)

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = -(-block.column("size")[0].as_py() // width)
        return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1], "size": pa.array([size], pa.int64()),
                         "digest": [grow(block.column("digest").to_pylist(), height(block))]})

    roots = stored(nodes.groupBy("tree", "block").applyInArrow(root, "tree long, place long, size long, digest string"))
    if largest > width:
        above = witnessed(roots, -(-largest // width))
    elif (trees := roots.count()) > 1:
        # every tree is down to its root: these are the leaves of the last tree
        last = numbered(roots.select("tree", F.col("digest").alias("subroot")), ["tree"], "place").select(
            F.lit(-1).cast("long").alias("tree"), "place", F.lit(trees).cast("long").alias("size"), F.col("subroot").alias("digest"), F.col("tree").alias("under"))
        above = witnessed(last, trees).select(F.col("under").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "witness")
    else:
        above = roots.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast(ArrayType(STEP)).alias("witness"))
    above = stored(above.select("tree", F.col("place").alias("block"), "subroot", "root", "witness"))
    names = [c for c in nodes.columns if c != "block"]

    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        found: list[list[tuple[str, str]]] = [[] for _ in range(len(block))]
        grow(block.column("digest").to_pylist(), height(block), found)
        subroot, top_root, further = (top.column(c)[0].as_py() for c in ("subroot", "root", "witness"))
        further = [(step["before"], step["after"]) for step in further]
        steps = [step for own in found for step in (*own, *further)]
        each = len(steps) // len(block)
        values = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
        witness = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, each) if each else [0] * (len(block) + 1), pa.int32()), values)
        return pa.table([*(block.column(c) for c in names), pa.array([subroot] * len(block)), pa.array([top_root] * len(block)), witness],
                        [*names, "subroot", "root", "witness"])

    new = [StructField("subroot", StringType()), StructField("root", StringType()), StructField("witness", ArrayType(STEP))]
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        extend, StructType([*(nodes.schema[c] for c in names), *new]))


def build_manifest(rows: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """rows with the digests subroot (of their tree) and root (of all), and witness.

    leaf names the column of digests, tree the one that says which tree a row
    belongs to, and order the one that orders a tree. A witness has a step for
    each level: what stands before and after the node there.
    """
    ship_package(rows.sparkSession)
    columns = [c for c in rows.columns if c.lower() not in ("subroot", "root", "witness")]
    boxed = rows.select(F.struct(*columns).alias("row"), F.col(tree).alias("label"), F.col(order).alias("key"), F.col(leaf).alias("digest"))
    leaves = numbered(boxed, ["label", "key", "digest"], "number")
    trees = stored(leaves.groupBy("label").agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    placed = leaves.join(trees, leaves["label"].eqNullSafe(trees["label"])).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "row")
    found = witnessed(placed, trees.agg(F.max("size")).first()[0] or 0)
    return found.select("row.*", "subroot", "root", "witness")


def folded(witness: str, leaf: Column | str) -> Column:
    """The root that a leaf leads to by a witness: the right one only for the leaf that the witness was made for."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: str) -> Column:
    """Digest of all digests of a witness, level by level from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
