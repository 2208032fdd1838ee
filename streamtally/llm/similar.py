"""Near-duplicate texts by the Jaccard similarity of their word n-grams, found exactly.

Texts with equal sets of n-grams are one class from the start. To find which
classes may be similar, a class's n-grams are dealt into parts by their hash:
sets that differ in at most d n-grams agree in one of any d + 1 parts, so
classes that share no part cannot reach the threshold. Parts are shuffled
once, after those that texts of one batch share have been put together, so a
part that a third of all texts have is no bottleneck. Classes that share
parts form blocks of bounded size, and each block is searched with inverted
lists: texts must occur on `needed` of the lists of a text's n-grams; the
short lists are merged and counted, and only texts that can still get there
are probed on the long ones (DivideSkip). Within a block, texts already known
to be connected are not compared again, so a large group of copies gives a
few links rather than all of its pairs.

Defined cases: a text with fewer words than an n-gram has its whole word
sequence as its one n-gram; a null, empty or blank text has none and is
linked with nothing; repeated rows are copies of each other. Case is ignored
for A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.llm.graph import components, stored
from streamtally.llm.words import free_name, in_one_row, map_texts, mixed, raw, rolling, slices, words
from streamtally.session import ship_package
from streamtally.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
#: Least ratio between the size limits of neighbouring size classes.
CLASS_RATIO = 1.5
#: Parts with fewer n-grams are passed over where others can stand in for them.
FULL_PART = 3
#: N-grams that one search block holds.
BLOCK_SHINGLES = 400_000
#: N-grams whose parts meet in one task.
MEETING_SHINGLES = 4_000_000
#: Bytes of a part's hash that are compared within a meeting.
KEY_BYTES = 6
#: Parts that are put together before the shuffle.
BATCH_PARTS = 2_000_000


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    w = words(column, lower=True)
    grams, whole = rolling(w.hashes, n), in_one_row(w.bounds, n)
    sets = []
    for a, b in zip(w.bounds[:-1], w.bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1][whole[a:b - n + 1]]))
        else:
            sets.append(mixed(rolling(w.hashes[a:b], int(b - a)) + np.uint64(b - a)) if b > a else w.hashes[:0])
    return sets


def class_of(shingles: np.ndarray) -> np.uint64:
    """The number of a set's class, the same for equal sets."""
    return mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))


@cache
def size_limits(percent: int) -> list[int]:
    """Upper limits of size classes; similar sets are in the same class or in neighbouring ones."""
    limits = [8]
    while limits[-1] < 1 << 40:
        limits.append(max(int(limits[-1] * CLASS_RATIO), -(-limits[-1] * 100 // percent)))
    return limits


def shared_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, at least one of which any similar set has as well.

    The number of parts depends on a size class alone. A set uses the classes
    of its own size and of the smallest similar set. It needs one full part
    more than the n-grams in which it can differ from a similar set; where too
    few parts are full, the largest ones count, with all of equal size. (Small
    and empty parts agree by chance and would connect unlike texts.)
    """
    size = len(shingles)
    apart = size * (100 - percent) // percent
    found, mixed_values = [], mixed(shingles)
    for limit in {int(np.searchsorted(size_limits(percent), s)) for s in (size, -(-size * percent // 100))}:
        n = size_limits(percent)[limit] * (100 - percent) // percent + 1
        needed = min(apart + 1, n)
        n += 2 + n // 8 if n > 1 else 0
        edges = np.searchsorted(shingles >> np.uint64(32), np.arange(n + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(n))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed_values)])
        part = sums[edges[1:]] - sums[edges[:-1]]
        held = np.diff(edges)
        full = np.flatnonzero(held >= FULL_PART)[:needed]
        at = full if len(full) == needed else np.flatnonzero(held >= np.sort(held)[-needed])
        found.append(mixed(part[at] + mixed(at.astype(np.uint64) + np.uint64(limit << 40))))
    return np.concatenate(found)


def in_common(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys with one owner each, and distinct links (owner, other owner) of the keys that several have."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = owners[new]
    links = np.stack([np.repeat(first, np.diff(np.append(np.flatnonzero(new), len(keys)))), owners], 1)
    links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
    return keys[new], first, links[:, 0], links[:, 1]


def packed(keys: np.ndarray, classes: np.ndarray, meetings: int) -> pa.RecordBatch:
    """One row for each meeting of keys, with KEY_BYTES of each key and its class, as single rows would take far more disk."""
    meeting = keys % np.uint64(meetings)
    order = np.lexsort((classes, meeting))
    found, start = np.unique(meeting[order], return_index=True)

    def column(values: np.ndarray, width: int) -> pa.Array:
        data = np.ascontiguousarray(values[order].view(np.uint8).reshape(-1, 8)[:, :width])
        offsets = (np.append(start, len(values)) * width).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), column(keys, KEY_BYTES), column(classes, 8)],
                                      ["meeting", "keys", "classes"])


def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and classes of the packed rows of a meeting."""
    keys, classes = (np.concatenate([raw(c)[0] for c in rows.column(name).chunks]) for name in ("keys", "classes"))
    whole = np.zeros((len(classes) // 8, 8), np.uint8)
    whole[:, :KEY_BYTES] = keys.reshape(-1, KEY_BYTES)
    return whole.view(np.uint64).ravel(), classes.view(np.uint64)


def part_links(texts: DataFrame, total: int, n: int, percent: int) -> DataFrame:
    """a and b: links that connect all classes of texts which share a part; total: how many n-grams they have."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, parts, owners, held = np.uint64(TaskContext.get().partitionId() << 32), 0, [], [], 0

        def rows() -> pa.RecordBatch:
            nonlocal made, held
            key, owner, a, b = in_common(np.concatenate(parts), np.concatenate(owners))
            # texts that share parts within the batch meet at one key of their own instead
            own = mixed(mixed(np.concatenate([a, a])) + task + np.uint64(made))
            made, held = made + 1, 0
            parts.clear(), owners.clear()
            return packed(np.concatenate([key, own]), np.concatenate([owner, a, b]), 1 + total // MEETING_SHINGLES)

        for batch in batches:
            for part in slices(batch, "text"):
                for shingles in shingle_sets(part.column("text"), n):
                    if len(shingles):
                        parts.append(shared_parts(shingles, percent))
                        owners.append(np.full(len(parts[-1]), class_of(shingles)))
                        held += len(parts[-1])
                if held > BATCH_PARTS:
                    yield rows()
        if held:
            yield rows()

    def meet(rows: pa.Table) -> pa.Table:
        *_, a, b = in_common(*unpacked(rows))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return texts.select("text").mapInArrow(place, "meeting long, keys binary, classes binary").groupBy("meeting").applyInArrow(meet, "a long, b long")


def search_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that similar pairs connect, by searches for required overlaps."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(order)), sizes)
    lists = owner[np.argsort(token, kind="stable")]
    length = np.bincount(token)
    begin = np.cumsum(length) - length
    group, links = np.arange(len(order)), []
    for q in range(1, len(order)):
        own = token[ends[q] - sizes[q]:ends[q]]
        needed = -(-percent * len(own) // 100)
        lowest = np.searchsorted(sizes, needed)
        own = own[np.argsort(length[own])]
        long = needed // 4
        short = own[:len(own) - long]
        short = short[length[short] > 1]
        total = int(length[short].sum())
        at = np.arange(total) + np.repeat(begin[short] - np.cumsum(length[short]) + length[short], length[short])
        count = np.bincount(lists[at], minlength=q)[:q]
        long_lists = np.sort(own[len(own) - long:])
        for c in lowest + np.flatnonzero(count[lowest:] >= max(needed - long, 1)):
            if group[c] == group[q]:
                continue
            other = token[ends[c] - sizes[c]:ends[c]]
            place = np.minimum(np.searchsorted(other, long_lists), len(other) - 1)
            both = int(count[c] + (other[place] == long_lists).sum())
            if 100 * both >= percent * (len(own) + len(other) - both):
                links.append((order[q], order[int(c)]))
                group[group == group[q]] = group[c]
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest connected doc_id) for each row of docs.

    Rows are similar if 100 * |both| >= percent * |either| for their n-gram sets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))

    def prepare():
        def compute(column: pa.Array) -> list:
            sets = shingle_sets(column, n)
            return [np.array([len(s) for s in sets], np.int64), np.array([class_of(s) for s in sets], np.uint64).view(np.int64)]

        return compute

    fields = [StructField("n_shingles", LongType()), StructField("class", LongType())]
    classes = stored(map_texts(texts, "text", ["doc_id", "text_key"], fields, prepare))
    near = components(part_links(texts, classes.agg(F.sum("n_shingles")).first()[0] or 0, n, percent))

    example = classes.where("n_shingles > 0").groupBy("class").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("n_shingles").alias("n_shingles"))
    members = stored(near.join(example, near.node == example["class"]).select("component", "class", "n_shingles", "row.*"))
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("chunks"))
    bins = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES
    own = F.pmod(F.xxhash64("class"), F.col("chunks"))
    # a component that fits into a block shares one with others; each pair of a larger one's chunks is a block
    blocks = members.join(sizes, "component").withColumn("own", own).select(
        "class", "doc_id", "text_key", F.explode(F.when(F.col("chunks") == 1, F.array(F.struct(
            F.lit(None).cast("long").alias("of"), F.pmod(F.xxhash64("component"), F.lit(bins)).alias("i"), F.lit(0).cast("long").alias("j"))))
            .otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda k: F.struct(
                F.col("component").alias("of"), F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))))).alias("block"))
    # both sides grow with the corpus; merging them from the start keeps one plan for every size
    placed = blocks.hint("merge").join(texts, (blocks.text_key == texts.text_key) & blocks.doc_id.eqNullSafe(texts.doc_id)).select(
        "block.*", "class", "text")

    def search(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        seen, keys, sets = set(), [], []
        for batch in block.to_batches():
            for part in slices(batch, "text"):
                for key, shingles in zip(part.column("class").to_pylist(), shingle_sets(part.column("text"), n)):
                    if key not in seen:
                        seen.add(key)
                        keys.append(key)
                        sets.append(shingles)
        links = search_block(sets, percent)
        return pa.table({"a": pa.array([keys[x] for x, _ in links], pa.int64()), "b": pa.array([keys[y] for _, y in links], pa.int64())})

    links = placed.groupBy("of", "i", "j").applyInArrow(search, StructType([StructField("a", LongType()), StructField("b", LongType())]))
    similar = components(links)
    smallest = classes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    labels = smallest.join(similar, F.col("class") == F.col("node"), "left").select(
        "class", "smallest", F.coalesce("component", "class").alias("component"))
    labels = labels.join(labels.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    return classes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(
        labels.select("class", "component_id"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS,
                percent: int = PERCENT) -> DataFrame:
    """docs with one row of each group of near duplicates: the one with the smallest id; texts without words stay."""
    key = free_name(docs, "row_key")
    # rows get an id of their own, as the table's may repeat: the given id leads, a running number follows
    keyed = stored(docs.withColumn(key, F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"))))
    groups = near_duplicates(keyed, key, text, n, percent)
    first = groups.where((F.col("doc_id") == F.col("component_id")) | (F.col("n_shingles") == 0)).select(F.col("doc_id.row").alias("kept"))
    return keyed.join(first, keyed[key]["row"] == first["kept"], "left_semi").select(*docs.columns)
