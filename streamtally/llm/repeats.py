"""Repeated passages: every word that lies in a run of `window` words found elsewhere is removed.

The method is relative Lempel-Ziv parsing: each text is written as factors
copied from reference blocks, and long enough factors are duplicates. All
texts are reference blocks for each other, so the blocks are indexed rather
than compared:

1. Each text is cut into phrases. A phrase is a row of windows that have the
   same anchor, the n-gram with the smallest hash in the window. Equal windows
   have equal anchors wherever they stand, so a copied passage is cut like its
   original, save at its ends.
2. A phrase that the index has in whole elsewhere is copied. Neighbouring
   copied phrases make up one factor, so factors are as long as they can be.
3. At the ends of factors, a phrase's anchor is known but the whole phrase
   isn't. There, single windows are looked up among those of all blocks with
   that anchor.

Only phrases are shuffled, about one for thirteen words, and single windows at
the ends of factors. Counts are combined before each shuffle, so a passage
shared by a third of all texts is no bottleneck.

Defined cases: a null text has no words; one shorter than a window is left as
it is; repeated rows are copies of each other and lose all windows; a window
repeated within one text counts as found elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from streamtally.llm.graph import stored
from streamtally.llm.words import (Words, covered, free_name, in_one_row, joined, map_texts, mixed, rolling, row_sums,
                                   slices, words)
from streamtally.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 10

PHRASE = StructType([StructField("start", IntegerType()), StructField("windows", IntegerType()),
                     StructField("anchor", LongType()), StructField("content", LongType())])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in every run of `width` values."""
    value, place, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left = value[:-step] <= value[step:]
        value, place = np.where(left, value[:-step], value[step:]), np.where(left, place[:-step], place[step:])
        size += step
    return place


def phrases(w: Words, window: int, anchor: int) -> tuple[np.ndarray, pa.StructArray]:
    """Bounds of each row's phrases, and the phrases with starts counted from the row's first word."""
    n = len(w.hashes)
    if n < window:
        return np.zeros(len(w.bounds), np.int32), pa.array([], pa.struct([("start", pa.int32()), ("windows", pa.int32()),
                                                                           ("anchor", pa.int64()), ("content", pa.int64())]))
    grams, whole = rolling(w.hashes, anchor), rolling(w.hashes, window)
    at = np.flatnonzero(in_one_row(w.bounds, window))
    place = smallest(grams, window - anchor + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start, end = at[first], at[first] + count - 1
    content = joined(joined(whole[start], whole[end]), mixed(count.astype(np.uint64)))
    row = np.searchsorted(w.bounds, start, "right") - 1
    arrays = [(start - w.bounds[row]).astype(np.int32), count.astype(np.int32), grams[place[first]].view(np.int64), content.view(np.int64)]
    return np.searchsorted(start, w.bounds).astype(np.int32), pa.StructArray.from_arrays([pa.array(a) for a in arrays], ["start", "windows", "anchor", "content"])


def starts_of(lists: pa.ListArray, w: Words) -> np.ndarray:
    """Places in w of all windows that the (start, windows) pairs of each row name."""
    flat, parents = lists.flatten(), np.asarray(lists.value_parent_indices())
    count = np.asarray(flat.field(1)).astype(np.int64)
    first = w.bounds[parents] + np.asarray(flat.field(0))
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """All columns of docs with n_words, n_removed and kept_text, the words left over with one space between."""
    key, found = free_name(docs, "row_key"), free_name(docs, "found")
    keyed = docs.withColumn(key, F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]))

    def prepare():
        def compute(column: pa.Array) -> list:
            return [pa.ListArray.from_arrays(*(pa.array(x) if isinstance(x, np.ndarray) else x for x in phrases(words(column), window, anchor)))]

        return compute

    parsed = stored(map_texts(keyed, text, [key], [StructField("phrases", ArrayType(PHRASE))], prepare).select(
        F.col(key).alias("key"), F.explode("phrases").alias("phrase")).select("key", "phrase.*"))
    indexed = parsed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    known = stored(parsed.join(indexed, "anchor"))
    contents = stored(known.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("example")))
    copied = known.join(contents.where("n > 1").select("content"), "content").select("key", "start", "windows")

    # ends of factors: phrases found once whose anchor is found again, and one example of each copied phrase with that anchor
    single = contents.where("n = 1").select("anchor").distinct()
    unclear = contents.join(single, "anchor", "left_semi").groupBy("example.key").agg(
        F.collect_list(F.struct("example.start", "example.windows")).alias("looked_up"))

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                w = words(part.column(text))
                at = starts_of(part.column("looked_up"), w)
                row = np.searchsorted(w.bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), pa.array((at - w.bounds[row]).astype(np.int32)),
                                                  pa.array(rolling(w.hashes, window)[at].view(np.int64))], ["key", "start", "hash"])

    looked_up = keyed.join(unclear.withColumnRenamed("key", key), key).mapInArrow(single_windows, "key long, start int, hash long")
    again = looked_up.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    copied = copied.union(looked_up.join(again, "hash").select("key", "start", F.lit(1)))
    copied = copied.groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct("start", "windows")).alias(found))

    new = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    names = [c for c in docs.columns if c.lower() not in {f.name for f in new}]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                w = words(part.column(text))
                gone = np.zeros(len(w.hashes), bool)
                at = np.unique(starts_of(part.column(found), w))
                if len(at):
                    gone = covered(at, window, len(w.hashes))
                kept = []
                for i, string in enumerate(part.column(text)):
                    left = (string.as_py() or "").encode().split()
                    here = gone[w.bounds[i]:w.bounds[i + 1]]
                    kept.append(b" ".join([x for x, out in zip(left, here.tolist()) if not out] if here.any() else left))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(np.diff(w.bounds)),
                                                  pa.array(row_sums(gone, w.bounds)), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 [*names, *(f.name for f in new)])

    return keyed.join(copied, key, "left").mapInArrow(cut, StructType([*(docs.schema[c] for c in names), *new]))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with repeated passages cut out of the texts; texts without any stay as they are, and those left empty go."""
    row = free_name(docs, "row")
    boxed = docs.select(F.struct(*docs.columns).alias(row), F.col(text).alias("text"))
    cut = remove_repeats(boxed).where("n_removed = 0 or n_removed < n_words")
    left = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(row)[text]).alias(text)
    return cut.select(*[left if c == text else F.col(row)[c].alias(c) for c in docs.columns])


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document as repeated, with a digest of the words kept."""
    cut = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
