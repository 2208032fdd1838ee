"""Benchmark decontamination: finds texts that hold passages of test items, even with some words changed.

Spaced seeds: each mask is laid over every position of a text; the words under
its ones are hashed, those under its zeros are ignored. A changed word thus
spoils only the masks whose ones touch it; the masks are chosen so that one
of them fits between the changed words of every overlap. Hashes of texts and of test items
are joined; from each hit that does not merely continue another, the words on
both sides are compared place by place. A text overlaps an item if some
SPAN_WORDS consecutive places (or the whole item, if shorter) agree in at
least MIN_AGREEMENT of the words.

Items shorter than the longest mask have to stand in a text whole and
unchanged.

Defined cases: null and empty texts overlap with nothing; items of fewer than
MIN_WORDS words can't be told from chance and are passed over; equal items count once,
under their smallest id; equal rows of docs give one result. Case and ASCII
punctuation are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.positions import at_positions, is_small, lookup, text_words
from streamtally.sources.tables import read_table

#: Ones mark compared words; all masks have equally many. Wherever up to 3 of 15 or 16 words or 2 of 12 to 14
#: are changed, one mask has a place where its ones meet no changed word.
MASKS = ("11101011", "101100000111", "110000011101")
SPAN_WORDS = 16
MIN_AGREEMENT = 0.8
MIN_WORDS = 5


def seed(words: str, position: Column, masks: tuple[str, ...]) -> Column:
    """Hash of the words under mask number position % len(masks), laid at position / len(masks); null past the last word."""
    place, mask, under = F.floor(position / len(masks)).cast("int"), position % len(masks), []
    for offsets in zip(*([o for o, bit in enumerate(m) if bit == "1"] for m in masks), strict=True):
        offset = F.lit(offsets[0])
        for k, other in enumerate(offsets[1:], 1):
            offset = F.when(mask == k, other).otherwise(offset)
        under.append(F.get(words, place + offset))
    return F.when(under[-1].isNotNull(), F.xxhash64(mask, *under))


def short_items(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Pairs of a text and a short item that it holds; width: words of the shortest one."""
    run = lambda words, at: F.xxhash64(*[F.get(words, at + o) for o in range(width)])
    items = items.select(run("item_words", F.lit(0)).alias("hash"), "item_id", "item_words")
    placed = at_positions(texts.select("doc_id", "words"), "words", "at", width).withColumn("hash", run("words", F.col("at")))
    whole = F.slice("words", F.col("at") + 1, F.size("item_words")) == F.col("item_words")
    return placed.where("at is not null").join(lookup(items), "hash").where(whole).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.lit(1.0).alias("agreement"))


def find_overlaps(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", masks: tuple[str, ...] = MASKS,
                  span: int = SPAN_WORDS, agreement: float = MIN_AGREEMENT, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, item_id, first_word (place in the document) and agreement (0 to 1) of each overlapping pair."""
    width, longest, n = min(map(len, masks)), max(map(len, masks)), len(masks)
    items = items.groupBy(text_words(item_text).alias("item_words")).agg(F.min(item_id).alias("item_id")).where(F.size("item_words") >= min_words)
    short, items = items.where(F.size("item_words") < longest), items.where(F.size("item_words") >= longest)
    before = lambda words, at: F.when(F.col(at) >= n, seed(words, F.col(at) - n, masks))
    seeds = at_positions(items, "item_words", "item_at", width, n).where("item_at is not null").select(
        seed("item_words", F.col("item_at"), masks).alias("hash"), "item_at", "item_id", before("item_words", "item_at").alias("item_before"))

    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), text_words(text).alias("words"))
    placed = at_positions(texts, "words", "at", width, n).withColumn("hash", seed("words", F.col("at"), masks))
    starts = ~F.coalesce(F.col("before") == F.col("item_before"), F.lit(False))
    if is_small(seeds):
        hits = placed.join(F.broadcast(seeds), "hash").withColumn("before", before("words", "at")).where(starts)
    else:
        # only hashes and places are shuffled; texts with hits give their words afterwards
        places = placed.select("doc_id", "text_key", "at", "hash", before("words", "at").alias("before")).where("hash is not null")
        found = places.join(seeds, "hash").where(starts).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "at", "item_at", "item_id").distinct()
        hits = found.join(texts, (F.col("hit_key") == F.col("text_key")) & F.col("hit_id").eqNullSafe(F.col("doc_id")))
    place = F.floor(F.col("at") / n).cast("int")
    left = F.greatest(place - span, F.lit(0))
    # hits are few: with the words around them they go on without the text, and what follows is compiled apart from the scan
    hits = hits.select(
        "doc_id", "item_id", left.alias("left"), (place - left).alias("place"), F.floor(F.col("item_at") / n).cast("int").alias("item_place"),
        F.slice("words", left + 1, 2 * span + width).alias("around")).distinct()

    # places of the item within a span of the hit that have a word of the text beside them
    shift, size = F.col("place") - F.col("item_place"), F.least(F.lit(span), F.size("item_words"))
    first = F.greatest(F.lit(0), F.col("item_place") + width - size, -shift)
    last = F.least(F.size("item_words"), F.col("item_place") + size, F.size("around") - shift) - 1
    near = hits.join(lookup(items), "item_id").select(
        "doc_id", "item_id", size.alias("size"), (F.col("left") + first + shift).alias("first_word"),
        F.zip_with(F.slice("item_words", first + 1, last - first + 1), F.slice("around", first + shift + 1, last - first + 1),
                   lambda a, b: (a == b).cast("int")).alias("same"))
    agreeing = lambda k: F.aggregate(F.slice("same", k + 1, F.col("size")), F.lit(0), lambda a, b: a + b)
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(F.size("same") - F.col("size"), F.lit(0))),
                                   lambda k: F.struct((agreeing(k) / F.col("size")).alias("agreement"), (-k).alias("before"))))
    found = near.select("doc_id", "item_id", "first_word", best.alias("best")).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("best.agreement", (F.col("best.before") - F.col("first_word")).alias("before"))).alias("best"))
    found = found.where(F.col("best.agreement") >= agreement).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.agreement")
    shortest = short.agg(F.min(F.size("item_words"))).first()[0]
    return found if shortest is None else found.union(short_items(texts, short, shortest))


def without_overlaps(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs whose texts overlap with no test item."""
    found = find_overlaps(docs.select(F.xxhash64(text).alias("text_key"), text), items, "text_key", text)
    found = found.select(F.col("doc_id").alias("key")).distinct()
    return docs.join(found, F.xxhash64(docs[text]) == found["key"], "left_anti")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
