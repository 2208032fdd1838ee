"""Near-duplicate texts by SimHash: fingerprints that differ in at most two of 64 bits.

A bit of a text's fingerprint is set if more than half of the hashes of its
word n-grams have it. Similar texts get similar fingerprints.

Links are found with anchor points. The anchors are a covering code: each
fingerprint is read as three overlapping words of 23 bits, and the binary Golay
code has a codeword within 3 bits of each such word. A fingerprint is copied to
every anchor within the covering radius plus half the threshold, about 18 of
2^36. Of two fingerprints that differ in two bits, there is one halfway, and its
anchor is among those of both. (With the whole threshold on one side only,
each would need over a hundred copies.) At each anchor, fingerprints are linked
if they have a common neighbour there. Sorting by neighbour finds these
without comparing all pairs, and a large group of copies gives few links. An
anchor with more than CROWDED fingerprints is shared out by neighbours.

Defined cases: a text with fewer words than an n-gram is one n-gram; a null,
empty or blank text has the fingerprint zero and is linked like any other;
repeated rows are copies of each other; a null id gets the smallest id of its
group. Case is ignored for A-Z only.
"""

from __future__ import annotations

from functools import cache
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_digest

from streamtally.llm.graph import components, stored
from streamtally.llm.words import map_texts
from streamtally.session import ship_package
from streamtally.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
#: n-grams whose bits are counted together.
COUNTED = 1 << 15
#: Bits of a codeword, of the part that identifies it, and the polynomial that generates the Golay code.
CODE_BITS, MESSAGE_BITS, GENERATOR = 23, 12, 0b101011100011
#: Lowest bits of the words that cover a fingerprint.
SHIFTS = (0, 20, 41)
CROWDED = 50_000

_LOWER = bytes(range(256)).lower()
#: A fingerprint's neighbours: itself, and one for each changed bit.
_CHANGES = np.array([0, *(1 << b for b in range(64))], np.uint64)


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode().translate(_LOWER).split()
    grams = map(b" ".join, zip(*(words[k:] for k in range(n)))) if len(words) >= n else [b" ".join(words)] if words else []
    ones, total = np.zeros(64, np.int64), 0
    for some in batched(grams, COUNTED):
        hashes = np.frombuffer(b"".join([xxh64_digest(g, SEED) for g in some]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


@cache
def nearest_codewords() -> np.ndarray:
    """For each word of CODE_BITS bits, the message bits of the only codeword within 3 bits."""
    rest = np.zeros(1, np.uint16)  # remainder by the generator, which is the same for all words with equal errors
    for bit in range(CODE_BITS):
        value = 1 << bit
        for high in range(bit, CODE_BITS - MESSAGE_BITS - 1, -1):
            if value >> high & 1:
                value ^= GENERATOR << high - (CODE_BITS - MESSAGE_BITS)
        rest = np.concatenate([rest, rest ^ np.uint16(value)])
    errors = np.zeros(1 << CODE_BITS - MESSAGE_BITS, np.uint32)
    for size in range(1, 4):
        for bits in combinations(range(CODE_BITS), size):
            errors[rest[sum(1 << b for b in bits)]] = sum(1 << b for b in bits)
    return ((np.arange(len(rest), dtype=np.uint32) ^ errors[rest]) >> np.uint32(CODE_BITS - MESSAGE_BITS)).astype(np.uint16)


def neighbours(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints within one bit of each given one, and the anchor of each of these."""
    near = fingerprints[:, None] ^ _CHANGES
    anchors = np.zeros(near.shape, np.uint64)
    for shift in SHIFTS:
        word = (near >> np.uint64(shift)).astype(np.uint32) & np.uint32((1 << CODE_BITS) - 1)
        anchors = anchors << np.uint64(MESSAGE_BITS) | nearest_codewords()[word]
    return near, anchors


def place(fingerprints: pa.RecordBatch) -> pa.RecordBatch:
    """A row for each anchor that a fingerprint is copied to."""
    given = np.asarray(fingerprints.column(0))
    _, anchors = neighbours(given.view(np.uint64))
    anchors.sort(axis=1)
    new = np.ones(anchors.shape, bool)
    new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(given, new.sum(1))), pa.array(anchors[new].view(np.int64))], ["fingerprint", "anchor"])


def compare(copies: pa.Table) -> pa.Table:
    """Links that connect the fingerprints with a common neighbour at one of their anchors."""
    given = copies.column("fingerprint").to_numpy()
    near, anchors = neighbours(given.view(np.uint64))
    row, change = np.nonzero(anchors == copies.column("anchor").to_numpy().view(np.uint64)[:, None])
    between = near[row, change]
    order = np.argsort(between)
    between, row = between[order], row[order]
    a, b = given[row[:-1]], given[row[1:]]
    linked = (between[1:] == between[:-1]) & (a != b)
    return pa.table({"a": a[linked], "b": b[linked]})


def find_links(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """a and b: links that connect all of the distinct fingerprints which differ in at most two bits."""
    placed = fingerprints.mapInArrow(lambda batches: map(place, batches), "fingerprint long, anchor long")
    shared = stored(placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    groups = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // crowded
    # the slices of a crowded anchor each hold some of the neighbours, and all fingerprints that have one of them
    slices = F.when(F.col("n") <= crowded, F.array(F.lit(0).cast("long"))).otherwise(F.expr(
        f"array_distinct(transform(sequence(-1, 63), b -> pmod(xxhash64(if(b < 0, fingerprint, fingerprint ^ shiftleft(1L, b))), 65 * n div {crowded})))"))
    copies = placed.join(shared, "anchor").select("fingerprint", "anchor", F.explode(slices).alias("slice"))
    group = F.pmod(F.xxhash64("anchor", "slice"), F.lit(groups))
    return copies.groupBy(group.alias("group")).applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id (the smallest connected doc_id) for each row of docs."""
    ship_package(docs.sparkSession)

    def prepare():
        return lambda column: [np.array([fingerprint(t.as_py(), n) for t in column], np.uint64).view(np.int64)]

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    marked = stored(map_texts(texts, "text", ["doc_id"], [StructField("fingerprint", LongType())], prepare))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    connected = components(find_links(distinct.select("fingerprint")))
    labels = distinct.join(connected, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    labels = labels.join(labels.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    return marked.join(labels.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of those with similar ones."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
