"""Packing: token ids of documents in sequences of one length, balanced by the cost of attention.

Each task tokenises the documents that it reads and packs them in groups of
GROUP_SEQUENCES sequences, so nothing is shuffled and memory stays bounded.
A piece of n tokens is taken to cost n + n * n / QUADRATIC. Documents go in
descending order of cost, each to the cheapest sequence that has room for it;
one that fits nowhere is cut. Every sequence of a group is filled; what is
left over joins the next group, and at the end of a task it fills sequences
whose lengths are powers of two, which need no padding either.

Defined cases: a null or empty text is its end token alone; repeated rows are
packed one by one; sequence ids are unique but not contiguous.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from streamtally.llm.tokens import REMEMBERED, WHITE, byte_letters, category
from streamtally.llm.words import slices
from streamtally.session import ship_package
from streamtally.sources.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_SEQUENCES = 256
#: Length at which the quadratic part of a piece's cost equals the linear part.
QUADRATIC = 512
END_TOKEN = 1


class WordIds(dict):
    """Little-endian 32-bit ids of each string between white space, for a BPE file whose words end in `</w>`.

    Merging runs with a zero byte in place of that mark, so texts that hold
    one, separators that only Python counts as white space, or special tokens
    are left to the tokenizer itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = [t["content"] for t in content["added_tokens"]]
        letters, ranks = byte_letters(), {}
        for token, rank in content["model"]["vocab"].items():
            if token not in added:
                word = token.removesuffix("</w>")
                ranks[bytes(letters[c] for c in word) + b"\0" * (word != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        letter, number = category("L"), category("N")
        self.pieces = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{WHITE}{letter}{number}]+").findall
        self.unusual = re.compile("|".join(["[\0\x1c-\x1f]", *map(re.escape, added)])).search
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, string: str) -> bytes:
        normal = string if string.isascii() else unicodedata.normalize("NFC", string)
        lower = "".join(map(str.lower, normal)) if "Σ" in normal else normal.lower()
        ids = [i for piece in self.pieces(lower) for i in self.merge(piece + "\0")]
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[string] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.unusual(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


def assign(lengths: list[int], rooms: list[int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Fills sequences that have `rooms` tokens each with documents of `lengths` tokens.

    Returns the pieces as (document, start, length, sequence) in the order in
    which each sequence gets them, and what is left over as (document, start).
    """
    room, cost = np.array(rooms), np.zeros(len(rooms))
    pieces, left = [], []
    for doc in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        start = 0
        while start < lengths[doc]:
            size = lengths[doc] - start
            fits = room >= size
            if not fits.any():
                fits = room > 0
                if not fits.any():
                    left.append((doc, start))
                    break
            at = int(np.where(fits, cost, np.inf).argmin())
            size = min(size, int(room[at]))
            pieces.append((doc, start, size, at))
            room[at] -= size
            cost[at] += size + size * size / QUADRATIC
            start += size
    return pieces, left


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents with their token ids (little-endian 32-bit) and their place in a sequence."""
    ship_package(docs.sparkSession)
    sent = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([sent.schema["doc_id"]] + [StructField(n, LongType()) for n in (
        "start", "length", "doc_tokens", "sequence_id", "offset")] + [StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordIds(tokenizer).encode, np.array([END_TOKEN], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # id, ids from start on, start, tokens of the document

        def packed(rooms: list[int]) -> pa.RecordBatch:
            nonlocal next_id, waiting
            pieces, left = assign([len(w[1]) // 4 for w in waiting], rooms)
            offsets, rows = [0] * len(rooms), []
            for doc, start, size, at in pieces:
                doc_id, ids, before, tokens = waiting[doc]
                rows.append((doc_id, before + start, size, tokens, next_id + at, offsets[at], ids[4 * start:4 * (start + size)]))
                offsets[at] += size
            waiting = [(waiting[d][0], waiting[d][1][4 * s:], waiting[d][2] + s, waiting[d][3]) for d, s in left]
            next_id += len(rooms)
            types = [ids_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

        total = 0
        for batch in batches:
            ids_type = batch.schema.field("doc_id").type
            for part in slices(batch, "text"):
                for doc_id, string in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(string or "") + end
                    waiting.append((doc_id, ids, 0, len(ids) // 4))
                    total += len(ids) // 4
                if total >= GROUP_SEQUENCES * length:
                    yield packed([length] * (total // length))
                    total %= length
        if total >= length:
            yield packed([length] * (total // length))
            total %= length
        if total:
            yield packed([1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1])

    return sent.mapInArrow(run, schema)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in its sequence, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, base_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
