"""Token counts: most pieces of a text are single tokens, so only the others need merging.

A byte-level BPE tokenizer cuts a text into pieces by a pattern and merges
bytes within each piece. A vocabulary entry that is a piece of its own and
that merging leads to is one token wherever it occurs. `whole_tokens` proves
this for every entry once, on the driver; tasks then count such pieces by
looking them up, and merge only pieces that are not among them, once for each
distinct piece that a task meets.

Defined cases: a null or empty text has no tokens; the string of an added
special token inside a text is that one token, as the tokenizer reads it by
default; repeated rows are counted alike.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField

from streamtally.llm.words import map_texts, raw
from streamtally.sources.tables import read_table

TOKEN_LIMIT = 1024
#: Pieces whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000
WHITE = r"\t-\r \x85\xa0  -     　"


@cache
def category(letter: str) -> str:
    """All characters of a general category (L: letters, N: numbers) as ranges for a character class."""
    ranges, start = [], None
    for c in range(sys.maxunicode + 2):
        has = c <= sys.maxunicode and unicodedata.category(chr(c))[0] == letter
        if has and start is None:
            start = c
        elif not has and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{c - 1:08x}")
            start = None
    return "".join(ranges)


@cache
def piece_pattern() -> re.Pattern:
    """The pieces within which byte-level BPE merges: contractions, words, numbers, other signs, white space."""
    letters, numbers = category("L"), category("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE}{letters}{numbers}]+"
                      f"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Byte strings of a byte-level BPE file with their merge ranks, and its added tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, added = byte_letters(), [t["content"] for t in content["added_tokens"]]
    return {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
            if token not in added}, added


def merger(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder that merges the bytes of a whole string, without cutting it first."""
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def whole_tokens(ranks: dict[bytes, int]) -> set[str]:
    """Vocabulary strings that are one piece by the pattern and that merging turns into one token."""
    merge, pieces, found = merger(ranks), piece_pattern(), set()
    for token in ranks:
        try:
            string = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if pieces.findall(string) == [string] and len(merge.encode_ordinary(string)) == 1:
            found.add(string)
    return found


class Counts(dict):
    """Tokens of each piece: known for whole tokens, merged at first sight for others."""

    def __init__(self, ranks: dict[bytes, int], whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.merge, self.whole = merger(ranks).encode_ordinary, whole

    def __missing__(self, piece: str) -> int:
        n = len(self.merge(piece))
        if len(self) >= REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n
        return n


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """The columns `keep` of docs (default: all) with each text's bytes and tokens by the BPE file `tokenizer`."""
    ranks, added = read_vocabulary(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added, whole_tokens(ranks)))

    def prepare():
        ranks, added, whole = shared.value
        counts, pieces = Counts(ranks, whole).__getitem__, piece_pattern().findall
        special = re.compile("|".join(map(re.escape, added)) or r"(?!)")

        def count(string: str) -> int:
            parts = special.split(string) if any(a in string for a in added) else [string]
            return sum(sum(map(counts, pieces(part))) for part in parts) + len(parts) - 1

        def compute(column: pa.Array) -> list:
            tokens = np.array([count(t.as_py() or "") for t in column], np.int64)
            return [np.diff(raw(column)[1]), tokens, tokens > limit]

        return compute

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return map_texts(docs, text, docs.columns if keep is None else keep, fields, prepare)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, base_dir, "documents"), tokenizer, keep=["doc_id"])
