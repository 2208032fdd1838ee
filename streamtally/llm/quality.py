"""Quality rules: how well a text compresses tells prose from repetition and from noise.

Each whole text and each of its chunks of fixed size is compressed with
zstandard; the last chunk ends at the end of the text and may overlap the one
before. Prose compresses within a band that rises with length, as the
compressor has more to refer back to. Text above its band repeats itself;
text below it is noise, such as encoded data. A text is kept if its own ratio
lies in the band of its length and little of it is in chunks outside theirs, so
a long text does not hide a long run of junk. Texts shorter than a chunk are
judged as a whole only.

Defined cases: a null or empty text has no words and fails; columns of the
input that bear an output's name give way to it; repeated rows are judged
alike, each by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from streamtally.llm.words import (covered, in_one_row, joined, map_texts, mixed, rolling, row_of, row_sums, span_hashes,
                                   spans, words)
from streamtally.sources.tables import read_table

#: Least length in bytes, then the lowest and the highest ratio of raw to compressed size for such texts.
BANDS = [(0, 0.0, 2.5), (256, 1.05, 3.0), (1024, 1.25, 3.5), (4096, 1.4, 4.5), (16384, 1.5, 6.0)]
CHUNK_BYTES = 4096
#: Ratios of a chunk, and the share of a text that may be in chunks outside.
CHUNK_BAND = (1.3, 4.5)
BAD_CHUNK_SHARE = 0.2
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True

FIELDS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
    StructField("ratio", DoubleType()), StructField("bad_chunk_share", DoubleType())]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs again; the second array marks all but the first of each key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_time = again.copy()
    any_time[order[:-1][same]] = True
    return any_time, again


def in_band(size: np.ndarray, ratio: np.ndarray, bands: list[tuple[int, float, float]]) -> np.ndarray:
    least, low, high = np.array(bands).T
    at = np.searchsorted(least, size, "right") - 1
    return (ratio >= low[at]) & (ratio <= high[at])


def quality_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  bands: list[tuple[int, float, float]] = BANDS) -> DataFrame:
    """The columns `keep` of docs (default: all) with counts, compression ratios and the verdict `kept`."""

    def prepare():
        compressor = zstandard.ZstdCompressor(level=3)

        def compute(column: pa.Array) -> list:
            w = words(column)
            n_words = np.diff(w.bounds)
            row = row_of(w.bounds).astype(np.uint64)
            inside = np.add.reduceat((w.data & 0xC0) != 0x80, np.stack([w.starts, w.ends], 1).ravel()[:-1],
                                     dtype=np.int64)[::2] if len(w.starts) else np.zeros(0, np.int64)
            windows = np.flatnonzero(in_one_row(w.bounds, REPEAT_WORDS))
            keys = joined(rolling(w.hashes, REPEAT_WORDS)[windows], mixed(row[windows]))
            n_repeat = row_sums(covered(windows[repeated(keys)[0]], REPEAT_WORDS, len(w.hashes)), w.bounds)

            starts, ends = spans(_NEWLINE[w.data], w.offsets)
            line_row = np.searchsorted(w.offsets, starts, "right") - 1
            with_word = np.searchsorted(w.starts, starts) < np.searchsorted(w.starts, ends)
            keys = joined(span_hashes(w.data, starts[with_word], ends[with_word]), mixed(line_row[with_word].astype(np.uint64)))
            n_dup = np.bincount(line_row[with_word][repeated(keys)[1]], minlength=len(column))

            size = np.diff(w.offsets)
            ratio, bad = np.zeros(len(size)), np.zeros(len(size))
            for i in np.flatnonzero(size):
                whole = w.data[w.offsets[i]:w.offsets[i + 1]]
                ratio[i] = size[i] / len(compressor.compress(whole))
                if size[i] >= CHUNK_BYTES:
                    # each chunk counts for the bytes that no earlier one holds
                    ends = np.append(np.arange(CHUNK_BYTES, size[i], CHUNK_BYTES), size[i])
                    chunks = np.array([CHUNK_BYTES / len(compressor.compress(whole[k - CHUNK_BYTES:k])) for k in ends])
                    outside = (chunks < CHUNK_BAND[0]) | (chunks > CHUNK_BAND[1])
                    bad[i] = np.diff(ends, prepend=0)[outside].sum() / size[i]
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
            kept = ~failed & in_band(size, ratio, bands) & (bad <= BAD_CHUNK_SHARE)
            return [n_words, row_sums(inside, w.bounds), row_sums(_SYMBOL[w.data], w.offsets), n_dup, n_repeat,
                    failed, kept, ratio, bad]

        return compute

    return map_texts(docs, text, docs.columns if keep is None else keep, FIELDS, prepare)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, base_dir, "documents"), keep=["doc_id"])
