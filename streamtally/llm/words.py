"""Whole Arrow columns of text as numpy arrays of words, shared by the operators of this package.

Work goes over slices that fit a processor's cache, so a batch of very long
texts needs no more memory than one of short texts; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from streamtally.session import ship_package

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """The words of a column: those of row i are bounds[i]:bounds[i + 1] of the other arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until df has no such column (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: list[StructField],
              prepare: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """The columns `keep` of docs, then one column for each of `fields`, computed from whole texts.

    prepare() runs once in each task; the function that it returns gets a
    slice of the text column and returns one array for each field. A column of
    docs whose name is that of a field gives way to it.
    """
    ship_package(docs.sparkSession)
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    names = [*keep, *(f.name for f in fields)]
    sent = docs.select(*dict.fromkeys([*keep, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                columns = [pa.array(c) if isinstance(c, np.ndarray) else c for c in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], names)

    return sent.mapInArrow(run, StructType([*(sent.schema[c] for c in keep), *fields]))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in order, in slices whose texts hold SLICE_BYTES or are a single row."""
    if not batch.num_rows:
        return
    _, offsets = raw(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) one after the other, and the offset of each row."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered over all bits, one to one."""
    x = (x ^ (x >> _HALF)) * _ODD_2
    x ^= x >> _HALF
    x *= _ODD_2
    x ^= x >> _HALF
    return x


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    x = a * _ODD_1 + b
    x ^= x >> _HALF
    x *= _ODD_2
    x ^= x >> _HALF
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time for all spans together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = mixed((eight[starts] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD_1)
    rest, done = np.flatnonzero(length > 8), 8
    while rest.size:
        more = eight[starts[rest] + done] & _FIRST_BYTES[np.minimum(length[rest] - done, 8)]
        out[rest] = joined(out[rest], more)
        done += 8
        rest = rest[length[rest] > done]
    return out


def spans(outside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that are not `outside`, cut where a row ends."""
    inside = ~outside
    first, last = inside.copy(), inside.copy()
    first[1:] &= outside[:-1]
    last[:-1] &= outside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    first[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[edge]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(column: pa.Array, lower: bool = False) -> Words:
    """Words between the six ASCII white-space characters; `lower` folds A-Z only."""
    data, offsets = raw(column)
    if lower:
        data = _LOWER[data]
    starts, ends = spans(_SPACE[data], offsets)
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive values, built from runs of doubled length."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    out, have, run, size = None, 0, values, 1
    while True:
        if width & size:
            if out is None:
                out = run
            else:
                tail = run[have:]
                out = joined(out[:len(tail)], tail)
            have += size
        if have == width:
            return out[:len(values) - width + 1]
        run = joined(run[:-size], run[size:])
        size *= 2


def in_one_row(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` words of a column, whether it lies within one row."""
    n = int(bounds[-1])
    whole = np.ones(max(n - width + 1, 0), bool)
    for back in range(1, width):
        at = bounds[1:-1] - back
        at = at[(at >= 0) & (at < len(whole))]
        whole[at] = False
    return whole


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in one of the runs of `width` words at `starts` (distinct)."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:-1]) > 0


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
