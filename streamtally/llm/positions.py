"""Word positions of texts as rows, in built-in functions only.

Spark compiles the split, the positions and what is computed from the words at
each position into one loop over a text, so neither the words nor the
positions are ever stored or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size, as JSON text, up to which a lookup table is sent to all executors.
BROADCAST_BYTES = 64 << 20


def text_words(text: str | Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, in lower case; null has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def at_positions(docs: DataFrame, words: str, position: str, width: int, times: int = 1) -> DataFrame:
    """A row for each position that `width` words follow, `times` times as `position` = times * place + 0, 1, ...

    Texts with fewer words get one row whose position is null. (An inner
    explode would make Spark split every text twice, to filter these first.)
    """
    last = times * (F.size(words) - width + 1) - 1
    return docs.withColumn(position, F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))))


def is_small(table: DataFrame) -> bool:
    """Whether a table may be sent to all executors."""
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def lookup(table: DataFrame) -> DataFrame:
    """table, marked for sending to all executors if it is small; otherwise Spark shuffles both sides of a join."""
    return F.broadcast(table) if is_small(table) else table
