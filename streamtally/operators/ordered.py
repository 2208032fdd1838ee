"""Running (prefix) aggregates that stay parallel under skew.

A plain `Window.partitionBy(key).orderBy(...)` puts every row of a key into
one task, and a window with no key puts the whole table there. Topics have
hot keys (a live camera can hold a large share of all records), so running
sums and "latest so far" values are computed in two levels instead:

1. rows are cut into buckets that follow the order (a time or offset range),
   and the running value is computed within each (key, bucket) window;
2. each (key, bucket) is reduced to one total, the totals of earlier buckets
   are summed per key over the small bucket table, and that carry is joined
   back and combined with the local value.

The rows of step 1 are stored, so the input is computed once. Bucket width
bounds the rows sorted together; the carry table has one row per (key,
bucket), a small fraction of the input.

`running_top` follows the leaders of a ranking in the same way: what a range of
steps takes over from the ranges before is n names, however many there are.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import materialize, ship_package


def time_bucket(ts: Column | str, width_seconds: int = 60) -> Column:
    """Bucket of a timestamp: whole multiples of width_seconds since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000))


def offset_bucket(offset: Column | str, width: int = 1 << 16) -> Column:
    """Bucket of a topic offset: ranges of `width` consecutive offsets."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(width))


def running(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
            specs: dict[str, tuple[str, Column | str]], inclusive: bool = True) -> DataFrame:
    """Adds one running aggregate column per spec, over all earlier rows and,
    when `inclusive`, the current row.

    specs maps an output name to ("sum", column) or ("max", column). `bucket`
    must not decrease along `order` within a key. Null inputs are skipped;
    a running sum with no inputs yet is 0, a running max is null.
    """
    b = "_bucket"
    data = df.withColumn(b, bucket)
    window = Window.partitionBy(*keys, b).orderBy(*order)
    local = window.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    for name, (agg, c) in specs.items():
        col = F.col(c) if isinstance(c, str) else c
        data = data.withColumn(f"_input_{name}", col)
    data = materialize(data.select("*", *[(F.sum if agg == "sum" else F.max)(f"_input_{name}").over(local).alias(f"_local_{name}")
                                         for name, (agg, _) in specs.items()]))

    totals = data.groupBy(*keys, b).agg(*[
        (F.sum if agg == "sum" else F.max)(F.col(f"_input_{name}")).alias(f"_total_{name}")
        for name, (agg, _) in specs.items()
    ])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, *[
        (F.sum if agg == "sum" else F.max)(F.col(f"_total_{name}")).over(earlier).alias(f"_carry_{name}")
        for name, (agg, _) in specs.items()
    ])
    out = data.join(carry, on=[*keys, b], how="left")
    for name, (agg, _) in specs.items():
        lc, cc = F.col(f"_local_{name}"), F.col(f"_carry_{name}")
        if agg == "sum":
            value = F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))
        else:
            value = F.when(lc.isNull(), cc).when(cc.isNull(), lc).otherwise(F.greatest(lc, cc))
        out = out.withColumn(name, value).drop(f"_input_{name}", f"_local_{name}", f"_carry_{name}")
    return out.drop(b)


def _leaders(n: int):
    """A function of one range's rows that follows the n names ahead from step to step."""
    def follow(rows: pa.Table) -> pa.Table:
        changes = sorted(zip(*(rows.column(c).to_pylist() for c in ("step", "name", "total"))), key=lambda r: r[0])
        ahead, out = {}, []
        for step, group in groupby(changes, key=lambda r: r[0]):
            asked = False
            for _, name, total in group:
                if name is None:
                    asked = True
                else:
                    ahead[name] = total
            ahead = dict(heapq.nsmallest(n, ahead.items(), key=lambda x: (-x[1], x[0])))
            if asked:
                out += [(step, rank, name, total) for rank, (name, total) in enumerate(ahead.items(), 1)]
        columns = list(zip(*out)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64()]
        of = rows.column("of").combine_chunks().take(pa.array([0] * len(out), pa.int32()))
        return pa.table([of, *map(pa.array, columns, kinds)], ["of", "step", "rank", "name", "total"])

    return follow


def running_top(totals: DataFrame, n: int, width: int = 1 << 10) -> DataFrame:
    """The n names with the largest running totals after each step asked for: of, step, rank, name, total.

    totals has the columns of (whose ranking it is, a struct), step (from 0),
    name and total: a row for each name whose total a step changes, with its
    total from then on, and a row without a name for each step whose leaders
    are asked for. Totals never fall, and every range of `width` steps up to
    the last has a row. Equal totals rank by name.

    A name that is not among the n leaders at the end of a range can return
    only by a row of its own, as the others never fall. So each range starts
    from n names, which are found by ranking whole ranges as steps.
    """
    ship_package(totals.sparkSession)
    rows = totals.select("of", F.col("step").cast("bigint").alias("step"), "name", F.col("total").cast("bigint").alias("total"),
                         F.floor(F.col("step") / width).alias("range"))
    if (rows.agg(F.max("range")).first()[0] or 0) > 0:
        ends = rows.where("name is not null").groupBy("of", "range", "name").agg(F.max("total").alias("total"))
        place = F.row_number().over(Window.partitionBy("of", "range").orderBy(F.desc("total"), "name"))
        best = ends.withColumn("place", place).where(F.col("place") <= n).select("of", F.col("range").alias("step"), "name", "total")
        asked = rows.select("of", F.col("range").alias("step")).distinct().select(
            "*", F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("total"))
        before = running_top(materialize(best.unionByName(asked)), n, width)
        rows = rows.unionByName(before.select("of", F.lit(-1).cast("bigint").alias("step"), "name", "total",
                                              (F.col("step") + 1).alias("range")))
    kind = rows.schema["of"].dataType.simpleString()
    return rows.groupBy("of", "range").applyInArrow(_leaders(n), f"of {kind}, step bigint, rank int, name string, total bigint")
