"""Tables kept between steps, rows numbered in order, and connected components of a graph held as a table of links."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.words import free_name
from streamtally.session import checkpoint_root


#: Whether Spark removes a query's shuffle files when the query ends, rather than after some later garbage collection.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder and read back, so later steps survive lost executors.

    The shuffle files that df took are freed at once, so a job of many steps
    needs the disk of its largest step, not of all of them.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], number: str) -> DataFrame:
    """df, stored in the given order (nulls first), with a column `number` that counts its rows from 0.

    Rows are dealt to tasks by ranges, so no task sorts the whole table. What
    is sent to all executors has one row for each of these tasks.
    """
    at = free_name(df, "at")
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()))
    task = F.shiftright(at, 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = sizes.select("task", F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(before), task == F.col("task"))
    return placed.select(*df.columns, (F.col("before") + F.col(at).bitwiseAND((1 << 33) - 1)).alias(number))


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest reachable node) for every node of links(a, b).

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest of them, until each component is a star; the rounds grow with the
    logarithm of the graph's size. A node's neighbours are aggregated before
    they are shuffled and never gathered in one place.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == mark or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        mark = found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least).distinct())
