"""CSV files read in parallel, also where quoted fields span lines.

Spark deals out byte ranges of the files and reads whole lines from them. A
line that starts after an odd number of double quotes lies within a quoted
field, so each range reports how many it holds, and sums over the ranges
before it tell where the records of a file begin. No range waits for another,
and a file of any size is read by many tasks.

Defined cases: quotes are taken to be balanced, as writers of CSV leave them; a
field never closed runs to the end of its file; a line feed ends a line, and a
carriage return before it goes with it at the end of a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import ordered
from streamtally.session import materialize


def csv_records(spark: SparkSession, path: str, folder_column: str | None = None) -> DataFrame:
    """file_path, line_no (from 1) and line for each record of the CSV files under path.

    With folder_column, files lie in folders `<folder_column>=<value>`, and
    file_path is that value.
    """
    schema = "value string" + (f", `{folder_column}` string" if folder_column else "")
    name = F.coalesce(folder_column, F.lit("")) if folder_column else F.col("_metadata.file_path")
    text = spark.read.schema(schema).option("lineSep", "\n").text(path)
    lines = materialize(text.select(
        name.alias("file_path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes")))
    counted = ordered.running(lines, ["file_path"], ["at"], F.col("start"), {"before": ("sum", "quotes")}, inclusive=False)
    begins = (F.col("before") % 2 == 0).cast("int")
    numbered = ordered.running(counted.withColumn("begins", begins), ["file_path"], ["at"], F.col("start"), {"line_no": ("sum", "begins")})
    parts = F.array_sort(F.collect_list(F.struct("start", "at", "value")))
    whole = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    return numbered.groupBy("file_path", "line_no").agg(F.regexp_replace(whole, r"\r\z", "").alias("line"))
