"""Reading the input tables.

Every job reads its inputs as Parquet from a base folder holding one
`<name>.parquet` per table. Reads are lazy and column-pruned by the jobs'
own projections, so a job touching two columns of a topic reads only those.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topics(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """Several topic tables as one envelope DataFrame (bag union)."""
    frames = [read_table(spark, base_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_table_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of a Parquet table or no rows where nothing has been written yet."""
    try:
        names = [f.split()[0] for f in _top_level_fields(schema)]
        return spark.read.schema(schema).parquet(table).select(*names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _top_level_fields(schema: str) -> list[str]:
    """Splits a DDL schema string into its top-level field definitions."""
    fields, depth, current = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append(current.strip())
            current = ""
        else:
            current += ch
    if current.strip():
        fields.append(current.strip())
    return fields
