"""Where jobs keep the tables and files that they write.

Each run gets a new folder under the shared checkpoint folder, unless the
caller names one. Tables are Parquet; a run never writes over another's table:
in a folder that already has it, a table gets a new name.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from streamtally.session import checkpoint_root


def results_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """out_dir, or a new folder for one run of the job."""
    return out_dir or os.path.join(checkpoint_root(spark), "results", f"{job}-{uuid.uuid4().hex}")


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """df written as the table `name` of the folder, and read back."""
    path = os.path.join(folder, f"{name}.parquet")
    try:
        df.write.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        path = os.path.join(folder, f"{name}-{uuid.uuid4().hex}.parquet")
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path there; for use within tasks."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
