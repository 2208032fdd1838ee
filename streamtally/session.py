"""Session settings the jobs rely on, and where they keep checkpoints.

Jobs never create a session themselves; `build_session` is for command-line
use and tests. The jobs need UTC session time (epoch arithmetic on broker
timestamps) and accept JSON objects with repeated keys the way common JSON
readers do (the last value wins).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "streamtally",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running "
                           "jobs that checkpoint or keep streaming state")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points DataFrame.checkpoint() at a folder under spark.checkpoint.dir when the context has none."""
    import os

    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "lineage"))


def materialize(df):
    """Writes df once to the checkpoint folder and returns it read back (lineage cut, reusable by branches).

    Used where several branches of a job would otherwise recompute an
    expensive input (such as parsed topic records).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers in a local session (once per application).

    Jobs that run Python on executors (pandas state functions, mapInPandas)
    call this. On a cluster the package is expected on the workers already
    (installed, or passed with --py-files), and nothing is done; in local
    mode the package is zipped on the driver and added with addPyFile.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="streamtally-pkg-")
    archive = os.path.join(folder, "streamtally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("streamtally", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
