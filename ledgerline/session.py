"""Spark session settings and shared output folders.

Everything the library writes (snapshots, quarantined rows, report folders,
lineage cuts) lives under one *work root*. On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; the library never invents a
machine-local folder there. Only a local-mode session without the setting gets
a fresh temporary folder, which is then recorded in the session so every later
call agrees on it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: AQE re-plans joins at run time and splits
# skewed shuffle partitions; UTC keeps dates stable; Arrow moves batches to the
# single Python step (the posting fold).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and lineage cuts.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode (tests, a laptop), a new temporary folder is created and
    stored in the session; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the work root, which the first write to it creates."""
    return os.path.join(work_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind."""
    before = spark.conf.get(FREE_SHUFFLES_KEY)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint under the work root; the shuffles that led to it are freed at once.

    Without that, a job of many steps holds the shuffle files of all of them until the driver collects garbage.
    """
    spark = df.sparkSession
    work_root(spark)
    with freed_shuffles(spark):
        return df.select("*").checkpoint()  # a new query, so no other action relies on its shuffles


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the work root and read back; the shuffles that led to it are freed at once.

    Parquet takes a fraction of a checkpoint's space, and later joins know how large the result is.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
