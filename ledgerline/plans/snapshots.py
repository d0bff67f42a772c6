"""Publishing multi-table snapshots.

Parquet has no multi-table transactions, so a job that changes several tables
writes a complete new snapshot folder (one ``<table>.parquet`` per table) and only then
writes a ``_published`` marker. Readers accept a snapshot only when the
marker exists, so a job that dies half-way leaves nothing a reader would use.
The marker is itself a tiny Spark write, so it works on any file system Spark
can write to.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import SCHEMAS
from ledgerline.session import freed_shuffles

MARKER = "_published"


def table_dir(snapshot: str, name: str) -> str:
    return os.path.join(snapshot, f"{name}.parquet")


def write_table(df: DataFrame, snapshot: str, name: str) -> str:
    path = table_dir(snapshot, name)
    with freed_shuffles(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return path


def stored_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """A table of a snapshot that is still being written."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_dir(snapshot, name))


def publish(spark: SparkSession, snapshot: str, tables: dict[str, DataFrame]) -> str:
    """Write every table of ``tables`` into ``snapshot``, then mark it published."""
    for name, df in tables.items():
        write_table(df, snapshot, name)
    mark_published(spark, snapshot, sorted(tables))
    return snapshot


def mark_published(spark: SparkSession, snapshot: str, names: list[str]) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    (spark.createDataFrame([(stamp, names)], "published_at string, tables array<string>")
     .coalesce(1).write.mode("overwrite").json(os.path.join(snapshot, MARKER)))


def is_published(spark: SparkSession, snapshot: str) -> bool:
    try:
        return spark.read.json(os.path.join(snapshot, MARKER)).count() > 0
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_published(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """One table of a published snapshot; refuses unpublished snapshots."""
    if not is_published(spark, snapshot):
        raise FileNotFoundError(f"snapshot {snapshot} is not published")
    return spark.read.parquet(table_dir(snapshot, name))
