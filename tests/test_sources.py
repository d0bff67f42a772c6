"""Schema-checked reads, clustered layout and snapshot publishing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import lookups
from ledgerline.plans import snapshots
from ledgerline.session import new_run_dir
from ledgerline.sources.clustered import write_clustered_transactions
from ledgerline.sources.tables import SchemaMismatch, load_bank, read_table


def test_read_table_refuses_other_types(spark, sf0001):
    path = f"{new_run_dir(spark, 'bad-schema')}/card_transactions"
    (spark.read.parquet(os.path.join(sf0001, "card_transactions.parquet"))
     .withColumn("amount", F.col("amount").cast("double"))
     .write.parquet(path))
    with pytest.raises(SchemaMismatch):
        read_table(spark, "card_transactions", path)
    missing = f"{new_run_dir(spark, 'bad-schema')}/card_transactions"
    spark.read.parquet(os.path.join(sf0001, "card_transactions.parquet")).drop("date").write.parquet(
        missing)
    with pytest.raises(SchemaMismatch):
        read_table(spark, "card_transactions", missing)


def test_clustered_files_cover_narrow_card_ranges(spark, sf001):
    db = load_bank(spark, sf001)
    path = f"{new_run_dir(spark, 'clustered')}/card_transactions"
    write_clustered_transactions(db.card_transactions, path, files=8)
    local = path.replace("file:", "")
    spans = []
    for name in sorted(os.listdir(local)):
        if name.endswith(".parquet"):
            stats = pq.ParquetFile(os.path.join(local, name)).metadata.row_group(0).column(2)
            spans.append((stats.statistics.min, stats.statistics.max))
    assert len(spans) == 8
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    clustered = db.replace(card_transactions=spark.read.parquet(path))
    rows = lookups.card_transactions_in_range(clustered, [55], dt.date(2023, 1, 1),
                                              dt.date(2023, 5, 1))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bank_card_id" in plan
    assert rows.count() == lookups.card_transactions_in_range(
        db, [55], dt.date(2023, 1, 1), dt.date(2023, 5, 1)).count()
    assert spark.read.parquet(path).count() == db.card_transactions.dropDuplicates(
        ["transaction_id"]).count()


def test_unpublished_snapshot_is_refused(spark):
    folder = f"{new_run_dir(spark, 'snap')}/snapshot"
    snapshots.write_table(spark.range(3), folder, "t")
    with pytest.raises(FileNotFoundError):
        snapshots.read_published(spark, folder, "t")
    snapshots.mark_published(spark, folder, ["t"])
    assert snapshots.read_published(spark, folder, "t").count() == 3
