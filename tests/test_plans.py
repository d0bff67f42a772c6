"""Physical plans keep filters and column pruning at the scan and broadcast only fixed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.session import stored
from ledgerline.sources.tables import load_bank


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_back_reaches_the_scan(spark, sf001):
    db = load_bank(spark, sf001)
    plan = _plan(reports.transactions_by_card_type(db, dt.date(2023, 12, 31), months=6))
    assert "GreaterThanOrEqual(date,2023-06-30)" in plan
    # Only the columns the report needs are read from the transactions file.
    assert "ReadSchema: struct<transaction_id:bigint,bank_card_id:bigint,date:date>" in plan


def test_counts_are_taken_per_card_before_the_join(spark, sf001):
    db = load_bank(spark, sf001)
    plan = reports.most_active_customers(db, dt.date(2023, 12, 31))._jdf.queryExecution() \
        .optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0
    # The per-card aggregate sits below the join to the card owners.
    assert "Aggregate [bank_card_id" in plan[join_at:]


def test_fixed_type_table_is_broadcast(spark, sf001):
    db = load_bank(spark, sf001)
    plan = _plan(reports.internal_transactions(db))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_stored_steps_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {name for name in files.getAllFiles().mkString(" ").split() if "shuffle_" in name}

    before = shuffles()
    kept = stored(spark.range(1000).groupBy((F.col("id") % 8).alias("n")).count(), "test")
    assert shuffles() <= before
    assert [r["count"] for r in kept.collect()] == [125] * 8
