"""The posting stream equals batch posting, across a restart and a replayed file."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import posting
from ledgerline.schema import SCHEMAS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import load_bank
from ledgerline.streaming.posting_stream import start_posting_stream, stream_outcomes


def test_restart_and_replay(spark, sf0001):
    db = load_bank(spark, sf0001)
    run_dir = new_run_dir(spark, "stream-test")
    incoming = os.path.join(run_dir, "incoming")
    rows = db.card_transactions
    lo, hi = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    bounds = [lo + i * ((hi - lo) // 4 + 1) for i in range(4)] + [hi + 1]

    def stage(i):
        (rows.filter((F.col("transaction_id") >= bounds[i]) & (F.col("transaction_id") < bounds[i + 1]))
         .coalesce(1).write.mode("append").parquet(incoming))

    def run():
        source = (spark.readStream.schema(SCHEMAS["card_transactions"])
                  .option("maxFilesPerTrigger", 1).parquet(incoming))
        start_posting_stream(db, source, os.path.join(run_dir, "state"),
                             os.path.join(run_dir, "checkpoint")).awaitTermination()

    stage(0)
    stage(1)
    run()
    stage(1)  # the same rows delivered again
    stage(2)
    stage(3)
    run()
    got = Counter(tuple(r) for r in stream_outcomes(spark, os.path.join(run_dir, "state")).collect())
    _, outcomes, _ = posting.post_transactions(db, db.card_transactions)
    want = Counter(tuple(r) for r in outcomes.collect())
    assert got == want
