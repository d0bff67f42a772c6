"""Posting card transactions as they arrive, with Structured Streaming.

The stream of card-transaction rows is consumed with ``foreachBatch``; each
micro-batch is posted with the batch operator (``operators.posting``) against
the state left by the previous batch, so the result after the whole stream
equals one batch posting of the same rows.

State lives in ``state_dir`` as one folder per micro-batch:

``batches/<id>/outcomes``, ``batches/<id>/accounts``, ``batches/<id>/bank_cards``
    written first, then a ``_published`` marker (``plans.snapshots``);
``log``
    one appended row per published batch, naming its folder.

Restarts and replays are harmless:

* Structured Streaming's checkpoint re-delivers an unfinished batch under the
  same id; a batch whose folder is already published is only re-logged, never
  posted twice;
* a row whose ``transaction_id`` already has an outcome (a replayed delivery)
  is dropped before posting. The lookup only reads outcomes with ids at or
  above the batch's smallest id, which Parquet statistics skip cheaply.

No watermark is used: a row is posted whatever its date.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import posting
from ledgerline.plans import snapshots
from ledgerline.sources.tables import BankTables


def _log_path(state_dir: str) -> str:
    return os.path.join(state_dir, "log")


def _batch_dir(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, "batches", f"{batch_id:012d}")


def published_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(batch_id, path)`` of every published batch, from the log."""
    try:
        return spark.read.parquet(_log_path(state_dir)).dropDuplicates(["batch_id"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # a log that can't be read must not start anew
            raise
        return spark.createDataFrame([], "batch_id long, path string")


def current_state(spark: SparkSession, db: BankTables, state_dir: str) -> tuple[BankTables, list[str]]:
    """Tables after the latest published batch, and the folders of all published batches."""
    logged = sorted((r.batch_id, r.path) for r in published_batches(spark, state_dir).collect())
    if not logged:
        return db, []
    latest = logged[-1][1]
    state = db.replace(accounts=spark.read.parquet(snapshots.table_dir(latest, "accounts")),
                       bank_cards=spark.read.parquet(snapshots.table_dir(latest, "bank_cards")))
    return state, [p for _, p in logged]


def applied_outcomes(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    if not folders:
        return None
    return spark.read.parquet(*[snapshots.table_dir(f, "outcomes") for f in folders])


def post_batch(spark: SparkSession, db: BankTables, state_dir: str, batch: DataFrame,
               batch_id: int) -> None:
    """Post one micro-batch exactly once."""
    folder = _batch_dir(state_dir, batch_id)
    logged = published_batches(spark, state_dir).filter(F.col("batch_id") == batch_id)
    if snapshots.is_published(spark, folder):
        if logged.isEmpty():
            _append_log(spark, state_dir, batch_id, folder)
        return
    state, folders = current_state(spark, db, state_dir)
    commands = batch.dropDuplicates(["transaction_id"])
    done = applied_outcomes(spark, folders)
    if done is not None:
        low = commands.agg(F.min("transaction_id")).first()[0]
        if low is not None:
            seen = done.filter(F.col("transaction_id") >= low).select("transaction_id")
            commands = commands.join(seen, "transaction_id", "left_anti")
    folded = posting.fold_outcomes(posting.prepare_commands(state, commands))
    folded.write.mode("overwrite").parquet(os.path.join(folder, "folded"))
    folded = spark.read.parquet(os.path.join(folder, "folded"))
    new_db = posting.new_snapshot(state, commands, folded)
    snapshots.publish(spark, folder, {
        "outcomes": posting.outcomes_view(folded),
        "accounts": new_db.accounts,
        "bank_cards": new_db.bank_cards,
        "posted": new_db.card_transactions,
    })
    _append_log(spark, state_dir, batch_id, folder)


def _append_log(spark: SparkSession, state_dir: str, batch_id: int, folder: str) -> None:
    (spark.createDataFrame([(batch_id, folder)], "batch_id long, path string")
     .coalesce(1).write.mode("append").parquet(_log_path(state_dir)))


def start_posting_stream(db: BankTables, source: DataFrame, state_dir: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start posting the streaming DataFrame ``source`` of card-transaction rows."""
    spark = source.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        post_batch(spark, db, state_dir, batch, batch_id)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All outcomes posted so far, one row per transaction id."""
    folders = [r.path for r in published_batches(spark, state_dir).collect()]
    done = applied_outcomes(spark, folders)
    if done is None:
        return spark.createDataFrame(
            [], "transaction_id long, account_id long, status string, reason string, "
                "balance_after decimal(10,2)")
    return done
