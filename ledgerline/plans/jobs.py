"""Runnable jobs: each takes a session and a folder of Parquet tables.

A job opens the bank tables in ``tables_dir`` under their declared schemas,
runs one operator with the department's standing parameters (``as_of`` is the
close of the data period, 2023-12-31) and returns the result DataFrame. Jobs
that change tables also write their new snapshot under the session's work
root (see ``ledgerline.session``).
"""

from __future__ import annotations

import datetime as dt
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import BANK_TABLES, RULES

from ledgerline.operators import customers, lookups, posting, pseudonyms, quality, reach, reports, routines, views, writes
from ledgerline.plans import restore, snapshots
from ledgerline.session import new_run_dir
from ledgerline.sources import clustered, dumps
from ledgerline.sources.tables import load_bank, read_named

AS_OF = dt.date(2023, 12, 31)


def run_recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_transactions(load_bank(spark, tables_dir), AS_OF, months=1)


def run_top_monthly_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_monthly_withdrawals(load_bank(spark, tables_dir), year=2023)


def run_above_average_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.above_average_accounts(load_bank(spark, tables_dir))


def run_request_counts_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_counts_by_customer(load_bank(spark, tables_dir))


def run_accounts_without_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.accounts_without_cards(load_bank(spark, tables_dir))


def run_least_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.least_active_accounts(load_bank(spark, tables_dir), AS_OF, months=3, n=10)


def run_counterpart_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.counterpart_activity(load_bank(spark, tables_dir), year=2023)


def run_transactions_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transactions_by_card_type(load_bank(spark, tables_dir), AS_OF, months=6)


def run_balance_stats_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.balance_stats_by_currency(load_bank(spark, tables_dir))


def run_local_branches_for_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.local_branches_for_customers(load_bank(spark, tables_dir))


def run_open_requests_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.open_requests_by_branch(load_bank(spark, tables_dir))


def run_balance_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.balance_by_branch(load_bank(spark, tables_dir))


def run_frozen_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frozen_accounts(load_bank(spark, tables_dir))


def run_low_rated_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_rated_employees(load_bank(spark, tables_dir), threshold="3.5")


def run_most_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_active_customers(load_bank(spark, tables_dir), AS_OF, months=1, n=5)


def run_idle_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.idle_employees(load_bank(spark, tables_dir), AS_OF, months=6)


def run_slow_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.slow_resolutions(load_bank(spark, tables_dir), days=20)


def run_internal_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.internal_transactions(load_bank(spark, tables_dir))


def run_longest_standing_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.longest_standing_customers(load_bank(spark, tables_dir), n=10)


def run_card_specialists_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_specialists_by_branch(load_bank(spark, tables_dir))


def run_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_customers(load_bank(spark, tables_dir))


def run_employee_feedback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.employee_feedback_summary(load_bank(spark, tables_dir))


def run_find_best_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routines.find_best_branches(load_bank(spark, tables_dir), n=7)


def run_card_transactions_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.card_transactions_in_range(load_bank(spark, tables_dir), [1, 55],
                                              dt.date(2023, 1, 1), dt.date(2023, 5, 1))


def run_requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.requests_by_status(load_bank(spark, tables_dir), ["Open", "Closed"])


def run_all_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.all_feedback(load_bank(spark, tables_dir))


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(load_bank(spark, tables_dir))


def run_check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_types(load_bank(spark, tables_dir))


def run_check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_enums(load_bank(spark, tables_dir))


def run_check_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_formats(load_bank(spark, tables_dir))


def run_check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(load_bank(spark, tables_dir))


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(load_bank(spark, tables_dir))


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(load_bank(spark, tables_dir))


def run_bank_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bank_integrity_audit(load_bank(spark, tables_dir))


def run_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as a table of its own and open it."""
    return materialize(spark, views.transaction_history(load_bank(spark, tables_dir)),
                       new_run_dir(spark, "history"), "transaction_history")


def run_request_backlog_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_backlog_by_week(load_bank(spark, tables_dir))


def run_customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_overview(load_bank(spark, tables_dir))


def run_link_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.link_duplicate_customers(load_bank(spark, tables_dir))


def run_clear_request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share all open requests out among the staff of their branches and close them as of today."""
    db = load_bank(spark, tables_dir)
    changes = writes.share_open_requests(db).select(
        F.col("request_id").alias("seq"), "request_id", "employee_id",
        F.lit("Closed").alias("request_status"), F.lit(AS_OF).alias("date_resolved"))
    run_dir = new_run_dir(spark, "request-backlog")
    new_db, outcomes = writes.update_service_requests(db, materialize(spark, changes, run_dir, "changes"))
    snapshots.publish(spark, f"{run_dir}/snapshot", {"service_requests": new_db.service_requests})
    return outcomes.select("request_id", "employee_id", "status", "reason", "duration_days")


def run_restore_bank_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load a folder of INSERT files as a new bank and list what became of every statement."""
    run_dir = new_run_dir(spark, "restore")
    outcomes = restore.restore_dump(restore.read_dump(spark, dump_dir), f"{run_dir}/snapshot")
    rejects = outcomes.filter(F.col("status") == "rejected")
    rejects.write.parquet(f"{run_dir}/rejects")
    return outcomes


def materialize(spark: SparkSession, df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` under the run folder and read it back, cutting its lineage."""
    path = f"{run_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def post_and_publish(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Post the whole transactions table in order and publish the new snapshot.

    The folded outcomes are written once; the new accounts, cards and posted
    transactions are derived from that file, written into a snapshot folder
    and published together. Returns the snapshot folder and the folded rows.
    """
    db = load_bank(spark, tables_dir)
    run_dir = new_run_dir(spark, "post-transactions")
    folded = materialize(spark, posting.fold_outcomes(
        posting.prepare_commands(db, db.card_transactions)), run_dir, "folded")
    new_db = posting.new_snapshot(db, db.card_transactions, folded)
    snapshot = f"{run_dir}/snapshot"
    snapshots.publish(spark, snapshot, {
        "accounts": new_db.accounts, "bank_cards": new_db.bank_cards,
        "card_transactions": new_db.card_transactions})
    return snapshot, folded


def run_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post all transactions in order and print them as account statements."""
    _, folded = post_and_publish(spark, tables_dir)
    return posting.account_statements(load_bank(spark, tables_dir), folded)


def run_post_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folded = post_and_publish(spark, tables_dir)
    return posting.outcomes_view(folded)


def run_reconcile_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folded = post_and_publish(spark, tables_dir)
    return posting.account_results(load_bank(spark, tables_dir), folded)


def run_balance_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a customer's accounts held when the customer filed a service request."""
    _, folded = post_and_publish(spark, tables_dir)
    return posting.balances_at_requests(load_bank(spark, tables_dir), folded)


def run_pseudonymize_bank(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the bank without identifying values and list its tokens.

    Without a ``secret``, a new one is drawn and forgotten, so the tokens of two runs can't be matched.
    """
    copy = pseudonyms.pseudonymize(load_bank(spark, tables_dir), secret or secrets.token_hex(32))
    snapshot = f"{new_run_dir(spark, 'pseudonyms')}/snapshot"
    snapshots.publish(spark, snapshot, {t: copy.table(t) for t in BANK_TABLES})
    return pseudonyms.tokens(copy.replace(**{t: snapshots.read_published(spark, snapshot, t) for t in pseudonyms.IDENTIFYING}))


def run_counterpart_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly summaries of who dealt with whom, and answer months and years from them."""
    monthly = materialize(spark, reach.monthly_reach(load_bank(spark, tables_dir)), new_run_dir(spark, "reach"), "monthly")
    return reach.reach_by_month_and_year(monthly)


def run_merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of each person, and publish customers with all that refers to them."""
    db, run_dir = load_bank(spark, tables_dir), new_run_dir(spark, "merged-customers")
    persons = materialize(spark, customers.link_duplicate_customers(db), run_dir, "merged_into")
    merged = customers.merge_customers(db, persons)
    snapshots.publish(spark, f"{run_dir}/snapshot", {t: merged.table(t) for t in ("customers", *customers.OWNED)})
    return customers.count_owned(db.replace(**{t: snapshots.read_published(spark, f"{run_dir}/snapshot", t)
                                               for t in ("customers", *customers.OWNED)}))


def run_card_validity_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_validity_mismatches(load_bank(spark, tables_dir))


def run_monthly_transaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_transaction_counts(load_bank(spark, tables_dir))


def run_read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "card_transactions")


def run_ingest_insert_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the dump lines; unparsable lines are written aside under the run folder."""
    pairs, rejects = dumps.parse_dump(read_named(spark, tables_dir, "dump_lines"))
    run_dir = new_run_dir(spark, "ingest-dump")
    rejects.write.mode("overwrite").parquet(f"{run_dir}/rejects")
    return pairs.select("line_id", "column_name", "value")


def run_load_insert_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction dump lines as typed card-transaction rows with fresh ids.

    Every tuple line gets the next id after the largest stored transaction id
    (rejected lines use theirs up too); lines that do not parse, or whose values
    do not fit the declared types, are written aside with their id and reason.
    Returns the loaded rows, each with the table rules it breaks, references to
    unknown rows among them (empty when none).
    """
    db = load_bank(spark, tables_dir)
    pairs, unparsed = dumps.parse_dump(read_named(spark, tables_dir, "dump_lines"))
    largest = db.card_transactions.agg(F.max("transaction_id")).first()[0] or 0
    rows, rejects = dumps.typed_rows(pairs, "card_transactions", largest + 1, unparsed)
    run_dir = new_run_dir(spark, "load-dump")
    rejects.write.parquet(f"{run_dir}/rejects")
    rows = materialize(spark, rows, run_dir, "rows")
    violations = quality.row_rule_violations(rows, "card_transactions",
                                             ["not_null", "type", "enum", "format"])
    for column, parent in RULES["card_transactions"].references.items():
        violations = violations.unionByName(quality.orphan_references(
            rows, "card_transactions", column, db.table(parent), parent).select(*violations.columns))
    broken = violations.groupBy("row_id").agg(F.array_sort(F.collect_set(
        F.concat_ws(":", "rule", "column_name"))).alias("broken_rules"))
    return (rows.join(broken.withColumnRenamed("row_id", "transaction_id"), "transaction_id", "left")
            .withColumn("broken_rules", F.coalesce(F.col("broken_rules"),
                                                   F.array().cast("array<string>"))))


def run_assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number incoming counterpart tuples after the largest existing counterpart id."""
    db = load_bank(spark, tables_dir)
    incoming = dumps.tuple_lines(read_named(spark, tables_dir, "dump_lines"),
                                 "Transaction_counterparts.sql").select("line_id")
    largest = db.counterparts.agg(F.max("counterpart_id")).first()[0] or 0
    return dumps.assign_serial_ids(incoming, "line_id", largest + 1).select(
        "line_id", "assigned_id")


def run_write_clustered_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_bank(spark, tables_dir)
    path = f"{new_run_dir(spark, 'clustered')}/card_transactions"
    clustered.write_clustered_transactions(db.card_transactions, path)
    return spark.read.parquet(path)


def run_quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every table, then write its clean rows and its quarantined rows with their rules.

    Each table lands in one folder partitioned by ``quarantined``, so readers
    take ``quarantined=false`` for clean rows and partition pruning skips the rest.
    """
    status, distinct_db = quality.quarantine_invalid_rows(load_bank(spark, tables_dir))
    run_dir = new_run_dir(spark, "quarantine")
    status = materialize(spark, status, run_dir, "status")
    # One pass per table writes both halves: <table>/quarantined=false and =true.
    for name in BANK_TABLES:
        (quality.marked_table(distinct_db, status, name)
         .write.mode("overwrite").partitionBy("quarantined").parquet(f"{run_dir}/{name}"))
    return status


REPORT_PACK = {
    "recent_transactions": lambda db, as_of: reports.recent_transactions(db, as_of, months=1),
    "top_monthly_withdrawals": lambda db, as_of: reports.top_monthly_withdrawals(db, as_of.year),
    "above_average_accounts": lambda db, as_of: reports.above_average_accounts(db),
    "request_counts_by_customer": lambda db, as_of: reports.request_counts_by_customer(db),
    "accounts_without_cards": lambda db, as_of: reports.accounts_without_cards(db),
    "least_active_accounts": lambda db, as_of: reports.least_active_accounts(db, as_of, 3, 10),
    "counterpart_activity": lambda db, as_of: reports.counterpart_activity(db, as_of.year),
    "transactions_by_card_type": lambda db, as_of: reports.transactions_by_card_type(db, as_of, 6),
    "balance_stats_by_currency": lambda db, as_of: reports.balance_stats_by_currency(db),
    "local_branches_for_customers": lambda db, as_of: reports.local_branches_for_customers(db),
    "open_requests_by_branch": lambda db, as_of: reports.open_requests_by_branch(db),
    "balance_by_branch": lambda db, as_of: reports.balance_by_branch(db),
    "frozen_accounts": lambda db, as_of: reports.frozen_accounts(db),
    "low_rated_employees": lambda db, as_of: reports.low_rated_employees(db, "3.5"),
    "most_active_customers": lambda db, as_of: reports.most_active_customers(db, as_of, 1, 5),
    "idle_employees": lambda db, as_of: reports.idle_employees(db, as_of, 6),
    "slow_resolutions": lambda db, as_of: reports.slow_resolutions(db, 20),
    "internal_transactions": lambda db, as_of: reports.internal_transactions(db),
    "longest_standing_customers": lambda db, as_of: reports.longest_standing_customers(db, 10),
    "card_specialists_by_branch": lambda db, as_of: reports.card_specialists_by_branch(db),
    "transaction_history": lambda db, as_of: views.transaction_history(db),
    "top_customers": lambda db, as_of: views.top_customers(db),
    "employee_feedback_summary": lambda db, as_of: views.employee_feedback_summary(db),
}


def bank_report_pack(spark: SparkSession, db, as_of: dt.date, out_dir: str,
                     concurrent_jobs: int = 4) -> DataFrame:
    """Write the twenty reports and three views, one folder each, and list what was written.

    The transaction table is deduplicated once and materialized under the run
    folder, so the many reports over it share one clean copy instead of each
    repeating the scan and the de-duplication. Reports are independent, so up
    to ``concurrent_jobs`` of them are submitted at once and share the cluster.
    """
    facts = materialize(spark, db.card_transactions.dropDuplicates(["transaction_id"]),
                        out_dir, "_facts")
    db = db.replace(card_transactions=facts)

    def write(item):
        name, report = item
        path = f"{out_dir}/{name}"
        report(db, as_of).write.mode("overwrite").parquet(path)
        return name, as_of, path

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        written = list(pool.map(write, REPORT_PACK.items()))
    return spark.createDataFrame(written, "report string, as_of date, path string")


def run_bank_report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "report-pack")
    return bank_report_pack(spark, load_bank(spark, tables_dir), AS_OF, run_dir)
