"""Point lookups, answered for a whole batch of keys in one join.

Key batches are DataFrames (one column named like the key), so one plan
serves any number of keys; fixed small key lists can also be passed as Python
lists, which become ``isin`` filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import BankTables


def card_transactions_in_range(db: BankTables, card_ids: Sequence[int], start: dt.date,
                               end: dt.date) -> DataFrame:
    """Transactions of the given cards dated from ``start`` to ``end`` inclusive.

    On a table written by ``write_clustered_transactions`` the card and date
    predicates skip every file and row group outside the range.
    """
    rows = db.card_transactions.filter(
        F.col("bank_card_id").isin(list(card_ids))
        & F.col("date").between(F.lit(start), F.lit(end)))
    return rows.dropDuplicates(["transaction_id"])


def card_balance(db: BankTables, cards: DataFrame) -> DataFrame:
    """Balance of the account behind each requested ``card_id``."""
    wanted = cards.select("card_id").distinct()
    return (db.bank_cards.select("card_id", "account_id").join(wanted, "card_id", "left_semi")
            .join(db.accounts.select("account_id", "balance"), "account_id")
            .select("card_id", "balance"))


def account_card_validity(db: BankTables, accounts: DataFrame) -> DataFrame:
    """Each requested account's status next to the validity of each of its cards."""
    wanted = accounts.select("account_id").distinct()
    acc = db.accounts.select("account_id", "account_status").join(wanted, "account_id", "left_semi")
    return (db.bank_cards.select("card_id", "account_id", "validity").join(acc, "account_id")
            .select("account_id", "card_id", "account_status",
                    F.col("validity").alias("associated_card_validity")))


def requests_by_status(db: BankTables, statuses: Sequence[str]) -> DataFrame:
    """Requests whose status equals one of ``statuses`` exactly, latest requested first."""
    return (db.service_requests.filter(F.col("request_status").isin(list(statuses)))
            .orderBy(F.col("request_status"), F.col("date_requested").desc_nulls_first()))


def customer_by_id(db: BankTables, ids: DataFrame) -> DataFrame:
    """Customer rows for a batch of ids; repeated ids give one row."""
    return (db.customers.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
            .select(*db.customers.columns))


def employees_of_branch(db: BankTables, branches: DataFrame) -> DataFrame:
    """Employee rows of a batch of branch ids."""
    return (db.employees.join(branches.select("branch_id").distinct(), "branch_id", "left_semi")
            .select(*db.employees.columns))


def all_feedback(db: BankTables) -> DataFrame:
    """The feedback table as stored."""
    return db.feedback
