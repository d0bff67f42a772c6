"""The department's twenty standing reports.

Every report takes a ``BankTables`` bundle plus its parameters and returns a
lazy DataFrame. Look-backs take an explicit ``as_of`` date. Plans follow a few
rules so they hold at scale:

* facts are filtered (date ranges are literal, so they reach the Parquet scan)
  and projected before anything else;
* counts and sums are taken per card first, then joined to the (much smaller)
  card-owner dimension, so a hot card never meets a join;
* each ``transaction_id`` counts once (replayed copies are dropped);
* top-k uses a global ``orderBy().limit()`` (a bounded per-partition sort);
* tiny fixed tables (transaction types) are broadcast; for tables that grow
  Spark picks the join, and row-level fact joins are salted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import in_year, since
from ledgerline.functions.numeric import mean_at_most, round_mean
from ledgerline.functions.spine import card_owners, distinct_transactions, transactions_with_owner
from ledgerline.functions.text import full_name, reversed_name
from ledgerline.sources.tables import BankTables

AS_OF = dt.date(2023, 12, 31)


def _types(db: BankTables) -> DataFrame:
    # transaction_types is a fixed list of a handful of rows: always broadcast.
    return F.broadcast(db.transaction_types)


def card_transaction_counts(db: BankTables, condition=None) -> DataFrame:
    """Distinct transaction ids per card, optionally under a row condition."""
    facts = db.card_transactions
    if condition is not None:
        facts = facts.filter(condition)
    return (facts.select("bank_card_id", "transaction_id").distinct()
            .groupBy("bank_card_id").agg(F.count(F.lit(1)).alias("transaction_count")))


def recent_transactions(db: BankTables, as_of: dt.date = AS_OF, months: int = 1) -> DataFrame:
    """Transactions since ``as_of`` minus ``months`` with customer name, card number and type."""
    facts = (db.card_transactions.filter(since("date", as_of, months))
             .select("transaction_id", "transaction_type_id", "bank_card_id", "date"))
    owners = card_owners(db, card_cols=["card_number"], customer_cols=["first_name", "last_name"])
    rows = transactions_with_owner(distinct_transactions(facts), owners, counted=facts).join(_types(db), "transaction_type_id")
    return rows.select("transaction_id", full_name().alias("customer_name"), "card_number",
                       F.col("type_name").alias("transaction_type"), "date")


def top_monthly_withdrawals(db: BankTables, year: int = 2023) -> DataFrame:
    """Per month of ``year``, every single withdrawal equal to the month's largest."""
    withdrawal_ids = _types(db).filter(F.col("type_name") == "Withdrawal").select(
        "transaction_type_id")
    withdrawals = (db.card_transactions
                   .filter(in_year("date", year) & F.col("amount").isNotNull())
                   .join(withdrawal_ids, "transaction_type_id")
                   .select("transaction_id", "bank_card_id", "amount",
                           F.month("date").alias("transaction_month")))
    owners = card_owners(db, customer_cols=["first_name", "last_name"])
    # Largest amount per card and month, then per month over cards that have an owner.
    per_card = withdrawals.groupBy("bank_card_id", "transaction_month").agg(
        F.max("amount").alias("card_max"))
    monthly = (per_card.join(owners.select("bank_card_id"), "bank_card_id")
               .groupBy("transaction_month").agg(F.max("card_max").alias("month_max")))
    # At most twelve rows: broadcasting them is bounded by the calendar.
    winners = (withdrawals.join(F.broadcast(monthly), "transaction_month")
               .filter(F.col("amount") == F.col("month_max"))
               .dropDuplicates(["transaction_id"]))
    return (winners.join(owners, "bank_card_id")
            .select("customer_id", full_name().alias("full_name"), "transaction_id",
                    F.col("transaction_month").cast("int").alias("transaction_month"),
                    F.col("amount").alias("total_withdrawal_amount")))


def above_average_accounts(db: BankTables) -> DataFrame:
    """Accounts whose balance is at least the exact mean balance of all accounts."""
    totals = db.accounts.agg(F.sum("balance").alias("_total"), F.count("balance").alias("_n"))
    accounts = (db.accounts.crossJoin(F.broadcast(totals))  # one row
                .filter(F.col("balance") * F.col("_n") >= F.col("_total")))
    return (accounts.join(db.customers, "customer_id")
            .select("customer_id", "first_name", "last_name", "account_number", "balance"))


def request_counts_by_customer(db: BankTables) -> DataFrame:
    """Requests per customer; requests of unknown customers form one unnamed row."""
    counts = db.service_requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(
        db.customers.select("customer_id", "first_name", "last_name",
                            F.lit(True).alias("_known")), "customer_id", "left")
    return (named.withColumn("_group", F.when(F.col("_known"), F.col("customer_id")))
            .groupBy("_group", "first_name", "last_name")
            .agg(F.sum("n").alias("request_count"))
            .select("first_name", "last_name", "request_count"))


def accounts_without_cards(db: BankTables) -> DataFrame:
    """Accounts with no card, whatever their status, with their owners."""
    carded = db.bank_cards.select("account_id").filter(F.col("account_id").isNotNull())
    return (db.accounts.join(carded, "account_id", "left_anti")
            .join(db.customers, "customer_id")
            .select("customer_id", "first_name", "last_name", "account_number"))


def _owner_counts(db: BankTables, as_of: dt.date, months: int,
                  account_cols=(), customer_cols=()) -> DataFrame:
    counts = card_transaction_counts(db, since("date", as_of, months))
    owners = card_owners(db, account_cols=account_cols, customer_cols=customer_cols)
    return counts.join(owners, "bank_card_id")


def least_active_accounts(db: BankTables, as_of: dt.date = AS_OF, months: int = 3,
                          n: int = 10) -> DataFrame:
    """The ``n`` accounts with the fewest recent transactions (at least one)."""
    rows = _owner_counts(db, as_of, months, account_cols=["account_number"],
                         customer_cols=["first_name", "last_name"])
    per_account = rows.groupBy("account_id", "customer_id", "account_number", "first_name",
                               "last_name").agg(F.sum("transaction_count").alias("tc"))
    return (per_account.orderBy(F.col("tc").asc(), F.col("account_id").asc()).limit(n)
            .select("customer_id", reversed_name().alias("customer_name"), "account_id",
                    "account_number", F.col("tc").alias("transaction_count")))


def counterpart_activity(db: BankTables, year: int = 2023) -> DataFrame:
    """Transactions of ``year`` per counterpart name, namesakes merged."""
    counts = (db.card_transactions
              .filter(in_year("date", year) & F.col("counterpart_id").isNotNull())
              .select("counterpart_id", "transaction_id").distinct()
              .groupBy("counterpart_id").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(db.counterparts.select("counterpart_id", "counterpart_name"),
                        "counterpart_id")
            .groupBy("counterpart_name").agg(F.sum("n").alias("total_transactions")))


def transactions_by_card_type(db: BankTables, as_of: dt.date = AS_OF,
                              months: int = 6) -> DataFrame:
    """Recent transactions per card type as stored (NULL is a group)."""
    counts = card_transaction_counts(db, since("date", as_of, months))
    cards = db.bank_cards.select(F.col("card_id").alias("bank_card_id"), "card_type")
    return (counts.join(cards, "bank_card_id")
            .groupBy("card_type").agg(F.sum("transaction_count").alias("total_transactions")))


def balance_stats_by_currency(db: BankTables) -> DataFrame:
    """Exact mean (rounded half away from zero) and maximum balance per currency."""
    stats = db.accounts.groupBy("currency").agg(
        F.sum("balance").alias("_s"), F.count("balance").alias("_n"),
        F.max("balance").alias("max_balance"))
    return stats.select("currency", round_mean(F.col("_s"), F.col("_n"), 2, 14)
                        .alias("avg_balance"), "max_balance")


def local_branches_for_customers(db: BankTables) -> DataFrame:
    """Every customer paired with each branch of the customer's city."""
    customers = db.customers.select("city_id", "first_name", "last_name")
    branches = db.branches.select("city_id", "branch_name")
    return (customers.join(branches, "city_id")
            .select(reversed_name().alias("customer_name"),
                    F.col("branch_name").alias("available_branch")))


def open_requests_by_branch(db: BankTables) -> DataFrame:
    """Open requests with their branch's name."""
    return (db.service_requests.filter(F.col("request_status") == "Open")
            .join(db.branches.select("branch_id", "branch_name"), "branch_id")
            .select("request_id", "request_type", "date_requested", "branch_name"))


def request_backlog_by_week(db: BankTables) -> DataFrame:
    """Requests opened, closed and still open per branch and ISO week.

    Requests that are neither ``Open`` nor ``Closed`` with a date are ignored. One
    resolved in an earlier week than it was filed never was open.
    """
    closed = (F.col("request_status") == "Closed") & F.col("date_resolved").isNotNull()
    filed, resolved = (F.trunc(c, "week") for c in ("date_requested", "date_resolved"))

    def event(week, opened, ended, change):
        return F.struct(week.alias("week"), opened.alias("opened"), ended.alias("closed"), change.alias("change"))

    one, none = F.lit(1), F.lit(0)
    events = F.when(closed, F.array(
        event(filed, one, none, F.when(resolved >= filed, one).otherwise(none)),
        event(resolved, none, one, F.when(resolved >= filed, -one).otherwise(none))
    )).otherwise(F.array(event(filed, one, none, one)))
    weeks = (db.service_requests.filter(closed | (F.col("request_status") == "Open"))
             .select("branch_id", F.inline(events)).groupBy("branch_id", "week")
             .agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "change")]))
    thursday = F.date_add("week", 3)  # it lies in the year that the week counts for
    return (weeks.join(db.branches.select("branch_id", "branch_name"), "branch_id")
            .select("branch_id", "branch_name", F.year(thursday).alias("iso_year"),
                    F.weekofyear("week").alias("iso_week"), "opened", "closed",
                    F.sum("change").over(Window.partitionBy("branch_id").orderBy("week")).alias("open_at_end")))


def balance_by_branch(db: BankTables) -> DataFrame:
    """Per branch name, the balances of all accounts of customers in the branch's city."""
    per_customer = db.accounts.groupBy("customer_id").agg(F.sum("balance").alias("_b"))
    per_city = (per_customer.join(db.customers.select("customer_id", "city_id"), "customer_id")
                .groupBy("city_id").agg(F.sum("_b").alias("_city_total")))
    return (db.branches.select("branch_name", "city_id").join(per_city, "city_id", "left")
            .groupBy("branch_name")
            .agg(F.sum("_city_total").cast("decimal(20,2)").alias("total_balance")))


def frozen_accounts(db: BankTables) -> DataFrame:
    """Accounts whose status is exactly ``Frozen``, with their owners."""
    return (db.accounts.filter(F.col("account_status") == "Frozen")
            .join(db.customers, "customer_id")
            .select("customer_id", "last_name", "first_name", "account_id", "account_number"))


def _ratings_per_employee(db: BankTables) -> DataFrame:
    return db.feedback.groupBy("employee_id").agg(
        F.sum("rating").alias("_s"), F.count("rating").alias("_n"),
        F.count(F.lit(1)).alias("_rows"))


def low_rated_employees(db: BankTables, threshold: str = "3.5") -> DataFrame:
    """(name, speciality) groups whose exact mean rating is at most ``threshold``."""
    groups = (_ratings_per_employee(db)
              .join(db.employees.select("employee_id", "last_name", "first_name", "speciality"),
                    "employee_id")
              .groupBy("last_name", "first_name", "speciality")
              .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n")))
    kept = groups.filter((F.col("_n") > 0) & mean_at_most(F.col("_s"), F.col("_n"), threshold))
    return kept.select("last_name", "first_name", "speciality",
                       round_mean(F.col("_s"), F.col("_n"), 1, 3).alias("avg_rating"),
                       F.col("_n").alias("rating_count"))


def most_active_customers(db: BankTables, as_of: dt.date = AS_OF, months: int = 1,
                          n: int = 5) -> DataFrame:
    """The ``n`` customers with the most transactions since the cutoff."""
    rows = _owner_counts(db, as_of, months, customer_cols=["first_name", "last_name"])
    per_customer = rows.groupBy("customer_id", "first_name", "last_name").agg(
        F.sum("transaction_count").alias("transaction_count"))
    return (per_customer.orderBy(F.col("transaction_count").desc(), F.col("customer_id").asc())
            .limit(n).select("first_name", "last_name", "transaction_count"))


def idle_employees(db: BankTables, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Staff who closed no request since the cutoff, except managers and analysts.

    Follows SQL ``NOT IN``: one recent closed request with no employee empties
    the result.
    """
    closers = (db.service_requests
               .filter((F.col("request_status") == "Closed") & since("date_resolved", as_of, months))
               .select("employee_id"))
    has_null = closers.agg(F.max(F.col("employee_id").isNull().cast("int")).alias("_has_null"))
    staff = db.employees.filter(
        F.col("speciality").isNotNull()
        & ~F.col("speciality").isin("Branch Manager", "General Analyst"))
    idle = staff.join(closers.filter(F.col("employee_id").isNotNull()).distinct(),
                      "employee_id", "left_anti")
    return (idle.crossJoin(F.broadcast(has_null))  # one row
            .filter(F.coalesce(F.col("_has_null"), F.lit(0)) == 0)
            .select("employee_id", "last_name", "first_name"))


def slow_resolutions(db: BankTables, days: int = 20) -> DataFrame:
    """Closed requests that took more than ``days`` days, with who closed them."""
    took = F.datediff("date_resolved", "date_requested")
    slow = (db.service_requests
            .filter((F.col("request_status") == "Closed") & (took > days))
            .select("request_id", "request_type", "employee_id", took.alias("time_to_resolve")))
    return (slow.join(db.employees.select("employee_id", "last_name", "first_name"),
                      "employee_id")
            .select("request_id", "request_type", reversed_name().alias("employee_name"),
                    F.col("time_to_resolve").cast("int")))


def internal_transactions(db: BankTables) -> DataFrame:
    """Transactions whose type is flagged internal."""
    internal = _types(db).filter(F.col("is_internal")).select("transaction_type_id", "type_name")
    return distinct_transactions(
        db.card_transactions.select("transaction_id", "transaction_type_id", "date", "amount")
        .join(internal, "transaction_type_id")
    ).select("transaction_id", "date", "amount", "type_name")


def longest_standing_customers(db: BankTables, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the oldest open accounts (namesakes merge)."""
    oldest = (db.accounts.filter(F.col("account_status") == "Open")
              .groupBy("customer_id").agg(F.min("date_opened").alias("_d")))
    named = (oldest.join(db.customers.select("customer_id", "first_name", "last_name"),
                         "customer_id")
             .groupBy("first_name", "last_name").agg(F.min("_d").alias("oldest_opened_date")))
    return (named.orderBy("oldest_opened_date", "last_name", "first_name").limit(n)
            .select("first_name", "last_name", "oldest_opened_date"))


def card_specialists_by_branch(db: BankTables) -> DataFrame:
    """Branches with their card services specialists."""
    specialists = db.employees.filter(F.col("speciality") == "Card Services Specialist")
    return (specialists.join(db.branches.select("branch_id", "branch_name"), "branch_id")
            .select("branch_id", "branch_name", reversed_name().alias("specialist_name"))
            .distinct())


def card_validity_mismatches(db: BankTables) -> DataFrame:
    """Cards whose validity disagrees with their account's status.

    ``Open`` accounts need valid cards, ``Closed`` and ``Frozen`` accounts
    invalid ones; NULL validity always disagrees. Other statuses are not judged.
    """
    status = F.col("account_status")
    validity = F.col("validity")
    wrong = (((status == "Open") & ~F.coalesce(validity, F.lit(False)))
             | (status.isin("Closed", "Frozen") & F.coalesce(validity, F.lit(True))))
    return (db.bank_cards.select("card_id", "account_id", "validity")
            .join(db.accounts.select("account_id", "account_status"), "account_id")
            .filter(wrong)
            .select("card_id", "account_id", "account_status", "validity"))


def monthly_transaction_counts(db: BankTables) -> DataFrame:
    """Distinct transactions per customer and calendar month."""
    per_card = (db.card_transactions.select("transaction_id", "bank_card_id", "date").distinct()
                .groupBy("bank_card_id", F.year("date").alias("year"),
                         F.month("date").alias("month"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_card.join(card_owners(db), "bank_card_id")
            .groupBy("customer_id", "year", "month")
            .agg(F.sum("_n").cast("long").alias("transaction_count")))
