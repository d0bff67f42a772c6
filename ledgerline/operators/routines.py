"""Parameterised lookups, answered for a whole batch of parameter rows.

Each routine takes a ``params`` DataFrame (one row per call) and answers
every row in one plan, repeating the parameters in its output. Facts are
aggregated per card (or per employee) before they meet the parameters, so the
cost does not depend on how many calls are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import salted_join
from ledgerline.functions.numeric import round_mean
from ledgerline.functions.spine import card_owners, transactions_with_owner
from ledgerline.functions.text import full_name
from ledgerline.sources.tables import BankTables


def count_completed_service_requests(db: BankTables, params: DataFrame) -> DataFrame:
    """Closed requests of ``employee_id`` resolved on or after ``since_date``; 0 if none."""
    per_day = (db.service_requests
               .filter((F.col("request_status") == "Closed") & F.col("date_resolved").isNotNull()
                       & F.col("employee_id").isNotNull())
               .groupBy("employee_id", "date_resolved").agg(F.count(F.lit(1)).alias("_n")))
    p = params.select("employee_id", "since_date").distinct()
    joined = p.alias("p").join(
        per_day.alias("r"),
        (F.col("p.employee_id") == F.col("r.employee_id"))
        & (F.col("r.date_resolved") >= F.col("p.since_date")), "left")
    return (joined.groupBy(F.col("p.employee_id").alias("employee_id"),
                           F.col("p.since_date").alias("since_date"))
            .agg(F.coalesce(F.sum("r._n"), F.lit(0)).cast("bigint").alias("completed_count")))


def find_best_branches(db: BankTables, n: int = 7) -> DataFrame:
    """The ``n`` branches whose staff have the highest mean rating (1 place)."""
    per_employee = db.feedback.groupBy("employee_id").agg(
        F.sum("rating").alias("_s"), F.count("rating").alias("_n"))
    per_branch = (per_employee.join(db.employees.select("employee_id", "branch_id"), "employee_id")
                  .groupBy("branch_id").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
                  .filter(F.col("_n") > 0))
    rated = (per_branch.join(db.branches.select("branch_id", "branch_name"), "branch_id")
             .select("branch_id", "branch_name",
                     round_mean(F.col("_s"), F.col("_n"), 1, 3).alias("average_rating")))
    return rated.orderBy(F.col("average_rating").desc(), F.col("branch_id").asc()).limit(n)


def get_recent_transactions(db: BankTables, params: DataFrame, n: int = 5) -> DataFrame:
    """Each requested customer's ``n`` latest transactions that have a counterpart.

    Latest by date, ties to the higher transaction id. The per-card and
    per-customer top-n windows are planned with a partial group limit before
    their shuffles, so a hot card or customer sends at most ``n`` rows per
    map task.
    """
    facts = (db.card_transactions.filter(F.col("counterpart_id").isNotNull())
             .select("transaction_id", "transaction_type_id", "bank_card_id", "date", "amount",
                     "counterpart_id"))
    counterparts = db.counterparts.select("counterpart_id", "counterpart_card_number")
    facts = (salted_join(facts, counterparts, "counterpart_id", "inner", spread_by="transaction_id")
             .join(F.broadcast(db.transaction_types.select("transaction_type_id", "type_name")),
                   "transaction_type_id")
             .dropDuplicates(["transaction_id"]))
    order = [F.col("date").desc(), F.col("transaction_id").desc()]
    per_card = (facts.withColumn("_r", F.row_number().over(
        Window.partitionBy("bank_card_id").orderBy(*order))).filter(F.col("_r") <= n).drop("_r"))
    owners = card_owners(db, card_cols=["card_number"])
    wanted = params.select("customer_id").distinct()
    rows = transactions_with_owner(per_card, owners).join(wanted, "customer_id", "left_semi")
    top = (rows.withColumn("_r", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*order))).filter(F.col("_r") <= n))
    return top.select("customer_id", "transaction_id", F.col("type_name").alias("transaction_type"),
                      F.col("card_number").alias("bank_card_number"), "date", "amount",
                      "counterpart_card_number")


def _customer_counts_by_month(db: BankTables) -> DataFrame:
    per_card = (db.card_transactions.select("transaction_id", "bank_card_id", "date").distinct()
                .groupBy("bank_card_id", F.year("date").alias("year"),
                         F.month("date").alias("month"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_card.join(card_owners(db), "bank_card_id")
            .groupBy("customer_id", "year", "month").agg(F.sum("_n").alias("_n")))


def count_transactions_by_month_and_year(db: BankTables, params: DataFrame) -> DataFrame:
    """A customer's transactions in a calendar month; 0 if none or the month is invalid."""
    p = params.select("customer_id", F.col("month").cast("int"), F.col("year").cast("int"))
    counts = _customer_counts_by_month(db)
    return (p.join(counts, ["customer_id", "year", "month"], "left")
            .select("customer_id", "month", "year",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count")))


def get_active_service_requests(db: BankTables, params: DataFrame) -> DataFrame:
    """For each requested employee, every open request of the employee's branch."""
    staff = (params.select("employee_id").distinct()
             .join(db.employees.select("employee_id", "branch_id"), "employee_id"))
    open_requests = (db.service_requests.filter(F.col("request_status") == "Open")
                     .join(db.branches.select("branch_id"), "branch_id", "left_semi")
                     .select("request_id", "customer_id", "request_type", "date_requested",
                             "branch_id"))
    return (staff.join(open_requests, "branch_id")
            .select("employee_id", "request_id", "customer_id", "request_type", "date_requested"))


def get_employees_by_town(db: BankTables, params: DataFrame) -> DataFrame:
    """Staff of branches in cities whose name equals ``town_name`` exactly."""
    towns = (params.select("town_name").distinct()
             .join(db.cities.select("city_id", F.col("city_name").alias("town_name")), "town_name"))
    branches = towns.join(db.branches.select("branch_id", "branch_name", "city_id"), "city_id")
    return (branches.join(db.employees, "branch_id")
            .select("town_name", "employee_id", "last_name", "first_name", "employee_email",
                    "speciality", "branch_name"))


def calculate_transaction_sum(db: BankTables, params: DataFrame) -> DataFrame:
    """Unsigned sum of a customer's amounts from ``start_date`` to ``end_date`` inclusive.

    NULL when there is no transaction in the range; ``overflow`` flags sums
    whose absolute value reaches 10^8, which do not fit the result type.
    """
    per_card_day = (db.card_transactions.select("transaction_id", "bank_card_id", "date", "amount")
                    .distinct()
                    .groupBy("bank_card_id", "date")
                    .agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n")))
    per_customer_day = (per_card_day.join(card_owners(db), "bank_card_id")
                        .groupBy("customer_id", "date")
                        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n")))
    p = params.select("customer_id", "start_date", "end_date").distinct()
    joined = p.alias("p").join(
        per_customer_day.alias("t"),
        (F.col("p.customer_id") == F.col("t.customer_id"))
        & F.col("t.date").between(F.col("p.start_date"), F.col("p.end_date")), "left")
    sums = joined.groupBy(F.col("p.customer_id").alias("customer_id"),
                          F.col("p.start_date").alias("start_date"),
                          F.col("p.end_date").alias("end_date")).agg(
        F.sum("t._s").alias("_total"), F.sum("t._n").alias("_rows"))
    overflow = F.coalesce(F.abs(F.col("_total")) >= F.lit(10 ** 8), F.lit(False))
    total = F.when((F.col("_rows") > 0) & ~overflow, F.col("_total").cast("decimal(10,2)"))
    return sums.select("customer_id", "start_date", "end_date", total.alias("total_amount"),
                       overflow.alias("overflow"))


def check_customer_registration(db: BankTables, params: DataFrame) -> DataFrame:
    """Look up documents that may be identification codes or passport numbers.

    Both document columns are exploded into one (document, customer) list so
    the match is a plain equi-join; the lowest matching customer id wins.
    """
    documents = (db.customers
                 .select("customer_id", F.explode(F.array("identification_code_number",
                                                          "passport_number")).alias("doc"))
                 .filter(F.col("doc").isNotNull())
                 .groupBy("doc").agg(F.min("customer_id").alias("customer_id")))
    wanted = params.select("document_number").distinct()
    matched = wanted.join(documents.withColumnRenamed("doc", "document_number"),
                          "document_number", "left")
    names = db.customers.select("customer_id", full_name().alias("full_name")).dropDuplicates(
        ["customer_id"])
    return (matched.join(names, "customer_id", "left")
            .select("document_number", F.col("customer_id").isNotNull().alias("found"),
                    "customer_id", "full_name"))
