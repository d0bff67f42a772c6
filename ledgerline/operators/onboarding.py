"""Registering customers together with their accounts and cards.

A customer with all they bring is one batch: if any of its rows breaks a rule, nothing of it is registered, and it
blocks nobody later. Rules of single rows are decided in parallel. Only unique values make a batch depend on
earlier ones; ``first_groups_win`` decides these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arrival import first_groups_win
from ledgerline.operators.writes import first_broken_rule
from ledgerline.schema import RULES, id_column
from ledgerline.sources.tables import BankTables

TABLES = ("customers", "accounts", "bank_cards")


def register_customers(db: BankTables, customers: DataFrame, accounts: DataFrame, cards: DataFrame
                       ) -> tuple[BankTables, DataFrame]:
    """Register each of ``customers`` with their ``accounts`` and the ``cards`` of those, or not at all.

    Customers come in ``customer_id`` order. One is rejected if a row of theirs breaks a rule, if their city is
    unknown, if an account of theirs has more than one card, or if a unique value of theirs stands in
    another of their rows, in ``db``, or with a customer accepted before. Accounts without a customer
    and cards without an account are left out. Returns ``(new_tables, outcomes(customer_id, status, reason))``.
    """
    owner = accounts.select("account_id", F.col("customer_id").alias("_of")).filter("account_id is not null")
    rows = {
        "customers": customers.withColumn("_of", F.col("customer_id")).filter("_of is not null"),
        "accounts": accounts.withColumn("_of", F.col("customer_id")).join(
            customers.select(F.col("customer_id").alias("_of")).distinct(), "_of", "left_semi"),
    }
    owner = owner.join(rows["customers"].select("_of").distinct(), "_of", "left_semi").distinct()
    rows["bank_cards"] = cards.join(owner, "account_id")

    broken = [of.select("_of", first_broken_rule(table).alias("reason")).filter("reason is not null")
              for table, of in rows.items()]
    broken.append(customers.join(db.cities.select("city_id"), "city_id", "left_anti")
                  .select("customer_id", F.lit("foreign_key:city_id")))
    broken.append(rows["bank_cards"].groupBy("_of", "account_id").count().filter("count > 1")
                  .select("_of", F.lit("account_has_card")))
    broken = reduce(DataFrame.union, broken).groupBy("_of").agg(F.min("reason").alias("reason")).checkpoint()

    def unique(table: str, of: DataFrame, *also: str) -> DataFrame:
        """The values of a table that may occur once, one row for each."""
        columns = [id_column(table), *RULES[table].unique]
        return (of.select(*also, F.explode(F.array(*(F.struct(F.lit(f"{table}.{c}").alias("column_name"),
                                                             F.col(c).cast("string").alias("value")) for c in columns))).alias("v"))
                .select(*also, "v.*"))

    values = reduce(DataFrame.union, (unique(table, of, "_of") for table, of in rows.items()))
    taken = reduce(DataFrame.union, (unique(table, db.table(table)) for table in TABLES))
    late = first_groups_win(values.join(broken, "_of", "left_anti").withColumnRenamed("_of", "seq"), taken)
    refused = broken.union(late.select("seq", F.concat(F.lit("unique:"), "column_name"))).checkpoint()

    outcomes = (rows["customers"].select("_of").distinct().join(refused, "_of", "left")
                .select(F.col("_of").alias("customer_id"),
                        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason"))
    return db.replace(**{table: db.table(table).unionByName(
        of.join(refused, "_of", "left_anti").select(*db.table(table).columns)) for table, of in rows.items()}), outcomes
