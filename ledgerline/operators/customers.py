"""Customer records: an overview per customer, and records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import components
from ledgerline.functions.joins import salted_join
from ledgerline.functions.numeric import round_mean
from ledgerline.functions.text import full_name
from ledgerline.schema import CURRENCIES
from ledgerline.sources.tables import BankTables


def customer_overview(db: BankTables) -> DataFrame:
    """One row per customer with their accounts, cards, transactions, requests and feedback.

    Every table is aggregated to the customer before it is joined, so rows of
    one never multiply those of another. Counts and balances are 0 where there
    is nothing; dates and the mean rating are NULL.
    """
    accounts = db.accounts.groupBy("customer_id").agg(
        F.count("*").alias("accounts"),
        *[F.sum(F.when(F.col("currency") == c, F.col("balance"))).alias(f"balance_{c.lower()}") for c in CURRENCIES])
    per_card = (db.card_transactions.select(F.col("bank_card_id").alias("card_id"), "transaction_id", "date").distinct()
                .groupBy("card_id").agg(F.count_distinct("transaction_id").alias("_n"), F.max("date").alias("_last")))
    cards = (db.bank_cards.select("card_id", "account_id").join(per_card, "card_id", "left")
             .join(db.accounts.select("account_id", "customer_id"), "account_id")
             .groupBy("customer_id").agg(F.count("*").alias("cards"), F.sum("_n").alias("transactions"),
                                         F.max("_last").alias("last_transaction")))
    requests = db.service_requests.groupBy("customer_id").agg(
        F.count("*").alias("requests"), F.count_if(F.col("request_status") == "Open").alias("open_requests"),
        F.max("date_requested").alias("last_request"))
    feedback = db.feedback.groupBy("customer_id").agg(
        F.count("*").alias("feedback_count"),
        round_mean(F.sum("rating"), F.count("rating"), 2, 12).alias("average_rating"))

    out = db.customers.select("customer_id", full_name().alias("customer_name"))
    for part in (accounts, cards, requests, feedback):
        out = out.join(part, "customer_id", "left")
    counts = ["accounts", "cards", "transactions", "requests", "open_requests", "feedback_count"]
    balances = [f"balance_{c.lower()}" for c in CURRENCIES]
    return out.fillna(0, counts).select(
        "customer_id", "customer_name", "accounts",
        *[F.coalesce(b, F.lit(0)).cast("decimal(20,2)").alias(b) for b in balances],
        "cards", "transactions", "last_transaction", "requests", "open_requests", "last_request",
        "feedback_count", "average_rating")


def link_duplicate_customers(db: BankTables) -> DataFrame:
    """``customer_id, person_id, record_count``: records that share a phone or document number are one person.

    A document number may stand in either document column. The person is named
    by the smallest of its customer ids. Every value links its holders to the
    first of them only, so a number that very many records share costs one link each.
    NULL and blank values link nobody.
    """
    numbers = F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("number")),
                      *[F.struct(F.lit("document").alias("kind"), F.col(c).alias("number"))
                        for c in ("identification_code_number", "passport_number")])
    held = (db.customers.select("customer_id", F.explode(numbers).alias("_n"))
            .filter(F.col("_n.number").rlike(r"\S"))
            .select("customer_id", F.concat_ws(":", "_n.kind", "_n.number").alias("number")))
    first = held.groupBy("number").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    links = salted_join(held, first.filter("first < last").drop("last"), "number", spread_by="customer_id")
    found = components(links.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    people = (db.customers.select("customer_id").join(found.withColumnRenamed("id", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    return (people.join(people.groupBy("person_id").agg(F.count("*").alias("record_count")), "person_id")
            .select("customer_id", "person_id", "record_count"))


#: Tables whose rows belong to a customer.
OWNED = ("accounts", "service_requests", "feedback")


def merge_customers(db: BankTables, persons: DataFrame) -> BankTables:
    """One record for each person of ``persons`` (``customer_id, person_id``), to which all their rows move.

    Every column takes its value from the person's first record that has one. Rows of unknown customers stay as they are.
    Only records that go are joined to the rows that refer to them.
    """
    columns = [c for c in db.customers.columns if c != "customer_id"]
    merged = (db.customers.join(persons.select("customer_id", "person_id"), "customer_id").groupBy("person_id")
              .agg(*(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in columns))
              .select(F.col("person_id").alias("customer_id"), *columns).select(*db.customers.columns))
    moved = persons.filter("customer_id != person_id").select("customer_id", "person_id")

    def of_persons(table: DataFrame) -> DataFrame:
        return (table.join(moved, "customer_id", "left")
                .withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*table.columns))

    return db.replace(customers=merged, **{t: of_persons(db.table(t)) for t in OWNED})


def count_owned(db: BankTables) -> DataFrame:
    """The customers, as ``person_id`` and their columns, with the numbers of their accounts, requests and feedback rows."""
    out = db.customers
    for table, name in zip(OWNED, ("accounts", "requests", "feedback_count")):
        out = out.join(db.table(table).groupBy("customer_id").agg(F.count("*").alias(name)), "customer_id", "left")
    return (out.fillna(0, ["accounts", "requests", "feedback_count"]).withColumnRenamed("customer_id", "person_id")
            .select("person_id", "last_name", "first_name", "phone_number", "email", "city_id", "address",
                    "identification_code_number", "passport_number", "accounts", "requests", "feedback_count"))
