"""How many different customers a counterpart reaches, from summaries that can be combined.

Distinct counts cannot be added up: a customer of May and June is one customer of the year. A sketch of a
month's customers can be merged with other sketches, so any longer period is answered from the monthly ones, without the
transactions. The estimates are off by 1.6 % (standard error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.spine import card_owners
from ledgerline.sources.tables import BankTables


def monthly_reach(db: BankTables) -> DataFrame:
    """``counterpart_name, month, customers``: a sketch of the customers who dealt with the counterparts of a name.

    A card counts once for a counterpart and month before it is joined to its owner, so hot cards and counterparts are small by then.
    """
    met = (db.card_transactions.filter(F.col("counterpart_id").isNotNull())
           .select("bank_card_id", "counterpart_id", F.date_format("date", "yyyy-MM").alias("month")).distinct())
    return (met.join(db.counterparts.select("counterpart_id", "counterpart_name"), "counterpart_id")
            .select("bank_card_id", "counterpart_name", "month").distinct()
            .join(card_owners(db), "bank_card_id")
            .groupBy("counterpart_name", "month").agg(F.hll_sketch_agg("customer_id", 12).alias("customers")))


def reach_by_month_and_year(monthly: DataFrame) -> DataFrame:
    """``counterpart_name, period, customers`` for every month and every year of the monthly sketches."""
    periods = monthly.select("counterpart_name", "customers", F.explode(F.array("month", F.substring("month", 1, 4))).alias("period"))
    return (periods.groupBy("counterpart_name", "period").agg(F.hll_union_agg("customers").alias("customers"))
            .select("counterpart_name", "period", F.hll_sketch_estimate("customers").cast("double").alias("customers")))
