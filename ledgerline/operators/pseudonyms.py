"""A copy of the bank for analysts, without names, contact data or numbers that identify anyone.

Every identifying value becomes a token that depends on the value and a secret alone. So equal values still show as
equal, in joins and as duplicates, in all columns and tables. Without the secret, a token can't be traced back by trying
values, as it could with a plain hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import SCHEMAS, id_column
from ledgerline.sources.tables import BankTables

#: Columns whose values are replaced, and those that are emptied.
IDENTIFYING = {
    "customers": ["last_name", "first_name", "phone_number", "email", "address", "identification_code_number", "passport_number"],
    "employees": ["last_name", "first_name", "phone_number", "employee_email"],
    "accounts": ["account_number"],
    "bank_cards": ["card_number", "name_on_card"],
    "counterparts": ["counterpart_card_number", "counterpart_name"],
}
EMPTIED = {"bank_cards": ["cvv_code"], "feedback": ["comments"]}


def token(value: Column, secret: str) -> Column:
    """64 hexadecimal digits for a text; NULL stays NULL. The hash is taken twice, each time with the secret in front."""
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), value), 256)), 256)


def pseudonymize(db: BankTables, secret: str) -> BankTables:
    """The bank with tokens for identifying values. Rows, ids and all other values stay as they are.

    The secret stands in the query plan, and so in Spark's event log where that is kept.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs 16 characters or more")

    def copied(table: str) -> DataFrame:
        hidden, emptied = IDENTIFYING.get(table, []), EMPTIED.get(table, [])
        return db.table(table).select(*(
            token(F.col(c), secret).alias(c) if c in hidden else F.lit(None).cast(SCHEMAS[table][c].dataType).alias(c) if c in emptied else c
            for c in db.table(table).columns))

    return db.replace(**{table: copied(table) for table in IDENTIFYING | EMPTIED})


def tokens(copy: BankTables) -> DataFrame:
    """Every token of a pseudonymized bank: ``table_name, row_id, column_name, token``."""
    return reduce(DataFrame.union, (
        copy.table(table).select(F.lit(table).alias("table_name"), F.col(id_column(table)).alias("row_id"), F.explode(F.array(
            *(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns))).alias("of"))
        .select("table_name", "row_id", "of.*").filter("token is not null") for table, columns in IDENTIFYING.items()))
