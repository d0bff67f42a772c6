"""What changed between two snapshots of a table.

Both snapshots are first summed up by short ranges of ids: two sums of row hashes for each range, which Spark
adds up where the rows are read. Ranges with equal sums hold equal rows and go no further, so rows are only shuffled and
compared where something changed. Unequal ranges are marked in bit maps, one for every 64 ranges, which are small enough to
reach the rows without moving them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import BANK_TABLES, id_column
from ledgerline.session import stored
from ledgerline.sources.tables import BankTables

#: Ids in a range.
RANGE = 32
#: Up to so many bit maps, some 100 MB, are sent to every executor; with more, rows are shuffled to meet them.
MOST_MARKS = 4_000_000


def unequal_parts(old: DataFrame, new: DataFrame, key: str, size: int = RANGE) -> tuple[DataFrame, DataFrame]:
    """Both tables without the ranges of ids whose rows are the same in both, and without rows that have no id."""
    row = F.xxhash64(*(F.struct(c) for c in old.columns), *(F.col(c).isNull() for c in old.columns))
    block, place = F.floor(F.col("_range") / 64), F.pmod("_range", F.lit(64)).cast("int")

    def ranged(side: DataFrame) -> DataFrame:
        return side.filter(F.col(key).isNotNull()).withColumn("_range", F.floor(F.col(key) / size))

    def hashes(side: DataFrame, sign: int) -> DataFrame:
        return (ranged(side).select("_range", row.alias("row"))
                .select("_range", (sign * F.col("row").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
                        (sign * F.shiftrightunsigned("row", 32)).alias("high")))

    unequal = (hashes(old, 1).union(hashes(new, -1)).groupBy("_range").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
               .filter("low != 0 or high != 0"))
    marks = stored(unequal.groupBy(block.alias("_block"))
                   .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_marks")), "changed-ranges")
    marks = F.broadcast(marks) if marks.count() <= MOST_MARKS else marks

    def part(side: DataFrame) -> DataFrame:
        return (ranged(side).withColumn("_block", block).join(marks, "_block")
                .filter(F.getbit("_marks", place) == 1).select(*side.columns))

    return part(old), part(new)


def compare_tables(old: DataFrame, new: DataFrame, key: str, size: int = RANGE) -> DataFrame:
    """Every row that is not the same in both: ``row_id, change, columns``.

    ``change`` is ``added``, ``deleted`` or ``changed``; ``columns`` names the columns that differ, in alphabetical order, and is
    empty unless ``changed``. NULL equals NULL. Repeats of a row count once. Where rows share an id, their values are compared
    as sets. Rows without an id are left out.
    """
    return compare_parts(*unequal_parts(old, new, key, size), key)


def compare_parts(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``compare_tables`` for what ``unequal_parts`` has left of two tables."""
    columns = sorted(c for c in old.columns if c != key)

    def rows(side: DataFrame, name: str) -> DataFrame:
        # Sets of values take more room than the rows they are made of, so rows are shuffled first. A struct keeps NULL among the values.
        values = F.struct(*(F.array_sort(F.collect_set(F.struct(c))).alias(c) for c in columns),
                          F.array_sort(F.collect_set(F.struct(*columns))).alias("_rows"))
        return side.repartition(F.col(key)).groupBy(F.col(key).alias("row_id")).agg(values.alias(name))

    both = rows(old, "old").join(rows(new, "new"), "row_id", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted")
              .when(F.col("old._rows") != F.col("new._rows"), "changed"))
    differing = F.array_compact(F.array(*(F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in columns)))
    return (both.select("row_id", change.alias("change"), F.coalesce(differing, F.array()).alias("columns"))
            .filter("change is not null")
            .withColumn("columns", F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>"))))


def compare_snapshots(old: BankTables, new: BankTables) -> DataFrame:
    """The differences of all tables: ``table_name, row_id, change, columns``."""
    return reduce(DataFrame.union, (
        compare_tables(old.table(t), new.table(t), id_column(t)).select(F.lit(t).alias("table_name"), "row_id", "change", "columns")
        for t in BANK_TABLES))
