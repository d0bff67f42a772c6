"""Feeds of changes: several for a row, in order, each setting one column.

A change is a row ``(seq, <id>, column_name, value)`` with the value as text, which may be NULL. What can be told
without the order is decided for all changes in parallel: whether the row exists, whether the value fits the column's type
and rules, and whether the row it refers to exists. Whether the *whole* row would still be complete depends on the changes
before. For that the feed is shuffled by id and sorted, and one pass carries each row's current values from
change to change. It holds one row and one batch at a time, however many changes a row gets.

A rejected change alters nothing. Columns that must stay unique are changed with ``writes.update_rows``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.writes import first_broken_rule
from ledgerline.schema import RULES, SCHEMAS, id_column
from ledgerline.session import work_root
from ledgerline.sources.tables import BankTables

#: What must hold for a row after each change: the columns it reads, and the reason if their values don't fit.
Complete = tuple[tuple[str, ...], Callable[..., str | None]]


def closed_is_complete(status: str | None, employee: str | None, resolved: str | None) -> str | None:
    """A closed request names its employee and the day it was resolved."""
    return "missing_employee_or_date" if status == "Closed" and (employee is None or resolved is None) else None


COMPLETE: dict[str, Complete] = {
    "service_requests": (("request_status", "employee_id", "date_resolved"), closed_is_complete),
}


def _judged_alone(db: BankTables, table: str, changes: DataFrame) -> DataFrame:
    """The changes with the ``reason`` to reject them that no other change can alter."""
    rules, types, key = RULES[table], SCHEMAS[table], id_column(table)
    reason = F.concat(F.lit("not_changeable:"), F.coalesce("column_name", F.lit("")))
    columns = [c for c in types.names if c != key and c not in rules.unique]
    probes = changes.select("*", *(F.when(F.col("column_name") == c, F.col("value")).try_cast(types[c].dataType).alias(c)
                                   for c in columns))
    for c in columns:
        unfit = F.when(F.col("value").isNotNull() & F.col(c).isNull(), f"type:{c}")
        reason = F.when(F.col("column_name") == c, F.coalesce(unfit, first_broken_rule(table, columns=[c]))).otherwise(reason)
    judged = probes.withColumn("reason", reason).select(*changes.columns, "reason")
    for c, parent in rules.references.items():
        known = db.table(parent).select(F.col(id_column(parent)).cast("string").alias("value"), F.lit(c).alias("column_name"),
                                        F.lit(True).alias("_known")).distinct()
        refers = (F.col("column_name") == c) & F.col("value").isNotNull() & F.col("_known").isNull()
        judged = (judged.join(known, ["column_name", "value"], "left")
                  .withColumn("reason", F.coalesce("reason", F.when(refers, f"foreign_key:{c}"))).drop("_known"))
    return judged


def apply_changes(db: BankTables, table: str, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``(seq, <id>, column_name, value)`` changes in ``seq`` order, each to the row as it then stands.

    Returns ``(new_table, outcomes(seq, <id>, column_name, value, status, reason))``. Reasons are ``not_found``, the broken rule
    with its column, or what the table's entry in ``COMPLETE`` says. Changes of one row need different ``seq``.
    """
    work_root(changes.sparkSession)
    key, (reads, complete) = id_column(table), COMPLETE.get(table, ((), lambda: None))
    current = db.table(table)
    # Numbers and dates are compared in the text form that Spark gives them.
    types = SCHEMAS[table]
    value = reduce(lambda other, c: F.when(F.col("column_name") == c, F.coalesce(
        F.col("value").try_cast(types[c].dataType).cast("string"), "value")).otherwise(other),
        [c for c in types.names if c != key], F.col("value"))
    changes = changes.select("seq", key, "column_name", value.alias("value"))
    state = current.select(key, F.lit(True).alias("_exists"), F.array(*(F.col(c).cast("string") for c in reads))
                           .cast("array<string>").alias("_state"))
    staged = (_judged_alone(db, table, changes).join(state, key, "left")
              .withColumn("reason", F.when(F.col("_exists").isNull(), "not_found").otherwise(F.col("reason"))).drop("_exists"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, values = None, {}
        for batch in batches:
            reasons = []
            for of, column, new, reason, start in zip(*(batch.column(c).to_pylist() for c in (key, "column_name", "value", "reason", "_state"))):
                if of != row:
                    row, values = of, dict(zip(reads, start or ()))
                if reason is None:
                    after = values | {column: new} if column in values else values
                    reason = complete(*(after[c] for c in reads))
                    values = values if reason else after
                reasons.append(reason)
            yield pa.RecordBatch.from_arrays([batch.column("seq"), batch.column(key), batch.column("column_name"), batch.column("value"),
                                              pa.array(reasons, pa.string())], ["seq", key, "column_name", "value", "reason"])

    kind = {f.name: f.dataType.simpleString() for f in changes.schema}
    decided = (staged.repartition(key).sortWithinPartitions(key, "seq")
               .mapInArrow(judged, ", ".join([*(f"{c} {kind[c]}" for c in changes.columns), "reason string"])).checkpoint())
    accepted = F.col("reason").isNull()
    outcomes = decided.select(*changes.columns, F.when(accepted, "accepted").otherwise("rejected").alias("status"), "reason")
    return _with_last(current, key, decided.filter(accepted)), outcomes


def _with_last(current: DataFrame, key: str, accepted: DataFrame) -> DataFrame:
    """The table with the last accepted value of every changed column; one join, whatever the number of columns."""
    columns = [c for c in current.columns if c != key]

    def last(column: str) -> Column:
        return F.max_by(F.struct("value"), F.when(F.col("column_name") == column, F.col("seq"))).alias(f"_{column}")

    new = accepted.groupBy(key).agg(*map(last, columns))
    return current.join(new, key, "left").select(key, *(
        F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.col(f"_{c}.value").cast(current.schema[c].dataType)).alias(c)
        for c in columns)).select(*current.columns)
