"""Read bank tables under their declared schemas.

``read_table`` refuses a file whose columns or types differ from the declared
schema instead of coercing values or filling NULLs. The check reads only the
Parquet footers, of every file, in tasks where there are several; the scan itself is lazy, so filters and column selections of
later operators still reach the Parquet reader.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.schema import BANK_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _mismatches(declared: StructType, stored: StructType) -> list[str]:
    types = {f.name: f.dataType for f in stored.fields}
    return [f"missing column {f.name}" if f.name not in types else
            f"column {f.name} is {types[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            for f in declared.fields if types.get(f.name) != f.dataType]


def _footer_schema(file: str) -> StructType | None:
    """The schema of one file, or None on storage that only Spark can open."""
    try:
        system, path = FileSystem.from_uri(file)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None
    return from_arrow_schema(pq.read_schema(path, filesystem=system))


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one table, refusing files whose columns or types differ.

    Spark's own reader compares the types of all files. A column that only some of the files lack is noticed on
    every storage that Arrow opens too; elsewhere it reads as NULL.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(path)
    problems = _mismatches(declared, found.schema)
    files = found.inputFiles()
    if len(files) > 1 and not problems:  # Spark has looked at one of them
        def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wrong = [f"{file}: {x}" for file in batch.column("file").to_pylist()
                         for x in _mismatches(declared, _footer_schema(file) or declared)]
                yield pa.RecordBatch.from_pydict({"problem": pa.array(wrong, pa.string())})

        try:
            problems = _mismatches(declared, spark.read.option("mergeSchema", "true").parquet(path).schema)
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"{name} at {path}: its files differ in type") from error
        names = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 64))
        problems += [r.problem for r in names.mapInArrow(checked, "problem string").limit(20).collect()]
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


@dataclass
class BankTables:
    """The bank tables of one snapshot, as lazy DataFrames."""

    cities: DataFrame
    customers: DataFrame
    branches: DataFrame
    employees: DataFrame
    accounts: DataFrame
    bank_cards: DataFrame
    transaction_types: DataFrame
    counterparts: DataFrame
    card_transactions: DataFrame
    feedback: DataFrame
    service_requests: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "BankTables":
        changed = copy.copy(self)
        for name, table in tables.items():
            setattr(changed, name, table)
        return changed


class StoredBank(BankTables):
    """Bank tables in a folder, each opened and checked when it is first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in BANK_TABLES:
            raise AttributeError(name)
        table = read_table(self.spark, name, table_path(self.folder, name))
        setattr(self, name, table)
        return table


def load_bank(spark: SparkSession, folder: str) -> BankTables:
    """The eleven bank tables stored as ``<folder>/<name>.parquet``."""
    return StoredBank(spark, folder)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one declared table (bank table or ``dump_lines``) from a folder."""
    return read_table(spark, name, table_path(folder, name))
