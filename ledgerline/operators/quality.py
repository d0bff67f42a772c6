"""Integrity audits over the declared table rules.

Every check returns violations as ``(table_name, row_id, column_name, rule)``,
one row per distinct violation, where ``row_id`` is the offending row's id.

* Row-local rules (``not_null``, ``type``, ``enum``, ``format``) are evaluated
  for all columns of a table in one projection, which is exploded into
  violations: one scan per table, no shuffle until the final de-duplication.
* ``primary_key`` and ``unique`` aggregate by value (partial aggregation makes
  a hot value cheap) and only then join back the few duplicated values.
* ``foreign_key`` first reduces the child to its distinct references, finds
  the orphans among them with an anti join against the parent ids, and only
  then picks the child rows holding an orphan reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import BANK_TABLES, RULES, id_column
from ledgerline.session import stored
from ledgerline.sources.tables import BankTables

RULE_NAMES = ["not_null", "type", "enum", "format", "primary_key", "unique", "foreign_key"]

_OUT = ["table_name", "row_id", "column_name", "rule"]


def _empty(db: BankTables) -> DataFrame:
    return db.cities.sparkSession.createDataFrame(
        [], "table_name string, row_id bigint, column_name string, rule string")


def _union(frames: list[DataFrame], db: BankTables) -> DataFrame:
    frames = [f for f in frames if f is not None]
    if not frames:
        return _empty(db)
    return reduce(lambda a, b: a.unionByName(b), frames)


def text_too_long(col: str, limit: int) -> Column:
    return F.length(F.rtrim(F.col(col))) > limit


def row_conditions(table: str, rule: str) -> dict[str, Column]:
    """Column -> condition that is true when a row breaks ``rule`` on that column."""
    r = RULES[table]
    if rule == "not_null":
        return {c: F.col(c).isNull() for c in r.required}
    if rule == "type":
        out = {c: text_too_long(c, n) for c, n in r.max_length.items()}
        out.update({c: F.abs(F.col(c)) >= F.lit(bound) for c, bound in r.max_abs.items()})
        return out
    if rule == "enum":
        return {c: F.col(c).isNotNull() & ~F.col(c).isin(values) for c, values in r.enums.items()}
    if rule == "format":
        out = {}
        for c, spec in r.formats.items():
            if spec[0] == "length":
                out[c] = F.length(F.rtrim(F.col(c))) != spec[1]
            elif spec[0] == "prefix":
                out[c] = ~F.col(c).startswith(spec[1])
            elif spec[0] == "between":
                out[c] = ~F.col(c).between(spec[1], spec[2])
        return {c: F.col(c).isNotNull() & cond for c, cond in out.items()}
    raise ValueError(rule)


def row_rule_violations(df: DataFrame, table: str, rules: list[str]) -> DataFrame | None:
    """Row-local violations of ``rules`` for one table, in one projection."""
    flags = []
    for rule in rules:
        for column, cond in row_conditions(table, rule).items():
            flags.append(F.when(F.coalesce(cond, F.lit(False)),
                                F.struct(F.lit(column).alias("c"), F.lit(rule).alias("r"))))
    if not flags:
        return None
    hits = df.select(F.col(id_column(table)).alias("row_id"),
                     F.explode(F.array_compact(F.array(*flags))).alias("v"))
    return hits.select(F.lit(table).alias("table_name"), "row_id",
                       F.col("v.c").alias("column_name"), F.col("v.r").alias("rule")).distinct()


def _row_check(db: BankTables, rule: str, tables=None) -> DataFrame:
    tables = tables or BANK_TABLES
    return _union([row_rule_violations(db.table(t), t, [rule]) for t in tables], db)


def check_not_null(db: BankTables, tables=None) -> DataFrame:
    """Required columns (ids included) holding NULL."""
    return _row_check(db, "not_null", tables)


def check_types(db: BankTables, tables=None) -> DataFrame:
    """Text longer than its declared length; money outside its declared precision."""
    return _row_check(db, "type", tables)


def check_enums(db: BankTables, tables=None) -> DataFrame:
    """Values outside declared value lists (exact comparison, NULL passes)."""
    return _row_check(db, "enum", tables)


def check_formats(db: BankTables, tables=None) -> DataFrame:
    """Postal codes, phone prefixes, account-number prefixes and ratings out of format."""
    return _row_check(db, "format", tables)


def primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    key = id_column(table)
    dup = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col(key).isNotNull() & (F.col("_n") > 1)))
    return dup.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                      F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"))


def check_primary_key(db: BankTables, tables=None) -> DataFrame:
    """Ids occurring in more than one row."""
    return _union([primary_key_violations(db.table(t), t) for t in (tables or BANK_TABLES)], db)


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows repeating a value already held by a row with a lower id."""
    key = id_column(table)
    pairs = (df.select(F.col(key).alias("row_id"), F.col(column).alias("_v"))
             .filter(F.col("_v").isNotNull() & F.col("row_id").isNotNull()).distinct())
    first = (pairs.groupBy("_v").agg(F.min("row_id").alias("_keep"),
                                     F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1).select("_v", "_keep"))
    clashes = pairs.join(first, "_v").filter(F.col("row_id") > F.col("_keep"))
    return clashes.select(F.lit(table).alias("table_name"), "row_id",
                          F.lit(column).alias("column_name"), F.lit("unique").alias("rule"))


def check_unique(db: BankTables, tables=None) -> DataFrame:
    """Later rows repeating a value of a declared unique column."""
    frames = [unique_violations(db.table(t), t, c)
              for t in (tables or BANK_TABLES) for c in RULES[t].unique]
    return _union(frames, db)


def orphan_references(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_table: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent id."""
    key = id_column(table)
    refs = child.select(F.col(key).alias("row_id"), F.col(column).alias("_ref")).filter(
        F.col("_ref").isNotNull())
    parent_ids = parent.select(F.col(id_column(parent_table)).alias("_ref"))
    # Orphan values are found among the distinct references (partial aggregation)
    # and then pick out the child rows.
    orphans = refs.select("_ref").distinct().join(parent_ids, "_ref", "left_anti")
    hits = refs.join(orphans, "_ref")
    return hits.select(F.lit(table).alias("table_name"), "row_id",
                       F.lit(column).alias("column_name"),
                       F.lit("foreign_key").alias("rule")).distinct()


def check_foreign_keys(db: BankTables, tables=None) -> DataFrame:
    """References matching no row of their parent table (NULL passes)."""
    frames = [orphan_references(db.table(t), t, c, db.table(p), p)
              for t in (tables or BANK_TABLES) for c, p in RULES[t].references.items()]
    return _union(frames, db)


def bank_integrity_audit(db: BankTables) -> DataFrame:
    """Every violation of every declared rule over all eleven tables.

    Row-local rules share one scan per table; key, unique and reference rules
    add one aggregation each.
    """
    frames = [row_rule_violations(db.table(t), t, ["not_null", "type", "enum", "format"])
              for t in BANK_TABLES]
    frames += [check_primary_key(db), check_unique(db), check_foreign_keys(db)]
    return _union(frames, db)


def audit_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The violations that only one of two audits has, with ``change``: ``appeared`` or ``resolved``."""
    both = old.select(*_OUT, F.lit(1).alias("was")).union(new.select(*_OUT, F.lit(0)))
    return (both.groupBy(*_OUT).agg(F.min("was").alias("low"), F.max("was").alias("high")).filter("low = high")
            .select(*_OUT, F.when(F.col("high") == 1, "resolved").otherwise("appeared").alias("change")))


def deduplicated(db: BankTables) -> BankTables:
    """Each table with exact repeated rows kept once, stored because every rule reads it again."""
    return BankTables(**{t: stored(db.table(t).distinct(), "distinct-rows") for t in BANK_TABLES})


def quarantine_invalid_rows(db: BankTables) -> tuple[DataFrame, BankTables]:
    """Split every table into clean and quarantined rows.

    Returns ``(status, distinct_tables)``: ``status`` has one row per
    ``(table_name, row_id)`` with ``quarantined`` and the sorted rule names it
    breaks; ``distinct_tables`` are the de-duplicated inputs the audit saw.
    """
    clean_db = deduplicated(db)
    violations = (bank_integrity_audit(clean_db)
                  .groupBy("table_name", "row_id")
                  .agg(F.array_sort(F.collect_set("rule")).alias("rules")))
    ids = _union([clean_db.table(t).select(F.lit(t).alias("table_name"),
                                           F.col(id_column(t)).alias("row_id"),
                                           F.lit(None).cast("string").alias("column_name"),
                                           F.lit(None).cast("string").alias("rule"))
                  for t in BANK_TABLES], db).select("table_name", "row_id").distinct()
    status = (ids.alias("i").join(
        violations.alias("v"),
        (F.col("i.table_name") == F.col("v.table_name"))
        & F.col("i.row_id").eqNullSafe(F.col("v.row_id")), "left")
        .select(F.col("i.table_name").alias("table_name"), F.col("i.row_id").alias("row_id"),
                F.col("v.rules").isNotNull().alias("quarantined"),
                F.coalesce(F.col("v.rules"), F.array().cast("array<string>")).alias("rules")))
    return status, clean_db


def split_table(clean_db: BankTables, status: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their rules) of one de-duplicated table."""
    key = id_column(table)
    marks = (status.filter((F.col("table_name") == table) & F.col("quarantined"))
             .select(F.col("row_id").alias("_rid"), "rules"))
    rows = clean_db.table(table)
    joined = rows.join(marks, rows[key].eqNullSafe(marks["_rid"]), "left")
    clean = joined.filter(F.col("rules").isNull()).drop("_rid", "rules")
    bad = joined.filter(F.col("rules").isNotNull()).drop("_rid")
    return clean, bad


def marked_table(clean_db: BankTables, status: DataFrame, table: str) -> DataFrame:
    """One de-duplicated table with ``quarantined`` and ``rules`` on every row."""
    key = id_column(table)
    marks = (status.filter((F.col("table_name") == table) & F.col("quarantined"))
             .select(F.col("row_id").alias("_rid"), "rules"))
    rows = clean_db.table(table)
    return (rows.join(marks, rows[key].eqNullSafe(marks["_rid"]), "left").drop("_rid")
            .withColumn("quarantined", F.col("rules").isNotNull())
            .withColumn("rules", F.coalesce(F.col("rules"), F.array().cast("array<string>"))))
