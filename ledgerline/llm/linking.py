"""Group similar texts without comparing all pairs of a group.

Texts that share a bucket key are candidates. In every bucket, all members are
first compared with one of them, its centre. By default that is the one that meets most others over all its buckets, which in a
group of near copies tends to be their common original. Links found so far join texts into
components. What remains are pairs of a bucket whose ends lie in different
components; all of these are compared too, each in one of the buckets it shares, so no link between components
is lost, while the many pairs inside a component are never formed. Where thousands of texts are just too different to be
linked, a longer sketch of each, taken only of the texts in such buckets, tells most of these pairs apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import components
from ledgerline.session import cut_lineage


def filled(x: Column) -> Column:
    """How many of the sixteen 4-bit numbers packed into a long are not 0."""
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))


def differing(a: Column, b: Column) -> Column:
    """How many of the sixteen 4-bit numbers packed into a long differ between two longs."""
    return filled(a.bitwiseXOR(b))


def link(members: DataFrame, texts: DataFrame, likely: Callable[[Column, Column], Column],
         alike: Callable[[Column, Column], Column], sketch: Callable[[Column], Column],
         close: Callable[[Column, Column], Column]) -> DataFrame:
    """Components of the texts linked by ``alike``, as ``id, component`` for every id with a link.

    ``members`` has a row ``key, id, trait`` for every bucket of a text; ``texts`` has the ``text`` of every ``id``, and may
    repeat it. The rest is as in ``link_open``.
    """
    buckets, row = members.repartition("key"), F.struct(*(x for x in members.columns if x != "key"))
    # The whole row goes into the minimum, so both sides of the join read the same shuffle.
    full = (buckets.groupBy("key").agg(F.min(row).alias("low"), F.max(row).alias("high"),
                                       F.count("*").alias("n")).filter("low.id < high.id").select("key", "n"))
    open_rows = cut_lineage(buckets.join(full, "key").distinct())
    ids = open_rows.groupBy("id").agg(F.sum("n").alias("weight"))
    texts = cut_lineage(texts.join(ids, "id").groupBy("id").agg(F.first("text").alias("text"), F.first("weight").alias("weight")))
    return link_open(open_rows.drop("n").join(texts.drop("text"), "id"), texts, likely, alike, sketch, close)


def link_open(open_rows: DataFrame, texts: DataFrame, likely: Callable[[Column, Column], Column],
              alike: Callable[[Column, Column], Column], sketch: Callable[[Column], Column] | None = None,
              close: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of the texts linked by ``alike``, as ``id, component`` for every id with a link.

    ``open_rows`` has a row ``key, id, trait, weight`` for every bucket that a text shares with others; the one with the most
    weight is the bucket's centre. ``texts`` has the ``text`` of every ``id`` once. ``likely`` compares two traits and
    ``alike`` two texts; a pair is linked if both hold. ``close`` compares what ``sketch`` makes of two texts, and must hold
    for all that are alike. Both may be left out where traits already tell most pairs apart.
    """
    def confirmed(pairs: DataFrame) -> DataFrame:
        first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(first, "a").join(second, "b").filter(alike(F.col("text_a"), F.col("text_b"))).select("a", "b"))

    centre = open_rows.groupBy("key").agg(F.max(F.struct("weight", "id", "trait")).alias("centre"))
    stars = (open_rows.join(centre, "key").filter(F.col("id") != F.col("centre.id"))
             .filter(likely(F.col("trait"), F.col("centre.trait")))
             .select(F.col("id").alias("a"), F.col("centre.id").alias("b")))
    links = cut_lineage(confirmed(stars))
    found = components(links)

    rows = (open_rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
            .select("key", "id", "trait", "component"))
    mixed = (rows.groupBy("key", "component").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
             .filter("parts > 1").select("key", F.col("main.component").alias("main")))
    rows = cut_lineage(rows.join(mixed, "key"))
    once = F.lit(True)
    if sketch:
        about = (rows.groupBy("id").agg(F.collect_list("key").alias("keys")).join(texts, "id")
                 .select("id", "keys", sketch(F.col("text")).alias("sketch")))
        rows = cut_lineage(rows.join(about, "id"))
        once = ((F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key"))
                & close(F.col("x.sketch"), F.col("y.sketch")))
    x, y = rows.filter("component != main").alias("x"), rows.alias("y")
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                     & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                     & likely(F.col("x.trait"), F.col("y.trait")) & once)
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    # Only components and single texts are joined further, so links inside a component are not gone through again.
    ends = confirmed(across)
    for x in "ab":
        ends = (ends.join(found.select(F.col("id").alias(x), F.col("component").alias("of")), x, "left")
                .withColumn(x, F.coalesce("of", x)).drop("of"))
    joined = components(ends).withColumnsRenamed({"id": "part", "component": "whole"})
    # A component is also one of its own ids, so what is not found yet are single texts.
    return (found.withColumnRenamed("component", "part").join(joined, "part", "full")
            .select(F.coalesce("id", "part").alias("id"), F.coalesce("whole", "part").alias("component")))
