"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id over ``edges`` (a, b), as ``id, component``; ids without edges are absent.

    Every round hangs the neighbours of each id under the smallest of them, first the larger neighbours,
    then the smaller ones, until nothing changes. Rounds grow with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    last = None
    while True:
        # One row, whatever the number of edges.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == last or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        last = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        edges = cut_lineage(up.join(least, "a")
                            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
                            .select("col.*").filter("a != b").distinct())
