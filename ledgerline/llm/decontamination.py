"""Find benchmark items that documents contain.

An item is found in a document that holds at least ``threshold`` of the item's
distinct five-word shingles, however long the document is. Candidates come from
MinHash sketches of the items alone, so long documents don't thin them out: an
item keeps the minima of its shingle hashes, and a document that holds one of
them is a candidate. Items are parted by size, and each size class keeps as many minima
as its largest item may lack shingles, plus one; at least one
minimum is then shared whenever the item is contained. Above ``MOST_MINIMA`` the
chance to miss an item is ``(1 - threshold) ** MOST_MINIMA``, below 1e-14 at the default threshold.

Every candidate is confirmed on the full shingle sets. All steps are DataFrame
expressions and joins.

Items of three or four words have a single hash, which is looked up among the documents' runs of as many words. Items of one
or two words would be found nearly everywhere; they match only documents that consist of them.

Items and documents without words or id match nothing. Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import WORDS, run_hashes, shingle_hashes, word_hashes

MOST_MINIMA = 24
#: The fewest words of an item that is found inside longer texts.
LEAST_WORDS = 3


def item_sketches(items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``item_id``, its ``shingles`` and the ``minima`` that its size class keeps."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))  # of the class
    kept = F.least(F.floor(largest * (1 - threshold)) + 1, F.lit(MOST_MINIMA)).cast("int")
    return (items.filter(F.col("item_id").isNotNull())
            .select("item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("shingles")).filter(F.size("shingles") > 0)
            .withColumn("minima", F.slice(F.sort_array("shingles"), F.lit(1), kept)))


def short_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item too short for a whole shingle, or None if there is no such item."""
    words = F.col("words")
    short = (items.filter(F.col("item_id").isNotNull()).select("item_id", word_hashes(F.col("text")).alias("words"))
             .filter(F.size(words).between(LEAST_WORDS, WORDS - 1))
             .select("item_id", F.size(words).alias("size"), F.xxhash64(words).alias("run")))
    sizes = [row["size"] for row in short.select("size").distinct().collect()]  # two at most
    if not sizes:
        return None
    runs = docs.select("doc_id", word_hashes(F.col("text")).alias("words")).select(
        "doc_id", F.explode(F.array_distinct(F.flatten(F.array(*(run_hashes(words, n) for n in sizes))))).alias("run"))
    one = F.lit(1).cast("long")
    return runs.join(short, "run").select("doc_id", "item_id", one.alias("n_shingles"), one.alias("n_shared"),
                                          F.lit(1.0).alias("containment"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, n_shingles, n_shared, containment``."""
    sketches = item_sketches(items, threshold)
    probes = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("minimum"))
    candidates = (probes.join(sketches.select("item_id", F.explode("minima").alias("minimum")), "minimum")
                  .select("doc_id", "item_id").distinct())
    shared = F.size(F.array_intersect("shingles", "held"))
    found = (docs.select("doc_id", "text").join(candidates, "doc_id")
            .select("doc_id", "item_id", shingle_hashes(F.col("text")).alias("held"))
            .join(sketches.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"),
                    shared.cast("long").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .filter(F.col("containment") >= threshold))
    short = short_items(docs, items)
    return ((found if short is None else found.union(short)).filter(F.col("doc_id").isNotNull())
            .groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("n_shingles", "n_shared", "containment")]))
