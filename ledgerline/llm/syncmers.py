"""Document fingerprints from closed syncmers.

A text is read as words. Of all windows of ``k`` words, those are kept whose
smallest inner run of ``s`` words (by hash) stands first or last. Whether a
window is kept depends on its own words alone, so an edit changes only the
windows that it touches, and equal passages give equal anchors wherever they
stand. The fingerprint is the list of anchors in text order.

All of it is DataFrame expressions; texts are neither collected nor exploded.

Null text counts as empty. Only a text without words has the empty fingerprint. A
text of fewer than ``k`` words, or one so short that none of its windows is kept, has
one anchor for each of its words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """Hashes of the closed syncmers of a text, in text order (array of int)."""
    last = k - s

    def run_hashes(words: Column) -> Column:
        return F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + j) for j in range(s)])) if s > 1 else words

    def kept(r: Column) -> Column:
        def anchor(x: Column, i: Column) -> Column:
            # Comparisons stop at the first that fails, after about three on average.
            first_least = reduce(and_, [x <= F.get(r, i + j) for j in range(1, last + 1)])
            last_least = reduce(and_, [F.get(r, i + last) < F.get(r, i + j) for j in reversed(range(last))])
            whole = F.hash(*[F.get(r, i + j) for j in sorted({*range(0, last, s), last})])
            return F.when((i < F.size(r) - (k - 1)) & (first_least | last_least), whole)

        return F.array_compact(F.transform(r, anchor))

    def each_word(h: Column) -> Column:
        return F.transform(h, lambda x: F.hash(x))

    words = F.transform(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), _let(words, lambda h: F.when(
        F.size(h) < k, each_word(h)).otherwise(_let(_let(run_hashes(h), kept), lambda found: F.when(
            F.size(found) > 0, found).otherwise(each_word(h)))))
    ).otherwise(F.array().cast("array<int>"))


def printed(found: Column) -> Column:
    """Anchors as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.right(F.concat(F.lit("0000000"), F.hex(x)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among the distinct anchors of both (0 to 1); two empty fingerprints are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        both / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - both))


def with_next(docs: DataFrame, columns: dict[str, Column], order: str = "doc_id") -> DataFrame:
    """Add ``columns``, and ``next``: a struct of them from the row that follows by descending ``order``.

    The first row follows the last.

    The rows are cut at quantiles of ``order`` into blocks, and each block also gets the one row that
    follows it, so no task sees more than its block. Rows without ``order`` are left out.
    """
    docs = docs.filter(F.col(order).isNotNull())
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(order, [i / n for i in range(1, n + 1)], 100 * n)).first()[0]
    cuts = sorted(set(cuts or [0]))
    # Block i holds the rows above cuts[i - 1] up to cuts[i]; the row at a cut also follows the next block.
    block = F.least(F.size(F.filter(F.lit(cuts), lambda c: c < F.col(order))), F.lit(len(cuts) - 1))
    at_cut = F.array_contains(F.lit(cuts), F.col(order))
    own = F.struct(block.alias("block"), F.lit(False).alias("extra"))
    after = F.struct(((block + 1) % len(cuts)).alias("block"), F.lit(True).alias("extra"))
    blocks = docs.withColumn("_at", F.explode(F.when(at_cut, F.array(own, after)).otherwise(F.array(own))))
    return (blocks.withColumn("_block", F.col("_at.block")).repartition("_block").withColumns(columns)
            .withColumn("next", F.lead(F.struct(*columns)).over(
                Window.partitionBy("_block").orderBy("_at.extra", F.desc(order))))
            .filter(~F.col("_at.extra")).drop("_at", "_block"))


def edited_fingerprints(docs: DataFrame, k: int = 12, s: int = 3) -> DataFrame:
    """Fingerprint every text and an edited copy whose last third is taken from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``;
    the last two say how alike the fingerprint is to the edited copy's and to the next document's.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    pairs = with_next(texts, {"text": F.col("text"), "a": anchors(F.col("text"), k, s)}).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "a", F.col("next.a").alias("following"),
        F.concat(F.left("text", F.length("text") - third), F.left("next.text", third)).alias("edited"))
    found = pairs.withColumn("e", anchors(F.col("edited"), k, s))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        printed(F.col("a")).alias("fingerprint"), printed(F.col("e")).alias("edited_fingerprint"),
                        likeness(F.col("a"), F.col("e")).alias("near_edited"),
                        likeness(F.col("a"), F.col("following")).alias("near_next"))
