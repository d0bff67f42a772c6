"""Near-duplicate documents by b-bit MinHash.

A document's set is its distinct five-word shingles. 64 hash functions give it
64 minima. 63 of them form 21 bands of three, and documents that agree in a band are candidates: of pairs
with similarity 0.75, one in 100,000 agrees in none. Of every minimum the low
four bits are kept, packed into four numbers. Comparing these by bit counts estimates a candidate pair's similarity,
corrected for minima that agree by chance in four bits; pairs far below the threshold go no further. In large groups of texts that are
nearly similar enough, 1024 more minima, each of one part of the hash range, narrow the estimate. The pairs left are confirmed
on their full sets.

Documents with equal sets are one candidate, so thousands of copies cost no more than one.

Words are parted by ASCII white space, with A-Z in lower case. A text of fewer
than five words has one shingle, made of all of them. Null, empty and blank
texts have an empty set and are linked with nothing. Rows that share a ``doc_id`` stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerline.llm.arrays import BASE, mix, slices, word_hashes, words_of
from ledgerline.llm.linking import differing, filled, link
from ledgerline.session import work_root

WORDS = 5
POWERS = np.cumprod(np.full(WORDS, BASE))
MINIMA, BAND = 64, 3
BITS = 4
#: Estimates this far below the threshold still pass: five standard deviations.
SLACK = 0.29
#: Parts of the hash range that a sketch has a minimum of, as a power of two, and five standard deviations of its estimate.
PARTS, SKETCH_SLACK = 10, 0.07


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text and the offset of each text's first one."""
    words, bounds = words_of(texts)
    hashes, size = word_hashes(words), np.diff(bounds)
    run = np.zeros(len(hashes), np.uint64)
    for i in range(WORDS):
        run[:len(run) - i] = run[:len(run) - i] * BASE + hashes[i:]
    text = np.repeat(np.arange(len(size)), size)
    whole = np.arange(len(hashes)) + WORDS <= bounds[text + 1]
    for i in np.flatnonzero((size > 0) & (size < WORDS)):  # all words of a short text as one
        run[bounds[i]] = mix(mix(hashes[bounds[i]:bounds[i + 1]]) * POWERS[:size[i]]).sum()
        whole[bounds[i]] = True
    run, text = mix(run[whole]), text[whole]
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return run[new], np.searchsorted(text[new], np.arange(len(size) + 1))


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The 64 minima of every set (rows); sets must not be empty."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 2 ** 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([np.minimum.reduceat(hashes * f >> np.uint64(32), offsets[:-1]) for f in factors], 1)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, the ``identity`` of the set, its ``bands`` and its packed low bits (``trait``)."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text"), 1_500_000):
                hashes, offsets = shingle_sets(texts)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                bands = np.zeros((len(size), MINIMA // BAND), np.uint64)
                packed = np.zeros((len(size), MINIMA * BITS // 64), np.uint64)
                identity = np.zeros((len(size), 2), np.uint64)
                if len(full):
                    starts = np.append(offsets[full], offsets[-1])
                    low = minima(hashes, starts)
                    for i in range(BAND):
                        bands[full] = mix(bands[full] * BASE + low[:, i:MINIMA // BAND * BAND:BAND])
                    bands[full] += np.arange(bands.shape[1], dtype=np.uint64) * BASE
                    places = np.arange(0, 64, BITS, dtype=np.uint64)
                    low = (low & np.uint64((1 << BITS) - 1)).reshape(len(full), -1, len(places))
                    packed[full] = (low << places).sum(2, dtype=np.uint64)
                    for i, turn in enumerate((np.uint64(17), np.uint64(43))):
                        identity[full, i] = np.add.reduceat(mix(hashes ^ hashes << turn), starts[:-1])

                def lists(x: np.ndarray) -> pa.Array:
                    return pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().view(np.int64)), x.shape[1]).cast(
                        pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)).cast(pa.int64()), pa.array(size.astype(np.int64)),
                     lists(identity), lists(bands), lists(packed)],
                    ["doc_id", "n_shingles", "identity", "bands", "trait"])

    return docs.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, identity array<long>, bands array<long>, trait array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by their packed low bits."""
    same = 1 - reduce(add, [differing(F.get(a, F.lit(i)), F.get(b, F.lit(i)))
                          for i in range(MINIMA * BITS // 64)]) / MINIMA
    chance = 2.0 ** -BITS
    return (same - chance) / (1 - chance)


@F.arrow_udf(ArrayType(LongType()))
def sketch(texts: pa.Array) -> pa.Array:
    """For every part of the hash range 0 if the text has no shingle there, or else 1 to 15 from its smallest; 4 bits each."""
    out = np.zeros((len(texts), 1 << PARTS), np.uint64)
    for start, some in slices(texts, 1_500_000):
        hashes, offsets = shingle_sets(some)
        text, part = np.repeat(np.arange(len(some)), np.diff(offsets)), hashes >> np.uint64(64 - PARTS)
        first = np.ones(len(hashes), bool)  # hashes are sorted within a text
        first[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
        out[start + text[first], part[first].astype(np.int64)] = hashes[first] % np.uint64(15) + np.uint64(1)
    packed = (out.reshape(len(texts), -1, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, dtype=np.uint64)
    return pa.FixedSizeListArray.from_arrays(pa.array(packed.ravel().view(np.int64)), packed.shape[1]).cast(pa.list_(pa.int64()))


def close(threshold: float):
    """Whether two sketches have at least ``threshold`` of their minima in common."""
    def compared(a: Column, b: Column) -> Column:
        def total(of) -> Column:
            return F.aggregate(F.zip_with(a, b, of), F.lit(0), add)
        return total(differing) <= (1 - threshold) * total(lambda x, y: filled(x.bitwiseOR(y)))
    return compared


def alike(threshold: float):
    """Whether the full sets of two texts are at least ``threshold`` similar."""
    @F.arrow_udf("boolean")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for start, first in slices(a, 1_500_000):
            (x, at_x), (y, at_y) = shingle_sets(first), shingle_sets(b.slice(start, len(first)))
            pair = np.concatenate([np.repeat(np.arange(len(first)), np.diff(at)) for at in (at_x, at_y)])
            both = np.concatenate([x, y])
            order = np.lexsort((both, pair))
            both, pair = both[order], pair[order]
            shared = np.bincount(pair[1:][(both[1:] == both[:-1]) & (pair[1:] == pair[:-1])], minlength=len(first))
            union = np.diff(at_x) + np.diff(at_y) - shared
            out.append((shared >= threshold * union) & (shared > 0))
        return pa.array(np.concatenate(out or [np.zeros(0, bool)]))
    return compared


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest ``doc_id`` reachable over links, and whether it is the row's own."""
    work_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    classes = (signed.filter(F.col("n_shingles") > 0).groupBy("identity", "n_shingles")
               .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("trait").alias("trait"))
               .filter(F.col("id").isNotNull()))
    members = classes.select(F.explode("bands").alias("key"), "id", "trait")
    found = link(members, docs.select(F.col("doc_id").alias("id"), "text"),
                 lambda a, b: estimate(a, b) >= threshold - SLACK, alike(threshold), sketch, close(threshold - SKETCH_SLACK))
    named = (classes.select("identity", "n_shingles", "id").join(found, "id", "left")
             .select("identity", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "identity").join(named, ["identity", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
