"""Collocations: phrases of two to four words that occur together more than their parts do apart.

Texts are first written as numbers. Each chunk of texts has its own list of words; joining the lists of all
chunks with the frequent words of the corpus gives every frequent word one number, and the chunk learns
it for its own words. So no task needs the whole vocabulary.

A phrase of up to four words is then a key of 128 bits, which the counters of ``quotients`` hold without loss. Every
task counts its own phrases and merges the counters as it goes; what is left is merged by ranges of
quotients. A phrase cannot be more frequent than its parts. So only frequent words are counted in pairs, and only
texts whose neighbouring words are frequent pairs in longer phrases. The pairs are looked up in a bit
map of fixed size. Pairs that share a bit with a frequent one cost some work, but never change a result.

Upper-case A-Z count as lower case. Phrases don't cross ``.,;:!?`` or line breaks, and words are parted by spaces and tabs.
Everything is counted for each language on its own; rows without ``lang`` belong to ``und``. Null and empty texts
have no words. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrays import buffer_of, lowered, slices
from ledgerline.llm.quotients import STORED, Counts, count_keys, load, merged, restore, scramble, store
from ledgerline.session import new_run_dir, work_root

LONGEST = 4
#: What a byte is: part of a word, a blank between words, or the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: Counts that a task holds before it merges them, and words for each range of quotients.
HELD, PART_WORDS = 2_000_000, 500_000
#: Bits of the map of frequent pairs (8 MB).
MAP_BITS = 26


def words_in_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the number of the piece that each word stands in."""
    data, offsets = buffer_of(lowered(texts), pad=1)
    kind = KIND[data]
    kind[offsets[1:] - 1] = 2
    inside = kind == 0
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1])[:len(inside)])
    ends = np.append((np.cumsum(inside) - 1)[starts], np.count_nonzero(inside)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return words, np.cumsum(kind == 2)[starts]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the chunk's own list of words, -1 between pieces."""
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            langs = batch.column("lang").slice(start, len(texts))
            for lang in langs.unique():
                words, piece = words_in_pieces(texts.filter(pc.equal(langs, lang)))
                if not len(words):
                    continue
                words = words.dictionary_encode()
                places = words.indices.to_numpy()
                times = np.bincount(places, minlength=len(words.dictionary))
                places = np.insert(places, np.flatnonzero(np.diff(piece)) + 1, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.array([lang.as_py()]), pa.array([len(piece)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(times)], pa.int32()), words.dictionary.cast(pa.string())),
                     pa.array([times.tolist()], pa.list_(pa.int64())), pa.array([places.astype(np.int32).tobytes()])],
                    ["chunk", "lang", "size", "words", "times", "places"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of frequent words, 0 for all others and between pieces."""
    for batch in batches:
        out = []
        for places, known in zip(batch.column("places"), batch.column("known")):
            places = np.frombuffer(places.as_buffer(), np.int32)
            number = np.zeros(places.max(initial=0) + 2, np.uint32)  # the last one stands for -1
            number[known.values.field("place").to_numpy()] = known.values.field("id").to_numpy()
            out.append(number[places].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["numbers"])


def _counted(keys, part_bits: int):
    """Counts the keys that ``keys`` makes of the numbered texts, and returns them as stored filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counts] = []
        for batch in batches:
            for numbers in batch.column("numbers"):
                held.append(count_keys(*keys(np.frombuffer(numbers.as_buffer(), np.uint32).astype(np.uint64))))
                if sum(map(len, held[1:])) > HELD:
                    held = [merged(held)]
                    if len(held[0]) > HELD:
                        yield from store(held.pop(), part_bits)
        yield from store(merged(held), part_bits)
    return run


def _frequent(part_bits: int, least: int):
    """Merges the filters of one range of quotients and keeps the phrases that occur ``least`` times."""
    def run(table: pa.Table) -> pa.Table:
        counts = load(table, part_bits)
        kept = counts.times >= least
        high, low = restore(counts.high[kept], counts.low[kept]), counts.low[kept]
        words = np.stack([high >> np.uint64(32), high & np.uint64(0xFFFFFFFF), low >> np.uint64(32), low & np.uint64(0xFFFFFFFF)], 1)
        ids = pa.ListArray.from_arrays(np.append(0, np.cumsum((words > 0).sum(1))).astype(np.int32), words[words > 0].astype(np.int64))
        return pa.table({"ids": ids, "n": counts.times[kept],
                         "slot": (counts.high[kept] >> np.uint64(64 - MAP_BITS)).astype(np.int64)})
    return run


def _pairs(numbers: np.ndarray) -> tuple[np.ndarray]:
    key = numbers[:-1] << np.uint64(32) | numbers[1:]
    return (key[(numbers[:-1] > 0) & (numbers[1:] > 0)],)


def _longer(bits: np.ndarray):
    """The keys of all phrases of three and four words whose neighbours are all marked in the map ``bits``."""
    def keys(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.append(numbers, np.zeros(LONGEST, np.uint64))
        pair = numbers[:-1] << np.uint64(32) | numbers[1:]
        slot = scramble(pair, np.zeros(1, np.uint64)) >> np.uint64(64 - MAP_BITS)
        known = (numbers[:-1] > 0) & (numbers[1:] > 0) & (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0)
        three = np.flatnonzero(known[:-1] & known[1:])
        four = three[known[np.minimum(three + 2, len(known) - 1)]]
        return (np.concatenate([pair[three], pair[four]]),
                np.concatenate([numbers[three + 2] << np.uint64(32), pair[four + 2]]))
    return keys


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Candidates occur ``a >= least`` times. Cut in two, a phrase has the score ``floor(2000000 * a / (l + r))``, where ``l``
    and ``r`` count the occurrences of its parts; its lowest-scoring cut counts, the first one of equals. ``n`` counts
    all words of the language. A candidate that in four of five cases is only part of a longer one is left out. Ties in
    score go by ``a``, then by phrase. Up to 4 billion different words may be frequent; more raise an error.
    """
    spark = docs.sparkSession
    work_root(spark)
    folder = new_run_dir(spark, "phrases")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter(F.length("text") > 0)
     .mapInArrow(_chunks, "chunk string, lang string, size long, words array<string>, times array<long>, places binary")
     .write.parquet(f"{folder}/chunks"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    sizes = chunks.groupBy("lang").agg(F.sum("size").alias("n")).checkpoint()

    words = (chunks.select("lang", F.explode(F.arrays_zip("words", "times")).alias("of"))
             .groupBy("lang", F.col("of.words").alias("word")).agg(F.sum("of.times").alias("n"))
             .filter(F.col("n") >= least).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # Row r of partition p gets the number r * partitions + p + 1.
    part, row = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    parts = (words.agg(F.max(part)).first()[0] or 0) + 1
    words = words.select("lang", "word", "n", (row * parts + part + 1).alias("id"))
    if (words.agg(F.max("id")).first()[0] or 0) >= 1 << 32:
        raise ValueError("more than 4 billion frequent words")

    known = (chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"])
             .groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("known")))
    (chunks.select("chunk", "places").join(known, "chunk").mapInArrow(_numbered, "numbers binary")
     .write.parquet(f"{folder}/numbers"))
    numbers = spark.read.parquet(f"{folder}/numbers")

    total = sizes.agg(F.sum("n")).first()[0] or 0
    part_bits = max(4, math.ceil(math.log2(total / PART_WORDS + 1)))

    def count(keys) -> DataFrame:
        return (numbers.mapInArrow(_counted(keys, part_bits), STORED).groupBy("part")
                .applyInArrow(_frequent(part_bits, least), "ids array<long>, n long, slot long").checkpoint())

    pairs = count(_pairs)
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    buckets = (pairs.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits")))
    for bucket, marked in buckets.collect():  # 2048 rows of 4 KB at most
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(marked, np.uint8)
    phrases = pairs.union(count(_longer(bits))).select("ids", "n")
    return _ranked(phrases, words, sizes, top)


def _ranked(phrases: DataFrame, words: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    counts = phrases.union(words.select(F.array("id"), "n"))
    size = F.size("ids")

    cut = phrases.select("ids", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = (counts.select(F.col("ids").alias(x), F.col("n").alias(f"n_{x}")) for x in ("left", "right"))
    score = F.expr("cast(2000000 as decimal(38, 0)) * n div (cast(n_left as decimal(20, 0)) + n_right)")
    scored = (cut.withColumn("left", F.slice("ids", F.lit(1), F.col("k")))
              .withColumn("right", F.slice("ids", F.col("k") + 1, size - F.col("k")))
              .join(left, "left").join(right, "right")
              .groupBy("ids").agg(F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "n_left", "n_right")).alias("cut")))

    def within(i):
        return F.transform(F.sequence(F.lit(2), F.least(size - 1, size - i)), lambda wide: F.slice("ids", i + 1, wide))

    places = F.sequence(F.lit(0), size - 2)
    parts = (phrases.filter(size > 2).select("n", F.explode(F.flatten(F.transform(places, within))).alias("ids"))
             .groupBy("ids").agg(F.max("n").alias("longer")))
    scored = (scored.join(parts, "ids", "left")
              .filter(~F.coalesce(F.col("longer") * 5 >= F.col("a") * 4, F.lit(False))))

    spelled = (scored.select("ids", F.posexplode("ids").alias("place", "id")).join(words.drop("n"), "id")
               .groupBy("ids").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("ids", "lang", F.concat_ws(" ", "words.word").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(spelled, "ids").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", F.col("cut.n_left").alias("l"), F.col("cut.n_right").alias("r"), "n", "cut.score"))
