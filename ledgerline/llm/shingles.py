"""Word shingles as column expressions.

A text's words are its runs of non-blank characters in lower case. Its shingles
are all runs of five words; a shorter text has one, made of all its words; a
null or blank text has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
BLANK = r"[\x20\x09-\x0D]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words, in text order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BLANK), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def run_hashes(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, given the words' hashes. That of all words of a short text is its shingle."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, n)))


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of a text's shingles, in text order."""
    hashes = word_hashes(text)

    def runs(h: Column) -> Column:
        whole = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) < WORDS, whole).otherwise(F.array_compact(F.transform(h, lambda x, i: F.when(
            i <= F.size(h) - WORDS, F.xxhash64(x, *[F.get(h, i + j) for j in range(1, WORDS)])))))

    return F.element_at(F.transform(F.array(hashes), runs), 1)
