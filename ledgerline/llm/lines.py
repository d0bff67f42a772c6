"""Repeated lines, found by an edit join.

Two lines are the same if ``edits`` insertions, deletions and replacements of
characters turn one into the other, or as many of whole words as the longer line has
times ``WORDS_AN_EDIT`` words. So a long line may differ in more places than a short one.

Short lines are found by their segments. Of a line cut into ``edits + 1`` segments,
at least one then stands unchanged in the other line, shifted by at most ``edits``. Every line is
therefore filed under its segments, and looks for others under those of its own
substrings that could be a segment of a line of its size or a little shorter.

Long lines are found by their passages. Few edits leave a run of words unchanged: at least 7, 10 in
lines of 30 words or more, and up to 14 in the longest. Of every few neighbouring runs of five words, the one with the least hash is a key, so
two lines that share such a passage share a key, wherever it stands. Wider neighbourhoods choose among the
keys of narrower ones, so lines of different length meet too.

Candidates whose letters or words differ too much in number are passed over, as an edit changes few counts, and
each by one at most. The others are confirmed by a bit-parallel edit
distance within a band around the diagonal.

Lines are parted by ``\\n``. Lines shorter than ``shortest`` characters are the same only if
they are equal. Lines of rows without ``doc_id`` are left alone. Null texts
have no lines. Rows that share a ``doc_id`` and a text keep or lose the same lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.arrays import BASE, mix, slices, word_hashes, words_of
from ledgerline.llm.linking import link_open
from ledgerline.session import cut_lineage

SHORTEST = 20
EDITS = 2
WORDS_AN_EDIT = 15
#: Words in a passage key, and how many neighbouring runs one is chosen from, more of them in longer lines.
RUN, WIDTHS = 5, (3, 6, 7, 8, 9, 10)
#: Thai to Burmese, Khmer, kana and Chinese characters are written without spaces; each counts as a word.
UNSPACED = "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff])"
#: The numbers from 0 to 7 as bits, of which one changes with every step, also from 7 to 0.
CIRCLE = np.array([0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint64)
#: Numbers that hold the word counts of a line.
WORD_COUNTS = 4
COUNTS = ["letters", *(f"words_{i}" for i in range(WORD_COUNTS))]
#: Ways to draw the line that all others of a bucket are first compared with.
DRAWS = 8
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
#: Lines that a task remembers, so as to file a line that recurs in its documents only once.
REMEMBERED = 500_000


def segment_keys(lines: pa.Array, edits: int, shortest: int) -> np.ndarray:
    """For each line, the keys of all substrings that may be a segment of a similar line; one row per line."""
    texts = lines.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(size) - size
    power = np.cumprod(np.full(len(letters) + 1, BASE))
    back = np.cumprod(np.full(len(letters) + 1, INVERSE))
    total = np.append(np.uint64(0), np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * power[:-1]))
    parts, keys = edits + 1, []
    for shorter in range(parts):
        other = size - shorter  # the size of the line whose segment this may be
        for part in range(parts):
            wide = np.minimum(part, parts - other % parts)  # segments before this one that are of the smaller size
            at = part * (other // parts) + (part - wide)
            long = other // parts + (part >= parts - other % parts)
            # Edits before the segment shift it by at most part; those after it by at most edits - part.
            for shift in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
                low = np.clip(at + shift, 0, size)
                high = np.minimum(low + long, size)
                found = (total[start + high] - total[start + low]) * back[start + low]
                key = mix(found + mix(other.astype(np.uint64) * np.uint64(parts) + np.uint64(part)))
                keys.append(np.where((other >= shortest) & (at + shift >= 0) & (at + shift + long <= size), key, 0))
    return np.stack(keys, 1)


def words_from(width: int, edits: int) -> int:
    """From how many words on the edits of a line always leave ``width`` neighbouring runs unchanged."""
    left = width + RUN - 1  # words of these runs
    return max(WORDS_AN_EDIT * ((left - 1) // (WORDS_AN_EDIT - left) + 1), (left + 2) * edits + left)


def passage_keys(hashes: np.ndarray, bounds: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the passages of lines, given the hashes of their words, and the line that each key belongs to."""
    size, n = np.diff(bounds), len(hashes)
    padded = np.append(hashes, np.zeros(RUN + WIDTHS[-1], np.uint64))
    runs = mix(reduce(add, [padded[j:len(padded) - RUN + 1 + j] * BASE ** np.uint64(j) for j in range(RUN)]))
    tier = np.searchsorted([words_from(w, edits) for w in WIDTHS[1:]], size, "right")
    line = np.repeat(np.arange(len(size)), size)
    wide, keys = tier[line], np.zeros(n, np.uint64)
    for i, width in enumerate(WIDTHS):
        at = np.flatnonzero(wide == i)
        keys[at] = np.minimum.reduce([runs[at + j] for j in range(width)])
    inside = np.arange(n) + RUN - 1 + np.array(WIDTHS)[wide] <= bounds[1:][line]
    keys, line = keys[inside], line[inside]
    new = np.append(True, (keys[1:] != keys[:-1]) | (line[1:] != line[:-1]))[:len(keys)]
    return keys[new], line[new]


def counts(hashes: np.ndarray, line: np.ndarray, n: int, longs: int) -> np.ndarray:
    """How often each group of hashes occurs in each of ``n`` lines (rows), modulo 8; 16 groups go into one number.

    Two counts differ in as many of their four bits as they are apart on the circle from 0 to 7.
    """
    groups = np.uint64(16 * longs)
    group = ((hashes >> np.uint64(32)) % groups).astype(np.int64)
    found = np.bincount(line * int(groups) + group, minlength=n * int(groups)).reshape(n, longs, 16)
    return (CIRCLE[found & 7] << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, dtype=np.uint64)


def numbered(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The hashes of words, told apart by how often the word stood in its line before.

    Otherwise the counts of words that a line repeats 8, 16 or 24 times would look like those of words it lacks.
    """
    key = hashes + mix(line.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    key = key[order]
    start = np.append(True, key[1:] != key[:-1])[:len(key)]
    before = np.empty(len(key), np.uint64)
    before[order] = np.arange(len(key)) - np.flatnonzero(start)[np.cumsum(start) - 1]
    return mix(hashes + before * BASE)


def letter_counts(lines: pa.Array) -> np.ndarray:
    """The packed counts of each line's characters."""
    texts = lines.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    line = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    return counts(mix(letters + np.uint64(1)), line, len(texts), 1)


def hashed_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all lines, and where each line's begin."""
    words, bounds = words_of(pc.replace_substring_regex(lines, UNSPACED, r" \1 "))
    return word_hashes(words), bounds


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``key, id`` sorted by key, those whose key has several ids; a key that fills many batches may repeat some."""
    # One row of the last key waits for the next batch; if other ids of it were seen, the row was already handed on.
    held, done = np.zeros((2, 0), np.int64), False
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = np.concatenate([held, [batch.column(x).to_numpy() for x in ("key", "id")]], 1)
        if not rows.shape[1]:
            continue
        # The held row comes first among those of its key, as they are told apart by the id's distance from it.
        order = np.lexsort((rows[1].view(np.uint64) - rows[1, :1].view(np.uint64), rows[0]))
        rows = rows[:, order]
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]
        start = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        size = np.diff(np.append(start, rows.shape[1]))
        keep = np.repeat(size > 1, size)
        if done:
            keep[:size[0]] = np.arange(size[0]) > 0
        held, done = rows[:, start[-1:]], bool(size[-1] > 1 or done and len(start) == 1)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in rows], ["key", "id"])


def likely(edits: int) -> Callable[[Column, Column], Column]:
    """Whether two lines may be the same by their packed counts of letters and words.

    An edit of a character changes the counts of up to four words: one becomes three where an unspaced character is put into it.
    """
    def apart(a: Column, b: Column, names: list[str]) -> Column:
        return reduce(add, [F.bit_count(a[x].bitwiseXOR(b[x])) for x in names])

    def compare(a: Column, b: Column) -> Column:
        allowed = F.floor(F.greatest(a["words"], b["words"]) / WORDS_AN_EDIT)
        return ((apart(a, b, COUNTS[:1]) <= 2 * edits) & (apart(a, b, COUNTS[1:]) <= 4 * edits)
                | (F.abs(a["words"] - b["words"]) <= allowed) & (apart(a, b, COUNTS[1:]) <= 2 * allowed))

    return compare


@F.arrow_udf(StructType([StructField(x, LongType()) for x in [*COUNTS, "words"]]))
def line_counts(lines: pa.Array) -> pa.Array:
    """The packed counts of each line's letters and words, and the number of its words."""
    out = [np.zeros((0, len(COUNTS) + 1), np.uint64)]
    for _, texts in slices(lines, 300_000):
        hashes, bounds = hashed_words(texts)
        size = np.diff(bounds)
        line = np.repeat(np.arange(len(size)), size)
        words = counts(numbered(hashes, line), line, len(size), WORD_COUNTS)
        out.append(np.column_stack([letter_counts(texts), words, size.astype(np.uint64)]))
    return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(np.concatenate(out).T)],
                                      [*COUNTS, "words"])


def same_line(a: str, b: str, edits: int) -> bool:
    """Whether few enough edits of characters, or of words, turn one line into the other."""
    if within(a, b, edits):
        return True
    x, y = ((text if text.isascii() else re.sub(UNSPACED, r" \1 ", text)).encode().split() for text in (a, b))
    allowed = max(len(x), len(y)) // WORDS_AN_EDIT
    return allowed > 0 and within(x, y, allowed)


def _common(a: Sequence, b: Sequence, end: bool) -> int:
    """Length of the longest common start, or end, of two texts or lists of words."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        same = a[len(a) - middle:] == b[len(b) - middle:] if end else a[:middle] == b[:middle]
        low, high = (middle, high) if same else (low, middle - 1)
    return low


def within(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether the edit distance of two texts, or lists of words, is at most ``edits``."""
    if abs(len(a) - len(b)) > edits:
        return False
    same = _common(a, b, False)
    a, b = a[same:], b[same:]
    same = _common(a, b, True)
    tall, wide = sorted((a[:len(a) - same], b[:len(b) - same]), key=len, reverse=True)
    if len(tall) <= edits:
        return True
    places: dict[str | bytes, int] = {}
    for i, letter in enumerate(tall):
        places[letter] = places.get(letter, 0) | 1 << i
    # Column j of the table holds rows j - edits to j + edits, lowest bit first, as steps up or down from row to row.
    full = (1 << 2 * edits + 1) - 1
    up, down, distance = full >> edits << edits, 0, edits
    # Down the diagonal the distance never falls; each of the columns after that can lower it by one.
    most = 2 * edits - (len(tall) - len(wide))
    for j, letter in enumerate(wide, 1):
        shift = j - edits - 1
        match = places.get(letter, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & full
        free = ((((match & up) + up) ^ up) | match | down) & full  # no cost along the diagonal
        right_up, right_down = (down | ~(free | up)) & full, free & up
        if j + edits <= len(tall):
            distance += not free >> 2 * edits & 1
            if distance > most:
                return False
        else:  # the last row is inside the band: follow it to the right
            last = len(tall) - j + edits
            distance += (right_up >> last & 1) - (right_down >> last & 1)
        up, down = (right_down | ~(free >> 1 | right_up)) & full, free >> 1 & right_up
    return distance <= edits


def repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST, least: int = 0) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id, line_no, first_doc_id, first_line_no``.

    The first of a group of same lines is the one with the smallest ``doc_id`` and ``line_no`` (from 0).
    Lines shorter than ``least`` characters are left out.
    """
    lines = (docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")))
             .filter(F.length("col") >= least)
             .select("doc_id", F.col("pos").alias("line_no"), F.unhex(F.md5("col")).alias("id"), F.col("col").alias("text")))

    # Buckets have many rows, so they name a line by a short hash; lines that share it are told apart afterwards.
    long = lines.filter(F.length("text") >= shortest).select("id", F.xxhash64("text").alias("hash"), "text")

    # From so many words on, a line within the edits of characters also keeps a passage that is long enough.
    by_passage = max(9 * edits + 7, WORDS_AN_EDIT - 1 + 2 * edits)

    def rows(keys: np.ndarray, ids: pa.Array, line: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids.take(pa.array(line))], ["key", "id"])

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, new = batch.column("hash").to_pylist(), []
            for i, line in enumerate(ids):
                if line not in seen:
                    seen.add(line)
                    new.append(i)
            if len(seen) > REMEMBERED:
                seen.clear()
            batch = batch.take(pa.array(new, pa.int64()))
            for start, texts in slices(batch.column("text"), 300_000):
                ids = batch.column("hash").slice(start, len(texts))
                hashes, bounds = hashed_words(texts)
                keys, line = passage_keys(hashes, bounds, edits)
                yield rows(keys, ids, line)
                short = pa.array(np.diff(bounds) < by_passage)
                texts, ids = texts.filter(short), ids.filter(short)
                if len(texts):
                    keys = segment_keys(texts, edits, shortest)
                    line, _ = np.nonzero(keys)
                    yield rows(keys[keys != 0], ids, line)

    @F.arrow_udf("boolean")
    def same(a: pa.Array, b: pa.Array) -> pa.Array:
        # One pair at a time becomes Python text, as a batch may hold thousands of very long lines.
        return pa.array([same_line(x.as_py(), y.as_py(), edits) for x, y in zip(a, b)], pa.bool_())

    shared = cut_lineage(long.select("hash", "text").mapInArrow(filed, "key long, id long").repartition("key")
                         .sortWithinPartitions("key").mapInArrow(shared_keys, "key long, id long").distinct())
    texts = cut_lineage(long.join(shared.select(F.col("id").alias("hash")).distinct(), "hash")
                        .groupBy("hash", F.col("id").alias("line")).agg(F.first("text").alias("text"))
                        .withColumns({"id": F.monotonically_increasing_id(), "trait": line_counts("text")}))
    # Lines meet most others through passages that many unlike lines quote, so centres are drawn by chance. With few draws, buckets
    # of the same lines have few different centres.
    open_rows = (shared.select("key", F.col("id").alias("hash")).join(texts.select("hash", "id", "trait"), "hash")
                 .select("key", "id", "trait", F.xxhash64(F.pmod("key", F.lit(DRAWS)), "hash").alias("weight")))
    found = link_open(open_rows, texts.select("id", "text"), likely(edits), same)
    # As bytes, components are shorter than hashes of lines, so the two can't be equal.
    found = (found.join(texts.select("id", "line"), "id")
             .select(F.col("line").alias("id"), F.unhex(F.hex("component")).alias("component")))
    groups = (lines.select("doc_id", "line_no", "id").join(found, "id", "left")
              .select("doc_id", "line_no", F.coalesce("component", "id").alias("line")))
    first = groups.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    return (groups.join(first.filter("n > 1"), "line")
            .filter(F.struct("doc_id", "line_no") != F.col("first"))
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.line_no").alias("first_line_no")))


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The documents without the given lines (``doc_id, line_no``); one that loses all it had goes.

    ``n_chars``, where there is one, is set anew for documents that lose lines.
    """
    @F.arrow_udf("string")
    def rest(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
            if text is not None and gone:
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    dropped = lines.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line_no").alias("_gone"))
    left = docs.join(dropped, docs["doc_id"] == dropped["_of"], "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest("text", "_gone")))
    left = left.filter(F.col("_gone").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
