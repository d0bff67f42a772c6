"""Language identification by prediction by partial matching.

For every language, training texts give counts of each byte after every context
of up to ``order`` bytes. A byte is coded in the longest context that has been
seen; if it never followed there, an escape is paid for and the next shorter
context codes it, without the bytes that the longer one already ruled out. The
escape of a context weighs as many counts as it has distinct followers. Below the shortest
context, the bytes left are equally likely. The counts stay as learned, so a byte's code length
depends only on the ``order`` bytes before it, and over all 256 bytes the
probabilities sum to one.

A text's language is the one that codes it in the fewest bits. The score is that
language's probability given the text, all languages being equally likely
before. A-Z count as lower case. Null texts and texts without a letter get
``und`` and score 0.

The counts come from a bounded sample of texts per language (``per_language``),
so the model has a bounded size and each executor gets a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import KeyTable, buffer_of, lowered, segment_sums, slices
from ledgerline.llm.samples import choose_rows, stored

ORDER = 4


def grams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it as one number, and the offset of each text.

    Before its first byte, a text has zero bytes.
    """
    data, offsets = buffer_of(lowered(texts), pad=order)
    data = np.concatenate([np.zeros(order, np.uint8), data])
    value = np.zeros(len(data) - order, np.uint64)
    for back in range(order + 1):
        value |= data[order - back:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    inside = np.ones(len(value), bool)
    inside[(offsets[1:, None] - 1 - np.arange(order)).ravel()] = False
    return value[inside], offsets - order * np.arange(len(offsets))


@dataclass
class _Level:
    """What followed the contexts of one length."""

    grams: KeyTable
    counts: np.ndarray
    contexts: KeyTable
    total: np.ndarray  # followers of a context
    distinct: np.ndarray
    shadow: np.ndarray  # how often the followers of a context follow the next shorter one


def _levels(keys: np.ndarray, counts: np.ndarray, order: int) -> list[_Level]:
    """From counts of bytes with ``order`` bytes before them to contexts of every length, shortest first."""
    levels: list[_Level] = []
    for length in range(order + 1):
        cut, row = np.unique(keys & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        count = np.bincount(row, counts)
        context, own = np.unique(cut >> np.uint64(8), return_inverse=True)
        shadow = np.zeros(len(context))
        if length:
            shorter = levels[-1]
            at = shorter.grams.find(cut & np.uint64((1 << 8 * length) - 1))
            shadow = np.bincount(own, shorter.counts[at], len(context))
        levels.append(_Level(KeyTable(cut), count, KeyTable(context), np.bincount(own, count),
                             np.bincount(own).astype(float), shadow))
    return levels


def code_lengths(levels: list[_Level], keys: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each key takes after the bytes before it."""
    bits = np.zeros(len(keys))
    left = np.arange(len(keys))
    ruled_out, ruled_distinct = np.zeros(len(keys)), np.zeros(len(keys))
    for length in range(len(levels) - 1, -1, -1):
        level, key = levels[length], keys[left] & np.uint64((1 << 8 * (length + 1)) - 1)
        at = level.contexts.find(key >> np.uint64(8))
        known = at >= 0
        total = np.where(known, level.total[at] - ruled_out, 0)
        distinct = np.where(known, level.distinct[at] - ruled_distinct, 0)
        row = level.grams.find(key)
        count = np.where(row >= 0, level.counts[row], distinct)
        paid = count > 0  # else nothing is left in this context, and no escape is needed
        bits[left[paid]] += np.log2((total + distinct)[paid] / count[paid])
        ruled_out, ruled_distinct = np.where(known, level.shadow[at], 0), np.where(known, level.distinct[at], 0)
        on = row < 0
        left, ruled_out, ruled_distinct = left[on], ruled_out[on], ruled_distinct[on]
    bits[left] += np.log2(256 - ruled_distinct)
    return bits


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[list[_Level]]
    order: int = ORDER
    known: KeyTable = field(init=False)
    costs: np.ndarray = field(init=False)

    def __post_init__(self):
        """Code lengths of everything seen in training are worked out beforehand."""
        longest = [x[-1].grams for x in self.levels]
        keys = np.unique(np.concatenate([g.keys[g.rows >= 0] for g in longest] or [np.zeros(0, np.uint64)]))
        self.known, self.costs = KeyTable(keys), self._costs(keys)

    def _costs(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([code_lengths(x, keys) for x in self.levels] or [np.zeros(len(keys))], 1).astype(np.float32)

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text (rows) in each language (columns)."""
        keys, offsets = grams(texts, self.order)
        row = self.known.find(keys)
        new, again = np.unique(keys[row < 0], return_inverse=True)
        row[row < 0] = len(self.costs) + again
        costs = np.concatenate([self.costs, self._costs(new)])
        return np.stack([segment_sums(costs[:, i][row], offsets) for i in range(costs.shape[1])], 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The position in ``languages`` of each text's language, and its probability."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for start, part in slices(texts, 2_000_000):
            bits = self.bits(part)
            least = bits.min(1)
            best[start:start + len(part)] = bits.argmin(1)
            score[start:start + len(part)] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        return best, score


def fit_languages(docs: DataFrame, per_language: int = 600, order: int = ORDER) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``per_language`` texts of each.

    The model must fit every task, so of more than 200 languages only the 200 with the most texts are learned.
    """
    filled = docs.select("doc_id", "lang", "text").filter(F.col("text").isNotNull())
    chosen = choose_rows(filled.select("doc_id", "lang"), "lang", per_language)
    sample = stored(filled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                langs = batch.column("lang").slice(start, len(texts)).dictionary_encode()
                keys, offsets = grams(texts, order)
                of = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    seen, count = np.unique(keys[of == i], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                                      "gram": seen.view(np.int64), "n": count})

    found = (sample.mapInArrow(counted, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = found["lang"].to_numpy()
    names = sorted(set(langs))
    keys, counts = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    return LanguageModel(names, [_levels(keys[langs == x], counts[langs == x], order) for x in names], order)


def language(model: LanguageModel, text: Column) -> Column:
    """A struct of the text's ``lang`` and ``score``."""
    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predicted(text)).otherwise(none)
