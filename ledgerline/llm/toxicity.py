"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct runs of 3 to 6 characters in it (counted in
UTF-8 bytes, A-Z in lower case), hashed into buckets. From labelled texts comes
each bucket's log ratio between its share of toxic and of other texts. Buckets
whose ratio stands out from chance are the features of a logistic regression,
each scaled by its ratio.

The model is fitted on a bounded sample of labelled texts (``per_label``) and
has a bounded size, so every executor gets a copy and scores are computed where the texts are
read. Null and empty texts have no features and get the score of the intercept.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import buffer_of, lowered, slices
from ledgerline.llm.samples import labelled_sample

ORDERS = (3, 4, 5, 6)
BITS = 20
PARTS = 32  # of the bucket range, when counts are summed
MOST_FEATURES = 30_000


def gram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at each byte of the joined texts, and each byte's text."""
    data, offsets = buffer_of(lowered(texts), pad=ORDERS[-1] - 1)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    inside = np.concatenate([data, np.zeros(ORDERS[-1], np.uint8)]).astype(np.uint32)
    value = np.zeros(len(data), np.uint32)
    for n in range(1, ORDERS[-1] + 1):
        value = value * np.uint32(0x01000193) + inside[n - 1:n - 1 + len(data)]
        if n in ORDERS:
            whole = inside[n - 1:n - 1 + len(data)] > 0
            yield ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[whole], text[whole]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a bucket occurs, cut into parts of the bucket range."""
    seen = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for start, texts in slices(batch.column("text"), 1_000_000):
            labels = batch.column("label").to_numpy()[start:start + len(texts)]
            for buckets, text in gram_buckets(texts):
                pairs = np.unique(text.astype(np.int64) << BITS | buckets)
                for label in (0, 1):
                    of = pairs[labels[pairs >> BITS] == label] & ((1 << BITS) - 1)
                    seen[label] += np.bincount(of, minlength=1 << BITS).astype(np.int32)
    parts = seen.reshape(2, PARTS, -1)
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()),
                                      "clean": [parts[0, i].tobytes() for i in range(PARTS)],
                                      "toxic": [parts[1, i].tobytes() for i in range(PARTS)]})


def _telling(least: float, n_clean: int, n_toxic: int):
    """Sums the counts of one part and keeps the buckets whose log-count ratio is ``least`` deviations from 0."""
    def telling(table: pa.Table) -> pa.Table:
        q, p = (sum(np.frombuffer(x.as_py(), np.int32).astype(np.float64) for x in table[name])
                for name in ("clean", "toxic"))
        ratio = np.log((p + 1) / (n_toxic + 2)) - np.log((q + 1) / (n_clean + 2))
        sure = np.abs(ratio) / np.sqrt(1 / (p + 1) + 1 / (q + 1))
        kept = np.flatnonzero(sure >= least)
        return pa.table({"bucket": (kept + table["part"][0].as_py() * len(p)).astype(np.int32),
                         "ratio": ratio[kept], "sure": sure[kept]})
    return telling


@dataclass
class ToxicityModel:
    """Weight of each telling bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct telling buckets of each text, as pairs of text and row in ``buckets``."""
        if not hasattr(self, "_row"):
            self._row = np.full(1 << BITS, -1, np.int32)
            self._row[self.buckets] = np.arange(len(self.buckets))
        found = [np.zeros(0, np.int64)]
        for buckets, text in gram_buckets(texts):
            row = self._row[buckets]
            hit = np.flatnonzero(row >= 0)
            found.append(text[hit].astype(np.int64) << BITS | row[hit])
        pairs = np.unique(np.concatenate(found))
        return pairs >> BITS, pairs & ((1 << BITS) - 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for start, part in slices(texts, 1_000_000):
            text, row = self.features(part)
            out[start:start + len(part)] = np.bincount(text, self.weights[row], len(part))
        return 1 / (1 + np.exp(-np.clip(out + self.intercept, -500, 500)))


def fit_logistic(bounds: np.ndarray, row: np.ndarray, ratio: np.ndarray, labels: np.ndarray, toxic_share: float,
                 rounds: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept by gradient steps over all texts; classes count equally, then the intercept is set back
    to ``toxic_share``.

    Text ``i`` has the features ``row[bounds[i]:bounds[i + 1]]``. Only these are held for all texts; everything else is
    made anew for about a million features at a time.
    """
    weights, bias = np.zeros(len(ratio)), 0.0
    worth = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(row), 1_000_000)), len(labels)))
    past, past_bias = np.full(len(ratio), 1e-12), 1e-12
    for _ in range(rounds):
        slope, off_by = penalty * weights / len(labels), 0.0
        scaled = weights * ratio
        for start, end in zip(np.append(0, cuts), cuts):
            rows, size = row[bounds[start]:bounds[end]], np.diff(bounds[start:end + 1])
            text = np.repeat(np.arange(end - start, dtype=np.int32), size)
            given = 1 / (1 + np.exp(-np.clip(np.bincount(text, scaled[rows], end - start) + bias, -500, 500)))
            off = (given - labels[start:end]) * worth[start:end]
            slope += ratio * np.bincount(rows, off[text], len(ratio))
            off_by += off.sum()
        past, past_bias = past + slope ** 2, past_bias + off_by ** 2
        weights -= 0.1 * slope / np.sqrt(past)
        bias -= 0.1 * off_by / np.sqrt(past_bias)
    return weights * ratio, bias + np.log(toxic_share / (1 - toxic_share))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4_000) -> ToxicityModel:
    """Fit on about ``per_label`` of the texts labelled ``toxic`` 1 and as many labelled 0."""
    sample = labelled_sample(docs, labels, "toxic", per_label)
    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = labels.agg(F.avg(F.when(F.col("toxic").isin(0, 1), F.col("toxic")))).first()[0]
    if not n.get(0) or not n.get(1):  # nothing to tell apart
        share = 0.5 if share is None else share
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    telling = (sample.mapInArrow(_counts, "part int, clean binary, toxic binary").groupBy("part")
               .applyInArrow(_telling(2.5, n[0], n[1]), "bucket int, ratio double, sure double")
               .orderBy(F.desc("sure"), "bucket").limit(MOST_FEATURES).toArrow())
    model = ToxicityModel(telling["bucket"].to_numpy(), np.zeros(len(telling)))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text"), 1_000_000):
                text, row = model.features(texts)
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column("label").slice(start, len(texts)).cast(pa.int32()),
                    # Features fit 16 bits, which the driver gets for all texts of the sample.
                    "rows": [row[a:b].astype(np.uint16).tobytes() for a, b in itertools.pairwise(
                        np.searchsorted(text, np.arange(len(texts) + 1)))]})

    labels, rows = [], []
    for part in sample.mapInArrow(featured, "label int, rows binary").toLocalIterator():
        labels.append(part.label)
        rows.append(np.frombuffer(part.rows, np.uint16))
    weights, intercept = fit_logistic(np.append(0, np.cumsum([len(x) for x in rows])), np.concatenate(rows),
                                      telling["ratio"].to_numpy(), np.array(labels), share)
    return ToxicityModel(model.buckets, weights, intercept)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic, 0 to 1."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))
    return scores(text)
