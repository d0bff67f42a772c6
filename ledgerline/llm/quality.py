"""Quality scores from supervised subword embeddings.

A text's features are its words and the runs of 3 and 4 characters in it
(counted in UTF-8 bytes), hashed into buckets, and one feature for every word that
repeats the word before it. Each bucket has a learned vector; a text is the mean
of its features' vectors, and a softmax over the two labels gives the score.
Vectors and output weights are learned together by stochastic gradient descent.

The model is fitted in one task on a bounded sample of labelled texts
(``per_label``) and has a fixed size. The output is linear in the mean, so each bucket's share
of it is computed once and scoring only adds up shares. Null, empty and blank texts
have no features and get the score of the output's bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import buffer_of, segment_sums, slices, word_hashes, words_of
from ledgerline.llm.samples import labelled_sample

BITS = 18
REPEATED = 0  # the bucket of words that repeat the one before
LONGEST = 4


def text_buckets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs of feature buckets, each with the offset of every text in it."""
    data, offsets = buffer_of(texts, pad=LONGEST - 1)
    inside = np.concatenate([data, np.zeros(LONGEST, np.uint8)]).astype(np.uint32)
    found, value = [], np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        value = value * np.uint32(0x01000193) + inside[n - 1:n - 1 + len(data)]
        if n > 2:
            whole = inside[n - 1:n - 1 + len(data)] > 0
            found.append((((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[whole],
                          np.concatenate([[0], np.cumsum(whole)])[offsets]))
    words, bounds = words_of(texts)
    hashes = word_hashes(words)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    found.append((np.where(again, REPEATED, hashes >> np.uint64(64 - BITS)).astype(np.int64), bounds))
    return found


@dataclass
class QualityModel:
    """Each bucket's share of the log odds, and the bias."""

    shares: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for start, part in slices(texts):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for buckets, bounds in text_buckets(part):
                total += segment_sums(self.shares[buckets], bounds)
                count += np.diff(bounds)
            out[start:start + len(part)] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -500, 500)))


def train(texts: list[pa.Array], labels: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 0.5,
          seed: int = 7) -> QualityModel:
    """Stochastic gradient descent, one text at a time in a shuffled order, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in texts:
        for _, part in slices(batch):
            found = text_buckets(part)
            for i in range(len(part)):
                own = np.concatenate([buckets[bounds[i]:bounds[i + 1]] for buckets, bounds in found])
                kept, times = np.unique(own, return_counts=True)
                rows.append((kept.astype(np.int32), (times / max(1, len(own))).astype(np.float32)[:, None]))
    for step in range(epochs * len(rows)):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        i = order[step % len(rows)]
        kept, part = rows[i]
        own = vectors[kept]
        mean = (own * part).sum(0)
        given = np.exp(mean @ output + bias - (mean @ output + bias).max())
        off = given / given.sum()
        off[labels[i]] -= 1
        now = rate * (1 - step / (epochs * len(rows)))
        # A mean over thousands of features moves each by little; scaling by their number evens that out.
        vectors[kept] = own - now * len(kept) ** 0.5 * part * (output @ off)
        output -= now * np.outer(mean, off)
        bias -= 0.1 * now * off
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2_500) -> QualityModel:
    """Fit on about ``per_label`` of the texts labelled ``quality`` 1 and as many labelled 0."""
    sample = labelled_sample(docs, labels, "quality", per_label)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            model = train([b.column("text") for b in batches],
                          np.concatenate([b.column("label").to_numpy() for b in batches]))
            yield pa.RecordBatch.from_pydict({"shares": [model.shares.tobytes()], "bias": [model.bias]})

    found = sample.coalesce(1).mapInArrow(fitted, "shares binary, bias double").first()
    if found is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(found["shares"], np.float32), found["bias"])


def quality(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality, 0 to 1."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))
    return scores(text)
