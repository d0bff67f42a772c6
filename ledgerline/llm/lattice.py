"""Language-model scores that add up all ways to cut a word into subwords.

The subwords and their first scores come from an existing vocabulary file. Its
scores are ranks, read as falling frequencies, and are then fitted to the
training texts: each round cuts every distinct training word in all ways, weighs
the ways by the present scores, and counts the subwords anew. The probability of
a word's letters is the sum over all its segmentations, found by a forward
recursion in log space. Every byte is a subword, so no word has probability 0.

A word that occurs in training has one more way through its lattice: as a whole.
That way weighs the word's count less ``DISCOUNT``; what the discounts leave over is the
weight of the subwords. A text's probability is the product over its words and one end.

Beside it stands a plain word model with add-one smoothing, to compare with.

Counts cover all training texts. The commonest words (``COMMON``) are sent to
all executors with their scores; all other words get theirs through a join, so
nothing is left out.

Words are parted by ASCII white space, with A-Z in lower case. Null texts count
as empty: they consist of the end alone. Repeated rows and rows without
``doc_id`` are scored like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrays import BASE, KeyTable, buffer_of, slices, words_of
from ledgerline.session import work_root

COMMON = 200_000
DISCOUNT = 0.7
END = ""  # stands for the end of a text among the words, which are never empty


class Subwords:
    """A vocabulary with the log10 probability of each subword; the last one is the end of a text.

    A word's first subword starts with a blank, which no word contains.
    """

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        pieces, scores = self._with_bytes(pieces, scores)
        self.longest = max(map(len, pieces))
        self.table = KeyTable(np.array([self._key(p) for p in pieces], np.uint64))
        self.weigh(np.append(scores, np.median(scores)))

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(BASE) + byte + 1) % 2 ** 64
        return key

    @staticmethod
    def _with_bytes(pieces: list[bytes], scores: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        first = dict(zip(reversed(pieces), reversed(scores.tolist())))
        for byte in range(256):
            first.setdefault(bytes([byte]), scores.min())
        return list(first), np.array(list(first.values()))

    @classmethod
    def from_file(cls, path: str) -> Subwords:
        """Read a ``sentencepiece`` model whose scores are ranks."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        rank = -np.array([model.get_score(i) for i in ids])
        kept = [i for i, p in enumerate(pieces) if b" " not in p[1:]]
        return cls([pieces[i] for i in kept], 1 / (rank[kept] - rank.min() + 10))

    def weigh(self, counts: np.ndarray, floor: float = 0.01) -> None:
        """Set the probabilities from counts; ``floor`` is added to each."""
        self.scores = np.log10((counts + floor) / (counts + floor).sum())

    def _spans(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each length: the subword that starts at each place of words of one size, -1 where there is none."""
        size, found = letters.shape[1], []
        key = np.zeros(letters.shape, np.uint64)
        for n in range(1, min(self.longest, size) + 1):
            key = key[:, :size - n + 1] * BASE + letters[:, n - 1:] + np.uint64(1)
            found.append(self.table.find(key.ravel()).reshape(key.shape))
        return found

    def _forward(self, spans: list[np.ndarray], scores: np.ndarray, size: int) -> np.ndarray:
        """Log probability of the first ``i`` letters, summed over their segmentations, for each ``i``."""
        total = np.zeros((size + 1, len(spans[0])))
        for i in range(1, size + 1):
            ways = np.stack([total[i - n - 1] + scores[spans[n][:, i - n - 1]] for n in range(min(i, len(spans)))])
            most = ways.max(0)
            total[i] = most + np.log(np.exp(ways - most).sum(0))
        return total

    def _groups(self, words: pa.Array, most: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal size together: their positions and their letters, led by the blank."""
        data, offsets = buffer_of(words)
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
            size = int(sizes[run[0]])
            for at in np.array_split(run, -(-len(run) * (size + 1) // most)):
                letters = np.full((len(at), size + 1), 32, np.uint64)
                letters[:, 1:] = data[offsets[at][:, None] + np.arange(size)]
                yield at, letters

    def log10(self, words: pa.Array) -> np.ndarray:
        """Log10 probability of each word; of the end of a text for ``END``."""
        out, scores = np.zeros(len(words)), np.append(self.scores[:-1] * np.log(10), -np.inf)
        for at, letters in self._groups(words):
            if letters.shape[1] == 1:
                out[at] = self.scores[-1]
            else:
                out[at] = self._forward(self._spans(letters), scores, letters.shape[1])[-1] / np.log(10)
        return out

    def expected(self, words: pa.Array, times: np.ndarray) -> np.ndarray:
        """How often each subword is expected in the words, each occurring so many ``times``."""
        counts, scores = np.zeros(len(self.scores)), np.append(self.scores[:-1] * np.log(10), -np.inf)
        for at, letters in self._groups(words):
            size = letters.shape[1]
            if size == 1:
                counts[-1] += times[at].sum()
                continue
            spans = self._spans(letters)
            before = self._forward(spans, scores, size)
            back = [np.ascontiguousarray(s[:, ::-1]) for s in spans]  # the same recursion from the end
            after = self._forward(back, scores, size)
            for n, found in enumerate(spans):
                row, start = np.nonzero(found >= 0)
                piece = found[row, start]
                share = np.exp(before[start, row] + scores[piece] + after[size - n - 1 - start, row] - before[-1][row])
                counts += np.bincount(piece, share * times[at][row], len(counts))
        return counts


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Every ``word`` of the texts, ends included, and how often (``n``) it occurs where ``learn`` holds."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text"), 16_000_000):
                words, bounds = words_of(texts)
                learned = batch.column("learn").slice(start, len(texts)).to_numpy(zero_copy_only=False)
                words = words.dictionary_encode()
                n = np.bincount(words.indices.to_numpy()[np.repeat(learned, np.diff(bounds))],
                                minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([END])]),
                     pa.array(np.append(n, learned.sum()).astype(np.int64))], ["word", "n"])

    return (docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
            .mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def fit_subwords(words: DataFrame, vocabulary: str, rounds: int = 2) -> Subwords:
    """Fit the vocabulary's scores to the distinct ``words`` that occur in training.

    Each counts once, however frequent: the subwords are there for words that are rare or new.
    """
    model = Subwords.from_file(vocabulary)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((model.expected(b.column("word"), np.ones(len(b))) for b in batches), np.zeros(1))
        piece = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": piece, "n": total[piece]})

    for _ in range(rounds):
        found = (words.filter("n > 0").mapInArrow(expected, "piece long, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(len(model.scores))
        counts[found["piece"].to_numpy()] = found["n"].to_numpy()
        model.weigh(counts)
    return model


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, rounds: int = 2) -> DataFrame:
    """Score every text by a model of those where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities.
    """
    work_root(docs.sparkSession)
    words = count_words(docs, learn).checkpoint()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    model = fit_subwords(words, vocabulary, rounds)
    left = DISCOUNT * totals["v"] / totals["n"] if totals["n"] else 1.0

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            whole = np.maximum(n - DISCOUNT, 0) / max(1, totals["n"])
            letters = model.log10(batch.column("word")) + np.log10(left)
            yield pa.RecordBatch.from_pydict({
                "word": batch.column("word"), "known": (n > 0).astype(np.int64),
                "base": np.log10((n + 1) / (totals["n"] + totals["v"] + 1)),
                "score": np.where(n > 0, np.log10(np.maximum(whole + 10 ** letters, 1e-300)), letters)})

    scored = words.mapInArrow(weighed, "word string, known long, base double, score double").checkpoint()
    common = scored.orderBy(F.desc("base"), "word").limit(COMMON).toArrow().combine_chunks()
    values = [np.append(common[c].to_numpy(), 0) for c in ("known", "base", "score")]
    names = common["word"].combine_chunks()
    end = pc.index_in(pa.array([END]), names)[0].as_py() if len(names) else None

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text"), 16_000_000):
                words, bounds = words_of(texts)
                words = words.dictionary_encode()
                at = pc.fill_null(pc.index_in(words.dictionary.cast(names.type), names), len(names)).to_numpy()
                at = at[words.indices.to_numpy()]
                ends = [0 if end is None else v[end] for v in values]
                sums = [np.diff(np.append(0, np.cumsum(v[at]))[bounds]) + e for v, e in zip(values, ends)]
                rare = at == len(names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(np.diff(bounds) + 1),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[bounds].astype(np.int32)),
                                              words.dictionary.cast(pa.string()).take(
                                                  words.indices.filter(pa.array(rare))))],
                    ["doc_id", "n_tokens", "known", "base", "score", "rare"])

    texts = (docs.select("doc_id", "text").mapInArrow(
        summed, "doc_id long, n_tokens long, known long, base double, score double, rare array<string>")
        .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rest = (texts.select("row", F.explode("rare").alias("word")).join(scored, "word").groupBy("row")
            .agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")]))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    return texts.join(rest, "row", "left").select(
        "doc_id", "n_tokens", both("known").alias("n_known"), F.lit(totals["n"]).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"))
