"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

An anchor's positives are the rows of its own label with the highest scores. For each of them,
the best rows of other labels are taken whose score lies in a window below the positive's: close enough to be
hard, not so close that the label may be wrong. Scores are inner products of the vectors, whose components
are first scaled and cut to whole numbers, so that they are exact and every run gives the same rows.

Anchors meet all rows in blocks of vectors, a matrix product for each pair of blocks. Of a block, only the rows
that can be among the first ones leave the task. They are shuffled by anchor and sorted by falling score. A task
then reads them in one pass: each positive it meets opens its window, and rows of other labels go to the
windows that are open for them. No anchor's rows are held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root

#: Vectors in a block of rows, and of anchors.
ROWS, ANCHORS = 8192, 512
SCALE = 256
#: Components of this size and more leave no room for exact sums.
TOO_LARGE = 2.0 ** 19
NONE = np.iinfo(np.int64).min
BLOCK = "ids binary, labels binary, vectors binary, positives binary"


def _pack(table: pa.Table) -> pa.Table:
    """One row for all vectors of a block, in the order of their ids."""
    table = table.sort_by("id").combine_chunks()

    def matrix(name: str, empty: float | int) -> np.ndarray:
        lists = table[name].combine_chunks()
        size = pc.list_value_length(lists).to_numpy()
        out = np.full((len(size), size.max(initial=0)), empty)
        out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
        return out

    return pa.table({"ids": [table["id"].to_numpy().tobytes()], "labels": [table["label"].to_numpy().tobytes()],
                     "vectors": [np.floor(SCALE * matrix("vector", 0.0)).astype(np.int32).tobytes()],
                     "positives": [matrix("positives", NONE).tobytes()]})


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows in blocks of about ``size`` vectors."""
    count = max(1, math.ceil(rows.count() / size))
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count))).applyInArrow(_pack, BLOCK)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two blocks; the shorter vectors count as if zeros followed."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest scores of each row, ties by column; ``NONE`` doesn't count."""
    least = np.partition(scores, -n, axis=1)[:, -n, None] if n < scores.shape[1] else NONE
    row, column = np.nonzero((scores >= least) & (scores != NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    inside = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[inside], column[inside]


def _met(best: Callable) -> Callable:
    """Applies ``best`` to each pair of blocks and returns the pairs of rows that it chooses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                sides = []
                for side in "ab":
                    ids, labels, vectors, positives = (
                        np.frombuffer(batch.column(f"{side}_{name}")[pair].as_buffer(), kind)
                        for name, kind in (("ids", np.int64), ("labels", np.int64), ("vectors", np.int32), ("positives", np.int64)))
                    sides.append((ids, labels, vectors.reshape(len(ids), -1), positives.reshape(len(ids), -1)))
                (a, a_labels, a_vectors, positives), (b, b_labels, b_vectors, _) = sides
                scores = _scores(a_vectors, b_vectors)
                row, column = best(scores, a[:, None] == b, a_labels[:, None] == b_labels, positives)
                yield pa.RecordBatch.from_pydict({"anchor_id": a[row], "score": scores[row, column], "id": b[column]})
    return run


def _window(positive: np.ndarray | int, low: int, high: int) -> tuple:
    """The least and the highest score between ``low`` and ``high`` hundredths of a positive one's, without overflow."""
    return (-(low * (-positive // 100) + low * (-positive % 100) // 100),
            high * (positive // 100) + high * (positive % 100) // 100)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive the first ``negatives`` rows of other labels in the positive's window:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which of them are anchors. A negative's
    score is from ``low`` to ``high`` hundredths of the positive's. Higher scores come first, ties by smaller id.

    Rows without id, label or vector take no part, nor do those with a component that is null, not finite, or
    2**19 or more. Of rows that share an id, the one with the least label and vector counts.
    """
    work_root(rows.sparkSession)
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < TOO_LARGE), F.lit(False)))
    # A hash of one number is different for every number, so labels that are numbers cannot collide.
    rows = (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
            .select(F.col("vec_id").cast("long").alias("id"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                    F.struct("label", F.col("embedding").cast("array<double>").alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
            .select("id", "anchor", F.xxhash64("row.label").alias("label"), "row.vector",
                    F.array().cast("array<long>").alias("positives"))).checkpoint()
    chosen = rows.filter("anchor").drop("anchor")
    blocks = _blocks(rows.drop("anchor"), ROWS).checkpoint()
    blocks = blocks.select([F.col(c).alias(f"b_{c}") for c in blocks.columns])

    def meet(anchor_rows: DataFrame, best: Callable) -> DataFrame:
        packed = _blocks(anchor_rows, ANCHORS)
        return (packed.select([F.col(c).alias(f"a_{c}") for c in packed.columns]).crossJoin(blocks)
                .mapInArrow(_met(best), "anchor_id long, score long, id long"))

    def same_label(scores, same_row, same, _):
        return _first(np.where(same & ~same_row, scores, NONE), positives)

    def in_windows(scores, same_row, same, of):
        found = [np.zeros(0, np.int64)]
        for positive in of.T:
            least, most = _window(positive[:, None], low, high)
            inside = ~same & (positive[:, None] != NONE) & (least <= scores) & (scores <= most)
            row, column = _first(np.where(inside, scores, NONE), negatives)
            found.append(row * scores.shape[1] + column)
        return np.divmod(np.unique(np.concatenate(found)), max(1, scores.shape[1]))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    closest = (meet(chosen, same_label).withColumn("place", F.row_number().over(order))
               .filter(F.col("place") <= positives).drop("place").checkpoint())
    scores = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    others = meet(chosen.drop("positives").join(scores, "id").select("id", "label", "vector", "positives"), in_windows)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for of, score, found, positive in zip(*(column.to_pylist() for column in batch.columns)):
                if of != anchor:
                    anchor, opened = of, []
                if positive:
                    opened.append([found, score, *_window(score, low, high), 0])
                    continue
                for window in opened:
                    if window[2] <= score <= window[3] and window[4] < negatives:
                        window[4] += 1
                        out.append((of, window[0], window[4], found, window[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 6, kinds)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    # A positive comes before all rows of its score, for which its window may be open.
    return (closest.withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))
            .repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
            .mapInArrow(windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                 "negative_score long"))
