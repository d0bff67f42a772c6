"""Hard negatives against a plain loop, on vectors made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerline.llm import negatives


def by_loop(rows, anchors, positives=5, wanted=3):
    kept = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in filter(anchors, kept):
        others = sorted((-sum(x * y for x, y in zip(kept[anchor][1], vector)), i, label == kept[anchor][0])
                        for i, (label, vector) in kept.items() if i != anchor)
        for score, positive, _ in [x for x in others if x[2]][:positives]:
            fit = [x for x in others if not x[2] and 50 * -score <= 100 * -x[0] <= 95 * -score][:wanted]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return found


def test_equals_a_loop_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 40)  # several blocks
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)], rng.randrange(4)) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.0, 0.0, 0.0, 0.0], i % 3) for i in range(300, 380)]  # one vector many times: ties
    rows += [(i, [0.0] * 6, i % 2) for i in range(380, 390)]  # scores of 0, whose window is 0 alone
    rows += [(390, None, 1), (391, [1.0] * 6, None), (None, [1.0] * 6, 1), (392, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
             (395, [math.nan] + [1.0] * 5, 1), (400, [math.inf] + [1.0] * 5, 1), rows[0], rows[305]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    rows = [tuple(r)[:3] for r in df.collect()]
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == by_loop(rows, lambda i: i % 5 == 0)


def test_no_rows_and_no_partners(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0], 1)], [(0, [], 1), (5, [], 1), (7, [], 2)]):
        found = negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
        assert found.count() == (len(rows) > 1)  # without components all scores are 0
