"""Personal data in texts made up for the test; none of the numbers and addresses belong to anyone."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import personal, queries

#: The plain patterns as they are stated, with their checks.
STATED = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x, _: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x, _: all(int(part) <= 255 for part in x.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda _, digits: 14 <= len(digits) <= 19 and luhn(digits)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
]


def luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        digit = int(digit) * (i % 2 + 1)
        total += digit - 9 if digit > 9 else digit
    return total % 10 == 0


def stated(text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, right) in enumerate(STATED)
                  for m in re.finditer(pattern, text) if right(m.group(), re.sub("[^0-9]", "", m.group())))


def test_plain_cases_equal_the_stated_patterns():
    rng = random.Random(4)
    pieces = ["@", ".", "a", "b-c", "1", "22", "255", "256", "0007", "+", " ", "-", "(", ")", "4111111111111111", "é", "%", "_", "555-0100", "a@b.cd",
              "10.0.0.1"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert personal.plain_spans(text) == stated(text), text


def test_long_runs_take_no_long_time():
    for text in ("1" * 200_000, "a" * 200_000, "1." * 100_000, "+1" + " " * 200_000, "@" * 200_000, "(at)" * 50_000, "a." * 100_000 + "@"):
        personal.candidates(text, personal.plain_spans(text))


def test_votes_are_combined_by_reliability():
    """Of three labelers that are right in 95, 90 and 50 of 100 cases, the last one is trusted least."""
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 5, 5_000)
    cast = np.stack([np.where(rng.random(5_000) < right, truth, rng.integers(0, 5, 5_000)) for right in (0.95, 0.9, 0.5)], 1)
    seen, times = np.unique(cast, axis=0, return_counts=True)
    given = personal.combine_votes(seen, times.astype(float))
    chosen = {tuple(x): k for x, k in zip(seen, given.argmax(1))}
    right = np.mean([chosen[tuple(x)] == k for x, k in zip(cast, truth)])
    assert right > 0.94 and chosen[0, 0, 1] == 0 and chosen[2, 3, 1] == 2


def test_classifier_adds_what_patterns_miss(spark):
    rng = random.Random(7)

    def card(valid=True):
        head = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        return head + next(d for d in "0123456789" if luhn(head + d) == valid)

    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"word {x} and more" for _ in range(150) for x in
             (card(), card(False), phone(), f"user{rng.randrange(99)}@mail.example.com", f"10.{rng.randrange(255)}.3.{rng.randrange(255)}")]
    hidden = f"pay {card()} {card()} now", f"call {phone()} {card()} soon", f"not {card(False)} this"
    texts += [*hidden, None, "", "no data"]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, spans int")
    model = personal.fit_personal(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", personal.personal_spans(model, F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts):
        assert [(x.start, x.kind, x.end) for x in found[i] if x.plain] == stated(text or "")
    cards, mixed, wrong = ([personal.KINDS[x.kind] for x in found[len(texts) - 6 + i]] for i in range(3))
    assert cards == ["card", "card"] and mixed == ["phone", "card"] and wrong == []
    assert not any(found[i] for i in range(len(texts) - 3, len(texts)))
    assert sum(not x.plain for spans in found.values() for x in spans) == 4
    nothing = personal.fit_personal(docs.limit(0))
    assert docs.select(F.explode(personal.personal_spans(nothing, F.col("text")))).count() == sum(len(stated(x or "")) for x in texts)


def test_plain_cases_are_counted_by_kind(spark, tmp_path):
    texts = ["a@b.example c@d.example +1 555 010 9999", "10.0.0.1", "4111111111111111 4111-1111-1111-1111 x@y.example", None, "none"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.find_personal_data(spark, str(tmp_path)).collect():
        plain = stated(texts[row.doc_id] or "")
        listed = ",".join(f"{personal.KINDS[kind]}:{start}:{end}" for start, kind, end in plain)
        assert [row[f"n_{kind}"] for kind in personal.KINDS] == [sum(k == i for _, k, _ in plain) for i in range(4)]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
