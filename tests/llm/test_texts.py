"""Corpus operators on small texts made up for the tests, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, language, lattice, lines, linking, minhash, packing, quality, shard_table,
                            syncmers, toxicity)

DOCS = "doc_id long, text string, lang string, n_chars long, score double, id long, component string"


def made(spark, texts, langs=None):
    """Documents with null ids, and with columns that the operators use as names of their own."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, len(t or ""), 9.0, 5, "x")
                                  for i, t in enumerate(texts)], DOCS)


def prose(seed, n, syllables="ba ce di fo gu ha je ki lo mu".split()):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


ODD = [None, "", "  \n\t ", "x", "one two", "one two", "é漢 字\n" * 40, "word " * 3_000, "z" * 50_000, prose(1, 400), prose(1, 400)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints(spark):
    got = {r.doc_id: r for r in syncmers.edited_fingerprints(made(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        text, after = text or "", ODD[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
    assert got[9].fingerprint == got[10].fingerprint and got[10].near_next == 1
    assert 0.3 < got[9].near_edited < 0.7 and got[0].fingerprint == "" and got[0].near_edited == 1
    assert syncmers.edited_fingerprints(made(spark, [])).count() == 0


def test_anchors_are_closed_syncmers(spark):
    """A window is kept exactly if the least of its runs stands at an edge, so a shared passage keeps its anchors."""
    text = prose(2, 300)
    df = spark.createDataFrame([(text, "new start " + text[:900])], "a string, b string")
    a, b = df.select(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).first()
    assert 40 < len(a) < 130 and set(a[:20]) <= set(b)


def test_short_texts_have_anchors(spark):
    """Texts around the size of one window are told apart, whether or not a window is kept."""
    texts = [prose(100 + i, 10 + i % 12) for i in range(96)]
    got = syncmers.edited_fingerprints(made(spark, texts)).collect()
    assert all(r.fingerprint and r.edited_fingerprint and r.near_next < 0.5 for r in got)


def test_shard_table(spark):
    names = [f"s{i}" for i in range(7)]
    table = shard_table.fill_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = shard_table.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 1009 * 2 / 7
    placed = shard_table.place(made(spark, ODD).union(made(spark, ODD)), names, slots=1009).collect()
    assert len(placed) == 2 * len(ODD) and len({(r.doc_id, r.shard) for r in placed}) == len(ODD)
    with pytest.raises(ValueError):
        shard_table.fill_table(names, 1000)


def test_best_fit_against_a_plain_search():
    rng = np.random.default_rng(0)
    for window in (1, 7, 64, 100):
        lengths = rng.integers(1, window + 1, 500)
        number, _ = packing.best_fit(lengths, window)
        room = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [(r, i) for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(window - length)
        assert sorted(window - np.bincount(number, lengths)) == sorted(room)


def test_packing_returns_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["A <|endoftext|> it's ΣΑΣ é"]
    rows = packing.pack_documents(made(spark, texts), path, 1, window=128).collect()
    tokenizer, ids = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128


def test_lattice_sums_all_segmentations():
    model = lattice.Subwords([b" a", b"ab", b"b", b" ab"], np.array([4.0, 3.0, 2.0, 1.0]))
    p = {x: 10 ** model.scores[model.table.find(np.array([model._key(x)], np.uint64))[0]]
         for x in (b" ", b"a", b"b", b" a", b"ab", b" ab")}
    ways = p[b" ab"] + p[b" a"] * p[b"b"] + p[b" "] * p[b"ab"] + p[b" "] * p[b"a"] * p[b"b"]
    assert model.log10(pa.array(["ab"]))[0] == pytest.approx(math.log10(ways))
    assert np.isfinite(model.log10(pa.array(["é漢" * 500, ""]))).all()


def test_likelihood_counts(spark):
    texts = ODD + [prose(i, 60) for i in range(20, 40)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in lattice.score_texts(made(spark, texts), F.col("doc_id") % 3 != 0, path).collect()}
    words = [(t or "").split() + [""] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    total = sum(seen.values()) + len(seen) + 1
    for i, ws in enumerate(words):
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(seen[w] > 0 for w in ws))
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / total) for w in ws)) and got[i].score < 0


def test_line_counts_tell_repeated_words_apart(spark):
    """Lines may be the same if few edits part them, but not because each repeats its own words 16 times."""
    words = [w for w in prose(8, 40).split() for _ in range(16)]
    texts = [" ".join(words), " ".join(w[::-1] + "x" for w in words), " ".join(words[:100] + ["new"] + words[101:]),
             " ".join(words)[:-3] + "\u6f22" + " ".join(words)[-2:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", lines.line_counts("text").alias("t"))
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.i") < F.col("y.i"))
    got = pairs.select("x.i", "y.i", lines.likely(2)(F.col("x.t"), F.col("y.t"))).collect()
    assert {(x, y): near for x, y, near in got} == {(x, y): 1 not in (x, y) for x in range(4) for y in range(x + 1, 4)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (3, 2)], "a long, b long")
    got = {r.id: r.component for r in linking.components(edges).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
    assert linking.components(edges.limit(0)).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    rng, texts = random.Random(3), list(ODD)
    for i in range(12):
        words = prose(i, 120).split()
        for changes in range(0, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(120)] = "new"
            texts.append(" ".join(copy))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in range(3):
        for a in range(len(texts)):
            for b in range(a):
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * len(sets[a] | sets[b]):
                    root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {r.doc_id: r for r in minhash.near_duplicates(made(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert minhash.near_duplicates(made(spark, [])).count() == 0


def test_sketches_tell_near_misses_apart(spark):
    """Edited copies of one text: whatever is alike is close, and pairs far below the threshold are not."""
    words, rng = prose(5, 500).split(), random.Random(6)
    texts = [" ".join("new" if rng.random() < share else w for w in words) for share in (0, .01, .02, .03, .05, .08) * 3] + ["a b", "a c"]
    sets = [shingles(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", minhash.sketch("text").alias("s"))
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.i") < F.col("y.i"))
    for x, y, near in pairs.select("x.i", "y.i", minhash.close(0.68)(F.col("x.s"), F.col("y.s"))).collect():
        alike = len(sets[x] & sets[y]) / len(sets[x] | sets[y])
        assert near or alike < 0.75
        assert not near or alike > 0.6


def test_benchmark_items_against_all_pairs(spark):
    items = [prose(50 + i, 6 + 9 * i) for i in range(6)] + ["one two", None, ""]
    texts = ODD + [f"{prose(i, 2_000)}\n{item} {prose(i, 50)}" for i, item in enumerate(items)] + [items[5][:-60]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(made(spark, texts), bench).collect()}
    held, wanted = [shingles(t) for t in texts], [shingles(t) for t in items]
    assert got == {(i, j) for i, s in enumerate(held) for j, q in enumerate(wanted) if q and len(q & s) >= 0.75 * len(q)}
    assert decontamination.contained_items(made(spark, texts), bench.limit(0)).count() == 0


def test_short_items_inside_long_texts(spark):
    texts = [prose(1, 3_000) + " Who wrote\nHamlet then " + prose(2, 20), "who wrote hamlet", "who wrote", "the wrote hamlet who", None,
             "as you like it or not", "it"]
    bench = spark.createDataFrame(list(enumerate(["who wrote Hamlet", "as you like it", "it", None, ""])), "item_id long, text string")
    found = decontamination.contained_items(made(spark, texts), bench).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 0), (5, 1), (6, 2)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mutated(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é"]) + text[at + rng.randrange(2):]
    return text


def test_banded_distance():
    rng = random.Random(5)
    for _ in range(3_000):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(14)))
        b, edits = mutated(rng, a, rng.randrange(5)), rng.randrange(4)
        assert lines.within(a, b, edits) == (distance(a, b) <= edits)


def test_distance_of_unlike_lines_is_given_up_early():
    looked_up = []

    class Word(int):
        def __hash__(self):
            looked_up.append(self)
            return int(self)

    assert not lines.within([Word(i) for i in range(5_000)], [Word(-i - 2) for i in range(5_000)], 3)
    assert len(looked_up) < 10_100  # twice each word of one line, and only the first few of the other
    tall, wide = list(range(300)), [i for i in range(300) if i % 100 != 50]
    assert lines.within(tall, wide, 3) and not lines.within(tall, wide, 2)


def test_rows_of_shared_keys():
    """A key counts as shared by its different ids, however batches cut its rows."""
    rows = [(-3, 1), (-3, 1), (0, 2), (0, 5), (0, 2), (0, -9), (4, 7), (4, 7), (6, 7), (6, 8)]
    for size in range(1, len(rows) + 1):
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i:i + size])], ["key", "id"])
                   for i in range(0, len(rows), size)]
        found = {tuple(r.values()) for batch in lines.shared_keys(iter(batches)) for r in batch.to_pylist()}
        assert found == {(0, 2), (0, 5), (0, -9), (6, 7), (6, 8)}


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(6)
    pool = [prose(i, 8)[:60] for i in range(12)]
    texts = [None, "", "short\nshort\nshore\n", "short"] + ["\n".join(mutated(rng, rng.choice(pool), rng.randrange(4)) for _ in range(4))
                                          for _ in range(15)]
    every = [(i, k, x) for i, t in enumerate(texts) if t is not None for k, x in enumerate(t.split("\n"))]
    root = list(range(len(every)))
    for a in range(len(every)):
        for b in range(a):
            x, y = every[a][2], every[b][2]
            if x == y or min(len(x), len(y)) >= lines.SHORTEST and distance(x, y) <= 2:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    docs = made(spark, texts)
    found = lines.repeated_lines(docs)
    want = {every[i][:2] + every[r][:2] for i, r in enumerate(root) if i != r}
    assert {tuple(r) for r in found.collect()} == want and want
    assert {tuple(r) for r in lines.repeated_lines(docs, least=lines.SHORTEST).collect()} == {
        w for w in want if len(texts[w[0]].split("\n")[w[1]]) >= lines.SHORTEST}
    gone = {x[:2] for x in want}
    left = {r.doc_id: r.text for r in lines.without_lines(docs, found).collect()}
    for i, text in enumerate(texts):
        rest = [x for k, x in enumerate((text or "").split("\n")) if (i, k) not in gone]
        assert left.get(i) == (text if not any(g[0] == i for g in gone) else "\n".join(rest) or None)


def test_long_lines_may_differ_in_more_words(spark):
    """Copies with edited words are found exactly up to one edit in 15 words, in texts with and without spaces."""
    rng, texts = random.Random(8), []
    for i, n in enumerate((14, 15, 16, 24, 25, 29, 30, 33, 34, 45, 60, 100, 250)):
        for unspaced in (False, True):
            words = [chr(rng.randrange(0x4e00, 0x9000)) for _ in range(n)] if unspaced else prose(200 + i, n).split()
            copies = [list(words) for _ in range(3)]
            for copy, edits in zip(copies[1:], (n // 15, n // 15 + 1)):
                for k in range(edits):  # evenly spread, so that no longer run than needed stays whole
                    copy[(k + 1) * n // (edits + 1)] = "\u9fa0" if unspaced else "different"
            texts += [("" if unspaced else " ").join(copy) for copy in copies]
    docs = made(spark, texts)
    root = list(range(len(texts)))
    for a, x in enumerate(texts):
        for b, y in enumerate(texts[:a]):
            if x == y or a // 3 == b // 3 and min(len(x), len(y)) >= lines.SHORTEST and lines.same_line(x, y, 2):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {(r.doc_id, r.first_doc_id) for r in lines.repeated_lines(docs).collect()}
    assert got == {(i, r) for i, r in enumerate(root) if i != r}
    assert {(3 * i + 1, 3 * i) for i in range(2, 26, 2)} <= got  # one replaced word or more, in texts with spaces


def test_language_codes_sum_to_one(spark):
    texts = ODD + [prose(i, 50, ("the of and ing er th" if i % 2 else "der ung ein sch ich au").split()) for i in range(60)]
    langs = [None] * len(ODD) + ["en" if i % 2 else "de" for i in range(60)]
    docs = made(spark, texts, langs)
    model = language.fit_languages(docs.filter("doc_id < 51"))
    for before in (b"\0\0\0\0", b"the ", b"\xff\xfeqz"):
        keys = np.uint64(int.from_bytes(before, "big") << 8) + np.arange(256, dtype=np.uint64)
        for levels in model.levels:
            assert (2 ** -language.code_lengths(levels, keys)).sum() == pytest.approx(1)
    got = docs.select("doc_id", language.language(model, F.col("text")).alias("x")).select("doc_id", "x.lang").collect()
    found = {r.doc_id: r.lang for r in got}
    assert [found[i] for i in range(3)] == ["und"] * 3 and [found[i] for i in range(51, 71)] == langs[51:]
    none = language.fit_languages(docs.limit(0))
    assert docs.select(language.language(none, F.col("text")).alias("x")).select("x.lang").distinct().first()[0] == "und"


@pytest.mark.parametrize("label, fit, score", [("toxic", toxicity.fit_toxicity, toxicity.toxicity),
                                               ("quality", quality.fit_quality, quality.quality)])
def test_classifiers_on_held_out_texts(spark, label, fit, score):
    texts = ODD + [prose(i, 80) + (" badword " + prose(-i, 9)) * (4 * (i % 2)) for i in range(160)]
    docs = made(spark, texts)
    labels = spark.createDataFrame([(i, (i - len(ODD)) % 2) for i in range(len(ODD), 131)] + [(None, 1), (3, None)],
                                   f"doc_id long, {label} int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", score(fit(docs, labels), F.col("text"))).collect()}
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == len(texts)
    held = range(131, len(texts))
    right = [scores[a] > scores[b] for a in held for b in held if (a - len(ODD)) % 2 > (b - len(ODD)) % 2]
    assert np.mean(right) > 0.95
    assert docs.select(score(fit(docs, labels.limit(0)), F.col("text"))).count() == len(texts)
