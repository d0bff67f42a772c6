"""Phrases against plain counting, and the counters' round trip, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm import phrases, quotients


def by_counting(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, of in counts.items():
        wanted = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in wanted.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 80 * of[p[i:j]]}
        found = []
        for p in wanted.keys() - inner:
            score, k = min((2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 500)  # tasks merge and give up counters on the way
    monkeypatch.setattr(phrases, "PART_WORDS", 500)
    rng = random.Random(3)
    texts = [" ".join(rng.choice("The the ,of of.  é É new york\tcity \n a\x00b NEW and;漢字 to be".split(" ")) for _ in range(60))
             for _ in range(300)]
    rows = [(x, rng.choice(["en", "de", None])) for x in texts]
    rows += [("once upon a time " * 2_000, "en"), ("so it goes", "fr")] + [("exactly this passage here", "de")] * 700
    rows += [(None, "en"), ("", None), (" .,\n", "en"), ("w" * 50_000, "es"), ("same same same same same", "it")] * 2
    df = spark.createDataFrame([(x, lang, 1, 2) for x, lang in rows], "text string, lang string, n long, id long")
    for least, top in ((4, 40), (1, 10_000)):
        got = [tuple(r) for r in phrases.collocations(df, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == by_counting(rows, least, top)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_counters_keep_every_key_and_count():
    rng = np.random.default_rng(2)
    high = rng.integers(0, 2 ** 64, 900, dtype=np.uint64)[rng.integers(0, 900, 6_000)]
    low = rng.integers(0, 2, 6_000).astype(np.uint64)
    high[:400], low[:400] = 7, 0  # more than a byte can count
    stored = pa.Table.from_batches(list(quotients.store(quotients.count_keys(high, low), 3)))
    found = Counter()
    for part in range(8):
        one = stored.filter(pc.equal(stored["part"], part))
        counts = quotients.load(pa.concat_tables([one, one]), 3)
        keys = quotients.restore(counts.high, counts.low)
        found.update(dict(zip(zip(keys.tolist(), counts.low.tolist()), counts.times.tolist())))
    assert found == {key: 2 * n for key, n in Counter(zip(high.tolist(), low.tolist())).items()}
