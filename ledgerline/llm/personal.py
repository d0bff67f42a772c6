"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain cases, which always count. They miss numbers that stand side by side, numbers in
other layouts and addresses written to deceive robots. These are found without labelled texts, by weak supervision:

1. Looser patterns propose candidates, the plain cases among them.
2. Seven labelers vote on each: patterns, check digits, lists of known prefixes and endings, and the words and
   signs around it. A labeler may also vote for none of the kinds, or abstain.
3. Expectation-maximisation over the counts of all vote combinations estimates how reliable each labeler is for each
   kind, and from that what each combination means.
4. A linear classifier learns these meanings from the candidates' shapes and surroundings. It decides on
   all candidates that no plain case overlaps.

Votes are counted over all texts; the classifier learns from a bounded sample of the candidates. Null and
empty texts have no spans. Equal texts have equal spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE, OTHER = range(5)
ABSTAIN = 5
SPANS = "array<struct<start:int,kind:int,end:int,plain:boolean>>"

#: What may stand before the @ of an address, and what follows from there.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs from being read again and again.
QUAD = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Layouts of phone numbers, IP addresses and card numbers that may stand directly beside other numbers.
NUMBER = re.compile(r"""
    \+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])
  | (?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])
  | (?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])
  | (?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])
  | (?<![0-9])[0-9]{14,19}(?![0-9])""", re.VERBOSE)
#: An address whose signs are written out, as in "name (at) host (dot) org".
SPELLED = re.compile(r" ?[(\[{] ?at ?[)\]}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[A-Za-z0-9-]{1,63})+", re.IGNORECASE)

#: Words that announce a kind of data, in the languages of the corpus.
ANNOUNCED = {
    EMAIL: "mail email e-mail mailto contact correo courriel kontakt",
    IP: "ip host server gateway router dns ping",
    CARD: "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    PHONE: "tel phone telephone call fax mobile cell telefon handy mobil anrufen téléphone portable teléfono móvil",
    OTHER: "version isbn order invoice token key id hash serial",
}
ANNOUNCES = {word: kind for kind, words in ANNOUNCED.items() for word in words.split()}
#: First digits of card numbers by issuer, and common endings of host names.
ISSUERS = ("34", "36", "37", "38", "4", "50", "51", "52", "53", "54", "55", "56", "58", "6011", "62", "63", "64", "65", "67")
ENDINGS = frozenset("com org net edu gov info biz io co uk de fr es it nl eu ch at be pl pt se us ca".split())

SLOTS = 1 << 12
#: Candidates that the classifier learns from, and the least probability for which it adds a span.
SAMPLE, SURE = 20_000, 0.9


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(int("0246813579"[int(x)]) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the plain cases, in this order. Those of different kinds may overlap."""
    found, end = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, EMAIL, end))
    found += [(m.start(), IP, m.end()) for m in QUAD.finditer(text) if all(map(_small, m.group().split(".")))]
    for match in DIGITS.finditer(text):
        if match.end() - match.start() > 13:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), CARD, match.end()))
    found += [(m.start(), PHONE, m.end()) for m in PLUS.finditer(text) if 10 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found)


def candidates(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that may be personal data: the plain cases, and what looser patterns find."""
    found = {(start, end) for start, _, end in plain} | {m.span() for m in NUMBER.finditer(text)}
    for match in SPELLED.finditer(text):
        start = match.start()
        while start > max(0, match.start() - 64) and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.add((start, match.end()))
    return sorted(found)


def _around(text: str, start: int, end: int) -> tuple[list[str], list[str]]:
    """The last words before a span and the first ones after it."""
    before = re.findall(r"[\w-]+", text[max(0, start - 30):start].lower())
    return before[-3:], re.findall(r"[\w-]+", text[end:end + 20].lower())[:1]


def votes(text: str, start: int, end: int, kind: int | None) -> tuple[int, ...]:
    """What each labeler takes a candidate for; ``kind`` is that of the plain case it is, if any."""
    span = text[start:end]
    digits = "".join(x for x in span if "0" <= x <= "9")
    card_size, written = 14 <= len(digits) <= 19, "@" in span or "at" in span.lower()
    before, _ = _around(text, start, end)
    near = [ANNOUNCES[word] for word in before if word in ANNOUNCES]
    pattern = ABSTAIN if kind is None else kind
    valid = card_size and passes_luhn(digits)
    check = ABSTAIN if not card_size or written else CARD if valid else OTHER
    issuer = ABSTAIN if not valid or written else CARD if digits.startswith(ISSUERS) else OTHER
    ending = (EMAIL if re.split(r"[^a-z0-9]+", span.lower().rstrip(")]}"))[-1] in ENDINGS else OTHER) if written else ABSTAIN
    quad = span.split(".")
    layout = (EMAIL if written else IP if len(quad) == 4 and all(x.isdigit() and _small(x) for x in quad)
              else PHONE if len(digits) < 14 and (span[0] in "+(" or re.fullmatch(r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}", span))
              else CARD if valid and re.fullmatch(r"[0-9]{4}([ -]?[0-9]{4}){3}", span) else OTHER)
    # Part of a longer name, number or assignment.
    joined = OTHER if re.search(r"[\w=/\\#]$", text[max(0, start - 1):start]) or re.match(r"[\w=/\\]", text[end:end + 1]) else ABSTAIN
    return pattern, check, issuer, ending, near[-1] if near else ABSTAIN, layout, joined


def features(text: str, start: int, end: int) -> list[int]:
    """Slots of a candidate's shape, length, check digit, neighbouring signs and words."""
    span = text[start:end]
    digits = "".join(x for x in span if "0" <= x <= "9")
    before, after = _around(text, start, end)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))
    short = re.sub("9+", "9", shape)
    traits = [f"shape {shape[:40]}", f"short {short[:40]}", f"digits {len(digits)}", f"first {span[0]}",
              f"check {14 <= len(digits) <= 19 and passes_luhn(digits)}", f"quad {short == '9.9.9.9' and all(map(_small, span.split('.')))}",
              f"left {re.sub(r'[^\W\d_]', 'a', text[max(0, start - 1):start])}", f"right {re.sub(r'[^\W\d_]', 'a', text[end:end + 1])}",
              *(f"before {ANNOUNCES.get(word, '')}" for word in before), *(f"after {ANNOUNCES.get(word, '')}" for word in after)]
    return sorted({zlib.crc32(trait.encode()) % SLOTS for trait in traits})


def combine_votes(seen: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of each kind, and of none, for every combination of votes.

    ``seen`` has a row for each combination and a column for each labeler, ``times`` says how often each occurs.
    Labelers start out as mostly right; then the kinds behind the votes and the labelers' reliabilities are
    estimated from each other in turn.
    """
    cast = seen[:, :, None] == np.arange(ABSTAIN + 1)
    right = np.eye(OTHER + 1, ABSTAIN + 1)
    share = np.full(OTHER + 1, 1 / (OTHER + 1))
    reliable = np.repeat(((right * 6 + 1) / (right * 6 + 1).sum(1, keepdims=True))[None], seen.shape[1], 0)
    for _ in range(rounds):
        log = np.log(share) + np.einsum("plv,lkv->pk", cast, np.log(reliable))
        given = np.exp(log - log.max(1, keepdims=True))
        given /= given.sum(1, keepdims=True)
        weight = given * times[:, None]
        share = (weight.sum(0) + 1) / (weight.sum() + OTHER + 1)
        reliable = np.einsum("plv,pk->lkv", cast, weight) + right * 2 + 0.1
        reliable /= reliable.sum(2, keepdims=True)
    return given


@dataclass
class PersonalModel:
    """Weights of each feature slot for each kind and for none; the last row stands for every candidate."""

    weights: np.ndarray

    def chances(self, slots: list[int]) -> np.ndarray:
        score = self.weights[slots].sum(0) + self.weights[SLOTS]
        score = np.exp(score - score.max())
        return score / score.sum()

    def spans(self, text: str | None) -> list[dict]:
        """All spans of a text: the plain cases and what the classifier adds between them."""
        plain = plain_spans(text) if text else []
        out = [(start, kind, end, True) for start, kind, end in plain]
        taken = [(start, end) for start, _, end in plain]
        for start, end in candidates(text, plain) if text else ():
            if all(end <= a or b <= start for a, b in taken):
                chances = self.chances(features(text, start, end))
                if chances[:OTHER].max() >= SURE:
                    out.append((start, int(chances.argmax()), end, False))
                    taken.append((start, end))
        return [dict(zip(("start", "kind", "end", "plain"), span)) for span in sorted(out)]


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch.column("text").to_pylist():
            plain = plain_spans(text)
            kinds = {(start, end): kind for start, kind, end in reversed(plain)}
            out += [(list(votes(text, *span, kinds.get(span))), features(text, *span)) for span in candidates(text, plain)]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.list_(pa.int32())) for i in (0, 1)], ["votes", "slots"])


def fit_personal(docs: DataFrame, rounds: int = 200) -> PersonalModel:
    """Learn from the texts alone what personal data looks like in them."""
    work_root(docs.sparkSession)
    seen = (docs.select("text").filter(F.col("text").rlike("[0-9@]|[(\\[{] ?[aA][tT] ?[)\\]}]"))
            .mapInArrow(_voted, "votes array<int>, slots array<int>").groupBy("votes", "slots").count().checkpoint())
    # Few combinations are possible: each labeler knows two to six answers, and most exclude each other.
    combined = seen.groupBy("votes").agg(F.sum("count").alias("times")).orderBy("votes").collect()
    weights = np.zeros((SLOTS + 1, OTHER + 1))
    if not combined:
        weights[SLOTS, OTHER] = 10.0
        return PersonalModel(weights)
    meaning = combine_votes(np.array([x.votes for x in combined]), np.array([x.times for x in combined], float))
    means = {tuple(x.votes): chance for x, chance in zip(combined, meaning)}

    sample = seen.orderBy(F.xxhash64("slots", "votes"), "slots", "votes").limit(SAMPLE).collect()
    row = np.repeat(np.arange(len(sample)), [len(x.slots) + 1 for x in sample])
    slot = np.concatenate([[*x.slots, SLOTS] for x in sample])
    wanted = np.array([means[tuple(x.votes)] for x in sample])
    worth = np.log1p(np.array([x["count"] for x in sample], float))[:, None]
    worth /= worth.sum()
    past = np.full(weights.shape, 1e-12)
    for _ in range(rounds):
        score = np.stack([np.bincount(row, weights[slot, k], len(sample)) for k in range(OTHER + 1)], 1)
        chance = np.exp(score - score.max(1, keepdims=True))
        off = (chance / chance.sum(1, keepdims=True) - wanted) * worth
        slope = np.stack([np.bincount(slot, off[row, k], SLOTS + 1) for k in range(OTHER + 1)], 1) + 1e-6 * weights
        past += slope ** 2
        weights -= 0.3 * slope / np.sqrt(past)
    return PersonalModel(weights)


def personal_spans(model: PersonalModel, text: Column) -> Column:
    """The spans of personal data in a text, by start and kind: ``start``, ``kind`` (a place in ``KINDS``), ``end`` and
    whether it is a ``plain`` case. Places are characters from 0; the end is the first one behind."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
        return pa.array([model.spans(x) for x in texts.to_pylist()], pa.list_(kind))
    return spans(text)
