"""Lossless counters of 128-bit keys, as quotient filters that can be merged.

A key is scrambled by a permutation that can be undone, and the scrambled key is cut in two. Its upper bits, the
quotient, are not stored: a filter keeps, for every quotient in turn, how many keys it has. Of each key only the rest, the
remainder, is written down, in full. So the counts are exact, though a key takes little more than half its size.

Keys are sorted by their scrambled form. Filters of different tasks are therefore merged like sorted lists, and
a range of quotients can be merged without the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from ledgerline.llm.arrays import mix

UNMIX = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2 ** 64))
#: Columns of a stored filter; ``part`` is its range of quotients.
STORED = "part long, quotient_bits int, runs binary, remainders binary, low binary, times binary, often binary"
#: Counts from here on are kept apart, so that the others take a byte.
OFTEN = 255


def scramble(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The upper half of the scrambled keys; the lower half stays as it is."""
    return mix(high ^ mix(low))


def restore(scrambled: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The upper half of keys, from its scrambled form."""
    x = (scrambled ^ (scrambled >> np.uint64(32))) * UNMIX
    return x ^ (x >> np.uint64(32)) ^ mix(low)


@dataclass
class Counts:
    """How often keys occur; sorted by the scrambled upper half, then the lower half."""

    high: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    low: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __len__(self) -> int:
        return len(self.high)


def merged(parts: list[Counts]) -> Counts:
    """One sorted list of counts from several."""
    high, low, times = (np.concatenate([getattr(part, name) for part in [Counts(), *parts]]) for name in ("high", "low", "times"))
    order = np.lexsort((low, high)) if low.any() else np.argsort(high, kind="stable")
    high, low, times = high[order], low[order], times[order]
    new = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(high)])
    return Counts(high[new], low[new], np.add.reduceat(times, new) if len(new) else times)


def count_keys(high: np.ndarray, low: np.ndarray | None = None) -> Counts:
    """Counts of keys given as upper and lower halves; without ``low``, all lower halves are 0."""
    if low is None:
        found, times = np.unique(scramble(high, np.zeros(1, np.uint64)), return_counts=True)
        return Counts(found, np.zeros(len(found), np.uint64), times)
    return merged([Counts(scramble(high, low), low, np.ones(len(high), np.int64))])


def store(counts: Counts, part_bits: int) -> Iterator[pa.RecordBatch]:
    """The filters of the counts, one for each range of quotients (``part``) that has keys."""
    part = (counts.high >> np.uint64(64 - part_bits)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    rows = []
    for start, end in zip(starts, np.append(starts[1:], len(part))):
        bits = int(end - start).bit_length()  # about one key for each quotient
        left = 64 - part_bits - bits
        high, low, times = counts.high[start:end], counts.low[start:end], counts.times[start:end]
        quotients = (high >> np.uint64(left)) & np.uint64((1 << bits) - 1)
        remainders = (high & np.uint64((1 << left) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-left // 8)]
        rows.append((int(part[start]), bits, np.bincount(quotients.astype(np.int64), minlength=1 << bits).astype(_run_type(end - start)).tobytes(),
                     remainders.tobytes(), low.tobytes() if low.any() else b"",
                     np.minimum(times, OFTEN).astype(np.uint8).tobytes(), times[times >= OFTEN].astype(np.int64).tobytes()))
    kinds = [pa.int64(), pa.int32()] + [pa.binary()] * 5
    for at in range(0, len(rows), 500):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows[at:at + 500]), kinds)],
                                         [column.split()[0] for column in STORED.split(", ")])


def _run_type(keys: int) -> type:
    """The type of the run lengths in a filter of so many keys."""
    return np.uint8 if keys < 256 else np.uint16 if keys < 65_536 else np.uint32


def load(table: pa.Table, part_bits: int) -> Counts:
    """Read stored filters of one part and merge them."""
    found = []
    for row in table.to_pylist():
        times = np.frombuffer(row["times"], np.uint8).astype(np.int64)
        times[times == OFTEN] = np.frombuffer(row["often"], np.int64)
        bits = row["quotient_bits"]
        left = 64 - part_bits - bits
        rest = np.zeros((len(times), 8), np.uint8)
        rest[:, :-(-left // 8)] = np.frombuffer(row["remainders"], np.uint8).reshape(len(times), -1)
        runs = np.frombuffer(row["runs"], _run_type(len(times)))
        upper = np.repeat(np.arange(1 << bits, dtype=np.uint64), runs) | np.uint64(row["part"] << bits)
        low = np.frombuffer(row["low"], np.uint64) if row["low"] else np.zeros(len(times), np.uint64)
        found.append(Counts(upper << np.uint64(left) | rest.view("<u8")[:, 0], low, times))
    return merged(found)
