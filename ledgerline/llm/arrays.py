"""Numpy and Arrow helpers for code that works on a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multiplier of the polynomial hashes; odd, so it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of whole texts of about ``max_bytes``, so that temporaries stay small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def buffer_of(texts: pa.Array, pad: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text; null counts as empty.

    With ``pad``, every text is followed by that many zero bytes.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if pad:
        texts = pc.binary_join_element_wise(texts, pa.scalar(b"\0" * pad, pa.large_binary()),
                                            pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and null as empty."""
    data, offsets = buffer_of(texts)
    data = data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of the input."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (A-Z lower-cased, parted by ASCII white space) and the offset of each text's first one."""
    parted = pc.ascii_split_whitespace(lowered(texts))
    words, bounds = parted.flatten(), parted.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[bounds - bounds[0]]
    return words.filter(pa.array(filled)), bounds


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, which must not be empty."""
    data, offsets = buffer_of(words)
    if not len(words):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int64) - np.repeat(offsets[:-1], np.diff(offsets))
    # Within a word, each byte is scrambled together with its place; the word's hash is the sum.
    return mix(np.add.reduceat(mix((place.astype(np.uint64) << np.uint64(8) | data) * BASE + BASE), offsets[:-1]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run ``offsets[i]:offsets[i + 1]``, 0 where it is empty."""
    total = np.concatenate([np.zeros(1, np.float64), np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class KeyTable:
    """Finds the row number of 64-bit keys in a fixed set, a whole array of them at a time."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.steps = 1
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.rows[slot] < 0
            self.rows[slot[free]] = left[free]
            self.keys[slot[free]] = keys[left[free]]
            lost = self.rows[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)
            self.steps += bool(len(left))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * BASE >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is not in the set."""
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.rows[slot], -1)
        left = np.flatnonzero((found < 0) & (self.rows[slot] >= 0))
        for step in range(1, self.steps):
            if not len(left):
                break
            at = (slot[left] + step) & ((1 << self.bits) - 1)
            hit = self.keys[at] == keys[left]
            found[left[hit]] = self.rows[at[hit]]
            left = left[~hit & (self.rows[at] >= 0)]
        return found
