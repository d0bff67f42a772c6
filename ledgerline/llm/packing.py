"""Pack tokenized documents into fixed-size training sequences, best fit first.

Documents longer than a window are cut into full windows and a rest. The pieces
are then taken longest first, and each goes to the open window with the least
room that still holds it. A segment tree over the amounts of room tells which
amounts have an open window, so the tightest one is found in a few steps.

Every task packs the documents it reads, in lots of about ``lot`` tokens, so
nothing is shuffled and memory doesn't grow with the table. Each lot leaves a
few windows partly filled; where partitions hold only a few documents, coalesce
them first.

Null texts count as empty; an empty document still has its end token. Rows with
equal or null ``doc_id`` are packed one by one like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.arrays import slices
from ledgerline.llm.tokens import token_ids

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no length may exceed ``window``."""
    size = 1 << int(window).bit_length()  # leaves 0 to size - 1 stand for amounts of room
    tree = [0] * (2 * size)  # number of open windows below each node
    open_windows: list[list[int]] = [[] for _ in range(window + 1)]
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def add(room: int, change: int) -> None:
        node = room + size
        while node:
            tree[node] += change
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = length + size
        if not tree[node]:  # climb until a branch to the right has an open window, then go down on its left side
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - size
            at = open_windows[room].pop()
            add(room, -1)
        else:
            room, at = window, opened
            opened += 1
        number[piece], offset[piece] = at, window - room
        if room > length:
            open_windows[room - length].append(at)
            add(room - length, 1)
    return number, offset


def cut(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``window``: the document, the start and the length of each."""
    pieces = -(-lengths // window)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    return doc, start, np.minimum(lengths[doc] - start, window)


def pack_documents(docs: DataFrame, tokenizer: str, end: int, window: int = 2048,
                   lot: int = 4_000_000) -> DataFrame:
    """One row per piece, with its ``ids`` (little-endian 32-bit numbers) and its place in a sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space; ``end`` is the id put after
    each document. ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def lots() -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
            held = 0
            for batch in batches:
                for start, texts in slices(batch.column("text"), 12_000_000):
                    ids, offsets = token_ids(texts, tokenizer, end)
                    waiting.append((batch.column("doc_id").slice(start, len(texts)), ids, np.diff(offsets)))
                    held += len(ids)
                    if held >= lot:
                        yield waiting
                        waiting.clear()
                        held = 0
            if waiting:
                yield waiting

        for parts in lots():
            lengths = np.concatenate([x[2] for x in parts])
            doc, start, length = cut(lengths, window)
            number, offset = best_fit(length, window)
            ids = np.concatenate([x[1] for x in parts]).astype("<u4", copy=False)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            rows = pa.RecordBatch.from_pydict({
                "doc_id": pa.concat_arrays([x[0] for x in parts]).take(pa.array(doc)).cast(pa.int64()),
                "start": start, "length": length, "doc_tokens": lengths[doc],
                "ids": pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
                ).cast(pa.binary()),
                "sequence_id": first + number, "offset": offset})
            for at in range(0, len(doc), 2_000):
                yield rows.slice(at, 2_000)
            first += int(number.max(initial=-1)) + 1

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
