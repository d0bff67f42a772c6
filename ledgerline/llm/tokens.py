"""Token ids of whole batches of texts."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.arrays import buffer_of

#: Words whose ids a Python worker remembers from batch to batch.
REMEMBERED = 400_000


class WordIds:
    """Encodes words, and remembers the ids of those it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = pa.array([], pa.large_string())
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, the offsets of each known word's run in them, and the run of each of ``words``."""
        run = pc.index_in(words, self.words)
        new = words.filter(run.is_null())
        ids, sizes = [self.ids], [np.diff(self.offsets)]
        for start in range(0, len(new), 20_000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new.slice(start, 20_000).to_pylist(),
                                                                     add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        run = run.fill_null(0).to_numpy().astype(np.int64) + np.where(
            run.is_null().to_numpy(zero_copy_only=False), len(self.words) + np.cumsum(run.is_null()) - 1, 0)
        if len(self.words) < REMEMBERED:
            self.words = pa.concat_arrays([self.words, new.slice(0, REMEMBERED - len(self.words))])
            self.offsets = offsets[:len(self.words) + 1]
            self.ids = ids[:self.offsets[-1]].copy()
        return ids, offsets, run


#: One for each Python worker.
word_encoder = lru_cache(1)(WordIds)


def joined(parts: pa.Array, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs ``offsets[i]:offsets[i + 1]`` of ``parts`` for each ``i`` in ``chosen``, one after another."""
    size = np.diff(offsets)[chosen]
    ends = np.cumsum(size)
    shift = np.repeat(offsets[:-1][chosen] - (ends - size), size)
    return parts[np.arange(len(shift)) + shift]


def token_ids(texts: pa.Array, path: str, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (no special tokens added), each followed by ``end``, and the offset of each text.

    For tokenizers that drop white space, so that a text's ids are those of its words in a row: each
    distinct word is encoded once. Null counts as empty.
    """
    data, bounds = buffer_of(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(bounds)),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    parted = pc.ascii_split_whitespace(plain)
    words = parted.flatten().dictionary_encode()
    ids, runs, run = word_encoder(path).encode(words.dictionary)
    if end is not None:
        ids = np.append(ids, np.uint32(end))
    # The end id stands as one more word behind the last word of each text.
    runs = np.append(runs, len(ids))
    bounds = parted.offsets.to_numpy().astype(np.int64)
    order = np.insert(run[words.indices.to_numpy()], bounds[1:] - bounds[0], len(runs) - 2)
    bounds = bounds - bounds[0] + np.arange(len(bounds))
    lengths = np.concatenate([[0], np.cumsum(np.diff(runs)[order])])
    return joined(ids, runs, order), lengths[bounds]
