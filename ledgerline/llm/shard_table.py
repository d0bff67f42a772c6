"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own
(an offset and a step, both hashed from its name). The shards take turns, each
claiming the first free slot of its order, until the table is full. Shards so
hold equal shares of the slots, give or take one, and adding or removing a shard moves little
more than that shard's share of the documents.

The table has a fixed number of rows, so it is broadcast and a document is
placed by one lookup. Rows with equal keys, null among them, share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots in the table: a prime, and far more than there are shards.
SLOTS = 65_537


def _number(name: str, use: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{use}:{name}".encode()).digest()[:8], "little")


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % p == 0 for p in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [_number(name, "offset") % slots for name in shards]
    step = [_number(name, "step") % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The ``key`` of every row with its ``slot`` and ``shard``."""
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, slots))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return (rows.select(F.col(key), slot.alias("slot")).join(F.broadcast(table), "slot")
            .select(key, "slot", "shard"))
