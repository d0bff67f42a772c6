"""A clustered copy of the transactions table for card and date-range lookups.

The table is rewritten range-partitioned on ``(bank_card_id, date)`` and
sorted the same way inside each file, so every file (and every Parquet row
group) covers a narrow span of cards and dates. Parquet keeps min/max
statistics per row group, and a lookup such as ``card_transactions_in_range``
pushes its card and date predicates into the scan, which then skips every
file and row group whose ranges cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Target rows per output file; a hot card simply spans several files.
ROWS_PER_FILE = 2_000_000


def write_clustered_transactions(transactions: DataFrame, path: str,
                                 files: int | None = None) -> None:
    """Write the distinct transaction rows to ``path`` clustered by card and date."""
    rows = transactions.dropDuplicates(["transaction_id"])
    if files is None:
        files = max(1, -(-rows.count() // ROWS_PER_FILE))
    (rows.repartitionByRange(files, "bank_card_id", "date", "transaction_id")
     .sortWithinPartitions("bank_card_id", "date", "transaction_id")
     .write.mode("overwrite").parquet(path))
