"""Bounded samples of labelled texts, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root

#: Tasks that a sample is dealt over.
PARTS = 8


def choose_rows(rows: DataFrame, label: str, per_label: int, most_labels: int = 200) -> DataFrame:
    """About ``per_label`` rows of each of the ``most_labels`` commonest labels, by a hash of ``doc_id``.

    Labels with fewer rows keep them all. Rows without label or id are left out.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = rows.groupBy(label).agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), label).limit(most_labels)
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return (rows.join(F.broadcast(counts), label).filter(place * F.col("_n") < per_label)
            .drop("_n").limit(2 * per_label * most_labels))


def stored(sample: DataFrame) -> DataFrame:
    """The sample, dealt over a few tasks and kept in the shared checkpoint folder."""
    work_root(sample.sparkSession)
    return sample.repartition(PARTS).checkpoint()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text`` and ``label`` of about ``per_label`` documents for each of the labels 0 and 1."""
    chosen = choose_rows(labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")),
                         "label", per_label, 2)
    return stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(chosen), "doc_id").select("text", "label"))
