"""Turn raw documents into packed training sequences.

Five stages follow one another: toxic documents go, repeated lines go, one
document of each group of near-duplicates stays, documents that contain
benchmark items go, and what is left is packed. Every stage gets all that the
one before it kept. All but the last return the columns of their input.

Null and blank texts pass every filter. Rows without ``doc_id`` pass all
filters but the first, which looks at the text alone. Rows that share a
``doc_id`` stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import contained_items
from ledgerline.llm.lines import SHORTEST, repeated_lines, without_lines
from ledgerline.llm.minhash import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.queries import END_ID, TOXIC, read, vocabulary
from ledgerline.llm.toxicity import fit_toxicity, toxicity
from ledgerline.session import new_run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = ids.select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labelled ones, does not find toxic."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return docs.filter(~F.coalesce(docs["text"], F.lit("")).rlike(r"\S") | (toxicity(model, docs["text"]) < TOXIC))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all lines that are the same up to a few edits.

    Lines too short to compare with edits all stay: they repeat by nature, as headings and list items do.
    """
    return without_lines(docs, repeated_lines(docs, least=SHORTEST))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return _without(docs, near_duplicates(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return _without(docs, contained_items(docs, read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    out, docs = new_run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
