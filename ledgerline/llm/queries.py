"""Corpus jobs over a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import contained_items
from ledgerline.llm.language import fit_languages, language
from ledgerline.llm.lattice import score_texts
from ledgerline.llm.lines import repeated_lines
from ledgerline.llm.minhash import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal import KINDS, fit_personal, personal_spans
from ledgerline.llm.phrases import collocations
from ledgerline.llm.quality import fit_quality, quality
from ledgerline.llm.shard_table import place
from ledgerline.llm.syncmers import edited_fingerprints
from ledgerline.llm.toxicity import fit_toxicity, toxicity

SHARDS = [f"shard-{i:03d}" for i in range(64)]
#: The id put after every packed document.
END_ID = 1
#: Scores from which a text counts as toxic, and as good.
TOXIC, GOOD = 0.3, 0.5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """The part, 0 to ``n - 1``, that a document belongs to when some are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, to see how fingerprints react to edits."""
    return edited_fingerprints(read(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    docs, held_out = read(spark, tables_dir, "documents"), fold(4) == 2
    model = fit_toxicity(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 64 shards."""
    return place(read(spark, tables_dir, "documents"), SHARDS)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; of the ids, a checksum is returned."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model learned from six sevenths of them."""
    docs, held_out = read(spark, tables_dir, "documents"), fold(7) == 2
    return (score_texts(docs, ~held_out, vocabulary("piece_bpe_32k.model"))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their shingles, directly or through others."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every document that contains an item of the benchmark."""
    return contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out."""
    docs, held_out = read(spark, tables_dir, "documents"), fold(3) == 1
    model = fit_languages(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out."""
    docs, held_out = read(spark, tables_dir, "documents"), fold(3) == 1
    model = fit_quality(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every line that repeats an earlier one, up to a few edits."""
    return repeated_lines(read(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the phrases of each language whose words belong together."""
    return collocations(read(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document; the plain cases are counted and have a checksum."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_spans(fit_personal(docs), F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])))

    plain = F.filter("found", lambda x: x["plain"])
    # filter() hands a second argument of its function the place in the array, so the kind can't be one.
    kinds = F.transform(plain, lambda x: x["kind"])
    return found.select("doc_id", *(F.size(F.filter(kinds, lambda x: x == k)).cast("long").alias(f"n_{name}")
                                    for k, name in enumerate(KINDS)),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
