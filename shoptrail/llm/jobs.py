"""One function per corpus query, each taking a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import decontamination, language_model, licenses, packing, quality, repeats, simhash, tables, token_files
from shoptrail.llm.tokenizing import tokenizer_path
from shoptrail.session import fresh_folder

#: Texts that score below this are rejected.
LEAST_QUALITY = 0.3


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and read back where each lies, with a checksum."""
    out = fresh_folder(spark, "tokens")
    token_files.write_tokens(tables.read(spark, folder, "documents"), out, tokenizer_path())
    return token_files.token_checksums(spark, out)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    docs = tables.read(spark, folder, "documents")
    return packing.pack_documents(docs, fresh_folder(spark, "pieces"), tokenizer_path())


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return licenses.scan_licenses(tables.read(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return simhash.near_duplicates(tables.read(spark, folder, "documents"))


def _held_out():
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Model:
    """The quality classifier, learned from the labels of documents that are not held out."""
    labels = tables.read(spark, folder, "labels").where(~_held_out())
    return quality.fit_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and whether it is accepted."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality.quality_score(F.col("text"), quality_model(spark, docs, folder)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark's items, and whether that is too much."""
    return decontamination.judge_contamination(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark")).drop("key")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more that occurred earlier, and a digest of the rest."""
    return repeats.remove_repeats(tables.read(spark, folder, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, by a model learned from nine documents in ten."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(tables.read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")
