"""Readers for the corpus tables and the rule for identifying a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept."""
    return F.translate(text, _UPPER, _LOWER)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's id and text, so rows that share an id but not a text stay apart.

    A NULL id or text gets a key of its own kind, unlike an empty text.
    """
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def marked_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's ``key``, and ``again``: whether it repeats another row's id and text.

    Of rows that share both, one is not marked. Only such rows are written and
    numbered; no task gathers them, however many there are.
    """
    keyed = docs.withColumn("key", row_key("doc_id", "text"))
    several = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "copied-keys")
    copies = stored(keyed.join(several, "key").withColumn("number", F.monotonically_increasing_id()), "copies")
    first = copies.groupBy("key").agg(F.min("number").alias("first"))
    marked = copies.join(first, "key").withColumn("again", F.col("number") != F.col("first")).drop("number", "first")
    return keyed.join(several, "key", "left_anti").withColumn("again", F.lit(False)).unionByName(marked)
