"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes a session, the documents kept so far and the folder of tables,
and returns the documents that go on, with the columns of ``documents``; the last
returns the place of each piece of text in a sequence.

Rows that share a ``doc_id`` but not a text are different documents. A NULL text
counts as empty, a NULL id as an id of its own. Further columns of any name come
through unchanged, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import decontamination, jobs, packing, quality, repeats, simhash, tables
from shoptrail.llm.storage import stored
from shoptrail.llm.tokenizing import tokenizer_path
from shoptrail.session import fresh_folder


def _held(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all but the text in one column, so that no name can clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _released(held: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of before ``_held``."""
    return held.select(*[F.col(c) if c == "text" else F.col("others").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; copies are judged alike."""
    model = jobs.quality_model(spark, docs.select("doc_id", "text"), sf_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the row with the least id; one without an id only if none has any.

    Of rows that share id and text one stays. Texts without words are near duplicates of each other.
    """
    rows = tables.marked_copies(_held(docs)).where("not again").drop("again")
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    members = stored(rows.select("key", "doc_id").join(groups, "key"), "members")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = members.groupBy("component_id").agg(least.alias("least")).select("least.key")
    others = members.select("key").join(chosen, "key", "left_anti")
    return _released(rows.join(others, "key", "left_anti"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred earlier; one with nothing else in it goes.

    ``n_chars`` follows the text. Of rows that share id and text, the later ones go; short texts stay as they are.
    """
    rest = repeats.with_spans(_held(docs)).withColumn("text", repeats.text_without(F.col("text"), F.col("spans")))
    n_chars = F.when(F.col("spans").isNull(), F.col("others.n_chars")).otherwise(F.length("text"))
    kept = rest.where(F.col("spans").isNull() | (F.trim("text") != "")).withColumn("others", F.col("others").withField("n_chars", n_chars))
    return _released(kept, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than a trace of the benchmark; copies are judged alike."""
    judged = decontamination.judge_contamination(docs.select("doc_id", "text"), tables.read(spark, sf_dir, "benchmark"))
    bad = judged.where("contaminated").select("key").distinct()
    return _released(_held(docs).withColumn("key", tables.row_key("doc_id", "text")).join(bad, "key", "left_anti"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of the remaining texts in a training sequence; each row is packed on its own."""
    return packing.pack_documents(docs.select("doc_id", "text"), fresh_folder(spark, "pieces"), tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written to the shared folder and read again by the next."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
