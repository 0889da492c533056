"""Each stage of the corpus pipeline, and all of them, on rows with NULLs, copies and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from shoptrail.llm import tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, again string, spans string, number string, others string"
CLASHING = ("a", None, "c", "d", "e")


def prose(seed, n=120):
    """Made-up words, none of them in another text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9))) for _ in range(n))


def docs(spark, texts):
    rows = [(doc_id, text, "en", None, None if text is None else len(text), *CLASHING) for doc_id, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def run(spark, stage, table, folder):
    result = stage(spark, table, folder)
    assert result.columns == table.columns
    rows = result.collect()
    assert all(tuple(row)[5:] == CLASHING for row in rows)
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in rows)
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def test_one_near_duplicate_stays(spark, sf0001):
    first, second = prose(1), prose(2)
    got = run(spark, pipeline.keep_one_of_near_duplicates,
              docs(spark, [(3, first), (1, first), (1, first), (None, first), (5, second), (None, None), (7, "")]), sf0001)
    assert got == sorted([(1, first), (5, second), (7, "")], key=repr)


def test_repeated_passages_go(spark, sf0001):
    passage, own = prose(3, 40), [prose(seed, 30) for seed in (4, 5)]
    got = run(spark, pipeline.cut_repeats, docs(
        spark, [(1, f"{own[0]}. {passage}"), (2, f"{own[1]}! {passage}"), (3, passage), (5, own[0]), (None, None), (6, ""), (6, "")]), sf0001)
    assert got == sorted([(1, f"{own[0]}. {passage}"), (2, f"{own[1]}!"), (None, None), (6, ""), (6, "")], key=repr)


def test_documents_with_benchmark_items_go(spark, sf0001):
    item = tables.read(spark, sf0001, "benchmark").where(F.size(F.split("text", " ")) > 20).first().text
    clean = prose(6)
    got = run(spark, pipeline.drop_contaminated, docs(spark, [(1, item), (1, clean), (None, item), (2, clean), (2, clean), (3, None)]), sf0001)
    assert got == sorted([(1, clean), (2, clean), (2, clean), (3, None)], key=repr)


def test_the_classifier_keeps_good_documents(spark, sf0001):
    known = tables.read(spark, sf0001, "documents").join(tables.read(spark, sf0001, "labels"), "doc_id")
    texts = [(r.doc_id, r.text) for r in known.collect()]
    got = run(spark, pipeline.keep_good, docs(spark, [*texts, (None, None), *texts[:1]]), sf0001)
    good = {r.doc_id for r in known.where("quality = 1").collect()}
    assert len(good & {doc_id for doc_id, _ in got}) >= 0.9 * len(good)
    assert len({doc_id for doc_id, _ in got} - good - {None}) < 0.5 * (len(texts) - len(good))


@pytest.mark.parametrize("name,stage", pipeline.STAGES[1:])
def test_empty_tables_stay_empty(spark, sf0001, name, stage):
    assert stage(spark, docs(spark, []), sf0001).count() == 0


def test_all_stages(spark, sf0001):
    pieces = pipeline.run(spark, sf0001)
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("length > 2048 or length <> end").isEmpty()
    assert 0 < pieces.select("doc_id").distinct().count() < tables.read(spark, sf0001, "documents").count()
