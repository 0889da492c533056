"""The dataset manifest against a tree hashed level by level in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(digests):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def expected(rows, change):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf(r) for r in sorted(groups[name], key=lambda r: r[0])]) for name in names}
    over = levels([trees[name][-1][0] for name in names])
    result = {}
    for place, name in enumerate(names):
        for at, row in enumerate(sorted(groups[name], key=lambda r: r[0])):
            folded, siblings = leaf((*row[:4], change(row[4]))), ""
            for tree, i in ((trees[name], at), (over, place)):
                for level in tree[:-1]:
                    run, slot = level[i // 16 * 16:i // 16 * 16 + 16], i % 16
                    siblings += "".join(run[:slot] + run[slot + 1:])
                    folded = digest("".join(run[:slot] + [folded] + run[slot + 1:]))
                    i //= 16
            root = over[-1][0]
            result[row[0]] = (row[0], leaf(row), trees[name][-1][0], root, digest(siblings), folded, folded == root)
    return result


@pytest.mark.parametrize("sources", [1, 3, 40])
@pytest.mark.parametrize("n", [1, 17, 4099])
def test_manifest_matches_plain_hashing(spark, sources, n):
    rows = [(i, [None, "b", "ä", ""][i % sources] if sources < 5 else f"s{i % sources}", None, i, None if i % 7 == 0 else f"Text {i}") for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held", F.lit("clash")).repartition(3)
    found = F.when(F.col("text").endswith("3"), F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: tuple(r) for r in manifest.manifest(docs, found).collect()}
    assert got == expected(rows, lambda text: text.lower() if text and text.endswith("3") else text)


def test_repeated_rows_and_missing_ids_are_leaves_too(spark):
    rows = [(i % 3, "a", None, None, f"x{i}") for i in range(40)] + [(None, "a", None, None, None)] * 3 + [(1, "a", None, None, "same")] * 2
    got = manifest.manifest(spark.createDataFrame(rows, SCHEMA), with_paths=True).collect()
    assert len(got) == len(rows)
    assert all(r.verified and manifest.fold(r.leaf, r.path) == r.root for r in got)


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
