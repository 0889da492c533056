"""Spelling variants against a comparison of all pairs of words."""

import random

from shoptrail.llm.spelling import spelling_variants, words_in


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = max(a, b, key=len), min(a, b, key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= 2 * n else None, n, len(others))
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {w: (w, form, root(w), n, near_by, counts[form] if form else None) for w, (form, n, near_by) in rows.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Two letters only, so that runs of equal letters and words with many neighbours are common.
    counts = {"".join(rng.choices("abé", k=rng.randint(4, 7))): rng.choice([1, 3, 3, 4, 8, 20, 50]) for _ in range(250)}
    uses = spark.createDataFrame([(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)] * 4, "word string, key int")
    got = {r.word: tuple(r) for r in spelling_variants(uses).collect()}
    assert got == expected(counts)


def test_forms_lead_to_a_root_over_several_steps(spark):
    chain = {"aaaaaa": 3, "baaaaa": 6, "bbaaaa": 12, "bbbaaa": 24, "bbbbaa": 48, "bbbbba": 96}
    got = spelling_variants(spark.createDataFrame([(w,) for w, n in chain.items() for _ in range(n)], "word string"))
    assert {r.root for r in got.collect()} == {"bbbbba"}


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÀB'c 9xЖy"), (2, None), (None, ""), (3, "Ab Ab")], "doc_id long, text string")
    got = sorted((r.doc_id, r.word) for r in words_in(docs).collect())
    assert got == [(1, "c"), (1, "x"), (1, "y"), (1, "Àb"), (1, "Élan"), (3, "ab"), (3, "ab")]
    assert spelling_variants(words_in(docs).limit(0)).count() == 0
