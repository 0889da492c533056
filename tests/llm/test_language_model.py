"""Context-tree weighting against the recursive definition, in plain Python."""

import math
from collections import Counter, defaultdict
from functools import lru_cache

from pyspark.sql import functions as F

from shoptrail.llm import language_model
from shoptrail.llm.language_model import score_texts

TEXTS = ["the cat sat on the mat", "The dog sat on the log", None, "", "éé ça va", "the cat sat on the log", "zzzz", "a\tb c the"]


def decisions(sequence):
    node = 1
    for shift in range(7, -1, -1):
        bit = sequence[-1] >> shift & 1
        yield node, bit
        node = node * 2 + bit


def expected_scores(texts, learned, depth):
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    def sequences(text):
        data = b"\xff" * depth + (text or "").encode() + b"\xff"
        return [data[i:i + depth + 1] for i in range(len(data) - depth)]
    for text in learned:
        for sequence in sequences(text):
            for node, bit in decisions(sequence):
                for length in range(depth + 1):
                    context = sequence[depth - length:depth]
                    counts[context, node][bit] += 1
                    if length:
                        longer[context[1:], node].add(context)

    def estimate(zeros, ones):
        return math.exp(math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)) / math.pi

    @lru_cache(None)
    def mixed(context, node):
        own = estimate(*counts.get((context, node), (0, 0)))
        if len(context) == depth:
            return own
        return own / 2 + math.prod(mixed(c, node) for c in longer.get((context, node), ())) / 2

    @lru_cache(None)
    def one(full, length, node):
        context = full[depth - length:]
        zeros, ones = counts.get((context, node), (0, 0))
        here = (ones + .5) / (zeros + ones + 1)
        if length == depth:
            return here
        share = estimate(zeros, ones) / 2 / mixed(context, node)
        return share * here + (1 - share) * one(full, length + 1, node)

    def chance(sequence, node, bit):
        p = one(sequence[:depth], 0, node)
        return p if bit else 1 - p
    return [sum(math.log10(chance(s, node, bit)) for s in sequences(text) for node, bit in decisions(s)) for text in texts]


def scored(spark, texts, n_learned, depth=3):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("clash"))
    return sorted(score_texts(docs, F.col("doc_id") < n_learned, depth).collect(), key=lambda r: r.doc_id)


def test_scores_match_the_recursive_definition(spark):
    got = scored(spark, TEXTS, 6)
    for row, want in zip(got, expected_scores(TEXTS, TEXTS[:6], 3), strict=True):
        assert math.isclose(row.score, want, rel_tol=1e-8)


def test_word_scores(spark):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    tokens = [(t or "").translate(lower).encode().split() + [b""] for t in TEXTS]
    counts = Counter(w for words in tokens[:6] for w in words)
    total = sum(counts.values())
    for row, words in zip(scored(spark, TEXTS, 6), tokens, strict=True):
        want = sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, want, rel_tol=1e-9)


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    whole = language_model.sequences(b"abcabcabd" * 50, 4)
    monkeypatch.setattr(language_model, "AT_ONCE", 7)
    parts = language_model.sequences(b"abcabcabd" * 50, 4)
    assert [n for part in whole for n in part] == [n for part in parts for n in part]


def test_nothing_to_learn_from_and_no_rows(spark):
    (row,) = scored(spark, ["abc"], 0)
    assert math.isclose(row.score, -4 * 8 * math.log10(2)) and math.isclose(row.bits_per_byte, 8)
    assert scored(spark, [], 0) == []
