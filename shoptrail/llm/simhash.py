"""Group near-duplicate documents by 64-bit fingerprints that differ in a few bits.

Fingerprints are indexed by their bytes and the bytes' positions. If two differ
in at most ``max_bits`` bits, at least ``8 - max_bits`` of their eight bytes are
the same, which is the count that a pair must reach. So the index has a list for
each choice of that many positions and the bytes there, and a pair meets in a
list exactly when its count of shared bytes suffices. The shared bytes of the pairs
that meet are counted, and the bits of those that have enough compared. Lists hold distinct fingerprints, so copies cost
nothing, and with two free bytes no list has more than 65,536 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.components import connected_components
from shoptrail.llm.storage import stored

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Each bit is 1 if it is set in over half the hashes of the text's shingles, repeats included.

    Words are what spaces, tabs and line ends leave, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) for each row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _linked(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Enough pairs of a list that differ in at most ``max_bits`` bits to join all that such pairs join.

    Every member is compared with the ones not yet reached, starting from those
    reached last, and each member is reached once.
    """
    pairs, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            differing = left ^ reached[-1]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            one = reached.pop()
            pairs += [(int(one), int(other)) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return pairs


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of ``distinct`` fingerprints that join all those within ``max_bits`` bits, directly or by others."""
    masks = [int(np.uint64(2**64 - 1 - sum(255 << 8 * i for i in free)).view(np.int64)) for free in combinations(range(8), max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    # Each fingerprint becomes many keys, so a small table is worth dealing to all tasks before.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lists = (spread.select("fingerprint", F.explode(keys).alias("key")).groupBy("key.positions", "key.bytes")
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def within(members: pd.Series) -> pd.Series:
        return members.map(lambda m: [{"a": np.uint64(a).view(np.int64), "b": np.uint64(b).view(np.int64)} for a, b in _linked(
            np.asarray(m, np.int64).view(np.uint64), max_bits)])

    return lists.select(F.explode(within("members")).alias("pair")).select("pair.a", "pair.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (doc_id, text).

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the least
    ``doc_id`` that links of at most ``max_bits`` differing bits lead to. NULL
    and empty texts have fingerprint zero and are linked like any others;
    repeated rows are returned each; a row without ``doc_id`` never names a
    component, so one linked to no other has none. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(links(distinct, max_bits))
    joined = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = joined.select("fingerprint", "component").join(named, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
