"""Find benchmark items inside documents by winnowed fingerprints.

A window is ``window`` consecutive words of an item (an item with fewer is one
window). Each run of ``gram`` words is hashed, and of all runs in a window the
ones with the least hash are kept. A window has the same least runs wherever it
occurs, so every window that a document shares with an item shares a kept run.
Kept runs of documents that may occur in the benchmark are joined with the
items' ones, and each match is extended word by word as far as both texts agree.
Only stretches that hold a whole window count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored
from shoptrail.llm.tables import row_key
from shoptrail.llm.words import hashed, plain_words, runs_of_words

#: Slots of the table that tells which runs may occur in the benchmark: 4 MB, whatever the benchmark's size.
SLOT_BITS = 22

_MATCH = "size int, run long, place long, around array<long>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def winnowed(runs: np.ndarray, width: int) -> np.ndarray:
    """Places of the runs that are the least of some ``width`` neighbours; none if there are fewer."""
    if len(runs) < width:
        return np.zeros(0, np.int64)
    least = _sliding(runs, width, np.minimum)
    around = np.concatenate((np.zeros(width - 1, runs.dtype), least, np.zeros(width - 1, runs.dtype)))
    return np.flatnonzero(_sliding(around, width, np.maximum) == runs)


def _around(words: np.ndarray, places: np.ndarray, before: int, after: int) -> np.ndarray:
    """The words from ``before`` before each place to ``after`` after it; 0 outside the text."""
    padded = np.concatenate((np.zeros(before, np.uint64), words, np.zeros(after, np.uint64)))
    return padded[places[:, None] + np.arange(before + after)]


class _Grams:
    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram
        self.width = window - gram + 1

    def item(self, words: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
        """An item's kept runs; one of fewer words than a window is a single run."""
        if not len(words):
            return []
        if len(words) < self.window:
            return [(len(words), int(runs_of_words(words, len(words)).view(np.int64)[0]), 0, [])]
        runs = runs_of_words(words, self.gram)
        places = winnowed(runs, self.width)
        near = _around(words, places, self.width - 1, self.window).view(np.int64)
        return [(0, run, place, row) for run, place, row in zip(runs[places].view(np.int64).tolist(), places.tolist(), near.tolist())]

    def document(self, words: np.ndarray, sizes: list[int], known: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
        """A document's runs that the benchmark may have."""
        found = []
        for size in (0, *sizes):
            runs = runs_of_words(words, size or self.gram)
            hit = np.flatnonzero(known[(runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
            if not size and len(hit):
                hit = hit[np.isin(hit, winnowed(runs, self.width))]
            if len(hit):
                near = [[]] * len(hit) if size else _around(words, hit, self.width - 1, self.window).view(np.int64).tolist()
                found += zip([size] * len(hit), runs[hit].view(np.int64).tolist(), hit.tolist(), near)
        return found


def _item_runs(items: DataFrame, grams: _Grams) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for item_id, text in zip(frame["item_id"], frame["text"]):
                for _, words in hashed([text], plain_words):
                    rows += [(item_id, *r) for r in grams.item(words)]
            yield pd.DataFrame(rows, columns=["item_id", "size", "run", "place", "around"])

    return items.select(F.col("item_id").cast("string"), "text").mapInPandas(run, f"item_id string, {_MATCH}")


def _document_runs(docs: DataFrame, grams: _Grams, sizes: list[int], slots: np.ndarray) -> DataFrame:
    packed = np.zeros(1 << SLOT_BITS, bool)
    packed[slots] = True
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(packed))
    kinds = pa.list_(pa.struct([("size", pa.int32()), ("run", pa.int64()), ("place", pa.int64()), ("around", pa.list_(pa.int64()))]))
    names = [f.name for f in kinds.value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            counts, found = [], []
            for own, words in hashed((t.as_py() for t in batch.column(2)), plain_words):
                counts.append(own)
                ends = np.cumsum(own)
                found += [[dict(zip(names, r)) for r in grams.document(words[a:b], sizes, table)] for a, b in zip(ends - own, ends)]
            n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(found, kinds)],
                                             ["key", "doc_id", "n_words", "runs"])

    chosen = docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    return chosen.mapInArrow(run, f"key long, doc_id long, n_words long, runs array<struct<{_MATCH.replace(' ', ':').replace(',:', ',')}>>")


def _extended(matches: DataFrame, grams: _Grams) -> DataFrame:
    """From ``place, size, around, item_around`` to the matching words ``start, stop`` of the document."""
    before, gram = grams.width - 1, grams.gram

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.reset_index(drop=True)
            start, stop = frame["place"].to_numpy().copy(), (frame["place"] + frame["size"]).to_numpy().copy()
            long = np.flatnonzero(frame["size"] == 0)
            if len(long):
                own, item = (np.stack(frame[c][long].to_numpy()) for c in ("around", "item_around"))
                same = (own == item) & (own != 0)
                left = np.cumprod(same[:, :before][:, ::-1], axis=1).sum(axis=1)
                right = np.cumprod(same[:, before:], axis=1).sum(axis=1)
                start[long] -= left
                stop[long] += np.where((right >= gram) & (left + right >= grams.window), right, -left)
            kept = stop > start
            yield pd.DataFrame({"key": frame["key"], "item_id": frame["item_id"], "start": start, "stop": stop})[kept]

    return matches.mapInPandas(run, "key long, item_id string, start long, stop long")


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, gram: int = 6) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with what it shares with ``items`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    Returns ``doc_id, n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``n_items`` and ``items_sha256`` (of the items with occurring
    windows: their ids as sorted strings, joined by commas). NULL texts have no
    words, NULL ids of items count as empty, repeated rows are returned each,
    and other columns are ignored.
    """
    grams = _Grams(window, gram)
    index = stored(_item_runs(items, grams), "item-runs")
    # Both lists are bounded: by the slots of the table and by the words of a window.
    slots = [r[0] for r in index.select(F.shiftrightunsigned("run", 64 - SLOT_BITS)).distinct().collect()]
    sizes = [r[0] for r in index.where("size > 0").select("size").distinct().collect()]
    marked = stored(_document_runs(docs, grams, sizes, np.array(slots, np.int64)), "document-runs")

    own = marked.where(F.size("runs") > 0).dropDuplicates(["key"]).select("key", F.inline("runs"))
    matches = own.join(index.select(F.coalesce("item_id", F.lit("")).alias("item_id"), "size", "run", F.col("around").alias("item_around")),
                       ["size", "run"])
    hits = stored(_extended(matches.select("key", "item_id", "place", "size", "around", "item_around"), grams).distinct(), "hits")
    # Words of overlapping stretches count once: each stretch adds what lies beyond all before it.
    earlier = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.col("start")))
    covered = hits.select("key", "start", "stop").distinct().withColumn("new", F.greatest(beyond, F.lit(0)))
    words = covered.groupBy("key").agg(F.sum("new").alias("n_hit"))
    ids = hits.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    found = words.join(ids, "key")
    no_ids = F.array().cast("array<string>")
    return marked.select("key", "doc_id", "n_words").join(found, "key", "left").select(
        "key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("ids", no_ids), ","), 256).alias("items_sha256"))


def judge_contamination(docs: DataFrame, items: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``find_items`` with ``contaminated``: whether any word is hit and at least ``least_share`` of the words are."""
    return find_items(docs, items).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(10,6)")))
