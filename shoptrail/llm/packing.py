"""Pack documents into as few token sequences of a fixed length as possible.

Only the lengths of the pieces matter, and there are no more distinct lengths
than tokens in a sequence. So the plan is made on their counts, of which the
driver holds one for each length: which lengths share a sequence, and how often.
Executors then deal the pieces of each length out to the places planned for it.

The plan first fixes sets that provably dominate all others: if every other
filling beside a piece could be exchanged for this one without loss, some best
packing holds it (Martello and Toth). What is left goes, longest first, to the
fullest sequence that has room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.tokenizing import word_tokenizer

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"

#: The lengths that share a sequence, and the number of such sequences.
Filling = tuple[tuple[int, ...], int]


def _dominant(present: list[int], counts: dict[int, int], length: int, room: int) -> tuple[int, ...] | None:
    """The pieces that fill ``room`` beside a piece of ``length`` at least as well as any others, if that is certain."""
    left = lambda size: counts[size] - (size == length)
    small = [s for s in present[:4] for _ in range(min(3, left(s)))][:3]
    if not small or small[0] > room:
        return ()
    at = bisect_right(present, room) - 1
    while left(present[at]) < 1:
        at -= 1
    largest = present[at]
    if largest == room or len(small) < 2 or small[0] + small[1] > room:
        return (largest,)
    if len(small) == 3 and sum(small) <= room:
        return None
    # At most two more fit. The pair of the largest and the best partner dominates if no pair has a larger second.
    at = bisect_right(present, room - largest) - 1
    while at >= 0 and left(present[at]) < 1 + (present[at] == largest):
        at -= 1
    if at < 0:
        return None
    above = [s for s in present[at + 1: at + 4] for _ in range(min(2, left(s)))][:2]
    return (largest, present[at]) if len(above) < 2 or sum(above) > room else None


def fix_dominant(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Take dominating sets out of ``counts`` until none is left to be found."""
    fixed: list[Filling] = []
    present = sorted(counts)
    found = True
    while found:
        found = False
        for length in sorted(present, reverse=True):
            while counts.get(length):
                others = _dominant(present, counts, length, capacity - length)
                if others is None:
                    break
                together = (length, *others)
                times = min(counts[s] // together.count(s) for s in together)
                fixed.append((together, times))
                found = True
                for s in together:
                    counts[s] -= times
                for s in set(together):
                    if not counts[s]:
                        del counts[s]
                        present.remove(s)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Longest first, put each piece into the sequence with the least room that still holds it."""
    groups: dict[int, list[Filling]] = defaultdict(list)
    rooms: list[int] = []

    def keep(filling: tuple[int, ...], times: int) -> None:
        if times:
            room = capacity - sum(filling)
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((filling, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, times = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, filling, times = capacity, (), n
            # A sequence that took a piece has the least room now, so it takes as many as fit.
            each = room // length
            full = min(times, n // each)
            part = n - full * each if full < times and n - full * each < each else 0
            keep(filling + (length,) * each, full)
            keep(filling + (length,) * part, 1 if part else 0)
            if filling:
                keep(filling, times - full - (1 if part else 0))
            n -= full * each + part
    return [f for fillings in groups.values() for f in fillings]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that hold each length exactly as often as ``counts`` says."""
    left = {length: n for length, n in counts.items() if n}
    return fix_dominant(left, capacity) + best_fit(left, capacity)


def _cutter(path: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, task = word_tokenizer(path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), task, seen[len(own) // 4]))
                    seen[len(own) // 4] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = [c.split()[0] for c in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)
        tokenizer.trim()

    return run


def pack_documents(docs: DataFrame, folder: str, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place each piece of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; only one longer than ``capacity``
    is cut, into pieces of that length and a last one. Returns for each piece
    ``doc_id, piece, start`` (its document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Sequences have no gaps. A
    NULL text is empty, repeated rows are packed each on their own, and other
    columns are ignored. The pieces' table is written to ``folder``, a new
    folder that all executors reach.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, end_id, capacity), PIECE).write.parquet(folder)
    pieces = spark.read.schema(PIECE).parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length: the first piece that each filling takes, its first sequence, pieces in each, and their offset.
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    first = 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            places[length].append((taken[length], first, each, offset))
            taken[length] += each * times
            offset += each * length
        first += times
    table = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, nth: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(lengths)), np.int64)
        order = np.argsort(lengths.to_numpy(), kind="stable")
        values, starts = np.unique(lengths.to_numpy()[order], return_index=True)
        for length, rows in zip(values, np.split(order, starts[1:])):
            begins, sequence, each, offset = table[length]
            n = nth.to_numpy()[rows]
            at = np.searchsorted(begins, n, side="right") - 1
            out[0, rows] = sequence[at] + (n - begins[at]) // each[at]
            out[1, rows] = offset[at] + (n - begins[at]) % each[at] * length
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    order = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_task.select("length", "task", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("nth") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
