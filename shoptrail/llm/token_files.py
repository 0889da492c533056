"""Store a corpus as bit-packed token ids and read it back.

The format is a Parquet folder of blocks, in ascending order of ``doc_id``:

``shard``        number of the writing task; shards follow each other in order
``first_token``  tokens of the shard before this block
``n_tokens``     tokens in the block
``bits``         width of one id: the fewest bits that hold the largest id of the vocabulary
``doc_ids``      the documents in the block, in order
``doc_tokens``   their numbers of tokens
``payload``      the ids, one after the other, most significant bit first

A document never crosses blocks, so each block is unpacked on its own, and
``unpack`` reads any range of a block's ids without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tokenizing import word_tokenizer

BLOCK = ("shard int, first_token long, n_tokens long, bits int, doc_ids array<long>, doc_tokens array<long>, "
         "payload binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a bit stream of ``bits`` each, padded with zero bits to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    rows = np.unpackbits(np.ascontiguousarray(ids, dtype=">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(rows[:, 32 - bits:]).tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on; only their bytes are looked at."""
    first = start * bits
    raw = np.frombuffer(payload, np.uint8)[first // 8: (first + count * bits + 7) // 8]
    if bits in (8, 16, 32):
        return raw.view(f">u{bits // 8}").astype("<u4")
    flat = np.unpackbits(raw)[first % 8: first % 8 + count * bits].reshape(count, bits)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, 32 - bits:] = flat
    return np.packbits(padded, axis=1).view(">u4").ravel().astype("<u4")


def _packer(path: str, end_id: int, block_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        bits = max(tokenizer.vocabulary - 1, end_id, 1).bit_length()
        end, shard = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        ids, docs, sizes, held, before = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), "<u4"), bits)
            row = {"shard": shard, "first_token": before, "n_tokens": held, "bits": bits, "doc_ids": docs,
                   "doc_tokens": sizes, "payload": payload}
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = tokenizer.encode(text.as_py()) + end
                if held and held + len(encoded) // 4 > block_tokens:
                    yield block()
                    ids, docs, sizes, held, before = [], [], [], 0, before + held
                ids.append(encoded)
                docs.append(doc_id)
                sizes.append(len(encoded) // 4)
                held += sizes[-1]
        if held:
            yield block()
        tokenizer.trim()

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, block_tokens: int = 65_536) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder``, a new folder that all executors reach.

    A NULL text counts as empty; each document ends with ``end_id``. Documents
    without ``doc_id`` come first, and rows that share one go by their text.
    Other columns are ignored. ``tokenizer`` is the tokenizer's file, at the
    same path on all executors.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_packer(tokenizer, end_id, block_tokens), BLOCK).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start``, ``n_tokens`` and their ``ids`` with the end id."""
    return _documents(spark, folder, "ids array<long>", pa.list_(pa.int64()), lambda ids: ids)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_documents``, with the CRC-32 of the ids as little-endian 32-bit integers in their place."""
    return _documents(spark, folder, "ids_crc32 long", pa.int64(), zlib.crc32)


def _documents(spark: SparkSession, folder: str, column: str, kind: pa.DataType, value: Callable) -> DataFrame:
    """``start`` counts the ids of all documents before; there are as many shards as writing tasks, so few rows to add up."""
    blocks = spark.read.schema(BLOCK).parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = unpack(block["payload"], block["bits"], 0, block["n_tokens"])
                ends = np.cumsum(block["doc_tokens"])
                starts = ends - block["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["shard"]] * len(ends), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + block["first_token"], pa.int64()), pa.array(block["doc_tokens"], pa.int64()),
                    pa.array([value(ids[a:b]) for a, b in zip(starts, ends)], kind),
                ], ["shard", "doc_id", "start", "n_tokens", column.split()[0]])

    found = blocks.mapInArrow(run, f"shard int, doc_id long, start long, n_tokens long, {column}")
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = totals.select("shard", (F.sum("held").over(order) - F.col("held")).alias("before"))
    return found.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", column.split()[0])
