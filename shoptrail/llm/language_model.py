"""Score texts with a language model of bytes: context-tree weighting.

A byte is coded as eight binary decisions, each seen in the context of the bytes
before it. For each context length from none to ``depth``, the zeros and ones
that followed in the training texts give a Krichevsky-Trofimov estimate. The
model mixes the estimates of all lengths; a context's share is how well it alone
explains what followed it, against the longer contexts that it splits into. So
common contexts are read closely and rare ones broadly, with no threshold to set.

The counts live in tables with a row for each context and decision, so they grow
with the corpus. They are summed from the longest contexts to the shortest; then
the mixture is handed from the shortest to the longest. A context has at most 256
longer ones, so no key of these joins is hot.

Texts are scored in blocks of 32 MiB. A block takes from the tables just
the byte sequences and words that occur in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10, pi

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored

DEPTH = 4
BLOCK_BYTES = 32 << 20
ROWS_AT_ONCE = 500
AT_ONCE = 1 << 20
SMOOTHING = 0.1

#: Stands before the first byte of a text and after its last one; UTF-8 never holds it.
BORDER = b"\xff"
#: The token after the last word of a text.
END = b""
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_PIECES = "block long, texts binary, sequence long, word binary, n long"
_PIECE_KINDS = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("sequence", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])
_SCORES = "doc_id long, n_bytes long, n_tokens long, n_known long, base_score double, score double"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text with A-Z lower-cased, then the end token."""
    return [*text.translate(_LOWER).split(), END]


def sequences(text: bytes, depth: int) -> Iterator[np.ndarray]:
    """Each byte of a text, and its end, with the ``depth`` bytes before it, as one number; a long text in parts."""
    data = np.frombuffer(BORDER * depth + text + BORDER, np.uint8)
    for start in range(0, len(text) + 1, AT_ONCE):
        part = data[start:start + AT_ONCE + depth].astype(np.int64)
        packed = part[:len(part) - depth]
        for i in range(1, depth + 1):
            packed = (packed << 8) | part[i:len(part) - depth + i]
        yield packed


def _counted(marked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sums of their counts."""
    values, places = np.unique(np.concatenate(marked), return_inverse=True)
    return values, np.bincount(places, np.concatenate(counts), len(values)).astype(np.int64)


class _Block:
    """What a block of texts holds: its byte sequences and words, and how often each was learned from."""

    def __init__(self, number: int, depth: int):
        self.number, self.depth, self.size = number, depth, 0
        self.found: list[np.ndarray] = []
        self.uses: list[np.ndarray] = []
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.words: Counter[bytes] = Counter()

    def add(self, text: bytes, learned: bool) -> None:
        for part in sequences(text, self.depth):
            self.waiting.append((part << 1) | int(learned))
            self.held += len(part)
            if self.held >= AT_ONCE:
                self._settle()
        words = tokens(text)
        self.words.update(words if learned else dict.fromkeys(words, 0))
        self.size += len(text)

    def _settle(self) -> None:
        if self.waiting:
            marked, n = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.found.append(marked >> 1)
            self.uses.append(n * (marked & 1))
            self.waiting, self.held = [], 0

    def pieces(self) -> Iterator[pa.RecordBatch]:
        self._settle()
        values, n = _counted(self.found, self.uses)
        yield _batch(block=np.full(len(values), self.number), sequence=values, n=n)
        yield _batch(block=np.full(len(self.words), self.number), word=list(self.words), n=list(self.words.values()))


def _batch(**columns) -> pa.RecordBatch:
    size = len(columns["block"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _PIECE_KINDS], schema=_PIECE_KINDS)


def _squeezed(texts: pa.RecordBatch) -> bytes:
    """Texts and their ids as one compressed value: they are stored and sent to their block's values once more."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(texts)
    return out.getvalue().to_pybytes()


def _in_blocks(docs: DataFrame, depth: int) -> DataFrame:
    """The texts of each block, and its sequences and words with how often they were learned from, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        block = _Block(first, depth)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                if block.size >= BLOCK_BYTES:
                    yield from block.pieces()
                    block = _Block(block.number + 1, depth)
                for text, learned in zip(rows["text"], rows["learned"]):
                    block.add(text.as_py(), learned.as_py())
                yield _batch(block=[block.number], texts=[_squeezed(rows.select(["doc_id", "text"]))])
        if block.words:
            yield from block.pieces()

    return stored(docs.mapInArrow(run, _PIECES), "text-blocks")


# The context tree -----------------------------------------------------------------------

def _log_gamma(x: Column) -> Column:
    """Stirling's series, after moving ``x`` up by eight to where it is accurate."""
    z, product = x + 8, x
    for i in range(1, 8):
        product = product * (x + i)
    return (z - 0.5) * F.log(z) - z + log(2 * pi) / 2 + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z) - F.log(product)


def _estimate(zeros: Column, ones: Column) -> Column:
    """The log probability of some zeros and ones in any one order, by the Krichevsky-Trofimov estimate."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - log(pi)


def _decisions(counts: DataFrame) -> DataFrame:
    """Each sequence with its eight decisions: ``context``, ``decision`` (the byte's bits so far, after a one) and ``bit``."""
    steps = counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(7))))
    return steps.select("*", F.expr("shiftright(sequence, 8)").alias("context"),
                        F.expr("cast(shiftright((sequence & 255) | 256, 8 - step) as int)").alias("decision"),
                        F.expr("shiftright(sequence, 7 - step) & 1").alias("bit"))


def _levels(counts: DataFrame, depth: int) -> list[DataFrame]:
    """For each context length: what followed each context, and its ``share`` against longer contexts."""
    rows = _decisions(counts).groupBy("context", "decision").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones"))
    levels = [stored(rows.withColumn("mixed", _estimate(F.col("zeros"), F.col("ones"))).withColumn("share", F.lit(1.0)), "contexts")]
    for length in range(depth - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * length) - 1))
        rows = levels[0].groupBy(shorter.alias("context"), "decision").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("longer"))
        rows = rows.withColumn("own", _estimate(F.col("zeros"), F.col("ones")))
        most = F.greatest("own", "longer")
        both = most + F.log(F.exp(F.col("own") - most) + F.exp(F.col("longer") - most))
        rows = rows.withColumn("mixed", both - log(2)).withColumn("share", F.exp(F.col("own") - both)).drop("own", "longer")
        levels.insert(0, stored(rows, "contexts"))
    return levels


def sequence_scores(counts: DataFrame, depth: int) -> DataFrame:
    """``sequence, value``: the log10 probability of each sequence's last byte after those before it.

    ``counts`` has each ``sequence`` once, with the times ``n`` that it was learned from, which may be 0.
    """
    levels = _levels(counts, depth)
    one = F.col("share") * (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixture = levels[0].select("context", "decision", one.alias("one"), (1 - F.col("share")).alias("left"))
    for length, level in enumerate(levels[1:]):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * length) - 1))
        above = mixture.select(F.col("context").alias("shorter"), "decision", F.col("one").alias("so_far"), "left")
        mixture = level.withColumn("shorter", shorter).join(above, ["shorter", "decision"]).select(
            "context", "decision", (F.col("so_far") + F.col("left") * one).alias("one"), (F.col("left") * (1 - F.col("share"))).alias("left"))
    chance = F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one"))
    return _decisions(counts).join(mixture, ["context", "decision"]).groupBy("sequence").agg(F.sum(F.log10(chance)).alias("value"))


# Scoring --------------------------------------------------------------------------------

def _score_blocks(texts: DataFrame, values: DataFrame, depth: int, total: int, distinct: int) -> DataFrame:
    """Score each text with what its block holds: ``values`` (block; sequence, value; word, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, words = None, [], {}
        known_sequences = sequence_values = np.zeros(0)
        for batch in batches:
            blocks, is_text = batch["block"].to_numpy(), batch["texts"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_text.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(blocks)]):
                rows = batch.slice(start, stop - start)
                if blocks[start] != current:
                    current, parts, words = blocks[start], [], {}
                if not is_text[start]:
                    of_words, of_sequences = (rows.filter(rows[name].is_valid()) for name in ("word", "sequence"))
                    words.update(zip(of_words["word"].to_pylist(), of_words["n"].to_pylist()))
                    parts.append((of_sequences["sequence"].to_numpy(), of_sequences["value"].to_numpy()))
                    continue
                if parts:
                    known_sequences, sequence_values = (np.concatenate(column) for column in zip(*parts))
                    order = np.argsort(known_sequences)
                    known_sequences, sequence_values, parts = known_sequences[order], sequence_values[order], []
                for squeezed in rows["texts"]:
                    held = pa.ipc.open_stream(squeezed.as_buffer()).read_all()
                    scored = []
                    for text in held["text"]:
                        text = text.as_py()
                        uses = np.array([words[word] for word in tokens(text)])
                        base = np.log10((uses + SMOOTHING) / (total + SMOOTHING * (distinct + 1))).sum()
                        score = sum(sequence_values[np.searchsorted(known_sequences, part)].sum() for part in sequences(text, depth))
                        scored.append((len(text), len(uses), np.count_nonzero(uses), base, score))
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*scored), [pa.int64()] * 3 + [pa.float64()] * 2)]
                    yield pa.RecordBatch.from_arrays([held["doc_id"].combine_chunks(), *columns],
                                                     ["doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score"])

    rows = values.unionByName(texts, allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", F.col("texts").isNotNull()).mapInArrow(run, _SCORES)


def score_texts(docs: DataFrame, learned: Column, depth: int = DEPTH) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is to a model that learns where ``learned`` holds.

    Returns ``doc_id``; ``n_bytes``; ``score``, the log10 probability
    of the text's bytes and its end; ``bits_per_byte``, its code length by that
    score, the end counted as a byte; and a plain word model to compare with:
    ``n_tokens`` (words and an end), ``n_known`` (learned ones), ``train_tokens``
    (all learned ones) and ``base_score``, the sum of the tokens' log10 smoothed
    shares. ``depth`` is the longest context in bytes, at most 6.

    A NULL text counts as empty, and ``learned`` as false where it is NULL. Rows may
    repeat and ids be NULL; each row is scored, and learned from, on its own.
    Without anything to learn from, each byte is as likely as any other. Other
    columns are ignored.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be from 1 to 6")
    wanted = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                         F.coalesce(learned, F.lit(False)).alias("learned"))
    pieces = _in_blocks(wanted, depth)
    own_sequences, own_words = pieces.where("sequence is not null"), pieces.where("word is not null")

    everywhere = Window.partitionBy("word")
    words = stored(own_words.select("block", "word", F.sum("n").over(everywhere).alias("n"), (
        F.col("block") == F.min("block").over(everywhere)).alias("first")), "words")
    learned_words = words.where("first and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()

    counts = stored(own_sequences.groupBy("sequence").agg(F.sum("n").alias("n")), "sequences")
    of_sequences = own_sequences.select("block", "sequence").join(sequence_scores(counts, depth), "sequence")

    values = of_sequences.unionByName(words.drop("first"), allowMissingColumns=True)
    scores = _score_blocks(pieces.where("texts is not null").select("block", "texts"), values, depth, *learned_words)
    return scores.withColumns({
        "train_tokens": F.lit(learned_words["total"]).cast("long"), "bits_per_byte": -F.col("score") / log10(2) / (F.col("n_bytes") + 1)})
