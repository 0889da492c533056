"""Remove byte strings that already occurred earlier in the corpus.

Every string of ``length`` bytes that also starts earlier is covered, and all
covered bytes go. Strings are compared where they can be equal:

1. Each string has an anchor, the run of ``GRAM`` bytes in it with the least
   hash. Equal strings have equal anchors, so texts are cut into stretches of
   neighbouring strings with one anchor, and stretches meet by its hash.
2. Of stretches that are equal as a whole, all but the first repeat it. Those
   read together are settled on the spot, so a passage that is everywhere sends
   few stretches to where its anchor is looked at.
3. Where the first ones of an anchor differ, they may still share strings. Their
   texts are fetched, and a suffix array with common prefixes finds the equal
   strings.
4. An anchor with more text than a suffix array should cover, such as a phrase
   that many documents have in different surroundings, has its stretches split
   into single strings. These meet by their hashes, spread over all tasks.

Equal stretches are read in order and in batches, and suffix arrays have a bound,
so an anchor that is everywhere needs no more memory than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from shoptrail.llm.storage import stored
from shoptrail.llm.suffixes import common_prefixes, suffix_array
from shoptrail.llm.tables import marked_copies
from shoptrail.llm.words import mixed

GRAM = 32

#: Bytes of text that one suffix array covers, give or take a batch; an anchor with more is compared string by string.
ARRAY_BYTES = 1 << 20

#: Places in a text take this many bits of the numbers that choose anchors, so longer texts are cut with an overlap.
_PLACE_BITS = 21
_PART = (1 << _PLACE_BITS) - 1

_STRETCH = "anchor long, content long, doc_id long, key long, start long, strings int, known boolean"


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    wide = raw.astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[:-step] | (wide[step:] << np.uint64(8 * step))
    n = len(raw) - GRAM + 1
    total = np.zeros(n, np.uint64)
    for skip in range(0, GRAM, 8):
        total = (total ^ wide[skip:skip + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' hashes, the stretches' own hashes, their first bytes and their numbers of strings."""
    found = []
    for offset in range(0, max(len(text) - length + 1, 0), _PART - length + 1):
        part = text[offset:offset + _PART]
        hashes = _gram_hashes(np.frombuffer(part, np.uint8))
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        have, width = 1, length - GRAM + 1
        while have < width:  # least of each ``width`` neighbours; of equal hashes, the first
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        anchor = (least & place).astype(np.int64)
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        counts = np.diff(np.append(starts, len(anchor)))
        content = np.array([xxh3_64_intdigest(part[a:a + n + length - 1]) for a, n in zip(starts.tolist(), counts.tolist())], np.uint64)
        found.append((mixed(hashes[anchor[starts]]).view(np.int64), content.view(np.int64), starts + offset, counts))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found))


def _known_repeats(anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal stretch of an earlier document or with a smaller start is among those given."""
    order = np.lexsort((start, key, doc_id, content, anchor))
    known = np.zeros(len(order), bool)
    known[order[1:]] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    return known


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of all texts; a known repeat gets a number of its own for an anchor, as it need not meet others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _STRETCH.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                columns: list[list[np.ndarray]] = [[] for _ in names[:-1]]
                for doc_id, key, text in zip(*(c[at:at + 1000] for c in batch.columns)):
                    anchor, content, start, strings = stretches(text.as_py(), length)
                    same = (np.full(len(anchor), value.as_py(), np.int64) for value in (doc_id, key))
                    for column, value in zip(columns, (anchor, content, *same, start, strings)):
                        column.append(value.astype(np.int64))
                anchor, content, doc_ids, keys, start, strings = (np.concatenate(c) for c in columns)
                known = _known_repeats(anchor, content, doc_ids, keys, start)
                own = mixed((keys + start * 1_000_003).view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(known, own, anchor)), pa.array(content), pa.array(doc_ids), pa.array(keys), pa.array(start),
                    pa.array(strings.astype(np.int32)), pa.array(known)], names)

    return docs.mapInArrow(run, _STRETCH)


def _compare(cut: DataFrame, length: int) -> DataFrame:
    """Of each anchor's stretches: ``repeat`` for those equal to an earlier one, else first ones that need their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A known repeat may by chance share its number with an anchor; it is then looked at in vain, but nothing is lost.
        held = None  # the last stretch of the batch before, whose anchor may go on; and whether it is the only content so far
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held[0], batch]).combine_chunks().to_batches()[0]
            anchor, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            same_anchor = np.append(False, anchor[1:] == anchor[:-1])
            repeat = same_anchor & np.append(False, content[1:] == content[:-1]) | batch.column("known").to_numpy(zero_copy_only=False)
            alone = ~same_anchor & ~np.append(same_anchor[1:], False)
            if held is not None:
                repeat[0] = held[1]
                alone[0] &= not held[2]
            first = ~repeat & ~alone
            # A first stretch needs its text only if another first one shares its anchor; a later step drops the rest.
            out = np.flatnonzero((repeat | first)[:-1])
            yield _with_kind(batch, out, repeat)
            goes_on = bool(same_anchor[-1] or (len(anchor) == 1 and held is not None and held[2]))
            held = (batch.slice(batch.num_rows - 1), bool(repeat[-1]), goes_on)
        if held is not None and (held[1] or held[2]):
            yield _with_kind(held[0], np.array([0]), np.array([held[1]]))

    return cut.mapInArrow(run, f"{_STRETCH}, repeat boolean")


def _with_kind(batch: pa.RecordBatch, rows: np.ndarray, repeat: np.ndarray) -> pa.RecordBatch:
    chosen = batch.take(pa.array(rows, pa.int64()))
    return pa.RecordBatch.from_arrays([*chosen.columns, pa.array(repeat[rows])], [*chosen.schema.names, "repeat"])


def repeated_in(texts: list[bytes], strings: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray, starts: np.ndarray,
                length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the stretch and of the string in it, for each string that an earlier one equals.

    A stretch's text holds its ``strings`` first strings of ``length`` bytes.
    """
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(text, length)
    group = np.cumsum(common_prefixes(text, order, length) < length)
    stretch = np.searchsorted(begins, order, side="right") - 1
    string = order - begins[stretch]
    kept = string < strings[stretch]
    group, stretch, string = group[kept], stretch[kept], string[kept]
    by = np.lexsort((starts[stretch] + string, keys[stretch], doc_ids[stretch], group))
    group, stretch, string = group[by], stretch[by], string[by]
    again = np.append(False, group[1:] == group[:-1])
    return stretch[again], string[again]


def _search(fetched: DataFrame, length: int) -> DataFrame:
    """Repeated strings of stretches ``anchor, doc_id, key, start, strings, text``, which come sorted by anchor."""

    def found(held: pd.DataFrame) -> pd.DataFrame:
        strings, doc_ids, keys, starts = (held[c].to_numpy() for c in ("strings", "doc_id", "key", "start"))
        stretch, string = repeated_in(list(held["text"]), strings, doc_ids, keys, starts, length)
        out = pd.DataFrame({"key": keys[stretch], "start": starts[stretch] + string}).sort_values(["key", "start"]).drop_duplicates()
        new = (out["key"] != out["key"].shift()) | (out["start"].diff() != 1)
        runs = out.groupby(new.cumsum())
        return pd.DataFrame({"key": runs["key"].first(), "start": runs["start"].first(), "stop": runs["start"].last() + length})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            parts.append(frame)
            size += int(frame["text"].map(len).sum())
            if size >= ARRAY_BYTES:
                held = pd.concat(parts, ignore_index=True)
                whole = held["anchor"] != held["anchor"].iloc[-1]
                if whole.any():
                    ready, rest = held[whole], held[~whole]
                    sizes = (ready["text"].map(len).cumsum() // ARRAY_BYTES).groupby(ready["anchor"]).transform("first")
                    for _, part in ready.groupby(sizes):
                        yield found(part)
                    parts, size = [rest], int(rest["text"].map(len).sum())
        if parts and sum(map(len, parts)):
            yield found(pd.concat(parts, ignore_index=True))

    return fetched.mapInPandas(run, "key long, start long, stop long")


def _with_hashes(fetched: DataFrame, length: int) -> DataFrame:
    """Stretches of anchors that are ``large`` with their strings' ``hashes`` in place of their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes = batch.column("text").to_pylist(), [None] * batch.num_rows
            for row in np.flatnonzero(batch.column("large").to_numpy(zero_copy_only=False)):
                text, texts[row] = texts[row], None
                hashes[row] = np.array([xxh3_64_intdigest(text[i:i + length]) for i in range(len(text) - length + 1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(texts, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                [*batch.schema.names[:5], "text", "hashes"])

    return fetched.select("anchor", "doc_id", "key", "start", "strings", "text", "large").mapInArrow(
        run, "anchor long, doc_id long, key long, start long, strings int, text binary, hashes array<long>")


def _search_hashes(hashed: DataFrame, length: int) -> DataFrame:
    """Repeated strings of stretches ``anchor, doc_id, key, start, hashes``, in any order and of anchors of any size."""
    strings = hashed.select("anchor", "doc_id", "key", "start", F.posexplode("hashes").alias("at", "string")).select(
        "anchor", "string", "doc_id", "key", (F.col("start") + F.col("at")).alias("start"))
    place = F.struct("doc_id", "key", "start")
    first = strings.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(first, ["anchor", "string"]).where(place != F.col("first")).select(
        "key", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``key, spans`` for each document of ``docs`` (doc_id, key, text; no key twice) with bytes to remove.

    Spans are ``start, stop`` in the text's UTF-8; they may overlap. Earlier
    means a smaller ``doc_id``, of equal ids a smaller ``key``, or an earlier
    start in the same document; NULL ids come first.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "key", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    cut = _cut(texts, length).repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "key", "start")
    compared = stored(_compare(cut, length), "stretches")
    whole = compared.where("repeat").select("key", "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))

    firsts = compared.where("not repeat")
    size = F.sum(F.col("strings") + (length - 1))
    several = firsts.groupBy("anchor").agg(F.count("*").alias("n"), (size > ARRAY_BYTES).alias("large")).where("n > 1").drop("n")
    asked = firsts.join(several, "anchor").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "start", "strings", "large")).alias("asked"))
    own = F.substring("text", (F.col("ask.start") + 1).cast("int"), F.col("ask.strings") + (length - 1))
    fetched = (texts.join(asked, "key").select("doc_id", "key", "text", F.explode("asked").alias("ask"))
               .select("ask.anchor", "doc_id", "key", "ask.start", "ask.strings", "ask.large", own.alias("text")))
    # Written once, as the texts would otherwise be fetched for each of the searches.
    fetched = stored(_with_hashes(fetched, length), "fetched")
    small = fetched.where("hashes is null").drop("hashes").repartition("anchor").sortWithinPartitions("anchor")
    spans = whole.unionByName(_search(small, length)).unionByName(_search_hashes(fetched.where("hashes is not null"), length))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def with_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (doc_id, text and others) with the ``spans`` to remove from each row; NULL if there are none.

    Of rows that share id and text, one counts as the first, and the whole text of the others repeats it.
    """
    rows = marked_copies(docs)
    spans = stored(repeated_spans(rows.where("not again"), length), "spans")
    size = F.octet_length("text").cast("long")
    whole = F.when(size >= length, F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("stop"))))
    return rows.join(spans, "key", "left").withColumn("spans", F.when(F.col("again"), whole).otherwise(F.col("spans"))).drop("key", "again")


def keep_rest(text: bytes, spans: list | None) -> tuple[bytes, int]:
    """The text without its spans, and the number of separate stretches that went."""
    kept, at, runs = [], 0, 0
    last = -1
    for start, stop in sorted((s["start"], min(s["stop"], len(text))) for s in spans or ()):
        if start >= len(text):
            break
        if start > last:
            kept.append(text[at:start])
            runs += 1
        at = last = max(last, stop)
    kept.append(text[at:] if at >= 0 else text)
    return b"".join(kept), runs


def text_without(text: Column, spans: Column) -> Column:
    """A text without its spans; what is left of a character that was cut goes as well. Without spans it stays as it is."""

    @F.pandas_udf(StringType())
    def rest(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([keep_rest(t.encode(), list(c))[0].decode("utf-8", "ignore") for t, c in zip(texts, cuts)], dtype=object)

    # Spark may repeat a deterministic function for each use of its result, each time with Python workers of its own.
    once = rest.asNondeterministic()
    no_spans = F.array().cast("array<struct<start:long,stop:long>>")
    return F.when(spans.isNotNull(), once(F.coalesce(text, F.lit("")), F.coalesce(spans, no_spans))).otherwise(text)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with what is left of its text.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (separate removed
    stretches), ``kept`` (the remaining bytes, which may begin or end inside a
    character) and ``kept_sha256``. NULL texts are empty, and texts shorter than
    ``length`` stay whole. Other columns are ignored.
    """
    found = with_spans(docs.select("doc_id", "text"), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                kept, runs = keep_rest(text, own.as_py())
                rows.append((len(text), len(text) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return found.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
