"""Raw files dropped into a folder: history exports and rolled live-log segments.

Spark lists the files, and tasks read them in ranges of bytes, so a file of any
size is read by many tasks. Every byte of a line survives, which Spark's own text
source does not grant: it drops a byte-order mark at the start of a file. Files are
never moved, renamed or deleted; the streaming checkpoint remembers which ones were
read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIVE_LOG_MARK = "user_behavior.log"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Base names that do not end in ``.tmp``, the mark of a file still being written.
FINISHED_NAMES = "{*[!p],*[!m]p,*[!t]mp,*[!.]tmp,p,mp,tmp}"
#: Bytes of a file that one row of work covers.
RANGE_BYTES = 64 << 20
#: Bytes of live-log segments that one micro-batch takes.
BATCH_BYTES = 16 << 30
_READ_BYTES = 4 << 20


def open_file(path: str) -> BinaryIO:
    """Open a file by the path that Spark lists it under, on any storage that pyarrow reaches."""
    uri = quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    system, name = fs.FileSystem.from_uri(uri)
    return system.open_input_file(name)


def lines_between(file: BinaryIO, start: int, end: int, read_bytes: int = _READ_BYTES) -> Iterator[list[bytes]]:
    """The lines whose first byte lies from ``start`` to before ``end``, in lists; the last may end later.

    Only LF ends a line, and one at the end of the file starts no empty line.
    """
    # The byte before the range tells whether a line starts with it.
    at = max(start - 1, 0)
    within_line = start > 0
    file.seek(at)
    unfinished: list[bytes] = []
    while at < end:
        data = file.read(read_bytes)
        if not data:
            if unfinished and not within_line:
                yield [b"".join(unfinished)]
            return
        *ended, rest = data.split(b"\n")
        if ended:
            ended[0] = b"".join([*unfinished, ended[0]])
            unfinished = []
        lines = []
        for line in ended:
            if at >= end:
                break
            if not within_line:
                lines.append(line)
            within_line = False
            at += len(line) + 1
        if lines:
            yield lines
        if rest:
            unfinished.append(rest)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            name = part["path"].rsplit("/", 1)[-1]
            with open_file(part["path"]) as file:
                for lines in lines_between(file, part["start"], part["end"]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(lines)), pa.array(lines, pa.binary())], ["file_name", "line"])


def _lines(files: DataFrame, range_bytes: int) -> DataFrame:
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")))
    ranges = files.where("length > 0").select("path", "length", starts.alias("start")).select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # Few small rows that stand for much work: dealt to a fixed number of tasks, which Spark does not merge.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = ranges.repartition(tasks).mapInArrow(_read_ranges, "file_name string, line binary")
    return read.select("file_name", F.col("line").cast("string").alias("line"))


def _files(spark: SparkSession, folder: str, streaming: bool, max_files_per_trigger: int | None,
           glob: str | None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Path and length of each file; the content is not read."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("binaryFile").schema(FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif streaming and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(folder).select("path", "length")


def file_lines(spark: SparkSession, folder: str, streaming: bool = True, max_files_per_trigger: int | None = None,
               glob: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of every file in ``folder``, unchanged: (file_name, line)."""
    return _lines(_files(spark, folder, streaming, max_files_per_trigger, glob), range_bytes)


def spool_lines(spark: SparkSession, folder: str, streaming: bool = True,
                max_files_per_trigger: int | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of finished history files, tagged with the file's base name: (value, filename).

    In-progress ``*.tmp`` copies are never opened, live-log segments are
    skipped and blank lines are kept.
    """
    files = _files(spark, folder, streaming, max_files_per_trigger, FINISHED_NAMES)
    path = F.substring_index("path", "/", -1)
    files = files.where(~path.contains(LIVE_LOG_MARK))
    return _lines(files, range_bytes).select(F.col("line").alias("value"), F.col("file_name").alias("filename"))


def live_log_lines(spark: SparkSession, folder: str, streaming: bool = True,
                   max_files_per_trigger: int | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of rolled live-log segments: (value).

    Segments are taken in arrival order, by default as many in a micro-batch as
    ``BATCH_BYTES`` hold, so that catching up on many small ones takes few
    micro-batches. The checkpoint records the last committed segment, and a
    restart resumes after it.
    """
    files = _files(spark, folder, streaming, max_files_per_trigger, f"*{LIVE_LOG_MARK}*", BATCH_BYTES)
    return _lines(files, range_bytes).select(F.col("line").alias("value"))


def union_history_and_live(spool: DataFrame, live: DataFrame) -> DataFrame:
    """Bag union of spool lines (value, filename) and live lines (value); live rows get NULL filename."""
    return spool.unionByName(live, allowMissingColumns=True).select("value", "filename")
