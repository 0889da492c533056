"""Headerless CSV event files: writing records and reading them back.

Lines are built and parsed with column expressions rather than the CSV data
source, so the quoting rule is exact: a field holding a comma, double quote, CR
or LF is quoted with inner quotes doubled, every other field is written as it
is (blanks, Unicode and a leading byte-order mark included). Files are read with
LF as the only line separator, so a carriage return stays inside its field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import csv_tokens, epoch_hour_start, int64_or_null, strip_control, unquote_csv_field
from shoptrail.sources.files import file_lines

_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(c: Column) -> Column:
    """One field as CSV text (NULL is written as an empty field)."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(columns: list[str]) -> Column:
    """The columns joined as one headerless CSV line."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


def write_event_csv(records: DataFrame, path: str, by_hour: bool = False, partitions: int | None = None) -> None:
    """Write five-field event records to ``path`` as headerless CSV files.

    With ``by_hour`` the records are range-partitioned on the hour of their
    ``ts`` and sorted within each file, so reading the part files in name order
    gives ascending hours. The range key also carries a row hash, so a single
    hot hour is split over several files instead of landing in one task.
    """
    cols = list(schema.RAW_FIELDS)
    out = records.select(*cols)
    if by_hour:
        hour = epoch_hour_start(int64_or_null(strip_control("ts")))
        out = out.withColumn("_hour", hour).withColumn("_spread", F.xxhash64(*cols))
        keys = ("_hour", "_spread")
        out = out.repartitionByRange(partitions, *keys) if partitions else out.repartitionByRange(*keys)
        out = out.sortWithinPartitions(*keys)
    out.select(csv_line(cols).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV event files back as five text columns (quotes removed, nothing trimmed).

    Records are one per line, as event records always are (they come from
    single lines). A quoted field holding a line feed would be written
    correctly but is not reassembled here; such files need a whole-file reader.
    """
    lines = file_lines(spark, path, streaming=False)
    tokens = lines.where(F.col("line") != F.lit("")).select(csv_tokens("line").alias("_tokens"))
    return tokens.select(
        *[unquote_csv_field(F.get(F.col("_tokens"), i)).alias(name) for i, name in enumerate(schema.RAW_FIELDS)]
    )
