"""Raw lines to records and events, under the four reading policies of the pipeline.

* CSV scan (history files): quotes honoured, nothing trimmed, five text fields.
* Date routing (landing): plain comma split, fifth field read as epoch seconds.
* Live parser: plain split, every field stripped, ids and ``ts`` must be integers.
* Table scan (landed text): plain split, a field that is not exactly an integer is NULL.

An integer is an optional sign and ASCII digits within the signed 64-bit range;
decimals, quotes, digit separators and fullwidth digits are not integers.
All of it is built-in column expressions, so it runs the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import (
    csv_tokens,
    epoch_day_text,
    int64_or_null,
    is_blank_line,
    is_int64_text,
    split_fields,
    strip_control,
    unquote_csv_field,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"


def _computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row, however many filters and columns use it.

    Spark moves filters below a plain column and repeats its expression there at every
    use, which makes parsing many times slower; it does not move them below ``explode``.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def drop_blank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop empty lines and lines made only of space, tab, LF, VT, FF and CR.

    Other Unicode spaces, a byte-order mark or a zero-width character count as
    content. Kept lines are unchanged.
    """
    return lines.where(~is_blank_line(line_col))


def csv_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``n_fields`` and the first five CSV fields of each line (missing fields NULL).

    The line is tokenized once, and only the five fields used are unquoted, so
    everything stays in generated code.
    """
    tokens = _computed(lines.select(*keep, F.col(line_col).alias("_line")), "_tokens", csv_tokens("_line"))
    t = F.col("_tokens")
    return tokens.select(
        *keep,
        F.size(t).cast("int").alias("n_fields"),
        *[unquote_csv_field(F.get(t, i)).alias(name) for i, name in enumerate(schema.RAW_FIELDS)],
    )


def scan_event_csv(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse each line as one headerless CSV record into five text fields.

    Empty lines give no row. Quotes are removed as CSV quoting says; nothing is
    trimmed and a byte-order mark, carriage return, case and Unicode stay.
    Fields past the fifth are dropped and missing ones are NULL.
    """
    return csv_records(lines.where(F.col(line_col) != F.lit("")), line_col, keep)


def well_formed(n_fields: Column | str = "n_fields", ts: Column | str = "ts") -> Column:
    """At least five fields and a ``ts`` that is an integer once stripped of U+0000..U+0020."""
    n = F.col(n_fields) if isinstance(n_fields, str) else n_fields
    return F.coalesce(n >= 5, F.lit(False)) & is_int64_text(strip_control(ts))


def drop_malformed_rows(records: DataFrame) -> DataFrame:
    """Keep CSV records with at least five fields whose ``ts`` is an integer; check nothing else.

    Kept rows are unchanged (``ts`` keeps its blanks).
    """
    return records.where(well_formed())


def with_event_second(records: DataFrame) -> DataFrame:
    """Text records with their ``ts`` as an integer in ``_ts`` (NULL if it is none), so that filters on it parse no line again."""
    return _computed(records, "_ts", int64_or_null(strip_control("ts")))


def route_by_event_date(records: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach the event date and, for undatable lines, the reason; the line is kept unchanged.

    Trailing empty fields are removed and the line split on commas. ``dt`` is the
    UTC date of the fifth field read as epoch seconds (after stripping
    U+0000..U+0020); it is NULL when there are fewer than five fields
    (``too_few_fields``) or the field is not an integer or not an instant in years
    0001-9999 (``bad_timestamp``).
    """
    lines = records.select(*keep, F.col(line_col).alias("value"))
    split = _computed(lines, "_fields", split_fields("value"))
    dated = _computed(split, "_ts", int64_or_null(strip_control(F.get("_fields", F.lit(4)))))
    enough, dt = F.size("_fields") >= 5, epoch_day_text("_ts")
    reason = F.when(~enough, F.lit(TOO_FEW_FIELDS)).when(dt.isNull(), F.lit(BAD_TIMESTAMP))
    return dated.select(*keep, "value", F.when(enough, dt).alias("dt"), reason.alias("reason"))


def derive_event_date(records: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each line unchanged with the UTC date of its fifth field, NULL when it cannot be dated."""
    return route_by_event_date(records, line_col, keep).drop("reason")


def quarantine_bad_lines(records: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that cannot be dated, unchanged, with reason ``too_few_fields`` or ``bad_timestamp``."""
    routed = route_by_event_date(records, line_col, keep)
    return routed.where(F.col("reason").isNotNull()).drop("dt")


def parse_event_lines(records: DataFrame, on_error: str = "drop", line_col: str = "line",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from lines, as the live job reads them.

    Trailing empty fields are removed and the line split on commas; lines with
    fewer than five fields are dropped. The first five fields are stripped of
    U+0000..U+0020; ids and ``ts`` must be integers. A line failing that is
    dropped (``on_error='drop'``) or fails the job (``on_error='fail'``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', got {on_error!r}")
    split = _computed(records.select(*keep, F.col(line_col).alias("_line")), "_fields", split_fields("_line"))
    stripped = [strip_control(F.get("_fields", F.lit(i))) for i in range(5)]
    numbers = _computed(split, "_numbers", F.array(*[int64_or_null(stripped[i]) for i in (0, 1, 2, 4)]))
    user_id, product_id, category_id, ts = (F.get("_numbers", F.lit(i)) for i in range(4))
    enough = F.size("_fields") >= 5
    bad = user_id.isNull() | product_id.isNull() | category_id.isNull() | ts.isNull()
    if on_error == "drop":
        keep_row = enough & ~bad
    else:
        # CASE evaluates in order, so short lines are dropped before the check can fail.
        keep_row = (
            F.when(~enough, F.lit(False))
            .when(bad, F.raise_error(F.concat(F.lit("unparseable event line: "), F.col("_line"))).cast("boolean"))
            .otherwise(F.lit(True))
        )
    return numbers.where(keep_row).select(
        *keep,
        user_id.alias("user_id"),
        product_id.alias("product_id"),
        category_id.alias("category_id"),
        stripped[3].alias("behavior"),
        ts.alias("ts"),
    )


def parse_landed_text(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Typed events from landed text as a schema-on-read table scan gives them.

    The line is split on every comma with no quoting and no trimming. Ids and
    ``ts`` are the field when it is exactly an integer, else NULL; ``behavior``
    is the fourth field unchanged; missing fields are NULL.
    """
    fields = F.split(F.col(value_col), ",", -1)
    return lines.select(
        int64_or_null(F.get(fields, 0)).alias("user_id"),
        int64_or_null(F.get(fields, 1)).alias("product_id"),
        int64_or_null(F.get(fields, 2)).alias("category_id"),
        F.get(fields, 3).alias("behavior"),
        int64_or_null(F.get(fields, 4)).alias("ts"),
        *keep,
    )
