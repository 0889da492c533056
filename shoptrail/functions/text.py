"""Text handling for raw event lines: trimming, integer checks and field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the live parser and the landing
# router strip from both ends of a field before reading it.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A whole-text integer: optional sign, then ASCII digits only. ``\z`` rather than
# ``$`` so that a trailing line break is not silently accepted.
_INT_TEXT = r"^[+-]?[0-9]+\z"

# Blank means only space, tab, LF, VT, FF and CR (or nothing at all).
_HAS_CONTENT = r"[^ \t\n\x0B\f\r]"

# One CSV field per match, applied to the line with a comma put in front, so
# that every match starts with its comma and none is empty (after an empty
# match a regex engine steps over the next character, which would swallow a
# separator). A field that opens with a double quote runs to the closing quote
# (a doubled quote stands for one quote, an unclosed quote runs to the end of
# the line) and any text after the closing quote is kept literally up to the
# next comma; other fields run to the next comma and keep their quotes.
# Possessive quantifiers keep the engine from recursing on long junk fields.
_CSV_FIELD = r'(?s),("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends (``trim`` alone keeps tabs)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_int64_text(c: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within the signed 64-bit range.

    NULL input gives false, so the result can be used directly in a filter.
    """
    return F.coalesce(int64_or_null(c).isNotNull(), F.lit(False))


def int64_or_null(c: Column | str) -> Column:
    """The text as BIGINT when ``is_int64_text`` holds, else NULL (never an error)."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def is_blank_line(c: Column | str) -> Column:
    """True for an empty line or one made only of space, tab, LF, VT, FF and CR."""
    return ~_col(c).rlike(_HAS_CONTENT)


def split_fields(c: Column | str) -> Column:
    """Split a line on commas after removing trailing empty fields.

    This is the plain (quote-blind) split of the live parser and the landing
    router: ``'1,2,3,pv,'`` has four fields, ``'a,,b'`` three.
    """
    return F.split(F.regexp_replace(_col(c), r",+\z", ""), ",", -1)


def csv_tokens(c: Column | str) -> Column:
    """The raw CSV fields of a line, quotes still in place (an empty line gives an empty array)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_CSV_FIELD), 1)
    return F.when(_col(c) == F.lit(""), F.array().cast("array<string>")).otherwise(raw)


def unquote_csv_field(f: Column) -> Column:
    """Remove CSV quoting from one raw field: the quoted part unescaped, then any text after it."""
    inner = F.regexp_replace(F.regexp_extract(f, _QUOTED_PARTS, 1), '""', '"')
    rest = F.regexp_extract(f, _QUOTED_PARTS, 2)
    return F.when(f.startswith('"'), F.concat(inner, rest)).otherwise(f)


def csv_fields(c: Column | str) -> Column:
    """Parse one line as a CSV record into an array of unquoted, untrimmed fields.

    Comma separator; a field opening with a double quote runs to its closing
    quote with doubled quotes unescaped; other quotes are literal. An empty line
    gives an empty array. Jobs that need only a few fields should unquote them
    one by one with ``unquote_csv_field``, which stays in generated code, while
    this whole-array form runs as an interpreted higher-order function.
    """
    return F.transform(csv_tokens(c), unquote_csv_field)
