"""Column expressions shared by the batch and streaming jobs.

All of them are Spark built-ins composed in Python, so they stay inside
whole-stage code generation and never evaluate Python per row.
"""

from shoptrail.functions.text import (
    CONTROL_AND_SPACE,
    csv_fields,
    csv_tokens,
    int64_or_null,
    is_blank_line,
    is_int64_text,
    split_fields,
    strip_control,
    unquote_csv_field,
)
from shoptrail.functions.time import (
    MAX_EPOCH_SECOND,
    MIN_EPOCH_SECOND,
    epoch_day_text,
    epoch_hour_label,
    epoch_hour_of_day,
    epoch_hour_start,
    epoch_second_label,
    in_calendar_range,
    to_utc_timestamp_seconds,
    utc_text_epoch,
)
from shoptrail.functions.numeric import half_even_quotient, half_up_ratio

__all__ = [
    "CONTROL_AND_SPACE",
    "MAX_EPOCH_SECOND",
    "MIN_EPOCH_SECOND",
    "csv_fields",
    "csv_tokens",
    "epoch_day_text",
    "epoch_hour_label",
    "epoch_hour_of_day",
    "epoch_hour_start",
    "epoch_second_label",
    "half_even_quotient",
    "half_up_ratio",
    "in_calendar_range",
    "int64_or_null",
    "is_blank_line",
    "is_int64_text",
    "split_fields",
    "strip_control",
    "to_utc_timestamp_seconds",
    "unquote_csv_field",
    "utc_text_epoch",
]
