"""Schemas and fixed values of the event data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The analysed period, inclusive: 2017-11-25 00:00:00 to 2017-12-02 23:59:59 UTC.
SPAN_START = 1511568000
SPAN_END = 1512259199

# Behaviour codes by convention: view, purchase, add to cart, favourite.
BEHAVIORS = ("pv", "buy", "cart", "fav")

# Default day for one-day jobs and reports.
DEFAULT_DAY = "2017-11-28"

# Default number of rows kept per day by the ranking marts.
TOP_K = 10

EVENT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LANDED_EVENT = T.StructType(EVENT.fields + [
    T.StructField("dt", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

RAW_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORD = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

REPORT_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("date_param", T.StringType()),
    T.StructField("top_param", T.StringType()),
])

RAW_FIELDS = ("user_id", "product_id", "category_id", "behavior", "ts")
