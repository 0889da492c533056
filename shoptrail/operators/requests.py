"""Validation of raw report-call parameters, as a DataFrame job over a log of calls.

Each call gets its validated day and ``top`` or the first reason it is refused:
``unknown_endpoint``, ``missing_date``, ``bad_date`` or ``bad_top``. Nothing in a
parameter is ever interpreted beyond these checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema

# Known endpoints, exact lower case, and the parameters each one reads.
NO_PARAMETER = ("daily", "funnel", "best_product_days", "best_category_days", "live")
OPTIONAL_DATE = ("hourly",)
DATE_AND_TOP = ("top_products", "top_categories")
TOP_ONLY = ("hot_products",)
ENDPOINTS = NO_PARAMETER + OPTIONAL_DATE + DATE_AND_TOP + TOP_ONLY

_MAX_INT = 2147483647


def valid_day_text(c: Column) -> Column:
    """True when the text is exactly 'yyyy-MM-dd' in ASCII digits naming a real date (year >= 1)."""
    shape = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    as_date = c.try_cast("date")
    return F.coalesce(
        shape & (F.substring(c, 1, 4) != F.lit("0000")) & (as_date.cast("string") == c),
        F.lit(False),
    )


def valid_top_text(c: Column) -> Column:
    """True when the text is ASCII digits with a value from 1 to 2147483647."""
    value = c.try_cast("bigint")
    return F.coalesce(c.rlike(r"^[0-9]+\z") & value.between(1, _MAX_INT), F.lit(False))


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """(request_id, endpoint, valid, reason, dt, top_n) for each report call."""
    endpoint = F.col("endpoint")
    date_param = F.col("date_param")
    top_param = F.col("top_param")
    uses_date = endpoint.isin(*OPTIONAL_DATE, *DATE_AND_TOP)
    needs_date = endpoint.isin(*DATE_AND_TOP)
    uses_top = endpoint.isin(*DATE_AND_TOP, *TOP_ONLY)
    reason = (
        F.when(~F.coalesce(endpoint.isin(*ENDPOINTS), F.lit(False)), F.lit("unknown_endpoint"))
        .when(needs_date & date_param.isNull(), F.lit("missing_date"))
        .when(uses_date & date_param.isNotNull() & ~valid_day_text(date_param), F.lit("bad_date"))
        .when(uses_top & top_param.isNotNull() & ~valid_top_text(top_param), F.lit("bad_top"))
    )
    ok = reason.isNull()
    top_n = F.when(top_param.isNull(), F.lit(schema.TOP_K)).otherwise(top_param.try_cast("bigint"))
    return requests.select(
        "request_id", "endpoint",
        ok.alias("valid"),
        reason.alias("reason"),
        F.when(ok & uses_date, date_param).alias("dt"),
        F.when(ok & uses_top, top_n).cast("int").alias("top_n"),
    )
