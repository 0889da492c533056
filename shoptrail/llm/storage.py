"""Tables that an operator writes on its way, so that a lost executor never repeats the steps before."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new shared folder and return it as read from there."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
