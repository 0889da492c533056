"""Day-partitioned tables: the landed event table and the five marts.

Tables are registered in the session catalog over a folder (``LOCATION``) and
written by path, then their partition list is synchronised with the folders.
Three write modes exist, because they differ on days missing from the new rows:

* ``overwrite_table``: everything is replaced; days absent from the rows vanish.
* ``overwrite_present_days``: only days present in the rows are replaced
  (dynamic partition overwrite); other days survive.
* ``overwrite_day``: exactly one named day is replaced, and an empty result
  clears it (a static partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.params import require_day

_NON_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _ddl(df: DataFrame, partition_col: str) -> str:
    cols = [f for f in df.schema.fields if f.name != partition_col] + [df.schema[partition_col]]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)


def create_table(spark: SparkSession, name: str, like: DataFrame, location: str,
                 fmt: str = "orc", partition_col: str = "dt") -> None:
    """Create a day-partitioned catalog table over ``location`` unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(like, partition_col)}) USING {fmt} "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Make the catalog's partition list match the day folders (adds new, drops removed)."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def _ordered(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return df.select(*spark.table(name).columns)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                    fmt: str = "orc", partition_col: str = "dt") -> None:
    """Create the table if absent and replace all of its rows with ``df``, partitioned by day."""
    create_table(spark, name, df, location, fmt, partition_col)
    (_ordered(df, spark, name).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).format(fmt).save(location))
    sync_partitions(spark, name)


def overwrite_present_days(spark: SparkSession, df: DataFrame, name: str, location: str,
                           fmt: str = "orc", partition_col: str = "dt") -> None:
    """Replace only the day partitions that occur in ``df``; every other day survives."""
    create_table(spark, name, df, location, fmt, partition_col)
    (_ordered(df, spark, name).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(location))
    sync_partitions(spark, name)


def overwrite_day(spark: SparkSession, df: DataFrame, name: str, location: str, day: str,
                  fmt: str = "orc", partition_col: str = "dt") -> None:
    """Replace exactly partition ``day``, clearing it when ``df`` has no row for it.

    Rows of ``df`` on other days are ignored, so no other partition can change.
    """
    overwrite_partition(spark, df, name, location, require_day(day, "day"), fmt, partition_col)


def overwrite_partition(spark: SparkSession, df: DataFrame, name: str, location: str, day: str,
                        fmt: str = "orc", partition_col: str = "dt") -> None:
    """``overwrite_day`` for a partition value that the data holds, calendar day or not."""
    create_table(spark, name, df, location, fmt, partition_col)
    cols = [c for c in spark.table(name).columns if c != partition_col]
    rows = df.where(F.col(partition_col) == F.lit(day)).select(*cols)
    rows.write.mode("overwrite").format(fmt).save(f"{location.rstrip('/')}/{partition_col}={day}")
    sync_partitions(spark, name)


def land_event_table(events: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append typed landed events under ``dt=<day>`` folders of ``root``.

    Rows without a day go to the non-date folder, which partition listings skip.
    """
    events.write.mode("append").partitionBy("dt").format(fmt).save(root)


def register_event_table(spark: SparkSession, name: str, root: str, like: DataFrame, fmt: str = "parquet") -> None:
    """Register a day-partitioned event table over the landing root (schema on read, ``dt`` as text)."""
    create_table(spark, name, like, root, fmt, "dt")


def recover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register newly landed day folders with the table and list its days (dt), repeatably.

    The non-date folder is not listed. The listing is one row per day.
    """
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    parts = spark.sql(f"SHOW PARTITIONS {name}")
    day = F.regexp_extract(F.col("partition"), r"^dt=(.*)$", 1)
    return parts.select(day.alias("dt")).where(F.col("dt") != F.lit(_NON_DATE_PARTITION))
