"""Row-count reconciliation along the ingestion path, to reveal loss or duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import is_blank_line

LIVE_LOG_MARK = "user_behavior.log"


def published_line(file_name: str = "file_name", line: str = "line"):
    """True for a raw line that ingestion publishes.

    Live-log segments publish every line; spool files (not ``*.tmp``, not live
    log) publish their non-blank lines; in-progress ``*.tmp`` files nothing.
    """
    name = F.col(file_name)
    live = name.contains(LIVE_LOG_MARK)
    spool = ~name.endswith(".tmp") & ~live
    return live | (spool & ~is_blank_line(line))


def reconcile_counts(lines: DataFrame, topic: DataFrame, landed: DataFrame) -> DataFrame:
    """(stage, n, diff_from_source) for the stages 'source', 'topic' and 'table'.

    Each stage is one global count with partial aggregation; the three one-row
    results are unioned and compared with a window over those three rows.
    """
    stages = (
        lines.agg(F.count_if(published_line()).alias("n")).select(F.lit("source").alias("stage"), "n")
        .unionByName(topic.agg(F.count(F.lit(1)).alias("n")).select(F.lit("topic").alias("stage"), "n"))
        .unionByName(landed.agg(F.count(F.lit(1)).alias("n")).select(F.lit("table").alias("stage"), "n"))
    )
    source = F.max(F.when(F.col("stage") == "source", F.col("n"))).over(Window.partitionBy())
    return stages.select("stage", "n", (F.col("n") - source).alias("diff_from_source"))
