"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node that ``links`` (a, b: numbers) join to another; the least node names a component.

    Links are turned in rounds until each node points straight to the least one
    it can reach: first every node's larger neighbours are linked to its least
    neighbour, then its smaller ones. Only minima are gathered for a node, never
    its neighbours, so a node with very many links does no harm. Each round is
    written to the shared folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    current, before = stored(pairs.distinct(), "links"), None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = seen
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = larger.where("high <> low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        current = stored(smaller.where("high <> low").unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
