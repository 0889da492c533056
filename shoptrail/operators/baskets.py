"""What is bought together: for each product, the products most often in the same basket.

A basket holds the distinct products that one user bought on one landed day.
Two measures keep very large baskets, such as a reseller's, from making all of
their pairs in one task:

* A product that is in one basket only is in each of its pairs once. So it is
  ranked by id alone, and only the least ids of a basket can matter: no pairs are
  made with it. That settles most of what is in a very large basket.
* The other products of a basket are dealt to parts of about a thousand, and each
  combination of two parts is a key of its own in the join that makes the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators.params import require_positive

BASKET = ["dt", "user_id"]
PART_PRODUCTS = 1000


def baskets(ev: DataFrame) -> DataFrame:
    """``dt, user_id, product_id`` for each product in a basket, once."""
    bought = ev.where((F.col("behavior") == F.lit("buy")) & F.col("dt").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return bought.select(*BASKET, "product_id").distinct()


def _counted_pairs(items: DataFrame, part_products: int) -> DataFrame:
    """``product_id, companion_id, baskets`` for all pairs of products within a basket, both ways round."""
    large = items.groupBy(*BASKET).agg(F.count("*").alias("held")).where(F.col("held") > part_products).select(
        *BASKET, F.ceil(F.col("held") / part_products).cast("int").alias("parts"))
    dealt = items.join(large, BASKET, "left").select(*BASKET, "product_id", F.coalesce("parts", F.lit(1)).alias("parts")).withColumn(
        "part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select(*BASKET, F.col("part").alias("left_part"), every_part.alias("right_part"), F.col("product_id").alias("low"))
    right = dealt.select(*BASKET, every_part.alias("left_part"), F.col("part").alias("right_part"), F.col("product_id").alias("high"))
    pairs = left.join(right, [*BASKET, "left_part", "right_part"]).where("low < high").groupBy("low", "high").agg(F.count("*").alias("baskets"))
    either_way = F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
                         F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")))
    return pairs.select(F.inline(either_way), "baskets")


def _least_ids(items: DataFrame, k: int) -> DataFrame:
    """The ``k`` least product ids of each basket, as companions."""
    order = Window.partitionBy(*BASKET).orderBy("product_id")
    return items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select(
        *BASKET, F.col("product_id").alias("companion_id"))


def products_bought_together(ev: DataFrame, k: int = schema.TOP_K, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Each product's ``k`` most frequent companions: product_id, companion_id, baskets, companion_rank.

    Companions are ranked by the number of baskets that hold both, then by id.
    A product never bought together with another has no row.
    """
    k = require_positive(k, "k")
    items = baskets(ev)
    products = items.groupBy("product_id").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in BASKET])
    once = products.where("n = 1").select(*BASKET, "product_id")
    often = items.join(products.where("n > 1").select("product_id"), "product_id", "left_semi")

    with_one = often.join(_least_ids(once, k), BASKET).unionByName(
        once.join(_least_ids(items, k + 1), BASKET).where("product_id <> companion_id"))
    companions = _counted_pairs(often, part_products).unionByName(
        with_one.select("product_id", "companion_id", F.lit(1).cast("long").alias("baskets")))
    order = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_id")
    return companions.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= k)
