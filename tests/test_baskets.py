"""What is bought together, on small made-up baskets and one very large one."""

from pyspark.sql import functions as F

from shoptrail.operators.baskets import products_bought_together

EVENT = "dt string, user_id long, product_id long, behavior string"


def _rows(df):
    return sorted((r.product_id, r.companion_rank, r.companion_id, r.baskets) for r in df.collect())


def _events(spark, baskets):
    return spark.createDataFrame([(f"2017-11-{25 + day}", user, p, "buy") for (day, user), held in baskets.items() for p in held], EVENT)


BASKETS = {(0, 1): [1, 2, 3, 3], (1, 1): [1, 2], (0, 2): [2, 3, 9], (0, 3): [5], (1, 2): [1, 3, 7, 8]}


def test_hand_worked_baskets(spark):
    ignored = spark.createDataFrame([("2017-11-25", 1, 5, "pv"), ("2017-11-25", None, 1, "buy"), (None, 1, 5, "buy"), ("2017-11-25", 1, None, "buy")], EVENT)
    got = _rows(products_bought_together(_events(spark, BASKETS).unionByName(ignored), k=2))
    assert got == [(1, 1, 2, 2), (1, 2, 3, 2), (2, 1, 1, 2), (2, 2, 3, 2), (3, 1, 1, 2), (3, 2, 2, 2),
                   (7, 1, 1, 1), (7, 2, 3, 1), (8, 1, 1, 1), (8, 2, 3, 1), (9, 1, 2, 1), (9, 2, 3, 1)]


def test_parts_of_large_baskets_change_nothing(spark):
    baskets = {(day, user): range(user, 60, user + day + 1) for day in range(4) for user in range(1, 6)}
    ev = _events(spark, baskets)
    assert _rows(products_bought_together(ev, part_products=3)) == _rows(products_bought_together(ev))


def test_a_basket_of_fifty_thousand_products(spark):
    ev = spark.range(50_000).select(F.lit("2017-11-25").alias("dt"), F.lit(1).cast("long").alias("user_id"), F.col("id").alias("product_id"),
                                    F.lit("buy").alias("behavior"))
    got = products_bought_together(ev.unionByName(_events(spark, {(1, 2): range(0, 50_000, 25)})))
    assert got.count() == 500_000
    assert _rows(got.where("product_id = 50 and companion_rank < 4")) == [(50, 1, 0, 2), (50, 2, 25, 2), (50, 3, 75, 2)]
    assert _rows(got.where("product_id = 3 and companion_rank > 8")) == [(3, 9, 9, 1), (3, 10, 10, 1)]
