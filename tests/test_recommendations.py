"""Recommendations, on made-up histories and on the stored events."""

from collections import Counter

from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators.recommendations import dealt_members, histories, offers, recommend_products
from shoptrail.sources import tables

DAY = 1512172800  # 2017-12-02
EVENT = "user_id long, product_id long, behavior string, ts long"


def _events(spark, rows):
    return spark.createDataFrame([(u, p, b, schema.SPAN_START) for u, p, b in rows], EVENT)


def _lists(df):
    """The products of each user in rank order; ranks have no gaps and no product is there twice."""
    found = {}
    for r in df.orderBy("user_id", "product_rank").collect():
        found.setdefault(r.user_id, []).append(r.product_id)
        assert r.product_rank == len(found[r.user_id])
    assert all(len(set(p)) == len(p) for p in found.values())
    return found


def test_like_minded_users_come_first(spark):
    # Users 0 to 19 share products 1 to 6, users 20 to 39 products 11 to 16; each lacks one of them.
    rows = [(u, (1 if u < 20 else 11) + p, "pv") for u in range(40) for p in range(6) if p != u % 6]
    got = _lists(recommend_products(_events(spark, rows), k=6))
    assert all(set(p) == set(range(1, 7) if u < 20 else range(11, 17)) for u, p in got.items()) and len(got) == 40


def test_bought_products_are_left_out_and_lists_filled(spark):
    rows = [(1, p, "buy") for p in range(1, 31)] + [(2, p, "pv") for p in range(25, 36)] + [(3, 99, "cart")]
    ignored = [(None, 1, "pv"), (4, None, "pv"), (5, 1, "PV"), (6, 1, None)]
    late = spark.createDataFrame([(7, 1, "pv", DAY), (1, 77, "pv", DAY), (8, 1, "pv", None)], EVENT)
    got = _lists(recommend_products(_events(spark, rows + ignored).unionByName(late)))
    assert set(got) == {1, 2, 3} and set(got[1]) == {31, 32, 33, 34, 35, 99}
    assert len(got[2]) == len(got[3]) == 10 and got[3][:7] == [99, 25, 26, 27, 28, 29, 30]


def test_no_history(spark):
    assert recommend_products(_events(spark, [(None, 1, "pv")])).count() == 0
    assert _lists(recommend_products(_events(spark, [(1, 1, "buy")]))) == {}


def test_hits_and_separate_groups(spark, sf001):
    """On the next day users meet what they were offered about as often as the best-known products, and groups stay apart."""
    ev = tables.landed_events(spark, sf001).select("user_id", "product_id", "behavior", "ts")
    known = histories(ev, DAY).collect()
    judged = {(r.user_id, r.product_id) for r in ev.where(F.col("ts").between(DAY, schema.SPAN_END) & F.col("behavior").isin(*schema.BEHAVIORS)).collect()}
    best_known = [p for p, _ in sorted(Counter(r.product_id for r in known).items(), key=lambda x: (-x[1], x[0]))[:10]]
    users, bought = {r.user_id for r in known}, {(r.user_id, r.product_id) for r in known if r.bought}

    mirrored = ev.withColumns({c: -F.col(c) - 1 for c in ("user_id", "product_id")})
    both = _lists(recommend_products(ev.unionByName(mirrored)))
    rows = [(u, p) for u, products in both.items() for p in products]
    assert len(rows) == 20 * len(users) and not bought & set(rows)
    assert sum((u < 0) != (p < 0) for u, p in rows) < 0.05 * len(rows)
    assert sum(r in judged for r in rows) >= 0.9 * sum((u, p) in judged for u in users for p in best_known)


def test_a_large_group_is_dealt_over_parts(spark):
    """Everyone is in one group: no part of the join holds all of its members, and none of them is lost."""
    members = spark.range(1000).select(F.col("id").alias("user_id"), F.lit(5).alias("group"), F.lit(1).alias("groups"), F.lit(1009).alias("others"))
    liked = spark.createDataFrame([(5, 1009, [(7, 900), (8, 30)])], "group int, others int, products array<struct<product_id: long, n: long>>")
    assert sorted(r.user_id for r in offers(members, liked, members_per_part=100).collect()) == list(range(1000))
    parts = Counter(r.part for r in dealt_members(members, 100).collect())
    assert len(parts) == 11 and max(parts.values()) < 200
