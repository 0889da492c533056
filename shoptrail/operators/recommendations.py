"""Products that each user is likely to want next, learned from users with similar histories.

Two users meet in a group if their histories have the same least product under a hash
function, which happens as often as the histories overlap (MinHash). A further group is
that of the user's most widely known product, so that short histories meet others too.
What the users of a group had is counted once for all of them, so the work grows with the
number of products in histories, not with pairs of users or of products.

A product's score is the mean share of the groups' other users who had it. Products of
the user's own history that they have not bought get ``return_weight`` on top: raise it
where people come back to what they looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import utc_text_epoch
from shoptrail.operators.params import require_day, require_positive
from shoptrail.session import fresh_folder

#: Users added to a group's size, so that a handful of like-minded users proves little.
DAMPING = 10
#: Members of a group, about, that are given its favourites together.
MEMBERS_PER_PART = 10_000


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared folder and read back, so that its uses don't compute it again."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def histories(ev: DataFrame, before: int) -> DataFrame:
    """``user_id, product_id, bought`` for each product a user had to do with before an epoch second."""
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("behavior").isin(*schema.BEHAVIORS)
    return ev.where(known & (F.col("ts") >= schema.SPAN_START) & (F.col("ts") < before) & (F.col("ts") <= schema.SPAN_END)).groupBy(
        "user_id", "product_id").agg(F.bool_or(F.col("behavior") == "buy").alias("bought"))


def _memberships(history: DataFrame, audience: DataFrame, hashes: int) -> DataFrame:
    """``user_id, group, groups``: the groups of each user, named for the product their users share, and their number."""
    least = [F.min_by("product_id", F.xxhash64("product_id", F.lit(i))) for i in range(hashes)]
    widest = F.max_by("product_id", F.struct("users", "product_id"))
    # Rows are far smaller than half-made groups, so they are brought together by user first.
    by_user = history.join(audience, "product_id").select("user_id", "product_id", "users").repartition("user_id")
    users = by_user.groupBy("user_id").agg(F.array_distinct(F.array(widest, *least)).alias("keys"))
    return users.select("user_id", F.explode("keys").alias("group"), F.size("keys").alias("groups"))


def _meeting(members: DataFrame) -> DataFrame:
    """``members`` of groups with other users in them, with ``others``: their number and ``DAMPING``."""
    sizes = members.groupBy("group").agg((F.count("*") - 1 + DAMPING).alias("others")).where(F.col("others") > DAMPING)
    return members.join(sizes, "group")


def _favourites(history: DataFrame, meeting: DataFrame, length: int) -> DataFrame:
    """``group, others, products``: what most users of each group had, as a list of ``product_id, n``."""
    had = meeting.join(history, "user_id").groupBy("group", "others", "product_id").agg(F.count("*").alias("n"))
    order = Window.partitionBy("group").orderBy(F.desc("n"), "product_id")
    most = had.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
    return most.groupBy("group", "others").agg(F.collect_list(F.struct("product_id", "n")).alias("products"))


def dealt_members(meeting: DataFrame, members_per_part: int) -> DataFrame:
    """``meeting`` with the ``part`` of its group that each member belongs to.

    Half of all users can be in one group, so no task should serve all of its members.
    """
    return meeting.withColumn("part", F.pmod(F.xxhash64("user_id"), _parts(members_per_part)))


def _parts(members_per_part: int) -> Column:
    return F.ceil(F.col("others") / members_per_part)


def offers(meeting: DataFrame, favourites: DataFrame, members_per_part: int = MEMBERS_PER_PART) -> DataFrame:
    """``user_id, groups, others, products``: the favourites of each group of a user."""
    last = _parts(members_per_part) - 1
    copies = favourites.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    dealt = dealt_members(meeting, members_per_part).drop("others")
    return dealt.join(copies, ["group", "part"]).select("user_id", "groups", "others", "products")


def _widely_known(history: DataFrame, picked: DataFrame, audience: DataFrame, k: int) -> DataFrame:
    """The most widely known products for users with fewer than ``k`` picks, ranked after these.

    A user's first ``k + n`` such products hold enough new ones if ``n`` are ruled out:
    the picks and what the user has bought.
    """
    short = picked.groupBy("user_id").agg(F.count("product_id").alias("picks")).where(F.col("picks") < k)
    ruled_out = _stored(picked.where(F.col("product_id").isNotNull()).select("user_id", "product_id").unionByName(
        history.where("bought").select("user_id", "product_id")).join(short, "user_id"), "ruled-out-products")
    looked_at = ruled_out.groupBy("user_id", "picks").agg((F.count("*") + k).alias("looked_at"))
    longest = looked_at.agg(F.max("looked_at")).first()[0] or 0
    by_audience = Window.orderBy(F.desc("users"), "product_id")
    known = audience.orderBy(F.desc("users"), "product_id").limit(longest).select("product_id", F.row_number().over(by_audience).alias("place"))
    places = looked_at.select("user_id", "picks", F.explode(F.sequence(F.lit(1), F.col("looked_at").cast("int"))).alias("place")).join(known, "place")
    new = places.join(ruled_out.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    rank = F.col("picks") + F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return new.select("user_id", rank.cast("int").alias("product_rank"), "product_id").where(F.col("product_rank") <= k)


def recommend_products(ev: DataFrame, day: str = "2017-12-02", k: int = schema.TOP_K, hashes: int = 6,
                       return_weight: float = 0.01) -> DataFrame:
    """``user_id, product_rank, product_id``: the ``k`` best products for each user with events before ``day`` (UTC).

    Products that the user has bought are left out. A user has fewer than ``k`` rows only
    if fewer products are left.
    """
    k = require_positive(k, "k")
    history = _stored(histories(ev, utc_text_epoch(f"{require_day(day, 'day')} 00:00:00")), "histories")
    audience = history.groupBy("product_id").agg(F.count("*").alias("users"))
    members = _stored(_memberships(history, audience, require_positive(hashes, "hashes")), "taste-groups")

    meeting = _meeting(members)
    found = offers(meeting, _favourites(history, meeting, 3 * k))
    own = history.select("user_id", F.array(F.struct("product_id", F.lit(0).cast("bigint").alias("n"))).alias("products"), "bought")
    # All about a user is brought together once, for the scores and for their order.
    known = found.unionByName(own, allowMissingColumns=True).repartition("user_id").select("*", F.inline("products"))
    # The user's own part in a group's figures tells nothing about others.
    total = lambda n: F.coalesce(F.sum(n / F.col("others") / F.col("groups")), F.lit(0.0))
    own_part = F.when(F.count("bought") > 0, F.lit(float(return_weight)) - total(F.lit(1))).otherwise(0.0)
    scored = known.groupBy("user_id", "product_id").agg(
        F.round(total(F.col("n")) + own_part, 9).alias("score"), F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought"))

    order = Window.partitionBy("user_id").orderBy("bought", F.desc("score"), "product_id")
    best = _stored(scored.withColumn("product_rank", F.row_number().over(order)).where(F.col("product_rank") <= k).select(
        "user_id", "product_rank", F.when(~F.col("bought"), F.col("product_id")).alias("product_id")), "best-products")
    return best.where(F.col("product_id").isNotNull()).unionByName(_widely_known(history, best, audience, k))
