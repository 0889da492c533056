"""Hour-stratified random sampling without replacement, with exact per-hour sizes.

1. ``hour_quotas``: each non-empty UTC hour gets
   ``1 + round_half_even(max(T - H, 0) * n / N)`` rows (n rows in the hour,
   N in all, H non-empty hours, T the target).
2. ``balance_quotas``: the gap ``g = T - sum(quota)`` is closed one row per
   hour: hours with spare rows gain one when g > 0, hours above one lose one
   when g < 0, chosen by a seeded shuffle.
3. ``draw_sample``: each hour keeps exactly ``min(quota, n)`` of its rows,
   uniformly, fixed by the seed whatever the partitioning.

The drawing step gives every row a seeded hash key u in [0, 1) and keeps the
rows of smallest u per hour. Ranking a whole hour would put it in one task, so
it follows the ScaSRS scheme (Meng, "Scalable Simple Random Sampling and
Stratified Sampling", ICML 2013): rows below a low threshold are accepted
outright, rows above a high one rejected, and only the thin band between them
(a few times sqrt(quota) rows) is ranked per hour. An hour whose band misses
the quota (probability below 1e-5) is ranked in full, so the result is always
exact.

The quota tables hold one row per non-empty hour, bounded by the time span and
not by the data size, which is what allows broadcasting them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import epoch_hour_start, half_even_quotient, half_up_ratio, in_calendar_range
from shoptrail.operators.params import require_positive

DEFAULT_TARGET = 1_000_000
DEFAULT_SEED = 42
# Chance that the accept/reject thresholds miss an hour's quota; such hours
# are ranked in full.
_MISS_PROBABILITY = 1e-5


def hour_counts(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows per absolute UTC hour of ``ts`` (rows whose ``ts`` is not a date are skipped): (hour_start, n)."""
    return (
        ev.where(in_calendar_range(ts_col))
        .groupBy(epoch_hour_start(ts_col).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hour_quotas(counts: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Proportional quota per non-empty hour: (hour_start, n, quota), at least 1 each.

    Uses exact half-to-even rounding of ``max(T - H, 0) * n / N``; when T < H
    every quota is 1.
    """
    target = require_positive(target, "target")
    whole = Window.partitionBy()  # one row per hour: bounded by the time span
    spare = F.greatest(F.lit(target) - F.count(F.lit(1)).over(whole), F.lit(0))
    total = F.sum("n").over(whole)
    return counts.select(
        "hour_start", "n",
        (F.lit(1) + half_even_quotient(spare.cast("decimal(38,0)") * F.col("n"), total)).cast("bigint").alias("quota"),
    )


def balance_quotas(quotas: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED) -> DataFrame:
    """Move single rows so that the quotas sum to the target: (hour_start, n, quota).

    Each quota changes by at most one, all in the direction of the gap, and
    never drops below 1; when too few hours qualify, all of them change.
    """
    target = require_positive(target, "target")
    gap = F.lit(target) - F.sum("quota").over(Window.partitionBy())
    with_gap = quotas.withColumn("_gap", gap)
    eligible = (
        F.when(F.col("_gap") > 0, F.col("quota") < F.col("n"))
        .when(F.col("_gap") < 0, F.col("quota") > 1)
        .otherwise(F.lit(False))
    )
    shuffle = Window.partitionBy("_eligible").orderBy(F.xxhash64(F.lit(seed), "hour_start"), "hour_start")
    ranked = with_gap.withColumn("_eligible", eligible).withColumn("_pick", F.row_number().over(shuffle))
    moved = F.col("_eligible") & (F.col("_pick") <= F.abs(F.col("_gap")))
    return ranked.select(
        "hour_start", "n",
        F.when(moved, F.col("quota") + F.signum(F.col("_gap")).cast("bigint")).otherwise(F.col("quota"))
        .cast("bigint").alias("quota"),
    )


def quota_plan(counts: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per hour: hour_start, n, base_quota, quota (balanced); computed once.

    The drawing step, the report and the per-hour listing all read this small
    table, so its lineage (a pass over the rows and two windows) is cut with a
    reliable checkpoint in the session's checkpoint folder.
    """
    base = hour_quotas(counts, target)
    balanced = balance_quotas(base, target, seed)
    plan = base.withColumnRenamed("quota", "base_quota").join(balanced.select("hour_start", "quota"), "hour_start")
    return plan.checkpoint(eager=True)


_COPIES_AT_ONCE = 50_000


def _uniform_key(columns: list[str], seed: int):
    """Seeded pseudo-random u in [0, 1) from the row's content and its copy number."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """The same rows with ``_copy``, which numbers identical ones, so that each is drawn on its own."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Numbered a run at a time, so that no array is as long as a very common event has copies.
    before = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(_COPIES_AT_ONCE).cast("long")))
    runs = counted.withColumn("_before", before)
    last = F.least(F.col("_before") + _COPIES_AT_ONCE, "_copies")
    return runs.select(*rows.columns, F.explode(F.sequence(F.col("_before") + 1, last)).alias("_copy"))


def _thresholds(quotas: DataFrame) -> DataFrame:
    """Per hour: k = min(quota, n) and the accept (lo) and reject (hi) bounds on u."""
    ln = math.log(_MISS_PROBABILITY)
    n = F.col("n").cast("double")
    k = F.least(F.col("quota"), F.col("n"))
    p = k.cast("double") / n
    g1 = F.lit(-ln) / n
    g2 = F.lit(-2.0 * ln / 3.0) / n
    hi = F.least(F.lit(1.0), p + g1 + F.sqrt(g1 * g1 + F.lit(2.0) * g1 * p))
    lo = F.greatest(F.lit(0.0), p + g2 - F.sqrt(g2 * g2 + F.lit(3.0) * g2 * p))
    everything = k >= F.col("n")
    return quotas.select(
        "hour_start",
        k.alias("_k"),
        F.when(everything, F.lit(2.0)).otherwise(lo).alias("_lo"),
        F.when(everything, F.lit(2.0)).otherwise(hi).alias("_hi"),
    )


def draw_sample(rows: DataFrame, quotas: DataFrame, seed: int = DEFAULT_SEED, ts_col: str = "ts") -> DataFrame:
    """Exactly ``min(quota, n)`` rows of each hour, uniformly without replacement; rows unchanged.

    ``rows`` must hold the rows the quotas were counted from (non-NULL ``ts``).
    Which rows is fixed by the seed and the rows' content, not by partitioning;
    copies of a row are drawn independently of each other.

    One pass keeps the candidates (u below the hour's high bound), about the
    sample size plus a thin band, and checkpoints them; per-hour counts of the
    candidates decide each hour's path:

    * usual: all rows below the low bound are taken, and the band between the
      bounds is ranked to fill the rest of the quota;
    * too many below the low bound: those candidates are ranked;
    * too few candidates: the hour's full rows are ranked. This reads the input
      again, so it is only planned if an hour needs it.
    """
    cols = rows.columns
    limits = _thresholds(quotas)
    keyed = (
        _numbered_copies(rows.where(in_calendar_range(ts_col)))
        .withColumn("_u", _uniform_key([*cols, "_copy"], seed))
        .withColumn("hour_start", epoch_hour_start(ts_col))
        .join(F.broadcast(limits), "hour_start")
    )
    candidates = keyed.where(F.col("_u") < F.col("_hi")).checkpoint(eager=True)
    counts = candidates.groupBy("hour_start").agg(
        F.count_if(F.col("_u") < F.col("_lo")).alias("_accepted"), F.count(F.lit(1)).alias("_below_hi"))
    plan = limits.join(counts, "hour_start", "left").select(
        "hour_start", "_k",
        F.coalesce("_accepted", F.lit(0)).alias("_accepted"),
        F.coalesce("_below_hi", F.lit(0)).alias("_below_hi"),
    ).withColumn(
        "_path",
        F.when(F.col("_below_hi") < F.col("_k"), F.lit("full"))
        .when(F.col("_accepted") > F.col("_k"), F.lit("over"))
        .otherwise(F.lit("usual")),
    ).checkpoint(eager=True)
    routed = candidates.drop("_k").join(F.broadcast(plan), "hour_start")
    usual = F.col("_path") == "usual"
    taken = routed.where(usual & (F.col("_u") < F.col("_lo")))
    ranked_candidates = routed.where(
        (usual & (F.col("_u") >= F.col("_lo"))) | ((F.col("_path") == "over") & (F.col("_u") < F.col("_lo"))))
    pool, full_hours = ranked_candidates, plan.where(F.col("_path") == "full")
    if not full_hours.isEmpty():
        pool = pool.unionByName(keyed.drop("_k").join(F.broadcast(full_hours), "hour_start"))
    need = F.when(usual, F.col("_k") - F.col("_accepted")).otherwise(F.col("_k"))
    order = Window.partitionBy("hour_start").orderBy("_u", *cols, "_copy")
    chosen = pool.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= need)
    return taken.select(*cols).unionByName(chosen.select(*cols))


def sample_report(quotas: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """One row: total (N), target, sampled (sum of min(quota, n)), ratio_pct and hours (H)."""
    agg = quotas.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.least("quota", "n")), F.lit(0)).cast("bigint").alias("sampled"),
        F.count(F.lit(1)).alias("hours"),
    )
    return agg.select(
        "total", F.lit(target).cast("bigint").alias("target"), "sampled",
        half_up_ratio("sampled", "total", 4, scale=100).alias("ratio_pct"), "hours",
    )
