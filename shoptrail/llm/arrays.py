"""Running sums over array columns, in time close to linear in the array's length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 512


def _running_block(values: Column) -> Column:
    first = F.array().cast("array<long>")
    last = lambda acc: F.coalesce(F.element_at(acc, -1), F.lit(0).cast("long"))
    return F.aggregate(values, first, lambda acc, v: F.when(
        F.size(acc) == 0, F.array(v.cast("long"))).otherwise(F.concat(acc, F.array(last(acc) + v))))


def running_sums(values: Column) -> Column:
    """The sum up to and including each element of an array of numbers without NULLs.

    An ``aggregate`` that appends to its result copies it at each step, so a
    long array is summed in blocks, and then the blocks' totals are added.
    """
    n_blocks = F.ceil(F.size(values) / F.lit(_BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks - 1),
                         lambda b: _running_block(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
    shifted = lambda sums: F.flatten(F.zip_with(
        sums, F.concat(F.array(F.lit(0).cast("long")), _running_block(F.transform(sums, lambda s: F.element_at(s, -1)))),
        lambda s, before: F.transform(F.coalesce(s, F.array().cast("array<long>")), lambda v: v + before)))
    # The inner sums are used twice; binding them to a lambda variable computes them once.
    several = F.element_at(F.transform(F.array(F.struct(blocks.alias("sums"))), lambda x: shifted(x["sums"])), 1)
    return F.when(F.size(values) == 0, F.array().cast("array<long>")).when(
        F.size(values) <= _BLOCK, _running_block(values)).otherwise(several)
