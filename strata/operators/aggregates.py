"""Distinct counts that stay balanced when a group is huge.

``count(DISTINCT v) GROUP BY g`` sends every distinct value of a group to one
task. Here the (group, value) pairs are deduplicated first, spread over all
tasks by both columns, and then counted per group with a partial aggregate,
so a month or an account holding a third of the rows never lands on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, groups: list[str], value: Column | str, alias: str) -> DataFrame:
    """``groups`` plus the number of distinct non-NULL ``value`` per group.

    Groups whose values are all NULL are absent; join with the groups you need
    and fill 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    pairs = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias(alias))


def join_on_groups(frames: list[DataFrame], groups: list[str], how: str = "full_outer") -> DataFrame:
    """Join small per-group results; NULL group keys match each other."""

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        renamed = b.select(*[F.col(g).alias(f"_r_{g}") for g in groups], *[c for c in b.columns if c not in groups])
        cond = reduce(lambda x, y: x & y, [a[g].eqNullSafe(renamed[f"_r_{g}"]) for g in groups])
        out = a.join(renamed, cond, how)
        keys = [F.coalesce(a[g], renamed[f"_r_{g}"]).alias(g) for g in groups] if how == "full_outer" else [a[g] for g in groups]
        rest = [c for c in a.columns if c not in groups] + [c for c in b.columns if c not in groups]
        return out.select(*keys, *rest)

    return reduce(join, frames)
