"""Top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, spread: list[str], buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order).

    The ranking runs in two steps: first within ``(group, hash of spread)``
    buckets, which splits a huge group over many tasks, then over the at most
    ``k * buckets`` survivors of each group. A row in a group's top k is in its
    bucket's top k, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    return first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(
        F.col(rank_col) <= k
    )
