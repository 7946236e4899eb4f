"""Data-quality profiles computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.model import quote


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, n_rows and n_null (empty text is not NULL).

    All counts come from one aggregate over the frame; the result is then
    unpivoted to one row per column.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(quote(c)).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"), F.col(f"_null_{i}").alias("n_null"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counts.select(stacked)
