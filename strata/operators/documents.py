"""Operators on nested documents (structs, arrays of structs, maps)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.maps import comparable
from strata.operators.aggregates import distinct_count, join_on_groups


def flatten_array(df: DataFrame, keys: list[str], array_col: str, fields: list[str], pos_col: str = "line_pos") -> DataFrame:
    """One row per array element with its 1-based position; NULL or empty arrays give none."""
    exploded = df.select(*keys, F.posexplode(array_col).alias("_pos", "_el"))
    return exploded.select(*keys, (F.col("_pos") + 1).cast("int").alias(pos_col), *[F.col(f"_el.{f}").alias(f) for f in fields])


def copy_groups(df: DataFrame, id_col: str) -> DataFrame:
    """Group documents equal on every field but ``id_col`` (maps as entry sets).

    Returns one row per group with the group's content, its smallest id in
    text order as ``id_col`` and its size as ``n_copies``. The grouping is a
    partial aggregate with a partial step, so a group of many copies is reduced
    in every task before the shuffle.
    """
    content = [c for c in df.columns if c != id_col]
    prepared, _ = comparable(df)
    return prepared.groupBy(*content).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("n_copies"))


def map_key_profile(df: DataFrame, id_col: str, map_col: str) -> DataFrame:
    """Per map key: documents having it and distinct non-NULL values."""
    entries = df.select(id_col, F.explode(map_col).alias("attr_key", "_value"))
    docs = distinct_count(entries, ["attr_key"], id_col, "n_docs")
    values = distinct_count(entries, ["attr_key"], "_value", "n_values")
    out = join_on_groups([docs, values], ["attr_key"], "left")
    return out.select("attr_key", "n_docs", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"))
