"""Differences between two states of a table, as change feeds and as counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.maps import comparable
from strata.model import quote


def newest(df: DataFrame, key: str, order: list[str], compared: list[str]) -> DataFrame:
    """``key`` and ``compared`` of each key's newest row.

    Newest is the greatest ``order``, then the greatest ``compared`` values in
    turn, NULL lowest, so the choice never depends on how the rows are dealt.
    """
    rank = F.struct(*[F.col(quote(c)) for c in [*order, *compared]])
    return df.groupBy(key).agg(F.max(rank).alias("_row")).select(key, *[F.col(f"_row.{quote(c)}") for c in compared])


def change_feed(old: DataFrame, new: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """What turns ``old`` into ``new``, both with one row per key.

    One row per key that differs: ``op`` is 'I' (only in ``new``), 'D' (only in
    ``old``) or 'U', for which ``changed_columns`` names the columns that
    differ, in the order given. NULL equals NULL. The other columns hold the
    new values, NULL for 'D'. Both tables travel once, by key.
    """
    row = F.struct(*[F.col(quote(c)) for c in compared])
    sides = old.select(key, row.alias("_old"), F.lit(None).cast(new.select(row.alias("r")).schema["r"].dataType).alias("_new")).unionByName(
        new.select(key, F.lit(None).cast(old.select(row.alias("r")).schema["r"].dataType).alias("_old"), row.alias("_new"))
    )
    both = sides.groupBy(key).agg(F.first("_old", ignorenulls=True).alias("_old"), F.first("_new", ignorenulls=True).alias("_new"))
    differs = [F.when(~F.col(f"_old.{quote(c)}").eqNullSafe(F.col(f"_new.{quote(c)}")), F.lit(c)) for c in compared]
    op = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").otherwise("U")
    feed = both.withColumns({"op": op, "changed_columns": F.array_compact(F.array(*differs))})
    feed = feed.where((F.col("op") != "U") | (F.size("changed_columns") > 0))
    changed = F.when(F.col("op") == "U", F.col("changed_columns"))
    return feed.select(key, "op", changed.alias("changed_columns"), *[F.col(f"_new.{quote(c)}") for c in compared])


def apply_feed(old: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """``old`` after the changes of ``feed``, as :func:`change_feed` returns them."""
    kept = old.join(feed.select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(feed.where("op <> 'D'").select(old.columns))


def unmatched_rows(first: DataFrame, second: DataFrame, group: str, ignored: list[str]) -> DataFrame:
    """Compare two bags of rows within each value of ``group``.

    Rows are paired one to one if they are equal on all columns but ``ignored``,
    NULL equal to NULL, so two copies need two partners. Returns ``group``, the
    rows of each side (``n_first``, ``n_second``) and those left without a
    partner (``only_first``, ``only_second``).
    """
    columns = [c for c in first.columns if c not in ignored]
    sides = first.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(second.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    sides, _ = comparable(sides)
    alike = sides.groupBy(*[c for c in sides.columns if c not in ("_a", "_b")]).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return alike.groupBy(group).agg(
        F.sum("_a").alias("n_first"),
        F.sum("_b").alias("n_second"),
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("only_first"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("only_second"),
    )
