"""Unions and deduplication of whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from strata.functions.maps import comparable, restore_maps


def union_all(frames, by_name: bool = False) -> DataFrame:
    """Concatenate frames, keeping duplicates.

    By position (the default) the names come from the first frame. With
    ``by_name=True`` columns are matched by name in the first frame's order, and
    frames with different column sets raise. An empty list raises ValueError.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    if by_name:
        first = set(frames[0].columns)
        for other in frames[1:]:
            if set(other.columns) != first:
                raise ValueError(f"column sets differ: {sorted(first)} vs {sorted(other.columns)}")
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.union(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL; maps compared as entry sets.

    Spark cannot deduplicate map columns, so maps are compared through their
    sorted entries and rebuilt afterwards. The aggregate is partial: each task
    removes its own duplicates before the shuffle.
    """
    prepared, maps = comparable(df)
    return restore_maps(prepared.distinct(), maps).select(df.columns)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by name: each distinct row of ``a`` or ``b`` once."""
    return distinct_rows(a.unionByName(b))
