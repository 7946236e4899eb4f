"""Loads of slowly changing dimensions into catalog tables.

``load_scd2`` keeps one row per version; a later slice of the change feed is
merged into the stored versions (closing open versions on a change or a
delete). ``load_scd1`` keeps the latest row per key, deletes included, and
upserts a feed into it by key: a row replaces the stored one only if it is
later. Both read the stored table once, stage the merged result and replace
the table with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.model import UPLOAD_COLUMN, TableRef
from strata.operators.scd import Key, merge_scd1_state, scd1_state, scd2_merge, scd2_versions
from strata.sinks.catalog import LoadResult, load_snapshot
from strata.workspace import remove_own, stage


def _stored(spark: SparkSession, ref: TableRef) -> DataFrame | None:
    if not spark.catalog.tableExists(ref.qualified):
        return None
    return spark.table(ref.qualified).drop(UPLOAD_COLUMN)


def load_scd2(
    spark: SparkSession,
    changes: DataFrame,
    ref: TableRef,
    key: Key,
    time_col: str,
    tracked: list[str],
    op_col: str | None = None,
    loaded_at=None,
) -> LoadResult:
    """Merge a slice of a change feed into the stored type 2 dimension.

    The first load builds the dimension. Loads of consecutive slices equal one
    load of the whole feed, and loading a slice again changes nothing.
    """
    stored = _stored(spark, ref)
    if stored is None:
        merged = scd2_versions(changes, key, time_col, tracked, op_col)
    else:
        merged = scd2_merge(stored, changes, key, time_col, tracked, op_col)
    staged, path = stage(spark, merged, "scd2")
    result = load_snapshot(spark, staged, ref, loaded_at)
    remove_own(spark, path)
    return result


def load_scd1(
    spark: SparkSession,
    changes: DataFrame,
    ref: TableRef,
    key: Key,
    time_col: str,
    tie_fields: list[str],
    loaded_at=None,
    updated_col: str = "updated_at",
) -> LoadResult:
    """Upsert a change feed into the stored type 1 table by key.

    Rows of any age and order may arrive; the stored row of a key is replaced
    only by a later one (ties broken by the greatest ``tie_fields``), so loads
    in any order and batching give the same table.
    """
    batch = scd1_state(changes, key, time_col, tie_fields, updated_col)
    stored = _stored(spark, ref)
    merged = batch if stored is None else merge_scd1_state(stored, batch, key, tie_fields, updated_col)
    staged, path = stage(spark, merged, "scd1")
    result = load_snapshot(spark, staged, ref, loaded_at)
    remove_own(spark, path)
    return result
