"""Type 2 dimensions stored in parts, so that a load rewrites only what it changes.

Ended versions lie in the month in which they ended, open ones in buckets of
their keys. A feed of one month therefore leaves the files of all earlier
months alone, however long the history is. The part of every version is stored
with it; loads may use different numbers of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import instant_literal, month_start
from strata.model import UPLOAD_COLUMN, TableRef, quote
from strata.operators.scd import Key, scd2_extract_changes, scd2_recompute, scd2_reopened
from strata.operators.stamps import stamp_load_time
from strata.sinks.catalog import rewrite_partitions
from strata.sinks.journal import finish, record, replay_pending
from strata.workspace import remove_own, stage

PART = "version_part"
OPEN = "open-"
BUCKETS = 4


def _part(keys: list[str], buckets: int) -> Column:
    bucket = F.concat(F.lit(OPEN), F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"))
    return F.when(F.col("valid_to").isNull(), bucket).otherwise(month_start("valid_to").cast("string"))


def create_versions(spark: SparkSession, source: DataFrame, ref: TableRef, key: Key, tracked: list[str]) -> DataFrame:
    """The stored versions of ``ref``; the table is created from the types of ``source`` if it is missing."""
    if not spark.catalog.tableExists(ref.qualified):
        keys = [key] if isinstance(key, str) else key
        columns = ", ".join(f"{quote(c)} {source.schema[c].dataType.simpleString()}" for c in [*keys, *tracked])
        spark.sql(
            f"CREATE TABLE {ref.qualified} ({columns}, valid_from timestamp, valid_to timestamp, is_current boolean, "
            f"{UPLOAD_COLUMN} timestamp, {PART} string) USING parquet PARTITIONED BY ({PART})"
        )
    replay_pending(spark, ref.qualified, lambda rows, parts: rewrite_partitions(spark, ref, rows, parts))
    return spark.table(ref.qualified)


def _replace(spark: SparkSession, ref: TableRef, changed: DataFrame, keys: list[str], loaded_at, buckets: int) -> int:
    """Apply ``changed`` to the table: versions with a stored part go, versions without one come.

    Returns the number of parts rewritten.
    """
    stored = spark.table(ref.qualified)
    new = F.col(PART).isNull()
    changed = stamp_load_time(changed, loaded_at).withColumns({"_new": new, PART: F.coalesce(F.col(PART), _part(keys, buckets))})
    changed, path = stage(spark, changed.select("_new", *stored.columns), "versions-changed")
    parts = [row[0] for row in changed.select(PART).distinct().collect()]
    if parts:
        gone = changed.where("NOT _new").select(*[F.col(c).alias(f"_{c}") for c in [PART, *keys, "valid_from"]])
        same = F.lit(True)
        for c in [PART, *keys, "valid_from"]:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        left = stored.where(F.col(PART).isin(parts)).join(gone, same, "left_anti")
        rows, entry = record(spark, ref.qualified, left.unionByName(changed.where("_new").drop("_new")), parts)
        rewrite_partitions(spark, ref, rows, parts)
        finish(spark, entry)
    remove_own(spark, path)
    return len(parts)


def load_changes(
    spark: SparkSession,
    changes: DataFrame,
    ref: TableRef,
    key: Key,
    time_col: str,
    tracked: list[str],
    op_col: str | None = None,
    loaded_at=None,
    buckets: int = BUCKETS,
) -> int:
    """Merge a slice of a change feed into the stored versions.

    The result is that of :func:`strata.sinks.dimensions.load_scd2`: slices in
    order equal one load, and a slice loaded again changes nothing. Only months
    since the first change and open versions are read, and only parts with a
    version that comes or goes are written. Returns the number of those parts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stored = create_versions(spark, changes, ref, key, tracked)
    first = changes.agg(month_start(F.min(time_col)).cast("string")).first()[0]
    if first is None:
        return 0
    recent = stored.where(F.col(PART).startswith(OPEN) | (F.col(PART) >= first))
    columns = [*keys, *tracked, "valid_from", "valid_to", "is_current"]
    before, path = stage(spark, scd2_reopened(recent, changes, key, time_col).select(*columns, PART), "versions-before")
    after = scd2_recompute(before.drop(PART), changes, key, time_col, tracked, op_col).select(columns)
    # A version that was there before and is there after cancels out.
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumns({PART: F.lit(None).cast("string"), "_n": F.lit(1)}))
    changed = both.groupBy(*columns).agg(F.max(PART).alias(PART), F.sum("_n").alias("_n")).where("_n <> 0").drop("_n")
    written = _replace(spark, ref, changed, keys, loaded_at, buckets)
    remove_own(spark, path)
    return written


def load_extract(
    spark: SparkSession,
    extract: DataFrame,
    ref: TableRef,
    key: Key,
    tracked: list[str],
    taken_at,
    loaded_at=None,
    buckets: int = BUCKETS,
) -> int:
    """Bring the stored versions up to a full extract of the source, taken at ``taken_at``.

    A key with new values ends its open version and opens another, a key that
    the extract lacks ends it, and an empty extract ends all. Only open
    versions are read. Extracts must come in the order of their times; applying
    the last one again changes nothing. Returns the number of parts written.
    """
    keys = [key] if isinstance(key, str) else list(key)
    at = instant_literal(taken_at)
    current = create_versions(spark, extract, ref, key, tracked).where(F.col(PART).startswith(OPEN))
    late = F.raise_error(F.lit(f"{ref.logical_name} holds versions later than the extract of {taken_at}")).cast("boolean")
    current = current.where(F.when(F.col("valid_from") > at, late).otherwise(True))
    return _replace(spark, ref, scd2_extract_changes(current, extract, key, tracked, at, PART), keys, loaded_at, buckets)
