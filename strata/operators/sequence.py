"""Previous and next rows per key in time order, balanced for hot keys.

A plain ``lag``/``lead`` window partitioned by key sends every row of a key to
one task, so a key holding a third of the data stalls the job. Here rows are
partitioned once by ``(key, time bucket)``; the window runs per bucket, each
bucket's first and last rows are chained per key (one row per bucket, bounded
by the calendar, not by the data), and the chain fills in the neighbours of
the bucket edges. The chain is joined back on the same ``(key, bucket)``
columns the rows are already partitioned by, so only the small chain moves.

The key is carried as one struct column, so NULL keys group together and
every step can reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "_seq_key"
BUCKET = "_seq_bucket"


def time_bucket(df: DataFrame, order_col: str) -> Column:
    """Default bucket: the hour of the ordering column, or the day of a date.

    A key's busiest hour is the most that one task gets, and the chain over
    buckets has one row for each hour at most.
    """
    return F.col(order_col) if isinstance(df.schema[order_col].dataType, T.DateType) else F.date_trunc("hour", order_col)


def partition_for_sequence(df: DataFrame, keys: list[str], order_col: str, bucket: Column | None = None) -> DataFrame:
    """Add the packed key and the time bucket, and hash-partition by both.

    This is the only shuffle of the full rows; later groupings by a superset
    of ``(key, bucket)`` and the windows reuse it.
    """
    out = df.withColumns(
        {KEY: F.struct(*[F.col(k) for k in keys]), BUCKET: bucket if bucket is not None else time_bucket(df, order_col)}
    )
    return out.repartition(KEY, BUCKET)


def with_neighbors(df: DataFrame, order_col: str, cols: list[str], prev: bool = True, next_: bool = True) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for ``order_col`` and each of ``cols``.

    ``df`` must come from :func:`partition_for_sequence` (it carries the key and
    bucket columns). ``order_col`` must be non-NULL and unique within a key.
    The neighbours are NULL for a key's first (or last) row.
    """
    fields = [order_col, *cols]
    packed = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy(KEY, BUCKET).orderBy(order_col)
    windowed = df.withColumn("_prev_in", F.lag(packed).over(w)).withColumn("_next_in", F.lead(packed).over(w))

    edges = windowed.where(F.col("_prev_in").isNull() | F.col("_next_in").isNull())
    summary = edges.groupBy(KEY, BUCKET).agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    chain = Window.partitionBy(KEY).orderBy(BUCKET)
    summary = summary.select(
        KEY,
        BUCKET,
        F.lag("_last").over(chain).alias("_prev_b"),
        F.lead("_first").over(chain).alias("_next_b"),
    )
    joined = windowed.join(summary, [KEY, BUCKET], "inner")
    out_cols = {}
    if prev:
        p = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
        out_cols.update({f"prev_{c}": p[c] for c in fields})
    if next_:
        n = F.coalesce(F.col("_next_in"), F.col("_next_b"))
        out_cols.update({f"next_{c}": n[c] for c in fields})
    return joined.withColumns(out_cols).select(*df.columns, *out_cols.keys())


def neighbors(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    cols: list[str],
    bucket: Column | None = None,
    prev: bool = True,
    next_: bool = True,
) -> DataFrame:
    """:func:`with_neighbors` on a plain frame (partitions it first)."""
    out = with_neighbors(partition_for_sequence(df, keys, order_col, bucket), order_col, cols, prev, next_)
    return out.drop(KEY, BUCKET)
