"""Period replacement: the time span of a batch replaces the stored rows in it.

For a target ``T``, a stamped batch ``B`` and periodic column ``p`` with
``lo = min(B.p)`` and ``hi = max(B.p)``::

    untouched = rows of T in months outside month(lo)..month(hi), or with NULL p
    retained  = rows of T in months month(lo)..month(hi) with p < lo or p > hi
    T'        = untouched  UNION ALL  DISTINCT(retained UNION ALL B)

It replaces a time range; it is not an upsert by key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.time import epoch_micros, month_start, to_utc_datetime
from strata.model import PARTITION_COLUMN
from strata.operators.sets import distinct_rows


def period_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: lo, hi (NULLs ignored), their month starts, n_rows and n_null_time."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    return df.agg(
        F.min(c).alias("lo"),
        F.max(c).alias("hi"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("n_null_time"),
    ).select(
        "lo",
        "hi",
        month_start("lo", dtype).alias("first_month"),
        month_start("hi", dtype).alias("last_month"),
        "n_rows",
        "n_null_time",
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Exact, session-independent text (or micros) of a bound, for literals."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


@dataclass(frozen=True)
class Period:
    """The collected span of a batch; a handful of scalars on the driver."""

    column: str
    dtype: T.DataType
    lo_text: str
    hi_text: str
    first_month: dt.date
    last_month: dt.date
    n_rows: int

    def _literal(self, text: str) -> Column:
        if isinstance(self.dtype, T.TimestampType):
            return F.timestamp_micros(F.lit(int(text)))
        if isinstance(self.dtype, T.TimestampNTZType):
            return F.lit(text).cast("timestamp_ntz")
        return F.lit(text).cast(self.dtype)

    @property
    def lo(self) -> Column:
        return self._literal(self.lo_text)

    @property
    def hi(self) -> Column:
        return self._literal(self.hi_text)

    @classmethod
    def of(cls, column: str, lo, hi, dtype: T.DataType | None = None) -> "Period":
        """A period from given bounds (datetimes, dates or ISO text; naive means UTC)."""
        dtype = dtype or T.TimestampType()
        lo_dt, hi_dt = to_utc_datetime(lo), to_utc_datetime(hi)
        if isinstance(dtype, T.TimestampType):
            lo_text, hi_text = str(epoch_micros(lo_dt)), str(epoch_micros(hi_dt))
        else:
            lo_text = lo_dt.replace(tzinfo=None).isoformat(sep=" ")
            hi_text = hi_dt.replace(tzinfo=None).isoformat(sep=" ")
        return cls(column, dtype, lo_text, hi_text, dt.date(lo_dt.year, lo_dt.month, 1), dt.date(hi_dt.year, hi_dt.month, 1), 0)

    @property
    def months(self) -> list[dt.date]:
        out, m = [], self.first_month
        while m <= self.last_month:
            out.append(m)
            m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        return out


def collect_period(df: DataFrame, column: str) -> Period | None:
    """Bounds of ``df`` in one aggregate; None for a frame without times.

    Raises ValueError when some rows have a NULL periodic value, as such rows
    belong to no period.
    """
    if column not in df.columns:
        raise ValueError(f"periodic column {column!r} is missing from the batch")
    dtype = df.schema[column].dataType
    row = (
        period_bounds(df, column)
        .select(
            _as_text(F.col("lo"), dtype).alias("lo"),
            _as_text(F.col("hi"), dtype).alias("hi"),
            "first_month",
            "last_month",
            "n_rows",
            "n_null_time",
        )
        .collect()[0]
    )
    if row["n_null_time"]:
        raise ValueError(f"{row['n_null_time']} batch rows have a NULL {column}; quarantine them first")
    if row["n_rows"] == 0:
        return None
    return Period(column, dtype, row["lo"], row["hi"], row["first_month"], row["last_month"], row["n_rows"])


def in_span_months(df: DataFrame, period: Period, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """Rows of the span's months, selected by the partition column to prune files."""
    first, last = F.lit(period.first_month), F.lit(period.last_month)
    if partition_column and partition_column in df.columns:
        return df.where(F.col(partition_column).between(first, last))
    return df.where(month_start(period.column, period.dtype).between(first, last))


def edge_months(df: DataFrame, period: Period, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """Rows of the span's first and last months only, selected by partition."""
    edges = F.lit(period.first_month), F.lit(period.last_month)
    if partition_column and partition_column in df.columns:
        return df.where(F.col(partition_column).isin(*edges))
    return df.where(month_start(period.column, period.dtype).isin(*edges))


def retained_rows(target: DataFrame, period: Period, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """Stored rows of the span's months that lie outside ``[lo, hi]``.

    Only the first and last months can hold such rows (every time in a month
    between them lies inside the span), so only those two partitions are
    read. Rows late on the last day of the last month are inside that month,
    because months are compared as months, not as a month-end date.
    """
    p = F.col(period.column)
    return edge_months(target, period, partition_column).where((p < period.lo) | (p > period.hi))


def untouched_rows(target: DataFrame, period: Period, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """Stored rows a period load does not rewrite: other months and NULL months."""
    first, last = F.lit(period.first_month), F.lit(period.last_month)
    month = F.col(partition_column) if partition_column in target.columns else month_start(period.column, period.dtype)
    return target.where(month.isNull() | ~month.between(first, last))


def rewritten_rows(target: DataFrame, batch: DataFrame, period: Period, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """New content of the span's months: DISTINCT(retained UNION ALL batch)."""
    return distinct_rows(retained_rows(target, period, partition_column).unionByName(batch.select(target.columns)))


def period_replace(target: DataFrame, batch: DataFrame, period: Period | None, partition_column: str | None = PARTITION_COLUMN) -> DataFrame:
    """The whole table after a period load, as one lazy plan (no writes)."""
    if period is None:
        return target
    return untouched_rows(target, period, partition_column).unionByName(
        rewritten_rows(target, batch, period, partition_column)
    )

