"""Time windows on a business-time column.

The predicates compare the bare column with typed literals, so Spark pushes
them into the Parquet scan (``PushedFilters``). ``filter_months`` adds the
matching ``partition_month`` range, which prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.time import instant_literal, is_date_only, to_utc_datetime
from strata.model import PARTITION_COLUMN

DEFAULT_TIME_COLUMN = "utc_created_dttm"


def _dtype(df: DataFrame, column: str):
    return df.schema[column].dataType


def filter_window(df: DataFrame, start=None, end=None, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """Keep rows with ``start <= column <= end``.

    Both ends are inclusive and optional; any bound drops NULL times. With no
    bounds the frame is returned unchanged and the column need not exist.
    ``start`` and ``end`` may be datetimes (naive means UTC), dates or ISO text;
    a date-only ``end`` covers that whole day. ``start`` after ``end`` gives no
    rows.
    """
    if start is None and end is None:
        return df
    dtype = _dtype(df, column)
    c = F.col(column)
    out = df
    if start is not None:
        first = to_utc_datetime(start)
        if isinstance(dtype, T.DateType) and first.time() != dt.time():
            first += dt.timedelta(days=1)  # that day began before the bound
        out = out.where(c >= instant_literal(first, dtype))
    if end is not None:
        if is_date_only(end):
            next_day = to_utc_datetime(end) + dt.timedelta(days=1)
            out = out.where(c < instant_literal(next_day, dtype))
        else:
            out = out.where(c <= instant_literal(end, dtype))
    return out


def filter_months(df: DataFrame, start=None, end=None) -> DataFrame:
    """Keep the month partitions that a window on the partitioning time can touch."""
    out, month = df, F.col(PARTITION_COLUMN)
    if start is not None:
        out = out.where(month >= F.lit(to_utc_datetime(start).date().replace(day=1)))
    if end is not None:
        out = out.where(month <= F.lit(to_utc_datetime(end).date().replace(day=1)))
    return out


def rows_for_day(df: DataFrame, day, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """Rows whose time lies in the UTC day ``day``: ``[day, day + 1)``."""
    dtype = _dtype(df, column)
    first = to_utc_datetime(day)
    c = F.col(column)
    return df.where(
        (c >= instant_literal(first, dtype)) & (c < instant_literal(first + dt.timedelta(days=1), dtype))
    )


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def rows_for_today(df: DataFrame, as_of=None, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """Rows created on ``as_of`` (a date; the current UTC date when absent)."""
    day = to_utc_datetime(as_of if as_of is not None else _today()).date()
    return rows_for_day(df, day, column)


def rows_for_yesterday(df: DataFrame, as_of=None, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """Rows created on the day before ``as_of`` (the current UTC date when absent)."""
    day = to_utc_datetime(as_of if as_of is not None else _today()).date()
    return rows_for_day(df, day - dt.timedelta(days=1), column)
