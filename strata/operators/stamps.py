"""Columns a load adds to a batch: the load stamp and the month partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata.functions.time import instant_literal, month_end, month_start
from strata.model import PARTITION_COLUMN, UPLOAD_COLUMN


def resolve_loaded_at(loaded_at) -> dt.datetime:
    """The load time as an aware UTC datetime; now when ``loaded_at`` is None."""
    from strata.functions.time import to_utc_datetime

    if loaded_at is None:
        return dt.datetime.now(dt.timezone.utc)
    return to_utc_datetime(loaded_at)


def stamp_load_time(df: DataFrame, loaded_at=None, column: str = UPLOAD_COLUMN) -> DataFrame:
    """Set ``utc_upload_dttm`` to one UTC instant on every row.

    An existing stamp (from an earlier layer) is replaced in place; otherwise
    the column is appended last. The value is a constant, so it is folded into
    the plan and costs nothing per row.
    """
    return df.withColumn(column, instant_literal(resolve_loaded_at(loaded_at)))


def with_partition_month(df: DataFrame, periodic_column: str | None, column: str = PARTITION_COLUMN) -> DataFrame:
    """Add ``partition_month``, the first day of the periodic value's UTC month.

    A frame without a periodic column is returned unchanged. An existing
    ``partition_month`` is replaced.
    """
    if periodic_column is None:
        return df
    dtype = df.schema[periodic_column].dataType
    return df.withColumn(column, month_start(periodic_column, dtype))


def with_month_start(df: DataFrame, column: str, alias: str = "month_start") -> DataFrame:
    """Add the DATE of the first day of ``column``'s UTC month."""
    return df.withColumn(alias, month_start(column, df.schema[column].dataType))


def with_month_end(df: DataFrame, column: str, alias: str = "month_end") -> DataFrame:
    """Add the DATE of the last day of ``column``'s UTC month."""
    return df.withColumn(alias, month_end(column, df.schema[column].dataType))
