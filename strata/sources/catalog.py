"""Catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.model import TableRef, quote
from strata.operators.window import DEFAULT_TIME_COLUMN, filter_months, filter_window


def read_table(spark: SparkSession, table: str | TableRef, start=None, end=None, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """All columns of a catalog table, cut to an inclusive time window.

    Given as a ``TableRef`` whose months follow ``column``, only the months of
    the window are opened.
    """
    if isinstance(table, str):
        return filter_window(spark.table(table), start, end, column)
    rows = filter_window(spark.table(table.qualified), start, end, column)
    return filter_months(rows, start, end) if table.periodic_column == column else rows


def register_parquet_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Expose a Parquet folder or file as an external catalog table; returns its name."""
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    return name
