"""Document collections read through a Spark connector.

The connector's format name and options depend on the connector and its
version (for example a document-store connector's ``uri``), so both are
parameters. Nested types (structs, arrays, maps) pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.window import DEFAULT_TIME_COLUMN, filter_window


def read_collection(
    spark: SparkSession,
    fmt: str,
    options: dict | None = None,
    schema: T.StructType | str | None = None,
    start=None,
    end=None,
    column: str = DEFAULT_TIME_COLUMN,
    path: str | None = None,
) -> DataFrame:
    """Read a whole collection, then keep documents in an inclusive window."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    return filter_window(df, start, end, column)
