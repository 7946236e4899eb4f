"""Make map columns comparable.

Spark cannot group, join or deduplicate on ``map`` columns. A map compared as
a set of entries is represented as the array of its entries sorted by key,
which is comparable; ``restore_maps`` turns such arrays back into maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.MapType)]


def comparable(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace top-level map columns by sorted entry arrays.

    Returns the new frame and the names of the converted columns. NULL maps
    stay NULL and empty maps become empty arrays.
    """
    names = map_columns(df.schema)
    if not names:
        return df, names
    return (
        df.withColumns({n: F.array_sort(F.map_entries(F.col(n))) for n in names}),
        names,
    )


def restore_maps(df: DataFrame, names: list[str]) -> DataFrame:
    """Inverse of :func:`comparable`."""
    if not names:
        return df
    return df.withColumns({n: F.map_from_entries(F.col(n)) for n in names})
