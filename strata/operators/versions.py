"""Newest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.model import quote


def latest_versions(df: DataFrame, key: str = "id", version: str = "utc_updated_dttm") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows tied on key and version must be copies; any one of them is kept. This
    is a partial aggregate with a partial step, so each task reduces its own
    versions before the shuffle; a key with many versions stays cheap.
    """
    cols = df.columns
    row = F.struct(*[F.col(quote(c)) for c in cols])
    return df.groupBy(key).agg(F.max_by(row, F.col(version)).alias("_row")).select("_row.*").select(cols)
