"""Raw drops: one JSON Lines folder per table and data day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata.model import TableRef
from strata.sources.files import TEXT_TIME_OPTIONS
from strata.storage import call_options


def drop_day(as_of=None, days_delta: int = 0) -> dt.date:
    """The data day of a drop: ``as_of`` (today, UTC, when absent) plus ``days_delta``."""
    base = as_of or dt.datetime.now(dt.timezone.utc).date()
    if isinstance(base, str):
        base = dt.date.fromisoformat(base)
    if isinstance(base, dt.datetime):
        base = base.date()
    return base + dt.timedelta(days=days_delta)


def land_json(df: DataFrame, root: str, ref: TableRef, as_of=None, days_delta: int = 0, options: dict | None = None) -> str:
    """Write ``df`` as the dated raw drop ``{root}/{layer}/{db}/{name}_{day}.json``.

    The offset is added, so yesterday is ``days_delta=-1``. Rerunning the same
    day replaces that drop folder only; other days are not touched. No column
    is added; times keep microseconds and an explicit offset. ``options`` go
    to the writer, also those of the storage (endpoint, keys), which then hold
    for this write alone. Returns the path.
    """
    path = ref.drop_path(root, drop_day(as_of, days_delta))
    options = call_options(df.sparkSession, path, options)
    df.write.mode("overwrite").options(**TEXT_TIME_OPTIONS).option("ignoreNullFields", "true").options(**options).json(path)
    return path
