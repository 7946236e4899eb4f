"""Calendar functions that do not depend on the session time zone.

``timestamp`` columns hold instants. Their UTC calendar day is derived from the
epoch microseconds, so a job gives the same months whatever time zone the
session runs in. ``timestamp_ntz`` and ``date`` columns carry their calendar
fields directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c, dtype: T.DataType | None = None) -> Column:
    """UTC calendar date of a time column.

    ``dtype`` is the column's type; ``timestamp`` (the default) is an instant,
    so the day is computed from epoch microseconds with floor division.
    """
    c = _col(c)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    micros = F.unix_micros(c)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(c, dtype: T.DataType | None = None) -> Column:
    """DATE of the first day of the value's UTC month; NULL stays NULL."""
    return F.trunc(utc_date(c, dtype), "month")


def month_end(c, dtype: T.DataType | None = None) -> Column:
    """DATE of the last day of the value's UTC month (leap years included)."""
    return F.last_day(utc_date(c, dtype))


def to_utc_datetime(value) -> dt.datetime:
    """Interpret a bound given as datetime, date or ISO text as a UTC instant.

    Naive values are taken as UTC. Anything else raises ``TypeError``.
    """
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        return to_utc_datetime(dt.datetime.fromisoformat(text))
    raise TypeError(f"unsupported time bound {value!r} of type {type(value).__name__}")


def is_date_only(value) -> bool:
    """True for a date or an ISO text holding only a date."""
    if isinstance(value, dt.datetime):
        return False
    if isinstance(value, dt.date):
        return True
    if isinstance(value, str):
        return len(value.strip()) == 10
    return False


def epoch_micros(value) -> int:
    delta = to_utc_datetime(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(value, dtype: T.DataType | None = None) -> Column:
    """A typed literal for a bound, folded to a constant by the optimizer.

    For ``timestamp`` columns the value is an instant (naive means UTC); for
    ``timestamp_ntz`` it is the wall-clock value; for ``date`` the calendar day.
    """
    if isinstance(dtype, T.TimestampNTZType):
        naive = to_utc_datetime(value).replace(tzinfo=None)
        return F.lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.lit(to_utc_datetime(value).date().isoformat()).cast("date")
    return F.timestamp_micros(F.lit(epoch_micros(value)))


# Accepted ISO-8601 forms of a record time: date, 'T' or space, time to the
# second, an optional fraction of up to six digits, an optional 'Z' or +HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text into an instant; other text, or none, gives NULL.

    Text without an offset is UTC. Impossible dates and times give NULL.
    """
    offset = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), "").otherwise("Z")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.concat(text, offset).try_cast("timestamp"))
