"""Column functions built from Spark's built-in expressions (all JVM-side)."""

from strata.functions.time import (
    instant_literal,
    month_end,
    month_start,
    parse_iso_instant,
    utc_date,
)
from strata.functions.text import clean_code
from strata.functions.maps import comparable, restore_maps

__all__ = [
    "clean_code",
    "comparable",
    "instant_literal",
    "month_end",
    "month_start",
    "parse_iso_instant",
    "restore_maps",
    "utc_date",
]
