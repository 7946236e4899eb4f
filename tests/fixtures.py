"""Small hand-made tables for edge cases of windows and loads."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def t(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


SOURCE_SCHEMA = "id bigint, utc_created_dttm timestamp"
SOURCE_ROWS = [
    (1, t(2024, 1, 9, 23, 59, 59, 999999)),
    (2, t(2024, 1, 10)),
    (3, t(2024, 1, 20)),
    (4, t(2024, 1, 20, 0, 0, 0, 1)),
    (5, None),
]

FACT_SCHEMA = "id bigint, p timestamp, v string"
STORED_FACTS = [
    (1, t(2023, 12, 31, 23, 59, 59), "old"),
    (2, t(2024, 1, 1), "old"),
    (3, t(2024, 1, 15, 11, 59, 59, 999999), "old"),
    (4, t(2024, 1, 15, 12), "old"),
    (5, t(2024, 1, 20), "old"),
    (6, t(2024, 2, 10), "old"),
    (7, t(2024, 3, 10, 8), "old"),
    (8, t(2024, 3, 31), "old"),
    (9, t(2024, 3, 31, 18), "old"),
    (10, t(2024, 4, 1), "old"),
    (11, None, "old"),
]
BATCH_FACTS = [
    (4, t(2024, 1, 15, 12), "new"),
    (7, t(2024, 3, 10, 8), "new"),
    (12, t(2024, 3, 1), "new"),
    (12, t(2024, 3, 1), "new"),
]
OLD_STAMP = t(2024, 6, 1)
NEW_STAMP = t(2025, 1, 2, 3)
