"""Naming model of the layered warehouse.

A table belongs to a database and a layer. Its physical name is
``{database}.{layer}_{name}``; raw drops live at
``{root}/{layer}/{database}/{name}_{YYYY-MM-DD}.json``.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

UPLOAD_COLUMN = "utc_upload_dttm"
PARTITION_COLUMN = "partition_month"


class Layer(str, Enum):
    RAW = "raw"
    ODS = "ods"
    MART = "mart"


def quote(identifier: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableRef:
    """A warehouse table.

    ``periodic_column`` names the business-time column whose month partitions
    the table; ``None`` means the table is not partitioned. ``namespace`` is an
    optional prefix of the database name that keeps environments (or test runs)
    apart without changing the logical names.
    """

    database: str
    name: str
    layer: Layer = Layer.ODS
    periodic_column: str | None = None
    namespace: str = ""

    @property
    def physical_database(self) -> str:
        return f"{self.namespace}{self.database}"

    @property
    def table_name(self) -> str:
        return f"{Layer(self.layer).value}_{self.name}"

    @property
    def qualified(self) -> str:
        return f"{quote(self.physical_database)}.{quote(self.table_name)}"

    @property
    def logical_name(self) -> str:
        return f"{self.database}.{self.table_name}"

    def drop_path(self, root: str, day) -> str:
        """Folder of the raw drop of ``day`` (a date) under ``root``."""
        return f"{root.rstrip('/')}/{Layer(self.layer).value}/{self.database}/{self.name}_{day.isoformat()}.json"
