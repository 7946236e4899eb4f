"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.model import TableRef, quote
from strata.workspace import new_dir

UTC = dt.timezone.utc

# Load time used by the jobs' loads unless a job states another one.
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 2, 3, 0, 0, tzinfo=UTC)

PAYMENT_COLUMNS = [
    "id",
    "utc_created_dttm",
    "utc_updated_dttm",
    "ingested_at",
    "account_id",
    "store_code",
    "status",
    "amount",
    "currency",
    "note",
]
ODS_COLUMNS = PAYMENT_COLUMNS + ["utc_upload_dttm", "partition_month"]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Run:
    """An isolated namespace for the tables and folders of one job run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self.namespace = f"r{uuid.uuid4().hex[:10]}_"
        self.root = new_dir(spark, purpose)
        self._databases: set[str] = set()

    def table(self, database: str, name: str, layer, periodic_column: str | None = None) -> TableRef:
        ref = TableRef(database, name, layer, periodic_column, namespace=self.namespace)
        self.database(database)
        return ref

    def database(self, database: str) -> str:
        physical = f"{self.namespace}{database}"
        if physical not in self._databases:
            location = f"{self.root}/catalog/{physical}.db"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(physical)} LOCATION '{location}'")
            self._databases.add(physical)
        return physical

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
