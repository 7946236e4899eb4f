"""Loads into month-partitioned Parquet folders (object storage or HDFS).

The folder layout is Spark's: ``{root}/partition_month=YYYY-MM-DD/part-*``,
with ``__HIVE_DEFAULT_PARTITION__`` for NULL months. Replacing a month is a
Spark overwrite of that month; the library never deletes a folder itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.model import PARTITION_COLUMN, TableRef
from strata.operators.period import collect_period, retained_rows
from strata.operators.sets import distinct_rows
from strata.sinks.catalog import LoadResult, align, prepare_batch, stored_schema
from strata.sinks.journal import finish, record, replay_pending, supersede_pending
from strata.workspace import list_dir, path_exists, remove_own, stage


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned folder with its stored schema (no inference)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _write_months(df: DataFrame, path: str, mode: str) -> None:
    (
        df.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def load_snapshot_path(spark: SparkSession, df: DataFrame, path: str, ref: TableRef, loaded_at=None) -> LoadResult:
    """Replace the whole folder with the stamped batch; no old month survives.

    The batch is staged first, so a failing batch leaves the folder unchanged.
    An empty batch leaves an empty folder.
    """
    batch = prepare_batch(df, ref, loaded_at)
    schema = stored_schema(batch.schema, ref)
    staged, staged_path = stage(spark, align(batch, schema.fieldNames()), "snapshot-path")
    supersede_pending(spark, path)
    if ref.periodic_column:
        _write_months(staged, path, "static")
    else:
        staged.write.mode("overwrite").parquet(path)
    remove_own(spark, staged_path)
    return LoadResult(path, None)


def _rewrite_folder_months(spark: SparkSession, path: str, rows: DataFrame, span: list[str], data_schema: T.StructType) -> list[str]:
    """Overwrite the month folders ``rows`` cover; empty the span's other month folders.

    A month of the span left without rows is overwritten by Spark with an
    empty file, so it reads as empty; the library never deletes the folder.
    """
    months_after = {r[0] for r in rows.select(F.col(PARTITION_COLUMN).cast("string")).distinct().collect()}
    _write_months(rows, path, "dynamic")
    existing = set(list_dir(spark, path))
    emptied = []
    for month in span:
        folder = f"{PARTITION_COLUMN}={month}"
        if folder in existing and month not in months_after:
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
            emptied.append(month)
    return emptied


def load_period_path(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    ref: TableRef,
    loaded_at=None,
    schema: T.StructType | None = None,
) -> LoadResult:
    """Period load into a folder, rewriting only the months of the batch's span.

    The months ``month(lo)..month(hi)`` are overwritten dynamically; other month
    folders keep their files. A month of the span left without rows is
    overwritten with an empty file, so it reads as empty.
    """
    batch = prepare_batch(df, ref, loaded_at)
    schema = schema or stored_schema(batch.schema, ref)
    staged, staged_path = stage(spark, align(batch, schema.fieldNames()), "period-path-batch")
    period = collect_period(staged, ref.periodic_column)
    if period is None:
        remove_own(spark, staged_path)
        return LoadResult(path, 0)
    data_schema = T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN])
    replay_pending(spark, path, lambda rows, months: _rewrite_folder_months(spark, path, rows, months, data_schema))
    if path_exists(spark, path):
        target = read_partitioned(spark, path, schema)
    else:
        target = spark.createDataFrame([], schema)
    merged = distinct_rows(retained_rows(target, period).unionByName(staged))
    span = [m.isoformat() for m in period.months]
    journaled, entry = record(spark, path, merged, span)
    emptied = _rewrite_folder_months(spark, path, journaled, span, data_schema)
    finish(spark, entry)
    remove_own(spark, staged_path)
    return LoadResult(path, None, period, tuple(emptied))
