"""Loads into Parquet tables of the session catalog.

Periodic tables are partitioned by ``partition_month`` (a DATE). Every overwrite
runs in dynamic mode, whoever created the table, so it replaces only the months
it writes. Every load stages its batch in the shared scratch space
first: the batch is evaluated once, before the table is touched, and a batch
that fails leaves the table unchanged.

Loads assume one writer per table. Writing months and dropping stale ones
are two steps; rerunning a load after a stop gives the same table, and the
new content of rewritten months is journaled first (see
:mod:`strata.sinks.journal`), so a stop inside a commit is repaired by the
next load of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.model import PARTITION_COLUMN, UPLOAD_COLUMN, TableRef, quote
from strata.operators.period import Period, collect_period, retained_rows
from strata.operators.sets import distinct_rows
from strata.operators.stamps import stamp_load_time, with_partition_month
from strata.sinks.journal import finish, record, replay_pending, supersede_pending
from strata.workspace import remove_own, stage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatch(ValueError):
    """The batch's columns differ from the stored table's."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows_written: int | None
    period: Period | None = None
    months_dropped: tuple = ()


def stored_schema(batch_schema: T.StructType, ref: TableRef) -> T.StructType:
    """Columns of the stored table: batch columns, stamp, then the partition."""
    fields = [f for f in batch_schema.fields if f.name not in (UPLOAD_COLUMN, PARTITION_COLUMN)]
    fields.append(T.StructField(UPLOAD_COLUMN, T.TimestampType()))
    if ref.periodic_column:
        fields.append(T.StructField(PARTITION_COLUMN, T.DateType()))
    return T.StructType(fields)


def ensure_table(spark: SparkSession, batch_schema: T.StructType, ref: TableRef) -> bool:
    """Create the layer's Parquet table from a batch schema if it is missing.

    Periodic tables are partitioned by ``partition_month``. The database must
    exist already. Returns True when the table was created. An existing
    periodic table partitioned in any other way raises SchemaMismatch.
    """
    if spark.catalog.tableExists(ref.qualified):
        _require_month_partition(spark, ref)
        return False
    schema = stored_schema(batch_schema, ref)
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {ref.qualified} ({columns}) USING parquet"
    if ref.periodic_column:
        ddl += f" PARTITIONED BY ({quote(PARTITION_COLUMN)}) OPTIONS ('partitionOverwriteMode' 'dynamic')"
    spark.sql(ddl)
    return True


def _require_month_partition(spark: SparkSession, ref: TableRef) -> None:
    """Month loads address partitions by date; text months would never match and be lost."""
    found = [(c.name, c.dataType) for c in spark.catalog.listColumns(ref.qualified) if c.isPartition]
    if ref.periodic_column and found != [(PARTITION_COLUMN, "date")]:
        raise SchemaMismatch(f"{ref.logical_name} must be partitioned by {PARTITION_COLUMN} date, but has {found}")


def describe_table(spark: SparkSession, ref: TableRef) -> DataFrame:
    """One row per column: name, type, 1-based position, partition flag."""
    cols = spark.catalog.listColumns(ref.qualified)
    rows = [(c.name, c.dataType, i + 1, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, position int, is_partition boolean"
    )


def prepare_batch(df: DataFrame, ref: TableRef, loaded_at=None, keep_stamp: bool = False) -> DataFrame:
    """Stamp a batch and add its month partition, as the table stores it."""
    out = df if keep_stamp else stamp_load_time(df, loaded_at)
    if ref.periodic_column:
        out = with_partition_month(out, ref.periodic_column)
    return out


def align(batch: DataFrame, target_columns: list[str]) -> DataFrame:
    """Order the batch's columns as the table's, matching by name.

    A missing or extra column raises SchemaMismatch before anything is written.
    """
    have, want = set(batch.columns), set(target_columns)
    if have != want:
        raise SchemaMismatch(
            f"batch columns differ from the table: missing {sorted(want - have)}, extra {sorted(have - want)}"
        )
    return batch.select(*[F.col(quote(c)) for c in target_columns])


def partition_values(spark: SparkSession, ref: TableRef) -> list[str | None]:
    """Stored month partitions as 'YYYY-MM-DD' text, None for the NULL one."""
    rows = spark.sql(f"SHOW PARTITIONS {ref.qualified}").collect()
    out = []
    for r in rows:
        value = r[0].split("=", 1)[1]
        out.append(None if value == NULL_PARTITION else value)
    return out


def drop_partitions(spark: SparkSession, ref: TableRef, months) -> None:
    for m in months:
        value = "null" if m is None else f"DATE'{m}'"
        spark.sql(f"ALTER TABLE {ref.qualified} DROP IF EXISTS PARTITION ({quote(PARTITION_COLUMN)} = {value})")


def partition_column(spark: SparkSession, ref: TableRef) -> str:
    """The column that a stored table is partitioned by."""
    found = [c.name for c in spark.catalog.listColumns(ref.qualified) if c.isPartition]
    if len(found) != 1:
        raise SchemaMismatch(f"{ref.logical_name} must have one partition column, but has {found}")
    return found[0]


def rewrite_partitions(spark: SparkSession, ref: TableRef, rows: DataFrame, values: list[str | None]) -> None:
    """Replace the partitions ``values`` (as text, None for the NULL one) by ``rows``, whatever they are partitioned by.

    Partitions left without rows are dropped; all others keep their files.
    """
    column = partition_column(spark, ref)
    left = {r[0] for r in rows.select(F.col(quote(column)).cast("string")).distinct().collect()}
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.hint("rebalance", column).write.insertInto(ref.qualified, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    kind = "DATE" if isinstance(spark.table(ref.qualified).schema[column].dataType, T.DateType) else ""
    for value in set(values) - left:
        text = "null" if value is None else kind + "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"ALTER TABLE {ref.qualified} DROP IF EXISTS PARTITION ({quote(column)} = {text})")
    spark.catalog.refreshTable(ref.qualified)


def _months_of(df: DataFrame) -> set[str | None]:
    # One value per month: bounded by the calendar, not by the data volume.
    rows = df.select(F.col(PARTITION_COLUMN).cast("string")).distinct().collect()
    return {r[0] for r in rows}


def balanced(df: DataFrame, ref: TableRef) -> DataFrame:
    """Group a month-partitioned batch by month before writing.

    The rebalance hint lets adaptive execution split a heavy month over several
    tasks and merge light ones, so files come out near the advisory size
    instead of one small file per task and month.
    """
    return df.hint("rebalance", PARTITION_COLUMN) if ref.periodic_column else df


def _write(spark: SparkSession, staged: DataFrame, ref: TableRef) -> None:
    """Overwrite the months that ``staged`` holds, or the whole of an unpartitioned table.

    The session setting is changed for this write only (not thread-safe).
    """
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        balanced(staged, ref).write.insertInto(ref.qualified, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(ref.qualified)


def load_snapshot(
    spark: SparkSession,
    df: DataFrame,
    ref: TableRef,
    loaded_at=None,
    keep_stamp: bool = False,
) -> LoadResult:
    """Replace the whole table with the stamped batch, duplicates kept.

    Batch columns are matched by name. Months the batch lacks are dropped, so no
    old partition survives; an empty batch empties the table. ``keep_stamp``
    loads rows with the stamps they carry (for migrations and restores).
    """
    batch = prepare_batch(df, ref, loaded_at, keep_stamp)
    ensure_table(spark, batch.schema, ref)
    batch = align(batch, spark.table(ref.qualified).columns)
    staged, staged_path = stage(spark, batch, "snapshot")
    supersede_pending(spark, ref.qualified)
    if ref.periodic_column:
        months = _months_of(staged)
        if not months:
            spark.sql(f"TRUNCATE TABLE {ref.qualified}")
        else:
            _write(spark, staged, ref)
            stale = [m for m in partition_values(spark, ref) if m not in months]
            drop_partitions(spark, ref, stale)
    else:
        _write(spark, staged, ref)
    spark.catalog.refreshTable(ref.qualified)
    remove_own(spark, staged_path)
    return LoadResult(ref.logical_name, None)


def _rewrite_months(spark: SparkSession, ref: TableRef, rows: DataFrame, span: list[str], empty_months: str = "drop") -> tuple:
    """Overwrite the months ``rows`` cover and drop the span's months left empty."""
    months_after = _months_of(rows)
    _write(spark, rows, ref)
    dropped = ()
    if empty_months == "drop":
        dropped = tuple(m for m in partition_values(spark, ref) if m in set(span) and m not in months_after)
        drop_partitions(spark, ref, dropped)
    spark.catalog.refreshTable(ref.qualified)
    return dropped


def split_null_periods(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with a periodic value and rows without one."""
    c = F.col(column)
    return df.where(c.isNotNull()), df.where(c.isNull())


def load_period(
    spark: SparkSession,
    df: DataFrame,
    ref: TableRef,
    loaded_at=None,
    empty_months: str = "drop",
) -> LoadResult:
    """Replace the stored rows inside the batch's time span.

    ``lo`` and ``hi`` are the batch's minimum and maximum periodic value. Only
    the months ``month(lo)..month(hi)`` are read (partition pruning) and
    rewritten, with the distinct rows of the batch and of the stored rows that
    lie outside ``[lo, hi]``. Months of the span left without rows are dropped
    (``empty_months="keep"`` leaves them as they are). An empty batch changes
    nothing; a batch with NULL periodic values raises before any write.
    """
    if not ref.periodic_column:
        raise ValueError("a period load needs a table with a periodic column")
    batch = prepare_batch(df, ref, loaded_at)
    staged, staged_path = stage(spark, batch, "period-batch")
    period = collect_period(staged, ref.periodic_column)
    if period is None:
        remove_own(spark, staged_path)
        return LoadResult(ref.logical_name, 0)
    ensure_table(spark, staged.schema, ref)
    replay_pending(spark, ref.qualified, lambda rows, months: _rewrite_months(spark, ref, rows, months, empty_months))
    target = spark.table(ref.qualified)
    staged = align(staged, target.columns)
    merged = distinct_rows(retained_rows(target, period).unionByName(staged))
    span = [m.isoformat() for m in period.months]
    journaled, entry = record(spark, ref.qualified, merged, span)
    dropped = _rewrite_months(spark, ref, journaled, span, empty_months)
    finish(spark, entry)
    remove_own(spark, staged_path)
    return LoadResult(ref.logical_name, None, period, dropped)


def upsert_by_key(
    spark: SparkSession,
    df: DataFrame,
    ref: TableRef,
    key: str,
    version: str,
    loaded_at=None,
) -> LoadResult:
    """Merge a batch into the table by key, keeping the newest version of each key.

    Per key the row with the greatest ``version`` wins; on a tie a batch row
    beats a stored row, then the later stamp wins. Keys only in the table stay.
    Only keys that the batch touches, or that the table holds more than once,
    are shuffled with their full rows; only months holding an added or a
    removed row are rewritten, and such months left empty are dropped. Their new
    content is journaled first, so a stop inside the commit loses no row.
    """
    if not ref.periodic_column:
        raise ValueError("upsert_by_key rewrites month partitions; the table needs a periodic column")
    batch = prepare_batch(df, ref, loaded_at)
    ensure_table(spark, batch.schema, ref)
    replay_pending(spark, ref.qualified, lambda rows, months: _rewrite_months(spark, ref, rows, months))
    target = spark.table(ref.qualified)
    staged, staged_path = stage(spark, align(batch, target.columns), "upsert-batch")

    repeated = target.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    touched, touched_path = stage(spark, staged.select(key).unionByName(repeated).distinct(), "upsert-keys")
    stored_rows = target.join(touched, key, "left_semi")
    candidates = stored_rows.withColumn("_src", F.lit(0)).unionByName(staged.withColumn("_src", F.lit(1)))
    # Newest version wins; on a tie the batch row, then the later stamp. The
    # aggregate combines partially in every task, so no key meets all its
    # rows in one task.
    rank = F.struct(F.col(version), F.col("_src"), F.col(UPLOAD_COLUMN))
    row = F.struct(*[F.col(quote(c)) for c in target.columns], F.col("_src"))
    per_key = candidates.groupBy(key).agg(
        F.max_by(row, rank).alias("_w"), F.count_if(F.col("_src") == 0).alias("_n_stored")
    )
    per_key, per_key_path = stage(spark, per_key, "upsert-winners")
    # A stored row changes when its key's winner comes from the batch or the
    # key is stored more than once; a month changes when it holds such a row
    # or receives a batch winner.
    replaced = per_key.where((F.col("_w._src") == 1) | (F.col("_n_stored") > 1)).select(key)
    changed = stored_rows.join(replaced, key, "left_semi").select(PARTITION_COLUMN).unionByName(
        per_key.where(F.col("_w._src") == 1).select(F.col(f"_w.{PARTITION_COLUMN}").alias(PARTITION_COLUMN))
    )
    months = _months_of(changed)
    if not months:
        for path in (staged_path, touched_path, per_key_path):
            remove_own(spark, path)
        return LoadResult(ref.logical_name, 0)
    month_values = [m for m in months if m is not None]
    in_months = F.col(PARTITION_COLUMN).isin([F.lit(m).cast("date") for m in month_values])
    if None in months:
        in_months = in_months | F.col(PARTITION_COLUMN).isNull()
    keep = target.where(in_months).join(touched, key, "left_anti")
    winners = per_key.select("_w.*").drop("_src").where(in_months)
    span = [*sorted(month_values), *([None] if None in months else [])]
    journaled, entry = record(spark, ref.qualified, keep.unionByName(winners), span)
    dropped = _rewrite_months(spark, ref, journaled, span)
    finish(spark, entry)
    for path in (staged_path, touched_path, per_key_path):
        remove_own(spark, path)
    return LoadResult(ref.logical_name, None, None, dropped)
