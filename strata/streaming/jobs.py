"""Streaming loads of the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.time import month_start
from strata.model import PARTITION_COLUMN, UPLOAD_COLUMN, TableRef
from strata.operators.drops import parse_drop_records
from strata.operators.scd import merge_scd1_state, scd1_state
from strata.sinks.catalog import load_period, split_null_periods
from strata.sinks.journal import finish, record, replay_pending
from strata.sources.drops import file_place
from strata.workspace import path_exists


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single-file table can feed a file stream."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files arriving under ``path`` (a folder or glob), with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _start(stream: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    for k, v in sink.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    return writer.start()


def _batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]]):
    """foreachBatch function writing each output under ``{path}/batch={id}``.

    A replayed batch overwrites its own folder with the same rows, so the
    outputs stay exactly-once even though foreachBatch is at-least-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders written by :func:`_batch_writer`, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_drop_files(
    spark: SparkSession,
    drop_glob: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Parse raw drop files as they arrive into the raw table and a quarantine.

    The file source's checkpoint records which files are done. Unparsable
    lines go to the quarantine with the file they came from.
    """
    lines = spark.readStream.format("text")
    if max_files_per_trigger:
        lines = lines.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = lines.load(drop_glob).select(
        *file_place(F.col("_metadata.file_path")),
        F.col("value").alias("line"),
    )
    from strata.operators.drops import classify_lines

    def records(batch: DataFrame) -> DataFrame:
        return parse_drop_records(batch, ["drop_path"])

    def rejected(batch: DataFrame) -> DataFrame:
        c = classify_lines(batch)
        return c.where(F.col("line_kind").isin("not_json")).select("drop_path", "file_name", "line")

    return _start(
        raw,
        checkpoint,
        once,
        foreachBatch=_batch_writer({records_path: records, quarantine_path: rejected}),
    )


def append_stamped(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    periodic_column: str | None,
    once: bool = True,
) -> StreamingQuery:
    """Append a stream to a month-partitioned Parquet table, stamping each micro-batch.

    ``current_timestamp()`` is fixed per micro-batch, so all rows of a batch
    share one stamp. The file sink commits each batch exactly once.
    """
    out = stream.withColumn(UPLOAD_COLUMN, F.current_timestamp())
    writer = {"format": "parquet", "option": ("path", path)}
    if periodic_column:
        out = out.withColumn(PARTITION_COLUMN, month_start(periodic_column))
        writer["partitionBy"] = PARTITION_COLUMN
    return _start(out, checkpoint, once, **writer)


def dedupe_stream(stream: DataFrame, keys: list[str], path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Drop rows whose keys have already passed; the seen keys live in the state store.

    No watermark is used, because rows may arrive in any order and a first
    arrival must never be dropped; the state therefore keeps every key.
    """
    return _start(stream.dropDuplicates(keys), checkpoint, once, format="parquet", option=("path", path))


def late_condition(created: str, arrived: str):
    """True when the business month closed before the month before arrival."""
    return month_start(created) <= F.add_months(month_start(arrived), -2)


def route_late_rows(stream: DataFrame, main_path: str, late_path: str, checkpoint: str, created: str, arrived: str, once: bool = True) -> StreamingQuery:
    """Split a stream: late rows to a side table, the others (NULL times included) to the main table."""
    late = F.coalesce(late_condition(created, arrived), F.lit(False))
    return _start(
        stream,
        checkpoint,
        once,
        foreachBatch=_batch_writer({main_path: lambda b: b.where(~late), late_path: lambda b: b.where(late)}),
    )


def windowed_counts(stream: DataFrame, time_col: str, window: str, delay: str, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Count rows per event-time window; rows later than the watermark are dropped.

    Every micro-batch writes the windows it changed with their count so far, so
    the last windows are there although no later row closes them;
    :func:`read_window_counts` takes each window's final count.
    """
    counts = (
        stream.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, delay)
        .groupBy(F.window(time_col, window))
        .agg(F.count(F.lit(1)).alias("n_payments"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_payments")
    )
    return _start(counts, checkpoint, once, outputMode="update", foreachBatch=_batch_writer({path: lambda b: b}))


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per window written by :func:`windowed_counts`; counts only grow, so the largest is final."""
    schema = T.StructType.fromDDL("window_start timestamp, window_end timestamp, n_payments bigint")
    written = read_batches(spark, path, schema)
    return written.groupBy("window_start", "window_end").agg(F.max("n_payments").alias("n_payments"))


STATE_BUCKET = "_key_bucket"


def upsert_scd1_stream(
    stream: DataFrame,
    state_path: str,
    checkpoint: str,
    key: str,
    time_col: str,
    tie_fields: list[str],
    buckets: int = 32,
    once: bool = True,
) -> StreamingQuery:
    """Maintain a type 1 state from a change stream, merging each batch by key.

    The state is a Parquet folder partitioned by a hash bucket of the key.
    Each batch reduces to its latest row per key, reads only the buckets it
    touches, merges (a row replaces the stored one only if later) and
    overwrites those buckets. Deletes stay in the state, so an older row
    arriving later cannot revive a deleted key. The merge is idempotent, so a
    replayed batch leaves the same state; bucket rewrites go through the
    journal, so a stop during a commit is repaired by the next batch.
    """
    spark = stream.sparkSession

    def rewrite(rows: DataFrame, parts: list) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STATE_BUCKET)
            .parquet(state_path)
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        replay_pending(spark, state_path, rewrite)
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
        latest = scd1_state(batch, key, time_col, tie_fields).withColumn(STATE_BUCKET, bucket)
        latest = latest.persist()
        try:
            touched = sorted(r[0] for r in latest.select(STATE_BUCKET).distinct().collect())
            if not touched:
                return
            if not path_exists(spark, state_path):
                # Nothing stored yet: a replay of this batch rebuilds everything.
                rewrite(latest, touched)
                return
            stored = spark.read.schema(latest.schema).parquet(state_path).where(F.col(STATE_BUCKET).isin(touched))
            merged = merge_scd1_state(stored, latest, key, tie_fields).withColumn(STATE_BUCKET, bucket)
            journaled, entry = record(spark, state_path, merged, touched)
            rewrite(journaled, touched)
            finish(spark, entry)
        finally:
            latest.unpersist()

    return _start(stream, checkpoint, once, foreachBatch=merge)


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The type 1 state written by :func:`upsert_scd1_stream`, without its bucket column."""
    if not path_exists(spark, state_path):
        return None
    return spark.read.parquet(state_path).drop(STATE_BUCKET)


def period_load_stream(
    stream: DataFrame,
    ref: TableRef,
    checkpoint: str,
    quarantine_path: str,
    once: bool = True,
) -> StreamingQuery:
    """Period-load every micro-batch into the table, replacing the span it covers.

    Rows without business time are quarantined per batch. A replayed batch
    repeats the same period load, which gives the same rows.
    """
    spark = stream.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        loadable, rejected = split_null_periods(batch, ref.periodic_column)
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        load_period(spark, loadable, ref, None)

    return _start(stream, checkpoint, once, foreachBatch=load)
