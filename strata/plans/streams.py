"""Streaming jobs over the source payments and the account feed.

Each job reads its input table as a file stream (new files under the table's
location arrive as micro-batches), runs to the end of the available input,
and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.common import ODS_COLUMNS, PAYMENT_COLUMNS, Run, read_input
from strata.plans.loads import restore_ods
from strata.streaming import jobs


def _stream(spark, data_dir, name, max_files=None) -> DataFrame:
    schema = read_input(spark, data_dir, name).schema
    return jobs.file_stream(spark, jobs.exact_file_glob(f"{data_dir.rstrip('/')}/{name}.parquet"), schema, "parquet", max_files)


def stream_payments_append_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source payments to the ods folder as a stream, stamping each batch."""
    run = Run(spark, "stream-append")
    path = run.path("ods", "shop", "payments")
    jobs.run_to_end(jobs.append_stamped(_stream(spark, data_dir, "payment_records"), path, run.path("checkpoint"), "utc_created_dttm"))
    return spark.read.parquet(path).select(ODS_COLUMNS)


def stream_dedupe_payment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-sent payment rows from a stream: one row per (id, utc_updated_dttm)."""
    run = Run(spark, "stream-dedupe")
    path = run.path("ods", "shop", "payment_versions")
    jobs.run_to_end(
        jobs.dedupe_stream(_stream(spark, data_dir, "payment_records"), ["id", "utc_updated_dttm"], path, run.path("checkpoint"))
    )
    return spark.read.parquet(path).select(PAYMENT_COLUMNS)


def stream_route_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route payments created two or more months before their arrival month to a late table."""
    run = Run(spark, "stream-late")
    main, late = run.path("main"), run.path("late")
    source = _stream(spark, data_dir, "payment_records")
    jobs.run_to_end(jobs.route_late_rows(source, main, late, run.path("checkpoint"), "utc_created_dttm", "ingested_at"))
    return jobs.read_batches(spark, late, source.schema).select(PAYMENT_COLUMNS)


def stream_hourly_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per business hour; rows more than a day behind the watermark are dropped."""
    run = Run(spark, "stream-hourly")
    path = run.path("hourly")
    source = _stream(spark, data_dir, "payment_records")
    jobs.run_to_end(jobs.windowed_counts(source, "utc_created_dttm", "1 hour", "1 day", path, run.path("checkpoint")))
    return jobs.read_window_counts(spark, path)


def stream_scd1_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the type 1 account table from the change feed read as a stream."""
    from strata.operators.scd import scd1_current
    from strata.plans.accounts import ACCOUNT_TIES

    run = Run(spark, "stream-scd1")
    state = run.path("state")
    source = _stream(spark, data_dir, "account_changes")
    jobs.run_to_end(jobs.upsert_scd1_stream(source, state, run.path("checkpoint"), "account_id", "changed_at", ACCOUNT_TIES))
    stored = jobs.read_state(spark, state)
    if stored is None:
        return spark.createDataFrame([], "account_id bigint, tier string, city string, email string, updated_at timestamp")
    return scd1_current(stored).select("account_id", "tier", "city", "email", "updated_at")


def stream_period_load_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load each micro-batch of source payments into the ods table."""
    run = Run(spark, "stream-period")
    ref = restore_ods(spark, run, data_dir)
    source = _stream(spark, data_dir, "payment_records")
    jobs.run_to_end(jobs.period_load_stream(source, ref, run.path("checkpoint"), run.path("quarantine")))
    return spark.table(ref.qualified).select(ODS_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return.

DISTINCT_PAYMENT_VERSIONS_SQL = "SELECT DISTINCT * FROM payment_records"

LATE_PAYMENTS_SQL = """
SELECT * FROM payment_records
WHERE date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC')
   <= date_trunc('month', ingested_at AT TIME ZONE 'UTC') - INTERVAL 2 MONTH
"""
