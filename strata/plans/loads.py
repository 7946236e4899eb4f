"""Load jobs of the payments warehouse: the ods table, its marts and raw drops.

The stored ods table ``shop.ods_payments`` is restored from the given
``ods_payments`` rows (stamps kept, month partition recomputed as a DATE)
before each job applies its load, so every run starts from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import month_start, utc_date
from strata.model import PARTITION_COLUMN, Layer, TableRef
from strata.operators.aggregates import distinct_count, join_on_groups
from strata.operators.changes import unmatched_rows
from strata.operators.drops import RECORD_COLUMNS, classify_lines, drop_date, explode_records, record_fields
from strata.operators.period import collect_period, in_span_months, rewritten_rows
from strata.operators.sets import distinct_rows
from strata.operators.stamps import with_partition_month
from strata.operators.versions import latest_versions
from strata.operators.window import filter_window, rows_for_day
from strata.plans.common import DEFAULT_LOADED_AT, ODS_COLUMNS, PAYMENT_COLUMNS, UTC, Run, read_input
from strata.plans.payments import CREATED
from strata.sinks import jdbc as jdbc_sink
from strata.sinks.catalog import (
    describe_table,
    ensure_table,
    load_period,
    load_snapshot,
    prepare_batch,
    split_null_periods,
    stored_schema,
    upsert_by_key,
)
from strata.sinks.drops import land_json
from strata.sinks.paths import load_period_path, load_snapshot_path, read_partitioned
from strata.sinks.progress import run_steps
from strata.sources.files import read_json
from strata.workspace import stage

# Declared schema of a payment record as the source delivers it.
PAYMENT_SCHEMA = (
    "id bigint, utc_created_dttm timestamp, utc_updated_dttm timestamp, ingested_at timestamp, "
    "account_id bigint, store_code string, status string, amount decimal(12,2), currency string, note string"
)
INGEST_DAY = dt.date(2024, 10, 15)


def _payments(spark, data_dir):
    return read_input(spark, data_dir, "payment_records")


def ods_ref(run: Run) -> TableRef:
    return run.table("shop", "payments", Layer.ODS, CREATED)


def restore_ods(spark: SparkSession, run: Run, data_dir: str) -> TableRef:
    """Create ``shop.ods_payments`` from the stored rows, keeping their stamps."""
    ref = ods_ref(run)
    load_snapshot(spark, read_input(spark, data_dir, "ods_payments"), ref, keep_stamp=True)
    return ref


def quarantine_null_times(run: Run, batch: DataFrame, name: str, column: str = CREATED) -> DataFrame:
    """Write batch rows without business time to a side folder; return the rest."""
    loadable, rejected = split_null_periods(batch, column)
    rejected.write.mode("overwrite").parquet(run.path("quarantine", name))
    return loadable


def ingest_batch(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Source payments that reached the source store on UTC day ``day``."""
    return rows_for_day(_payments(spark, data_dir), day, "ingested_at")


def _ods_table(spark, ref) -> DataFrame:
    return spark.table(ref.qualified).select(ODS_COLUMNS)


# ---------------------------------------------------------------- catalog loads


def ensure_table_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``shop.ods_payments`` from the source schema if missing; list its columns."""
    run = Run(spark, "ensure-table")
    ref = ods_ref(run)
    ensure_table(spark, _payments(spark, data_dir).schema, ref)
    return describe_table(spark, ref)


def snapshot_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the whole ods payments table with all source payments, stamped."""
    run = Run(spark, "snapshot-payments")
    ref = restore_ods(spark, run, data_dir)
    load_snapshot(spark, _payments(spark, data_dir), ref, DEFAULT_LOADED_AT)
    return _ods_table(spark, ref)


def period_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load the payments ingested on 2024-10-15 into the ods table."""
    run = Run(spark, "period-payments")
    ref = restore_ods(spark, run, data_dir)
    batch = quarantine_null_times(run, ingest_batch(spark, data_dir, INGEST_DAY), "2024-10-15")
    load_period(spark, batch, ref, DEFAULT_LOADED_AT)
    return _ods_table(spark, ref)


def period_load_idempotence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an ingest day twice and compare the ods table after each load, per month, on all columns but the stamp."""
    run = Run(spark, "idempotence-audit")
    ref = restore_ods(spark, run, data_dir)
    batch = quarantine_null_times(run, ingest_batch(spark, data_dir, INGEST_DAY), "2024-10-15")
    load_period(spark, batch, ref, DEFAULT_LOADED_AT)
    once, _ = stage(spark, _ods_table(spark, ref), "loaded-once")
    again = DEFAULT_LOADED_AT + dt.timedelta(days=1)
    load_period(spark, batch, ref, again)
    twice = _ods_table(spark, ref)
    counts = unmatched_rows(once, twice, PARTITION_COLUMN, ["utc_upload_dttm"]).select(
        PARTITION_COLUMN, F.col("n_first").alias("rows_once"), F.col("n_second").alias("rows_twice"),
        F.col("only_first").alias("only_once"), F.col("only_second").alias("only_twice"),
    )
    stamped = twice.where(F.col("utc_upload_dttm") == F.lit(again)).groupBy(F.col(PARTITION_COLUMN).alias("_month")).agg(F.count(F.lit(1)).alias("restamped"))
    return counts.join(stamped, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")), "left").drop("_month").fillna(0, ["restamped"])


def last_delivered_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each payment's last record in the raw drops, taken whole, and what gives none.

    Last is the latest drop day, then the greatest file name, the greatest line
    number and the last position in an array line. NULLs of that record stay.
    The second frame holds unreadable lines and records without an id.
    """
    place = ["drop_path", "file_name", "line_no"]
    parsed = classify_lines(lines.select(*place, "line"))
    records = explode_records(parsed).select(
        *place, "element", *[field.alias(name) for name, field in record_fields(F.col("_rec")).items()], drop_date(F.col("drop_path")).alias("drop_date")
    )
    unread = parsed.where("line_kind = 'not_json'").select(*place, F.lit(None).cast("int").alias("element"), F.lit("not_json").alias("reason"))
    nameless = records.where("id IS NULL").select(*place, "element", F.lit("missing_id").alias("reason"))
    columns = [*RECORD_COLUMNS, "drop_date"]
    last = F.max_by(F.struct(*columns), F.struct("drop_date", "file_name", "line_no", "element"))
    return records.where("id IS NOT NULL").groupBy("id").agg(last.alias("_last")).select("_last.*"), unread.unionByName(nameless)


def rebuild_ods_from_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole ods payments table from the raw drops, each payment as last delivered."""
    run = Run(spark, "rebuild-ods")
    ref = ods_ref(run)
    rows, rejected = last_delivered_records(read_input(spark, data_dir, "drop_lines"))
    rejected.write.parquet(run.path("quarantine", "rebuild"))
    load_snapshot(spark, rows, ref, DEFAULT_LOADED_AT)
    return spark.table(ref.qualified)


def period_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the 2024-10-15 period load: per month of the span, rows kept,
    removed, loaded and resulting. Nothing is written."""
    ref = TableRef("shop", "payments", Layer.ODS, CREATED)
    target = with_partition_month(read_input(spark, data_dir, "ods_payments"), CREATED)
    batch = prepare_batch(ingest_batch(spark, data_dir, INGEST_DAY).where(F.col(CREATED).isNotNull()), ref, DEFAULT_LOADED_AT)
    batch = batch.select(target.columns)
    period = collect_period(batch, CREATED)
    months = spark.createDataFrame([(m,) for m in (period.months if period else [])], "month date")
    if period is None:
        return months.select("month", *[F.lit(0).cast("bigint").alias(c) for c in ("stored_rows", "retained_rows", "removed_rows", "batch_rows", "rows_after")])
    p = F.col(CREATED)
    stored = (
        in_span_months(target, period)
        .groupBy(F.col(PARTITION_COLUMN).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_if((p < period.lo) | (p > period.hi)).alias("retained_rows"),
        )
    )
    loaded = batch.groupBy(F.col(PARTITION_COLUMN).alias("month")).agg(F.count(F.lit(1)).alias("batch_rows"))
    after = rewritten_rows(target, batch, period).groupBy(F.col(PARTITION_COLUMN).alias("month")).agg(
        F.count(F.lit(1)).alias("rows_after")
    )
    out = months.join(stored, "month", "left").join(loaded, "month", "left").join(after, "month", "left").fillna(0)
    return out.select(
        "month",
        "stored_rows",
        "retained_rows",
        (F.col("stored_rows") - F.col("retained_rows")).alias("removed_rows"),
        "batch_rows",
        "rows_after",
    )


def upsert_payments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payment versions ingested in October 2024 into the ods table by id."""
    run = Run(spark, "upsert-payments")
    ref = restore_ods(spark, run, data_dir)
    batch = filter_window(_payments(spark, data_dir), start="2024-10-01", end="2024-10-31", column="ingested_at")
    upsert_by_key(spark, batch, ref, "id", "utc_updated_dttm", DEFAULT_LOADED_AT)
    return _ods_table(spark, ref)


def migrate_legacy_partition_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ods table from text months to a DATE partition column.

    Stamps are kept. The report flags rows whose stored text month disagreed
    with their business time.
    """
    run = Run(spark, "migrate-month")
    ods = read_input(spark, data_dir, "ods_payments")
    new_month = month_start(CREATED)
    legacy_text = F.concat(new_month.cast("string"), F.lit(" 00:00:00"))
    report = ods.withColumn("legacy_matches", F.col(PARTITION_COLUMN).eqNullSafe(legacy_text)).withColumn(
        PARTITION_COLUMN, new_month
    )
    path = run.path("migration-report")
    report.write.parquet(path)
    report = spark.read.parquet(path)
    load_snapshot(spark, report.drop("legacy_matches"), ods_ref(run), keep_stamp=True)
    return report.select(*ODS_COLUMNS, "legacy_matches")


# ---------------------------------------------------------------- marts


def monthly_revenue(ods: DataFrame) -> DataFrame:
    """Revenue by UTC month and currency over the distinct ods rows."""
    rows = distinct_rows(ods).withColumn("month", month_start(CREATED))
    totals = rows.groupBy("month", "currency").agg(F.sum("amount").alias("amount_total"))
    ids = distinct_count(rows, ["month", "currency"], "id", "n_payments")
    return join_on_groups([totals, ids], ["month", "currency"], "left").select(
        "month", "currency", F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"), "amount_total"
    )


MART_REVENUE_COLUMNS = ["month", "currency", "n_payments", "amount_total"]


def _load_revenue_mart(spark, run, ods) -> DataFrame:
    mart = run.table("shop", "monthly_revenue", Layer.MART, "month")
    load_snapshot(spark, monthly_revenue(ods), mart, DEFAULT_LOADED_AT)
    return spark.table(mart.qualified).select(MART_REVENUE_COLUMNS)


def monthly_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the monthly revenue by currency of the stored ods table into the mart."""
    run = Run(spark, "revenue-mart")
    return _load_revenue_mart(spark, run, read_input(spark, data_dir, "ods_payments"))


def raw_to_mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load a day's batch into the ods table, then rebuild the revenue mart."""
    run = Run(spark, "raw-to-mart")
    ref = restore_ods(spark, run, data_dir)
    batch = quarantine_null_times(run, ingest_batch(spark, data_dir, INGEST_DAY), "2024-10-15")
    load_period(spark, batch, ref, DEFAULT_LOADED_AT)
    return _load_revenue_mart(spark, run, spark.table(ref.qualified))


def store_daily(payments: DataFrame) -> DataFrame:
    """Daily totals per store over the latest payment versions."""
    from strata.functions.text import clean_code

    latest = latest_versions(payments).withColumn("store_code", clean_code("store_code"))
    return (
        latest.where(F.col(CREATED).isNotNull() & F.col("store_code").isNotNull())
        .groupBy(utc_date(CREATED).alias("day"), "store_code")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("amount").alias("amount_total"),
            F.count_if(F.col("amount") < 0).alias("n_refunds"),
        )
    )


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load daily store totals into ``shop.mart_store_daily`` and read them back."""
    run = Run(spark, "store-daily")
    mart = run.table("shop", "store_daily", Layer.MART, "day")
    load_period(spark, store_daily(_payments(spark, data_dir)), mart, DEFAULT_LOADED_AT)
    return spark.table(mart.qualified).select("day", "store_code", "n_payments", "amount_total", "n_refunds")


# ---------------------------------------------------------------- sequences


def replay_daily_period_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ingest days 2024-11-01..07 in order as period loads.

    Each day is stamped the next day at 02:00 UTC. Finished days are recorded,
    so a restart resumes at the first unfinished day.
    """
    run = Run(spark, "replay-days")
    ref = restore_ods(spark, run, data_dir)

    def step(day):
        def action():
            batch = quarantine_null_times(run, ingest_batch(spark, data_dir, day), day.isoformat())
            loaded_at = dt.datetime(day.year, day.month, day.day, 2, tzinfo=UTC) + dt.timedelta(days=1)
            load_period(spark, batch, ref, loaded_at)

        return day.isoformat(), action

    days = [dt.date(2024, 11, 1) + dt.timedelta(days=i) for i in range(7)]
    run_steps(spark, run.path("progress"), [step(d) for d in days])
    return _ods_table(spark, ref)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load the latest payment versions of each month of 2024-01..06 in order."""
    run = Run(spark, "backfill")
    ref = restore_ods(spark, run, data_dir)
    payments = _payments(spark, data_dir)

    def step(i, first):
        last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)

        def action():
            batch = latest_versions(filter_window(payments, start=first, end=last))
            loaded_at = dt.datetime(2025, 1, 5, tzinfo=UTC) + dt.timedelta(hours=i)
            load_period(spark, batch, ref, loaded_at)

        return first.strftime("%Y-%m"), action

    months = [dt.date(2024, m, 1) for m in range(1, 7)]
    run_steps(spark, run.path("progress"), [step(i, m) for i, m in enumerate(months)])
    return _ods_table(spark, ref)


# ---------------------------------------------------------------- raw drops


def land_payments_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payments ingested on 2024-02-29 as that day's raw drop and read it back."""
    run = Run(spark, "land-payments")
    rows = ingest_batch(spark, data_dir, dt.date(2024, 2, 29)).select(PAYMENT_COLUMNS)
    path = land_json(rows, run.root, TableRef("shop", "payments", Layer.RAW), as_of=dt.date(2024, 3, 1), days_delta=-1)
    return read_json(spark, path, schema=PAYMENT_SCHEMA)


def land_events_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the events table as the raw drop of 2024-02-29 and read it back."""
    run = Run(spark, "land-events")
    events = read_input(spark, data_dir, "events")
    path = land_json(events, run.root, TableRef("app", "events", Layer.RAW), as_of=dt.date(2024, 3, 1), days_delta=-1)
    return read_json(spark, path, schema=events.schema)


def daily_drop_to_ods_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: land the drop of 2024-10-15, read it back, quarantine rows
    without business time and period-load the rest into the ods table.

    Every step is safe to rerun and finished steps are recorded, so a restart
    after a stop gives the same drop and the same table.
    """
    run = Run(spark, "daily-run")
    ref = ods_ref(run)
    raw = TableRef("shop", "payments", Layer.RAW)
    as_of = dt.date(2024, 10, 16)
    path = raw.drop_path(run.root, as_of - dt.timedelta(days=1))

    def restore():
        restore_ods(spark, run, data_dir)

    def land():
        rows = ingest_batch(spark, data_dir, as_of - dt.timedelta(days=1)).select(PAYMENT_COLUMNS)
        land_json(rows, run.root, raw, as_of=as_of, days_delta=-1)

    def load():
        batch = quarantine_null_times(run, read_json(spark, path, schema=PAYMENT_SCHEMA), "2024-10-15")
        load_period(spark, batch, ref, DEFAULT_LOADED_AT)

    run_steps(spark, run.path("progress"), [("restore", restore), ("land", land), ("load", load)])
    return _ods_table(spark, ref)


# ---------------------------------------------------------------- folders and databases


def _ods_folder(spark, run, data_dir) -> tuple[str, TableRef]:
    """Restore the stored ods rows into the folder ``ods/shop/payments``, stamps kept."""
    ref = TableRef("shop", "payments", Layer.ODS, CREATED)
    path = run.path("ods", "shop", "payments")
    earlier = with_partition_month(read_input(spark, data_dir, "ods_payments"), CREATED)
    _restore_folder(spark, earlier, path)
    return path, ref


def _restore_folder(spark, earlier: DataFrame, path: str) -> None:
    earlier.select(ODS_COLUMNS).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)


def _ods_schema(spark, data_dir):
    ref = TableRef("shop", "payments", Layer.ODS, CREATED)
    return stored_schema(_payments(spark, data_dir).schema, ref)


def snapshot_load_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the month-partitioned folder ``ods/shop/payments`` with all source payments."""
    run = Run(spark, "snapshot-path")
    path, ref = _ods_folder(spark, run, data_dir)
    load_snapshot_path(spark, _payments(spark, data_dir), path, ref, DEFAULT_LOADED_AT)
    return read_partitioned(spark, path, _ods_schema(spark, data_dir)).select(ODS_COLUMNS)


def period_load_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load the payments ingested on 2024-10-15 into the month-partitioned folder."""
    run = Run(spark, "period-path")
    path, ref = _ods_folder(spark, run, data_dir)
    batch = quarantine_null_times(run, ingest_batch(spark, data_dir, INGEST_DAY), "2024-10-15")
    schema = _ods_schema(spark, data_dir)
    load_period_path(spark, batch, path, ref, DEFAULT_LOADED_AT, schema)
    return read_partitioned(spark, path, schema).select(ODS_COLUMNS)


def _embedded_database(run: Run) -> tuple[str, dict]:
    """An in-memory database living in the job's own process (no server)."""
    url = f"jdbc:derby:memory:{run.namespace}shop;create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _restore_database(spark, run, data_dir) -> tuple[str, dict, str, TableRef]:
    url, props = _embedded_database(run)
    table = "ods_payments"
    ref = TableRef("shop", "payments", Layer.ODS, CREATED)
    earlier = with_partition_month(read_input(spark, data_dir, "ods_payments"), CREATED).select(ODS_COLUMNS)
    jdbc_sink.write_table(earlier, url, table, props, mode="errorifexists")
    return url, props, table, ref


def _read_database(spark, url, table, props, schema) -> DataFrame:
    stored = jdbc_sink.read_table(spark, url, table, props)
    return stored.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_load_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a database table holding earlier rows with all source payments, atomically."""
    run = Run(spark, "snapshot-jdbc")
    url, props, table, ref = _restore_database(spark, run, data_dir)
    jdbc_sink.load_snapshot_jdbc(spark, _payments(spark, data_dir), url, table, ref, props, DEFAULT_LOADED_AT)
    return _read_database(spark, url, table, props, _ods_schema(spark, data_dir))


def period_load_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load the payments ingested on 2024-10-15 into a database table."""
    run = Run(spark, "period-jdbc")
    url, props, table, ref = _restore_database(spark, run, data_dir)
    batch = quarantine_null_times(run, ingest_batch(spark, data_dir, INGEST_DAY), "2024-10-15")
    jdbc_sink.load_period_jdbc(spark, batch, url, table, ref, props, DEFAULT_LOADED_AT)
    return _read_database(spark, url, table, props, _ods_schema(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return.

_MONTH = "CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE)"
_STAMP = "TIMESTAMPTZ '2025-01-02 03:00:00+00'"
_STORED = f"SELECT * REPLACE ({_MONTH} AS partition_month) FROM ods_payments"


def _ingested_on(day: str) -> str:
    return (
        f"ingested_at >= TIMESTAMPTZ '{day} 00:00:00+00' "
        f"AND ingested_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY"
    )


def period_load_sql(stored: str, batch: str, column: str = "utc_created_dttm") -> str:
    """SQL of a period load of ``batch`` over ``stored`` (both SELECTs, stamped)."""
    return f"""
WITH t AS ({stored}), b AS ({batch}),
k AS (SELECT min({column}) AS lo, max({column}) AS hi, min(partition_month) AS m_lo, max(partition_month) AS m_hi FROM b)
SELECT t.* FROM t, k WHERE k.lo IS NULL OR t.partition_month IS NULL OR t.partition_month NOT BETWEEN k.m_lo AND k.m_hi
UNION ALL
SELECT DISTINCT * FROM (
  SELECT t.* FROM t, k WHERE t.partition_month BETWEEN k.m_lo AND k.m_hi AND (t.{column} < k.lo OR t.{column} > k.hi)
  UNION ALL SELECT * FROM b)
"""


_BATCH_2024_10_15 = (
    f"SELECT *, {_STAMP} AS utc_upload_dttm, {_MONTH} AS partition_month FROM payment_records "
    f"WHERE {_ingested_on('2024-10-15')} AND utc_created_dttm IS NOT NULL"
)

ODS_AFTER_PERIOD_LOAD_SQL = period_load_sql(_STORED, _BATCH_2024_10_15)

ODS_AFTER_SNAPSHOT_SQL = f"SELECT *, {_STAMP} AS utc_upload_dttm, {_MONTH} AS partition_month FROM payment_records"

ODS_TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('id', 'bigint', 1, false), ('utc_created_dttm', 'timestamp', 2, false), ('utc_updated_dttm', 'timestamp', 3, false),
  ('ingested_at', 'timestamp', 4, false), ('account_id', 'bigint', 5, false), ('store_code', 'string', 6, false),
  ('status', 'string', 7, false), ('amount', 'decimal(12,2)', 8, false), ('currency', 'string', 9, false),
  ('note', 'string', 10, false), ('utc_upload_dttm', 'timestamp', 11, false), ('partition_month', 'date', 12, true)
) AS t(column_name, data_type, position, is_partition)
"""

PERIOD_LOAD_IDEMPOTENCE_SQL = f"""
SELECT partition_month, count(*) AS rows_once, count(*) AS rows_twice, 0 AS only_once, 0 AS only_twice,
       count(*) FILTER (WHERE utc_upload_dttm = {_STAMP}) AS restamped
FROM ({ODS_AFTER_PERIOD_LOAD_SQL}) GROUP BY partition_month
"""

PERIOD_LOAD_IMPACT_SQL = f"""
WITH t AS ({_STORED}), b AS ({_BATCH_2024_10_15}),
k AS (SELECT min(utc_created_dttm) AS lo, max(utc_created_dttm) AS hi, min(partition_month) AS m_lo, max(partition_month) AS m_hi FROM b),
months AS (SELECT CAST(unnest(generate_series(m_lo, m_hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM k WHERE m_lo IS NOT NULL),
retained AS (SELECT t.* FROM t, k WHERE t.partition_month BETWEEN k.m_lo AND k.m_hi AND (t.utc_created_dttm < k.lo OR t.utc_created_dttm > k.hi)),
st AS (SELECT t.partition_month AS month, count(*) AS stored_rows FROM t, k WHERE t.partition_month BETWEEN k.m_lo AND k.m_hi GROUP BY 1),
rt AS (SELECT partition_month AS month, count(*) AS retained_rows FROM retained GROUP BY 1),
bt AS (SELECT partition_month AS month, count(*) AS batch_rows FROM b GROUP BY 1),
af AS (SELECT partition_month AS month, count(*) AS rows_after FROM (SELECT DISTINCT * FROM (SELECT * FROM retained UNION ALL SELECT * FROM b)) GROUP BY 1)
SELECT month, coalesce(stored_rows, 0) AS stored_rows, coalesce(retained_rows, 0) AS retained_rows,
       coalesce(stored_rows, 0) - coalesce(retained_rows, 0) AS removed_rows,
       coalesce(batch_rows, 0) AS batch_rows, coalesce(rows_after, 0) AS rows_after
FROM months LEFT JOIN st USING (month) LEFT JOIN rt USING (month) LEFT JOIN bt USING (month) LEFT JOIN af USING (month)
"""

ODS_AFTER_UPSERT_SQL = f"""
WITH t AS (SELECT * REPLACE ({_MONTH} AS partition_month), 0 AS src FROM ods_payments),
b AS (SELECT *, {_STAMP} AS utc_upload_dttm, {_MONTH} AS partition_month, 1 AS src FROM payment_records
      WHERE ingested_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2024-11-01 00:00:00+00')
SELECT * EXCLUDE (src) FROM (SELECT * FROM t UNION ALL SELECT * FROM b)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY utc_updated_dttm DESC, src DESC, utc_upload_dttm DESC) = 1
"""

ODS_MIGRATED_SQL = f"""
SELECT * REPLACE ({_MONTH} AS partition_month),
       partition_month IS NOT DISTINCT FROM (strftime({_MONTH}, '%Y-%m-%d') || ' 00:00:00') AS legacy_matches
FROM ods_payments
"""


def monthly_revenue_sql(ods: str) -> str:
    return f"""
SELECT {_MONTH} AS month, currency, count(DISTINCT id) AS n_payments, sum(amount) AS amount_total
FROM (SELECT DISTINCT * FROM ({ods})) GROUP BY 1, 2
"""


MONTHLY_REVENUE_OF_ODS_SQL = monthly_revenue_sql("SELECT * FROM ods_payments")

MONTHLY_REVENUE_AFTER_PERIOD_LOAD_SQL = monthly_revenue_sql(ODS_AFTER_PERIOD_LOAD_SQL)

STORE_DAILY_TOTALS_SQL = """
WITH latest AS (SELECT * REPLACE (lower(trim(store_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS store_code)
                FROM payment_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY utc_updated_dttm DESC) = 1)
SELECT CAST(utc_created_dttm AT TIME ZONE 'UTC' AS DATE) AS day, store_code, count(*) AS n_payments,
       sum(amount) AS amount_total, count(*) FILTER (WHERE amount < 0) AS n_refunds
FROM latest WHERE utc_created_dttm IS NOT NULL AND store_code IS NOT NULL GROUP BY 1, 2
"""

PAYMENTS_INGESTED_2024_02_29_SQL = f"SELECT * FROM payment_records WHERE {_ingested_on('2024-02-29')}"

ALL_EVENTS_SQL = "SELECT * FROM events"
