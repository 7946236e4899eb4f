"""Reports and transforms over the source payments and the stored ods table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import clean_code
from strata.functions.time import MICROS_PER_DAY, month_start, utc_date
from strata.operators.aggregates import distinct_count, join_on_groups
from strata.operators.changes import change_feed, newest
from strata.operators.period import Period, retained_rows
from strata.operators.profile import null_profile
from strata.operators.ranking import top_k
from strata.operators.sets import distinct_rows, union_all, union_distinct
from strata.operators.stamps import stamp_load_time, with_month_end, with_month_start, with_partition_month
from strata.operators.versions import latest_versions
from strata.operators.window import filter_window, rows_for_day, rows_for_today, rows_for_yesterday
from strata.plans.common import DEFAULT_LOADED_AT, UTC, Run, read_input
from strata.sources.catalog import read_table, register_parquet_table

CREATED = "utc_created_dttm"
MARCH_2024 = (dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=UTC))
AS_OF = dt.date(2024, 3, 1)


def _payments(spark, data_dir):
    return read_input(spark, data_dir, "payment_records")


def _ods(spark, data_dir):
    return read_input(spark, data_dir, "ods_payments")


def _month(c: str = CREATED):
    return month_start(c)


# ---------------------------------------------------------------- windows


def filter_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with ``2024-01-10 00:00:00 <= ts <= 2024-01-20 00:00:00``."""
    events = read_input(spark, data_dir, "events")
    return filter_window(events, dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20), column="ts")


def read_table_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source payments of March 2024 read from the catalog table ``raw.payment_records``."""
    run = Run(spark, "read-table")
    name = register_parquet_table(spark, run.database("raw"), "payment_records", f"{data_dir.rstrip('/')}/payment_records.parquet")
    return read_table(spark, name, *MARCH_2024)


def rows_for_yesterday_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments created on the day before 1 March 2024."""
    return rows_for_yesterday(_payments(spark, data_dir), AS_OF)


def rows_for_today_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments created on 1 March 2024."""
    return rows_for_today(_payments(spark, data_dir), AS_OF)


# ---------------------------------------------------------------- columns


def with_month_start_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's id, creation time and the first day of its UTC month."""
    return with_month_start(_payments(spark, data_dir).select("id", CREATED), CREATED)


def with_month_end_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's id, creation time and the last day of its UTC month."""
    return with_month_end(_payments(spark, data_dir).select("id", CREATED), CREATED)


def with_partition_month_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source payments with their month partition column."""
    return with_partition_month(_payments(spark, data_dir), CREATED)


def stamp_load_time_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ods table restamped with the load time 2025-01-02 03:00:00 UTC."""
    return stamp_load_time(_ods(spark, data_dir), DEFAULT_LOADED_AT)


# ---------------------------------------------------------------- period pieces


def retained_rows_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows a period load from 2024-03-10 08:00 to 2024-05-20 17:30 UTC keeps."""
    period = Period.of(
        CREATED,
        dt.datetime(2024, 3, 10, 8, 0, tzinfo=UTC),
        dt.datetime(2024, 5, 20, 17, 30, tzinfo=UTC),
    )
    return retained_rows(_ods(spark, data_dir), period, partition_column=None)


def ingest_day_batch(spark: SparkSession, data_dir: str, day=dt.date(2024, 10, 15)) -> DataFrame:
    """Source payments that reached the source store on UTC day ``day``."""
    return rows_for_day(_payments(spark, data_dir), day, "ingested_at")


def period_bounds_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span of the batch ingested on 2024-10-15."""
    from strata.operators.period import period_bounds

    return period_bounds(ingest_day_batch(spark, data_dir), CREATED)


def distinct_rows_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the ods table, stamp and partition included."""
    return distinct_rows(_ods(spark, data_dir))


def _union_frames(spark, data_dir):
    a = _payments(spark, data_dir).select("id", "store_code", "status")
    b = _ods(spark, data_dir).select("id", "status", "store_code")
    return a, b


def union_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source (id, store_code, status) then ods (id, status, store_code), by position."""
    return union_all(_union_frames(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and ods code columns concatenated by name."""
    return union_all(_union_frames(spark, data_dir), by_name=True)


def union_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (id, status, amount) of the source or the ods table once."""
    cols = ["id", "status", "amount"]
    return union_distinct(_payments(spark, data_dir).select(cols), _ods(spark, data_dir).select(cols))


# ---------------------------------------------------------------- cleaning and versions


def clean_payments(df: DataFrame) -> DataFrame:
    """Trim and case-fold the code columns; rows that become copies count once."""
    cleaned = df.withColumns(
        {
            "status": clean_code("status"),
            "store_code": clean_code("store_code"),
            "currency": clean_code("currency", upper=True),
        }
    )
    return distinct_rows(cleaned)


def clean_payments_for_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised source payments written to the ods layer and read back."""
    run = Run(spark, "clean-payments")
    path = run.path("ods", "shop", "payments_clean")
    clean_payments(_payments(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def latest_payment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every payment id."""
    return latest_versions(_payments(spark, data_dir))


def null_profile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every source payment column."""
    return null_profile(_payments(spark, data_dir))


# ---------------------------------------------------------------- monthly reports


def monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct paying accounts per UTC month of creation."""
    months = _payments(spark, data_dir).where(F.col(CREATED).isNotNull()).withColumn("month", _month())
    counts = distinct_count(months, ["month"], "account_id", "n_accounts")
    present = months.groupBy("month").agg(F.count(F.lit(1)).alias("_rows"))
    return join_on_groups([present, counts], ["month"], "left").select(
        "month", F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts")
    )


def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying accounts per month from a HyperLogLog++ sketch (1% rsd).

    Each task builds fixed-size sketches per month and only sketches cross the
    shuffle, so memory does not grow with the number of accounts.
    """
    return (
        _payments(spark, data_dir)
        .where(F.col(CREATED).isNotNull())
        .groupBy(_month().alias("month"))
        .agg(F.approx_count_distinct("account_id", rsd=0.01).alias("n_accounts"))
    )


def amount_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per month (rank error 0.1%)."""
    amount = F.col("amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], 1000)
    return (
        _payments(spark, data_dir)
        .where(F.col(CREATED).isNotNull() & F.col("amount").isNotNull())
        .groupBy(_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("month", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sample_payments_for_audit(spark: SparkSession, data_dir: str, seed: int = 20240301) -> DataFrame:
    """A reproducible Bernoulli sample of 1% of source payments.

    Each row is drawn by a hash of the seed, its content and its number among
    equal rows, so files and cores don't matter and copies are drawn apart.
    """
    return hashed_sample(_payments(spark, data_dir), 0.01, seed)


def hashed_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    each = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *df.columns), F.lit(1_000_000))
    return each.where(draw < int(fraction * 1_000_000)).select(df.columns)


def approx_heavy_accounts(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Accounts carrying at least ``share`` of a month's payment rows.

    Counts per (month, account) are exact: the aggregate combines partially in
    every task, so a hot account costs one buffer row per task, and the month
    totals come from the same aggregate.
    """
    rows = _payments(spark, data_dir).where(F.col(CREATED).isNotNull()).withColumn("month", _month())
    per_account = rows.groupBy("month", "account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    totals = per_account.groupBy("month").agg(F.sum("est_rows").alias("m"))
    return (
        per_account.where(F.col("account_id").isNotNull())
        .join(totals, "month")
        .where(F.col("est_rows") >= F.col("m") * F.lit(share))
        .select("month", "account_id", "est_rows")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ingested more than a day after their business time, by ingest day and business month."""
    lag = F.unix_micros("ingested_at") - F.unix_micros(CREATED)
    return (
        _payments(spark, data_dir)
        .where(F.col(CREATED).isNotNull())
        .withColumn("_lag", lag)
        .where(F.col("_lag") > F.lit(MICROS_PER_DAY))
        .groupBy(utc_date("ingested_at").alias("ingest_date"), _month().alias("created_month"))
        .agg(
            F.count(F.lit(1)).alias("n_late"),
            F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        )
    )


def duplicate_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and multi-version ids per business month."""
    df = _payments(spark, data_dir)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).withColumn("month", _month())
    per_id = copies.groupBy("month", "id").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_if(F.col("_c") >= 2).alias("n_copy_groups"),
    )
    return per_id.groupBy("month").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_distinct_rows").cast("bigint").alias("n_distinct_rows"),
        F.sum("n_copy_groups").cast("bigint").alias("n_copy_groups"),
        F.count_if(F.col("n_distinct_rows") >= 2).alias("n_multi_version_ids"),
    )


def reconcile_source_vs_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, ids on each side and ids on one side only."""

    def ids(df, flag):
        return df.where(F.col(CREATED).isNotNull()).select(_month().alias("month"), "id").distinct().withColumn(flag, F.lit(True))

    src = ids(_payments(spark, data_dir), "_src")
    ods = ids(_ods(spark, data_dir), "_ods")
    both = src.join(ods, ["month", "id"], "full_outer")
    return both.groupBy("month").agg(
        F.count_if(F.col("_src").isNotNull()).alias("src_ids"),
        F.count_if(F.col("_ods").isNotNull()).alias("ods_ids"),
        F.count_if(F.col("_src").isNotNull() & F.col("_ods").isNull()).alias("only_src"),
        F.count_if(F.col("_ods").isNotNull() & F.col("_src").isNull()).alias("only_ods"),
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored partitions of the ods table with counts, time ranges and stamps."""
    summary = (
        _ods(spark, data_dir)
        .groupBy("partition_month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(CREATED).alias("min_created"),
            F.max(CREATED).alias("max_created"),
            F.max("utc_upload_dttm").alias("last_upload"),
        )
    )
    stamps = distinct_count(_ods(spark, data_dir), ["partition_month"], "utc_upload_dttm", "n_stamps")
    out = join_on_groups([summary, stamps], ["partition_month"], "left")
    return out.select(
        "partition_month", "n_rows", "min_created", "max_created",
        F.coalesce("n_stamps", F.lit(0)).cast("bigint").alias("n_stamps"), "last_upload",
    )


def _latest_clean(spark, data_dir):
    latest = latest_versions(_payments(spark, data_dir))
    return latest.withColumns({"store_code": clean_code("store_code"), "status": clean_code("status")})


def top_stores_monthly(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top stores per month by settled amount of the latest payment versions."""
    settled = _latest_clean(spark, data_dir).where(
        (F.col("status") == "settled")
        & F.col(CREATED).isNotNull()
        & F.col("store_code").isNotNull()
        & F.col("amount").isNotNull()
    )
    totals = settled.groupBy(_month().alias("month"), "store_code").agg(F.sum("amount").alias("amount_total"))
    ranked = top_k(totals, ["month"], [F.col("amount_total").desc(), F.col("store_code").asc()], k, ["store_code"])
    return ranked.select("month", F.col("rank").cast("int"), "store_code", "amount_total")


def account_activity_skew(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top accounts per month by distinct payments, with their share of the month."""
    rows = _payments(spark, data_dir).where(F.col(CREATED).isNotNull()).withColumn("month", _month())
    per_account = distinct_count(rows.where(F.col("account_id").isNotNull()), ["month", "account_id"], "id", "n_payments")
    month_ids = distinct_count(rows, ["month"], "id", "_month_ids")
    ranked = top_k(per_account, ["month"], [F.col("n_payments").desc(), F.col("account_id").asc()], k, ["account_id"])
    return ranked.join(month_ids, "month").select(
        "month",
        F.col("rank").cast("int"),
        "account_id",
        "n_payments",
        (F.col("n_payments") / F.col("_month_ids")).alias("share"),
    )


COMPARED = [CREATED, "account_id", "store_code", "status", "amount", "currency", "note"]


def ods_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes that bring the stored ods payments up to the source, with the columns that changed."""
    source = newest(_payments(spark, data_dir), "id", ["utc_updated_dttm"], COMPARED)
    stored = newest(_ods(spark, data_dir), "id", ["utc_updated_dttm", "utc_upload_dttm"], COMPARED)
    return change_feed(stored, source, "id", COMPARED)


def ods_freshness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which business months of the ods table lag behind the source.

    Per UTC month of creation: source rows and their newest ingest time, ods
    rows and their newest load stamp. A month needs a period reload when the
    source received rows after the month was last loaded, or was never loaded.
    """
    src = (
        _payments(spark, data_dir)
        .where(F.col(CREATED).isNotNull())
        .groupBy(_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("src_rows"), F.max("ingested_at").alias("src_last_ingest"))
    )
    ods = (
        _ods(spark, data_dir)
        .where(F.col(CREATED).isNotNull())
        .groupBy(_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("ods_rows"), F.max("utc_upload_dttm").alias("ods_last_upload"))
    )
    both = src.join(ods, "month", "full_outer")
    return both.select(
        "month",
        F.coalesce("src_rows", F.lit(0)).alias("src_rows"),
        "src_last_ingest",
        F.coalesce("ods_rows", F.lit(0)).alias("ods_rows"),
        "ods_last_upload",
        (F.col("src_last_ingest").isNotNull() & (F.col("ods_last_upload").isNull() | (F.col("src_last_ingest") > F.col("ods_last_upload")))).alias("needs_reload"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return.

_MONTH = "CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE)"
_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

EVENTS_IN_WINDOW_SQL = """
SELECT * FROM events WHERE ts BETWEEN TIMESTAMP '2024-01-10 00:00:00' AND TIMESTAMP '2024-01-20 00:00:00'
"""

PAYMENTS_OF_MARCH_2024_SQL = """
SELECT * FROM payment_records
WHERE utc_created_dttm BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:59.999999+00'
"""

PAYMENTS_OF_2024_02_29_SQL = """
SELECT * FROM payment_records
WHERE utc_created_dttm >= TIMESTAMPTZ '2024-02-29 00:00:00+00' AND utc_created_dttm < TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

PAYMENTS_OF_2024_03_01_SQL = """
SELECT * FROM payment_records
WHERE utc_created_dttm >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND utc_created_dttm < TIMESTAMPTZ '2024-03-02 00:00:00+00'
"""

MONTH_START_OF_PAYMENTS_SQL = f"SELECT id, utc_created_dttm, {_MONTH} AS month_start FROM payment_records"

MONTH_END_OF_PAYMENTS_SQL = """
SELECT id, utc_created_dttm, last_day(CAST(utc_created_dttm AT TIME ZONE 'UTC' AS DATE)) AS month_end FROM payment_records
"""

PAYMENTS_WITH_PARTITION_MONTH_SQL = f"SELECT *, {_MONTH} AS partition_month FROM payment_records"

ODS_RESTAMPED_SQL = """
SELECT * REPLACE (TIMESTAMPTZ '2025-01-02 03:00:00+00' AS utc_upload_dttm) FROM ods_payments
"""

ODS_RETAINED_MARCH_TO_MAY_SQL = f"""
SELECT * FROM ods_payments
WHERE {_MONTH} BETWEEN DATE '2024-03-01' AND DATE '2024-05-01'
  AND (utc_created_dttm < TIMESTAMPTZ '2024-03-10 08:00:00+00' OR utc_created_dttm > TIMESTAMPTZ '2024-05-20 17:30:00+00')
"""

BOUNDS_OF_INGEST_DAY_SQL = """
WITH b AS (SELECT * FROM payment_records
           WHERE ingested_at >= TIMESTAMPTZ '2024-10-15 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2024-10-16 00:00:00+00')
SELECT min(utc_created_dttm) AS lo, max(utc_created_dttm) AS hi,
       CAST(date_trunc('month', min(utc_created_dttm) AT TIME ZONE 'UTC') AS DATE) AS first_month,
       CAST(date_trunc('month', max(utc_created_dttm) AT TIME ZONE 'UTC') AS DATE) AS last_month,
       count(*) AS n_rows, count(*) FILTER (WHERE utc_created_dttm IS NULL) AS n_null_time
FROM b
"""

DISTINCT_ODS_ROWS_SQL = "SELECT DISTINCT * FROM ods_payments"

CODES_BY_POSITION_SQL = """
SELECT id, store_code, status FROM payment_records
UNION ALL SELECT id, status, store_code FROM ods_payments
"""

CODES_BY_NAME_SQL = """
SELECT id, store_code, status FROM payment_records
UNION ALL SELECT id, store_code, status FROM ods_payments
"""

DISTINCT_ID_STATUS_AMOUNT_SQL = """
SELECT id, status, amount FROM payment_records
UNION SELECT id, status, amount FROM ods_payments
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT DISTINCT * REPLACE (
    lower(trim(status, {_TRIM})) AS status,
    lower(trim(store_code, {_TRIM})) AS store_code,
    upper(trim(currency, {_TRIM})) AS currency)
FROM payment_records
"""

LATEST_VERSIONS_SQL = """
SELECT * FROM payment_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY utc_updated_dttm DESC) = 1
"""

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM payment_records"
    for c in ["id", "utc_created_dttm", "utc_updated_dttm", "ingested_at", "account_id", "store_code", "status", "amount", "currency", "note"]
)

MONTHLY_ACTIVE_ACCOUNTS_SQL = f"""
SELECT {_MONTH} AS month, count(DISTINCT account_id) AS n_accounts
FROM payment_records WHERE utc_created_dttm IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, {_MONTH} AS created_month,
       count(*) AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(utc_created_dttm)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM payment_records
WHERE utc_created_dttm IS NOT NULL AND epoch_us(ingested_at) - epoch_us(utc_created_dttm) > 86400000000
GROUP BY 1, 2
"""

DUPLICATE_ROWS_BY_MONTH_SQL = f"""
WITH copies AS (SELECT *, count(*) AS c FROM payment_records GROUP BY ALL),
per_id AS (SELECT {_MONTH} AS month, id, sum(c) AS n_rows, count(*) AS n_distinct,
                  count(*) FILTER (WHERE c >= 2) AS n_copy FROM copies GROUP BY 1, 2)
SELECT month, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_distinct) AS BIGINT) AS n_distinct_rows,
       CAST(sum(n_copy) AS BIGINT) AS n_copy_groups, count(*) FILTER (WHERE n_distinct >= 2) AS n_multi_version_ids
FROM per_id GROUP BY month
"""

SOURCE_VS_ODS_SQL = f"""
WITH s AS (SELECT DISTINCT {_MONTH} AS month, id FROM payment_records WHERE utc_created_dttm IS NOT NULL),
o AS (SELECT DISTINCT {_MONTH} AS month, id FROM ods_payments WHERE utc_created_dttm IS NOT NULL),
j AS (SELECT coalesce(s.month, o.month) AS month, s.id AS sid, o.id AS oid FROM s FULL OUTER JOIN o ON s.month = o.month AND s.id = o.id)
SELECT month, count(sid) AS src_ids, count(oid) AS ods_ids,
       count(*) FILTER (WHERE oid IS NULL) AS only_src, count(*) FILTER (WHERE sid IS NULL) AS only_ods
FROM j GROUP BY month
"""

PARTITION_INVENTORY_SQL = """
SELECT partition_month, count(*) AS n_rows, min(utc_created_dttm) AS min_created, max(utc_created_dttm) AS max_created,
       count(DISTINCT utc_upload_dttm) AS n_stamps, max(utc_upload_dttm) AS last_upload
FROM ods_payments GROUP BY partition_month
"""

TOP_FIVE_STORES_SQL = f"""
WITH latest AS (SELECT * REPLACE (lower(trim(store_code, {_TRIM})) AS store_code, lower(trim(status, {_TRIM})) AS status)
                FROM payment_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY utc_updated_dttm DESC) = 1),
totals AS (SELECT {_MONTH} AS month, store_code, sum(amount) AS amount_total FROM latest
           WHERE status = 'settled' AND utc_created_dttm IS NOT NULL AND store_code IS NOT NULL AND amount IS NOT NULL
           GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY amount_total DESC, store_code) AS INT) AS rank,
       store_code, amount_total
FROM totals QUALIFY rank <= 5
"""

TOP_THREE_ACCOUNTS_SQL = f"""
WITH r AS (SELECT {_MONTH} AS month, * FROM payment_records WHERE utc_created_dttm IS NOT NULL),
acc AS (SELECT month, account_id, count(DISTINCT id) AS n_payments FROM r WHERE account_id IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT month, count(DISTINCT id) AS n FROM r GROUP BY 1)
SELECT acc.month, CAST(row_number() OVER (PARTITION BY acc.month ORDER BY n_payments DESC, account_id) AS INT) AS rank,
       account_id, n_payments, n_payments / n AS share
FROM acc JOIN tot USING (month) QUALIFY rank <= 3
"""

ODS_FRESHNESS_SQL = f"""
WITH s AS (SELECT {_MONTH} AS month, count(*) AS src_rows, max(ingested_at) AS src_last_ingest
           FROM payment_records WHERE utc_created_dttm IS NOT NULL GROUP BY 1),
o AS (SELECT {_MONTH} AS month, count(*) AS ods_rows, max(utc_upload_dttm) AS ods_last_upload
      FROM ods_payments WHERE utc_created_dttm IS NOT NULL GROUP BY 1)
SELECT coalesce(s.month, o.month) AS month, coalesce(src_rows, 0) AS src_rows, src_last_ingest,
       coalesce(ods_rows, 0) AS ods_rows, ods_last_upload,
       src_last_ingest IS NOT NULL AND (ods_last_upload IS NULL OR src_last_ingest > ods_last_upload) AS needs_reload
FROM s FULL OUTER JOIN o ON s.month = o.month
"""


def _newest_sql(table: str, order: list[str]) -> str:
    ranks = ", ".join(f"{c} DESC NULLS LAST" for c in [*order, *COMPARED])
    return f"SELECT id, {', '.join(COMPARED)} FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ranks}) = 1"


ODS_CHANGE_FEED_SQL = f"""
WITH s AS ({_newest_sql("payment_records", ["utc_updated_dttm"])}), o AS ({_newest_sql("ods_payments", ["utc_updated_dttm", "utc_upload_dttm"])}),
c AS (SELECT coalesce(s.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'I' WHEN s.id IS NULL THEN 'D' ELSE 'U' END AS op,
             list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) AS changed,
             {", ".join(f"s.{c}" for c in COMPARED)}
      FROM s FULL JOIN o ON s.id = o.id)
SELECT id, op, CASE WHEN op = 'U' THEN changed END AS changed_columns, {", ".join(COMPARED)} FROM c WHERE op <> 'U' OR len(changed) > 0
"""
