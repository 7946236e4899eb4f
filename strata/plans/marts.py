"""Marts that combine several sources, and what was known of revenue at each month close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.time import month_start
from strata.model import Layer
from strata.operators.documents import copy_groups
from strata.operators.drops import parse_drop_records
from strata.operators.scd import attach_versions
from strata.operators.versions import latest_versions
from strata.operators.window import filter_window
from strata.plans.accounts import ACCOUNT_TRACKED, ACCOUNT_VERSIONS_SQL, account_versions
from strata.plans.common import DEFAULT_LOADED_AT, UTC, Run, read_input
from strata.plans.documents import DOC_COPY_GROUPS_SQL
from strata.plans.payments import CREATED, LATEST_VERSIONS_SQL
from strata.sinks.catalog import load_period, load_snapshot
from strata.sources.collection import read_collection

MARCH = (dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=UTC))
ACTIVITY_COLUMNS = ["account_id", "month", "n_payments", "n_refunds", "n_purchases", "purchase_total", *ACCOUNT_TRACKED]


# ---------------------------------------------------------------- account activity


def account_activity(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Payments, refunds and purchases per account and UTC month of creation.

    Payments count in their newest version and purchases once for all retries,
    so rows that are sent again change nothing. Both kinds are summed in one
    aggregate; rows without a time or an account are left out.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    paid = latest_versions(payments.select("id", "utc_updated_dttm", CREATED, "account_id", "amount")).select(
        "account_id", month_start(CREATED).alias("month"), one.alias("n_payments"),
        F.when(F.col("amount") < 0, one).otherwise(none).alias("n_refunds"), none.alias("n_purchases"),
        F.lit(None).cast(docs.schema["amount"].dataType).alias("purchase_total"),
    )
    bought = copy_groups(docs, "_id").select(
        F.col("buyer.id").alias("account_id"), month_start(CREATED).alias("month"), none.alias("n_payments"),
        none.alias("n_refunds"), one.alias("n_purchases"), F.col("amount").alias("purchase_total"),
    )
    counts = ["n_payments", "n_refunds", "n_purchases", "purchase_total"]
    known = paid.unionByName(bought).where("account_id IS NOT NULL AND month IS NOT NULL")
    return known.groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in counts])


def last_instant(month: str) -> Column:
    """The last microsecond of the UTC month that starts on a date."""
    return F.timestamp_micros(F.unix_date(F.add_months(month, 1)).cast("bigint") * 86_400_000_000 - 1)


def account_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the monthly account mart: activity, with tier and city as they were when the month ended."""
    activity = account_activity(read_input(spark, data_dir, "payment_records"), read_input(spark, data_dir, "purchase_docs"))
    versions = account_versions(read_input(spark, data_dir, "account_changes"))
    rows = attach_versions(activity.withColumn("month_end", last_instant("month")), versions, "account_id", "month_end", "account_id", ACCOUNT_TRACKED)
    mart = Run(spark, "account-activity").table("shop", "account_activity", Layer.MART, "month")
    load_snapshot(spark, rows.select(ACTIVITY_COLUMNS), mart, DEFAULT_LOADED_AT)
    return spark.table(mart.qualified).select(ACTIVITY_COLUMNS)


# ---------------------------------------------------------------- sources in one table


def unite_sources(drop_lines: DataFrame, payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Records of the raw drops, the payments table and the purchase collection in one schema."""
    shared = [CREATED, "account_id", "status", "amount", "currency"]
    from_payments = lambda df, source: df.select(F.lit(source).alias("source"), F.col("id").cast("string").alias("source_id"), *shared)
    nothing = F.lit(None).cast("string")
    purchases = docs.select(
        F.lit("collection").alias("source"), F.col("_id").alias("source_id"), CREATED, F.col("buyer.id").alias("account_id"),
        nothing.alias("status"), "amount", nothing.alias("currency"),
    )
    drops = parse_drop_records(drop_lines, ["drop_path"])
    return from_payments(drops, "drops").unionByName(from_payments(payments, "table")).unionByName(purchases)


def unite_sources_into_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load March 2024 of all three sources into one ods table."""
    table = Run(spark, "unite-sources").table("shop", "transactions", Layer.ODS, CREATED)
    docs = read_collection(spark, "parquet", path=f"{data_dir.rstrip('/')}/purchase_docs.parquet", start=MARCH[0], end=MARCH[1])
    rows = unite_sources(read_input(spark, data_dir, "drop_lines"), read_input(spark, data_dir, "payment_records"), docs)
    load_period(spark, filter_window(rows, *MARCH), table, DEFAULT_LOADED_AT)
    return spark.table(table.qualified)


# ---------------------------------------------------------------- revenue as it was known


def revenue_at_closes(payments: DataFrame) -> DataFrame:
    """Payments and revenue per currency and UTC month of creation, as known at every later month close.

    A close is the first instant of a UTC month and knows the rows ingested
    before it; a payment counts with its newest known version. Each payment
    gives a row only for the closes at which it changes: it leaves its old
    group and enters the new one. The sums of these changes, a table as small
    as the calendar, then run on from close to close.
    """
    close = F.add_months(month_start("ingested_at"), 1)
    version = F.struct("utc_updated_dttm", month_start(CREATED).alias("month"), "currency", "amount")
    arrived = payments.where("ingested_at IS NOT NULL").groupBy("id", close.alias("close_date")).agg(F.max(version).alias("new"))
    by_close = Window.partitionBy("id").orderBy("close_date")
    known = arrived.withColumn("new", F.max("new").over(by_close.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("old", F.lag("new").over(by_close)).where(~F.col("new").eqNullSafe(F.col("old")))
    amount = lambda side: F.coalesce(F.col(f"{side}.amount"), F.lit(0).cast(payments.schema["amount"].dataType))
    step = lambda side, n, value: F.struct(F.col(f"{side}.month").alias("month"), F.col(f"{side}.currency").alias("currency"), F.lit(n).alias("n"), value.alias("amount"))
    steps = known.select("close_date", F.explode(F.array(step("new", 1, amount("new")), step("old", -1, -amount("old")))).alias("step")).select("close_date", "step.*")
    moved = steps.where("month IS NOT NULL").groupBy("close_date", "month", "currency").agg(F.sum("n").alias("n"), F.sum("amount").alias("moved"))

    group = Window.partitionBy("month", "currency").orderBy("close_date")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    last = payments.agg(F.add_months(month_start(F.max("ingested_at")), 1)).first()[0]
    until = F.coalesce(F.add_months(F.lead("close_date").over(group), -1), F.lit(last).cast("date"))
    totals = moved.select("*", F.sum("n").over(so_far).alias("n_payments"), F.sum("moved").over(so_far).alias("amount_total"), until.alias("until"))
    closes = totals.withColumn("close", F.explode(F.sequence("close_date", "until", F.expr("INTERVAL 1 MONTH"))))
    money = lambda c: c.cast("decimal(22,2)")
    change = F.when(F.col("close") == F.col("close_date"), F.col("moved")).otherwise(F.lit(0))
    return closes.select(
        F.col("close").alias("close_date"), "month", "currency", "n_payments", money(F.col("amount_total")).alias("amount_total"), money(change).alias("change")
    )


def revenue_as_known_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each business month's revenue moved from close to close as late payments and new versions came in."""
    return revenue_at_closes(read_input(spark, data_dir, "payment_records"))


# DuckDB SQL over the input tables, stating what the jobs above return.

_MONTH = "CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE)"

ACCOUNT_ACTIVITY_SQL = f"""
WITH v AS ({ACCOUNT_VERSIONS_SQL}),
p AS (SELECT account_id, {_MONTH} AS month, count(*) AS n_payments, count(*) FILTER (WHERE amount < 0) AS n_refunds FROM ({LATEST_VERSIONS_SQL}) GROUP BY 1, 2),
d AS (SELECT buyer.id AS account_id, {_MONTH} AS month, count(*) AS n_purchases, sum(amount) AS purchase_total
      FROM purchase_docs WHERE _id IN (SELECT _id FROM ({DOC_COPY_GROUPS_SQL})) GROUP BY 1, 2),
a AS (SELECT account_id, month, coalesce(n_payments, 0) AS n_payments, coalesce(n_refunds, 0) AS n_refunds, coalesce(n_purchases, 0) AS n_purchases, purchase_total
      FROM p FULL JOIN d USING (account_id, month) WHERE account_id IS NOT NULL AND month IS NOT NULL)
SELECT a.*, v.tier, v.city FROM a LEFT JOIN v ON a.account_id = v.account_id
  AND v.valid_from AT TIME ZONE 'UTC' < a.month + INTERVAL 1 MONTH AND (v.valid_to IS NULL OR v.valid_to AT TIME ZONE 'UTC' >= a.month + INTERVAL 1 MONTH)
"""

REVENUE_AT_CLOSES_SQL = f"""
WITH r AS (SELECT *, ingested_at AT TIME ZONE 'UTC' AS arrived, {_MONTH} AS month FROM payment_records),
c AS (SELECT unnest(generate_series(date_trunc('month', min(arrived)), date_trunc('month', max(arrived)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS close FROM r),
k AS (SELECT close, r.* FROM c JOIN r ON arrived < close QUALIFY row_number() OVER (PARTITION BY close, id ORDER BY utc_updated_dttm DESC) = 1),
g AS (SELECT close, month, currency, count(*) AS n, coalesce(sum(amount), 0) AS total FROM k WHERE month IS NOT NULL GROUP BY ALL),
f AS (SELECT month, currency, min(close) AS first FROM g GROUP BY ALL),
t AS (SELECT c.close, f.month, f.currency, coalesce(n, 0) AS n, coalesce(total, 0) AS total FROM f JOIN c ON c.close >= f.first
      LEFT JOIN g ON g.close = c.close AND g.month = f.month AND g.currency IS NOT DISTINCT FROM f.currency)
SELECT CAST(close AS DATE) AS close_date, month, currency, n AS n_payments, total AS amount_total,
       total - coalesce(lag(total) OVER (PARTITION BY month, currency ORDER BY close), 0) AS change FROM t
"""
