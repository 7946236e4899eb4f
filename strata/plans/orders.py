"""Order and line-item reloads: a snapshot, then a restated period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.model import Layer
from strata.operators.window import filter_window
from strata.plans.common import UTC, Run, read_input
from strata.sinks.catalog import load_period, load_snapshot

ORDERS_SNAPSHOT_AT = dt.datetime(2025, 1, 1, tzinfo=UTC)
ORDERS_RESTATED_AT = dt.datetime(2025, 1, 2, tzinfo=UTC)


def restated_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order counts and revenue after a restatement.

    Snapshot-load the orders of 1995 into ``sales.ods_orders`` (partitioned by
    the month of ``o_orderdate``), then period-load a restatement of 10 March
    to 20 May: every order in that window except each tenth key, with status
    'R'. The bounds come from the batch's own rows. Read the table back and
    count orders, restated orders and revenue in cents per ``yyyy-MM`` month.
    """
    run = Run(spark, "restated-orders")
    orders = read_input(spark, data_dir, "orders")
    ref = run.table("sales", "orders", Layer.ODS, "o_orderdate")
    load_snapshot(spark, filter_window(orders, end="1995-12-31", column="o_orderdate"), ref, ORDERS_SNAPSHOT_AT)
    restated = (
        filter_window(orders, start="1995-03-10", end="1995-05-20", column="o_orderdate")
        .where(F.col("o_orderkey") % 10 != 0)
        .withColumn("o_orderstatus", F.lit("R"))
    )
    load_period(spark, restated, ref, ORDERS_RESTATED_AT)
    table = spark.table(ref.qualified)
    return table.groupBy(F.date_format("o_orderdate", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("o_orderstatus") == "R").alias("n_restated"),
        F.sum(F.round(F.col("o_totalprice") * 100).cast("bigint")).alias("revenue_cents"),
    )


def lineitem_quarter_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items by ship month after restating the first quarter of 1995.

    Snapshot-load all line items partitioned by ship month, then period-load
    the rows shipped from 1 January to 31 March 1995 with ``l_linestatus`` set
    to 'R'. Only the three spanned month partitions are rewritten. Returns the
    rows and restated rows per ``yyyy-MM`` ship month.
    """
    run = Run(spark, "lineitem-reload")
    items = read_input(spark, data_dir, "lineitem")
    ref = run.table("sales", "lineitem", Layer.ODS, "l_shipdate")
    load_snapshot(spark, items, ref, ORDERS_SNAPSHOT_AT)
    restated = filter_window(items, start="1995-01-01", end="1995-03-31", column="l_shipdate").withColumn(
        "l_linestatus", F.lit("R")
    )
    load_period(spark, restated, ref, ORDERS_RESTATED_AT)
    table = spark.table(ref.qualified)
    return table.groupBy(F.date_format("l_shipdate", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("l_linestatus") == "R").alias("n_restated"),
    )


def customer_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the unpartitioned ``sales.ods_customer`` table with a stamped snapshot."""
    run = Run(spark, "customer-snapshot")
    ref = run.table("sales", "customer", Layer.ODS, None)
    load_snapshot(spark, read_input(spark, data_dir, "customer"), ref, dt.datetime(2025, 1, 2, 3, tzinfo=UTC))
    return spark.table(ref.qualified)


# DuckDB SQL over the input tables stating what the jobs above return.
RESTATED_ORDERS_MONTHLY_SQL = """
WITH target AS (SELECT * FROM orders WHERE o_orderdate < TIMESTAMP '1996-01-01'),
batch AS (SELECT * REPLACE ('R' AS o_orderstatus) FROM orders
          WHERE o_orderdate >= TIMESTAMP '1995-03-10' AND o_orderdate < TIMESTAMP '1995-05-21'
            AND o_orderkey % 10 <> 0),
b AS (SELECT min(o_orderdate) AS lo, max(o_orderdate) AS hi FROM batch),
loaded AS (SELECT target.* FROM target, b WHERE o_orderdate < lo OR o_orderdate > hi
           UNION ALL SELECT * FROM (SELECT DISTINCT * FROM batch))
SELECT strftime(o_orderdate, '%Y-%m') AS month, count(*) AS n_orders,
       count(*) FILTER (WHERE o_orderstatus = 'R') AS n_restated,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
FROM loaded GROUP BY 1
"""

LINEITEM_QUARTER_RELOAD_SQL = """
WITH batch AS (SELECT * REPLACE ('R' AS l_linestatus) FROM lineitem
               WHERE l_shipdate >= TIMESTAMP '1995-01-01' AND l_shipdate < TIMESTAMP '1995-04-01'),
b AS (SELECT min(l_shipdate) AS lo, max(l_shipdate) AS hi,
             date_trunc('month', min(l_shipdate)) AS m_lo, date_trunc('month', max(l_shipdate)) AS m_hi FROM batch),
untouched AS (SELECT lineitem.* FROM lineitem, b
              WHERE l_shipdate IS NULL OR date_trunc('month', l_shipdate) NOT BETWEEN m_lo AND m_hi),
rewritten AS (SELECT DISTINCT * FROM (
                SELECT lineitem.* FROM lineitem, b
                WHERE date_trunc('month', l_shipdate) BETWEEN m_lo AND m_hi AND (l_shipdate < lo OR l_shipdate > hi)
                UNION ALL SELECT * FROM batch)),
loaded AS (SELECT * FROM untouched UNION ALL SELECT * FROM rewritten)
SELECT strftime(l_shipdate, '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE l_linestatus = 'R') AS n_restated
FROM loaded GROUP BY 1
"""

CUSTOMER_SNAPSHOT_LOAD_SQL = """
SELECT *, TIMESTAMPTZ '2025-01-02 03:00:00+00' AS utc_upload_dttm FROM customer
"""
