"""Jobs over the purchase document collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import month_start
from strata.model import Layer
from strata.operators.aggregates import distinct_count, join_on_groups
from strata.operators.documents import copy_groups, flatten_array, map_key_profile
from strata.operators.window import filter_window
from strata.plans.common import UTC, Run, read_input
from strata.sinks.catalog import load_period, load_snapshot
from strata.sources.collection import read_collection

DOC_COLUMNS = ["_id", "order_ref", "utc_created_dttm", "amount", "buyer", "lines", "attrs"]


def _docs(spark, data_dir):
    return read_input(spark, data_dir, "purchase_docs")


def read_collection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents created in June 2024, nested types intact.

    The collection is read through the generic connector path with the format
    and options a deployment configures; here it is stored as Parquet.
    """
    return read_collection(
        spark,
        "parquet",
        path=f"{data_dir.rstrip('/')}/purchase_docs.parquet",
        start=dt.datetime(2024, 6, 1, tzinfo=UTC),
        end=dt.datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=UTC),
    )


def docs_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased line of every document."""
    return flatten_array(_docs(spark, data_dir), ["_id", "order_ref"], "lines", ["sku", "qty"])


def docs_dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse client retries: documents equal on all fields but _id become one."""
    return copy_groups(_docs(spark, data_dir), "_id").select("_id", "order_ref", "n_copies")


def docs_attr_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct values per free attribute key."""
    return map_key_profile(_docs(spark, data_dir), "_id", "attrs")


def docs_monthly_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly documents, buyers, units and amount after collapsing retries."""
    docs = copy_groups(_docs(spark, data_dir), "_id").withColumn("month", month_start("utc_created_dttm"))
    units = F.aggregate("lines", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["qty"].cast("bigint"), F.lit(0).cast("bigint")))
    totals = docs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"),
        F.sum("amount").alias("amount_total"),
    )
    buyers = distinct_count(docs, ["month"], F.col("buyer.id"), "n_buyers")
    return join_on_groups([totals, buyers], ["month"], "left").select(
        "month", "n_docs", F.coalesce("n_buyers", F.lit(0)).cast("bigint").alias("n_buyers"), "units", "amount_total"
    )


def period_load_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-load documents of mid-June to August 2024 over a snapshot taken on 2 July.

    Nested types survive both loads; exact copies collapse with maps compared
    as entry sets.
    """
    run = Run(spark, "period-docs")
    docs = _docs(spark, data_dir)
    ref = run.table("shop", "purchases", Layer.ODS, "utc_created_dttm")
    created = F.col("utc_created_dttm")
    snapshot = docs.where(created.isNull()).unionByName(filter_window(docs, end=dt.datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=UTC)))
    load_snapshot(spark, snapshot, ref, dt.datetime(2024, 7, 2, tzinfo=UTC))
    batch = filter_window(
        docs,
        start=dt.datetime(2024, 6, 15, tzinfo=UTC),
        end=dt.datetime(2024, 8, 31, 23, 59, 59, 999999, tzinfo=UTC),
    )
    load_period(spark, batch, ref, dt.datetime(2024, 9, 1, tzinfo=UTC))
    return spark.table(ref.qualified).select(*DOC_COLUMNS, "utc_upload_dttm", "partition_month")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return. Maps
# are compared through their sorted entries.

_SORTED_ATTRS = "list_sort(map_entries(attrs))"

DOCS_OF_JUNE_2024_SQL = """
SELECT * FROM purchase_docs
WHERE utc_created_dttm BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'
"""

DOC_LINES_SQL = """
SELECT _id, order_ref, CAST(i AS INT) AS line_pos, lines[i].sku AS sku, lines[i].qty AS qty
FROM (SELECT *, unnest(generate_series(1, len(lines))) AS i FROM purchase_docs WHERE len(lines) > 0)
"""

DOC_COPY_GROUPS_SQL = f"""
SELECT min(_id) AS _id, order_ref, count(*) AS n_copies FROM purchase_docs
GROUP BY order_ref, utc_created_dttm, amount, buyer, lines, {_SORTED_ATTRS}
"""

ATTR_KEY_PROFILE_SQL = """
SELECT e.key AS attr_key, count(DISTINCT _id) AS n_docs, count(DISTINCT e.value) AS n_values
FROM (SELECT _id, unnest(map_entries(attrs)) AS e FROM purchase_docs) GROUP BY 1
"""

MONTHLY_BASKET_SQL = f"""
WITH d AS (SELECT any_value(utc_created_dttm) AS utc_created_dttm, any_value(amount) AS amount,
                  any_value(buyer) AS buyer, any_value(lines) AS lines
           FROM purchase_docs GROUP BY order_ref, utc_created_dttm, amount, buyer, lines, {_SORTED_ATTRS})
SELECT CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_docs,
       count(DISTINCT buyer.id) AS n_buyers,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(lines, lambda x: x.qty)), 0)), 0) AS BIGINT) AS units,
       sum(amount) AS amount_total
FROM d GROUP BY 1
"""


def _docs_stamped(where: str, stamp: str) -> str:
    return (
        f"SELECT *, TIMESTAMPTZ '{stamp}' AS utc_upload_dttm, "
        "CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE) AS partition_month "
        f"FROM purchase_docs WHERE {where}"
    )


def _period_docs_sql() -> str:
    from strata.plans.loads import period_load_sql

    stored = _docs_stamped("utc_created_dttm IS NULL OR utc_created_dttm < TIMESTAMPTZ '2024-07-01 00:00:00+00'", "2024-07-02 00:00:00+00")
    batch = _docs_stamped(
        "utc_created_dttm BETWEEN TIMESTAMPTZ '2024-06-15 00:00:00+00' AND TIMESTAMPTZ '2024-08-31 23:59:59.999999+00'",
        "2024-09-01 00:00:00+00",
    )
    return period_load_sql(stored, batch)


DOCS_AFTER_PERIOD_LOAD_SQL = _period_docs_sql()
