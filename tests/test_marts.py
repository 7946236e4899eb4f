"""Marts over several sources, and revenue as it was known at each close."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from strata.plans import marts
from tests.conftest import data_root
from tests.helpers import assert_same_bag, duckdb_rows

PAYMENTS = "id long, utc_created_dttm timestamp, utc_updated_dttm timestamp, ingested_at timestamp, account_id long, status string, amount decimal(12,2), currency string"


def day(month: int, number: int, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, number, tzinfo=dt.timezone.utc)


def test_account_activity_on_odd_tables(spark):
    odd = f"{data_root()}/odd"
    assert_same_bag(marts.account_activity_mart(spark, odd), odd, marts.ACCOUNT_ACTIVITY_SQL)


def test_a_payment_moves_between_groups_from_close_to_close(spark):
    # Payments made up for the test: one is late, one changes its month, an old version arrives after a newer one.
    rows = [
        (1, day(1, 5), day(1, 5), day(1, 5), 1, "settled", decimal.Decimal("10.00"), "EUR"),
        (1, day(2, 5), day(3, 5), day(3, 5), 1, "settled", decimal.Decimal("10.00"), "EUR"),
        (1, day(1, 5), day(1, 6), day(4, 1), 1, "pending", decimal.Decimal("99.00"), "EUR"),
        (2, None, day(1, 6), day(1, 6), 1, "settled", decimal.Decimal("5.00"), "EUR"),
    ]
    found = marts.revenue_at_closes(spark.createDataFrame(rows + rows[:2], PAYMENTS)).collect()
    close = lambda month: dt.date(2024, month, 1)
    assert sorted((r.close_date, r.month, r.n_payments, int(r.amount_total), int(r.change)) for r in found) == [
        (close(2), close(1), 1, 10, 10), (close(3), close(1), 1, 10, 0),
        (close(4), close(1), 0, 0, -10), (close(4), close(2), 1, 10, 10),
        (close(5), close(1), 0, 0, 0), (close(5), close(2), 1, 10, 0),
    ]
    assert marts.revenue_at_closes(spark.createDataFrame([], PAYMENTS)).count() == 0


def test_united_sources_hold_each_distinct_row_once(spark, sf0001):
    table = marts.unite_sources_into_ods(spark, sf0001)
    march = "utc_created_dttm >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND utc_created_dttm < TIMESTAMPTZ '2024-04-01 00:00:00+00'"
    stored = f"""
    SELECT DISTINCT 'table' AS source, CAST(id AS VARCHAR) AS source_id, utc_created_dttm, account_id, status, amount, currency FROM payment_records WHERE {march}
    UNION ALL SELECT DISTINCT 'collection', _id, utc_created_dttm, buyer.id, NULL, amount, NULL FROM purchase_docs WHERE {march}
    """
    assert_same_bag(table.where("source <> 'drops'").drop("utc_upload_dttm", "partition_month"), sf0001, stored)
    assert [(r.partition_month, r.n) for r in table.groupBy("partition_month").agg(F.count_distinct("utc_upload_dttm").alias("n")).collect()] == [(dt.date(2024, 3, 1), 1)]
    # Records on lines of their own that DuckDB reads, too; the table also holds those of arrays.
    plain = duckdb_rows(sf0001, "SELECT DISTINCT line->>'$.id' FROM drop_lines WHERE json_valid(line) AND starts_with(line, '{') AND starts_with(line->>'$.utc_created_dttm', '2024-03-1')")
    drops = {r.source_id for r in table.where("source = 'drops'").collect()}
    assert plain and {i for (i,) in plain if i and i.isdigit()} <= drops


def test_records_of_all_sources_share_one_schema(spark):
    # Drop lines made up for the test: an object, an array and a cut-off line.
    lines = [
        ('{"id": 7, "utc_created_dttm": "2024-03-05T10:00:00Z", "account_id": 3, "status": " Settled", "amount": "1.50", "currency": "eur"}',),
        ('[{"id": 8, "utc_created_dttm": null}]',), ('{"id": 9, "utc_cre',),
    ]
    drops = spark.createDataFrame([("d", *line) for line in lines], "drop_path string, line string")
    docs = spark.createDataFrame([("a", day(3, 1), None, None)], "_id string, utc_created_dttm timestamp, amount decimal(12,2), buyer struct<id:long,city:string>")
    found = marts.unite_sources(drops, spark.createDataFrame([], PAYMENTS), docs).drop("utc_created_dttm").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        ("drops", "7", 3, " Settled", decimal.Decimal("1.50"), "eur"), ("drops", "8", None, None, None, None), ("collection", "a", None, None, None, None),
    ]
