"""Sequences of period loads against the period rule applied step by step in DuckDB."""

import datetime as dt

import duckdb

from strata.plans import loads
from tests.helpers import TABLES, duck_bag, spark_bag

MONTH = "CAST(date_trunc('month', utc_created_dttm AT TIME ZONE 'UTC') AS DATE)"


def replay(data_dir, batches):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(f"CREATE TABLE state AS SELECT * REPLACE ({MONTH} AS partition_month) FROM ods_payments")
    for batch in batches:
        con.execute(f"CREATE TABLE next AS {loads.period_load_sql('SELECT * FROM state', batch)}")
        con.execute("DROP TABLE state")
        con.execute("ALTER TABLE next RENAME TO state")
    return [tuple(r) for r in con.execute("SELECT * FROM state").fetchall()]


def test_replay_of_a_week(spark, sf001):
    batches = []
    for i in range(7):
        day = dt.date(2024, 11, 1) + dt.timedelta(days=i)
        stamp = f"{(day + dt.timedelta(days=1)).isoformat()} 02:00:00+00"
        batches.append(
            f"SELECT *, TIMESTAMPTZ '{stamp}' AS utc_upload_dttm, {MONTH} AS partition_month FROM payment_records "
            f"WHERE ingested_at >= TIMESTAMPTZ '{day} 00:00:00+00' AND ingested_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY "
            "AND utc_created_dttm IS NOT NULL"
        )
    got = loads.replay_daily_period_loads(spark, sf001)
    assert spark_bag(got) == duck_bag(replay(sf001, batches), got.schema)


def test_backfill_of_half_a_year(spark, sf001):
    batches = []
    for i in range(6):
        first = dt.date(2024, i + 1, 1)
        stamp = (dt.datetime(2025, 1, 5) + dt.timedelta(hours=i)).isoformat(sep=" ")
        batches.append(
            f"SELECT DISTINCT *, TIMESTAMPTZ '{stamp}+00' AS utc_upload_dttm, {MONTH} AS partition_month FROM ("
            f"SELECT * FROM payment_records WHERE {MONTH} = DATE '{first}' "
            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY utc_updated_dttm DESC) = 1)"
        )
    got = loads.backfill_months(spark, sf001)
    assert spark_bag(got) == duck_bag(replay(sf001, batches), got.schema)
