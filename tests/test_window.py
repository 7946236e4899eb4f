import datetime as dt

import pytest

from strata.operators.window import filter_window, rows_for_today, rows_for_yesterday
from tests.fixtures import SOURCE_ROWS, SOURCE_SCHEMA, t


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame(SOURCE_ROWS, SOURCE_SCHEMA)


def ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize(
    "start,end,expected",
    [
        (t(2024, 1, 10), t(2024, 1, 20), [2, 3]),
        (t(2024, 1, 10), None, [2, 3, 4]),
        (None, t(2024, 1, 20), [1, 2, 3]),
        (None, dt.date(2024, 1, 20), [1, 2, 3, 4]),
        (None, "2024-01-20", [1, 2, 3, 4]),
        ("2024-01-10T00:00:00", "2024-01-20 00:00:00", [2, 3]),
        (None, None, [1, 2, 3, 4, 5]),
        (t(2024, 1, 21), t(2024, 1, 10), []),
    ],
)
def test_inclusive_optional_bounds(source, start, end, expected):
    assert ids(filter_window(source, start, end)) == expected


def test_no_bounds_needs_no_column(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert filter_window(df).collect() == df.collect()


def test_unsupported_bound_raises(source):
    with pytest.raises(TypeError):
        filter_window(source, start=20240110)


def test_naive_bounds_are_utc(spark, source):
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ids(filter_window(source, dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20))) == [2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_today_and_yesterday(source):
    assert ids(rows_for_today(source, dt.date(2024, 1, 10))) == [2]
    assert ids(rows_for_yesterday(source, dt.date(2024, 1, 10))) == [1]


def test_window_is_pushed_to_the_scan(spark, sf0001):
    df = filter_window(spark.read.parquet(f"{sf0001}/payment_records.parquet"), t(2024, 3, 1), t(2024, 3, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(utc_created_dttm), GreaterThanOrEqual(utc_created_dttm" in plan
