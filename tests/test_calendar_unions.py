import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.time import month_end, month_start, utc_date
from strata.operators.sets import distinct_rows, union_all, union_distinct
from strata.operators.stamps import stamp_load_time, with_partition_month
from tests.fixtures import t


def test_month_edges(spark):
    days = [dt.date(2024, 2, 29), dt.date(2023, 2, 1), dt.date(2023, 12, 15), dt.date(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select("d", month_start("d", df.schema["d"].dataType).alias("s"), month_end("d", df.schema["d"].dataType).alias("e"), F.date_sub("d", 1).alias("y"))
    got = {r.d: (r.s, r.e, r.y) for r in out.collect()}
    assert got[dt.date(2024, 2, 29)] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 2, 28))
    assert got[dt.date(2023, 2, 1)] == (dt.date(2023, 2, 1), dt.date(2023, 2, 28), dt.date(2023, 1, 31))
    assert got[dt.date(2023, 12, 15)] == (dt.date(2023, 12, 1), dt.date(2023, 12, 31), dt.date(2023, 12, 14))
    assert got[dt.date(2024, 1, 1)] == (dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2023, 12, 31))


def test_utc_month_does_not_follow_session_zone(spark):
    df = spark.createDataFrame([(t(2024, 1, 31, 23, 30),), (None,)], "c timestamp")
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = df.select(utc_date("c").alias("d"), month_start("c").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert rows[0].d == dt.date(2024, 1, 31) and rows[0].m == dt.date(2024, 1, 1)
    assert rows[1].d is None and rows[1].m is None


def test_unions(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(1, 2)], "b int, a int")
    assert [tuple(r) for r in union_all([a, b]).collect()] == [(1, 2), (1, 2)]
    assert sorted(tuple(r) for r in union_all([a, b], by_name=True).collect()) == [(1, 2), (2, 1)]
    assert union_all([a, b]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        union_all([])
    with pytest.raises(ValueError):
        union_all([a, spark.createDataFrame([(1,)], "a int")], by_name=True)


def test_distinct_with_maps_and_nulls(spark):
    rows = [(1, {"x": "1", "y": "2"}, None), (1, {"y": "2", "x": "1"}, None), (1, None, "a"), (1, None, "a"), (1, {}, "a")]
    df = spark.createDataFrame(rows, "k int, m map<string,string>, s string")
    out = distinct_rows(df)
    assert out.count() == 3
    assert out.schema == df.schema
    assert union_distinct(df, df).count() == 3


def test_stamp_replaces_and_appends(spark):
    df = spark.createDataFrame([(1, t(2020, 1, 1)), (1, t(2020, 1, 1))], "id int, utc_upload_dttm timestamp")
    out = stamp_load_time(df, t(2025, 1, 2, 3))
    assert out.columns == ["id", "utc_upload_dttm"]
    assert {r.utc_upload_dttm for r in out.collect()} == {dt.datetime(2025, 1, 2, 3)}
    bare = stamp_load_time(spark.createDataFrame([(1,)], "id int"), t(2025, 1, 2, 3))
    assert bare.columns == ["id", "utc_upload_dttm"]


def test_partition_month(spark):
    df = spark.createDataFrame([(t(2024, 2, 29, 23, 59),), (None,)], "p timestamp")
    assert with_partition_month(df, None).columns == ["p"]
    got = [r.partition_month for r in with_partition_month(df, "p").collect()]
    assert got == [dt.date(2024, 2, 1), None]
