"""Loads into tables that somebody else created, and loads that stopped or run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.model import Layer, TableRef
from strata.operators.scd import scd2_merge, scd2_versions
from strata.operators.drops import parse_drop_records
from strata.operators.window import filter_window
from strata.plans.payments import hashed_sample
from strata.plans.specs import Spec, apply_spec, folder_pattern
from strata.sinks import catalog
from strata.sources.catalog import read_table
from strata.sources.drops import drop_folders
from strata.workspace import new_dir, write_marker
from tests.fixtures import t

ROWS = [(i, t(2024, i, 5), f"v{i}") for i in range(1, 7)]
SCHEMA = "id bigint, p timestamp, v string"


def foreign_table(spark, name, month_type):
    """A table with six months, created without the library."""
    db = f"given_{name}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_dir(spark, db)}'")
    ref = TableRef(db, "facts", Layer.ODS, "p")
    spark.sql(f"CREATE TABLE {ref.qualified} (id bigint, p timestamp, v string, utc_upload_dttm timestamp, partition_month {month_type}) USING parquet PARTITIONED BY (partition_month)")
    rows = spark.createDataFrame(ROWS, SCHEMA).select("*", F.lit(t(2024, 8, 1)), F.trunc("p", "month").cast(month_type))
    rows.write.insertInto(ref.qualified)
    return ref


def ids(spark, ref):
    return sorted((r.id, r.v) for r in spark.table(ref.qualified).collect())


def test_a_month_load_keeps_the_other_months(spark):
    ref = foreign_table(spark, "month", "date")
    catalog.load_period(spark, spark.createDataFrame([(30, t(2024, 3, 5), "new")], SCHEMA), ref)
    assert ids(spark, ref) == [(1, "v1"), (2, "v2"), (4, "v4"), (5, "v5"), (6, "v6"), (30, "new")]
    catalog.upsert_by_key(spark, spark.createDataFrame([(4, t(2024, 4, 6), "newer")], SCHEMA), ref, "id", "p")
    assert ids(spark, ref) == [(1, "v1"), (2, "v2"), (4, "newer"), (5, "v5"), (6, "v6"), (30, "new")]
    march = read_table(spark, ref, dt.date(2024, 3, 2), dt.date(2024, 3, 9), "p")
    assert [r.id for r in march.collect()] == [30]
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "partition_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_text_months_are_refused_before_any_write(spark):
    ref = foreign_table(spark, "text", "string")
    with pytest.raises(catalog.SchemaMismatch):
        catalog.load_period(spark, spark.createDataFrame([(30, t(2024, 3, 5), "new")], SCHEMA), ref)
    assert len(ids(spark, ref)) == 6


def test_an_upsert_that_stops_in_its_commit_loses_nothing(spark, monkeypatch):
    ref = foreign_table(spark, "stop", "date")
    batch = spark.createDataFrame([(2, t(2024, 2, 6), "new")], SCHEMA)

    def stop(spark, rows, ref):
        catalog.drop_partitions(spark, ref, ["2024-02-01"])
        raise RuntimeError("stopped")

    with monkeypatch.context() as during:
        during.setattr(catalog, "_write", stop)
        with pytest.raises(RuntimeError):
            catalog.upsert_by_key(spark, batch, ref, "id", "p")
    catalog.upsert_by_key(spark, batch, ref, "id", "p")
    assert ids(spark, ref) == [(1, "v1"), (2, "new"), (3, "v3"), (4, "v4"), (5, "v5"), (6, "v6")]


def test_loading_a_feed_again_changes_no_version(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    how = dict(key="account_id", time_col="changed_at", tracked=["tier", "city"], op_col="op")
    once = scd2_versions(feed, **how)
    again = scd2_merge(once, feed, **how)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_dimensions_follow_all_key_columns(spark):
    db = "two_keys"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_dir(spark, db)}'")
    ref = TableRef(db, "prices", Layer.ODS)
    feed = spark.createDataFrame([("a", 1, t(2024, 1, 1), "x"), ("a", 2, t(2024, 1, 1), "y")], "shop string, item int, changed_at timestamp, price string")
    spec = Spec(1, "ods", db, "prices", "table", "", None, "scd2", ("shop", "item"), ("price",))
    apply_spec(spark, spec, feed, ref, "", None, None)
    assert sorted((r.shop, r.item, r.price) for r in spark.table(ref.qualified).collect()) == [("a", 1, "x"), ("a", 2, "y")]


def test_drops_of_a_table_with_a_longer_name_are_left_out(spark):
    root = new_dir(spark, "names")
    for name in ("payments", "payments_refunds"):
        write_marker(spark, f"{root}/raw/shop/{name}_2024-03-01.json/part-0.json", "{}")
    assert [f.rsplit("/", 1)[1] for f in drop_folders(spark, root, TableRef("shop", "payments", Layer.RAW))] == ["payments_2024-03-01.json"]
    assert folder_pattern("raw/shop/payments_*.json") == r"^raw/shop/payments_\d{4}\-\d{2}\-\d{2}\.json$".replace(r"\-", "-")


def test_a_line_holds_one_whole_value(spark):
    # Lines made up for the test.
    lines = ['{"id":1}', '{"id":2}garbage', '{"id":3}{"id":4}', '{"id":5},{"id":6}', '{"id":7}]', '{"id":8,"id":9}', ' {"id":10,"amount":true} ']
    records = parse_drop_records(spark.createDataFrame([(line,) for line in lines], "line string"), [])
    assert sorted((r.id, r.amount) for r in records.collect()) == [(1, None), (10, None)]


def test_the_sample_does_not_depend_on_partitions(spark):
    df = spark.range(2000).selectExpr("id % 1000 AS id", "'x' AS v")
    samples = [sorted(r.id for r in hashed_sample(df.repartition(n), 0.1, 5).collect()) for n in (1, 7)]
    assert samples[0] == samples[1] and 140 < len(samples[0]) < 260
    assert len(set(samples[0])) < len(samples[0]) < 2 * len(set(samples[0]))


def test_a_bound_within_a_day_leaves_out_that_date(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 10),), (dt.date(2024, 1, 11),)], "d date")
    assert [r.d.day for r in filter_window(days, start=dt.datetime(2024, 1, 10, 15), column="d").collect()] == [11]
