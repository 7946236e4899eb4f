"""Change feeds between tables, full extracts, type 2 tables in parts, and copies between stores."""

import datetime as dt
import os

import pytest

from strata.functions.time import instant_literal
from strata.model import Layer
from strata.operators.changes import apply_feed, change_feed, newest, unmatched_rows
from strata.operators.scd import as_of, scd2_versions
from strata.plans import loads, payments
from strata.plans.common import Run, read_input
from strata.sinks.versions import PART, load_changes, load_extract
from tests.helpers import assert_same_bag, spark_bag

UTC = dt.timezone.utc
LINES = "drop_path string, file_name string, line_no long, line string"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_change_feed_and_idempotence_match_sql(spark, sf001, tables):
    data = sf001.replace("sf0.01", tables)
    assert_same_bag(payments.ods_change_feed(spark, data), data, payments.ODS_CHANGE_FEED_SQL)
    assert_same_bag(loads.period_load_idempotence_audit(spark, data), data, loads.PERIOD_LOAD_IDEMPOTENCE_SQL)


def test_applying_the_feed_gives_the_source(spark, sf001):
    source = newest(read_input(spark, sf001, "payment_records"), "id", ["utc_updated_dttm"], payments.COMPARED)
    stored = newest(read_input(spark, sf001, "ods_payments"), "id", ["utc_updated_dttm", "utc_upload_dttm"], payments.COMPARED)
    feed = change_feed(stored, source, "id", payments.COMPARED)
    assert spark_bag(apply_feed(stored, feed, "id")) == spark_bag(source)
    assert change_feed(source, source, "id", payments.COMPARED).count() == 0


def test_rows_are_paired_one_to_one(spark):
    schema = "month string, id long, stamp string"
    first = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, "x"), (None, 2, "x")], schema)
    second = spark.createDataFrame([("a", 1, "y"), ("a", None, "y"), (None, 3, "y"), ("b", 1, "y")], schema)
    found = {tuple(r) for r in unmatched_rows(first, second, "month", ["stamp"]).collect()}
    assert found == {("a", 3, 2, 1, 0), (None, 1, 1, 1, 1), ("b", 0, 1, 0, 1)}


def feed(spark, rows):
    return spark.createDataFrame([(k, dt.datetime(2024, m, d), op, v) for k, m, d, op, v in rows], "k string, at timestamp, op string, v string")


def test_a_feed_of_one_month_leaves_other_months_alone(spark):
    run = Run(spark, "versions-test")
    ref = run.table("crm", "accounts", Layer.ODS)
    rows = [(k, m, 3, "U", f"{k}{m}") for k in "abcdef" for m in (1, 2, 3)] + [("a", 4, 1, "D", None), ("b", 4, 2, "U", None), ("b", 4, 2, "U", "z"), ("g", 4, 9, "I", None)]
    months = [feed(spark, [r for r in rows if r[1] == m]) for m in (1, 2, 3, 4)]
    for month in months[:3]:
        load_changes(spark, month, ref, "k", "at", ["v"], "op")
    folder = f"{run.root}/catalog/{ref.physical_database}.db/{ref.table_name}".removeprefix("file:")
    ended = {name: sorted(os.listdir(f"{folder}/{name}")) for name in os.listdir(folder) if "=2024" in name}
    assert len(ended) == 2
    load_changes(spark, months[3], ref, "k", "at", ["v"], "op", buckets=7)
    assert all(sorted(os.listdir(f"{folder}/{name}")) == files for name, files in ended.items())
    columns = ["k", "v", "valid_from", "valid_to", "is_current"]
    want = spark_bag(scd2_versions(feed(spark, rows), "k", "at", ["v"], "op").select(columns))
    assert spark_bag(spark.table(ref.qualified).select(columns)) == want
    assert load_changes(spark, months[3], ref, "k", "at", ["v"], "op") == 0
    late = feed(spark, [("c", 2, 20, "U", "late")])
    load_changes(spark, late, ref, "k", "at", ["v"], "op")
    assert spark_bag(spark.table(ref.qualified).select(columns)) == spark_bag(scd2_versions(feed(spark, rows).union(late), "k", "at", ["v"], "op").select(columns))


def test_versions_from_full_extracts(spark):
    ref = Run(spark, "extract-test").table("crm", "accounts", Layer.ODS)
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    frame = lambda rows: spark.createDataFrame(rows, "k long, v string, extra int").drop("extra")
    load = lambda rows, d: load_extract(spark, frame([(*r, 0) for r in rows]), ref, "k", ["v"], day(d))
    found = lambda: sorted((r.k or 0, r.v or "", r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in spark.table(ref.qualified).collect())
    load([(1, "a"), (1, "b"), (2, None), (None, "n")], 1)
    assert found() == [(0, "n", 1, None, True), (1, "b", 1, None, True), (2, "", 1, None, True)]
    load([(1, "b"), (2, "x"), (3, "c")], 2)
    want = [(0, "n", 1, 2, False), (1, "b", 1, None, True), (2, "", 1, 2, False), (2, "x", 2, None, True), (3, "c", 2, None, True)]
    assert found() == want
    assert load([(1, "b"), (2, "x"), (3, "c")], 2) == 0 and found() == want
    with pytest.raises(Exception, match="later than the extract"):
        load([(1, "b")], 1)
    load([], 3)
    assert [x[3] for x in found()] == [2, 3, 2, 3, 3]
    assert as_of(spark.table(ref.qualified), instant_literal(day(2))).count() == 3
    assert {r[0] for r in spark.table(ref.qualified).select(PART).collect()} == {"2024-01-01"}


def test_rebuilt_payments_are_taken_whole_from_their_last_record(spark):
    day = "raw/shop/payments_2024-03-0{}.json"
    lines = [
        (day.format(1), "b", 1, '{"id": 1, "note": "old"}'), (day.format(2), "a", 1, '[{"id": 1, "note": "x"}, 5, {"id": 1, "status": "last"}]'),
        (day.format(2), "a", 2, '{"ID": 1}'), (day.format(1), "c", 1, '{"id": 2, "note": "kept"}'), (day.format(1), "b", 9, '{"id": 2}'), (day.format(3), "a", 1, "{"),
    ]
    rows, rejected = loads.last_delivered_records(spark.createDataFrame(lines, LINES))
    assert {(r.id, r.note, r.status, r.drop_date.day) for r in rows.collect()} == {(1, None, "last", 2), (2, "kept", None, 1)}
    assert sorted((r.line_no, r.element, r.reason) for r in rejected.collect()) == [(1, None, "not_json"), (1, None, "not_json"), (2, None, "missing_id")]
