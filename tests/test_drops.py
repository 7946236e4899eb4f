import datetime as dt
import decimal

import pytest
from strata.operators.drops import parse_drop_records
from strata.plans.drops import drop_volume, line_problems, schema_drift
from strata.sources.drops import read_drops, read_numbered_lines

# Lines made up for the test: valid, dirty and broken drop lines.
LINES = [
    '{"id": 1, "utc_created_dttm": "2024-03-01T10:00:00.123456Z", "amount": 1.5, "store_code": " St-1\\t", "note": "caf\\u00e9 \\ud83d\\ude42"}',
    '{"id": 2, "utc_created_dttm": "2024-03-01 10:00:00+03:00", "amount": "2.10", "channel": "app"}',
    '[{"id": 3, "utc_created_dttm": "2024-03-01T10:00"}, {"ID": 4, "utc_created_dttm": 1709287200000}]',
    '[{"id": 5}, 7]',
    '{"id": 6, "utc_created_dttm": "2024-02-30T00:00:00"',
    "   ",
    "",
    '{"id": 1.5, "utc_created_dttm": null, "amount": null}',
    '{"id": 8, "utc_created_dttm": "2024-03-01T00:00:00", "meta": {"a": 1}}',
    '\t {"id": 9, "utc_created_dttm": "2024-03-01T00:00:00Z"}',
    "123",
]


def lines_frame(spark):
    rows = [("raw/shop/payments_2024-03-01.json", "part-0.json", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "drop_path string, file_name string, line_no bigint, line string")


def test_records_follow_the_declared_schema(spark):
    recs = {r.id: r for r in parse_drop_records(lines_frame(spark), ["line_no"]).collect()}
    assert recs[1].utc_created_dttm == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert recs[1].amount == decimal.Decimal("1.50")
    assert recs[1].store_code == " St-1\t"
    assert recs[1].note == "café 🙂"
    assert recs[2].utc_created_dttm == dt.datetime(2024, 3, 1, 7, 0, 0)
    assert recs[2].amount == decimal.Decimal("2.10")
    assert recs[8].utc_created_dttm == dt.datetime(2024, 3, 1)
    assert 3 in recs and recs[3].utc_created_dttm is None
    assert None in recs and recs[None].utc_created_dttm is None
    assert sorted(r.line_no for r in parse_drop_records(lines_frame(spark), ["line_no"]).collect()) == [1, 2, 3, 3, 4, 8, 9, 10]


def test_every_line_is_parsed_in_one_step(spark):
    plan = parse_drop_records(lines_frame(spark), ["line_no"])._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parseJson" in step for step in plan.splitlines()) == 1


def test_line_problems(spark):
    problems, valid = line_problems(lines_frame(spark))
    got = sorted(((r.line_no, r.element, r.reason) for r in problems.collect()), key=repr)
    assert got == sorted(
        [
            (3, 0, "bad_time"),
            (3, 1, "bad_time"),
            (3, 1, "missing_id"),
            (4, None, "not_json"),
            (4, 0, "bad_time"),
            (5, None, "not_json"),
            (6, None, "blank"),
            (7, None, "blank"),
            (8, None, "bad_time"),
            (8, None, "missing_id"),
            (11, None, "not_json"),
        ],
        key=repr,
    )
    assert sorted(r.id for r in valid.collect()) == [1, 2, 8, 9]


def test_volume_and_drift(spark):
    v = drop_volume(lines_frame(spark)).collect()[0]
    assert (v.n_files, v.n_lines, v.n_blank, v.n_unparsable, v.n_records, v.n_bad_time) == (1, 11, 2, 3, 7, 3)
    drift = {(r.key_name, r.kind): r.n_records for r in schema_drift(lines_frame(spark)).collect()}
    assert drift[("channel", "extra")] == 1
    assert drift[("ID", "extra")] == 1
    assert drift[("meta", "extra")] == 1
    assert drift[("id", "missing")] == 1
    assert drift[("note", "missing")] == 7


def test_numbered_lines_stay_where_they_are_read(spark, tmp_path):
    (tmp_path / "payments_2024-03-01.json").mkdir()
    (tmp_path / "payments_2024-03-01.json" / "part-0.json").write_text("a\nb\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_numbered_lines(spark, [str(tmp_path / "payments_2024-03-01.json")])
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "a"), (2, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
