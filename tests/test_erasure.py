"""Erasing accounts from raw drops and stored tables."""

import json
import os

import pytest

from strata.model import Layer
from strata.plans.common import Run
from strata.sinks.erasure import _contents, erase_accounts, without_elements
from strata.sinks.text import write_numbered_lines

SHOP = "raw/shop/payments_2024-03-0{}.json"

# Lines made up for the test, some deliberately broken.
DIRTY = [
    '{"id": 1, "account_id": 7, "note": "kept, names 8 only in its text"}',
    '{"id": 2, "account_id": 8}',
    ' [ {"id": 3, "account_id": 8, "note": "a ] , b"} , {"id": 4,  "amount": 1.50, "note": "caf\\u00e9"},{"account_id": "8"} ] ',
    '{"id": 5, "account_id": 8, "note": "cut o',
    "not json 88",
    "not json x8y",
    "",
    "[8, 9]",
    '[8, {"account_id": 8}, 9]',
    '[5, {"account_id": 8}, 9]',
    '[{"account_id": 8}]',
    '{"id": 6, "account_id": null}\r',
]
LEFT = [
    DIRTY[0],
    ' [ {"id": 4,  "amount": 1.50, "note": "caf\\u00e9"}] ',
    "not json 88",
    "",
    "[5, 9]",
    DIRTY[11],
]
CLEAN = ['{"id": 7, "account_id": 7}', "8a8"[1:2]]


@pytest.fixture(scope="module")
def warehouse(spark):
    run = Run(spark, "erase-test")
    run.root = run.root.removeprefix("file:")
    files = {(SHOP.format(1), "part-0.json"): DIRTY, (SHOP.format(1), "part-1.json"): CLEAN, (SHOP.format(2), "part-0.json"): CLEAN, (SHOP.format(3), "part-0.json"): ['{"account_id": 8}']}
    rows = [(*file, i + 1, line) for file, lines in files.items() for i, line in enumerate(lines)]
    write_numbered_lines(spark.createDataFrame(rows, "drop_path string, file_name string, line_no long, line string"), run.path("landing"))
    table = run.table("shop", "payments", Layer.ODS, "at")
    stored = [(1, 7, "2024-01-01 00:00:00"), (2, 8, "2024-01-01 00:00:00"), (3, 7, "it's"), (4, 8, "only 8"), (5, 8, None), (6, None, None)]
    spark.createDataFrame(stored, "id long, account_id long, partition_month string").write.partitionBy("partition_month").saveAsTable(table.qualified)
    return run, run.table("shop", "payments", Layer.RAW), table


def times(folder):
    return {f"{top}/{name}": os.stat(f"{top}/{name}").st_mtime_ns for top, _, names in os.walk(folder) for name in names if not name.startswith((".", "_"))}


def read(path):
    with open(path, newline="", encoding="utf-8") as file:
        return file.read()


def test_only_what_holds_the_accounts_is_rewritten(spark, warehouse):
    run, drops, table = warehouse
    root = run.path("landing")
    before = times(root)
    accounts = spark.createDataFrame([(8,), (8,), (None,), (99,)], "account_id long")
    found = {tuple(r) for r in erase_accounts(spark, accounts, root, drops, table).collect()}
    assert found == {
        ("raw", SHOP.format(1), 9, 4), ("raw", SHOP.format(3), 1, 0),
        ("ods", "2024-01-01 00:00:00", 1, 1), ("ods", "only 8", 1, 0), ("ods", None, 1, 1),
    }
    assert read(f"{root}/{SHOP.format(1)}/part-0.json") == "".join(line + "\n" for line in LEFT)
    assert read(f"{root}/{SHOP.format(3)}/part-0.json") == ""
    after = times(root)
    assert {path for path in before if before[path] != after[path]} == {f"{root}/{SHOP.format(d)}/part-0.json" for d in (1, 3)}
    assert sorted(r.id for r in spark.table(table.qualified).collect()) == [1, 3, 6]
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {table.qualified}").collect()} == {
        "partition_month=2024-01-01 00%3A00%3A00", "partition_month=it%27s", "partition_month=__HIVE_DEFAULT_PARTITION__"
    }
    assert erase_accounts(spark, accounts, root, drops, table).count() == 0
    assert times(root) == after


def test_one_pass_finds_records_and_the_numbers_of_other_lines(spark):
    lines = spark.createDataFrame([("d", "f", i, line) for i, line in enumerate(DIRTY)], "drop_path string, file_name string, line_no long, line string")
    found = sorted(((r.line_no, r.element, r.account_id, r.numbers) for r in _contents(lines).collect()), key=str)
    expected = [(0, None, 7, None), (1, None, 8, None), (2, 0, 8, None), (2, 1, None, None), (2, 2, 8, None), (3, None, None, ["5", "8"]), (4, None, None, ["88"])]
    expected += [(5, None, None, ["8"]), (6, None, None, []), (7, None, None, ["8", "9"]), (8, 1, 8, None), (9, 1, 8, None), (10, 0, 8, None), (11, None, None, None)]
    assert found == sorted(expected, key=str)


@pytest.mark.parametrize("places, left", [({0}, [2, {"a": [3]}]), ({1}, [1, {"a": [3]}]), ({2}, [1, 2]), ({0, 2}, [2]), ({0, 1, 2}, None)])
def test_elements_are_cut_out_of_an_array(places, left):
    cut = without_elements('[1 , 2,{"a": [3]} ]', places)
    assert (cut and json.loads(cut)) == left
