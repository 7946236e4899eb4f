import datetime as dt
import decimal
import uuid

from strata.model import Layer, TableRef
from strata.operators.documents import copy_groups, flatten_array, map_key_profile
from strata.sinks.catalog import load_period, load_snapshot
from strata.workspace import new_dir
from tests.fixtures import t

SCHEMA = (
    "_id string, utc_created_dttm timestamp, amount decimal(12,2), buyer struct<id:bigint,city:string>, "
    "lines array<struct<sku:string,qty:int>>, attrs map<string,string>"
)
# Documents made up for the test: a NULL buyer, an empty array, and a retry
# whose map lists its entries in another order.
DOCS = [
    ("a", t(2024, 1, 5), decimal.Decimal("1.00"), None, [], {"k": "v"}),
    ("b", t(2024, 1, 6), decimal.Decimal("2.00"), (7, "Łódź"), [("s1", 1), ("s2", None)], {"x": "1", "y": ""}),
    ("c", t(2024, 1, 6), decimal.Decimal("2.00"), (7, "Łódź"), [("s1", 1), ("s2", None)], {"y": "", "x": "1"}),
    ("d", None, None, (8, None), None, None),
]


def test_nested_operators(spark):
    df = spark.createDataFrame(DOCS, SCHEMA)
    flat = sorted(map(tuple, flatten_array(df, ["_id"], "lines", ["sku", "qty"]).collect()))
    assert flat == [("b", 1, "s1", 1), ("b", 2, "s2", None), ("c", 1, "s1", 1), ("c", 2, "s2", None)]
    groups = {r._id: r.n_copies for r in copy_groups(df, "_id").collect()}
    assert groups == {"a": 1, "b": 2, "d": 1}
    profile = {r.attr_key: (r.n_docs, r.n_values) for r in map_key_profile(df, "_id", "attrs").collect()}
    assert profile == {"k": (1, 1), "x": (2, 1), "y": (2, 1)}


def test_period_load_keeps_nested_types(spark):
    df = spark.createDataFrame(DOCS, SCHEMA).drop("_id")
    ns = f"t{uuid.uuid4().hex[:8]}_"
    spark.sql(f"CREATE DATABASE `{ns}shop` LOCATION '{new_dir(spark, 'docs-db')}'")
    ref = TableRef("shop", "purchases", Layer.ODS, "utc_created_dttm", ns)
    load_snapshot(spark, df, ref, t(2024, 7, 2))
    load_period(spark, df.where("utc_created_dttm IS NOT NULL"), ref, t(2024, 9, 1))
    out = spark.table(ref.qualified)
    assert out.schema["buyer"].dataType.simpleString() == "struct<id:bigint,city:string>"
    assert out.schema["attrs"].dataType.simpleString() == "map<string,string>"
    rows = out.collect()
    assert len(rows) == 3
    assert {r.buyer.city if r.buyer else None for r in rows} == {None, "Łódź"}
    assert any(r.lines == [] for r in rows)
    assert sorted(r.utc_upload_dttm for r in rows if r.utc_created_dttm is not None) == [dt.datetime(2024, 9, 1)] * 2
