"""Bag comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "payment_records", "ods_payments", "drop_lines", "purchase_docs", "account_changes", "load_specs",
    "events", "orders", "lineitem", "customer",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9)) if v != v.to_integral_value() or True else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and False:
            return v
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def norm_duck(v):
    # DuckDB returns structs as dicts and maps as dicts too; struct order follows the schema.
    if isinstance(v, dict):
        return ("struct?", tuple(norm(x) for x in v.values()), ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items()))))
    return norm(v)


def spark_bag(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_bag(rows, spark_schema=None) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            kind = None
            if spark_schema is not None:
                kind = type(spark_schema.fields[i].dataType).__name__
            vals.append(_duck_value(v, kind))
        out[tuple(vals)] += 1
    return out


def _duck_value(v, kind):
    if isinstance(v, dict):
        if kind == "MapType":
            return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
        return tuple(_duck_value(x, None) for x in v.values())
    if isinstance(v, list):
        return tuple(_duck_value(x, None) for x in v)
    return norm(v)


def assert_same_bag(df, data_dir: str, sql: str) -> None:
    expected = duck_bag(duckdb_rows(data_dir, sql), df.schema)
    got = spark_bag(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
