"""Period loads against a list-based model of the period rule."""

import datetime as dt
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.model import Layer, TableRef
from strata.sinks.catalog import load_period, load_snapshot
from strata.workspace import list_dir, new_dir
from tests.fixtures import FACT_SCHEMA, NEW_STAMP, OLD_STAMP, t

TIMES = [None, t(2024, 1, 31, 23), t(2024, 2, 1), t(2024, 2, 14, 12), t(2024, 2, 29, 23, 59, 59, 999999), t(2024, 3, 1), t(2024, 3, 20), t(2024, 4, 2)]
stored_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(TIMES), st.sampled_from(["a", "b"])), max_size=12)
batch_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(TIMES[1:]), st.sampled_from(["a", "c"])), min_size=1, max_size=6)


def month(p):
    return None if p is None else (p.year, p.month)


def model(stored, batch):
    lo, hi = min(b[1] for b in batch), max(b[1] for b in batch)
    span = lambda p: p is not None and month(lo) <= month(p) <= month(hi)
    untouched = [(*r, OLD_STAMP) for r in stored if not span(r[1])]
    retained = [(*r, OLD_STAMP) for r in stored if span(r[1]) and (r[1] < lo or r[1] > hi)]
    return Counter(untouched) + Counter(set(retained + [(*b, NEW_STAMP) for b in batch]))


def naive(p):
    return None if p is None else p.astimezone(dt.timezone.utc).replace(tzinfo=None)


def table_location(spark, ref):
    rows = spark.sql(f"DESCRIBE FORMATTED {ref.qualified}").collect()
    return [r.data_type for r in rows if r.col_name == "Location"][0]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_rows, batch=batch_rows)
def test_period_load_follows_the_model(spark, stored, batch):
    ns = f"p{uuid.uuid4().hex[:8]}_"
    spark.sql(f"CREATE DATABASE `{ns}sales` LOCATION '{new_dir(spark, 'prop-db')}'")
    ref = TableRef("sales", "facts", Layer.ODS, "p", ns)
    load_snapshot(spark, spark.createDataFrame(stored, FACT_SCHEMA), ref, OLD_STAMP)
    location = table_location(spark, ref)
    lo, hi = min(b[1] for b in batch), max(b[1] for b in batch)
    outside = [
        name for name in list_dir(spark, location)
        if name.startswith("partition_month=") and not name.endswith("__HIVE_DEFAULT_PARTITION__")
        and not (dt.date(lo.year, lo.month, 1).isoformat() <= name.split("=")[1] <= dt.date(hi.year, hi.month, 1).isoformat())
    ]
    before = {name: list_dir(spark, f"{location}/{name}") for name in outside}
    load_period(spark, spark.createDataFrame(batch, FACT_SCHEMA), ref, NEW_STAMP)
    got = Counter((r.id, r.p, r.v, r.utc_upload_dttm) for r in spark.table(ref.qualified).collect())
    want = Counter({(i, naive(p), v, naive(s)): n for (i, p, v, s), n in model(stored, batch).items()})
    assert got == want
    assert {name: list_dir(spark, f"{location}/{name}") for name in outside} == before
