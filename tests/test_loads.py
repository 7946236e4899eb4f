"""Edge cases of snapshot and period loads on every kind of target."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.model import Layer, TableRef
from strata.sinks.catalog import SchemaMismatch, load_period, load_snapshot, partition_values, upsert_by_key
from strata.sinks.paths import load_period_path, load_snapshot_path, read_partitioned
from strata.sinks.catalog import stored_schema
from strata.workspace import list_dir, new_dir
from tests.fixtures import BATCH_FACTS, FACT_SCHEMA, NEW_STAMP, OLD_STAMP, STORED_FACTS, t


@pytest.fixture()
def ref(spark):
    ns = f"t{uuid.uuid4().hex[:8]}_"
    location = new_dir(spark, "test-db")
    spark.sql(f"CREATE DATABASE `{ns}sales` LOCATION '{location}'")
    return TableRef("sales", "facts", Layer.ODS, "p", namespace=ns)


def stored(spark, ref):
    load_snapshot(spark, spark.createDataFrame(STORED_FACTS, FACT_SCHEMA), ref, OLD_STAMP)


def batch(spark):
    return spark.createDataFrame(BATCH_FACTS, FACT_SCHEMA)


def rows(df):
    return sorted((r.id, r.v, r.utc_upload_dttm) for r in df.collect())


def test_period_edges(spark, ref):
    stored(spark, ref)
    load_period(spark, batch(spark), ref, NEW_STAMP)
    out = spark.table(ref.qualified)
    ids = sorted(r.id for r in out.collect())
    assert ids == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12]
    fresh = sorted(r.id for r in out.where(F.col("utc_upload_dttm") == F.lit(NEW_STAMP)).collect())
    assert fresh == [4, 7, 12]
    assert "2024-02-01" not in partition_values(spark, ref)
    assert dict((r.id, r.partition_month) for r in out.collect())[11] is None


def test_period_keep_empty_months(spark, ref):
    stored(spark, ref)
    load_period(spark, batch(spark), ref, NEW_STAMP, empty_months="keep")
    assert 6 in {r.id for r in spark.table(ref.qualified).collect()}


def test_period_reload_only_restamps(spark, ref):
    stored(spark, ref)
    load_period(spark, batch(spark), ref, NEW_STAMP)
    first = sorted((r.id, r.v) for r in spark.table(ref.qualified).collect())
    later = t(2025, 2, 1)
    load_period(spark, batch(spark), ref, later)
    out = spark.table(ref.qualified)
    assert sorted((r.id, r.v) for r in out.collect()) == first
    assert sorted(r.id for r in out.where(F.col("utc_upload_dttm") == F.lit(later)).collect()) == [4, 7, 12]


def test_period_empty_batch_changes_nothing(spark, ref):
    stored(spark, ref)
    before = rows(spark.table(ref.qualified))
    load_period(spark, spark.createDataFrame([], FACT_SCHEMA), ref, NEW_STAMP)
    assert rows(spark.table(ref.qualified)) == before


def test_period_null_time_raises_before_writing(spark, ref):
    stored(spark, ref)
    before = rows(spark.table(ref.qualified))
    with pytest.raises(ValueError):
        load_period(spark, spark.createDataFrame([(13, None, "new")], FACT_SCHEMA), ref, NEW_STAMP)
    assert rows(spark.table(ref.qualified)) == before


def test_snapshot_replaces_everything(spark, ref):
    stored(spark, ref)
    load_snapshot(spark, batch(spark), ref, NEW_STAMP)
    out = spark.table(ref.qualified)
    assert sorted(r.id for r in out.collect()) == [4, 7, 12, 12]
    assert sorted(partition_values(spark, ref)) == ["2024-01-01", "2024-03-01"]


def test_snapshot_matches_columns_by_name(spark, ref):
    stored(spark, ref)
    load_snapshot(spark, batch(spark).select("v", "p", "id"), ref, NEW_STAMP)
    assert sorted((r.id, r.v) for r in spark.table(ref.qualified).collect()) == [(4, "new"), (7, "new"), (12, "new"), (12, "new")]


@pytest.mark.parametrize("change", ["extra", "missing"])
def test_snapshot_column_mismatch_leaves_table(spark, ref, change):
    stored(spark, ref)
    before = rows(spark.table(ref.qualified))
    bad = batch(spark).withColumn("w", F.lit(1)) if change == "extra" else batch(spark).drop("v")
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, bad, ref, NEW_STAMP)
    assert rows(spark.table(ref.qualified)) == before


def test_snapshot_failing_batch_leaves_table(spark, ref):
    stored(spark, ref)
    before = rows(spark.table(ref.qualified))
    failing = batch(spark).withColumn("v", F.when(F.col("id") == 12, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        load_snapshot(spark, failing, ref, NEW_STAMP)
    assert rows(spark.table(ref.qualified)) == before


def test_snapshot_empty_batch_empties(spark, ref):
    stored(spark, ref)
    load_snapshot(spark, spark.createDataFrame([], FACT_SCHEMA), ref, NEW_STAMP)
    assert spark.table(ref.qualified).count() == 0


def test_unpartitioned_snapshot(spark, ref):
    plain = TableRef(ref.database, "plain", Layer.ODS, None, ref.namespace)
    load_snapshot(spark, batch(spark), plain, NEW_STAMP)
    load_snapshot(spark, batch(spark), plain, NEW_STAMP)
    out = spark.table(plain.qualified)
    assert out.columns == ["id", "p", "v", "utc_upload_dttm"]
    assert out.count() == 4
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, batch(spark).drop("v"), plain, NEW_STAMP)
    assert out.count() == 4


def test_upsert_keeps_newest_version(spark, ref):
    schema = "id bigint, p timestamp, version timestamp, v string"
    old = [(1, t(2024, 1, 5), t(2024, 1, 5), "a"), (1, t(2024, 1, 5), t(2024, 1, 5), "a"), (2, t(2024, 2, 5), t(2024, 2, 5), "b"), (3, t(2024, 3, 5), t(2024, 3, 5), "c")]
    load_snapshot(spark, spark.createDataFrame(old, schema), ref, OLD_STAMP)
    new = [(2, t(2024, 1, 20), t(2024, 2, 9), "b2"), (3, t(2024, 3, 5), t(2024, 3, 5), "c-again")]
    upsert_by_key(spark, spark.createDataFrame(new, schema), ref, "id", "version", NEW_STAMP)
    out = {r.id: (r.v, r.partition_month) for r in spark.table(ref.qualified).collect()}
    assert out == {1: ("a", dt.date(2024, 1, 1)), 2: ("b2", dt.date(2024, 1, 1)), 3: ("c-again", dt.date(2024, 3, 1))}
    assert spark.table(ref.qualified).count() == 3
    assert "2024-02-01" not in partition_values(spark, ref)


def test_period_load_to_path(spark):
    ref = TableRef("sales", "facts", Layer.ODS, "p")
    path = new_dir(spark, "test-path")
    schema = stored_schema(spark.createDataFrame([], FACT_SCHEMA).schema, ref)
    load_snapshot_path(spark, spark.createDataFrame(STORED_FACTS, FACT_SCHEMA), path, ref, OLD_STAMP)
    april = sorted(list_dir(spark, f"{path}/partition_month=2024-04-01"))
    load_period_path(spark, batch(spark), path, ref, NEW_STAMP, schema)
    out = read_partitioned(spark, path, schema)
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12]
    assert sorted(list_dir(spark, f"{path}/partition_month=2024-04-01")) == april
    load_snapshot_path(spark, batch(spark), path, ref, NEW_STAMP)
    assert sorted(r.id for r in read_partitioned(spark, path, schema).collect()) == [4, 7, 12, 12]
    assert not [n for n in list_dir(spark, path) if n.startswith("partition_month=2024-04")]


def test_retained_rows_read_only_the_edge_months(spark, ref):
    from strata.operators.period import Period, retained_rows

    stored(spark, ref)
    period = Period.of("p", t(2024, 1, 15, 12), t(2024, 3, 10, 8))
    plan = retained_rows(spark.table(ref.qualified), period)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert " IN (2024-01-01" in filters and "2024-03-01" in filters
    assert "2024-02-01" not in filters


def test_stopped_commit_is_repaired_by_the_next_load(spark, ref):
    from strata.operators.period import collect_period, rewritten_rows
    from strata.sinks.catalog import drop_partitions, prepare_batch
    from strata.sinks.journal import record

    stored(spark, ref)
    new_rows = prepare_batch(batch(spark), ref, NEW_STAMP)
    period = collect_period(new_rows, "p")
    merged = rewritten_rows(spark.table(ref.qualified), new_rows.select(spark.table(ref.qualified).columns), period)
    record(spark, ref.qualified, merged, [m.isoformat() for m in period.months])
    # A stop inside the commit: the old March folder is gone, the new one never arrived.
    drop_partitions(spark, ref, ["2024-03-01"])
    load_period(spark, spark.createDataFrame([(20, t(2023, 6, 1), "later")], FACT_SCHEMA), ref, NEW_STAMP)
    ids = sorted(r.id for r in spark.table(ref.qualified).collect())
    assert ids == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 20]


def test_snapshot_supersedes_unfinished_period_loads(spark, ref):
    from strata.sinks.journal import record

    stored(spark, ref)
    record(spark, ref.qualified, spark.table(ref.qualified).where("id = 1"), ["2023-12-01"])
    load_snapshot(spark, batch(spark), ref, NEW_STAMP)
    load_period(spark, spark.createDataFrame([(20, t(2023, 6, 1), "later")], FACT_SCHEMA), ref, NEW_STAMP)
    assert sorted(r.id for r in spark.table(ref.qualified).collect()) == [4, 7, 12, 12, 20]


def test_upsert_rewrites_only_changed_months(spark, ref):
    from tests.test_period_property import table_location

    schema = "id bigint, p timestamp, version timestamp, v string"
    old = [(1, t(2024, 1, 5), t(2024, 1, 5), "a"), (2, t(2024, 2, 5), t(2024, 2, 5), "b"), (5, t(2024, 5, 5), t(2024, 5, 5), "e")]
    load_snapshot(spark, spark.createDataFrame(old, schema), ref, OLD_STAMP)
    location = table_location(spark, ref)
    may = list_dir(spark, f"{location}/partition_month=2024-05-01")
    jan = list_dir(spark, f"{location}/partition_month=2024-01-01")
    stale = [(1, t(2024, 1, 5), t(2023, 12, 1), "older"), (2, t(2024, 2, 5), t(2024, 2, 9), "b2")]
    upsert_by_key(spark, spark.createDataFrame(stale, schema), ref, "id", "version", NEW_STAMP)
    assert list_dir(spark, f"{location}/partition_month=2024-05-01") == may
    assert list_dir(spark, f"{location}/partition_month=2024-01-01") == jan
    assert {r.id: r.v for r in spark.table(ref.qualified).collect()} == {1: "a", 2: "b2", 5: "e"}
