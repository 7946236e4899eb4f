"""Run the loads configured in the control table ``load_specs``.

Each spec names a target (layer, database, table), a source (kind and URI),
an optional periodic column, a strategy (land, snapshot, period, scd1, scd2)
and, for dimensions, key and tracked columns. The control table is small and
fixed, so it is read on the driver; every load it names runs as Spark jobs.
A spec that fails is reported and the run goes on with the next one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.model import Layer, TableRef
from strata.operators.drops import parse_drop_records
from strata.plans.common import DEFAULT_LOADED_AT, Run, read_input
from strata.plans.loads import monthly_revenue, quarantine_null_times, restore_ods, store_daily
from strata.sinks.catalog import load_period, load_snapshot
from strata.sinks.dimensions import load_scd1, load_scd2
from strata.sinks.drops import land_json
from strata.sources.jdbc import read_jdbc

REPORT_SCHEMA = "spec_id bigint, layer string, db_name string, table_name string, strategy string, status string, n_rows bigint, message string"

# Effective-time column of change feeds loaded as dimensions.
EFFECTIVE_TIME = "changed_at"

# Builders of mart tables from their ods source, by mart table name.
MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_revenue": monthly_revenue,
    "store_daily": store_daily,
}


# Input tables that hold the documents of a collection, by database and name.
COLLECTIONS = {"shop/purchases": "purchase_docs"}


def folder_pattern(uri: str) -> str:
    """A regular expression for the drop folders of a URI, whose star stands for a day."""
    day = r"\d{4}-\d{2}-\d{2}"
    return f"^{day.join(map(re.escape, uri.split('*')))}$"


@dataclass(frozen=True)
class Spec:
    spec_id: int
    layer: str
    db_name: str
    table_name: str
    source_kind: str
    source_uri: str
    periodic_column: str | None
    strategy: str
    key_columns: tuple
    tracked_columns: tuple


def read_specs(specs: DataFrame) -> list[Spec]:
    """The configured loads in spec_id order (a small control table)."""
    rows = specs.orderBy("spec_id").collect()
    return [
        Spec(
            r["spec_id"], r["layer"], r["db_name"], r["table_name"], r["source_kind"], r["source_uri"],
            r["periodic_column"], r["strategy"], tuple(r["key_columns"] or ()), tuple(r["tracked_columns"] or ()),
        )
        for r in rows
    ]


def apply_spec(spark: SparkSession, spec: Spec, source: DataFrame, ref: TableRef, root: str, loaded_at, as_of) -> None:
    """Load ``source`` into ``ref`` by the spec's strategy."""
    if spec.strategy == "land":
        land_json(source, root, ref, as_of=as_of)
    elif spec.strategy == "snapshot":
        load_snapshot(spark, source, ref, loaded_at)
    elif spec.strategy == "period":
        load_period(spark, source, ref, loaded_at)
    elif spec.strategy in ("scd1", "scd2"):
        key = list(spec.key_columns)
        op = "op" if "op" in source.columns else None
        if spec.strategy == "scd2":
            load_scd2(spark, source, ref, key, EFFECTIVE_TIME, list(spec.tracked_columns), op, loaded_at)
        else:
            load_scd1(spark, source, ref, key, EFFECTIVE_TIME, ([op] if op else []) + list(spec.tracked_columns), loaded_at)
    else:
        raise ValueError(f"unknown strategy {spec.strategy!r}")


def run_specs(
    spark: SparkSession,
    specs: list[Spec],
    resolve: Callable[[Spec], DataFrame],
    run: Run,
    loaded_at=DEFAULT_LOADED_AT,
    as_of=None,
) -> DataFrame:
    """Run every spec in order; returns one report row per spec."""
    report = []
    for spec in specs:
        periodic = spec.periodic_column if spec.strategy in ("period", "snapshot") else None
        ref = run.table(spec.db_name, spec.table_name, Layer(spec.layer), periodic)
        try:
            source = resolve(spec)
            if spec.layer == "mart":
                source = MART_BUILDERS[spec.table_name](source)
            if spec.strategy == "period":
                source = quarantine_null_times(run, source, f"spec-{spec.spec_id}", spec.periodic_column)
            apply_spec(spark, spec, source, ref, run.root, loaded_at, as_of)
            n = None if spec.strategy == "land" else spark.table(ref.qualified).count()
            report.append((spec.spec_id, spec.layer, spec.db_name, spec.table_name, spec.strategy, "ok", n, None))
        except Exception as exc:
            java = getattr(exc, "java_exception", None)
            text = str(java.toString()) if java is not None else str(exc)
            message = f"{type(exc).__name__}: {text}"
            report.append((spec.spec_id, spec.layer, spec.db_name, spec.table_name, spec.strategy, "failed", None, message))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured load of the control table against the input tables.

    Sources resolve by their URI: a JSON source is the parsed ``drop_lines`` of
    the folders it matches, a collection is the input table named in
    ``COLLECTIONS``, a catalog table the input table of its name. The ods table
    is the one the run itself loads (restored first from the stored rows), and
    a JDBC source is read through its URL. Rows without business time go to a
    side folder before a period load, whatever their source.
    """
    run = Run(spark, "load-specs")
    ods = restore_ods(spark, run, data_dir)
    specs = read_specs(read_input(spark, data_dir, "load_specs"))

    def resolve(spec: Spec) -> DataFrame:
        if spec.source_kind == "json":
            lines = read_input(spark, data_dir, "drop_lines")
            return parse_drop_records(lines.where(F.col("drop_path").rlike(folder_pattern(spec.source_uri))), ["drop_path"])
        if spec.source_kind == "collection":
            return read_input(spark, data_dir, COLLECTIONS[spec.source_uri.split("://")[-1]])
        if spec.source_kind == "jdbc":
            return read_jdbc(spark, spec.source_uri, f"{spec.layer}_{spec.table_name}", "id")
        if spec.source_uri.startswith("ods."):
            return spark.table(ods.qualified)
        return read_input(spark, data_dir, spec.source_uri.split(".")[-1])

    return run_specs(spark, specs, resolve, run, as_of=dt.date(2025, 1, 2))
