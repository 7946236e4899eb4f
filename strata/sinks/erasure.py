"""Erase the records of given accounts from raw drops and stored tables.

Both erasures first find what is affected and then rewrite only that: single
files of the raw drops, single partitions of a table. A run that stops part way
is finished by running it again, and a second run finds nothing to erase.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.model import TableRef, quote
from strata.operators.drops import classify_lines, explode_records, record_fields
from strata.sinks.catalog import partition_column, rewrite_partitions
from strata.sinks.journal import finish, record, replay_pending
from strata.sinks.text import FILE, write_numbered_lines
from strata.sources.drops import drop_folders, read_numbered_lines
from strata.workspace import stage

LINE = [*FILE, "line_no"]


def without_elements(line: str, places: set[int]) -> str | None:
    """A JSON array's text without the elements at ``places``; the others stay as written.

    ``None`` when no element is left.
    """
    decoder, kept, at, place = json.JSONDecoder(strict=False), [], line.index("[") + 1, 0
    while True:
        start = at + len(line[at:]) - len(line[at:].lstrip(" \t\r\n"))
        if line[start] == "]":
            break
        _, stop = decoder.raw_decode(line, start)
        end = min(i for i in (line.find(",", stop), line.find("]", stop)) if i >= 0)
        if place not in places:
            kept.append(line[at:end])
        at, place = end + (line[end] == ","), place + 1
    return line[: line.index("[") + 1] + ",".join(kept) + line[start:] if kept else None


@F.pandas_udf(T.StringType())
def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for lines, places in batches:
        yield pd.Series([without_elements(line, set(own)) for line, own in zip(lines, places)], dtype=object)


def _contents(lines: DataFrame) -> DataFrame:
    """One row per record with its ``account_id``, or per line without records with the ``numbers`` in it.

    ``numbers`` are the line's complete runs of digits; they are NULL for a record.
    """
    rows = explode_records(classify_lines(lines), outer=True)
    numbers = F.array_distinct(F.regexp_extract_all("line", F.lit(r"\d+"), 0))
    account = record_fields(F.col("_rec"))["account_id"]
    return rows.select(*LINE, "element", account.alias("account_id"), F.when(F.col("_rec").isNull(), numbers).alias("numbers"))


def _naming(contents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Places of the lines that give no record but hold an account's number as a complete run of digits."""
    digits = contents.where("numbers is not null").select(*LINE, F.explode("numbers").alias("number"))
    return digits.join(accounts.select(F.col("account_id").cast("string").alias("number")), "number", "left_semi").select(*LINE).distinct()


def _marks(contents: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that hold ``accounts`` with the elements to cut, and the records of every drop.

    ``elements`` is NULL where the whole line goes. ``n`` counts what is erased
    in the line: its records, or 1 for a line that gives no record (``records`` false).
    """
    records = contents.where("numbers is null")
    hit = records.join(accounts, "account_id", "left_semi").groupBy(*LINE).agg(F.collect_list("element").alias("elements"), F.count(F.lit(1)).alias("n"))
    hit = hit.withColumns({"elements": F.when(F.size("elements") > 0, F.col("elements")), "records": F.lit(True)})
    named = _naming(contents, accounts).select(*LINE, F.lit(None).cast("array<int>").alias("elements"), F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("records"))
    return hit.unionByName(named), records.groupBy("drop_path").agg(F.count(F.lit(1)).alias("n_records"))


def erase_from_drops(spark: SparkSession, root: str, ref: TableRef, accounts: DataFrame, options: dict | None = None) -> DataFrame:
    """Erase ``accounts`` (column ``account_id``) from the raw drops of ``ref`` below ``root``.

    A record of such an account goes; the other records of an array line stay
    as they were written. A line that gives no record, cut off or not JSON,
    goes if it holds an account's number as a complete run of digits. Only
    files that lose something are rewritten. Returns, for every drop that lost
    something, ``drop_path``, ``n_erased`` and ``n_left`` records.
    """
    accounts = accounts.select("account_id").where("account_id is not null").distinct()
    lines = read_numbered_lines(spark, drop_folders(spark, root, ref, options=options), options)
    # Every line is parsed once; marks and counts then read only numbers.
    contents, _ = stage(spark, _contents(lines), "drop-contents")
    marks, records = _marks(contents, accounts)
    marks, _ = stage(spark, marks, "erased-lines")
    # Whether a line names an account is known before anything changes, so the report is stored first.
    lost = marks.groupBy("drop_path").agg(F.sum("n").alias("n_erased"), F.sum(F.when(F.col("records"), F.col("n")).otherwise(0)).alias("_gone"))
    report = lost.join(records, "drop_path", "left")
    report = report.select("drop_path", "n_erased", (F.coalesce("n_records", F.lit(0)) - F.col("_gone")).alias("n_left"))
    report, _ = stage(spark, report, "erased-drops")
    files = [(row.drop_path, row.file_name) for row in marks.select(*FILE).distinct().collect()]
    if files:
        touched = read_numbered_lines(spark, [f"{root.rstrip('/')}/{path}/{name}" for path, name in files], options)
        both = touched.join(marks.withColumn("_hit", F.lit(True)), LINE, "left")
        whole = both.where(F.col("_hit").isNull()).select(*LINE, "line")
        cut = both.where("elements is not null").select(*LINE, _cut("line", "elements").alias("line")).where("line is not null")
        # What is left of an array may give no record any more and then counts as such a line.
        cut, _ = stage(spark, cut, "cut-lines")
        cut = cut.join(_naming(_contents(cut), accounts), LINE, "left_anti")
        left, _ = stage(spark, whole.unionByName(cut), "lines-left")
        full = {tuple(row) for row in left.select(*FILE).distinct().collect()}
        write_numbered_lines(left, root, options, [file for file in files if file not in full])
    return report


def erase_from_table(spark: SparkSession, ref: TableRef, accounts: DataFrame) -> DataFrame:
    """Erase the rows of ``accounts`` (column ``account_id``) from a partitioned catalog table.

    Only partitions that hold such rows are rewritten, all other rows and their
    load stamps as they are; partitions left empty are dropped. Returns, for
    every partition that lost rows, its value as text (``unit``), ``n_erased``
    and ``n_left``.
    """
    accounts = accounts.select("account_id").where("account_id is not null").distinct().withColumn("_erased", F.lit(True))
    apply = lambda rows, values: rewrite_partitions(spark, ref, rows, values)
    replay_pending(spark, ref.qualified, apply)
    column = partition_column(spark, ref)
    unit = F.col(quote(column)).cast("string")
    marked = spark.table(ref.qualified).join(accounts, "account_id", "left")
    counts = marked.groupBy(unit.alias("unit")).agg(F.count("_erased").alias("n_erased"), F.count_if(F.col("_erased").isNull()).alias("n_left"))
    report, _ = stage(spark, counts.where("n_erased > 0"), "erased-partitions")
    values = [row.unit for row in report.select("unit").collect()]
    if values:
        touched = unit.isin([v for v in values if v is not None])
        touched = F.coalesce(touched, F.lit(None in values))
        left = spark.table(ref.qualified).where(touched).join(accounts, "account_id", "left_anti")
        journaled, entry = record(spark, ref.qualified, left.select(spark.table(ref.qualified).columns), values)
        apply(journaled, values)
        finish(spark, entry)
    return report


def erase_accounts(spark: SparkSession, accounts: DataFrame, root: str, drops: TableRef, table: TableRef, options: dict | None = None) -> DataFrame:
    """Erase ``accounts`` from the raw drops and from the stored table made of them.

    Returns ``layer``, ``unit`` (the drop or the partition), ``n_erased`` and
    ``n_left`` for everything that lost something.
    """
    accounts, _ = stage(spark, accounts.select("account_id").distinct(), "erased-accounts")
    raw = erase_from_drops(spark, root, drops, accounts, options).withColumnRenamed("drop_path", "unit")
    stored = erase_from_table(spark, table, accounts)
    layers = [df.select(F.lit(ref.layer.value).alias("layer"), "unit", "n_erased", "n_left") for ref, df in ((drops, raw), (table, stored))]
    return layers[0].unionByName(layers[1])
