"""Raw drops in storage: folders ``{root}/{layer}/{db}/{table}_{YYYY-MM-DD}.json``
holding JSON Lines files.

Files are read as text and parsed by :mod:`strata.operators.drops`, which
applies the declared schema without an inference pass and tolerates dirty
lines. Drop folders are selected by their names, so a day range never opens
the files of other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.model import TableRef
from strata.operators.drops import drop_date, parse_drop_records
from strata.operators.window import DEFAULT_TIME_COLUMN, filter_window
from strata.storage import call_options, file_system
from strata.workspace import stage


def _glob(spark: SparkSession, pattern: str, options: dict | None = None) -> list[str]:
    fs, path = file_system(spark, pattern, options)
    found = fs.globStatus(path)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def drop_glob(root: str, ref: TableRef) -> str:
    """The drop folders of ``ref`` alone: a name that only begins like the table's is another table."""
    return ref.drop_path(root, dt.date(2000, 1, 1)).replace("2000-01-01", "-".join(["[0-9]" * n for n in (4, 2, 2)]))


def drop_folders(spark: SparkSession, root: str, ref: TableRef, day_from=None, day_to=None, options: dict | None = None) -> list[str]:
    """Drop folders of ``ref`` whose folder date lies in ``[day_from, day_to]``."""
    out = []
    for folder in _glob(spark, drop_glob(root, ref), options):
        day = dt.date.fromisoformat(folder.rstrip("/").rsplit("_", 1)[1][:10])
        if (day_from is None or day >= _day(day_from)) and (day_to is None or day <= _day(day_to)):
            out.append(folder)
    return out


def drop_sizes(spark: SparkSession, root: str, ref: TableRef, options: dict | None = None) -> dict[tuple[str, str], int]:
    """Bytes of every file in the drops of ``ref``, by drop path and file name."""
    fs, pattern = file_system(spark, drop_glob(root, ref) + "/*", options)
    found = [s for s in fs.globStatus(pattern) or [] if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    names = [(s.getPath().getParent(), s.getPath().getName(), s.getLen()) for s in found]
    return {(f"{ref.layer.value}/{ref.database}/{drop.getName()}", name): size for drop, name, size in names}


def _day(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def read_drop_lines(spark: SparkSession, folders: list[str], root: str, options: dict | None = None) -> DataFrame:
    """Lines of the given drop folders: drop_path (relative to ``root``), file_name, line."""
    if not folders:
        return spark.createDataFrame([], "drop_path string, file_name string, line string")
    text = spark.read.options(**call_options(spark, root, options)).text(folders).select("value", F.col("_metadata.file_path").alias("_file"))
    return text.select(
        *file_place(F.col("_file")),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths: list[str], options: dict | None = None) -> DataFrame:
    """Every line of the drop folders or files ``paths`` as it stands, with its place.

    Returns drop_path, file_name, line_no (from 1) and line. Only a line feed
    ends a line. Large files are read in parts by several tasks; the numbers of
    a part follow from the lines counted in the parts before it.
    """
    if not paths:
        return spark.createDataFrame([], "drop_path string, file_name string, line_no bigint, line string")
    part = ["_file", "_start"]
    text = spark.read.options(**call_options(spark, paths[0], options)).text(paths, lineSep="\n")
    # Names arrive with special characters written as %XX.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = text.select("value", file.alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    parts = text.groupBy(*part).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    # There are as many parts as files or blocks, so they go to the lines, which stay where they were read.
    return text.join(F.broadcast(parts), part).select(
        *file_place(F.col("_file")),
        (F.col("_id") + F.col("_shift")).alias("line_no"),
        F.col("value").alias("line"),
    )


def _relative_drop_path(file_path):
    """``{layer}/{db}/{table}_{day}.json`` of a file inside a drop folder."""
    # Only the end of the path is searched, as this runs for every line.
    end = F.substring_index(file_path, "/", -4)
    return F.regexp_extract(end, r"((?:raw|ods|mart)/[^/]+/[^/]+_\d{4}-\d{2}-\d{2}\.json)/[^/]+$", 1)


def file_place(file_path) -> list:
    """``drop_path`` and ``file_name`` of a file inside a drop folder."""
    return [_relative_drop_path(file_path).alias("drop_path"), F.substring_index(file_path, "/", -1).alias("file_name")]


def read_drops(
    spark: SparkSession,
    root: str,
    ref: TableRef,
    day_from=None,
    day_to=None,
    start=None,
    end=None,
    column: str = DEFAULT_TIME_COLUMN,
    with_drop_date: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Payment records of the drops of ``ref`` with the declared schema.

    ``day_from``/``day_to`` select drop folders by name; ``start``/``end`` is an
    inclusive window on the records' own time. ``options`` are those of the
    storage (endpoint, keys) and hold for this read alone.
    """
    lines = read_drop_lines(spark, drop_folders(spark, root, ref, day_from, day_to, options), root, options)
    records = parse_drop_records(lines, ["drop_path"])
    if with_drop_date:
        records = records.withColumn("drop_date", drop_date(F.col("drop_path")))
    return filter_window(records, start, end, column)


def distinct_names(names: list[str]) -> list[str]:
    """Names that differ case-insensitively: later ones that collide get ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        key = name.lower()
        seen[key] = seen.get(key, 0) + 1
        out.append(name if seen[key] == 1 else f"{name}_{seen[key]}")
    return out


def _infer_json(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read JSON with an inferred schema whose keys may differ only in case.

    Keys such as ``id`` and ``ID`` become two columns, which Spark rejects while
    names are compared case-insensitively. The read is evaluated with
    case-sensitive names, colliding columns are renamed by position, and the
    result is staged, so later steps read plain, uniquely named columns. The
    session setting is changed only for this read (not thread-safe).
    """
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df = spark.read.json(folders)
        df = df.toDF(*distinct_names(df.columns)).withColumn("drop_path", _relative_drop_path(F.col("_metadata.file_path")))
        staged, _ = stage(spark, df, "inferred-drops")
    finally:
        spark.conf.set(setting, before)
    return staged


def read_drops_inferred(spark: SparkSession, root: str, ref: TableRef, start=None, end=None, column: str = DEFAULT_TIME_COLUMN) -> DataFrame:
    """Read drops letting Spark infer the schema (an extra pass over the files).

    Inference leaves the record time as text when the drops mix forms, so it is
    parsed as ISO-8601 before the window is applied; unparsable lines land in
    ``_corrupt_record``.
    """
    folders = drop_folders(spark, root, ref)
    if not folders:
        return spark.createDataFrame([], "drop_path string")
    df = _infer_json(spark, folders)
    if column in df.columns:
        from pyspark.sql import types as T

        if isinstance(df.schema[column].dataType, T.StringType):
            from strata.functions.time import parse_iso_instant

            df = df.withColumn(column, parse_iso_instant(F.col(column)))
        elif not isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
            df = df.withColumn(column, F.lit(None).cast("timestamp"))
    return filter_window(df, start, end, column)
