"""Quality jobs over the raw payment drops.

The input table ``drop_lines`` holds one row per line of a drop file
(``drop_path``, ``file_name``, ``line_no``, ``line``), the same rows that
:func:`strata.sources.drops.read_drop_lines` produces from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.drops import (
    DECLARED_PAYMENT_KEYS,
    classify_lines,
    drop_date,
    explode_records,
    record_fields,
    record_keys,
    record_problems,
)
from strata.plans.common import Run, read_input

LINE_KEYS = ["drop_path", "file_name", "line_no"]


def _lines(spark, data_dir):
    return read_input(spark, data_dir, "drop_lines")


def _bad_time(rec) -> F.Column:
    return record_fields(rec)["utc_created_dttm"].isNull()


def drop_volume(lines: DataFrame) -> DataFrame:
    """Per drop folder: files, lines, blank and unparsable lines, records, records with a bad time."""
    c = classify_lines(lines)
    as_array = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    kind = F.col("line_kind")
    n_records = F.when(kind == "object", F.lit(1)).when(kind == "array", F.size(as_array)).otherwise(F.lit(0))
    n_bad = (
        F.when(kind == "object", F.when(_bad_time(F.col("_v")), 1).otherwise(0))
        .when(kind == "array", F.size(F.filter(as_array, _bad_time)))
        .otherwise(F.lit(0))
    )
    per_line = c.select("drop_path", "file_name", kind.alias("kind"), n_records.alias("n_rec"), n_bad.alias("n_bad"))
    return per_line.groupBy("drop_path").agg(
        drop_date(F.col("drop_path")).alias("drop_date"),
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("kind") == "not_json").alias("n_unparsable"),
        F.sum("n_rec").cast("bigint").alias("n_records"),
        F.sum("n_bad").cast("bigint").alias("n_bad_time"),
    )


def drop_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and quality counts of the raw drops."""
    return drop_volume(_lines(spark, data_dir)).select(
        "drop_date", "n_files", "n_lines", "n_blank", "n_unparsable", "n_records", "n_bad_time"
    )


def line_problems(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split drop lines into (problems, valid records).

    Problems hold one row per problem: ``blank`` and ``not_json`` for lines,
    ``missing_id`` and ``bad_time`` for records (with their ``element``).
    """
    c = classify_lines(lines.select(*LINE_KEYS, "line"))
    line_level = c.where(F.col("line_kind").isin("blank", "not_json")).select(
        *LINE_KEYS, F.lit(None).cast("int").alias("element"), F.col("line_kind").alias("reason")
    )
    recs = explode_records(c).withColumn("_problems", record_problems(F.col("_rec")))
    record_level = recs.select(*LINE_KEYS, "element", F.explode("_problems").alias("reason"))
    fields = record_fields(F.col("_rec"))
    valid = recs.where(F.size("_problems") == 0).select(*LINE_KEYS, "element", *[v.alias(k) for k, v in fields.items()])
    return line_level.unionByName(record_level), valid


def validate_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine drop lines and records that cannot be loaded, with a reason.

    Valid records go to the raw table and problems to a side table; a bad line
    never stops the run.
    """
    run = Run(spark, "validate-drops")
    problems, valid = line_problems(_lines(spark, data_dir))
    valid.write.parquet(run.path("raw", "shop", "payments"))
    problems.write.parquet(run.path("raw", "shop", "payments_quarantine"))
    return spark.read.parquet(run.path("raw", "shop", "payments_quarantine"))


def schema_drift(lines: DataFrame, declared: list[str] = DECLARED_PAYMENT_KEYS) -> DataFrame:
    """Per drop and key: records with an undeclared key ('extra') or lacking a declared one ('missing')."""
    recs = explode_records(classify_lines(lines.select("drop_path", "line")))
    keys = recs.select("drop_path", record_keys(F.col("_rec")).alias("_keys"))
    declared_arr = F.array(*[F.lit(k) for k in declared])
    extra = keys.select("drop_path", F.explode(F.array_except("_keys", declared_arr)).alias("key_name"), F.lit("extra").alias("kind"))
    missing = keys.select("drop_path", F.explode(F.array_except(declared_arr, "_keys")).alias("key_name"), F.lit("missing").alias("kind"))
    return extra.unionByName(missing).groupBy("drop_path", "key_name", "kind").agg(F.count(F.lit(1)).alias("n_records"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared and missing record keys per raw drop."""
    return schema_drift(_lines(spark, data_dir))


def drop_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last drop day that have no drop folder."""
    days = _lines(spark, data_dir).select(drop_date(F.col("drop_path")).alias("day")).distinct()
    calendar = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return calendar.join(days, "day", "left_anti")


def drop_volume_anomalies(spark: SparkSession, data_dir: str, history: int = 28, threshold: float = 3.0, min_history: int = 7) -> DataFrame:
    """Flag drop days whose line count departs from the earlier days' volume.

    The expected volume is the mean of the previous ``history`` drop days of
    the same table and the spread their standard deviation; a day is an
    anomaly when it lies more than ``threshold`` deviations away, once at
    least ``min_history`` earlier days exist. Days without a drop count as
    zero lines, so a missing day is judged too.
    """
    lines = _lines(spark, data_dir)
    daily = lines.groupBy(
        F.regexp_extract("drop_path", r"^(.*)_\d{4}-\d{2}-\d{2}\.json$", 1).alias("table_path"),
        drop_date(F.col("drop_path")).alias("drop_date"),
    ).agg(F.count(F.lit(1)).alias("n_lines"))
    calendar = daily.groupBy("table_path").agg(F.min("drop_date").alias("lo"), F.max("drop_date").alias("hi")).select(
        "table_path", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("drop_date")
    )
    full = calendar.join(daily, ["table_path", "drop_date"], "left").fillna(0, ["n_lines"])
    w = Window.partitionBy("table_path").orderBy("drop_date").rowsBetween(-history, -1)
    scored = (
        full.withColumn("expected_lines", F.avg("n_lines").over(w))
        .withColumn("spread", F.stddev_samp("n_lines").over(w))
        .withColumn("n_history", F.count(F.lit(1)).over(w))
    )
    deviation = F.abs(F.col("n_lines") - F.col("expected_lines"))
    z = F.when(F.col("spread") > 0, deviation / F.col("spread"))
    return scored.select(
        "drop_date",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        "expected_lines",
        z.alias("z_score"),
        ((F.col("n_history") >= min_history) & (deviation > F.greatest(F.lit(threshold) * F.coalesce(F.col("spread"), F.lit(0.0)), F.lit(1.0)))).alias("is_anomaly"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return.

DAYS_WITHOUT_DROP_SQL = """
WITH d AS (SELECT DISTINCT CAST(regexp_extract(drop_path, '_(\\d{4}-\\d{2}-\\d{2})\\.json$', 1) AS DATE) AS day FROM drop_lines),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day FROM cal WHERE day NOT IN (SELECT day FROM d)
"""
