"""Account and user dimensions built from change feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import instant_literal, month_start
from strata.model import Layer
from strata.operators.scd import DELETE_OP, as_of, attach_versions, scd1_current, scd1_state, scd2_merge, scd2_versions
from strata.operators.window import filter_window
from strata.plans.common import UTC, Run, read_input
from strata.sinks.dimensions import load_scd1, load_scd2
from strata.sinks.progress import run_steps

ACCOUNT_TRACKED = ["tier", "city"]
ACCOUNT_TIES = ["op", "tier", "city", "email"]
DIM_COLUMNS = ["account_id", "tier", "city", "valid_from", "valid_to", "is_current"]


def _changes(spark, data_dir):
    return read_input(spark, data_dir, "account_changes")


def account_versions(changes: DataFrame) -> DataFrame:
    """Type 2 versions of tier and city per account."""
    return scd2_versions(changes, "account_id", "changed_at", ACCOUNT_TRACKED, op_col="op")


def scd2_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type 2 account dimension and store it as ``crm.ods_accounts``."""
    run = Run(spark, "scd2-accounts")
    ref = run.table("crm", "accounts", Layer.ODS, None)
    load_scd2(spark, _changes(spark, data_dir), ref, "account_id", "changed_at", ACCOUNT_TRACKED, "op")
    return spark.table(ref.qualified).select(DIM_COLUMNS)


def scd1_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tier, city and email per account that is not deleted.

    The stored table keeps the latest row of every key, deletes included, so a
    later feed merges into it by key (a row replaces the stored one only if it
    is later); the published rows are the non-deleted ones.
    """
    run = Run(spark, "scd1-accounts")
    ref = run.table("crm", "accounts_current", Layer.ODS, None)
    load_scd1(spark, _changes(spark, data_dir), ref, "account_id", "changed_at", ACCOUNT_TIES)
    stored = spark.table(ref.qualified)
    return scd1_current(stored).select("account_id", "tier", "city", "email", "updated_at")


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose latest change is a delete."""
    state = scd1_state(changes, "account_id", "changed_at", ACCOUNT_TIES)
    return state.where(F.col("op") == DELETE_OP).select("account_id")


def events_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 dimension of each user's event type, loaded in two time slices.

    The first slice builds the dimension; the second merges into it, closing
    open versions whose value changes. The result equals one full load.
    """
    run = Run(spark, "events-scd2")
    events = read_input(spark, data_dir, "events")
    split = instant_literal(dt.datetime(2024, 1, 16), events.schema["ts"].dataType)
    first, second = events.where(F.col("ts") < split), events.where(F.col("ts") >= split)
    stored = run.path("dimension")
    scd2_versions(first, "user_id", "ts", ["event_type"]).write.parquet(f"{stored}/load=1")
    merged = scd2_merge(spark.read.parquet(f"{stored}/load=1"), second, "user_id", "ts", ["event_type"])
    merged.write.parquet(f"{stored}/load=2")
    return spark.read.parquet(f"{stored}/load=2").select("user_id", "event_type", "valid_from", "valid_to", "is_current")


def events_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest event type (ties by greatest event_id, then event_type)."""
    events = read_input(spark, data_dir, "events")
    state = scd1_state(events, "user_id", "ts", ["event_id", "event_type"])
    return state.select("user_id", "event_type", "updated_at")


def scd2_replay_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account feed month by month (2023-01..2024-12) as incremental type 2 loads.

    The dimension is stored after every month and finished months are recorded,
    so a restart resumes at the first unfinished month.
    """
    run = Run(spark, "scd2-replay")
    changes = _changes(spark, data_dir)
    months = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(24)]
    state_path = run.path("dimension")

    def stored(month_index: int) -> DataFrame:
        if month_index == 0:
            return spark.createDataFrame([], account_versions(changes).schema)
        return spark.read.parquet(f"{state_path}/after={months[month_index - 1].strftime('%Y-%m')}")

    def step(i, first):
        last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)

        def action():
            slice_ = filter_window(changes, start=first, end=last, column="changed_at")
            merged = scd2_merge(stored(i), slice_, "account_id", "changed_at", ACCOUNT_TRACKED, op_col="op")
            merged.write.mode("overwrite").parquet(f"{state_path}/after={first.strftime('%Y-%m')}")

        return first.strftime("%Y-%m"), action

    run_steps(spark, run.path("progress"), [step(i, m) for i, m in enumerate(months)])
    return stored(len(months)).select(DIM_COLUMNS)


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's tier and city valid at 2024-06-30 23:59:59 UTC."""
    at = instant_literal(dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=UTC))
    return as_of(account_versions(_changes(spark, data_dir)), at).select("account_id", "tier", "city", "valid_from")


def payments_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the tier and city of its account's version at creation time."""
    payments = read_input(spark, data_dir, "payment_records").select(
        "id", "utc_created_dttm", "account_id", "amount"
    )
    versions = account_versions(_changes(spark, data_dir))
    return attach_versions(payments, versions, "account_id", "utc_created_dttm", "account_id", ACCOUNT_TRACKED)


def dimension_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month, type 2 account versions opened, closed, and closed by a delete.

    A version closed at an instant when no version of the same account opens
    was closed by a delete.
    """
    versions = account_versions(_changes(spark, data_dir))
    reopened = versions.select("account_id", F.col("valid_from").alias("valid_to"))
    closed = versions.where(F.col("valid_to").isNotNull())
    deleted = closed.join(reopened, ["account_id", "valid_to"], "left_anti")
    opened = versions.groupBy(month_start("valid_from").alias("month")).agg(F.count(F.lit(1)).alias("versions_opened"))
    ended = closed.groupBy(month_start("valid_to").alias("month")).agg(F.count(F.lit(1)).alias("versions_closed"))
    removed = deleted.groupBy(month_start("valid_to").alias("month")).agg(F.count(F.lit(1)).alias("accounts_deleted"))
    out = opened.join(ended, "month", "full_outer").join(removed, "month", "full_outer")
    return out.select(
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("versions_opened", "versions_closed", "accounts_deleted")],
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables, stating what the jobs above return. The
# versions come from one plain window per key, an independent formulation of
# the bucketed computation the jobs run.

def _versions_sql(table: str, key: str, time_col: str, tracked: list[str], op: str | None) -> str:
    fields = ([op] if op else []) + tracked
    order = ", ".join(f"{c} DESC NULLS LAST" for c in fields)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in fields)
    changed = " OR ".join(f"p_{c} IS DISTINCT FROM {c}" for c in tracked)
    closed = f"p_{time_col} IS NULL" + (f" OR p_{op} = 'D'" if op else "")
    is_delete = f"{op} = 'D'" if op else "false"
    return f"""
WITH c AS (SELECT DISTINCT {key}, {time_col}, {', '.join(fields)} FROM {table} WHERE {time_col} IS NOT NULL),
r AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY {key}, {time_col} ORDER BY {order}) = 1),
s AS (SELECT *, lag({time_col}) OVER w AS p_{time_col}, {lags} FROM r WINDOW w AS (PARTITION BY {key} ORDER BY {time_col})),
e AS (SELECT *, NOT ({is_delete}) AND ({closed} OR {changed}) AS opens FROM s),
v AS (SELECT {key}, {', '.join(tracked)}, {time_col} AS valid_from,
             lead({time_col}) OVER (PARTITION BY {key} ORDER BY {time_col}) AS valid_to, opens
      FROM e WHERE opens OR {is_delete})
SELECT {key}, {', '.join(tracked)}, valid_from, valid_to, valid_to IS NULL AS is_current FROM v WHERE opens
"""


ACCOUNT_VERSIONS_SQL = _versions_sql("account_changes", "account_id", "changed_at", ["tier", "city"], "op")

EVENT_TYPE_VERSIONS_SQL = _versions_sql("events", "user_id", "ts", ["event_type"], None)

CURRENT_ACCOUNTS_SQL = """
SELECT account_id, tier, city, email, changed_at AS updated_at FROM account_changes
WHERE changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, op DESC NULLS LAST, tier DESC NULLS LAST,
                           city DESC NULLS LAST, email DESC NULLS LAST) = 1 AND op <> 'D'
"""

LATEST_EVENT_TYPE_SQL = """
SELECT user_id, event_type, ts AS updated_at FROM events WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1
"""

ACCOUNTS_AT_2024_06_30_SQL = f"""
WITH v AS ({ACCOUNT_VERSIONS_SQL})
SELECT account_id, tier, city, valid_from FROM v
WHERE valid_from <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-06-30 23:59:59+00' < valid_to)
"""

PAYMENTS_WITH_VERSION_SQL = f"""
WITH v AS ({ACCOUNT_VERSIONS_SQL})
SELECT p.id, p.utc_created_dttm, p.account_id, p.amount, v.tier, v.city
FROM payment_records p LEFT JOIN v
  ON p.account_id = v.account_id AND v.valid_from <= p.utc_created_dttm
 AND (v.valid_to IS NULL OR p.utc_created_dttm < v.valid_to)
"""

DIMENSION_CHANGE_RATES_SQL = f"""
WITH v AS ({ACCOUNT_VERSIONS_SQL}),
m AS (SELECT CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month, kind FROM (
        SELECT valid_from AS t, 'opened' AS kind FROM v
        UNION ALL SELECT valid_to, 'closed' FROM v WHERE valid_to IS NOT NULL
        UNION ALL SELECT valid_to, 'deleted' FROM v
          WHERE valid_to IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM v w WHERE w.account_id = v.account_id AND w.valid_from = v.valid_to)))
SELECT month, count(*) FILTER (WHERE kind = 'opened') AS versions_opened,
       count(*) FILTER (WHERE kind = 'closed') AS versions_closed,
       count(*) FILTER (WHERE kind = 'deleted') AS accounts_deleted
FROM m GROUP BY month
"""
