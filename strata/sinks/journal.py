"""Journal of period rewrites, so a stop during a commit can be repaired.

Before a period load overwrites its months, the new content of those months
is written to an entry of the table's journal (in the shared checkpoint
folder) and marked ready. If the job stops while Spark commits the overwrite,
the months may be half replaced; the next load of the same table first
replays every ready entry that is not marked done, so the lost rows come back
from the journal, not from the damaged table. A run removes its own entry once
its commit has finished; entries of stopped runs are marked done instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.workspace import list_dir, path_exists, read_marker, remove_own, work_root, write_marker

READY = "_READY"
DONE = "_DONE"


def journal_dir(spark: SparkSession, target: str) -> str:
    """Journal folder of one target (a table name or a folder path)."""
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in target)
    return f"{work_root(spark)}/strata/journal/{safe}"


def record(spark: SparkSession, target: str, rows: DataFrame, months: list) -> tuple[DataFrame, str]:
    """Write the new rows of ``months`` as a ready entry; returns them read back and the entry path."""
    entry = f"{journal_dir(spark, target)}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{entry}/rows")
    write_marker(spark, f"{entry}/{READY}", json.dumps({"months": months}))
    return spark.read.schema(rows.schema).parquet(f"{entry}/rows"), entry


def replay_pending(spark: SparkSession, target: str, apply: Callable[[DataFrame, list[str]], None]) -> int:
    """Re-apply every ready, unfinished entry of ``target``; returns how many."""
    base = journal_dir(spark, target)
    replayed = 0
    for name in list_dir(spark, base):
        entry = f"{base}/{name}"
        marker = read_marker(spark, f"{entry}/{READY}")
        if marker is None or path_exists(spark, f"{entry}/{DONE}"):
            continue
        apply(spark.read.parquet(f"{entry}/rows"), json.loads(marker)["months"])
        write_marker(spark, f"{entry}/{DONE}", "")
        replayed += 1
    return replayed


def finish(spark: SparkSession, entry: str) -> None:
    """Remove this run's entry after its commit finished."""
    remove_own(spark, entry)


def supersede_pending(spark: SparkSession, target: str) -> int:
    """Mark unfinished entries done without replaying them (a full replacement follows)."""
    base = journal_dir(spark, target)
    marked = 0
    for name in list_dir(spark, base):
        entry = f"{base}/{name}"
        if path_exists(spark, f"{entry}/{READY}") and not path_exists(spark, f"{entry}/{DONE}"):
            write_marker(spark, f"{entry}/{DONE}", "superseded")
            marked += 1
    return marked
