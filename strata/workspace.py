"""Shared scratch space for staging batches and cutting lineage.

All staging goes below the session's checkpoint folder, the folder that the
cluster shares between executors (``spark.checkpoint.dir``). When a session
has none, the warehouse folder is used instead, which is shared storage in any
multi-node deployment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is missing."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record finished steps)."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this library created in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def stage(spark: SparkSession, df: DataFrame, purpose: str = "stage") -> tuple[DataFrame, str]:
    """Materialise ``df`` as Parquet in the shared scratch space and read it back.

    Staging evaluates the batch once, before any target is touched, so a batch
    that fails leaves the target unchanged; it also cuts the lineage, so later
    steps and retries read files instead of recomputing the sources.
    """
    path = new_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
