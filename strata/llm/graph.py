"""Connected components of an undirected graph that is too large for one task."""

from __future__ import annotations

import gc
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import stage, work_root

#: Edges that meet in one task on average.
MET = 1 << 18


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage through files that all executors share."""
    work_root(df.sparkSession)
    return df.checkpoint()


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffled files of finished steps now.

    It does so once the driver has collected the frames that used them, which on
    a large heap can take longer than the job; until then every copy of the
    texts that was shuffled stays on the executors' disks. The frames go in the
    first collection, what they held of the shuffles in the second.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these edges, sorted, and the smallest one that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    reach = np.arange(len(nodes))
    while True:
        one, other = reach[left], reach[right]
        apart = one != other
        if not apart.any():
            return nodes, nodes[reach]
        left, right = left[apart], right[apart]
        np.minimum.at(reach, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (reach[reach] != reach).any():
            reach = reach[reach]


def _merge(edges: pa.Table) -> pa.Table:
    """Edges that hand every node to the smallest one it reaches; never more than were given."""
    nodes, least = smallest_reached(edges["a"].to_numpy(), edges["b"].to_numpy())
    return pa.table({"a": nodes[nodes != least], "b": least[nodes != least]})


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (longs ``a``, ``b``) can reach.

    Alternates two steps until nothing changes: all edges to smaller nodes meet
    by their larger node, and each task merges what its edges connect; then
    every edge moves on to the smallest node that its lower end knows. That
    step is a join, so a node with very many neighbours need not fit one task.
    Returns ``node`` and ``component`` for every node that has an edge to
    another one.
    """
    spark = edges.sparkSession
    edges, _ = stage(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    # Rounds run in as many tasks as the edges need, however many partitions a shuffle has.
    tasks = max(16, edges.count() // MET)
    while True:
        merged = edges.groupBy(F.pmod(F.xxhash64("a"), F.lit(tasks))).applyInArrow(_merge, "a long, b long").coalesce(tasks)
        known = merged.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("last"))
        below = known.select(F.col("a").alias("b"), "least")
        moved = merged.join(below, "b", "left").select("a", F.coalesce("least", "b").alias("b"), F.col("least").isNotNull().alias("moved"))
        # A node still handed to several others is not done either.
        several = known.where("least < last").select("a", F.col("least").alias("b"), F.lit(True).alias("moved"))
        edges, _ = stage(spark, moved.unionByName(several).coalesce(tasks), "edges")
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
