"""k-means on whole numbers, with zone maps over a space-filling curve.

Vectors are sorted once along a Hilbert curve through their principal axes and
stored in blocks, each with its smallest and largest value along every axis. In
every round that box alone tells which centroids can be nearest to any vector
of the block; only those are compared with the vectors. Sums and distances are exact, so the result depends
neither on the blocks nor on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import stage

BLOCK = 256
SCALE = 64
#: Larger components count as this, so that every squared distance fits 64 bits.
LIMIT = 1 << 27
#: Up to here, double precision holds every product and sum of a distance exactly.
_EXACT = 1 << 20
#: The curve runs through so many axes, with so many bits for each.
AXES, BITS = 12, 8


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of grid cells on the Hilbert curve, one row of bytes each, in the order of the curve.

    ``cells`` holds one row of coordinates below ``2**bits`` for each point.
    After J. Skilling, Programming the Hilbert curve (2004): undo the rotations
    of each level from the top, then take the Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        for axis in x:
            turned = axis & level > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & (level - 1))
            x[0] ^= np.where(turned, level - 1, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flips ^= np.where(x[-1] & level > 0, level - 1, 0)
        level >>= 1
    x ^= flips
    planes = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _moments(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and products of all components, once for each task."""

    def run(batches):
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            real = np.column_stack([_real(batch["v"], size), np.ones(len(batch))])
            total += real.T @ real
        yield pa.record_batch([pa.array(range(size + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "sums"])

    return run


def _real(column: pa.Array, size: int) -> np.ndarray:
    return np.clip(SCALE * column.flatten().to_numpy(zero_copy_only=False), -LIMIT, LIMIT).reshape(-1, size)


def principal_axes(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Orthogonal axes of the column ``v``, widest first, with the mean and spread along each."""
    sums = rows.mapInArrow(_moments(size), "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "x"))
    total = np.zeros((size + 1, size + 1))
    for row in sums.groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        total[row.i, row.j] = row.x
    mean = total[-1, :-1] / total[-1, -1]
    variance, axes = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    axes = axes[:, ::-1]
    return axes, mean @ axes, np.sqrt(np.maximum(variance[::-1], 1e-12))


def _placed(axes: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn vectors into whole numbers and add their place on the curve through the widest axes."""

    def run(batches):
        for batch in batches:
            whole = np.floor(_real(batch["v"], len(axes))).astype(np.int32)
            along = ((whole @ axes - mean) / spread)[:, :AXES]
            # Four spreads to each side; what lies beyond shares the outermost cells.
            cells = np.clip(np.floor((along / 8 + 0.5) * (1 << BITS)), 0, (1 << BITS) - 1)
            yield pa.record_batch([batch["vec_id"], _binary(whole), _binary(hilbert_keys(cells))], ["vec_id", "whole", "place"])

    return run


def _blocks(axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join sorted vectors to blocks with their boxes along the axes."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                whole = np.frombuffer(b"".join(part["whole"].to_pylist()), np.int32).reshape(-1, len(axes))
                along = whole @ axes
                row = [[part["vec_id"].to_pylist()], [whole.tobytes()], [along.min(0)], [along.max(0)]]
                types = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(row, types)], ["ids", "vectors", "low", "high"])

    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some point of a box, in ascending order.

    The squared distances to two centroids differ by a linear function, whose
    least value over the box is taken corner by corner. A centroid goes if it
    is farther than the one nearest to the box's middle at every point.
    """
    best = centroids[((centroids - (low + high) / 2) ** 2).sum(1).argmin()]
    apart = centroids - best
    gap = (apart * (centroids + best)).sum(1) - 2 * np.maximum(apart * low, apart * high).sum(1)
    # Rounding may only keep a centroid too many.
    slack = 1e-9 * (np.abs(apart) * (np.abs(centroids) + np.abs(best) + 2 * np.maximum(np.abs(low), np.abs(high)))).sum(1)
    return np.flatnonzero(gap <= slack)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, ties to the first, and the exact squared distance."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) <= _EXACT:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        square = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    else:
        square = np.stack([((vectors.astype(np.int64) - c) ** 2).sum(1) for c in centroids.astype(np.int64)], 1)
    found = square.argmin(1)
    return found, square[np.arange(len(found)), found].astype(np.int64)


def _assigned(centroids: np.ndarray, axes: np.ndarray, use) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand every block with its vectors, their centroids and distances to ``use``; yield what it gives."""

    def run(batches):
        along = centroids @ axes
        for batch in batches:
            for block in batch.to_pylist():
                vectors = np.frombuffer(block["vectors"], np.int32).reshape(-1, centroids.shape[1])
                able = candidates(np.array(block["low"]), np.array(block["high"]), along)
                found, square = nearest(vectors, centroids[able])
                yield from use(block["ids"], vectors, able[found], square, len(able))
        yield from use(None, None, None, None, 0)

    return run


def _members(ids, vectors, found, square, compared):
    if ids is not None:
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.int32()), pa.array(square, pa.int64())], ["vec_id", "cluster", "distance"])


class _Totals:
    """Sums of each cluster over the blocks of one task, given out once at its end."""

    SCHEMA = "cluster int, n long, distance decimal(38,0), compared long, sums array<long>"

    def __init__(self, k: int, size: int):
        self.n, self.distance, self.compared = np.zeros(k, np.int64), [0] * k, np.zeros(k, np.int64)
        self.sums = np.zeros((k, size), np.int64)

    def __call__(self, ids, vectors, found, square, compared):
        if ids is None:
            rows = range(len(self.n))
            types = [pa.int32(), pa.int64(), pa.decimal128(38, 0), pa.int64(), pa.list_(pa.int64())]
            values = [list(rows), self.n, self.distance, self.compared, list(self.sums)]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(values, types)], ["cluster", "n", "distance", "compared", "sums"])
            return
        self.compared[0] += compared * len(vectors)
        for cluster in np.unique(found):
            own = found == cluster
            self.n[cluster] += own.sum()
            self.distance[cluster] += sum(square[own].tolist())
            self.sums[cluster] += vectors[own].sum(0, dtype=np.int64)


@dataclass(frozen=True)
class Clusters:
    """Final centroids, the blocks they were fitted to, and totals of the last assignment."""

    blocks: DataFrame
    axes: np.ndarray
    centroids: np.ndarray
    inertia: list[int]
    #: Share of the distances between vectors and centroids that had to be computed in the last assignment.
    compared: float

    def members(self) -> DataFrame:
        """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
        return self.blocks.mapInArrow(_assigned(self.centroids, self.axes, _members), "vec_id long, cluster int, distance long")

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, as decimal numbers joined by commas."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    finite = F.expr("forall(v, x -> coalesce(abs(x) < double('infinity'), false))")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    return rows.where(F.size("v") == size).where(finite)


def _order(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> Clusters | None:
    """Cluster the ``embedding`` of every row into ``k`` groups.

    Each component ``x`` counts as ``floor(64 * x)``. The first centroids are the
    ``k`` vectors whose ids have the smallest hashes under ``seed`` (all, if
    there are fewer; rows without an id come last). Each of the ``rounds``
    assigns every vector to the nearest centroid, ties to the smaller number,
    and moves every centroid with vectors to their mean, rounded down.

    Vectors that are NULL, hold NULL or non-finite components or have another
    length than ``size`` take no part. Repeated rows count each. Without any
    vector the result is ``None``.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, size)
    number = F.transform("v", lambda x: F.floor(F.least(F.greatest(x * SCALE, F.lit(-1.0 * LIMIT)), F.lit(1.0 * LIMIT))))
    first = rows.select(_order(seed).alias("hash"), number.alias("v")).orderBy(F.col("hash").asc_nulls_last(), "v").limit(k).collect()
    if not first:
        return None
    centroids = np.array([row.v for row in first], np.int64)
    # Only the order of the rows depends on these; the result does not.
    axes, mean, spread = principal_axes(rows, size)
    placed = rows.mapInArrow(_placed(axes, mean, spread), "vec_id long, whole binary, place binary")
    # The id parts rows that share a place, such as copies of one vector.
    along = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks, _ = stage(spark, along.mapInArrow(_blocks(axes), "ids array<long>, vectors binary, low array<double>, high array<double>"), "blocks")
    for turn in range(rounds + 1):
        totals = blocks.mapInArrow(_assigned(centroids, axes, _Totals(len(centroids), size)), _Totals.SCHEMA)
        each = totals.select("*", F.posexplode("sums").alias("i", "x")).groupBy("cluster", "i")
        found = each.agg(F.sum("x").alias("x"), *[F.sum(c).alias(c) for c in ("n", "distance", "compared")]).collect()
        if turn < rounds:
            centroids = centroids.copy()
            for row in found:
                if row.n:
                    centroids[row.cluster, row.i] = row.x // row.n
    inertia = {row.cluster: int(row.distance) for row in found}
    count = sum(row.n for row in found if row.i == 0)
    compared = sum(row.compared for row in found if row.i == 0) / (count * len(centroids))
    return Clusters(blocks, axes, centroids, [inertia[i] for i in range(len(centroids))], compared)
