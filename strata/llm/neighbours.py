"""Nearest neighbours by inner product, through binary codes in several small indexes.

A rotation learnt from a sample turns each vector into bits whose Hamming
distance follows the angle. Codes are split into bytes, each with an index of
its own: two codes within a distance of r agree on at least one byte up to
``r // bytes`` bits, so looking up those values finds every such code. The
codes found are checked in full, and their vectors ranked by the exact measure.

Queries and rows meet in blocks; each gives its best rows for each query.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.graph import saved

#: Numbers in the sample that the codes are fitted on at most.
SAMPLE = 1 << 20
BITS = 128
#: Share of the sample's true neighbours that the radius must find.
FOUND = 0.98
QUERIES = 4096
BLOCKS = 8
ROWS = 65536
_DISTANCE = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], np.uint8)


@dataclass(frozen=True)
class Codes:
    """A fitted rotation: bits are the signs of ``(vector - mean) @ rotation``."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        return np.packbits((_levelled(vectors, self.longest, queries) - self.mean) @ self.rotation > 0, axis=1)


def _levelled(vectors: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """One more component gives all rows the same length, so that the angle follows the inner product."""
    room = np.maximum(longest**2 - (vectors**2).sum(1), 0)
    if queries:
        vectors = vectors * (longest / np.sqrt((vectors**2).sum(1)))[:, None]
        room = np.zeros(len(vectors))
    return np.column_stack([vectors, np.sqrt(room)])


def fit(sample: np.ndarray, longest: float, k: int, bits: int = BITS) -> Codes:
    """Learn rotations that bring the sample close to its own signs, and the radius to search."""
    level = _levelled(sample, longest, False)
    mean, size = level.mean(0), level.shape[1]
    centred = level - mean
    rotations = []
    for seed in range(-(-bits // size)):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = left @ right
        rotations.append(turn)
    codes = Codes(longest, mean, np.concatenate(rotations, axis=1)[:, :bits], bits)
    tried = np.arange(0, len(sample), max(1, len(sample) // 256))
    products = sample[tried] @ sample.T
    products[np.arange(len(tried)), tried] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    asked, kept = codes.of(sample[tried], True), codes.of(sample, False)
    far = np.sort(sum(_DISTANCE[asked[:, [i]], kept[nearest, i]].astype(int) for i in range(asked.shape[1])).ravel())
    radius = int(far[min(len(far) - 1, int(FOUND * len(far)))]) if len(far) else bits
    return Codes(longest, mean, codes.rotation, radius)


def row_blocks(total: int) -> int:
    """Blocks for so many rows. Every block answers every query, so more are made only when one would outgrow a task."""
    return max(BLOCKS, -(-total // ROWS))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _words(codes: np.ndarray) -> np.ndarray:
    """The codes in words of 64 bits, whose distance takes one step each."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _entries(near: np.ndarray, wanted: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of one byte: for each value asked for, one bit a row that says whether its byte is near.

    Returns the place of every query's value, and the bits by place.
    """
    values, places = np.unique(wanted, return_inverse=True)
    return places, np.packbits(near[values][:, held], axis=1)


def _search(codes: Codes, size: int, k: int):
    """The best ``k`` rows of a block for each of its queries."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asked) and len(ids):
            wanted, vectors = _matrix(queries["embedding"], size), _matrix(rows["embedding"], size)
            wanted_codes, row_codes = codes.of(wanted, True), codes.of(vectors, False)
            number, near = row_codes.shape[1], _DISTANCE <= codes.radius // row_codes.shape[1]
            index = [_entries(near, wanted_codes[:, i], row_codes[:, i]) for i in range(number)]
            wanted_words, row_words = _words(wanted_codes), _words(row_codes).T.copy()
            for at, own in enumerate(asked):
                listed = reduce(np.bitwise_or, (entries[places[at]] for places, entries in index))
                found = np.flatnonzero(np.unpackbits(listed, count=len(ids)))
                far = sum(np.bitwise_count(words[found] ^ word).astype(np.uint16) for words, word in zip(row_words, wanted_words[at]))
                found = found[far <= codes.radius]
                found = found[ids[found] != own]
                scores = np.einsum("ij,j->i", vectors[found], wanted[at])
                if len(found) > k:
                    # Ties with the last one stay, as their ids decide.
                    top = scores >= np.partition(scores, -k)[-k]
                    found, scores = found[top], scores[top]
                best = np.lexsort((ids[found], -scores))[:k]
                for values, new in zip(out, (np.full(len(best), own), ids[found[best]], scores[best])):
                    values.append(new)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` found with the largest inner product for each query.

    Both need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, ties by the smaller id; a query's own id is
    no answer. Vectors that are NULL or zero, hold NULL or non-finite
    components, lack an id or differ in length from most take no part. A query
    for which the codes find fewer than ``k`` rows is compared with all rows.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.expr("forall(v, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(v, x -> x <> 0)")
    usable = lambda df: df.select(F.col("vec_id").cast("long"), numbers.alias("v")).where("vec_id is not null and v is not null").where(sound)
    squares = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    shape = usable(vectors).groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("longest"))
    shape = shape.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total, longest = shape
    rows, asked = (usable(df).where(F.size("v") == size).select("vec_id", F.col("v").alias("embedding")) for df in (vectors, queries))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(max(1, SAMPLE // size)).toArrow()
    codes = fit(_matrix(sample["embedding"], size), longest, k)

    def meet(asked: DataFrame, codes: Codes) -> DataFrame:
        count = asked.count()
        across, down = row_blocks(total), max(1, -(-count // QUERIES))
        number = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
        place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        left = asked.select("*", place(down).alias("i"), F.explode(number(across)).alias("j"))
        right = rows.select("*", place(across).alias("j"), F.explode(number(down)).alias("i"))
        found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(_search(codes, size, k), schema)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = saved(meet(asked, codes))
    counts = found.groupBy("query_id").count()
    short = asked.join(counts, F.col("vec_id") == F.col("query_id"), "left").where(F.coalesce("count", F.lit(0)) < min(k, total - 1))
    short = saved(short.select("vec_id", "embedding"))
    if not short.isEmpty():
        rest = found.join(short, F.col("query_id") == short["vec_id"], "left_anti")
        found = rest.unionByName(meet(short, replace(codes, radius=BITS)))
    return found.select("query_id", "rank", "vec_id", "score")
