"""Token sequences in training order, in binary shards that are read from start to end.

Documents are joined end to end into sequences of one length. A keyed Feistel
network permutes the sequence numbers: it shuffles the next power of four, and
a number that falls outside is sent through again until it falls inside. The
order thus needs no table, and any slot's place follows from the key.

A shard holds a fixed number of slots, in order, as records of one size: the
ids as little-endian 16-bit numbers and a line end. A reader that stopped at a
slot seeks to it and goes on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import packing
from strata.llm.text import mix
from strata.workspace import new_dir, remove_own, stage

LENGTH = 2048
#: Sequences in each shard: 16 MB.
SHARD = 4096
#: Tasks that write shards, at most; beyond it each writes a range of several.
WRITERS = 1 << 14
_ROUNDS = 6


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Send each number below ``count`` to a slot below ``count``, no two to the same."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> shift, slots[outside] & low
        for turn in range(_ROUNDS):
            secret = np.uint64((key * _ROUNDS + turn) % (1 << 64))
            left, right = right, left ^ (mix(right + mix(np.array([secret]))) & low)
        slots[outside] = (left << shift) | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


_MADE = ["task", "number", "n_tokens", "ids_crc32", "ids"]


def _sequences(source: str, length: int, end: int):
    """Join the ids of a task's documents and cut them into sequences; the last one is filled with zeros."""
    last = np.array([end], "<u4")

    def narrow(parts: list[np.ndarray]) -> np.ndarray:
        ids = np.concatenate(parts)
        if ids.max() > 0xFFFF:
            raise ValueError(f"token id {ids.max()} does not fit in 16 bits")
        return ids.astype("<u2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = packing._encoder(source)
        task, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def rows(ids: np.ndarray, sizes: list[int]) -> pa.RecordBatch:
            records = [ids[i * length : (i + 1) * length].tobytes() for i in range(len(sizes))]
            columns = [[task] * len(sizes), range(number, number + len(sizes)), sizes, map(zlib.crc32, records)]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(records, pa.binary())], names=_MADE)

        for batch in batches:
            for low in range(0, len(batch), 256):
                texts = [text or "" for text in batch.column(0).slice(low, 256).to_pylist()]
                for ids in packing._ids(texts, tokenizer, known):
                    waiting += ids, last
                    size += len(ids) + 1
                    if size >= 64 * length:
                        joined, full = narrow(waiting), size // length
                        yield rows(joined, [length] * full)
                        number, waiting, size = number + full, [joined[full * length :]], size % length
        if size:
            sizes = [min(length, size - at) for at in range(0, size, length)]
            yield rows(np.pad(narrow(waiting), (0, -size % length)), sizes)

    return run


def write_shards(docs: DataFrame, tokenizer: str, path: str, key: int = 1, length: int = LENGTH, shard: int = SHARD, text: str = "text", end: int = 1) -> DataFrame:
    """Write all sequences below ``path``, which must not exist, and list them.

    Returns ``slot``, ``shard``, ``record`` (its place in the shard),
    ``n_tokens`` and ``ids_crc32`` of the record's ids. A token id above 65,535
    ends the job with an error. NULL and empty texts give the token ``end``;
    repeated rows are written as often as they occur; every task's last
    sequence is filled up with zeros, which ``n_tokens`` leaves out; an empty
    table writes no shard.

    The sequences are stored once before they are placed, as their number is
    known only then, and travel once, to the task that writes their shard.
    """
    if not 0 <= end <= 0xFFFF:
        raise ValueError(f"token id {end} does not fit in 16 bits")
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    spark = docs.sparkSession
    kinds = "task long, number long, n_tokens long, ids_crc32 long, ids binary"
    made_path = new_dir(spark, "sequences")
    # Ids are nearly as long as the texts; this codec takes the least room.
    docs.select(text).mapInArrow(_sequences(source, length, end), kinds).write.option("compression", "zstd").parquet(made_path)
    made = spark.read.schema(kinds).parquet(made_path)
    # One number for each task, whatever the tasks hold.
    counts = {r.task: r.n for r in made.groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts = np.zeros(max(counts, default=0) + 2, np.int64)
    starts[[task + 1 for task in counts]] = list(counts.values())
    starts, total = np.cumsum(starts), sum(counts.values())

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permute(starts[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), *batch.columns[2:]], names=["slot", *batch.schema.names[2:]])

    shards = max(1, -(-total // shard))
    writers = min(shards, WRITERS)
    placed = made.select("task", "number", "ids").mapInArrow(slots, "slot long, ids binary").withColumn("shard", F.expr(f"slot div {shard}"))
    ordered = placed.repartitionById(writers, F.expr(f"int(shard * {writers} div {shards})")).sortWithinPartitions("shard", "slot")
    ordered.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path)
    listed = made.drop("ids").mapInArrow(slots, "slot long, n_tokens long, ids_crc32 long")
    listed, _ = stage(spark, listed.select("slot", F.expr(f"slot div {shard}").alias("shard"), (F.col("slot") % shard).alias("record"), "n_tokens", "ids_crc32"), "slots")
    remove_own(spark, made_path)
    return listed


def read_shards(spark: SparkSession, path: str, start: int = 0, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """``slot`` and ``ids`` (bytes) of all sequences from slot ``start`` on; earlier shards stay closed. An empty table reads as empty."""
    stride = 2 * length + 1

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                first = max(0, start - number * shard)
                ids = [data.slice(i * stride, stride - 1).to_pybytes() for i in range(first, data.size // stride)]
                slot = np.arange(first, first + len(ids)) + number * shard
                yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array(ids, pa.binary())], names=["slot", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(path)
    if "shard" not in files.columns:
        return spark.createDataFrame([], "slot long, ids binary")
    files = files.select(F.col("shard").cast("long"), "content").where(F.col("shard") >= start // shard)
    return files.mapInArrow(records, "slot long, ids binary")
