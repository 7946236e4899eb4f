"""What a chain of filters removes in every order in which it can be applied.

Whether a document fails a filter does not depend on the order, so each is
reduced to a few bits. A set of bits decides all steps of all orders at once:
it maps to one big integer with a 64-bit field for each step, 1 where that
step removes the document. Sums of these integers hold the counts of every
step, and no field can run over into the next below 2**64 documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELD = 8  # bytes
MOST = 6  # filters; one more would give 35,280 fields
_GAP = r"[\x20\x09-\x0D]+"

#: Failure conditions over ``words`` (the words of a text) and ``text``, applied as written.
FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: Fails where a row with a smaller id has the same text.
COPY = "E"

COUNTS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


@cache
def orders(names: str) -> list[tuple[int, ...]]:
    """Every order of the filters, each as places in ``names``."""
    if len(names) > MOST:
        raise ValueError(f"at most {MOST} filters can be compared in every order")
    return list(permutations(range(len(names))))


@cache
def packed(failed: int, names: str) -> int:
    """The big integer of a set of failed filters: field ``order * filters + step`` is 1 where that step removes."""
    total = 0
    for k, order in enumerate(orders(names)):
        step = next((s for s, place in enumerate(order) if failed >> place & 1), None)
        if step is not None:
            total += 1 << 8 * FIELD * (k * len(names) + step)
    return total


def unpacked(total: int, names: str) -> np.ndarray:
    """The fields of a sum of big integers, one row for each order."""
    size = math.factorial(len(names)) * len(names)
    return np.frombuffer(total.to_bytes(size * FIELD, "little"), "<u8").astype(np.int64).reshape(-1, len(names))


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source, failed filters and labels.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``, and may repeat an id (one row with
    value 1 is enough). NULL texts count as empty, a NULL source as the empty
    string. Rows that repeat the smallest id of a text are no copies of each
    other; a row without an id is a copy of every row with one. Returns
    ``part``, ``failed`` (bit i for the i-th filter, copies last), ``good``,
    ``toxic`` and ``n``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", _GAP), lambda word: word != ""))
    failed = sum((F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(FILTERS.values())), F.lit(0))
    rows = rows.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marked = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    known = lambda c: F.coalesce(F.col(c), F.lit(False))
    rows = rows.join(marked, "doc_id", "left").withColumns({"good": known("quality"), "toxic": known("toxic")})

    # Copies of one text are merged in every task before they meet, so one common text stays small.
    kind = ["digest", "part", "failed", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    ids = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    texts = ids.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), F.col("n"))).alias("first"))
    first = F.min("first.place").over(Window.partitionBy("digest"))
    new = F.when(F.col("first.place") == first, F.col("first.n")).otherwise(0)
    # Without any id in the group there is no smaller one.
    new = F.when(first["none"], F.col("n")).otherwise(new)
    texts = texts.withColumn("new", new)
    counted = F.array(
        F.struct(F.col("failed"), F.col("new").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(FILTERS))).alias("failed"), (F.col("n") - F.col("new")).alias("n")),
    )
    split = texts.select("part", "good", "toxic", F.explode(counted).alias("x")).where("x.n > 0")
    return split.groupBy("part", F.col("x.failed").alias("failed"), "good", "toxic").agg(F.sum("x.n").alias("n"))


def _outcomes(names: str) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        every = good = toxic = total = 0
        for row in rows.to_pylist():
            outcome = packed(row["failed"], names) * row["n"]
            total += row["n"]
            every += outcome
            good += outcome * row["good"]
            toxic += outcome * row["toxic"]
        removed, good, toxic = (unpacked(x, names) for x in (every, good, toxic))
        order = np.array(orders(names)).reshape(-1, len(names))
        # What a filter removes as the first step fails it; what it removes as the last step fails nothing else.
        failing, alone = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        failing[order[:, 0]], alone[order[:, -1]] = removed[:, 0], removed[:, -1]
        shapley = np.zeros(len(names), np.int64)
        np.add.at(shapley, order, removed)
        fields = [total - removed.cumsum(1), removed, failing[order] - removed, alone[order], good, toxic, shapley[order]]
        size = removed.size
        labels = ["".join(names[i] for i in places) for places in order]
        return pa.table([
            pa.array([rows["part"][0].as_py()] * size, pa.string()),
            pa.array(np.repeat(labels, len(names)), pa.string()),
            pa.array(np.tile(np.arange(1, len(names) + 1), len(labels)), pa.int32()),
            *[pa.array(x.ravel(), pa.int64()) for x in fields],
        ], [field.split()[0] for field in COUNTS.split(", ")])

    return run


def audit(failed: DataFrame, names: str) -> DataFrame:
    """What every step of every order of the filters ``names`` does to each part.

    ``failed`` has ``part``, ``failed``, ``good``, ``toxic`` and ``n``, as
    ``failures`` returns them. One row for each part, order and step: documents
    ``kept`` after it and ``removed`` by it, ``redundant`` (fail its filter but
    were removed earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what its
    filter removes in all orders together. No documents give no rows.
    """
    merged = failed.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    return merged.groupBy("part").applyInArrow(_outcomes(names), COUNTS)
