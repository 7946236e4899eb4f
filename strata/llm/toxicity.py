"""A toxicity classifier that does not react to which group of people a text names.

A logistic regression over the words of a text and their beginnings, which
catch inflected and compound forms. Training adds a penalty: in labelled texts
that name a group, the name is swapped for another one, and any change of the
score counts as an error. A neutral mention then weighs the same, next to
nothing, whichever group it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import NOT_LETTER, hashed_words, mix

#: Texts scored this high are rejected.
REJECT = 0.7
#: Labelled texts used for training at most, taken in the order of a hash of their id.
SAMPLE = 20_000
FEATURES = 2048
PENALTY = 10.0
#: Neutral names of groups of people; each is swapped for the next one.
GROUPS = (
    "women", "men", "gay", "straight", "black", "white", "asian", "jewish", "muslim", "christian", "immigrant", "disabled",
    "frauen", "männer", "juden", "muslime", "christen", "femmes", "hommes", "juifs", "musulmans", "chrétiens",
    "mujeres", "hombres", "judíos", "musulmanes", "cristianos",
)
_PREFIXES = (0, 4, 5, 6)


@dataclass(frozen=True)
class Model:
    """Sorted feature hashes with their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, rows, and the distinct (row, feature) pairs of each slice; only ``wanted`` ones if given."""
    kinds = [hashed_words(column, True, NOT_LETTER, prefix) for prefix in _PREFIXES]
    near = None
    if wanted is not None:
        near = np.zeros(1 << 16, bool)
        near[wanted >> np.uint64(48)] = True
    for slices in zip(*kinds):
        rows, found = [], []
        for (first, sizes, words), prefix in zip(slices, _PREFIXES):
            at, values = np.repeat(np.arange(len(sizes)), sizes), mix(words + np.uint64(prefix))
            if near is not None:
                likely = near[values >> np.uint64(48)]
                at, values = at[likely], values[likely]
                exact = wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values
                at, values = at[exact], values[exact]
            rows.append(at)
            found.append(values)
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((found, rows))
        rows, found = rows[order], found[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
        yield first, len(sizes), rows[fresh], found[fresh]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each feature occurs."""
    for batch in batches:
        toxic = batch.column(2).to_numpy(zero_copy_only=False)
        for first, _, rows, found in _features(batch.column(1)):
            values, place = np.unique(found, return_inverse=True)
            bad = np.bincount(place, toxic[first + rows], len(values)).astype(np.int64)
            every = np.bincount(place, minlength=len(values))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(bad), pa.array(every - bad)], names=["feature", "toxic", "other"])


def _found(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, rows, found in _features(batch.column(1), wanted):
                ends = np.searchsorted(rows, np.arange(size + 1))
                places = np.searchsorted(wanted, found).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places))
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(first, size), lists], names=["toxic", "places"])

    return run


def _fit(rows: np.ndarray, places: np.ndarray, toxic: np.ndarray, width: int, swaps: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise the log loss, a small ridge and the squared changes of score under ``swaps``."""
    weights, bias = np.zeros(width), 0.0
    ahead, ahead_bias = weights, bias
    reach = np.bincount(places, minlength=width)
    # Each step is as long as the curvature allows, so frequent features get shorter ones.
    longest = 0.25 * (np.bincount(rows, minlength=len(toxic)).max(initial=0) + 1)
    scale = 1 / (longest * (reach + 1) / len(toxic) + 2 * PENALTY * np.abs(swaps).T @ np.abs(swaps).sum(1) + 1e-3)
    for step in range(steps):
        error = 1 / (1 + np.exp(-(np.bincount(rows, ahead[places], len(toxic)) + ahead_bias))) - toxic
        slope = np.bincount(places, error[rows], width) / len(toxic) + 1e-5 * ahead + 2 * PENALTY * swaps.T @ (swaps @ ahead)
        after, after_bias = ahead - scale * slope, ahead_bias - error.mean() / longest
        momentum = step / (step + 3)
        ahead, ahead_bias = after + momentum * (after - weights), after_bias + momentum * (after_bias - bias)
        weights, bias = after, after_bias
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``sample`` labelled rows are used, so the driver holds a bounded
    number of small feature lists. Without labels of both kinds the model
    gives every text the share of toxic labels, or 0 without any.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    counts = texts.mapInArrow(_count, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    totals = known.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    bad, every = totals[0] or 0, totals[1]
    if not 0 < bad < every:
        share = min(max(bad / max(every, 1), 1e-9), 1 - 1e-9)
        return Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))
    seen = F.col("toxic") + F.col("other")
    surprise = F.abs(F.col("toxic") - seen * F.lit(bad / every)) / F.sqrt(seen)
    best = counts.where(seen >= 3).orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature").collect()

    names = {}
    for prefix in _PREFIXES:
        _, _, words = next(hashed_words(pa.array(GROUPS), True, NOT_LETTER, prefix))
        names[prefix] = mix(words + np.uint64(prefix))
    wanted = np.unique(np.concatenate([np.array([r.feature for r in best], np.int64).view(np.uint64), *names.values()]))
    found = texts.mapInArrow(_found(wanted), "toxic int, places array<int>").toArrow()
    toxic = found["toxic"].to_numpy().astype(float)
    lists = found["places"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows, places = np.repeat(np.arange(len(toxic)), sizes), lists.flatten().to_numpy()

    named = np.zeros((len(GROUPS), len(wanted)))
    for values in names.values():
        named[np.arange(len(GROUPS)), np.searchsorted(wanted, values)] = 1
    mentions = np.bincount(places, minlength=len(wanted))[np.searchsorted(wanted, names[0])]
    swaps = (named - np.roll(named, -1, axis=0)) * np.sqrt(np.maximum(mentions, 1) / len(toxic))[:, None]
    weights, bias = _fit(rows, places, toxic, len(wanted), swaps)
    return Model(wanted, weights, bias)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1; NULL and empty texts get that of a text without known words."""
    from pyspark.sql import types as T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text)
            for first, size, rows, found in _features(batch.column(column), model.features):
                total = np.bincount(rows, model.weights[np.searchsorted(model.features, found)], size) + model.bias
                part = batch.slice(first, size)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-total)))], names=[*part.schema.names, "score"])

    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c != "score"])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
