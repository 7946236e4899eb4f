"""A hierarchical Pitman-Yor language model, learnt and applied with Spark.

The context of a word is the word before it. Each context is a restaurant
whose words are customers; the first customer of every table also sits down in
a common parent restaurant, where the contexts share what they know of a word.
Tables are drawn by Gibbs sampling, all words of a bucket at once given the
totals of the last round, and predictions are averaged over the samples.

Pairs of words, words and contexts are tables of their own, so the model grows
with its texts. A text scores what it would with unseen words alone, plus what
each of its words and pairs gains over that.

Words that no training text holds count as one event, as an open vocabulary
keeps half of the parent's prior for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import postings
from strata.llm.text import hashed_words
from strata.workspace import remove_own, stage

#: Words and pairs that make up more than one in so many tokens are scored at once; others are looked up by bucket.
HEAD = 1 << 21
#: Training tokens for each bucket of the model, which holds two rows a token at most.
BUCKET = 1 << 20
ROUNDS, SWEEPS, STRENGTH, UNSEEN, SEED = 2, 4, 1.0, 0.5, 7
#: Closes each text, and so stands before the first word of the next.
END = np.uint64(1)
#: In place of a context: all contexts that hold the word once.
ONCE = 0


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, tokens of each, and every token with the one before it; each text closes with an end token."""
    for first, sizes, words in hashed_words(column, lower=True):
        words = np.insert(words, np.cumsum(sizes), END)
        yield first, sizes + 1, words, np.concatenate([np.array([END]), words[:-1]])


def _pair(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key for a word after a context."""
    return words ^ (contexts << np.uint64(1) | contexts >> np.uint64(63))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word follows each other; counted in large pieces before anything is sent."""

    def flush(contexts: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        contexts, words = np.concatenate(contexts), np.concatenate(words)
        keys = _pair(contexts, words)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        columns = [contexts[order[starts]].view(np.int64), words[order[starts]].view(np.int64), np.diff(starts, append=len(keys))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "word", "n"])

    before, after = [], []
    for batch in batches:
        for _, _, words, contexts in _tokens(batch.column(0)):
            before.append(contexts)
            after.append(words)
            if sum(map(len, after)) > 1 << 22:
                yield flush(before, after)
                before, after = [], []
    if after:
        yield flush(before, after)


def seat(customers: np.ndarray, parent: np.ndarray, room: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, in the order they arrive.

    ``room`` is the restaurant's strength plus discount times its tables. Once
    many sit, the next eighth of them is drawn together.
    """
    seated, tables = np.ones(len(customers)), np.ones(len(customers))
    left = np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(np.maximum(seated[left] // 8, 1), customers[left] - seated[left])
        fresh = room[left] * parent[left]
        tables[left] += random.binomial(group.astype(np.int64), fresh / (fresh + seated[left] - discount * tables[left]))
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


def _sample(state: dict[str, float]):
    """Seat the words of a bucket; return the averaged tables of every pair, and of every word with those of the parent."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("word", "ascending"), ("context", "ascending")])
        words, contexts, n, times, room = (rows[c].to_numpy() for c in ("word", "context", "n", "times", "room"))
        random = np.random.default_rng([SEED, abs(int(words[0]))])
        starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
        prior, top_room = (1 - UNSEEN) / state["words"], STRENGTH + state["top_discount"] * state["top_tables"]
        tables, seated = np.ones(len(words)), np.zeros(len(words))
        shared, tops = np.zeros(len(starts)), np.zeros(len(starts))
        for sweep in range(SWEEPS + 1):
            arrived = np.add.reduceat(tables * times, starts)
            top = seat(arrived, np.full(len(starts), prior), np.full(len(starts), top_room), state["top_discount"], random)
            if sweep > 1:
                seated += tables / (SWEEPS - 1)
                shared += arrived / (SWEEPS - 1)
                tops += top / (SWEEPS - 1)
            common = (arrived - state["top_discount"] * top + top_room * prior) / (STRENGTH + state["tables"])
            tables = seat(n, common[owner], room, state["discount"], random)
        pairs = contexts != ONCE
        columns = {
            "word": (words[pairs], words[starts]),
            "context": (contexts[pairs], np.full(len(starts), ONCE)),
            "n": (n[pairs], np.add.reduceat(n * times, starts)),
            "tables": (seated[pairs], shared),
            "top": (np.zeros(int(pairs.sum())), tops),
        }
        return pa.table({name: np.concatenate(parts) for name, parts in columns.items()})

    return run


_SUMS = "doc long, n_tokens long, n_known long, base double, model double"


def _sums(docs: np.ndarray, n_tokens: np.ndarray, rows: np.ndarray, gains: dict[str, np.ndarray], place: np.ndarray) -> dict[str, np.ndarray]:
    """What the entries ``place`` of ``gains`` add to the document in each of ``rows``."""
    total = lambda name: np.bincount(rows, gains[name][place], len(docs)).astype(float)
    return {"doc": docs, "n_tokens": n_tokens, "n_known": total("known").astype(np.int64), "base": total("base"), "model": total("model")}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key among sorted ones, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _sorted(gains: pa.Table) -> dict[str, np.ndarray]:
    keys = gains["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return {"key": keys[order]} | {c: gains[c].to_numpy()[order] for c in ("known", "base", "model")}


def _lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, tokens of each, and the (row, key) of all their words and pairs."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, sizes, words, contexts in _tokens(batch.column(1)):
            rows = np.repeat(np.arange(len(sizes)), sizes)
            yield ids[first : first + len(sizes)], sizes, np.concatenate([rows, rows]), np.concatenate([words, _pair(contexts, words)])


def _score_frequent(head: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, sizes, rows, keys in _lookups(batches):
            place, known = _find(head["key"], keys)
            yield pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in _sums(docs, sizes, rows[known], head, place[known]).items()})

    return run


def _deal_others(frequent: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, keys = [], []

        def flush() -> Iterator[pa.RecordBatch]:
            sent = np.concatenate(keys)
            yield from postings.pack(np.concatenate(docs), sent, (sent >> np.uint64(33)).astype(np.int64) % buckets, settled=False)

        for ids, _, rows, found in _lookups(batches):
            other = ~_find(frequent, found)[1]
            docs.append(ids[rows[other]])
            keys.append(found[other])
            if sum(map(len, keys)) > 1 << 21:
                yield from flush()
                docs, keys = [], []
        if keys:
            yield from flush()

    return run


def _score_others(rows: pa.Table, gains: pa.Table) -> pa.Table:
    """What the words and pairs of one bucket add to each document."""
    docs, keys = postings.unpack(rows)
    gains = _sorted(gains)
    place, known = _find(gains["key"], keys)
    docs, row = np.unique(docs[known], return_inverse=True)
    return pa.table(_sums(docs, np.zeros(len(docs), np.int64), row, gains, place[known]))


def _learn(texts: DataFrame) -> tuple[DataFrame, int, int, float]:
    """What each word and pair gains over an unseen word; tokens, distinct words and the chance of an unseen word."""
    spark = texts.sparkSession
    pairs, _ = stage(spark, texts.mapInArrow(_count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n")), "word-pairs")
    times = lambda column, n: F.coalesce(F.sum((F.col(column) == n).cast("long")), F.lit(0))
    words = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contexts"), times("n", 1).alias("once"))
    words, words_path = stage(spark, words, "words")
    contexts = pairs.groupBy("context").agg(F.sum("n").alias("customers"), times("n", 1).alias("once"), F.count(F.lit(1)).cast("double").alias("tables"))
    contexts, _ = stage(spark, contexts, "contexts")
    share = lambda a, b: min(0.95, max(0.05, a / (a + 2 * b + 1)))
    tokens, vocabulary, distinct, spread_ones, spread_twos = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum("contexts"), F.lit(0)), times("contexts", 1), times("contexts", 2)
    ).first()
    state = {
        "words": max(vocabulary, 1), "discount": share(*pairs.agg(times("n", 1), times("n", 2)).first()),
        "top_discount": share(spread_ones, spread_twos), "tables": float(distinct), "top_tables": float(vocabulary),
    }
    room = (STRENGTH + state["discount"] * F.col("tables")).alias("room")
    # A customer alone always has one table, so only pairs met again are drawn.
    again = pairs.where("n > 1")
    alone = words.select("word", F.lit(ONCE).cast("long").alias("context"), F.lit(1).cast("long").alias("n"), F.col("once").alias("times"), F.lit(1.0).alias("room"))
    buckets = max(8, -(-(again.count() + vocabulary) // 200_000))
    totals, last = contexts, None
    for _ in range(ROUNDS + 1):
        rows = again.join(totals.select("context", room), "context").select("word", "context", "n", F.lit(1).cast("long").alias("times"), "room")
        dealt = rows.unionByName(alone).groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)))
        seats, path = stage(spark, dealt.applyInArrow(_sample(state), "word long, context long, n long, tables double, top double"), "seats")
        if last:
            remove_own(spark, last)
        last = path
        taken = seats.where(F.col("context") != ONCE).groupBy("context").agg(F.sum("tables").alias("taken"))
        totals = contexts.join(taken, "context", "left").select("context", "customers", (F.col("once") + F.coalesce("taken", F.lit(0.0))).alias("tables"))
        arrived, top = seats.where(F.col("context") == ONCE).agg(F.sum("tables"), F.sum("top")).first()
        state["tables"], state["top_tables"] = arrived or 0.0, top or 0.0
    remove_own(spark, words_path)

    top_room = STRENGTH + state["top_discount"] * state["top_tables"]
    new = UNSEEN * top_room / (STRENGTH + state["tables"])
    common = F.col("tables") - state["top_discount"] * F.col("top") + top_room * (1 - UNSEEN) / state["words"]
    shared = seats.where(F.col("context") == ONCE).select("word", "n", (common / (STRENGTH + state["tables"])).alias("shared"))
    rooms = totals.select("context", "customers", room)
    # Each word of a text is once a word and once a context, and so is the end token.
    back = F.col("room") / (STRENGTH + F.col("customers"))
    single = shared.join(rooms, F.col("word") == F.col("context")).select(
        F.col("word").alias("key"), "n", F.lit(1).alias("known"), F.log10(2 * F.col("n") + 1).alias("base"), F.log10(F.col("shared") * back / new).alias("model")
    )
    seated = pairs.where("n = 1").withColumn("tables", F.lit(1.0)).unionByName(seats.where(F.col("context") != ONCE).drop("top"))
    key = F.col("word").bitwiseXOR(F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63)))
    own = (F.col("n") - state["discount"] * F.col("tables")) / (F.col("room") * F.col("shared"))
    double = seated.join(rooms, "context").join(shared.drop("n"), "word").select(
        key.alias("key"), "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.log10(1 + own).alias("model")
    )
    return single.unionByName(double), tokens, vocabulary, new


def score(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each text under a model of the ``training`` texts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training holds),
    ``train_tokens``, ``base_score`` (single words with 0.5 added to every
    count) and ``score``. NULL and empty texts have the end token alone. Rows
    that share an id are scored as one; rows without an id are left out.
    Without training rows every word is unseen.
    """
    gains, tokens, vocabulary, new = _learn(training.select(text))
    frequent = F.col("n") * HEAD > tokens
    head = _sorted(gains.where(frequent).toArrow())
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text))
    buckets = max(postings.bucket_count(named, text), -(-tokens // BUCKET))
    dealt = named.mapInArrow(_deal_others(head["key"], buckets), postings.SCHEMA)
    bucket = F.shiftrightunsigned("key", 33) % buckets
    others = dealt.groupBy("bucket").cogroup(gains.where(~frequent).groupBy(bucket.alias("bucket"))).applyInArrow(_score_others, _SUMS)
    sums = named.mapInArrow(_score_frequent(head), _SUMS).unionByName(others)
    least = float(np.log10(0.5 / (tokens + 0.5 * (vocabulary + 1))))
    total = lambda column, each: F.sum(column) + F.sum("n_tokens") * each
    return sums.groupBy(F.col("doc").alias("doc_id")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        total("base", least).alias("base_score"),
        total("model", float(np.log10(new))).alias("score"),
    )
