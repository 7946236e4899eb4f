"""Near copies by the Jaccard similarity of word n-grams, with no link lost.

Two sets of which the smaller has n members reach a similarity of p percent
only if they differ in at most ``(100 - p) * n / p`` members. Cut the space of
hashes into more parts than that, and the two sets agree on at least one part
in full. Documents that agree on a part become candidates; a part holds
several n-grams, so a phrase that many documents share seldom brings any
together. As there are more parts than needed, similar sets agree on several;
a document that shares fewer parts with all others drops out before any
comparison.

Chains of candidates form blocks. In each block the incidence matrix of
documents and n-grams is multiplied with its transpose, one range of columns
at a time; pairs whose overlap stays below what their sizes demand are
discarded. A chain longer than a block is first strung anew from pairs that
agree on enough parts with each other, which common phrases seldom bring about.
What is still too long is cut into blocks that all hold the chain's first
document too. Most near copies link with it there; only the rest meet the other
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import postings
from strata.llm.graph import components, release
from strata.llm.text import hashed_words, mix, windows
from strata.workspace import stage

WIDTH, PERCENT = 5, 80
#: Documents in one block of the matrix, and the n-grams multiplied at a time.
BLOCK, COLUMNS = 1024, 4096
#: Holders of one part that are paired with each other; more are paired with the first alone.
PAIRED = 1024
#: Bits of the sketch that tells which texts are needed.
SKETCH_BITS = 1 << 25
_FLUSH = 1 << 20


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower ends of the size classes up to ``largest``, and the parts used for each.

    A set and a larger one within ``percent`` lie in the same or in adjacent
    classes. The parts exceed the greatest allowed difference by a few, as
    parts can be empty in both sets.
    """
    lows = [1, 2]
    while lows[-2] <= largest:
        lows.append(max(lows[-1] + 1, 100 * (lows[-1] - 1) // percent + 1))
    lows = np.array(lows, np.int64)
    differ = (100 - percent) * (lows[1:] - 1) // percent
    return lows, np.where(differ > 0, differ + 1 + _spare(differ), 1)


def _spare(differ: np.ndarray) -> np.ndarray:
    return 1 + differ // 8


def shingle_sets(words: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams by row and value: their rows, their hashes and how many each row has."""
    hashes, rows, _ = windows(words, sizes, width, short=True)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[fresh], hashes[fresh]
    return rows, hashes, np.bincount(rows, minlength=len(sizes))


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each part of each set, in two size classes, and how many of its keys a set shares with any similar one."""
    needed = np.full(len(counts), np.iinfo(np.int64).max)
    if not len(rows):
        return rows, hashes, needed
    lows, parts = size_classes(percent, int(counts.max()))
    own = np.searchsorted(lows, counts, "right") - 1
    found_rows, found = [], []
    for shift in (0, 1):
        group = own - shift
        number = np.where(group >= 0, parts[np.maximum(group, 0)], 0)
        used = number[rows] > 0
        at, values = rows[used], hashes[used]
        if not len(at):
            continue
        part = ((values >> np.uint64(32)) * number[at].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (part[1:] != part[:-1])]))
        place = part[starts] + (group[at[starts]].astype(np.uint64) << np.uint64(40))
        found_rows.append(at[starts])
        found.append(mix(np.add.reduceat(mix(values), starts) + mix(place)))
        # Sets with as many empty parts as there are spare ones might agree on empty parts only.
        full = np.bincount(at[starts], minlength=len(counts))
        differ = (100 - percent) * (lows[1:] - 1) // percent
        spare = np.where(number > 0, number - differ[np.maximum(group, 0)], 0)
        needed = np.where(full > 0, np.minimum(needed, np.maximum(1, full - number + spare)), needed)
        for row in np.flatnonzero((number > 1) & (full > 0) & (number - full >= spare)):
            there = part[starts][at[starts] == row]
            empty = np.setdiff1d(np.arange(number[row], dtype=np.uint64), there)
            found_rows.append(np.full(len(empty), row))
            found.append(mix(~(empty + (np.uint64(group[row]) << np.uint64(40)))))
    return np.concatenate(found_rows), np.concatenate(found), needed


def _deal(width: int, percent: int, buckets: int):
    """Map documents to posting rows of three kinds, told apart by ranges of buckets.

    First come signatures by value, one holder from each slice; then the
    holders of signatures that repeat in a slice, with the first of them; last
    how many signatures each document has to share.
    """

    def flush(docs: list[np.ndarray], keys: list[np.ndarray], needed: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held, found, first = postings.first_holders(np.concatenate(docs), np.concatenate(keys))
        asks, bucket = held == first, (found >> np.uint64(33)).astype(np.int64) % buckets
        yield from postings.pack(held[asks], found[asks], bucket[asks], settled=False)
        shared = _repeated(found)
        yield from postings.pack(held[shared], first[shared].view(np.uint64), held[shared] % buckets + buckets, settled=True)
        own, number = np.concatenate(needed, axis=1)
        yield from postings.pack(own, number.view(np.uint64), own % buckets + 2 * buckets, settled=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, keys, needs, waiting = [], [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, sizes, words in hashed_words(batch.column(1), lower=True):
                rows, found, needed = signatures(*shingle_sets(words, sizes, width), percent)
                docs.append(ids[row + rows])
                keys.append(found)
                needs.append(np.stack([ids[row : row + len(sizes)], needed])[:, sizes > 0])
                waiting += len(found)
                if waiting >= _FLUSH:
                    yield from flush(docs, keys, needs)
                    docs, keys, needs, waiting = [], [], [], 0
        if waiting:
            yield from flush(docs, keys, needs)

    return run


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of these sorted keys have an equal neighbour."""
    same = keys[1:] == keys[:-1]
    return np.append(same, False) | np.insert(same, 0, False)


def _candidates(buckets: int):
    """Every holder of a shared signature with the smallest one, sent to the holder's group of documents."""

    def run(rows: pa.Table) -> pa.Table:
        docs, values = postings.unpack(rows)
        kind = rows["bucket"][0].as_py() // buckets
        if kind == 0:
            docs, keys, first = postings.first_holders(docs, values)
            shared = _repeated(keys)
            docs, values = docs[shared], first[shared].view(np.uint64)
        return pa.Table.from_batches(postings.pack(docs, values, postings.owners(docs, buckets), settled=kind < 2), postings.ARROW)

    return run


def _likely_pairs(rows: pa.Table) -> pa.Table:
    """Documents that share enough signatures, with the first holder of each."""
    docs, first = postings.unpack(rows.filter(rows["settled"]))
    own, needed = postings.unpack(rows.filter(pc.invert(rows["settled"])))
    order = np.lexsort((needed, own))
    own, at = np.unique(own[order], return_index=True)
    needed = needed[order][at].view(np.int64)
    met, number, times = np.unique(docs, return_inverse=True, return_counts=True)
    # A signature may be counted once in its slice and once among all, never too seldom.
    enough = times >= needed[np.searchsorted(own, met)] if len(met) else np.zeros(0, bool)
    a, b = np.unique(np.stack([docs, first.view(np.int64)])[:, enough[number]], axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _sketch(ids: DataFrame) -> np.ndarray:
    """One bit for each group of ids, set if any of ``ids`` (column ``node``) belongs to it.

    Its size is bounded; with more ids it lets more others through, never fewer of its own.
    """
    spot = postings.owner("node", SKETCH_BITS)
    words = ids.select(spot.alias("spot")).groupBy(F.expr("spot div 64").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(spot % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(SKETCH_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _digests(width: int, sketch: np.ndarray):
    """The documents in ``sketch``: text, number of n-grams and a digest of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = postings.owners(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), SKETCH_BITS)
            batch = batch.filter(pa.array((sketch[spot // 64] >> (spot % 64)) & 1 == 1))
            for row, sizes, words in hashed_words(batch.column(1), lower=True):
                rows, hashes, counts = shingle_sets(words, sizes, width)
                digest = np.zeros(len(sizes), np.uint64)
                if len(rows):
                    digest[counts > 0] = np.add.reduceat(mix(hashes + np.uint64(7)), (np.cumsum(counts) - counts)[counts > 0])
                own = batch.slice(row, len(sizes))
                made = [pa.array(counts, pa.int64()), pa.array(digest.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*own.columns, *made], names=["doc", "text", "size", "digest"])

    return run


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [shingle_sets(words, sizes, width)[2] for _, sizes, words in hashed_words(batch.column(1), lower=True)]
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts), pa.int64())], names=["doc_id", "n_shingles"])

    return run


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position it can reach by links, from the product of the incidence matrix."""
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    members, column = members[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    members, column = members[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - low + 1)), np.float32)
        block[members[a:b], column[a:b] - low] = 1
        overlap += block @ block.T
    overlap = overlap.astype(np.int64)
    links = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    reach = np.arange(len(sets))
    while True:
        after = np.where(links, reach[None, :], len(sets)).min(axis=1)
        after = np.minimum(after, reach)[np.minimum(after, reach)]
        if (after == reach).all():
            return reach
        reach = after


def _multiply(width: int, percent: int):
    """Links between the documents of each chain that met in a task."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("chain", "ascending"), ("doc", "ascending")])
        docs, chains, sets = rows["doc"].to_numpy(), rows["chain"].to_numpy(), []
        for chunk in rows["text"].chunks:
            for _, sizes, words in hashed_words(chunk, lower=True):
                _, hashes, counts = shingle_sets(words, sizes, width)
                sets += np.split(hashes, np.cumsum(counts)[:-1])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(chains)) + 1, [len(docs)]])
        reach = np.concatenate([a + _linked(sets[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:])])
        return pa.table({"a": docs[reach != np.arange(len(docs))], "b": docs[reach[reach != np.arange(len(docs))]]})

    return run


def _keys(width: int, percent: int):
    """The signatures of each document, with the number that it shares with any similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, sizes, words in hashed_words(batch.column(1), lower=True):
                rows, keys, needed = signatures(*shingle_sets(words, sizes, width), percent)
                yield pa.RecordBatch.from_arrays([pa.array(docs[row + rows]), pa.array(keys.view(np.int64)), pa.array(needed[rows])], names=["doc", "key", "needed"])

    return run


def _shorter_chains(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Chains of the documents ``texts`` (``doc``, ``text``) that share enough signatures with each other.

    Documents that share enough with the first holders of their signatures form
    groups, and then groups are paired that have enough signatures in common.
    Similar documents always end in one chain. Returns ``doc`` and ``shorter``
    for all documents that are in a chain with another one.
    """
    spark = texts.sparkSession
    keys, _ = stage(spark, texts.select("doc", "text").mapInArrow(_keys(width, percent), "doc long, key long, needed long"), "signatures")
    first = keys.groupBy("key").agg(F.min("doc").alias("b"), F.max("doc").alias("last")).where("b < last").drop("last")
    enough = lambda pairs: pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("needed").alias("needed")).where("n >= needed").select("a", "b")
    stars, _ = stage(spark, enough(keys.join(first, "key").where("doc <> b").withColumnRenamed("doc", "a")), "first-holders")

    groups = components(stars).withColumnRenamed("node", "doc")
    held = keys.join(first, "key", "left_semi").join(groups, "doc", "left").groupBy("key", F.coalesce("component", "doc").alias("a"))
    held, _ = stage(spark, held.agg(F.min("needed").alias("needed")), "holders")
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("a").alias("b")).where("holders > 1")
    few = held.join(shared.where(F.col("holders") <= PAIRED).select("key"), "key")
    other = few.select("key", F.col("a").alias("b"), F.col("needed").alias("also"))
    pairs = enough(few.join(other, "key").where("a > b").withColumn("needed", F.greatest("needed", "also")))
    many = held.join(shared.where(F.col("holders") > PAIRED), "key").select("a", "b")
    chains = components(stars.unionByName(pairs).unionByName(many)).toDF("doc", "shorter")
    return chains.unionByName(chains.select(F.col("shorter").alias("doc"), "shorter").distinct())


def _long_chains(first: DataFrame) -> DataFrame:
    """Chains that do not fit one block, with the number of their blocks."""
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    return stage(first.sparkSession, first.groupBy("chain").agg(blocks).where("blocks > 1"), "long-chains")[0]


def _rechained(rows: DataFrame, long: DataFrame, shorter: DataFrame) -> DataFrame:
    """``rows`` with shorter chains for the ``long`` ones; what is in none of them links with nothing and goes."""
    changed = rows.join(long, "chain", "left_semi").join(shorter, "doc").withColumn("chain", F.col("shorter")).drop("shorter")
    return rows.join(long, "chain", "left_anti").unionByName(changed)


def _links(members: DataFrame, width: int, percent: int, tasks: int) -> DataFrame:
    """Links and equal sets among ``members``, as edges that connect what belongs together.

    Texts travel instead of n-grams, which take more room and hardly compress.
    """
    spark, key = members.sparkSession, ["chain", "size", "digest"]
    # Equal sets count once: the rest of their documents follow the smallest id.
    first = members.groupBy(key).agg(F.min("doc").alias("doc"))
    equal = members.select("doc", *key).join(first.withColumnRenamed("doc", "b"), key).select(F.col("doc").alias("a"), "b")
    texts = members.groupBy(key).agg(F.min("doc").alias("doc"), F.first("text").alias("text"))
    long = _long_chains(first)
    if not long.isEmpty():
        shorter, _ = stage(spark, _shorter_chains(texts.join(long, "chain", "left_semi"), width, percent), "shorter-chains")
        release(spark)
        first, texts = (_rechained(rows, long, shorter) for rows in (first, texts))
        long = _long_chains(first)
    block = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    # Short chains share tasks; the first document of a long one goes to all of its blocks.
    spots = F.when(F.col("blocks").isNull(), F.array(F.pmod(F.xxhash64("chain"), F.lit(tasks))))
    spots = spots.when(F.col("doc") == F.col("chain"), every("blocks")).otherwise(F.array(block))
    task = F.when(F.col("blocks").isNotNull(), F.col("chain"))
    placed = texts.join(long, "chain", "left").select("doc", "chain", "text", task.alias("long"), F.explode(spots).alias("spot"))
    links = placed.groupBy("long", "spot").applyInArrow(_multiply(width, percent), "a long, b long")
    if long.isEmpty():
        return links.unionByName(equal)

    found = components(links.unionByName(equal))
    known = found.select(F.col("node").alias("doc"), "component")
    apart = first.join(long, "chain").join(known, "doc", "left").where(F.coalesce("component", "doc") != F.col("chain"))
    apart, _ = stage(spark, apart.select("doc", "chain").distinct(), "apart")
    edges = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    if apart.isEmpty():
        return edges
    parts, _ = stage(spark, apart.groupBy("chain").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).join(long, "chain"), "parts")
    rows = texts.join(parts, "chain").join(apart.select("doc", F.lit(True).alias("apart")), "doc", "left")
    part = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts"))
    spots = F.transform(every("parts"), lambda p: F.struct(block.alias("block"), p.alias("part")))
    own = F.transform(every("blocks"), lambda b: F.struct(b.alias("block"), part.alias("part")))
    spots = F.when(F.col("apart"), F.array_union(spots, own)).otherwise(spots)
    placed = rows.select("doc", "chain", "text", F.explode(spots).alias("spot"))
    return edges.unionByName(placed.groupBy("chain", "spot").applyInArrow(_multiply(width, percent), "a long, b long"))


def _chains(named: DataFrame, buckets: int, width: int, percent: int) -> DataFrame:
    """The chain of candidates that each document belongs to; documents without a candidate are left out."""
    dealt = named.mapInArrow(_deal(width, percent, buckets), postings.SCHEMA)
    pairs = dealt.groupBy("bucket", "settled").applyInArrow(_candidates(buckets), postings.SCHEMA)
    chains = components(pairs.groupBy("bucket").applyInArrow(_likely_pairs, "a long, b long"))
    return chains.unionByName(chains.select(F.col("component").alias("node"), "component").distinct())


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are read with A-Z as a-z; a document's set holds its distinct runs
    of ``width`` words, or all its words as one run if it has fewer. Documents
    link when their sets share at least ``percent`` percent of their union;
    ``component_id`` is the smallest id reachable by links. Documents without
    words have an empty set and link with nothing. Rows that share an id are
    one document and keep one row each; rows without an id get their own size
    and a NULL component. An empty table gives an empty result.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = own.where(F.col("doc_id").isNotNull())
    buckets = postings.bucket_count(docs, text)

    # Files tell Spark how small the chains are, so that texts stay where they are if it can. If not, only those in chains travel.
    chains, _ = stage(docs.sparkSession, _chains(named, buckets, width, percent), "chains")
    release(docs.sparkSession)
    members = named.mapInArrow(_digests(width, _sketch(chains)), "doc long, text string, size long, digest long").where("size > 0")
    members = members.join(chains, F.col("doc") == F.col("node")).select("doc", F.col("component").alias("chain"), "text", "size", "digest")
    members, _ = stage(docs.sparkSession, members, "candidates")
    found = components(_links(members, width, percent, 4 * buckets))

    sizes = own.mapInArrow(_sizes(width), "doc_id long, n_shingles long")
    return sizes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
