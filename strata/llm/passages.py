"""Removal of passages that repeat an earlier document, by hashes of fixed-length windows.

Every run of ``width`` words gets a Rabin-Karp hash. Documents deal their
hashes to buckets by value, where each hash finds the smallest document that
holds it. All later holders lose the words which that window covers;
overlapping windows merge into maximal intervals.

Each slice of documents first settles the windows that repeat within it, so a
passage found in a third of all documents costs its bucket one entry a slice.
Windows are told apart by 64-bit hashes: among n windows, one is taken for
another's copy with a probability of n / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import postings
from strata.llm.text import hashed_words, text_buffers, windows

WIDTH = 13
#: Windows gathered before they are dealt out.
_FLUSH = 1 << 20


def _deal(width: int, buckets: int):
    """Map documents to posting rows: one entry for each hash and slice, and repeats already settled."""

    def flush(docs: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held, keys, first = postings.first_holders(np.concatenate(docs), np.concatenate(hashes))
        asks, bucket = held == first, (keys >> np.uint64(33)).astype(np.int64) % buckets
        yield from postings.pack(held[asks], keys[asks], bucket[asks], settled=False)
        # Settled repeats need no bucket of their own; they travel by document to spread evenly.
        spread = (held[~asks] % buckets + buckets).astype(np.int64)
        yield from postings.pack(held[~asks], keys[~asks], spread, settled=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hashes, waiting = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, sizes, words in hashed_words(batch.column(1)):
                found, rows, _ = windows(words, sizes, width)
                docs.append(ids[row + rows])
                hashes.append(found)
                waiting += len(found)
                if waiting >= _FLUSH:
                    yield from flush(docs, hashes)
                    docs, hashes, waiting = [], [], 0
        if waiting:
            yield from flush(docs, hashes)

    return run


def _later_holders(groups: int):
    """The windows of a bucket that a smaller document also holds, sent to each document's group."""

    def run(rows: pa.Table) -> pa.Table:
        docs, hashes = postings.unpack(rows)
        if not rows["settled"][0].as_py():
            docs, hashes, first = postings.first_holders(docs, hashes)
            docs, hashes = docs[docs != first], hashes[docs != first]
        return pa.Table.from_batches(postings.pack(docs, hashes, postings.owners(docs, groups), settled=True), postings.ARROW)

    return run


def _intervals(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    return [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]


def _cut(width: int, doc_id: str, text: str, columns: list[str], schema: pa.Schema):
    """Mark the words of a group of documents under repeated windows and join the others."""

    def run(docs: pa.Table, rows: pa.Table) -> pa.Table:
        docs = docs.select(columns).combine_chunks()
        holders, repeats = postings.unpack(rows)
        order = np.argsort(holders, kind="stable")
        holders, repeats = holders[order], repeats[order]
        ids = docs[doc_id].to_pylist()
        texts = docs[text].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        offsets, data = text_buffers(texts)
        made = {name: [] for name in ("n_words", "n_removed", "kept", "removed")}
        for row, sizes, words in hashed_words(texts):
            found, _, starts = windows(words, sizes, width)
            begins = np.cumsum(sizes) - sizes
            for i, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist()), row):
                tokens = data[offsets[i] : offsets[i + 1]].tobytes().split()
                covered = np.zeros(0, np.int8)
                own = slice(*np.searchsorted(holders, [ids[i], ids[i] + 1])) if ids[i] is not None else slice(0, 0)
                if own.stop > own.start:
                    a, b = np.searchsorted(starts, [begin, begin + size])
                    hit = starts[a:b][np.isin(found[a:b], repeats[own])] - begin
                    change = np.zeros(size + width + 1, np.int64)
                    np.add.at(change, hit, 1)
                    np.add.at(change, hit + width, -1)
                    covered = (np.cumsum(change)[:size] > 0).astype(np.int8)
                    tokens = [t for t, c in zip(tokens, covered.tolist()) if not c]
                made["n_words"].append(size)
                made["n_removed"].append(int(covered.sum()))
                made["kept"].append(b" ".join(tokens))
                made["removed"].append(_intervals(covered))
        columns_made = [pa.array(values, schema.field(name).type) for name, values in made.items()]
        return pa.Table.from_arrays([*docs.columns, *columns_made], names=schema.names)

    return run


def _keep(cut):
    """Apply ``cut`` to documents without repeated windows, wherever they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut(pa.Table.from_batches([batch]), postings.ARROW.empty_table()).to_batches()

    return run


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``removed`` to every row.

    A word is removed when a window of ``width`` words covers it whose words
    also stand in a document with a smaller id. ``kept_text`` joins the other
    words by one space; ``removed`` lists the maximal intervals as word
    positions ``[start, stop)``. NULL and empty texts have no words; texts
    shorter than the window lose none. A row without an id neither loses
    words nor takes any from others. Rows that share an id are one document:
    they don't cut each other. Columns of these names in ``docs`` are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql import types as T

    made = ("n_words", "n_removed", "kept_text", "removed")
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in made])
    buckets = postings.bucket_count(docs, text)
    keyed = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text))
    dealt = keyed.mapInArrow(_deal(width, buckets), postings.SCHEMA)
    repeats = dealt.groupBy("bucket", "settled").applyInArrow(_later_holders(buckets), postings.SCHEMA)
    removed = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
    schema = T.StructType(
        [
            *docs.schema.fields,
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.BinaryType()),
            T.StructField("removed", removed),
        ]
    )
    cut = _cut(width, doc_id, text, docs.columns, to_arrow_schema(schema))
    # Rows without an id stay where they are: however many there are, they never meet in one task.
    others = docs.where(F.col(doc_id).isNull()).mapInArrow(_keep(cut), schema)
    group = postings.owner(doc_id, buckets).alias("_group")
    cut = docs.where(F.col(doc_id).isNotNull()).groupBy(group).cogroup(repeats.groupBy("bucket")).applyInArrow(cut, schema)
    return cut.unionByName(others).select(*docs.columns, "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"), "removed")
