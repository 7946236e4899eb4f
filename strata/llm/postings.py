"""Hashes of documents dealt to buckets by value, many to a row.

One Spark row for each hash would take several times the room of the hash
itself. A posting row holds all that one slice of documents sends to one
bucket: the hashes in 8 bytes each, and the documents they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bucket long, settled boolean, docs binary, counts binary, hashes binary"
ARROW = pa.schema(
    [("bucket", pa.int64()), ("settled", pa.bool_()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())]
)
#: Bytes of text for each bucket: a bucket then holds some two million hashes.
BUCKET_BYTES = 16 << 20


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets in proportion to the text, so that one bucket always fits one task."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, -(-int(size) // BUCKET_BYTES))


def owners(docs: np.ndarray, groups: int) -> np.ndarray:
    """The group of documents that each document belongs to."""
    bits = docs.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(5)) ^ (bits >> np.uint64(11)) ^ (bits >> np.uint64(23))
    return bits.view(np.int64) % groups


def owner(doc_id: str, groups: int) -> F.Column:
    """``owners`` as a column; a row without an id goes by its other content, which is up to the caller."""
    bits = F.col(doc_id).cast("long")
    for shift in (5, 11, 23):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(F.col(doc_id).cast("long"), shift))
    return F.pmod(bits, F.lit(groups))


def pack(docs: np.ndarray, hashes: np.ndarray, buckets: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """One row for each bucket met; ``docs`` has the document of each hash."""
    if not len(hashes):
        return
    order = np.lexsort((docs, buckets))
    docs, hashes, buckets = docs[order], hashes[order], buckets[order]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    starts = np.concatenate([[0], cuts])
    change = np.ones(len(docs), bool)
    change[1:] = (docs[1:] != docs[:-1]) | (buckets[1:] != buckets[:-1])
    runs = np.flatnonzero(change)
    lengths = np.diff(runs, append=len(docs)).astype(np.uint32)
    run_cuts = np.searchsorted(runs, np.append(starts, len(docs)))
    stops = np.append(cuts, len(docs))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(buckets[starts], pa.int64()),
            pa.array([settled] * len(starts)),
            pa.array([docs[runs[a:b]].tobytes() for a, b in zip(run_cuts[:-1], run_cuts[1:])], pa.binary()),
            pa.array([lengths[a:b].tobytes() for a, b in zip(run_cuts[:-1], run_cuts[1:])], pa.binary()),
            pa.array([hashes[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        ],
        schema=ARROW,
    )


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The document and the hash of every entry in these posting rows."""
    join = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    return np.repeat(join("docs", np.int64), join("counts", np.uint32)), join("hashes", np.uint64)


def first_holders(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by hash and document; drop repeats.

    Returns documents, hashes and, for each entry, the smallest document
    among those given that holds the same hash.
    """
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    if not len(docs):
        return docs, hashes, docs
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    docs, hashes = docs[fresh], hashes[fresh]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return docs, hashes, np.repeat(docs[starts], np.diff(starts, append=len(docs)))
