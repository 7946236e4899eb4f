"""Packing of tokenised documents into sequences of one length, by the sum-of-squares rule.

A document goes where it leaves the squared counts of open sequences, summed
over the room left in them, smallest; ties go to the fullest sequence. Longer
documents go first. Shards of the documents are packed apart, each in one
task, so no task ever holds more than a shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import stage

LENGTH = 4096
#: Pieces packed together. Each shard leaves a few sequences part empty.
SHARD = 16384
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 1_000_000
TOKENIZER = "word_bpe_49k.json"
CLOSING = tuple(".,;:!?")
BETWEEN = "\x01"
_loaded: dict[int, tuple] = {}
_PIECE = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "piece", "start", "length", "ids_crc32")] + [("ids", pa.binary())]
)


def _encoder(source: str):
    """The tokenizer, loaded once in each Python process, and the ids of the words it has met."""
    key = hash(source)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _loaded.clear()
        _loaded[key] = Tokenizer.from_str(source), {}
    return _loaded[key]


def _parted(word: str) -> tuple[str, str]:
    """The word without its closing mark, plain letters in lower case, and the mark: many words share the first."""
    stem, mark = (word[:-1], word[-1]) if word[-1:] in CLOSING and word[-2:-1].lower()[-1:].isalnum() else (word, "")
    return stem.lower() if stem.isascii() and stem.isalpha() else stem, mark


def _encoded(words: list[str], tokenizer) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids. Words are encoded together, with ``BETWEEN`` in between, which is one token."""
    (between,) = tokenizer.encode(BETWEEN, add_special_tokens=False).ids
    plain = [w for w in words if BETWEEN not in w]
    groups = [[w] for w in words if BETWEEN in w] + [plain[i : i + 64] for i in range(0, len(plain), 64)]
    joined = [f" {BETWEEN} ".join(group) for group in groups]
    for group, found in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        ids = np.array(found.ids, "<u4")
        data = ids.tobytes()
        cuts = (4 * np.flatnonzero(ids == between)).tolist() if len(group) > 1 else []
        yield from zip(group, (data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)])))


def _ids(texts: list[str], tokenizer, known: dict[str, bytes]) -> Iterator[np.ndarray]:
    """Token ids of each text, word by word.

    The vocabulary never joins pieces across a space or line end, nor a letter
    or digit with a mark after it, and reads capitals as small letters.
    """
    split = [text.replace("\n", " ").split(" ") for text in texts]
    words = set().union(*split)
    new = words.difference(known)
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = words
    # Most words are small letters throughout and have no second form.
    parts = {word: _parted(word) for word in new if not word.islower() or word.endswith(CLOSING)}
    known.update(_encoded(list(new.difference(parts).union(*parts.values()).difference(known)), tokenizer))
    known.update((word, known[stem] + known[mark]) for word, (stem, mark) in parts.items())
    return (np.frombuffer(b"".join(map(known.__getitem__, line)), "<u4") for line in split)


def _pieces(source: str, length: int, end: int, keep_ids: bool):
    last = np.array([end], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _encoder(source)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                rows = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), _ids(texts, tokenizer, known)):
                    ids = np.concatenate([ids, last])
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length].tobytes()
                        rows.append((doc, start // length, start, len(piece) // 4, zlib.crc32(piece), piece if keep_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), _PIECE)], schema=_PIECE)

    return run


def sum_of_squares(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, sizes from 1 to ``length``."""
    counts = np.zeros(length + 1, np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(length + 1)]
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        rooms = np.flatnonzero(counts[size:])
        # Growth of the sum when a sequence with this room takes the piece; a full one no longer counts.
        growth = 2 * (counts[rooms] - counts[rooms + size] + 1)
        growth[rooms == 0] = 1 - 2 * counts[size]
        room = length
        if len(rooms):
            best = int(growth.argmin())
            if size == length or growth[best] <= 2 * counts[length - size] + 1:
                room = int(rooms[best]) + size
        if room == length:
            sequence[i], used = used, used + 1
        else:
            sequence[i] = open_by_room[room].pop()
            offset[i] = length - room
            counts[room] -= 1
        if room > size:
            open_by_room[room - size].append(int(sequence[i]))
            counts[room - size] += 1
    return sequence, offset


def _place(length: int, stride: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), length)
        shard = rows["shard"][0].as_py()
        rows = rows.drop_columns(["shard"])
        return rows.append_column("sequence_id", pa.array(sequence * stride + shard)).append_column("offset", pa.array(offset))

    return run


def token_pieces(docs: DataFrame, tokenizer: str, end: int = 1, length: int = LENGTH, keep_ids: bool = True) -> DataFrame:
    """Tokenise each text, add ``end`` and cut what is longer than ``length`` into pieces.

    ``tokenizer`` is the path of a tokenizers file, read by the caller's
    process. Needs columns ``doc_id`` and ``text``. A NULL or empty text gives
    the one token ``end``. ``ids`` holds little-endian 32-bit ids, or NULL
    without ``keep_ids``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(source, length, end, keep_ids), schema)


def pack(docs: DataFrame, tokenizer: str, end: int = 1, length: int = LENGTH, shard: int = SHARD, keep_ids: bool = True) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    Adds ``sequence_id`` and ``offset`` to ``token_pieces``. Offsets leave no
    gap within a sequence. Repeated rows are packed as often as they occur; a
    row without an id keeps a NULL id; an empty table gives no sequences. The
    pieces are written to shared scratch space first, as their number is known
    only then.
    """
    pieces, _ = stage(docs.sparkSession, token_pieces(docs, tokenizer, end, length, keep_ids), "pieces")
    shards = max(1, -(-pieces.count() // shard))
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).alias("shard")
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long"
    return pieces.select("*", key).groupBy("shard").applyInArrow(_place(length, shards), schema)
