"""Byte-level BPE from a file of ranked tokens, in time linear in the text.

A word is encoded from the left with the longest token that fits; when a token
can't follow the one before it, a shorter one is tried, and without a shorter
one the last token is taken back. A pair of tokens can stand side by side if
merging their joint bytes gives that pair again, which their last merges tell;
the answers are remembered.
The result is the one that merging by rank gives.

The search automaton reads text, so bytes are mapped to the 256 characters of
Latin-1.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and pairs remembered in each process before it starts anew.
REMEMBERED = 300_000


class Encoder:
    """Encodes and decodes with one vocabulary; ``ranks`` maps the bytes of a token to its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.never = max(self.ranks.values()) + 1
        self.shorter: dict[str, str | None] = {}
        self.halves: dict[str, list[str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def merged(self, text: str, below: int) -> list[str]:
        """Merge neighbours by rank, as long as there is one below ``below``; used on one or two tokens only."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= below:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halved(self, token: str) -> list[str]:
        """What the last merge of ``token`` joins: two parts, unless the ranks make it no merge of lower ones."""
        if token not in self.halves:
            self.halves[token] = self.merged(token, self.ranks[token])
        return self.halves[token]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge across the border of two tokens comes before those that make them.

        Goes back in time: undoes the latest merge at the border, and asks
        each time whether the parts that met there would have merged first.
        """
        a, b, a_ends, b_ends = left, right, self.never, self.never
        while True:
            across = self.ranks.get(a + b, self.never)
            # Of equal merges the one further left comes first.
            if across < a_ends and across <= b_ends:
                return False
            if len(a) == len(b) == 1:
                return True
            a_made, b_made = (self.ranks[x] if len(x) > 1 else -1 for x in (a, b))
            parts = self.halved(a if a_made > b_made else b)
            if len(parts) != 2:
                return self.merged(left + right, self.never) == [left, right]
            if a_made > b_made:
                a, a_ends = parts[1], a_made
            else:
                b, b_ends = parts[0], b_made

    def fits(self, left: str, right: str) -> bool:
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = self.stay_apart(left, right)
        return known

    def shortened(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)
        return self.shorter[token]

    def longest_matches(self, text: str) -> list[str]:
        """The longest token that starts at each place."""
        found = [""] * len(text)
        for last, token in self.automaton.iter(text):
            # Matches come by their end, so a later one from the same start is longer.
            found[last - len(token) + 1] = token
        return found

    def encode_word(self, text: str) -> list[str]:
        if text in self.ranks:
            return [text]
        starts, dead = self.longest_matches(text), set()
        done: list[str] = []
        at, token = 0, starts[0]
        while at < len(text):
            while token is not None and (at + len(token) in dead or (done and not self.fits(done[-1], token))):
                token = self.shortened(token)
            if token is None:
                dead.add(at)
                token = done.pop()
                at -= len(token)
                token = self.shortened(token)
            else:
                done.append(token)
                at += len(token)
                token = starts[at] if at < len(text) else None
        return done

    def encode(self, text: str) -> list[int]:
        words, ids = self.words, []
        for word in self.split(text):
            known = words.get(word)
            if known is None:
                if len(words) > REMEMBERED:
                    words.clear()
                ranks = self.ranks
                known = words[word] = [ranks[t] for t in self.encode_word(word.encode("utf-8").decode("latin-1"))]
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[bytes, Encoder] = {}


def _encoder(source: bytes, pattern: str) -> Encoder:
    """One encoder in each Python process; it keeps what it has learnt between tasks."""
    if source not in _loaded:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, source.splitlines())}
        _loaded.clear()
        _loaded[source] = Encoder(ranks, pattern)
    return _loaded[source]


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, which travel to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.array(r, np.int32) for r in rows]) if rows else [], pa.int32()))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of each text as an array; NULL and empty texts give an empty one.

    Splits by ``pattern`` first and knows no special tokens. A column named
    ``into`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = _lists([encoder.encode(t or "") for t in part.column(len(part.columns) - 1).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*part.schema.names[:-1], into])

    return _with_last(docs, text, into, "array<int>", run)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", into: str = "bytes") -> DataFrame:
    """Add the bytes that each array of token ids stands for; NULL gives none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, PATTERN)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                given = part.column(len(part.columns) - 1)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(given), 0)).tolist()
                tokens = given.flatten().to_numpy(zero_copy_only=False).tolist()
                texts = [encoder.decode(tokens[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.binary())], names=[*part.schema.names[:-1], into])

    return _with_last(docs, ids, into, "binary", run)


def _with_last(docs: DataFrame, source: str, into: str, kind: str, run) -> DataFrame:
    """Apply ``run``, which turns the last column into the new one."""
    from pyspark.sql import types as T

    kept = [c for c in docs.columns if c != into]
    given = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("_given"))
    made = T.StructField(into, T.ArrayType(T.IntegerType()) if kind == "array<int>" else T.BinaryType())
    return given.mapInArrow(run, T.StructType([*given.schema.fields[:-1], made]))
