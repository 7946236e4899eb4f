"""Words of whole text columns as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than white space (space and the control
characters 9 to 13). Texts are read in slices of about ``SLICE`` bytes, so that
the arrays stay small however long a partition or a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For words of letters and digits alone: every other ASCII byte parts them.
NOT_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Odd, so that it has an inverse modulo 2**64.
BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _noise(n: int, salt: int) -> np.ndarray:
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(salt)) * _STEP) | np.uint64(1)


_LETTER = _noise(256, 1 << 20)
_LETTER[SPACE] = 0
_LOWER = _LETTER.copy()
_LOWER[65:91] = _LETTER[97:123]
_PLACE = _noise(1 << 12, 1 << 30)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a text column; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def _hash_piece(data: np.ndarray, row_starts: np.ndarray, lower: bool, parting: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` and where they start; no word spans a row start."""
    inside = ~parting[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = row_starts[row_starts < len(data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int(place.max()) + 1
    places = _PLACE if longest <= len(_PLACE) else _noise(longest, 1 << 30)
    values = (_LOWER if lower else _LETTER)[data[starts[0] :]] * places[place]
    if parting is not SPACE:
        values[~inside[starts[0] :]] = 0
    if prefix:
        values[place >= prefix] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def hashed_words(column: pa.Array, lower: bool = False, parting: np.ndarray = SPACE, prefix: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, words per row, word hashes)`` for consecutive slices of rows.

    ``lower`` reads A-Z as a-z. A text longer than a slice is hashed piece by
    piece, cut between words, and comes alone. ``parting`` says which bytes
    part words; with ``prefix``, only so many bytes of each word count.
    """
    offsets, data = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[stop])
        if hi - lo <= SLICE:
            hashes, starts = _hash_piece(data[lo:hi], offsets[row:stop] - lo, lower, parting, prefix)
            ends = np.searchsorted(starts, offsets[row : stop + 1] - lo)
            yield row, np.diff(ends), hashes
        else:
            pieces = []
            while lo < hi:
                cut = min(lo + SLICE, hi)
                while cut < hi:
                    gap = np.flatnonzero(SPACE[data[cut : min(cut + SLICE, hi)]])
                    cut = cut + int(gap[0]) if len(gap) else min(cut + SLICE, hi)
                    if len(gap):
                        break
                pieces.append(_hash_piece(data[lo:cut], np.zeros(1, np.int64), lower, parting, prefix)[0])
                lo = cut
            hashes = np.concatenate(pieces)
            yield row, np.array([len(hashes)]), hashes
        row = stop


_powers: list[np.ndarray] = []


def _rolling(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, grown when a longer slice needs them."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in (BASE, inverse)
        ]
    return _powers[0][:n], _powers[1][:n]


def windows(words: np.ndarray, sizes: np.ndarray, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``width`` words within a row.

    Returns the hashes, the row of each and the place of its first word among
    ``words``. With ``short``, a row of fewer words gives one window of them all.
    """
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1) if short else 0)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ends - sizes, counts)
    if not len(rows):
        return np.zeros(0, np.uint64), rows, starts
    powers, inverses = _rolling(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    stops = np.minimum(starts + width, ends[rows])
    hashes = (sums[stops] - sums[starts]) * inverses[starts]
    return mix(hashes + (stops - starts).astype(np.uint64)), rows, starts
