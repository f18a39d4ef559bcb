"""Word and shingle hashes of Arrow string columns, computed on whole byte buffers.

A word's hash is a sum over its bytes, read off one running sum per buffer, so
no Python object is made per word. Buffers are cut at document borders into
pieces of a quarter megabyte, which bounds memory whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_random = np.random.default_rng(7)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
PLACE = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)

#: Bytes of words that end at ASCII white space only, and at any ASCII sign but letters and digits.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
LETTER = ALPHANUMERIC.copy()
LETTER[48:58] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Piece:
    """Some consecutive rows of a column: ``text[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    text: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a piece in text order: row in the piece, hash, byte range."""

    row: np.ndarray
    value: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of whole rows; nulls count as empty texts."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1)
        yield Piece(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for step in (STEP, STEP_INVERSE):
        factors = np.full(n, step)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse for positions below ``n``, kept between calls."""
    return _powers(1 << max(19, int(n).bit_length()))


def lower_latin(text: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the capitals from À to Þ in lower case, at unchanged length."""
    text = LOWER[text]
    capital = (text[1:] >= 0x80) & (text[1:] <= 0x9E) & (text[:-1] == 0xC3)
    text[1:][capital] += 0x20
    return text


class Hasher:
    """Hashes of any byte ranges of one piece."""

    def __init__(self, text: np.ndarray, fold: bool = True):
        self.forward, self.back = powers(len(text) + 1)
        values = (BYTE_VALUE[LOWER] if fold else BYTE_VALUE)[text]
        self.total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values * self.forward[:len(text)], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


def words(piece: Piece, inside: np.ndarray = NOT_SPACE, hasher: Hasher | None = None) -> Words:
    """Maximal runs of the bytes marked in ``inside``, with A-Z hashed as a-z."""
    text, offsets = piece.text, piece.offsets
    if not len(text):
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none)
    within = inside[text]
    full = offsets[:-1] < offsets[1:]
    head, tail = offsets[:-1][full], offsets[1:][full] - 1
    starts, ends = within.copy(), within.copy()
    starts[1:] &= ~within[:-1]
    ends[:-1] &= ~within[1:]
    starts[head], ends[tail] = within[head], within[tail]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, (hasher or Hasher(text))(start, end), start, end)


def shingles(found: Words, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and first word of every run of ``n`` words; with ``short``, a row
    of fewer words has them all as its one shingle."""
    count = len(found.row)
    if not count:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none
    value = found.value * PLACE[0]
    same = np.ones(count, bool)
    for k in range(1, n):
        follows = np.zeros(count, bool)
        follows[:max(0, count - k)] = found.row[k:] == found.row[:max(0, count - k)]
        value[:max(0, count - k)] += np.where(follows[:max(0, count - k)], found.value[k:] * PLACE[k], np.uint64(0))
        same &= follows
    if short:
        opens = np.ones(count, bool)
        opens[1:] = found.row[1:] != found.row[:-1]
        same |= opens
    at = np.flatnonzero(same)
    return found.row[at], mix(value[at]), at


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's entries begin in an array sorted by row, and the end."""
    return np.searchsorted(row, np.arange(rows + 1))
