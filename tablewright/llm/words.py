"""Words of a batch of texts as numpy arrays, for operators that scan every word.

A word is a run of bytes other than the separators: blank, tab, line feed,
vertical tab, form feed and carriage return, unless others are given. Its hash ignores the case of A-Z. All texts of a
batch are hashed together: a polynomial over the bytes, summed per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SPACES = b" \t\n\v\f\r"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(SPACES)] = False

_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
    codes[65:91] = codes[97:123]
    codes[~_SOLID] = 0
    return codes


_CODES = _byte_codes()
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least n positions."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverses


class Words(NamedTuple):
    """Words in reading order; ``row`` is the text a word belongs to."""

    row: np.ndarray
    start: np.ndarray  # byte offset in ``data``
    hash: np.ndarray
    data: np.ndarray  # the UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in ``data``, and the end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> _U(33))
    values = values * _U(0xFF51AFD7ED558CCD)
    values ^= values >> _U(33)
    values *= _U(0xC4CEB9FE1A85EC53)
    values ^= values >> _U(33)
    return values


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``size`` bytes at most, or are one text."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), at + rows, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@functools.cache
def _codes_without(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    solid = np.ones(256, dtype=bool)
    solid[list(separators)] = False
    return solid, np.where(solid, np.where(_SOLID, _CODES, _U(1)), _U(0))


def words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    data, offsets = utf8(texts)
    bytes_in_words, codes = _codes_without(separators)
    solid = bytes_in_words[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = solid[begins]
    start = np.flatnonzero(first)
    if not len(start):
        return Words(start, start, np.zeros(0, dtype=np.uint64), data, offsets)
    powers, inverses = _power_tables(len(data))
    hashes = np.add.reduceat(codes[data] * powers[: len(data)], start) * inverses[start]
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, hashes, data, offsets)


def word_ends(found: Words) -> np.ndarray:
    """Where each word ends in ``data``; for words between the usual separators."""
    solid = _SOLID[found.data]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    stops = found.offsets[1:][found.offsets[1:] > 0] - 1
    last[stops] = solid[stops]
    return np.flatnonzero(last) + 1


def bare_hashes(found: Words) -> np.ndarray:
    """Word hashes without the one ASCII mark that a word may end with, such as a comma."""
    ends = np.minimum(np.r_[found.start[1:], len(found.data)], found.offsets[found.row + 1]) - 1
    ends = np.where(~_SOLID[found.data[ends]] & (ends > found.start), ends - 1, ends)  # over one blank
    mark = _MARK[found.data[ends]] & (ends > found.start)
    powers, _ = _power_tables(int((ends - found.start).max(initial=0)) + 1)
    return found.hash - np.where(mark, _CODES[found.data[ends]] * powers[ends - found.start], _U(0))


def prefix_hashes(found: Words, length: int) -> np.ndarray:
    """Hashes of the first ``length`` bytes of each word; shorter words give 0."""
    powers, _ = _power_tables(length)
    total = np.zeros(len(found.start), dtype=np.uint64)
    whole = np.ones(len(found.start), dtype=bool)
    ends = found.offsets[found.row + 1]
    for k in range(length):
        at = found.start + k
        codes = _CODES[found.data[np.minimum(at, len(found.data) - 1)]]
        whole &= (at < ends) & (codes != 0)
        total += codes * powers[k]
    return np.where(whole, mix(total + _U(length)), _U(0))


def shingles(row: np.ndarray, hashes: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every n consecutive words of a text.

    With ``short``, a text of 1 to n-1 words gives its whole sequence as one.
    """
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * _U(0x2545F4914F6CDD1D) + mix(hashes[k : k + count] + _U(1))
    inside = row[:count] == row[n - 1 : n - 1 + count] if count else np.zeros(0, dtype=bool)
    rows, found = row[:count][inside], mix(total[inside])
    if short and len(row):
        begins = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        sizes = np.diff(np.r_[begins, len(row)])
        few = begins[sizes < n]
        sums = np.zeros(len(few), dtype=np.uint64)
        for k in range(n - 1):
            at = np.minimum(few + k, len(row) - 1)
            here = row[at] == row[few]
            sums = np.where(here, sums * _U(0x2545F4914F6CDD1D) + mix(hashes[at] + _U(1)), sums)
        rows, found = np.r_[rows, row[few]], np.r_[found, mix(sums + _U(n))]
    return rows, found
