"""Words and shingles of a whole Arrow column of texts, computed with numpy.

A word is a run of bytes other than space and the controls tab to carriage
return. All functions work on the column's UTF-8 buffer, so a batch of texts
costs a few array passes instead of one Python call per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NO_LETTERS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C1B
_POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(BLOCK - 1, _BASE, np.uint64))])
_INVERSE_POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(BLOCK - 1, pow(_BASE, -1, 2**64), np.uint64))])
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """The words of a batch: a hash and a byte range each, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    found = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return found, bounds.astype(np.int64) - first


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys in place so that every output bit depends on every input bit."""
    for factor in _MIX:
        keys ^= keys >> np.uint64(30)
        keys *= factor
    keys ^= keys >> np.uint64(31)
    return keys


def words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACES) -> Words:
    """Find and hash the words of every text; ``lower`` reads A-Z as a-z, ``between`` marks the bytes that end a word."""
    data, bounds = utf8(column)
    size = len(data)
    first = np.zeros(size + 1, bool)
    first[bounds] = True
    starts, ends, sums_at_start, sums_at_end = [], [], [], []
    carry, offset_power = np.uint64(0), np.uint64(1)
    step = np.uint64(pow(_BASE, BLOCK, 2**64))
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        block = data[low:high]
        solid = ~between[block]
        before = np.empty(high - low, bool)
        before[1:] = solid[:-1]
        before[0] = low > 0 and not between[data[low - 1]]
        after = np.empty(high - low, bool)
        after[:-1] = solid[1:]
        after[-1] = high < size and not between[data[high]]
        begins = np.flatnonzero(solid & (~before | first[low:high]))
        stops = np.flatnonzero(solid & (~after | first[low + 1:high + 1]))
        with np.errstate(over="ignore"):
            sums = np.empty(high - low + 1, np.uint64)
            sums[0] = 0
            np.cumsum(_BYTE_VALUES[_LOWER[block] if lower else block] * _POWERS[:high - low], out=sums[1:])
            sums *= offset_power
            sums += carry
            carry, offset_power = sums[-1], offset_power * step
        starts.append(begins + low)
        ends.append(stops + low + 1)
        sums_at_start.append(sums[begins])
        sums_at_end.append(sums[stops + 1])
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    begin, end = np.concatenate(starts), np.concatenate(ends)
    blocks = np.array([pow(_BASE, -BLOCK * k, 2**64) for k in range(size // BLOCK + 1)], np.uint64)
    hashes = np.concatenate(sums_at_end) - np.concatenate(sums_at_start)
    hashes *= _INVERSE_POWERS[begin % BLOCK]
    hashes *= blocks[begin // BLOCK]
    return Words(mix(hashes), begin, end, np.searchsorted(begin, bounds))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive items, by first item."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    found = hashes[:count] + np.uint64(length)
    for k in range(1, length):
        found ^= found >> np.uint64(29)
        found *= _MIX[0]
        found += hashes[k:k + count]
    return mix(found)


def shingles(found: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word shingles, repeats included, and each text's range of them.

    A text of fewer words than ``length`` has one shingle, all its words; a text without words has none.
    """
    counts = np.diff(found.bounds)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    result = np.empty(bounds[-1], np.uint64)
    long = np.flatnonzero(counts >= length)
    into = np.repeat(bounds[:-1][long] - found.bounds[:-1][long], sizes[long])
    source = ranges(found.bounds[:-1][long], sizes[long])
    result[source + into] = sequences(found.hashes, length)[source]
    for few in range(1, length):
        for_texts = np.flatnonzero(counts == few)
        if len(for_texts):
            at = found.bounds[:-1][for_texts]
            result[bounds[:-1][for_texts]] = sequences(found.hashes[ranges(at, np.full(len(at), few))], few)[::few]
    return result, bounds


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after another."""
    if not len(starts):
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte ranges of ``data`` as one binary column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    body = data[ranges(starts, lengths)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


def pieces(batch: pa.RecordBatch, column: str, limit: int = 1 << 22):
    """Split a batch into runs of rows with about ``limit`` bytes of text each, one row at least."""
    _, bounds = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto
