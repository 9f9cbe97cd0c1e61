"""Remove byte strings of 50 and more bytes that an earlier document has too.

Suffixes are sorted by bucket-pointer refinement: positions start in buckets of
equal 8-byte grams, and each round sorts a bucket by the buckets of later
offsets, which earlier rounds refined already, until positions in one bucket
share 50 bytes. Only suffixes near grams that several documents have take part,
and each bucket of such grams is sorted by the task that owns it.

Texts are UTF-8 bytes and matches never cross documents; all strings are judged
on the texts as they came. Defined results: a null text is empty; rows equal in
``doc_id`` and text are one document; a null ``doc_id`` comes after all others.
What is kept can begin or end inside a character, so it is returned as binary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from postsift.llm import texts, windows

FIRST_GRAM = 8
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number; zeros follow the end."""
    padded = np.append(data, np.zeros(FIRST_GRAM, np.uint8))
    return np.ndarray((len(data),), "<u8", padded.tobytes(), strides=(1,))


class ByteWindows(windows.Reader):
    """Windows over bytes."""

    def __init__(self, length: int = 50):
        self.length, self.gram = length, 2 * FIRST_GRAM

    def read(self, column):
        data, bounds = texts.utf8(column)

        def hash_grams(low: int, high: int) -> np.ndarray:
            eight = _eight_bytes(data[low:high + self.gram - 1])
            hashes = eight[:high - low] * _FACTORS[0]
            hashes ^= hashes >> np.uint64(29)
            hashes += eight[FIRST_GRAM:FIRST_GRAM + high - low]
            hashes *= _FACTORS[1]
            hashes ^= hashes >> np.uint64(32)
            return hashes

        return bounds, hash_grams, lambda starts, counts: texts.cut(data, starts, counts)

    def equal_windows(self, packed):
        data, bounds = texts.utf8(packed)
        return windows.refine_buckets(np.unique(_eight_bytes(data), return_inverse=True)[1], FIRST_GRAM, self.length), bounds


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``; ``length`` is 16 bytes at least."""
    reader = ByteWindows(length)
    found = windows.earlier_windows(windows.keyed(documents), reader)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                data, bounds = texts.utf8(piece.column("text"))
                gone = windows.covered_items(piece, bounds, length)
                before = np.append(False, gone[:-1])
                before[bounds[:-1][bounds[:-1] < len(gone)]] = False
                sums, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(gone & ~before))
                left, ends = data[~gone], bounds - sums[bounds]
                kept = [left[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds])), pa.array(np.diff(spans[bounds])),
                                       pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return found.mapInArrow(cut, StructType([found.schema["doc_id"], *(StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")),
                                             StructField("kept", BinaryType()), StructField("kept_sha256", StringType())]))
