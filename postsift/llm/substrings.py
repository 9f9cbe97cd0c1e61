"""Remove passages of 50 and more words that an earlier document has too.

Documents are cut into super-k-mers: runs of 50-word windows that share a
minimiser travel as one packed string to the minimiser's bucket, where sorting
finds equal windows exactly. A word goes if any window over it also starts in a
document with a smaller id; windows are judged on the texts as they came.

Defined results: a null text has no words; rows equal in ``doc_id`` and text are
one document; a null ``doc_id`` comes after all others; words of a shared
passage count as equal whatever white space separates them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postsift.llm import texts, windows


class WordWindows(windows.Reader):
    """Windows over words; packed strings hold the words with one space between them."""

    def __init__(self, length: int = 50, gram: int = 8):
        self.length, self.gram = length, min(gram, length)

    def read(self, column):
        found = texts.words(column)
        data, _ = texts.utf8(column)

        def pack(starts: np.ndarray, counts: np.ndarray) -> pa.Array:
            taken = texts.ranges(starts, counts)
            sizes = found.ends[taken] - found.starts[taken] + 1
            ends = np.cumsum(sizes)
            body = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
            body[texts.ranges(ends - sizes, sizes - 1)] = data[texts.ranges(found.starts[taken], sizes - 1)]
            offsets = np.append(0, ends[np.cumsum(counts) - 1]).astype(np.int64) if len(starts) else np.zeros(1, np.int64)
            return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])

        return found.bounds, lambda low, high: texts.sequences(found.hashes[low:high + self.gram - 1], self.gram), pack

    def equal_windows(self, packed):
        found = texts.words(packed)
        return windows.refine_buckets(np.unique(found.hashes, return_inverse=True)[1], 1, self.length), found.bounds


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, text`` and ``kept_sha256``; ``text`` holds the kept words, one space between them."""
    reader = WordWindows(length)
    found = windows.earlier_windows(windows.keyed(documents), reader)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                bounds, _, pack = reader.read(piece.column("text"))
                gone = windows.covered_items(piece, bounds, length)
                sums = np.append(0, np.cumsum(gone))
                removed = sums[bounds[1:]] - sums[bounds[:-1]]
                words = pack(np.flatnonzero(~gone), np.ones(int((~gone).sum()), np.int64))
                data, ends = texts.utf8(words)
                kept_bounds = ends[bounds - sums[bounds]]
                kept = [data[a:max(a, b - 1)].tobytes() for a, b in zip(kept_bounds[:-1], kept_bounds[1:], strict=True)]
                yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed),
                                       pa.array([k.decode() for k in kept], pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                                      ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return found.mapInArrow(cut, StructType([found.schema["doc_id"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                                             StructField("text", StringType()), StructField("kept_sha256", StringType())]))
