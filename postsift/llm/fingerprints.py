"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint holds every distinct five-word shingle hash below a fixed
fraction of the hash range, in ascending order, as hex words. The fraction is
the same for all documents, so fingerprints can be merged by union, and the
containment of a short text in a long one can be estimated as well as the
likeness of two equals. A text none of whose hashes lies below the limit is
described by its smallest one, so that only a text without words has an empty
fingerprint.

Defined results: null counts as an empty text; equal texts have equal
fingerprints; two empty fingerprints are alike (1.0), an empty and a non-empty
one are not (0.0); very long texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postsift.llm import texts

SHINGLE = 5
FRACTION = 1 / 8
HASH_BITS = 40


def sketch_texts(column: pa.Array, fraction: float = FRACTION) -> pa.Array:
    """The fingerprint of every text in an Arrow column."""
    hashes, bounds = texts.shingles(texts.words(column), SHINGLE)
    hashes >>= np.uint64(64 - HASH_BITS)
    owners = np.repeat(np.arange(len(column)), np.diff(bounds))
    keep = hashes < np.uint64(fraction * 2**HASH_BITS)
    filled = np.flatnonzero(np.diff(bounds))
    smallest = np.full(len(column), 2**64 - 1, np.uint64)
    if len(filled):
        smallest[filled] = np.minimum.reduceat(hashes, bounds[:-1][filled])
    keep |= hashes == smallest[owners]
    order = np.lexsort((hashes[keep], owners[keep]))
    hashes, owners = hashes[keep][order], owners[keep][order]
    if len(hashes):
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))
        hashes, owners = hashes[new], owners[new]
    digits = (hashes[:, None] >> np.arange(HASH_BITS - 4, -1, -4).astype(np.uint64)).astype(np.uint8) & 15
    signs = np.full((len(hashes), HASH_BITS // 4 + 1), ord(" "), np.uint8)
    signs[:, :-1] = np.frombuffer(b"0123456789abcdef", np.uint8)[digits]
    ends = np.searchsorted(owners, np.arange(len(column) + 1)) * signs.shape[1]
    joined = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(signs)])
    return pc.utf8_rtrim_whitespace(joined).cast(pa.string())


@F.arrow_udf(StringType())
def fingerprint(column: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text."""
    batch = pa.record_batch([column], ["text"])
    parts = [sketch_texts(piece.column(0)) for piece in texts.pieces(batch, "text")]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    a, b = F.split(left, " "), F.split(right, " ")
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too."""
    a, b = F.split(part, " "), F.split(whole, " ")
    return F.size(F.array_intersect(a, b)) / F.size(a)
