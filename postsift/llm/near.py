"""Near-duplicate groups by banded MinHash, odd sketches and exact confirmation.

MinHash values in bands put documents with similar shingle sets into common
buckets; a pair at 0.85 similarity misses all 20 bands once in two million.
One-permutation MinHash samples are folded into a parity bitmap (odd sketch),
by which a bucket's likely links are told; these are confirmed on full sets (see
``links``). Two documents are linked if their sets' Jaccard similarity reaches
the threshold, and groups are what links connect.

Defined results: a text without words (or null) has no shingles and is linked
with nothing; the smallest ``doc_id`` of a group stays, a null one only if there
is no other; rows equal in ``doc_id`` and text share their verdict, and
``distinct_documents`` keeps all of them or none; very long texts are read whole;
an empty table gives an empty one; other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm import links, texts
from postsift.llm.tables import stored, without

BANDS, ROWS = 20, 4
_FACTORS = np.random.default_rng(4).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every set, a hash of each band of MinHash values."""
    filled = np.flatnonzero(np.diff(bounds))
    bands = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            scrambled = (sets ^ (factor >> np.uint64(17))) * factor
            lowest = np.minimum.reduceat(scrambled, bounds[:-1][filled])
            bands[filled, k // ROWS] = texts.mix(bands[filled, k // ROWS] * np.uint64(31) + lowest + np.uint64(k))
    return bands


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in texts.pieces(batch, "text", 1 << 20):
            sets, bounds = links.shingle_sets(piece.column("text"))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(piece.num_rows + 1, dtype=np.int32) * BANDS), pa.array(band_hashes(sets, bounds).view(np.int64).ravel()))
            yield pa.record_batch([*links.profile(piece, sets, bounds), bands], ["_key", "_id", "n_shingles", "digest", "sketch", "samples", "bands"])


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per document ``_key, doc_id, n_shingles, component_id, kept``; texts are linked from ``percent`` % similarity on."""
    rows = links.keyed(documents)
    profiles = stored(rows.mapInArrow(_profile, f"{links.PROFILE}, bands array<long>"), "near-profiles")
    sets = stored(links.distinct_sets(profiles, "bands"), "near-classes")
    buckets = sets.where("n_shingles > 0").select("_key", "sketch", "samples", F.explode("bands").alias("bucket"))
    return links.similar_groups(rows, profiles, sets, buckets, percent)


def distinct_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    dropped = near_duplicate_groups(documents, percent).where("NOT kept").select("_key")
    own = documents.toDF(*[f"_{k}" for k in range(len(documents.columns))])
    doc_id, text = (own[documents.columns.index(name)] for name in ("doc_id", "text"))
    return without(own.withColumn("_key", links.row_key(doc_id, text)), "_key", stored(dropped, "near-dropped")).drop("_key").toDF(*documents.columns)
