"""Join documents by the Jaccard similarity of their word shingles, with PartEnum signatures.

Sets are banded by size so that a set is similar only to sets of its own band and
the two next to it. For every pair of neighbouring bands, the similarity bounds
how many shingles may differ. The range of shingle hashes is cut into so many
partitions that in one of them at most one shingle differs, and each partition
into three parts. Leaving out one part in turn gives three signatures a partition:
if two sets are similar enough, at least one of their signatures is equal. This
holds for every pair, not only for most.

Owners of the signatures report which sets share one. Sets with a common signature
are compared in full, as described in ``links``, and what is linked forms groups.

Defined results: a null text counts as empty, and a text without words is linked
with nothing; a text with fewer words than a shingle has all of them as its only
one; rows equal in ``doc_id`` and text get equal results; a null ``doc_id`` counts
as largest; very long texts are read whole; an empty table gives an empty one.
Columns other than ``doc_id`` and ``text`` are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm import links, texts
from postsift.llm.owners import by_owner, packed
from postsift.llm.tables import stored, without

PARTS = 3
SIGNATURE_SHIFT = np.uint64(16)
PACKED_BYTES = 1 << 23


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of every band up to ``largest``, and how many shingles may differ between it and the next."""
    first, differing = [1], []
    while first[-1] <= largest:
        last = 100 * first[-1] // percent
        differing.append((last + 100 * last // percent) * (100 - percent) // (100 + percent))
        first.append(last + 1)
    return np.array(first), np.array(differing, np.int64)


def signatures(sets: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All signatures, and the number of the set that each belongs to.

    A partition can be empty but for the part left out. Such a signature would be shared by many sets. It is only
    used by sets that have more of them than spare partitions; others have another one in common with every similar set.
    """
    sizes = np.diff(bounds)
    first, differing = size_bands(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(first, sizes, side="right") - 1
    sums = np.append(np.uint64(0), np.cumsum(texts.mix(sets.copy()), dtype=np.uint64))
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        own = np.flatnonzero((sizes > 0) & (band >= step))
        lower = band[own] - step
        spare = np.where(differing[lower] >= 8, differing[lower] // 25 + 1, 0)
        partitions = differing[lower] // 2 + 1 + spare
        offsets = np.append(0, np.cumsum(PARTS * partitions))
        # Hashes ascend within a set, so each part is a range of them.
        items = texts.ranges(bounds[:-1][own], sizes[own])
        owner = np.repeat(np.arange(len(own)), sizes[own])
        part = ((sets[items] >> np.uint64(16)) * (PARTS * partitions[owner]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(offsets[owner] + part, minlength=offsets[-1])
        before = np.cumsum(counts) - counts
        set_of = np.repeat(np.arange(len(own)), PARTS * partitions)
        skipped = bounds[:-1][own] - (np.cumsum(sizes[own]) - sizes[own])
        begin = before + skipped[set_of]
        part_sums = (sums[begin + counts] - sums[begin]).reshape(-1, PARTS)
        counts = counts.reshape(-1, PARTS)
        left = part_sums.sum(axis=1, dtype=np.uint64)[:, None] - part_sums
        number = (np.arange(offsets[-1]) - offsets[set_of]).astype(np.uint64)
        signature = texts.mix(left.ravel() + texts.mix(number << np.uint64(16) | lower[set_of].astype(np.uint64)))
        hollow = (counts.sum(axis=1)[:, None] == counts)
        per_set = np.bincount(set_of[::PARTS], hollow.any(axis=1), minlength=len(own))
        used = ~hollow.ravel() | (per_set > spare)[set_of]
        found.append(signature[used])
        owners.append(own[set_of[used]])
    return np.concatenate(found), np.concatenate(owners)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in texts.pieces(batch, "text", 1 << 20):
            yield pa.record_batch(links.profile(piece, *links.shingle_sets(piece.column("text"))), ["_key", "_id", "n_shingles", "digest", "sketch", "samples"])


def _reports(percent: int, owners: int):
    """Send every signature to its owner, packed by batch."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for large in texts.pieces(batch, "text", PACKED_BYTES):
                found = []
                for piece in texts.pieces(large, "text", 1 << 20):
                    signature, owner = signatures(*links.shingle_sets(piece.column("text")), percent)
                    found.append((signature >> SIGNATURE_SHIFT, piece.column("_key").to_numpy()[owner]))
                signature, keys = (np.concatenate(part) for part in zip(*found, strict=True))
                yield packed((signature % np.uint64(owners)).astype(np.int64), owners, {"minimisers": signature, "ids": keys})
    return report


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket, _key`` for every signature of several sets; of signatures that the same sets share, one is enough."""
    for share in by_owner(batches):
        order = np.lexsort((share["ids"], share["minimisers"]))
        signature, keys = share["minimisers"][order], share["ids"][order]
        new = np.append(True, (signature[1:] != signature[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]
        signature, keys = signature[new], keys[new]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[:len(keys)])
        sizes = np.diff(np.append(starts, len(keys)))
        members = np.add.reduceat(texts.mix(keys.astype(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
        several = np.flatnonzero(sizes > 1)
        _, once = np.unique(members[several], return_index=True)
        chosen = several[once]
        rows = texts.ranges(starts[chosen], sizes[chosen])
        yield pa.record_batch([pa.array(signature[rows].view(np.int64)), pa.array(keys[rows])], ["bucket", "_key"])


def similarity_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents whose shingle sets are at least ``percent`` % alike are linked; a component's id is its smallest ``doc_id``.
    """
    # The fewer owners, the more signatures of a set travel behind one copy of its key.
    owners = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = links.keyed(documents)
    profiles = stored(rows.mapInArrow(_profile, links.PROFILE), "jaccard-profiles")
    sets = stored(links.distinct_sets(profiles), "jaccard-classes")
    copies = stored(profiles.select("_key").join(sets.select(F.col("_key").alias("_first")), F.col("_key") == F.col("_first"), "left_anti"), "jaccard-copies")
    sent = without(rows, "_key", copies).mapInArrow(_reports(percent, owners), "owner int, entries long, minimisers binary, ids binary")
    buckets = stored(sent.repartition("owner").sortWithinPartitions("owner").mapInArrow(_shared, "bucket long, _key long"), "jaccard-buckets")
    return links.similar_groups(rows, profiles, sets, buckets, percent).select("doc_id", "n_shingles", "component_id")
