"""Links between documents with similar word shingles: sketches, comparison of full sets, groups.

A document is the set of its distinct five-word shingles, A-Z lower-cased; with
fewer words, all of them are its one shingle. Operators find buckets of sets that
may be similar. From there on the way is the same:

1. Documents with equal sets form one class, so thousands of copies cost one.
2. In every bucket the population count of two odd sketches' XOR tells likely
   links; a bucket reports a spanning forest of them, never all pairs.
3. What these connect is compared on full sets. A group of more than
   ``BLOCK_SHINGLES`` is dealt into blocks that have a few sets in common, which
   joins most of it. Only sets that are still apart from the group's main part
   meet every other block, so the cost grows with their number times the group.

Only texts of such groups are moved; a filter of bounded size holds back the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm import texts
from postsift.llm.groups import components
from postsift.llm.tables import narrowed, stored

SHINGLE = 5
SAMPLE_BITS = 8
SKETCH_WORDS = 8
MARGIN = 0.15
BLOCK_SHINGLES = 1 << 20
BUCKET_SETS = 50_000
SHARED_SETS = 32
HASH_SHIFT = np.uint64(16)
LAST_ID = 2**63 - 1
PROFILE = "_key long, _id long, n_shingles long, digest binary, sketch binary, samples long"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles as ascending 48-bit hashes, and each text's range of them."""
    hashes, bounds = texts.shingles(texts.words(column, lower=True), SHINGLE)
    parts, sizes = [], []
    for low in range(0, len(column), 1 << 16):
        high = min(low + (1 << 16), len(column))
        owner = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(bounds[low:high + 1]))
        found = np.unique(owner << np.uint64(48) | hashes[bounds[low]:bounds[high]] >> HASH_SHIFT)
        sizes.append(np.bincount((found >> np.uint64(48)).astype(np.int64), minlength=high - low))
        parts.append(found & np.uint64(2**48 - 1))
    return (np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(sizes)))) if parts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))


def keyed(documents: DataFrame) -> DataFrame:
    """``_key, _id, text``: the key tells rows apart, also where a ``doc_id`` is null or repeated."""
    return documents.select(row_key(F.col("doc_id"), F.col("text")).alias("_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("_id"),
                            F.coalesce("text", F.lit("")).alias("text"))


def row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def profile(piece: pa.RecordBatch, sets: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """The columns of ``PROFILE``: set size, a digest of the set, its odd sketch and the number of samples in it.

    A text without words gets a digest of its own, so it is equal to no other.
    """
    sizes = np.diff(bounds)
    digests = [hashlib.blake2b(sets[a:b].tobytes() or b"%d" % key, digest_size=16).digest()
               for a, b, key in zip(bounds[:-1].tolist(), bounds[1:].tolist(), piece.column("_key").to_pylist(), strict=True)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sample_bin = sets >> np.uint64(48 - SAMPLE_BITS)
    first = np.ones(len(sets), bool)
    first[1:] = (sample_bin[1:] != sample_bin[:-1]) | (owner[1:] != owner[:-1])
    bit = texts.mix(sets[first].copy()) % np.uint64(64 * SKETCH_WORDS)
    sketch = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(sketch, (owner[first], (bit // np.uint64(64)).astype(np.int64)), np.uint64(1) << bit % np.uint64(64))
    return [piece.column("_key"), piece.column("_id"), pa.array(sizes), pa.array(digests, pa.binary()),
            pa.array([row.tobytes() for row in sketch], pa.binary()), pa.array(np.bincount(owner[first], minlength=len(sizes)))]


def distinct_sets(profiles: DataFrame, *more: str) -> DataFrame:
    """The row with the smallest id of every distinct set, with the columns ``more``."""
    return (profiles.groupBy("digest").agg(F.min(F.struct("_id", "_key", "n_shingles", "sketch", "samples", *more)).alias("_first"))
            .select("digest", "_first.*"))


def likely_similar(sketch: np.ndarray, samples: np.ndarray, others: np.ndarray, other_samples: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets share as many samples as sets of their sizes would at a Jaccard similarity of ``threshold``.

    The more bits of two odd sketches differ, the more samples do. Of the bins that either set fills,
    the share that agrees is the similarity; both sets seldom fill all bins unless they are large.
    """
    bits, bins = 64 * SKETCH_WORDS, 2**SAMPLE_BITS
    differing = np.bitwise_count(sketch ^ others).sum(axis=1).astype(float)
    apart = -bits / 2 * np.log(np.maximum(1 - 2 * differing / bits, 1e-9))
    common = (samples + other_samples - apart) / 2
    sizes = sum(-bins * np.log1p(-np.minimum(n, bins - 0.5) / bins) for n in (samples, other_samples))
    return common >= threshold * bins * -np.expm1(-sizes / ((1 + threshold) * bins))


def _forest(count: int, similar) -> list[tuple[int, int]]:
    """Spanning links of ``count`` items; ``similar(item, others)`` marks the others linked to an item."""
    links, left, open_items = [], np.arange(1, count), [0]
    while len(left):
        if not open_items:
            open_items, left = [int(left[0])], left[1:]
            continue
        item = open_items.pop()
        hit = similar(item, left)
        found = left[hit].tolist()
        links += [(item, other) for other in found]
        open_items += found
        left = left[~hit]
    return links


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches of rows sorted by ``column`` so that none of its values is split.

    With ``most``, a value with more rows comes in several tables; all but its last one are marked as unfinished.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        if held and len(values) and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held), False
            held = []
        changes = np.flatnonzero(values[1:] != values[:-1])
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]), False
            held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
        if most and sum(part.num_rows for part in held) > most:
            yield pa.Table.from_batches(held), True
            held = []
    if held:
        yield pa.Table.from_batches(held), False


def _link_buckets(threshold: float, most: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None
        for rows, unfinished in _whole_groups(batches, "bucket", most):
            bucket, keys, samples = (rows[name].to_numpy() for name in ("bucket", "_key", "samples"))
            links = [np.zeros((2, 0), np.int64)]
            # The sets of a very large bucket are all linked to its first one, and told apart when full sets are compared.
            at_once = np.zeros(len(bucket), bool)
            if unfinished:
                at_once |= bucket == bucket[-1]
            if hub:
                at_once |= bucket == hub[0]
            for value in np.unique(bucket[at_once]):
                members = keys[bucket == value]
                hub = hub if hub and hub[0] == value else (value, members[0])
                links.append(np.stack([np.full(len(members), hub[1]), members]))
            bucket, keys, samples = bucket[~at_once], keys[~at_once], samples[~at_once]
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)[~at_once]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
            sizes = np.diff(np.append(starts, len(bucket)))
            pairs = starts[sizes == 2]
            alike = likely_similar(sketches[pairs], samples[pairs], sketches[pairs + 1], samples[pairs + 1], threshold)
            links.append(np.stack([keys[pairs[alike]], keys[pairs[alike] + 1]]))
            for low, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                part, count = sketches[low:low + size], samples[low:low + size]
                forest = _forest(size, lambda a, b, part=part, count=count: likely_similar(part[a], count[a], part[b], count[b], threshold))
                if forest:
                    links.append(keys[low + np.array(forest)].T)
            a, b = np.concatenate(links, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return link


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in texts.pieces(batch, "text", 1 << 20):
            sets, bounds = shingle_sets(piece.column("text"))
            packed = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([piece.column("label"), piece.column("node"), pa.array(np.diff(bounds)), pa.array(packed, pa.binary())],
                                  ["label", "node", "size", "shingles"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in _whole_groups(batches, "part"):
            part, keys = rows["part"].to_numpy(), rows["node"].to_numpy()
            packed = rows["shingles"].to_pylist()
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            links = [np.zeros((2, 0), np.int64)]
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(part)], strict=True):
                sizes = np.array([len(p) // 8 for p in packed[low:high]])
                bounds = np.append(0, np.cumsum(sizes))
                names, codes = np.unique(np.frombuffer(b"".join(packed[low:high]), np.uint64), return_inverse=True)
                mark = np.zeros(len(names), np.int32)

                def similar(item, others, sizes=sizes, bounds=bounds, codes=codes, mark=mark):
                    own = codes[bounds[item]:bounds[item + 1]]
                    near = np.flatnonzero((100 * sizes[others] >= percent * sizes[item]) & (100 * sizes[item] >= percent * sizes[others]))
                    result = np.zeros(len(others), bool)
                    if len(near):
                        mark[own] = 1
                        chosen = others[near]
                        common = np.add.reduceat(mark[codes[texts.ranges(bounds[chosen], sizes[chosen])]], np.cumsum(sizes[chosen]) - sizes[chosen])
                        mark[own] = 0
                        result[near] = 100 * common >= percent * (sizes[item] + sizes[chosen] - common)
                    return result

                forest = _forest(high - low, similar)
                if forest:
                    links.append(keys[low + np.array(forest)].T)
            a, b = np.concatenate(links, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return confirm


def _compared(placed: DataFrame, percent: int, name: str) -> DataFrame:
    """The links ``a, b`` between sets (``part, node, shingles``) of one part."""
    return stored(placed.repartition("part").sortWithinPartitions("part", "node").mapInArrow(_confirm(percent), "a long, b long"), name)


def _confirmed(rows: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links between full sets that connect all similar ones within each candidate group (``node, label``)."""
    found = narrowed(rows.select("_key", "text"), "_key", candidates.select("node")).dropDuplicates(["_key"])
    sets = stored(found.join(candidates, F.col("_key") == F.col("node")).select("label", "node", "text")
                  .mapInArrow(_sets, "label long, node long, size long, shingles binary"), "near-sets")
    weight = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int")
    large = stored(sets.groupBy(F.col("label").alias("group")).agg(weight.alias("blocks"), F.count("*").alias("members")).where("blocks > 1"), "large-groups")
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    shared = F.pmod(F.xxhash64("node", F.lit("shared")), F.col("members")) < SHARED_SETS
    part = (F.when(F.col("blocks").isNull(), F.array("label"))
            .otherwise(F.transform(F.when(shared, blocks).otherwise(F.array(block)), lambda k: F.xxhash64("label", k))))
    links = _compared(sets.join(large, F.col("label") == F.col("group"), "left").select(F.explode(part).alias("part"), "node", "shingles"), percent, "near-links")
    if large.isEmpty():
        return links

    in_large = sets.join(large, F.col("label") == F.col("group")).select("node", "label", "size", "blocks")
    joined = components(links.join(in_large.select("node"), F.col("a") == F.col("node"), "left_semi")).withColumnsRenamed({"node": "_node", "label": "_part"})
    members = stored(in_large.join(joined, F.col("node") == F.col("_node"), "left").select("node", "label", "size", "blocks", F.coalesce("_part", "node").alias("joined")), "near-parts")
    main = members.groupBy("label", "joined").count().groupBy(F.col("label").alias("group")).agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
    apart = stored(members.join(main, F.col("label") == F.col("group")).where("joined <> main").select("node", "label", "size", "blocks"), "near-apart")
    rest = stored(apart.groupBy(F.col("label").alias("group")).agg(weight.alias("rest")), "near-apart-sizes")
    own = F.pmod(F.xxhash64("node"), F.col("rest")).cast("int")
    # Each block of sets that are apart meets each block of the whole group.
    left = (apart.join(rest, F.col("label") == F.col("group"))
            .select("node", F.explode(F.transform(blocks, lambda k: F.xxhash64("label", own, k))).alias("part")))
    right = (members.join(rest, F.col("label") == F.col("group"))
             .select("node", F.explode(F.transform(F.sequence(F.lit(0), F.col("rest") - 1), lambda k: F.xxhash64("label", k, block))).alias("part")))
    meetings = left.union(right).distinct().withColumnRenamed("node", "_node")
    return links.union(_compared(sets.join(meetings, F.col("node") == F.col("_node")).select("part", "node", "shingles"), percent, "near-links"))


def similar_groups(rows: DataFrame, profiles: DataFrame, sets: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Per row ``_key, doc_id, n_shingles, component_id, kept``: groups are what links from ``percent`` % similarity on connect.

    ``buckets`` (``bucket, _key``) hold sets that may be similar, ``sets`` comes from ``distinct_sets(profiles)``. Of a group,
    the row with the smallest id is kept.
    """
    marked = buckets.join(sets.select(F.col("_key").alias("_own"), "sketch", "samples"), F.col("_key") == F.col("_own")) if "sketch" not in buckets.columns else buckets
    likely = (marked.select("bucket", "_key", "sketch", "samples").repartition("bucket").sortWithinPartitions("bucket", "_key")
              .mapInArrow(_link_buckets(percent / 100 - MARGIN, BUCKET_SETS), "a long, b long"))
    groups = components(_confirmed(rows, components(likely), percent))

    first = F.struct("_id", "_key")
    linked = stored(sets.select("digest", first.alias("first"), "_key").join(groups, F.col("_key") == F.col("node")).select("digest", "first", "label"), "near-linked")
    smallest = stored(linked.groupBy(F.col("label").alias("group")).agg(F.min("first").alias("smallest")), "near-smallest")
    moved = linked.join(smallest, F.col("label") == F.col("group")).select(F.col("digest").alias("_digest"), "smallest")
    placed = stored(sets.select("digest", first.alias("first")).join(moved, F.col("digest") == F.col("_digest"), "left")
                    .select(F.col("digest").alias("set_digest"), F.coalesce("smallest", "first").alias("smallest")), "near-placed")
    known = lambda number: F.when(number < LAST_ID, number)
    return (profiles.select("_key", "_id", "n_shingles", "digest").join(placed, F.col("digest") == F.col("set_digest"))
            .select("_key", known(F.col("_id")).alias("doc_id"), "n_shingles", known(F.col("smallest._id")).alias("component_id"),
                    (F.col("_key") == F.col("smallest._key")).alias("kept")))
