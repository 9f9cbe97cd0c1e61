"""Exact deduplication with an extendible-hash index on shared storage.

Texts are indexed by a 64-bit hash. A directory maps the hash's leading bits
to buckets; while a bucket holds more texts than its capacity, its bits are
doubled, so buckets stay small however the hashes fall. Each owner task reads
whole buckets in key order, chains the texts that share a hash and compares
their bytes, so a hash collision never merges different texts.

Map tasks already merge equal texts batch by batch, so a text that a third of
all rows repeat reaches its owner once per batch, not once per row. The index
is written to the work folder that all executors share.

Defined results: a null text counts as empty; of equal texts the row with the
largest ``doc_id`` stays, a null ``doc_id`` counting as smallest; of rows that
also share the ``doc_id``, ``distinct_documents`` returns one and
``duplicate_groups`` gives all the same verdict; very long texts are compared
whole; an empty table gives an empty one. Other columns may have any names and
are passed through unread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm import texts
from postsift.llm.tables import split, stored

BUCKET_TEXTS = 20_000
MAX_DIRECTORY_BITS = 20


def bucket_depths(slot_counts: np.ndarray, capacity: int) -> np.ndarray:
    """The number of leading bits that tell each directory slot's bucket apart.

    ``slot_counts`` has the texts per slot, for a power of two of slots. A
    bucket is the largest aligned run of slots that holds no more than ``capacity``.
    """
    bits = len(slot_counts).bit_length() - 1
    depths = np.full(len(slot_counts), bits)
    for depth in range(bits - 1, -1, -1):
        sums = slot_counts.reshape(2**depth, -1).sum(axis=1)
        depths[np.repeat(sums <= capacity, 2**(bits - depth))] = depth
    return depths


def build_directory(keys: DataFrame, capacity: int = BUCKET_TEXTS) -> tuple[DataFrame, int]:
    """The directory ``slot, bucket`` for a column of 64-bit hashes ``_key``, and its number of bits.

    It has at most 2**20 slots; beyond that the capacity grows with the table.
    """
    distinct = stored(keys.select("_key").distinct(), "dedup-keys")
    total = distinct.count()
    capacity = max(capacity, total >> (MAX_DIRECTORY_BITS - 2))
    bits = min(MAX_DIRECTORY_BITS, max(0, math.ceil(math.log2(max(total, 1) / capacity))) + 2)
    counts = np.zeros(2**bits, np.int64)
    for slot, count in distinct.groupBy(F.shiftrightunsigned("_key", 64 - bits).alias("slot")).count().collect():
        counts[slot] = count
    depths = bucket_depths(counts, capacity)
    buckets = np.arange(len(counts)) >> (bits - depths) << (bits - depths)
    rows = [(slot, int(bucket)) for slot, bucket in enumerate(buckets)]
    return keys.sparkSession.createDataFrame(rows, "_slot long, _bucket long"), bits


def _merge_equal(rows: pa.Table) -> pa.Table:
    """One row per distinct text: the one with the largest ``_id``, with the group's summed ``_copies``."""
    if not rows.num_rows:
        return rows
    given = rows["_text"].combine_chunks()
    codes = pc.dictionary_encode(given.chunk(0) if isinstance(given, pa.ChunkedArray) else given).indices.to_numpy()
    ids = rows["_id"]
    known = pc.is_valid(ids).to_numpy()
    order = np.lexsort((pc.rank(ids, null_placement="at_start").to_numpy(), known, codes))
    last = np.flatnonzero(np.append(codes[order][1:] != codes[order][:-1], True))
    copies = np.bincount(codes, rows["_copies"].to_numpy()).astype(np.int64)
    kept = order[last]
    merged = rows.take(pa.array(kept))
    place = merged.column_names.index("_copies")
    return merged.set_column(place, merged.schema.field(place), pa.array(copies[codes[kept]]))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in texts.pieces(batch, "_text"):
            yield from _merge_equal(pa.Table.from_batches([piece])).to_batches()


def _own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts of rows sorted by ``_key``; the last key's chain is carried on to the next piece."""
    chain = None
    for piece in (piece for batch in batches for piece in texts.pieces(batch, "_text")):
        rows = pa.Table.from_batches([piece])
        if chain is not None:
            rows = pa.concat_tables([chain, rows])
        keys = rows["_key"].to_numpy()
        start = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if len(keys) and (keys != keys[-1]).any() else 0
        yield from _merge_equal(rows.slice(0, start)).to_batches()
        chain = _merge_equal(rows.slice(start))
    if chain is not None:
        yield from chain.to_batches()


def build_index(documents: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """One row per distinct text of ``doc_id, text, row``: ``_bucket, _key, _text, _id`` and ``_row`` of the row that stays, and ``_copies``."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.xxhash64(text).alias("_key"), text.alias("_text"), F.col("doc_id").alias("_id"),
                            F.lit(1).cast("long").alias("_copies"), F.col("row").alias("_row"))
    directory, bits = build_directory(rows, capacity)
    merged = rows.mapInArrow(_merge_batches, rows.schema)
    placed = (merged.withColumn("_slot", F.shiftrightunsigned("_key", 64 - bits)).join(F.broadcast(directory), "_slot").drop("_slot")
              .repartition("_bucket").sortWithinPartitions("_bucket", "_key"))
    return placed.mapInArrow(_own_buckets, placed.schema)


def distinct_documents(documents: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """The documents without repeated texts, with their own columns.

    Only texts whose hash occurs more than once go to the index; the others can't have an equal one and stay where they are.
    """
    own = documents.toDF(*[f"_{k}" for k in range(len(documents.columns))])
    doc_id, text = (own[documents.columns.index(name)] for name in ("doc_id", "text"))
    keyed = own.withColumn("_key", F.xxhash64(F.coalesce(text, F.lit(""))))
    repeated = stored(keyed.groupBy("_key").count().where("count > 1").select("_key"), "dedup-repeated")
    shared, single = split(keyed, "_key", repeated)
    is_text = dict(zip(own.columns, (name == "text" for name in documents.columns), strict=True))
    row = F.struct(text.isNull().alias("no_text"), *[name for name in own.columns if not is_text[name]])
    index = build_index(shared.select(doc_id.alias("doc_id"), text.alias("text"), row.alias("row")), capacity)
    kept = index.select(*[F.when(~F.col("_row.no_text"), F.col("_text")).alias(name) if is_text[name] else F.col(f"_row.{name}") for name in own.columns])
    return single.drop("_key").union(kept).toDF(*documents.columns)


def duplicate_groups(documents: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Per document ``doc_id, keep_id, group_size, kept, text_sha256``: which row of its equal texts stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    slim = documents.select("doc_id", "text")
    index = stored(build_index(slim.withColumn("row", F.lit(0)), capacity)
                   .select("_bucket", "_key", F.sha2("_text", 256).alias("_digest"), F.col("_id").alias("keep_id"), F.col("_copies").alias("group_size")), "dedup-index")
    return (slim.select("doc_id", digest.alias("text_sha256"))
            .join(index, F.col("text_sha256") == F.col("_digest"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
