"""Streaming ingest of post JSON lines: good posts appended, bad lines quarantined.

Each micro-batch writes its rows into partition ``epoch=<batch id>`` of the
post table and of the quarantine table with dynamic partition overwrite. A
micro-batch replayed after a failure rewrites exactly its own partitions, so
the tables end up with every good line once and never twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postsift.operators import posts as P
from postsift.schemas import POST_COLUMNS
from postsift.sources import feed


def flatten_stream_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flattened live posts, bad lines) of a batch of stream feed lines."""
    classified = feed.classify_lines(lines, allow_arrays=False)
    keep = ["source_file", "line_no", "arrived_at"]
    good = feed.good_posts(classified, keep, with_element=False)
    flat = P.normalize_unlabelled(good, keep=keep).select(*keep, *POST_COLUMNS)
    return flat, feed.bad_lines(classified)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    from pyspark.sql import functions as F
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("epoch").parquet(path))


def ingest_batch_writer(posts_path: str, quarantine_path: str):
    """foreachBatch function writing one micro-batch of feed lines."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        flat, bad = flatten_stream_batch(batch)
        write_epoch(flat, posts_path, epoch_id)
        write_epoch(bad, quarantine_path, epoch_id)
        batch.unpersist()
    return write
