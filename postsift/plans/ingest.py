"""Ingest jobs over raw feed lines: parse, quarantine, flatten, write.

``feed_lines`` holds the raw lines of labelled export files (``labelled/...``,
JSON Lines where a line may also be an array of posts) and of stream files
(``stream/...``, one post per line, one file per minute).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import posts as P
from postsift.schemas import FEED_LINE_DDL, POST_TABLE_DDL
from postsift.session import new_run_dir, read_table
from postsift.sources import feed
from postsift.streaming.ingest import flatten_stream_batch, ingest_batch_writer
from postsift.streaming.runner import run_available, table_stream

LINE_KEYS = ["source_file", "line_no"]


def _labelled(spark, data_dir) -> DataFrame:
    lines = feed.labelled_lines(read_table(spark, data_dir, "feed_lines"))
    return feed.classify_lines(lines, allow_arrays=True)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good labelled posts with their raw typed fields, one row per post."""
    return feed.good_posts(_labelled(spark, data_dir), LINE_KEYS)


def quarantine_bad_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every non-blank line that is not good to a quarantine table, labelled and stream files alike."""
    lines = read_table(spark, data_dir, "feed_lines")
    labelled = feed.bad_lines(feed.classify_lines(feed.labelled_lines(lines), allow_arrays=True))
    stream = feed.bad_lines(feed.classify_lines(feed.stream_lines(lines), allow_arrays=False))
    out = new_run_dir(spark, "quarantine")
    labelled.unionByName(stream).write.parquet(out)
    return spark.read.parquet(out)


def ingest_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled lines, quarantine the bad ones, and write the flat post table.

    Both tables are written (overwriting) under the work folder; the post
    table is returned as read back.
    """
    classified = _labelled(spark, data_dir).persist()
    out = new_run_dir(spark, "labelled-ingest")
    feed.bad_lines(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = feed.good_posts(classified, LINE_KEYS)
    flat = P.normalize_posts(good, keep=[*LINE_KEYS, "element"])
    flat.write.mode("overwrite").parquet(f"{out}/posts")
    classified.unpersist()
    return spark.read.parquet(f"{out}/posts")


def feed_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed-line table read as a stream (new files in the folder are new arrivals)."""
    return table_stream(spark, data_dir, "feed_lines.parquet", FEED_LINE_DDL)


def read_post_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Good stream lines parsed with the fixed schema, written by a checkpointed stream.

    Running again with the same ``out`` reads only files that arrived since.
    """
    lines = feed.stream_lines(feed_line_stream(spark, data_dir))
    classified = feed.classify_lines(lines, allow_arrays=False)
    good = feed.good_posts(classified, ["source_file", "line_no", "arrived_at"], with_element=False).drop("label")
    out = out or new_run_dir(spark, "post-stream")
    run_available(good, f"{out}/checkpoint", sink_path=f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def ingest_post_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Streaming ingest: flattened live posts appended, bad lines quarantined, resumable.

    Running again with the same ``out`` resumes from the checkpoint.
    """
    out = out or new_run_dir(spark, "stream-ingest")
    lines = feed.stream_lines(feed_line_stream(spark, data_dir))
    run_available(lines, f"{out}/checkpoint", foreach_batch=ingest_batch_writer(f"{out}/posts", f"{out}/quarantine"))
    return spark.read.schema(f"source_file string, line_no bigint, arrived_at timestamp, {POST_TABLE_DDL}").parquet(f"{out}/posts")


def load_corpus_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load a labelled corpus kept as JSON files, each a top-level array of posts, into the post table.

    A file that is not valid JSON, or has a field of another type, stops the job. So the posts are first written to
    a folder of their own; only whole, they replace the table at ``out``.
    """
    loaded = new_run_dir(spark, "corpus")
    P.normalize_posts(feed.read_array_files(spark, path)).write.parquet(loaded)
    if out:
        spark.read.schema(POST_TABLE_DDL).parquet(loaded).write.mode("overwrite").parquet(out)
    return spark.read.schema(POST_TABLE_DDL).parquet(out or loaded)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad feed lines per source file and reason, to spot a broken exporter.

    Reasons: ``byte_order_mark``, ``not_json`` (unparseable or trailing
    text), ``not_an_object`` (null, a scalar, or an array where posts must
    be objects) and ``bad_post`` (an object failing the post schema).
    """
    lines = read_table(spark, data_dir, "feed_lines")
    parts = []
    for subset, arrays in ((feed.labelled_lines(lines), True), (feed.stream_lines(lines), False)):
        classified = feed.classify_lines(subset, allow_arrays=arrays)
        parts.append(classified.where(~F.col("blank") & ~F.col("good")))
    bad = parts[0].unionByName(parts[1])
    parsed = F.try_parse_json("value")
    reason = (F.when(F.col("value").startswith("\ufeff"), "byte_order_mark")
              .when(parsed.isNull() | ~feed.is_one_value("value"), "not_json")
              .when(F.col("posts").isNull(), "not_an_object")
              .otherwise("bad_post"))
    return (bad.select("source_file", reason.alias("reason"))
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines")))
