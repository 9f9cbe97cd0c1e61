"""Keep the first delivery of each post in a stream of possibly redelivered posts.

A streaming aggregation keyed by ``id`` keeps, in the state store, the best
delivery seen so far: the earliest ``received_at``, then the greatest
``favorite_count`` and ``retweet_count`` as delivered (NULL lowest), then the
earliest ``created_at``. It runs in the JVM and emits, per micro-batch, the ids that received rows.

An id is new in a micro-batch if no earlier micro-batch wrote it, however late
or early its delivery is. Each micro-batch writes the new posts (to
``posts/epoch=<e>``) and then their ids alone (to ``ids/epoch=<e>``), which the
next ones look up. Both are keyed by the micro-batch, so a replay after a
restart rewrites the same rows and no id is ever written twice.

By default the state keeps every id, which is exact however late a
redelivery comes. ``retention`` bounds the state instead: the key becomes
``(id, created_at)`` with a watermark on ``created_at``, so ids older than the
retention are dropped. That relies on a redelivery repeating ``created_at``,
and rows later than the retention are dropped too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Given when reading, so that a stream without posts reads as an empty table.
POSTS_SCHEMA = ("id string, created_at timestamp, received_at timestamp, text string, lang string, hashtags array<string>, "
                "favorite_count bigint, retweet_count bigint")
OUTPUT_COLUMNS = ["id", "created_at", "received_at", "text", "lang", "hashtags", "favorite_count", "retweet_count"]


def _lowest_first(c: str):
    """Order key where larger counts come first and NULL comes last."""
    return F.struct(F.col(c).isNull().alias("unknown"), F.bitwise_not(F.col(c)).alias("falling"))


def best_deliveries(posts: DataFrame, retention: str | None = None) -> DataFrame:
    """Streaming aggregation: per (id, created_at) the best delivery."""
    rows = posts.select(*OUTPUT_COLUMNS, F.struct(
        F.col("received_at"), _lowest_first("raw_favorite_count").alias("fav"),
        _lowest_first("raw_retweet_count").alias("ret"), F.col("created_at")).alias("order_key"))
    keys = ["id"]
    if retention:
        rows = rows.withWatermark("created_at", retention)
        keys = ["id", "created_at"]
    values = [c for c in OUTPUT_COLUMNS if c not in keys]
    return rows.groupBy(*keys).agg(
        F.min_by(F.struct(*values), "order_key").alias("best"))


def first_delivery_writer(out: str):
    """foreachBatch function writing the posts whose ids no earlier micro-batch has written."""
    def write(updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession

        def write_epoch(rows: DataFrame, name: str) -> None:
            (rows.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out}/{name}"))

        fresh = updates
        if epoch_id > 0:
            earlier = spark.read.schema("id string, epoch bigint").parquet(f"{out}/ids").where(F.col("epoch") < epoch_id)
            fresh = updates.join(earlier, "id", "left_anti")
        rows = fresh.select(*[F.col(c) if c in updates.columns else F.col(f"best.{c}").alias(c) for c in OUTPUT_COLUMNS])
        write_epoch(rows, "posts")
        written = spark.read.schema("id string, epoch bigint").parquet(f"{out}/posts")
        write_epoch(written.where(F.col("epoch") == epoch_id).select("id"), "ids")
    return write


def read_first_deliveries(spark, out: str) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).parquet(f"{out}/posts")


def with_raw_counts(raw: DataFrame) -> DataFrame:
    return raw.withColumn("raw_favorite_count", F.col("favorite_count")).withColumn(
        "raw_retweet_count", F.col("retweet_count"))
