"""Score posts that arrive as JSON lines, each one once, however often it is delivered.

A streaming aggregation keyed by ``id_str`` keeps the first line of every post, by
arrival time, file and line number. A micro-batch gets the posts that had a line in
it and scores the English, tracked ones:

* A post without earlier lines is new. If it is on topic, it is notified.
* Any other is written again, as its first line may have arrived late. The table
  counts the last version of each post, so the result is the same however the files
  are split into micro-batches, and no post is notified twice.

Lines that hold no post go to a quarantine table by a stream of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators.track import track_matches
from postsift.sources import feed
from postsift.streaming import classify as C
from postsift.streaming.ingest import write_epoch
from postsift.streaming.runner import run_available

LINE = ["arrived_at", "source_file", "line_no"]
SCORES_SCHEMA = "id string, source_file string, line_no bigint, probability double, prediction double, epoch bigint"


def first_lines(posts: DataFrame) -> DataFrame:
    """Streaming aggregation: the first line of every post, and whether all its lines came in this micro-batch."""
    fields = [name for name in posts.columns if name != "id_str"]
    timed = posts.withColumn("batch_time", F.current_timestamp())  # one value a micro-batch, the same if it is repeated
    first = F.min_by(F.struct(*fields), F.struct(*LINE)).alias("first")
    return (timed.groupBy("id_str").agg(first, F.min("batch_time").alias("since"), F.max("batch_time").alias("last"))
            .select("id_str", "first.*", (F.col("since") == F.col("last")).alias("is_new")))


def _score_writer(model, cfg: C.ClassifyConfig, terms: DataFrame, sender):
    def write(updates: DataFrame, epoch_id: int) -> None:
        rows = updates.persist()
        posts = P.normalize_unlabelled(rows, keep=[*LINE, "is_new"]).withColumn("batch_id", P.minute_batch("arrived_at", cfg.batch_seconds))
        wanted = track_matches(P.filter_language(posts, cfg.langs), terms, posts.columns)
        scored = M.score(model, wanted, cfg.threshold, ["id", "source_file", "line_no", "batch_id", "is_new"]).persist()
        write_epoch(scored.select("id", "source_file", "line_no", "probability", "prediction"), f"{cfg.out}/scores", epoch_id)
        write_epoch(rows.where("NOT is_new").select(F.col("id_str").alias("id")), f"{cfg.out}/renewed", epoch_id)
        newest = posts.agg(F.max("batch_id")).first()[0] or -1
        C.advance(updates.sparkSession, cfg, epoch_id, scored.where("is_new AND prediction = 1"), newest, sender)
        scored.unpersist()
        rows.unpersist()
    return write


def score_available(lines: DataFrame, model, cfg: C.ClassifyConfig, terms: DataFrame, sender=None) -> None:
    """Score all feed lines that are there now, resuming from the checkpoint, and notify every batch."""
    classified = feed.classify_lines(lines, allow_arrays=False)
    run_available(feed.bad_lines(classified), f"{cfg.out}/quarantine-checkpoint", sink_path=f"{cfg.out}/quarantine")
    posts = feed.good_posts(classified, LINE, with_element=False).drop("label")
    C.start(lines.sparkSession, cfg)
    run_available(first_lines(posts), f"{cfg.out}/checkpoint", output_mode="update", foreach_batch=_score_writer(model, cfg, terms, sender), stateful=True)
    C.close_batches(lines.sparkSession, cfg, sender)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The last version of every scored post."""
    scores = spark.read.schema(SCORES_SCHEMA).parquet(f"{out}/scores")
    renewed = spark.read.schema("id string, epoch bigint").parquet(f"{out}/renewed").groupBy(F.col("id").alias("renewed_id")).agg(F.max("epoch").alias("last"))
    return (scores.join(renewed, F.col("id") == F.col("renewed_id"), "left").where(F.col("epoch") >= F.coalesce("last", F.lit(0)))
            .select("id", "source_file", "line_no", "probability", "prediction"))
