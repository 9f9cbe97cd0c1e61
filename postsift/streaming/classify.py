"""Score a post stream, keep the most probable on-topic posts per batch, notify.

Batches are 60-second intervals of ``received_at`` (``batch_id`` = whole
minutes since the epoch), so results do not depend on how the stream happens
to be cut into micro-batches. For each micro-batch (``epoch``):

1. set rows without an id or arrival time aside in ``quarantine``; flatten the
   others, optionally keep English ones and ones matching a tracked term, score
   them with the saved pipeline, and write the scored rows to ``scored``;
2. add the positives (probability > threshold) to the batches still open: one
   row per (batch, id) with its highest log-odds, the ``cap`` best per batch
   (ties by id). Top lists merge exactly, so ``open`` holds a few rows a minute
   and no micro-batch reads more than those;
3. close every batch that the stream has left behind by ``grace_batches``: write
   its outbox rows and send its one message.

A run over the available input ends by closing the last batches too. A post that
arrives for a closed batch stays in ``scored`` and is not notified: its batch has
been sent. Raise ``grace_batches`` where exporters deliver out of order;
with ``math.inf``, batches close only at the end of a run.

All tables are partitioned by ``epoch``: a replayed micro-batch rewrites exactly
its own partitions from those of the one before, and never adds a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators.track import track_matches
from postsift.schemas import POST_COLUMNS
from postsift.session import balanced
from postsift.streaming.notify import deliver, payloads
from postsift.streaming.runner import run_available


@dataclass
class ClassifyConfig:
    out: str
    threshold: float = 0.67
    cap: int = 20
    english_only: bool = True
    tracked_only: bool = True
    langs: tuple[str, ...] = ("en",)
    batch_seconds: int = 60
    grace_batches: float = 1


def top_per_batch(positives: DataFrame, cap: int) -> DataFrame:
    """At most ``cap`` rows per batch: distinct ids by log-odds descending, ties by id."""
    # Scalar aggregates keep the reduction on the hash-aggregate path with map-side combining.
    best = positives.groupBy("batch_id", "id").agg(
        F.max("log_odds").alias("log_odds"), F.max_by("probability", "log_odds").alias("probability"))
    w = Window.partitionBy("batch_id").orderBy(F.desc("log_odds"), F.asc("id"))
    ranked = best.withColumn("position", F.row_number().over(w)).where(F.col("position") <= cap)
    return ranked.select("batch_id", "id", "probability", "log_odds", F.col("position").cast("int").alias("position"))


def flagged_posts(raw: DataFrame, cfg: ClassifyConfig) -> DataFrame:
    posts = P.normalize_unlabelled(raw, keep=["received_at"]).select(*POST_COLUMNS, "received_at")
    stage = posts.withColumn("batch_id", P.minute_batch("received_at", cfg.batch_seconds))
    return stage.withColumn("is_english", F.coalesce(F.col("lang").isin(list(cfg.langs)), F.lit(False)))


def scored_rows(stage: DataFrame, model: PipelineModel, cfg: ClassifyConfig, terms: DataFrame | None) -> DataFrame:
    if cfg.english_only:
        stage = stage.where("is_english")
    if cfg.tracked_only and terms is not None:
        stage = track_matches(stage, terms, stage.columns)
    keep = ["batch_id", "id", "received_at", "lang"] + (["term_ids"] if "term_ids" in stage.columns else [])
    return M.score(model, stage, cfg.threshold, keep)


# Given when reading, so that a stream in which nothing matched yet reads as an empty table.
COUNTS_SCHEMA = "batch_id bigint, received bigint, english bigint, tracked bigint, positive bigint, epoch bigint"
OPEN_SCHEMA = "batch_id bigint, id string, probability double, log_odds double, epoch bigint"
OUTBOX_SCHEMA = "batch_id bigint, id string, probability double, log_odds double, position int, payload string, epoch bigint, last int"
PROGRESS_SCHEMA = "closed bigint, latest bigint, epoch bigint"


def _write(df: DataFrame, path: str, epoch: int, **parts: int) -> None:
    """Write the partition of one micro-batch, in place of what a failed attempt may have left."""
    keys = {"epoch": F.lit(int(epoch)).cast("bigint")} | {name: F.lit(value) for name, value in parts.items()}
    (df.withColumns(keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def _write_progress(spark, cfg: ClassifyConfig, epoch: int, closed: int, latest: int) -> None:
    _write(spark.createDataFrame([(closed, latest)], "closed bigint, latest bigint"), f"{cfg.out}/progress", epoch)


def start(spark, cfg: ClassifyConfig) -> None:
    """Make the progress table, so that it can be read before the first micro-batch."""
    _write_progress(spark, cfg, -1, -1, -1)


def _progress(spark, cfg: ClassifyConfig):
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{cfg.out}/progress")


def _open_rows(spark, cfg: ClassifyConfig, epoch: int, closed: int) -> DataFrame:
    """Candidates of the batches that were open after a micro-batch."""
    rows = spark.read.schema(OPEN_SCHEMA).parquet(f"{cfg.out}/open")
    return rows.where((F.col("epoch") == epoch) & (F.col("batch_id") > closed)).drop("epoch")


def _close(rows: DataFrame, cfg: ClassifyConfig, sender, epoch: int, last: int) -> None:
    """Write the outbox rows of finished batches and send one message for each."""
    messages = payloads(rows)
    outbox = rows.join(messages.select("batch_id", "payload"), "batch_id")
    _write(outbox.select("batch_id", "id", "probability", "log_odds", "position", "payload"), f"{cfg.out}/outbox", epoch, last=last)
    if sender is not None:
        deliver(messages.withColumns({"epoch": F.lit(int(epoch)), "last": F.lit(last)}), sender)


def advance(spark, cfg: ClassifyConfig, epoch: int, positives: DataFrame, newest: int, sender=None) -> None:
    """Steps 2 and 3: add ``batch_id, id, probability, log_odds`` to the open batches and close those left behind.

    ``newest`` is the last batch that the micro-batch has posts of, on topic or not.
    """
    closed, latest = -1, -1
    if epoch > 0:
        before = _progress(spark, cfg).where(F.col("epoch") == epoch - 1).first()
        closed, latest = before.closed, before.latest
    latest = max(latest, newest)
    rows = positives.where(F.col("batch_id") > closed).select("batch_id", "id", "probability", "log_odds")
    if epoch > 0:
        rows = rows.unionByName(_open_rows(spark, cfg, epoch - 1, closed))
    best = top_per_batch(rows, cfg.cap).persist()
    closed = max(closed, latest - 1 - cfg.grace_batches)
    _write(best.where(F.col("batch_id") > closed).drop("position"), f"{cfg.out}/open", epoch)
    _close(best.where(F.col("batch_id") <= closed), cfg, sender, epoch, 0)
    _write_progress(spark, cfg, epoch, closed, latest)
    best.unpersist()


def batch_writer(model: PipelineModel, cfg: ClassifyConfig, terms: DataFrame | None, sender=None):
    """foreachBatch function implementing steps 1 to 3 for one micro-batch."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        usable = F.coalesce(F.col("id_str") != "", F.lit(False)) & F.col("received_at").isNotNull()
        _write(batch.where(~usable), f"{cfg.out}/quarantine", epoch_id)
        flagged = flagged_posts(balanced(batch.where(usable)), cfg).persist()
        scored = scored_rows(flagged, model, cfg, terms).persist()
        _write(scored, f"{cfg.out}/scored", epoch_id)
        counts = batch_counts(flagged, scored, cfg).persist()
        _write(counts, f"{cfg.out}/counts", epoch_id)
        newest = counts.agg(F.max("batch_id")).first()[0] or -1
        advance(spark, cfg, epoch_id, scored.where(F.col("probability") > F.lit(cfg.threshold)), newest, sender)
        for held in (counts, scored, flagged):
            held.unpersist()
    return process


def close_batches(spark, cfg: ClassifyConfig, sender=None) -> None:
    """Close the batches that are still open when no more posts are expected for them; a repeated call sends nothing."""
    state = _progress(spark, cfg).agg(F.max_by(F.struct("epoch", "closed", "latest"), "epoch").alias("last")).first().last
    if state.closed < state.latest:
        rows = top_per_batch(_open_rows(spark, cfg, state.epoch, state.closed), cfg.cap).persist()
        _close(rows, cfg, sender, state.epoch, 1)
        _write_progress(spark, cfg, state.epoch, state.latest, state.latest)
        rows.unpersist()


def classify_available(stream: DataFrame, model: PipelineModel, cfg: ClassifyConfig, terms: DataFrame | None, sender=None) -> None:
    """Score all input that is there now, resuming from the checkpoint, and close every batch."""
    spark = stream.sparkSession
    start(spark, cfg)
    run_available(stream, f"{cfg.out}/checkpoint", foreach_batch=batch_writer(model, cfg, terms, sender))
    close_batches(spark, cfg, sender)


def batch_counts(flagged: DataFrame, scored: DataFrame, cfg: ClassifyConfig) -> DataFrame:
    """Rows per batch: received, English, kept after tracking, and positive."""
    zero = F.lit(0).cast("bigint")
    received = flagged.select("batch_id", F.lit(1).cast("bigint").alias("received"),
                              F.col("is_english").cast("bigint").alias("english"),
                              zero.alias("tracked"), zero.alias("positive"))
    kept = scored.select("batch_id", zero.alias("received"), zero.alias("english"),
                         F.lit(1).cast("bigint").alias("tracked"),
                         (F.col("probability") > F.lit(cfg.threshold)).cast("bigint").alias("positive"))
    return received.unionByName(kept).groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("received", "english", "tracked", "positive")])


def read_summary(spark, out: str) -> DataFrame:
    """Per batch: rows received, English, tracked, positive, and ids notified."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts").groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("received", "english", "tracked", "positive")])
    notified = read_outbox(spark, out).groupBy("batch_id").agg(F.count(F.lit(1)).alias("notified"))
    return (counts.join(notified, "batch_id", "left")
            .select("batch_id", "received", "english", "tracked", "positive",
                    F.coalesce("notified", F.lit(0)).cast("bigint").alias("notified")))


def read_outbox(spark, out: str) -> DataFrame:
    """The notified posts of every closed batch. A batch interrupted while closing counts as it was closed in the end."""
    versions = spark.read.schema(OUTBOX_SCHEMA).parquet(f"{out}/outbox").withColumn("version", F.struct("epoch", "last"))
    latest = Window.partitionBy("batch_id")
    return (versions.withColumn("latest", F.max("version").over(latest)).where(F.col("version") == F.col("latest"))
            .select("batch_id", "id", "probability", "log_odds", "position", "payload"))
