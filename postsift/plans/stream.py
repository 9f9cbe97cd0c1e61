"""Jobs over the live post stream: tracking, deduplication, scoring, capping,
payloads, notification, and per-batch summaries.

``posts_live`` is read as a stream (a new Parquet file in the folder is a new
arrival). Each job runs its stream until the available input is processed,
checkpointing under the work folder, and returns its output table.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators import recipes as R
from postsift.operators.track import post_term_pairs, track_matches
from postsift.plans import sqltext as S
from postsift.plans.corpus import labelled_posts
from postsift.plans.ingest import feed_line_stream
from postsift.plans.models import LIVE_SCORES_CTE, THRESHOLD, naive_bayes_pipeline, with_classifier
from postsift.schemas import POST_COLUMNS
from postsift.session import new_run_dir, read_table
from postsift.sources.feed import stream_lines
from postsift.streaming import classify as C
from postsift.streaming.dedupe import best_deliveries, first_delivery_writer, read_first_deliveries, with_raw_counts
from postsift.streaming.feed_scores import read_scores, score_available
from postsift.streaming.notify import FileSender, payloads
from postsift.streaming.runner import run_available, table_stream


def live_post_stream(spark: SparkSession, data_dir: str, file_pattern: str = "posts_live.parquet") -> DataFrame:
    """Live posts as a stream: each new Parquet file of a table matching ``file_pattern`` in ``data_dir`` is an arrival.

    Point ``data_dir`` at a landing folder and use ``file_pattern="*.parquet"``
    to follow files as they land; files are taken in modification-time order.
    """
    return table_stream(spark, data_dir, file_pattern)


def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts matching any active tracked hashtag or keyword, with the matching term ids."""
    live = read_table(spark, data_dir, "posts_live")
    posts = P.normalize_unlabelled(live, keep=["received_at"])
    return track_matches(posts, read_table(spark, data_dir, "tracked_terms"), ["id", "received_at"])


_WS = r"[ \t\n\x0B\f\r]"

# Active terms, normalized, with a keyword regex usable by RE2 (no look-around: the text is padded).
TRACK_TERMS_CTE = rf"""terms AS (
  SELECT term_id, kind, lower(regexp_replace(regexp_replace(term, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS norm
  FROM tracked_terms WHERE active
), tags AS (SELECT term_id, regexp_replace(norm, '^#', '') AS tag FROM terms WHERE kind = 'hashtag'),
keywords AS (
  SELECT term_id, '[^\p{{L}}\p{{N}}]' || array_to_string(list_transform(string_split(norm, ' '),
         lambda w: '\Q' || w || '\E'), '{_WS}+') || '[^\p{{L}}\p{{N}}]' AS pattern FROM terms WHERE kind = 'keyword'
)"""

# Matching (rid, term_id) pairs of a ``live`` CTE holding rid, text and lower-cased hashtags.
MATCHES_CTE = """matches AS (
  SELECT rid, term_id FROM live, tags WHERE list_contains(live.hashtags, tags.tag)
  UNION SELECT rid, term_id FROM live, keywords WHERE regexp_matches(' ' || lower(text) || ' ', pattern)
)"""

TRACK_CTE = f"""{TRACK_TERMS_CTE},
live AS (SELECT row_number() OVER () AS rid, id_str AS id, received_at, text, {S.hashtags()} AS hashtags FROM posts_live),
{MATCHES_CTE}"""

TRACKED_POSTS_SQL = f"""WITH {TRACK_CTE}
SELECT l.id, l.received_at, list_sort(list(DISTINCT m.term_id)) AS term_ids
FROM live l JOIN matches m USING (rid) GROUP BY l.rid, l.id, l.received_at"""


def tracked_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked term and 60-second batch: matching rows and distinct ids, over the stream."""
    out = new_run_dir(spark, "term-counts")
    terms = read_table(spark, data_dir, "tracked_terms")

    def write(batch: DataFrame, epoch_id: int) -> None:
        posts = P.normalize_unlabelled(batch, keep=["received_at"]).withColumn(
            "batch_id", P.minute_batch("received_at"))
        pairs = post_term_pairs(posts, terms, ["batch_id", "id"])
        per_id = pairs.groupBy("term_id", "batch_id", "id").agg(F.count(F.lit(1)).alias("rows"))
        (per_id.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out}/matches"))

    run_available(live_post_stream(spark, data_dir), f"{out}/checkpoint", foreach_batch=write)
    schema = "term_id bigint, batch_id bigint, id string, rows bigint, epoch bigint"
    matches = spark.read.schema(schema).parquet(f"{out}/matches")
    return matches.groupBy("term_id", "batch_id").agg(
        F.sum("rows").cast("bigint").alias("posts"), F.count_distinct("id").alias("distinct_ids"))


TERM_COUNTS_SQL = f"""WITH {TRACK_CTE}
SELECT m.term_id, floor(epoch_us(l.received_at) / 60000000)::BIGINT AS batch_id, count(*) AS posts,
  count(DISTINCT l.id) AS distinct_ids
FROM live l JOIN matches m USING (rid) GROUP BY 1, 2"""


def dedupe_stream_posts(spark: SparkSession, data_dir: str, retention: str | None = None) -> DataFrame:
    """First delivery of each live post over the whole stream."""
    raw = with_raw_counts(live_post_stream(spark, data_dir))
    posts = P.normalize_unlabelled(raw, keep=["created_at", "received_at", "raw_favorite_count",
                                              "raw_retweet_count"])
    out = new_run_dir(spark, "dedupe")
    run_available(best_deliveries(posts, retention), f"{out}/checkpoint", output_mode="update",
                  foreach_batch=first_delivery_writer(out), stateful=True)
    return read_first_deliveries(spark, out)


def saved_naive_bayes(spark: SparkSession, data_dir: str, out: str) -> PipelineModel:
    """Train on the labelled corpus, save, and load the saved copy as the scoring job does."""
    path = f"{out}/model"
    naive_bayes_pipeline(spark, data_dir).write().overwrite().save(path)
    return PipelineModel.load(path)


def run_classifier(spark: SparkSession, data_dir: str, english_only: bool, tracked_only: bool,
                   name: str, out: str | None = None, model_path: str | None = None) -> str:
    """Run the scoring stream over posts_live; returns its output folder.

    Posts are scored by the pipeline saved at ``model_path``, at its own threshold;
    without one, naive Bayes is trained on the labelled corpus. Passing an
    existing ``out`` resumes from its checkpoint and reuses the model trained there.
    """
    fresh = out is None
    out = out or new_run_dir(spark, name)
    if fresh and not model_path:
        model = saved_naive_bayes(spark, data_dir, out)
    else:
        model = PipelineModel.load(model_path or f"{out}/model")
    # A table's files are in no order of time, so every batch stays open until all of them are read.
    cfg = C.ClassifyConfig(out=out, threshold=M.threshold_of(model), cap=20, english_only=english_only,
                           tracked_only=tracked_only, grace_batches=math.inf)
    terms = read_table(spark, data_dir, "tracked_terms") if tracked_only else None
    C.classify_available(live_post_stream(spark, data_dir), model, cfg, terms, FileSender(f"{out}/messages"))
    return out


def classify_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Whole scoring job: English, tracked, on-topic posts, 20 per batch, notified.

    ``model_path`` names a saved pipeline, such as one from the training jobs.
    """
    out = run_classifier(spark, data_dir, True, True, "classify", model_path=model_path)
    return C.read_outbox(spark, out).select("batch_id", "id", "probability")


def text_ngram_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Logistic regression on the counts of words and bigrams of text and description."""
    training = P.training_rows(labelled_posts(spark, data_dir))
    features = R.feature_pipeline(R.ngram_text_only_recipe()).fit(training)
    return with_classifier(features, training, M.logistic(0.4, 0.0, THRESHOLD))


def classify_feed_stream(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score arriving JSON lines: each English tracked post once, by its first line; on-topic ones are notified.

    ``model_path`` names any pipeline saved by a training job, which brings its threshold. Without one, a model is
    trained and saved first. Running again with the same ``out`` scores only what has arrived since.
    """
    trained = f"{out or new_run_dir(spark, 'classify-feed')}/model"
    if not model_path and not out:
        text_ngram_model(spark, data_dir).write().save(trained)
    out = trained.removesuffix("/model")
    model = PipelineModel.load(model_path or trained)
    cfg = C.ClassifyConfig(out=out, threshold=M.threshold_of(model), grace_batches=math.inf)
    score_available(stream_lines(feed_line_stream(spark, data_dir)), model, cfg, read_table(spark, data_dir, "tracked_terms"), FileSender(f"{out}/messages"))
    return read_scores(spark, out)


def cap_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most probable predicted-on-topic posts of each 60-second batch (no other filter)."""
    out = run_classifier(spark, data_dir, False, False, "cap")
    return C.read_outbox(spark, out).select("batch_id", "id", "probability", "position")


def notification_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON message body of each batch's capped ids."""
    out = run_classifier(spark, data_dir, False, False, "payload")
    return payloads(C.read_outbox(spark, out))


def notify_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox after delivering every batch's message once."""
    out = run_classifier(spark, data_dir, False, False, "notify")
    return C.read_outbox(spark, out).select("batch_id", "id", "probability", "payload")


def stream_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: received, English, tracked, positive and notified counts."""
    out = run_classifier(spark, data_dir, True, True, "summary")
    return C.read_summary(spark, out)


_BATCH_SQL = "floor(epoch_us(received_at) / 60000000)::BIGINT"


def _capped_sql(filters: str) -> str:
    return f"""WITH {LIVE_SCORES_CTE}, {TRACK_TERMS_CTE}, {MATCHES_CTE},
pos AS (SELECT {_BATCH_SQL} AS batch_id, id, log_odds, probability FROM live_scores s
        WHERE probability > 0.67 {filters}),
best AS (SELECT batch_id, id, max(log_odds) AS log_odds, arg_max(probability, log_odds) AS probability
         FROM pos GROUP BY batch_id, id),
capped AS (SELECT batch_id, id, probability, position::INTEGER AS position FROM
           (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY log_odds DESC, id) AS position FROM best)
           WHERE position <= 20),
payloads AS (SELECT batch_id, count(*) AS n_ids,
             '[' || string_agg('{{"Id":"' || id || '"}}', ',' ORDER BY id) || ']' AS payload FROM capped GROUP BY batch_id)"""


_TRACKED_ENGLISH = "AND s.lang = 'en' AND s.rid IN (SELECT rid FROM matches)"

CAPPED_SQL = _capped_sql("") + " SELECT batch_id, id, probability, position FROM capped"
PAYLOADS_SQL = _capped_sql("") + " SELECT batch_id, n_ids, payload FROM payloads"
OUTBOX_SQL = _capped_sql("") + " SELECT c.batch_id, c.id, c.probability, p.payload FROM capped c JOIN payloads p USING (batch_id)"
CLASSIFIED_OUTBOX_SQL = _capped_sql(_TRACKED_ENGLISH) + " SELECT batch_id, id, probability FROM capped"

STREAM_SUMMARY_SQL = f"""WITH {LIVE_SCORES_CTE}, {TRACK_TERMS_CTE}, {MATCHES_CTE},
flags AS (SELECT {_BATCH_SQL} AS batch_id, id, coalesce(lang = 'en', false) AS english,
            coalesce(lang = 'en', false) AND rid IN (SELECT rid FROM matches) AS tracked, probability FROM live_scores)
SELECT batch_id, count(*) AS received, count(*) FILTER (WHERE english) AS english,
  count(*) FILTER (WHERE tracked) AS tracked, count(*) FILTER (WHERE tracked AND probability > 0.67) AS positive,
  least(20, count(DISTINCT id) FILTER (WHERE tracked AND probability > 0.67)) AS notified
FROM flags GROUP BY batch_id"""


def stream_latency_report(spark: SparkSession, data_dir: str, late_seconds: int = 60) -> DataFrame:
    """Per 60-second batch, how late posts arrive (received_at minus created_at).

    Median and 95th percentile come from mergeable quantile sketches, so the
    report needs one pass and no per-batch sort; it sizes watermarks and the
    state retention of the stream jobs.
    """
    live = read_table(spark, data_dir, "posts_live")
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    rows = live.select(P.minute_batch("received_at").alias("batch_id"), lag.alias("lag"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("lag", 0.5, 10000).alias("median_lag_s"),
        F.percentile_approx("lag", 0.95, 10000).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_seconds).alias("late_posts"))
