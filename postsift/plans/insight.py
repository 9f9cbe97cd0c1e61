"""Jobs that explain what the scorer decides, watch its input, and suggest terms to track.

All of them score live posts with naive Bayes as the stream does: English posts,
on topic above the usual threshold. What they broadcast is the model's vocabulary
and the tracked terms; posts are counted where they are and shuffled as
``(key, id)`` pairs only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators.track import normalized, post_term_pairs, track_matches
from postsift.plans.corpus import labelled_posts
from postsift.plans.models import LIVE_SCORES_CTE, THRESHOLD, live_posts, nb_log_odds_sql, text_vocabulary, train_naive_bayes_model
from postsift.plans.stream import MATCHES_CTE, TRACK_TERMS_CTE
from postsift.session import read_table


def _scored_english(model: PipelineModel, posts: DataFrame, keep: list[str]) -> DataFrame:
    return M.score(model, P.filter_language(posts), THRESHOLD, keep).withColumn("on_topic", F.col("probability") > THRESHOLD)


def _model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return train_naive_bayes_model(P.training_rows(labelled_posts(spark, data_dir)))


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every on-topic match, how much each of its words speaks for the topic; the row without a term is the prior.

    A match's contributions add up to its log-odds.
    """
    model = _model(spark, data_dir)
    by_class = {(label, term): weight for label, term, weight in M.naive_bayes_weights(model, text_vocabulary(model))}
    differences = [(term, by_class[1, term] - weight) for (label, term), weight in by_class.items() if label == 0]
    weights = spark.createDataFrame(differences, "known_term string, weight double")
    matches = track_matches(_scored_english(model, live_posts(spark, data_dir), ["id", "received_at", "text", "hashtags"]).where("on_topic"),
                            read_table(spark, data_dir, "tracked_terms"), ["id", "received_at", "text"])
    order = F.struct("received_at", F.col("text").isNull(), "text")
    first = matches.groupBy("id").agg(F.min_by(F.struct("text"), order)["text"].alias("text"))
    # The prior is looked up like a word, so each match is read once.
    spoken = first.select("id", F.explode(F.concat(F.array(F.lit(None).cast("string")), T.terms("text"))).alias("term"))
    counted = spoken.groupBy("id", "term").agg(F.count("*").alias("n"))
    return (counted.join(F.broadcast(weights), F.col("term").eqNullSafe(F.col("known_term")))
            .select("id", "term", F.when(F.col("term").isNotNull(), F.col("n")).alias("occurrences"), (F.col("n") * F.col("weight")).alias("contribution")))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, how far the words of the live stream are from those the model learned; the row without an hour is the holdout.

    ``distance`` compares the whole mix of words: 0 for the same, 1 for nothing in common. A word that only the
    training posts have counts through the rest of their shares, so no hour is paired with the whole vocabulary.
    """
    posts = labelled_posts(spark, data_dir)
    training = P.training_rows(posts)
    model = train_naive_bayes_model(training)
    hour = F.date_trunc("hour", "received_at")
    live = _scored_english(model, live_posts(spark, data_dir), ["received_at", "text"]).select(hour.alias("hour"), "text", "on_topic")
    holdout = _scored_english(model, P.holdout_rows(posts), ["text"]).select(F.lit(None).cast("timestamp").alias("hour"), "text", "on_topic")
    rows = live.unionByName(holdout)

    counts = rows.groupBy("hour").agg(F.count("*").alias("posts"), F.count_if("on_topic").alias("on_topic"))
    always = spark.createDataFrame([(None, 0, 0)], "hour timestamp, posts bigint, on_topic bigint")
    counts = counts.unionByName(always).groupBy("hour").agg(F.sum("posts").alias("posts"), F.sum("on_topic").alias("on_topic"))

    learned = training.select(F.explode(T.terms("text")).alias("learned_term")).groupBy("learned_term").agg(F.count("*").alias("learned"))
    total = learned.agg(F.sum("learned")).first()[0]
    learned = learned.select("learned_term", (F.col("learned") / F.lit(total or 1)).alias("learned_share"))
    known = spark.createDataFrame([(term,) for term in text_vocabulary(model)], "known_term string")
    spoken = rows.select("hour", F.explode(T.terms("text")).alias("term")).groupBy("hour", "term").agg(F.count("*").alias("n"))
    totals = spoken.groupBy(F.col("hour").alias("total_hour")).agg(F.sum("n").alias("terms"))
    compared = (spoken.join(F.broadcast(known), F.col("term") == F.col("known_term"), "left")
                .join(learned, F.col("term") == F.col("learned_term"), "left")
                .join(F.broadcast(totals), F.col("hour").eqNullSafe(F.col("total_hour"))))
    share, learned_share = F.col("n") / F.col("terms"), F.coalesce("learned_share", F.lit(0.0))
    words = compared.groupBy(F.col("hour").alias("word_hour")).agg(
        F.sum("n").alias("terms"), F.sum(F.when(F.col("known_term").isNull(), F.col("n")).otherwise(0)).alias("unknown_terms"),
        (F.sum(F.abs(share - learned_share)) - F.sum(learned_share)).alias("apart"))
    zero = F.lit(0).cast("bigint")
    return (counts.join(words, F.col("hour").eqNullSafe(F.col("word_hour")), "left")
            .select("hour", "posts", F.coalesce("terms", zero).alias("terms"), F.coalesce("unknown_terms", zero).alias("unknown_terms"),
                    F.try_divide("unknown_terms", "terms").alias("unknown_share"),
                    F.when(F.lit(bool(total)), (1 + F.col("apart")) / 2).alias("distance"),
                    "on_topic", F.try_divide("on_topic", "posts").alias("on_topic_share")))


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untracked hashtags of on-topic live posts, and how many posts tracking each would add."""
    live, terms = live_posts(spark, data_dir), read_table(spark, data_dir, "tracked_terms")
    tracked_tags = [normalized(row.term).removeprefix("#") for row in terms.where("active AND kind = 'hashtag'").select("term").collect()]
    caught = track_matches(live, terms, ["id"]).select(F.col("id").alias("caught_id")).distinct()
    tagged = (_scored_english(_model(spark, data_dir), live, ["id", "hashtags"])
              .select("id", "on_topic", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
              .where((F.col("hashtag") != "") & ~F.col("hashtag").isin(tracked_tags)))
    posts = tagged.groupBy("hashtag", "id").agg(F.max("on_topic").alias("on_topic")).join(caught, F.col("id") == F.col("caught_id"), "left")
    found = posts.groupBy("hashtag").agg(F.count("*").alias("posts"), F.count_if("on_topic").alias("on_topic"),
                                         F.count_if(F.col("on_topic") & F.col("caught_id").isNull()).alias("added"))
    return found.where("on_topic > 0").select("hashtag", "posts", "on_topic", (F.col("on_topic") / F.col("posts")).alias("share"), "added")


def tracked_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked term: the posts it catches, those on topic, and those that no other active term would catch."""
    terms = read_table(spark, data_dir, "tracked_terms")
    scored = _scored_english(_model(spark, data_dir), live_posts(spark, data_dir), ["id", "text", "hashtags"])
    caught = post_term_pairs(scored, terms, ["id", "on_topic"], active_only=False)
    pairs = (caught.groupBy("term_id", "id").agg(F.max("on_topic").alias("on_topic"))
             .join(F.broadcast(terms.select("term_id", "active")), "term_id"))
    active_here = (F.col("on_topic") & F.col("active")).cast("int")
    others = F.sum(active_here).over(Window.partitionBy("id")) - active_here
    found = pairs.withColumn("others", others).groupBy(F.col("term_id").alias("found_id")).agg(
        F.count("*").alias("posts"), F.count_if("on_topic").alias("on_topic"), F.count_if(F.col("on_topic") & (F.col("others") == 0)).alias("only_here"))
    zero = F.lit(0).cast("bigint")
    return (terms.join(found, F.col("term_id") == F.col("found_id"), "left")
            .select("term_id", "active", F.coalesce("posts", zero).alias("posts"), F.coalesce("on_topic", zero).alias("on_topic"),
                    (F.col("on_topic") / F.col("posts")).alias("share"), F.coalesce("only_here", zero).alias("only_here")))


_SCORED_CTE = f"{LIVE_SCORES_CTE}, {TRACK_TERMS_CTE}, {MATCHES_CTE}"

MATCH_CONTRIBUTIONS_SQL = f"""WITH {_SCORED_CTE},
hits AS (SELECT l.id, l.text_terms, row_number() OVER (PARTITION BY l.id ORDER BY l.received_at, l.text NULLS LAST) AS place
         FROM live l JOIN live_scores s USING (rid)
         WHERE l.lang = 'en' AND s.probability > 0.67 AND rid IN (SELECT rid FROM matches)),
spoken AS (SELECT id, unnest(text_terms) AS term FROM hits WHERE place = 1)
SELECT id, term, count(*) AS occurrences, count(*) * d AS contribution FROM spoken JOIN w_diff USING (term) GROUP BY id, term, d
UNION ALL SELECT id, NULL, NULL, (SELECT d FROM prior_diff) FROM hits WHERE place = 1"""

DRIFT_SQL = f"""WITH {LIVE_SCORES_CTE},
hold AS (SELECT * FROM posts WHERE split = 'holdout' AND label IN (0, 1)),
scored AS (SELECT date_trunc('hour', l.received_at) AS hour, l.text_terms, s.probability FROM live l JOIN live_scores s USING (rid) WHERE l.lang = 'en'
           UNION ALL SELECT NULL, h.text_terms, 1.0 / (1.0 + exp(-s.log_odds)) FROM hold h JOIN {nb_log_odds_sql("hold", "text_terms")} s USING (rid)
           WHERE h.lang = 'en'),
hours AS (SELECT hour, count(*) AS posts, count(*) FILTER (WHERE probability > 0.67) AS on_topic FROM scored GROUP BY hour
          UNION ALL SELECT NULL, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM scored WHERE hour IS NULL)),
learned AS (SELECT term, count(*) / sum(count(*)) OVER () AS share FROM (SELECT unnest(text_terms) AS term FROM train) GROUP BY term),
spoken AS (SELECT hour, term, count(*) AS n FROM (SELECT hour, unnest(text_terms) AS term FROM scored) GROUP BY hour, term),
totals AS (SELECT h.*, coalesce((SELECT sum(n) FROM spoken s WHERE s.hour IS NOT DISTINCT FROM h.hour), 0)::BIGINT AS terms,
             coalesce((SELECT sum(n) FROM spoken s WHERE s.hour IS NOT DISTINCT FROM h.hour AND s.term NOT IN (SELECT term FROM vocab)), 0)::BIGINT AS unknown_terms
           FROM hours h),
apart AS (SELECT t.hour, sum(abs(coalesce(s.n, 0) / t.terms - coalesce(l.share, 0))) / 2 AS distance
          FROM totals t CROSS JOIN (SELECT term FROM learned UNION SELECT term FROM spoken) a
          LEFT JOIN spoken s ON s.term = a.term AND s.hour IS NOT DISTINCT FROM t.hour LEFT JOIN learned l ON l.term = a.term
          WHERE t.terms > 0 GROUP BY t.hour)
SELECT t.hour, t.posts, t.terms, t.unknown_terms, CASE WHEN terms > 0 THEN unknown_terms / terms END AS unknown_share,
  a.distance, t.on_topic, CASE WHEN posts > 0 THEN t.on_topic / posts END AS on_topic_share
FROM totals t LEFT JOIN apart a ON a.hour IS NOT DISTINCT FROM t.hour"""

HASHTAG_SUGGESTIONS_SQL = f"""WITH {_SCORED_CTE},
tagged AS (SELECT DISTINCT l.id, s.probability > 0.67 AS on_topic, unnest(l.hashtags) AS hashtag FROM live l JOIN live_scores s USING (rid)
           WHERE l.lang = 'en'),
caught AS (SELECT DISTINCT l.id FROM live l JOIN matches USING (rid))
SELECT hashtag, count(DISTINCT id) AS posts, count(DISTINCT id) FILTER (WHERE on_topic) AS on_topic,
  count(DISTINCT id) FILTER (WHERE on_topic) / count(DISTINCT id) AS share,
  count(DISTINCT id) FILTER (WHERE on_topic AND id NOT IN (SELECT id FROM caught)) AS added
FROM tagged WHERE hashtag <> '' AND hashtag NOT IN (SELECT tag FROM tags) GROUP BY hashtag HAVING count(*) FILTER (WHERE on_topic) > 0"""

TERM_YIELD_SQL = f"""WITH {_SCORED_CTE.replace("FROM tracked_terms WHERE active", "FROM tracked_terms")},
pairs AS (SELECT m.term_id, l.id, bool_or(s.probability > 0.67) AS on_topic FROM matches m JOIN live l USING (rid) JOIN live_scores s USING (rid)
          WHERE l.lang = 'en' GROUP BY m.term_id, l.id),
active AS (SELECT p.* FROM pairs p JOIN tracked_terms t USING (term_id) WHERE t.active AND p.on_topic),
alone AS (SELECT p.term_id, count(*) AS n FROM pairs p WHERE p.on_topic
          AND NOT EXISTS (SELECT 1 FROM active a WHERE a.id = p.id AND a.term_id <> p.term_id) GROUP BY p.term_id)
SELECT t.term_id, t.active, count(p.id) AS posts, count(*) FILTER (WHERE p.on_topic) AS on_topic,
  CASE WHEN count(p.id) > 0 THEN count(*) FILTER (WHERE p.on_topic) / count(p.id) END AS share, coalesce(any_value(a.n), 0) AS only_here
FROM tracked_terms t LEFT JOIN pairs p USING (term_id) LEFT JOIN alone a USING (term_id) GROUP BY t.term_id, t.active"""
