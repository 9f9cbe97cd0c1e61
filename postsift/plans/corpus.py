"""Jobs over the labelled corpus and the live posts: flattening, filters,
cleaning, tokens, the holdout split, folds and corpus checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators import posts as P
from postsift.plans import sqltext as S
from postsift.schemas import POST_COLUMNS
from postsift.session import read_table


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus as the post table, with ``bucket`` and ``split``."""
    return P.with_split(P.normalize_posts(read_table(spark, data_dir, "posts_labelled")))


def corpus_terms(df: DataFrame) -> DataFrame:
    """Add text/description terms and bigrams in lower-first cleaning."""
    return (df.withColumn("text_terms", T.terms("text", "lower_first"))
              .withColumn("description_terms", T.terms("user_description", "lower_first"))
              .withColumn("text_bigrams", T.ngrams("text_terms", 2))
              .withColumn("description_bigrams", T.ngrams("description_terms", 2)))


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten labelled posts into the eleven-column post table."""
    return P.normalize_posts(read_table(spark, data_dir, "posts_labelled"))


NORMALIZED_POSTS_SQL = f"SELECT {S.post_columns('coalesce(label, -1)')} FROM posts_labelled"


def normalize_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten live posts into the post table with label -1, keeping received_at."""
    live = read_table(spark, data_dir, "posts_live")
    flat = P.normalize_unlabelled(live, keep=["received_at"])
    return flat.select(*POST_COLUMNS, "received_at")


NORMALIZED_LIVE_POSTS_SQL = f"SELECT {S.post_columns('-1')}, received_at FROM posts_live"


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live post's hashtag entities, lower-cased, in order."""
    live = read_table(spark, data_dir, "posts_live")
    return live.select(F.col("id_str").alias("id"), T.lower_hashtags("entities").alias("hashtags"))


LIVE_HASHTAGS_SQL = f"SELECT id_str AS id, {S.hashtags()} AS hashtags FROM posts_live"


def extract_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live post's link entity URLs, as given."""
    live = read_table(spark, data_dir, "posts_live")
    return live.select(F.col("id_str").alias("id"), T.entity_urls("entities").alias("urls"))


LIVE_URLS_SQL = f"SELECT id_str AS id, {S.urls()} AS urls FROM posts_live"


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts written in English (lang = 'en' exactly)."""
    live = read_table(spark, data_dir, "posts_live")
    return P.filter_language(live).select(F.col("id_str").alias("id"), "received_at")


ENGLISH_LIVE_POSTS_SQL = "SELECT id_str AS id, received_at FROM posts_live WHERE lang = 'en'"


def clean_strip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and description cleaned noise-first; NULL stays NULL."""
    raw = read_table(spark, data_dir, "posts_labelled")
    return raw.select(F.col("id_str").alias("id"), T.clean_strip_first("text").alias("text_clean"),
                      T.clean_strip_first(F.col("user.description")).alias("description_clean"))


STRIP_FIRST_CLEANED_SQL = (f"SELECT id_str AS id, {S.clean_strip_first('text')} AS text_clean, "
                           f"{S.clean_strip_first('\"user\".description')} AS description_clean FROM posts_labelled")


def clean_lower_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and description lower-cased first, then cleaned; NULL becomes ''."""
    raw = read_table(spark, data_dir, "posts_labelled")
    return raw.select(F.col("id_str").alias("id"), T.clean_lower_first("text").alias("text_clean"),
                      T.clean_lower_first(F.col("user.description")).alias("description_clean"))


LOWER_FIRST_CLEANED_SQL = (f"SELECT id_str AS id, {S.clean_lower_first('text')} AS text_clean, "
                           f"{S.clean_lower_first('\"user\".description')} AS description_clean FROM posts_labelled")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of the lower-first cleaned text and description."""
    raw = read_table(spark, data_dir, "posts_labelled")
    return raw.select(F.col("id_str").alias("id"),
                      T.tokenize(T.clean_lower_first("text")).alias("text_tokens"),
                      T.tokenize(T.clean_lower_first(F.col("user.description"))).alias("description_tokens"))


TOKENS_SQL = (f"SELECT id_str AS id, {S.tokens(S.clean_lower_first('text'))} AS text_tokens, "
              f"{S.tokens(S.clean_lower_first('\"user\".description'))} AS description_tokens FROM posts_labelled")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words: the terms every recipe counts."""
    raw = read_table(spark, data_dir, "posts_labelled")
    return raw.select(F.col("id_str").alias("id"), T.terms("text").alias("text_terms"),
                      T.terms(F.col("user.description")).alias("description_terms"))


TERMS_SQL = (f"SELECT id_str AS id, {S.terms('text')} AS text_terms, "
             f"{S.terms('\"user\".description')} AS description_terms FROM posts_labelled")


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bigrams of the terms (a bigram may bridge a removed stop word)."""
    raw = read_table(spark, data_dir, "posts_labelled")
    # Bigrams read their terms several times, so the terms are a step of their own: each text is cleaned once.
    terms = raw.select(F.col("id_str").alias("id"), T.terms("text").alias("text_terms"),
                       T.terms(F.col("user.description")).alias("description_terms"))
    return terms.select("id", T.ngrams("text_terms", 2).alias("text_bigrams"),
                        T.ngrams("description_terms", 2).alias("description_bigrams"))


BIGRAMS_SQL = (f"WITH t AS MATERIALIZED (SELECT id_str AS id, {S.terms('text')} AS tt, "
               f"{S.terms('\"user\".description')} AS dt FROM posts_labelled) "
               f"SELECT id, {S.bigrams('tt')} AS text_bigrams, {S.bigrams('dt')} AS description_bigrams FROM t")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split keyed by post id."""
    return labelled_posts(spark, data_dir).select("id", "label", "bucket", "split")


SPLIT_SQL = (f"SELECT id_str AS id, coalesce(label, -1)::BIGINT AS label, {S.bucket('id_str')} AS bucket, "
             f"CASE WHEN {S.bucket('id_str')} < 8000 THEN 'train' ELSE 'holdout' END AS split FROM posts_labelled")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cross-validation fold of each training row: bucket modulo k."""
    train = P.training_rows(labelled_posts(spark, data_dir))
    return P.with_folds(train, k).select("id", "label", "fold")


FOLDS_SQL = (f"SELECT id_str AS id, label, ({S.bucket('id_str')} % 8)::INTEGER AS fold FROM posts_labelled "
             f"WHERE label IN (0, 1) AND {S.bucket('id_str')} < 8000")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label overall and on each side of the split."""
    df = labelled_posts(spark, data_dir)
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "holdout").cast("bigint").alias("holdout_rows"))


LABEL_BALANCE_SQL = f"""SELECT coalesce(label, -1)::BIGINT AS label, count(*) AS rows, count(DISTINCT id_str) AS distinct_ids,
  count(*) FILTER (WHERE {S.bucket('id_str')} < 8000) AS train_rows,
  count(*) FILTER (WHERE {S.bucket('id_str')} >= 8000) AS holdout_rows
FROM posts_labelled GROUP BY 1"""


def validate_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows training would skip or that contradict another row of the same id.

    The contradiction check is one aggregation per id (min and max non-NULL
    label), joined back on the id; no pairs of rows are formed.
    """
    raw = read_table(spark, data_dir, "posts_labelled")
    per_id = raw.groupBy("id_str").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    joined = raw.join(per_id, "id_str", "left")
    rules = [
        ("bad_label", F.col("label").isNotNull() & ~F.col("label").isin(0, 1)),
        ("conflicting_label", F.col("label").isNotNull() & (F.col("lo") != F.col("hi"))),
        ("empty_text", F.col("text").isNull() | (F.regexp_replace("text", r"\s+", "") == "")),
        ("missing_entities", F.col("entities").isNull()),
        ("missing_user", F.col("user").isNull()),
        ("no_label", F.col("label").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in rules]), lambda r: r.isNotNull())
    return (joined.select(F.col("id_str").alias("id"), reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


FLAGGED_POSTS_SQL = r"""WITH per_id AS (SELECT id_str, min(label) AS lo, max(label) AS hi FROM posts_labelled GROUP BY id_str),
flags AS (
  SELECT p.id_str AS id, list_filter([
    CASE WHEN label IS NOT NULL AND label NOT IN (0, 1) THEN 'bad_label' END,
    CASE WHEN label IS NOT NULL AND lo <> hi THEN 'conflicting_label' END,
    CASE WHEN text IS NULL OR regexp_replace(text, '[ \t\n\x0B\f\r]+', '', 'g') = '' THEN 'empty_text' END,
    CASE WHEN entities IS NULL THEN 'missing_entities' END,
    CASE WHEN "user" IS NULL THEN 'missing_user' END,
    CASE WHEN label IS NULL THEN 'no_label' END], lambda r: r IS NOT NULL) AS reasons
  FROM posts_labelled p JOIN per_id USING (id_str))
SELECT id, reasons FROM flags WHERE len(reasons) > 0"""
