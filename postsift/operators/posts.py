"""Flatten raw posts into the post table, and the row-level post filters.

The post table has the eleven columns of ``postsift.schemas.POST_COLUMNS``.
Missing counts become 0, missing arrays ``[]``, a missing label -1, so a NULL
in the feed never turns an unlabelled post into a negative example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import split as split_fn
from postsift.functions.text import entity_urls, lower_hashtags
from postsift.schemas import UNLABELLED


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def post_columns(label: Column) -> list[Column]:
    user = F.col("user")
    return [
        F.col("id_str").alias("id"),
        F.col("text"),
        _zero(F.col("favorite_count")).alias("favorite_count"),
        lower_hashtags("entities").alias("hashtags"),
        entity_urls("entities").alias("urls"),
        _zero(F.col("retweet_count")).alias("retweet_count"),
        _zero(user.getField("followers_count")).alias("user_followers"),
        _zero(user.getField("friends_count")).alias("user_friends_count"),
        user.getField("description").alias("user_description"),
        label.cast("bigint").alias("label"),
        F.col("lang"),
    ]


def normalize_posts(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Labelled raw posts to the post table; ``keep`` carries extra columns first."""
    label = F.coalesce(F.col("label"), F.lit(UNLABELLED))
    return raw.select(*[F.col(k) for k in keep or []], *post_columns(label))


def normalize_unlabelled(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Live raw posts to the post table with label -1; ``keep`` columns are carried."""
    return raw.select(*[F.col(k) for k in keep or []], *post_columns(F.lit(UNLABELLED)))


def filter_language(df: DataFrame, langs: tuple[str, ...] = ("en",), column: str = "lang") -> DataFrame:
    """Keep rows whose language is listed; NULL never matches."""
    return df.where(F.col(column).isin(list(langs)))


def with_split(df: DataFrame, key: str = "id", seed: int = 20, train_fraction: float = 0.8) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'holdout')."""
    return (df.withColumn("bucket", split_fn.bucket(key, seed))
              .withColumn("split", split_fn.side("bucket", train_fraction)))


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows a model may learn from or be evaluated on: label 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def training_rows(df: DataFrame, label: str = "label") -> DataFrame:
    return labelled(df.where(F.col("split") == "train"), label)


def holdout_rows(df: DataFrame, label: str = "label") -> DataFrame:
    return labelled(df.where(F.col("split") == "holdout"), label)


def with_folds(df: DataFrame, k: int = 8) -> DataFrame:
    return df.withColumn("fold", split_fn.fold("bucket", k))


def minute_batch(ts: Column | str, seconds: int = 60) -> Column:
    """Batch number of a timestamp: whole ``seconds`` intervals since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("bigint")
