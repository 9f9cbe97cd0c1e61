"""Repeatable, partition-independent holdout split and folds.

A row's bucket is the integer value of the first eight hex digits of
``md5("<seed>:<key>")`` modulo 10000. Rows sharing a key always share a bucket,
so copies of a post never straddle the split, and the result does not depend
on how the data is partitioned (``randomSplit`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def bucket(key: Column | str, seed: int = 20) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def side(bucket_col: Column | str, train_fraction: float = 0.8) -> Column:
    b = F.col(bucket_col) if isinstance(bucket_col, str) else bucket_col
    return F.when(b < int(round(train_fraction * BUCKETS)), F.lit("train")).otherwise(F.lit("holdout"))


def fold(bucket_col: Column | str, k: int = 8) -> Column:
    b = F.col(bucket_col) if isinstance(bucket_col, str) else bucket_col
    return (b % k).cast("int")
