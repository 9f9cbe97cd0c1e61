"""Naive Bayes scores of every fold by a model that never saw it, from one count.

Terms are counted once by fold and class. What a model without fold ``f`` would
have counted is the total less the counts of ``f``, so eight models cost one pass
over the posts and one over the term table, not eight fits. Every fold has its
own vocabulary: the most frequent terms outside it.

What is broadcast is bounded by folds times vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.metrics import sigmoid
from postsift.operators.vocabulary import term_stats
from postsift.session import work_dir


def _weight(count: str, total: str, smoothing: float):
    return F.log((F.col(count) + smoothing) / (F.col(total) + smoothing * F.col("terms")))


def left_out_weights(rows: DataFrame, folds: int, size: int, min_df: int, smoothing: float) -> DataFrame:
    """``left_out, term, weight``: for each fold, how much a term speaks for class 1 in the other folds."""
    counts = term_stats(rows, {"text": "terms"}, ["fold", "label"])
    in_fold = lambda value, k, label=None: F.sum(F.when((F.col("fold") == k) & (F.lit(True) if label is None else F.col("label") == label), F.col(value)).otherwise(0))
    in_class = lambda label: F.sum(F.when(F.col("label") == label, F.col("occurrences")).otherwise(0))
    outside = F.array(*[F.struct(F.lit(k).alias("left_out"), (F.sum("doc_freq") - in_fold("doc_freq", k)).alias("doc_freq"),
                                 *[(in_class(c) - in_fold("occurrences", k, c)).alias(f"n{c}") for c in (0, 1)]) for k in range(folds)])
    left = counts.groupBy("term").agg(outside.alias("outside")).select("term", F.inline("outside")).where(F.col("doc_freq") >= min_df)
    ranked = Window.partitionBy("left_out").orderBy(F.desc(F.col("n0") + F.col("n1")), "term")
    vocabulary = left.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
    totals = Window.partitionBy("left_out")
    summed = vocabulary.withColumns({"terms": F.count("*").over(totals), "all0": F.sum("n0").over(totals), "all1": F.sum("n1").over(totals)})
    return summed.select("left_out", "term", (_weight("n1", "all1", smoothing) - _weight("n0", "all0", smoothing)).alias("weight"))


def left_out_priors(rows: DataFrame, folds: int, smoothing: float) -> list[float]:
    """For each fold, the odds of class 1 among the rows of the others."""
    counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    odds = []
    for k in range(folds):
        negative, positive = (sum(n for (fold, label), n in counts.items() if fold != k and label == c) for c in (0, 1))
        odds.append((positive + smoothing) / (negative + smoothing))
    return odds


def out_of_fold_scores(posts: DataFrame, folds: int = 8, size: int = 3500, min_df: int = 2, smoothing: float = 1.0) -> DataFrame:
    """``id, label, log_odds, probability`` for every row of ``id, label, fold, terms``, repeats kept.

    Labels are 0 and 1. A row with no known term gets the prior.
    """
    work_dir(posts.sparkSession)
    rows = posts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    odds = F.array(*[F.lit(value) for value in left_out_priors(rows, folds, smoothing)])
    weights = left_out_weights(rows, folds, size, min_df, smoothing)
    found = rows.select("row", "id", "label", "fold", F.explode_outer("terms").alias("term"))
    known = found.join(F.broadcast(weights), (F.col("fold") == F.col("left_out")) & (found.term == weights.term), "left")
    scores = known.groupBy("row", "id", "label", "fold").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("summed"))
    log_odds = F.col("summed") + F.log(F.get(odds, F.col("fold").cast("int")))
    return scores.select("id", "label", log_odds.alias("log_odds"), sigmoid(log_odds).alias("probability"))
