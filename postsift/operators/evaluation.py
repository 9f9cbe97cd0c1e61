"""Model quality over scored rows: confusion counts, ratios, ROC area, thresholds.

Every function takes a scored DataFrame with ``label`` (0 or 1; other values
are ignored, so unlabelled rows never count as errors) and a probability or
score column, and returns a small DataFrame. Each is a single aggregation over
the scored rows except the ROC area, which sorts scores in a distributed way.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.metrics import confusion_aggs, with_metrics

DEFAULT_THRESHOLDS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85]


def threshold_grid(start: float = 0.5, stop: float = 0.85, step: float = 0.05) -> list[float]:
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def confusion_matrix(scored: DataFrame, threshold: float, prob: str = "probability",
                     label: str = "label") -> DataFrame:
    rows = scored.where(F.col(label).isin(0, 1))
    return rows.agg(*confusion_aggs(F.col(label), F.col(prob) > F.lit(float(threshold))))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    return with_metrics(confusion).select("total", "accuracy", "precision", "recall", "f1", "npv", "tnr", "fpr")


def threshold_sweep(scored: DataFrame, thresholds: list[float], prob: str = "probability",
                    label: str = "label", group: list[str] | None = None) -> DataFrame:
    """Confusion counts at every threshold in one pass (no retraining).

    Without ``group`` every threshold has a row, with zero counts if there is nothing to evaluate.
    """
    counts = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), *confusion_aggs(F.col(label), F.col(prob) > float(t)))
                       for t in thresholds])
    swept = scored.where(F.col(label).isin(0, 1)).groupBy(*(group or [])).agg(counts.alias("counts"))
    return with_metrics(swept.select(*(group or []), F.inline("counts")), ["accuracy", "precision", "recall", "f1"])


def class_counts(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    r = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(r["p"]), int(r["n"])


def roc_auc_value(scored: DataFrame, score_col: str = "log_odds", label: str = "label", bins: int = 0):
    """(positives, negatives, auc) as numbers; auc is None when a class is absent."""
    rows = scored.where(F.col(label).isin(0, 1)).select(
        F.col(score_col).cast("double").alias("score"), F.col(label).cast("double").alias("y"))
    pos, neg = class_counts(rows, "y")
    auc = None
    if pos and neg:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y",
                                            metricName="areaUnderROC", numBins=bins).evaluate(rows)
    return pos, neg, auc


def with_auc(df: DataFrame, auc, name: str = "auc") -> DataFrame:
    """Attach a computed ROC area to a one-row report."""
    return df.withColumn(name, F.lit(auc).cast("double"))


def roc_auc(scored: DataFrame, score_col: str = "log_odds", label: str = "label", bins: int = 0) -> DataFrame:
    """Area under the ROC curve; ``bins=0`` is exact (tied scores count one half).

    With ``bins > 0`` the curve is built from at most that many groups of
    consecutive scores, which bounds the work on the sorted scores at scale.
    """
    pos, neg, auc = roc_auc_value(scored, score_col, label, bins)
    spark = scored.sparkSession
    return spark.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")
