"""Confusion counts and quality ratios as aggregate expressions.

Ratios use ``try_divide`` so a zero denominator gives NULL instead of NaN or an
ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_aggs(label: Column, predicted: Column) -> list[Column]:
    """tp, fp, tn, fn as 64-bit counts over labelled rows (0 or 1 only)."""
    pos, neg = label == 1, label == 0
    return [
        F.count_if(pos & predicted).cast("bigint").alias("tp"),
        F.count_if(neg & predicted).cast("bigint").alias("fp"),
        F.count_if(neg & ~predicted).cast("bigint").alias("tn"),
        F.count_if(pos & ~predicted).cast("bigint").alias("fn"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(x) for x in (tp, fp, tn, fn))
    tnr = _ratio(tn, fp + tn)
    return {
        "total": (tp + fp + tn + fn).cast("bigint"),
        "accuracy": _ratio(tp + tn, tp + fp + tn + fn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "npv": _ratio(tn, tn + fn),
        "tnr": tnr,
        "fpr": F.lit(1.0) - tnr,
    }


def with_metrics(df, names: list[str] | None = None):
    cols = metric_columns()
    for name in names or list(cols):
        df = df.withColumn(name, cols[name])
    return df


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
