"""Classifiers and scoring.

Training wraps the stock ``pyspark.ml`` estimators; labels are cast to double
and tagged as two-valued, and :func:`fit` counts a class without rows, so a
training set holding one class still yields a binary model. Scores are reported uniformly as ``log_odds``, ``probability``
(of class 1) and ``prediction``; class 1 means ``probability > threshold``,
strictly, for every model family.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.metrics import sigmoid

CLASS_COL = "class_label"
# Forests keep four bytes for every feature of every row, zeros too. A task reads one partition of that.
FOREST_TASK_BYTES = 128 << 20


def with_class_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Add the double label column classifiers train on, marked as binary."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": CLASS_COL}}
    return df.withColumn(CLASS_COL, F.col(label).cast("double").alias(CLASS_COL, metadata=meta))


def naive_bayes(smoothing: float = 1.0, threshold: float = 0.5, features: str = "features") -> NaiveBayes:
    return NaiveBayes(featuresCol=features, labelCol=CLASS_COL, smoothing=float(smoothing),
                      modelType="multinomial", thresholds=[1.0 - threshold, threshold])


def logistic(reg_param: float = 0.4, elastic_net: float = 0.0, threshold: float = 0.5,
             features: str = "features", max_iter: int = 500, tol: float = 1e-9) -> LogisticRegression:
    """Binary logistic regression, standardized, with an unpenalized intercept.

    The solver runs to a tight tolerance so the coefficients are the minimizer
    of the regularized loss, not an early stop of it.
    """
    return LogisticRegression(featuresCol=features, labelCol=CLASS_COL, regParam=float(reg_param),
                              elasticNetParam=float(elastic_net), threshold=float(threshold),
                              standardization=True, fitIntercept=True, family="binomial",
                              maxIter=max_iter, tol=tol)


def random_forest(max_bins: int = 10, max_depth: int = 10, num_trees: int = 10, seed: int = 20,
                  threshold: float = 0.5, features: str = "features") -> RandomForestClassifier:
    """Seeded forest: gini, sqrt features per split, 80% subsample, node id cache."""
    forest = RandomForestClassifier(featuresCol=features, labelCol=CLASS_COL, maxBins=int(max_bins),
                                    maxDepth=int(max_depth), numTrees=int(num_trees), seed=seed,
                                    impurity="gini", featureSubsetStrategy="sqrt", subsamplingRate=0.8,
                                    cacheNodeIds=True)
    # The constructor does not accept thresholds; the setter does.
    return forest.setThresholds([1.0 - threshold, threshold])


def family_of(model) -> str:
    name = type(model).__name__
    if name.startswith("NaiveBayes"):
        return "naive_bayes"
    if name.startswith("LogisticRegression"):
        return "logistic"
    if name.startswith("RandomForest"):
        return "random_forest"
    raise ValueError(f"unsupported model {name}")


def classifier_of(model):
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def score_columns(family: str, threshold: float) -> dict[str, Column]:
    raw = vector_to_array("rawPrediction")
    if family == "naive_bayes":
        log_odds = raw[1] - raw[0]
        prob = sigmoid(log_odds)
    elif family == "logistic":
        log_odds = raw[1]
        prob = sigmoid(log_odds)
    else:
        prob = vector_to_array("probability")[1]
        log_odds = F.log(prob) - F.log1p(-prob)
    return {"log_odds": log_odds, "probability": prob}


def score(model, df: DataFrame, threshold: float, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline or model; return ``keep`` plus log_odds, probability, prediction."""
    cols = score_columns(family_of(classifier_of(model)), threshold)
    out = model.transform(df).select(*keep, cols["log_odds"].alias("log_odds"),
                                     cols["probability"].alias("probability"))
    return out.withColumn("prediction", (F.col("probability") > F.lit(float(threshold))).cast("double"))


def _in_forest_tasks(featured: DataFrame, features: str) -> DataFrame:
    """Training rows in enough partitions for a forest; those that are small enough stay as they are."""
    rows = featured.select(CLASS_COL, features)
    first = rows.first()
    needed = 0 if first is None else -(-4 * first[features].size * rows.count() // FOREST_TASK_BYTES)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def fit(classifier, featured: DataFrame):
    """Fit a classifier on rows with features and class label.

    Naive Bayes knows only the classes that it sees. Each class therefore gets
    an empty row whose weight is too small to change any count.
    """
    if isinstance(classifier, RandomForestClassifier):
        featured = _in_forest_tasks(featured, classifier.getFeaturesCol())
    if not isinstance(classifier, NaiveBayes):
        return classifier.fit(featured)
    features = classifier.getFeaturesCol()
    rows = featured.select(CLASS_COL, features)
    first = rows.first()
    if first is None:
        raise ValueError("no training rows")
    empty = Vectors.sparse(first[features].size, [])
    absent = rows.sparkSession.createDataFrame([(0.0, empty), (1.0, empty)], [CLASS_COL, features])
    weighted = rows.withColumn("weight", F.lit(1.0)).unionByName(absent.withColumn("weight", F.lit(1e-300)))
    return classifier.copy({classifier.weightCol: "weight"}).fit(weighted)


def threshold_of(model) -> float:
    """The decision threshold that a fitted model was saved with."""
    classifier = classifier_of(model)
    return classifier.getThresholds()[1] if classifier.isSet("thresholds") else classifier.getThreshold()


def naive_bayes_weights(model: PipelineModel, vocabulary: list[str]) -> list[tuple]:
    """(label, term, weight) rows: the log prior (term NULL) and each term's log weight."""
    nb = classifier_of(model)
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    rows = []
    for c in range(len(pi)):
        rows.append((c, None, float(pi[c])))
        rows.extend((c, t, float(theta[c][j])) for j, t in enumerate(vocabulary))
    return rows


def logistic_coefficients(model: PipelineModel, vocabulary: list[str]) -> list[tuple]:
    lr = classifier_of(model)
    coefs = lr.coefficients.toArray()
    return [(None, float(lr.intercept))] + [(t, float(coefs[j])) for j, t in enumerate(vocabulary)]
