import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postsift.operators import evaluation as E
from postsift.operators import models as M

LABELLED_VECTORS = StructType([StructField("label", LongType()), StructField("features", VectorUDT())])
ID_VECTORS = StructType([StructField("id", StringType()), StructField("features", VectorUDT())])

# Scored rows: label and probability; row i is unlabelled.
SCORED = [("a", 1, 0.9), ("b", 1, 0.8), ("c", 0, 0.7), ("d", 1, 0.67), ("e", 1, 0.4), ("f", 0, 0.4),
          ("g", 0, 0.2), ("h", 0, 0.1), ("i", -1, 0.99)]


def scored(spark):
    return spark.createDataFrame(SCORED, "id string, label bigint, probability double")


def test_naive_bayes_closed_form(spark):
    train = spark.createDataFrame([(1, Vectors.dense([2.0, 0.0])), (1, Vectors.dense([3.0, 1.0])),
                                   (0, Vectors.dense([0.0, 2.0])), (0, Vectors.dense([0.0, 3.0]))],
                                  LABELLED_VECTORS)
    nb = M.naive_bayes(1.0, 0.5).fit(M.with_class_label(train))
    probe = spark.createDataFrame([("x", Vectors.dense([1.0, 1.0]))], ID_VECTORS)
    r = M.score(nb, probe, 0.5, ["id"]).first()
    assert abs(r.probability - 49 / 81) < 1e-12 and r.prediction == 1.0
    assert M.score(nb, probe, 0.67, ["id"]).first().prediction == 0.0


def test_confusion_and_metrics(spark):
    df = scored(spark)
    expect = {0.5: (3, 1, 3, 1, 0.75, 0.75, 0.75), 0.67: (2, 1, 3, 2, 0.625, 2 / 3, 0.5),
              0.95: (0, 0, 4, 4, 0.5, None, 0.0)}
    for t, (tp, fp, tn, fn, acc, prec, rec) in expect.items():
        m = E.classification_metrics(E.confusion_matrix(df, t)).first()
        c = E.confusion_matrix(df, t).first()
        assert (c.tp, c.fp, c.tn, c.fn) == (tp, fp, tn, fn)
        assert m.accuracy == acc and m.recall == rec
        assert (m.precision is None) == (prec is None) and (prec is None or abs(m.precision - prec) < 1e-12)
    sweep = {r.threshold: r.f1 for r in E.threshold_sweep(df, [0.5, 0.67, 0.95]).collect()}
    assert abs(sweep[0.67] - 4 / 7) < 1e-12 and sweep[0.95] == 0.0


def test_threshold_sweep_counts_every_threshold(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.1), (None, 0.9)]
    scored = spark.createDataFrame(rows, "label bigint, probability double")
    counts = lambda df: {r.threshold: (r.tp, r.fp, r.tn, r.fn) for r in E.threshold_sweep(df, [0.5, 0.7]).collect()}
    assert counts(scored) == {0.5: (1, 1, 1, 1), 0.7: (1, 0, 2, 1)}
    assert counts(scored.limit(0)) == {0.5: (0, 0, 0, 0), 0.7: (0, 0, 0, 0)}


def test_exact_auc_counts_ties_half(spark):
    r = E.roc_auc(scored(spark), "probability").first()
    assert (r.positives, r.negatives) == (4, 4) and abs(r.auc - 0.84375) < 1e-12
    one_class = spark.createDataFrame([("a", 1, 0.3)], "id string, label bigint, probability double")
    assert E.roc_auc(one_class, "probability").first().auc is None


def test_logistic_is_the_regularized_minimizer(spark):
    rng = np.random.default_rng(7)
    x = rng.poisson(1.0, size=(300, 4)).astype(float)
    y = (x[:, 0] - x[:, 1] + rng.normal(0, 1, 300) > 0).astype(int)
    df = spark.createDataFrame([(int(y[i]), Vectors.dense(x[i])) for i in range(300)], LABELLED_VECTORS)
    lr = M.logistic(0.4, 0.0, 0.67).fit(M.with_class_label(df))
    w, b = lr.coefficients.toArray(), lr.intercept
    s = x.std(axis=0, ddof=1)
    z = np.where(y == 1, 1.0, -1.0)
    margin = x @ w + b
    g = -(z / (1 + np.exp(z * margin)))
    grad_w = (x.T @ g) / len(y) + 0.4 * s ** 2 * w
    grad_b = g.mean()
    assert np.max(np.abs(grad_w)) < 1e-5 and abs(grad_b) < 1e-5
    r = M.score(lr, df, 0.67, ["label"]).first()
    assert abs(r.probability - 1 / (1 + math.exp(-(x[0] @ w + b)))) < 1e-9


def test_saved_pipeline_scores_identically(spark, tmp_path):
    from postsift.operators import recipes as R
    df = spark.createDataFrame([("1", "cluster nodes up", 1), ("2", "cluster logs", 1), ("3", "gin tonic", 0),
                                ("4", "gin olive", 0)], "id string, text string, label bigint")
    df = df.withColumn("user_description", F.lit(None).cast("string")).withColumn("hashtags", F.array().cast("array<string>"))
    recipe = R.text_counts_recipe(10)
    recipe.min_df = 1
    model = R.feature_pipeline(recipe, M.naive_bayes(1.0, 0.67)).fit(M.with_class_label(df))
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    a = sorted(M.score(model, df, 0.67, ["id"]).collect())
    b = sorted(M.score(PipelineModel.load(path), df, 0.67, ["id"]).collect())
    assert a == b


def test_naive_bayes_knows_a_class_without_rows(spark):
    train = spark.createDataFrame([(1, Vectors.dense([2.0, 0.0])), (1, Vectors.dense([3.0, 1.0]))], LABELLED_VECTORS)
    nb = M.fit(M.naive_bayes(1.0, 0.67), M.with_class_label(train))
    assert np.allclose(nb.pi.toArray(), np.log([1 / 4, 3 / 4])) and M.threshold_of(nb) == 0.67
    assert np.allclose(nb.theta.toArray(), np.log([[1 / 2, 1 / 2], [6 / 8, 2 / 8]]))
    probe = spark.createDataFrame([("x", Vectors.dense([1.0, 0.0]))], ID_VECTORS)
    assert abs(M.score(nb, probe, 0.67, ["id"]).first().probability - 9 / 11) < 1e-12


def test_forest_rows_come_in_small_enough_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([(float(k % 2), Vectors.sparse(100, [k % 100], [1.0])) for k in range(200)], [M.CLASS_COL, "features"]).coalesce(1)
    assert M._in_forest_tasks(rows, "features").rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "FOREST_TASK_BYTES", 10_000)
    spread = M._in_forest_tasks(rows, "features")
    assert spread.rdd.getNumPartitions() == 8 and spread.count() == 200
    assert M.fit(M.random_forest(), rows).getNumTrees == 10
