"""Model jobs: train, score and evaluate classifiers on the labelled corpus.

The basic classifiers learn from text term counts (lower-first cleaning, the
3,500 most frequent training terms, minDF 2). Vocabulary and model are fitted
on training rows only; holdout rows are scored by the fitted pipeline, and
live posts by the same pipeline, so batch and stream see identical features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.functions.metrics import with_metrics
from postsift.operators import evaluation as E
from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators import recipes as R
from postsift.operators import search as X
from postsift.operators.folds import out_of_fold_scores
from postsift.plans import sqltext as S
from postsift.plans.corpus import labelled_posts
from postsift.schemas import POST_COLUMNS
from postsift.session import new_run_dir, read_table

THRESHOLD = 0.67


def live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts as the post table (label -1), with received_at."""
    live = read_table(spark, data_dir, "posts_live")
    return P.normalize_unlabelled(live, keep=["received_at"]).select(*POST_COLUMNS, "received_at")


def text_counts_features(training: DataFrame, text_vocab: int = 3500, min_df: int = 2) -> PipelineModel:
    """Fitted text-count featurizer (terms + vocabulary + assembler)."""
    recipe = R.text_counts_recipe(text_vocab)
    recipe.min_df = min_df
    return R.feature_pipeline(recipe).fit(training)


def with_classifier(features: PipelineModel, training: DataFrame, classifier) -> PipelineModel:
    """Train ``classifier`` on featurized training rows; one pipeline of both."""
    fitted = M.fit(classifier, M.with_class_label(features.transform(training)))
    return PipelineModel(features.stages + [fitted])


def train_naive_bayes_model(training: DataFrame, smoothing: float = 1.0, text_vocab: int = 3500,
                            threshold: float = THRESHOLD) -> PipelineModel:
    features = text_counts_features(training, text_vocab)
    return with_classifier(features, training, M.naive_bayes(smoothing, threshold))


def text_vocabulary(model: PipelineModel) -> list[str]:
    return R.vocabularies(model)["block_text"]


def naive_bayes_pipeline(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> PipelineModel:
    return train_naive_bayes_model(P.training_rows(labelled_posts(spark, data_dir)), smoothing)


def train_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Log priors (term NULL) and per-term log weights of each class; the model is saved.

    The model's parameters are one row per class and vocabulary term, bounded
    by the vocabulary size.
    """
    model = naive_bayes_pipeline(spark, data_dir, smoothing)
    model.write().save(f"{new_run_dir(spark, 'naive-bayes')}/model")
    rows = M.naive_bayes_weights(model, text_vocabulary(model))
    return spark.createDataFrame(rows, "label bigint, term string, weight double")


# Naive Bayes in SQL: vocabulary, class statistics, weights; shared by the scoring checks.
NAIVE_BAYES_CTE = f"""{S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)", [("text", "text_terms", 3500)])},
train AS (SELECT * FROM posts WHERE split = 'train' AND label IN (0, 1)),
classes AS (SELECT c AS label FROM (VALUES (0), (1)) t(c)),
class_rows AS (SELECT c.label, (SELECT count(*) FROM train t WHERE t.label = c.label) AS n,
               (SELECT count(*) FROM train) AS total FROM classes c),
term_counts AS (SELECT t.label, u.term, count(*) AS n_ct
                FROM train t, unnest(t.text_terms) AS u(term) JOIN vocab v ON v.term = u.term
                GROUP BY t.label, u.term),
class_totals AS (SELECT c.label, coalesce(sum(tc.n_ct), 0) AS n_c FROM classes c
                 LEFT JOIN term_counts tc USING (label) GROUP BY c.label),
v_size AS (SELECT count(*) AS v FROM vocab),
weights AS (
  SELECT cr.label, NULL::VARCHAR AS term, ln((cr.n + 1.0) / (cr.total + 2.0)) AS weight FROM class_rows cr
  UNION ALL
  SELECT c.label, v.term, ln((coalesce(tc.n_ct, 0) + 1.0) / (ct.n_c + 1.0 * vs.v)) AS weight
  FROM classes c CROSS JOIN vocab v JOIN class_totals ct ON ct.label = c.label CROSS JOIN v_size vs
  LEFT JOIN term_counts tc ON tc.label = c.label AND tc.term = v.term
),
w_diff AS (SELECT w1.term, w1.weight - w0.weight AS d FROM weights w1 JOIN weights w0 ON w0.term = w1.term
           WHERE w1.label = 1 AND w0.label = 0),
prior_diff AS (SELECT max(weight) FILTER (WHERE label = 1) - max(weight) FILTER (WHERE label = 0) AS d
               FROM weights WHERE term IS NULL)"""

NAIVE_BAYES_WEIGHTS_SQL = f"WITH {NAIVE_BAYES_CTE} SELECT label::BIGINT AS label, term, weight FROM weights"


def nb_log_odds_sql(rows: str, terms: str) -> str:
    """log-odds of each row of ``rows`` (needs rid and the ``terms`` list column)."""
    return f"""(SELECT r.rid, (SELECT d FROM prior_diff) + coalesce(sum(wd.d), 0) AS log_odds
  FROM {rows} r LEFT JOIN (SELECT rid, unnest({terms}) AS term FROM {rows}) u ON u.rid = r.rid
  LEFT JOIN w_diff wd ON wd.term = u.term GROUP BY r.rid)"""


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live post scored by the naive Bayes model: log-odds, probability, class."""
    model = naive_bayes_pipeline(spark, data_dir)
    return M.score(model, live_posts(spark, data_dir), THRESHOLD, ["id", "received_at"])


LIVE_SCORES_CTE = f"""{NAIVE_BAYES_CTE},
live AS (SELECT row_number() OVER () AS rid, id_str AS id, received_at, lang, text, {S.hashtags()} AS hashtags,
                 {S.terms("text")} AS text_terms FROM posts_live),
live_scores AS (SELECT l.rid, l.id, l.received_at, l.lang, s.log_odds, 1.0 / (1.0 + exp(-s.log_odds)) AS probability
                FROM live l JOIN {nb_log_odds_sql("live", "text_terms")} s USING (rid))"""

LIVE_SCORES_SQL = f"""WITH {LIVE_SCORES_CTE}
SELECT id, received_at, log_odds, probability, CASE WHEN probability > 0.67 THEN 1.0 ELSE 0.0 END AS prediction
FROM live_scores"""


def filter_predicted_class(spark: SparkSession, data_dir: str, cls: float = 1.0) -> DataFrame:
    """Live posts predicted as the given class (default on topic)."""
    scored = score_posts(spark, data_dir)
    return scored.where(F.col("prediction") == F.lit(float(cls))).select("id", "received_at", "probability")


PREDICTED_POSITIVE_SQL = f"""WITH {LIVE_SCORES_CTE}
SELECT id, received_at, probability FROM live_scores WHERE probability > 0.67"""


def holdout_scores(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    model = train_naive_bayes_model(P.training_rows(posts), smoothing)
    return M.score(model, P.holdout_rows(posts), THRESHOLD, ["id", "label"])


HOLDOUT_SCORES_CTE = f"""{NAIVE_BAYES_CTE},
hold AS (SELECT * FROM posts WHERE split = 'holdout' AND label IN (0, 1)),
hold_scores AS (SELECT h.id, h.label, s.log_odds, 1.0 / (1.0 + exp(-s.log_odds)) AS probability
                FROM hold h JOIN {nb_log_odds_sql("hold", "text_terms")} s USING (rid))"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts of naive Bayes at threshold 0.67."""
    return E.confusion_matrix(holdout_scores(spark, data_dir), THRESHOLD)


_CONFUSION_SELECT = """count(*) FILTER (WHERE label = 1 AND probability > 0.67) AS tp,
  count(*) FILTER (WHERE label = 0 AND probability > 0.67) AS fp,
  count(*) FILTER (WHERE label = 0 AND NOT probability > 0.67) AS tn,
  count(*) FILTER (WHERE label = 1 AND NOT probability > 0.67) AS fn"""

CONFUSION_SQL = f"WITH {HOLDOUT_SCORES_CTE} SELECT {_CONFUSION_SELECT} FROM hold_scores"


def _ratios_sql(src: str) -> str:
    return f"""SELECT (tp + fp + tn + fn)::BIGINT AS total,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn)::DOUBLE END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn)::DOUBLE END AS npv,
  CASE WHEN fp + tn > 0 THEN tn / (fp + tn)::DOUBLE END AS tnr,
  CASE WHEN fp + tn > 0 THEN 1 - tn / (fp + tn)::DOUBLE END AS fpr FROM {src}"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy, precision, recall, F1, NPV, TNR and FPR (NULL when undefined)."""
    return E.classification_metrics(confusion_matrix(spark, data_dir))


METRICS_SQL = f"WITH {HOLDOUT_SCORES_CTE}, cm AS (SELECT {_CONFUSION_SELECT} FROM hold_scores) {_ratios_sql('cm')}"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout ROC area of the naive Bayes log-odds (ties count one half)."""
    return E.roc_auc(holdout_scores(spark, data_dir), "log_odds", bins=0)


_AUC_SELECT = """(SELECT count(*) FROM hold_scores WHERE label = 1) AS positives,
  (SELECT count(*) FROM hold_scores WHERE label = 0) AS negatives,
  (SELECT CASE WHEN count(*) > 0 THEN
     sum(CASE WHEN p.log_odds > n.log_odds THEN 1.0 WHEN p.log_odds = n.log_odds THEN 0.5 ELSE 0.0 END) / count(*) END
   FROM hold_scores p, hold_scores n WHERE p.label = 1 AND n.label = 0) AS auc"""

ROC_AUC_SQL = f"WITH {HOLDOUT_SCORES_CTE} SELECT {_AUC_SELECT}"


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Holdout ROC area from at most ``bins`` groups of consecutive scores."""
    return E.roc_auc(holdout_scores(spark, data_dir), "log_odds", bins=bins)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts and F1 at thresholds 0.50 to 0.85, one fitted model."""
    sweep = E.threshold_sweep(holdout_scores(spark, data_dir), E.threshold_grid())
    return sweep.select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", "f1")


THRESHOLD_SWEEP_SQL = f"""WITH {HOLDOUT_SCORES_CTE},
t AS (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85]::DOUBLE[]) AS threshold),
c AS (SELECT threshold, count(*) FILTER (WHERE label = 1 AND probability > threshold) AS tp,
        count(*) FILTER (WHERE label = 0 AND probability > threshold) AS fp,
        count(*) FILTER (WHERE label = 0 AND NOT probability > threshold) AS tn,
        count(*) FILTER (WHERE label = 1 AND NOT probability > threshold) AS fn
      FROM t LEFT JOIN hold_scores ON true GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1 FROM c"""


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes, save it for scoring, and write a one-row holdout report.

    Returns the report as read back from the written table.
    """
    posts = labelled_posts(spark, data_dir)
    model = train_naive_bayes_model(P.training_rows(posts))
    out = new_run_dir(spark, "holdout-evaluation")
    model.write().overwrite().save(f"{out}/model")
    scored = M.score(model, P.holdout_rows(posts), THRESHOLD, ["id", "label"]).cache()
    report = E.with_auc(with_metrics(E.confusion_matrix(scored, THRESHOLD)), E.roc_auc_value(scored)[2])
    report.write.mode("overwrite").parquet(f"{out}/report")
    scored.unpersist()
    return spark.read.parquet(f"{out}/report").select(
        "tp", "fp", "tn", "fn", "total", "accuracy", "precision", "recall", "f1", "npv", "tnr", "fpr", "auc")


HOLDOUT_REPORT_SQL = f"""WITH {HOLDOUT_SCORES_CTE}, cm AS (SELECT {_CONFUSION_SELECT} FROM hold_scores),
r AS ({_ratios_sql('cm')}), a AS (SELECT {_AUC_SELECT})
SELECT cm.tp, cm.fp, cm.tn, cm.fn, r.*, a.auc FROM cm, r, a"""


def logistic_pipeline(training: DataFrame, reg_param: float = 0.4, elastic_net: float = 0.0,
                      threshold: float = THRESHOLD, text_vocab: int = 3500) -> PipelineModel:
    features = text_counts_features(training, text_vocab)
    return with_classifier(features, training, M.logistic(reg_param, elastic_net, threshold))


def train_logistic(spark: SparkSession, data_dir: str, reg_param: float = 0.4, elastic_net: float = 0.0) -> DataFrame:
    """Coefficient of each vocabulary term, plus the intercept (term NULL)."""
    model = logistic_pipeline(P.training_rows(labelled_posts(spark, data_dir)), reg_param, elastic_net)
    rows = M.logistic_coefficients(model, text_vocabulary(model))
    return spark.createDataFrame(rows, "term string, coefficient double")


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes and logistic regression on the same features and holdout."""
    posts = labelled_posts(spark, data_dir)
    train = P.training_rows(posts)
    features = text_counts_features(train)
    holdout = P.holdout_rows(posts)
    out = None
    for family, clf in (("naive_bayes", M.naive_bayes(1.0, THRESHOLD)), ("logistic", M.logistic(0.4, 0.0, THRESHOLD))):
        model = with_classifier(features, train, clf)
        scored = M.score(model, holdout, THRESHOLD, ["id", "label"]).cache()
        cm = with_metrics(E.confusion_matrix(scored, THRESHOLD), ["f1"])
        row = E.with_auc(cm, E.roc_auc_value(scored)[2]).select(
            F.lit(family).alias("family"), "tp", "fp", "tn", "fn", "f1", "auc")
        row = X.small_result(row, scored)
        out = row if out is None else out.unionByName(row)
    return out


def score_holdout_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each held-out English post to be on topic?

    Text term counts (3,500) then text bigram counts (2,500), both fitted on
    English training rows, feed an L2 logistic regression (regParam 0.4).
    Every English holdout row is returned, not only predicted positives.
    """
    posts = P.filter_language(labelled_posts(spark, data_dir))
    recipe = R.Recipe([R.Block("text", R.TEXT, "counts", 3500), R.Block("text_bigrams", R.TEXT, "counts", 2500, n=2)],
                      cleaning="lower_first")
    train = P.training_rows(posts)
    features = R.feature_pipeline(recipe).fit(train)
    model = with_classifier(features, train, M.logistic(0.4, 0.0, THRESHOLD))
    scored = M.score(model, P.holdout_rows(posts), THRESHOLD, ["id", "label"])
    return scored.select("id", "label", "probability", "prediction")


def train_random_forest(spark: SparkSession, data_dir: str, max_bins: int = 10, max_depth: int = 10,
                        num_trees: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """A seeded forest on the counts recipe; holdout rows with probability and class."""
    posts = labelled_posts(spark, data_dir)
    train = P.training_rows(posts)
    features = R.feature_pipeline(R.counts_recipe(cleaning="lower_first")).fit(train)
    model = with_classifier(features, train, M.random_forest(max_bins, max_depth, num_trees, 20, threshold))
    return M.score(model, P.holdout_rows(posts), threshold, ["id", "label"]).select(
        "id", "label", "probability", "prediction")


def _folded_terms(rows: DataFrame, k: int) -> DataFrame:
    """``id, label, fold, terms`` of labelled posts."""
    return P.with_folds(rows, k).select("id", "label", "fold", T.terms("text").alias("terms"))


def out_of_fold_threshold(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Choose the decision threshold by pooled out-of-fold F1 of naive Bayes.

    Each fold's rows are scored with the vocabulary and weights of the other
    folds; holdout rows are never used.
    """
    scored = out_of_fold_scores(_folded_terms(P.training_rows(labelled_posts(spark, data_dir)), k), k)
    sweep = E.threshold_sweep(scored, E.threshold_grid()).select("threshold", "tp", "fp", "tn", "fn", "f1")
    sweep = X.small_result(sweep, scored)
    best = sweep.orderBy(F.desc_nulls_last("f1"), F.asc("threshold")).select("threshold").limit(1)
    best = best.withColumn("chosen", F.lit(True))
    return (sweep.join(best, "threshold", "left")
            .select("threshold", "tp", "fp", "tn", "fn", "f1", F.coalesce("chosen", F.lit(False)).alias("chosen")))


def suspect_labels(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Labelled posts whose label is firmly contradicted by a model that saw neither them nor a post with their id."""
    scored = out_of_fold_scores(_folded_terms(P.labelled(labelled_posts(spark, data_dir)), k), k)
    other = F.when(F.col("label") == 1, 1 - F.col("probability")).otherwise(F.col("probability"))
    return scored.where(other > THRESHOLD).select("id", "label", "log_odds", "probability")


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted naive Bayes pipeline, load it back, and score live posts with the loaded copy."""
    model = naive_bayes_pipeline(spark, data_dir)
    path = f"{new_run_dir(spark, 'model')}/naive-bayes"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return M.score(loaded, live_posts(spark, data_dir), THRESHOLD, ["id", "received_at"])


# Out-of-fold naive Bayes in SQL: per fold f, vocabulary and weights from the
# rows outside f, and scores for the rows inside f.
def _out_of_fold_cte(rows: str) -> str:
    return f"""{S.LABELLED_CTE},
train AS (SELECT *, bucket % 8 AS fold FROM posts WHERE {rows}),
folds AS (SELECT unnest(range(8)) AS f),
fit_rows AS (SELECT fo.f, t.rid, t.label, t.text_terms FROM folds fo JOIN train t ON t.fold <> fo.f),
fit_terms AS (SELECT f, rid, label, unnest(text_terms) AS term FROM fit_rows),
stats AS (SELECT f, term, count(*) AS occ, count(DISTINCT rid) AS df FROM fit_terms GROUP BY f, term),
vocab AS (SELECT f, term FROM (SELECT *, row_number() OVER (PARTITION BY f ORDER BY occ DESC, term) AS rn
                               FROM stats WHERE df >= 2) WHERE rn <= 3500),
v_size AS (SELECT fo.f, (SELECT count(*) FROM vocab v WHERE v.f = fo.f) AS v FROM folds fo),
class_rows AS (SELECT fo.f, c.label, (SELECT count(*) FROM fit_rows r WHERE r.f = fo.f AND r.label = c.label) AS n,
                      (SELECT count(*) FROM fit_rows r WHERE r.f = fo.f) AS total
               FROM folds fo, (VALUES (0), (1)) c(label)),
term_counts AS (SELECT t.f, t.label, t.term, count(*) AS n_ct FROM fit_terms t JOIN vocab v USING (f, term)
                GROUP BY t.f, t.label, t.term),
class_totals AS (SELECT cr.f, cr.label, coalesce((SELECT sum(n_ct) FROM term_counts tc
                   WHERE tc.f = cr.f AND tc.label = cr.label), 0) AS n_c FROM class_rows cr),
diffs AS (SELECT v.f, v.term,
            ln((coalesce(t1.n_ct, 0) + 1.0) / (c1.n_c + vs.v)) - ln((coalesce(t0.n_ct, 0) + 1.0) / (c0.n_c + vs.v)) AS d
          FROM vocab v JOIN v_size vs USING (f)
          JOIN class_totals c1 ON c1.f = v.f AND c1.label = 1 JOIN class_totals c0 ON c0.f = v.f AND c0.label = 0
          LEFT JOIN term_counts t1 ON t1.f = v.f AND t1.label = 1 AND t1.term = v.term
          LEFT JOIN term_counts t0 ON t0.f = v.f AND t0.label = 0 AND t0.term = v.term),
priors AS (SELECT c1.f, ln((c1.n + 1.0) / (c1.total + 2.0)) - ln((c0.n + 1.0) / (c0.total + 2.0)) AS d
           FROM class_rows c1 JOIN class_rows c0 ON c0.f = c1.f AND c0.label = 0 WHERE c1.label = 1),
held_terms AS (SELECT rid, fold AS f, unnest(text_terms) AS term FROM train),
scores AS (SELECT t.rid, t.id, t.label, p.d + coalesce((SELECT sum(x.d) FROM held_terms h JOIN diffs x ON x.f = h.f AND x.term = h.term
                                                   WHERE h.rid = t.rid), 0) AS log_odds
           FROM train t JOIN priors p ON p.f = t.fold)"""


OUT_OF_FOLD_THRESHOLD_SQL = f"""WITH {_out_of_fold_cte("split = 'train' AND label IN (0, 1)")},
grid AS (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85]::DOUBLE[]) AS threshold),
counts AS (SELECT threshold,
  count(*) FILTER (WHERE label = 1 AND 1 / (1 + exp(-log_odds)) > threshold) AS tp,
  count(*) FILTER (WHERE label = 0 AND 1 / (1 + exp(-log_odds)) > threshold) AS fp,
  count(*) FILTER (WHERE label = 0 AND NOT 1 / (1 + exp(-log_odds)) > threshold) AS tn,
  count(*) FILTER (WHERE label = 1 AND NOT 1 / (1 + exp(-log_odds)) > threshold) AS fn
  FROM grid, scores GROUP BY threshold),
rated AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1 FROM counts)
SELECT threshold, tp, fp, tn, fn, f1,
  row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold) = 1 AS chosen FROM rated"""

SUSPECT_LABELS_SQL = f"""WITH {_out_of_fold_cte("label IN (0, 1)")}
SELECT id, label, log_odds, 1 / (1 + exp(-log_odds)) AS probability FROM scores
WHERE CASE label WHEN 1 THEN 1 - 1 / (1 + exp(-log_odds)) ELSE 1 / (1 + exp(-log_odds)) END > 0.67"""
