import math
import os

from pyspark.ml.feature import IDF, Word2Vec
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators import recipes as R
from postsift.plans import corpus, features
from tests.oracle import duckdb_rows
from tests.test_features import murmur3_32


def _posts(spark):
    # Made-up posts: text, description and tags.
    rows = [("1", "cluster nodes cluster", "data engineer", ["db"]), ("2", "gin olive", None, []),
            ("3", "cluster gin", "engineer", ["db", "gin"]), ("4", "", "", None)]
    return spark.createDataFrame(rows, "id string, text string, user_description string, hashtags array<string>")


def test_tfidf_recipe_matches_brute_force(spark):
    df = _posts(spark)
    recipe = R.tfidf_recipe(text=16, description=16, hashtags=8)
    model = R.feature_pipeline(recipe).fit(df)
    assert [type(s).__name__ for s in model.stages].count("IDFModel") == 2
    got = {(r.id, r.idx): r.value for r in R.recipe_entries(model.transform(df), recipe, [16, 16, 8], ["id"]).collect()}
    texts = {"1": ["cluster", "nodes", "cluster"], "2": ["gin", "olive"], "3": ["cluster", "gin"], "4": []}
    descs = {"1": ["data", "engineer"], "2": [], "3": ["engineer"], "4": []}
    tags = {"1": ["db"], "2": [], "3": ["db", "gin"], "4": []}
    expected = {}
    for offset, width, field, weighted in ((0, 16, texts, True), (16, 16, descs, True), (32, 8, tags, False)):
        counts = {i: {} for i in field}
        for i, terms in field.items():
            for t in terms:
                j = murmur3_32(t.encode()) % width
                counts[i][j] = counts[i].get(j, 0) + 1
        df_j = {}
        for c in counts.values():
            for j in c:
                df_j[j] = df_j.get(j, 0) + 1
        for i, c in counts.items():
            for j, n in c.items():
                w = math.log((len(field) + 1) / (df_j[j] + 1)) if weighted else 1.0
                expected[(i, offset + j)] = n * w
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_word_vectors_read_their_own_field():
    recipe = R.word2vec_recipe(text=8, description=8)
    stages = [s for s in R.feature_pipeline(recipe).getStages() if isinstance(s, Word2Vec)]
    assert [s.getInputCol() for s in stages] == ["terms_text_1", "terms_user_description_1"]
    assert all(s.getMinCount() == 3 for s in stages)
    idf = [s for s in R.feature_pipeline(R.tfidf_recipe()).getStages() if isinstance(s, IDF)]
    assert len({s.getOutputCol() for s in idf}) == 2


def test_word_vectors_become_rows_without_json(spark):
    recipe = R.Recipe([R.Block("text", R.TEXT, "word2vec", 3), R.Block("description", R.DESCRIPTION, "word2vec", 2)])
    rows = [("a", Vectors.dense([0.1, 0.0, -2.5]), Vectors.dense([1e-300, 3.0])),
            ("b", Vectors.sparse(3, []), Vectors.dense([0.0, float("inf")]))]
    featured = spark.createDataFrame(rows, ["id", *(b.output for b in recipe.blocks)])
    entries = R.recipe_entries(featured, recipe, [3, 2], ["id"])
    assert sorted(map(tuple, entries.collect())) == [
        ("a", 0, 0.1), ("a", 2, -2.5), ("a", 3, 1e-300), ("a", 4, 3.0), ("b", 4, float("inf"))]
    assert "to_json" not in entries._jdf.queryExecution().toString()


def test_forest_threshold_means_p1_above_t():
    forest = M.random_forest(threshold=0.67)
    assert forest.getThresholds() == [1 - 0.67, 0.67]


def test_vocabulary_never_sees_holdout_rows(spark, sf_small):
    posts = corpus.corpus_terms(corpus.labelled_posts(spark, sf_small))
    train_terms = {t for r in P.training_rows(posts).select("text_terms").collect() for t in r.text_terms}
    vocab = {r.term for r in features.fit_vocabulary(spark, sf_small).where("block = 'text'").collect()}
    assert vocab and vocab <= train_terms


def test_approximate_jobs_within_bounds(spark, sf_small):
    est = {r.block: r.approx_distinct for r in features.approx_vocabulary_size(spark, sf_small).collect()}
    terms = corpus.corpus_terms(corpus.labelled_posts(spark, sf_small))
    exact = {
        "text": terms.select(F.explode("text_terms")).distinct().count(),
        "description": terms.select(F.explode("description_terms")).distinct().count(),
        "hashtags": terms.select(F.explode("hashtags").alias("h")).where("h IS NOT NULL").distinct().count(),
        "text_bigrams": terms.select(F.explode("text_bigrams")).distinct().count(),
    }
    for block, n in exact.items():
        assert abs(est[block] - n) <= 0.05 * n, (block, est[block], n)
    top = features.approx_top_terms(spark, sf_small).collect()
    live_terms = corpus.corpus_terms(
        P.normalize_unlabelled(spark.read.parquet(os.path.join(sf_small, "posts_live.parquet"))))
    counts = {r.term: r["count"] for r in live_terms.select(F.explode("text_terms").alias("term"))
              .groupBy("term").count().collect()}
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert len(top) == min(100, len(counts))
    assert all(abs(r.approx_count - counts[r.term]) <= 0.001 * total for r in top)
    assert all(counts[r.term] >= c100 - 0.002 * total for r in top)


def test_quarantine_summary_accounts_for_every_bad_line(spark, sf_small):
    from postsift.plans import ingest
    summary = ingest.quarantine_summary(spark, sf_small).agg(F.sum("lines")).first()[0] or 0
    assert summary == ingest.quarantine_bad_posts(spark, sf_small).count()
    cols, rows = duckdb_rows("SELECT count(*) FROM feed_lines", sf_small)
    assert summary < rows[0][0]
