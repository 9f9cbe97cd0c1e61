"""Whole jobs compared with plain Python over the collected rows."""

from __future__ import annotations

import math
import os
import threading
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators import posts as P
from postsift.plans import features, ingest, models, stream
from postsift.plans.corpus import labelled_posts
from tests.fixtures import post_json


def test_hashed_ngram_features_keep_every_term(spark, sf_small):
    bounds = {"text": (0, 1000), "description": (1000, 2000), "hashtags": (2000, 2100), "text_bigrams": (2100, 3100),
              "description_bigrams": (3100, 4100)}
    text, description = T.terms("text", "strip_first"), T.terms("user_description", "strip_first")
    terms = {"text": text, "description": description, "hashtags": T.non_null_elements("hashtags"),
             "text_bigrams": T.ngrams(text), "description_bigrams": T.ngrams(description)}
    expected = labelled_posts(spark, sf_small).select(*[F.greatest(F.size(c), F.lit(0)).alias(b) for b, c in terms.items()])
    expected = expected.agg(*[F.sum(b).alias(b) for b in terms]).first().asDict()
    found = dict.fromkeys(bounds, 0)
    for row in features.features_ngram_hashed(spark, sf_small).collect():
        found[next(b for b, (low, high) in bounds.items() if low <= row.idx < high)] += row.value
    assert found == expected


def test_word_vectors(spark, sf_small):
    posts = labelled_posts(spark, sf_small)
    assert P.training_rows(posts).rdd.getNumPartitions() > 1
    without_words = {r.id for r in posts.where(F.size(T.terms("text")) == 0).select("id").collect()}
    rows = features.word2vec(spark, sf_small, vector_size=12).collect()
    assert len(rows) == posts.count() and all(len(r.vector) == 12 for r in rows)
    assert without_words and all(any(not any(r.vector) for r in rows if r.id == i) for i in without_words)
    assert sum(any(r.vector) for r in rows) > len(rows) / 2


def test_models_compared_on_the_same_holdout(spark, sf_small):
    scored = [r for r in models.holdout_scores(spark, sf_small).collect() if r.label in (0, 1)]
    rows = {r.family: r for r in models.compare_models_holdout(spark, sf_small).collect()}
    assert set(rows) == {"naive_bayes", "logistic"}
    assert all(r.tp + r.fp + r.tn + r.fn == len(scored) for r in rows.values())
    pairs = [(p.log_odds > n.log_odds) + (p.log_odds == n.log_odds) / 2 for p in scored if p.label for n in scored if not n.label]
    bayes = rows["naive_bayes"]
    assert bayes.tp == sum(r.label == 1 and r.probability > models.THRESHOLD for r in scored)
    assert math.isclose(bayes.auc, sum(pairs) / len(pairs))
    binned = models.roc_auc_binned(spark, sf_small).first()
    assert (binned.positives, binned.negatives) == (sum(r.label for r in scored), sum(1 - r.label for r in scored))
    assert abs(binned.auc - bayes.auc) < 0.01


def test_latency_report(spark, odd_dir):
    lags, posts = defaultdict(list), defaultdict(int)
    for r in spark.read.parquet(os.path.join(odd_dir, "posts_live.parquet")).select(
            P.minute_batch("received_at").alias("batch"), F.unix_micros("received_at").alias("received"),
            F.unix_micros("created_at").alias("created")).collect():
        posts[r.batch] += 1
        if r.received is not None and r.created is not None:
            lags[r.batch].append((r.received - r.created) / 1e6)
    report = stream.stream_latency_report(spark, odd_dir).collect()
    assert {r.batch_id: r.posts for r in report} == dict(posts)
    for r in report:
        own = sorted(lags[r.batch_id])
        assert r.late_posts == sum(lag > 60 for lag in own) and r.max_lag_s == (own[-1] if own else None)
        assert not own or r.median_lag_s == own[math.ceil(len(own) / 2) - 1]


def test_corpus_files_load_whole_or_not_at_all(spark, tmp_path):
    """Files of one array, of none and of a single post; a broken one stops the job and keeps the old table."""
    folder = tmp_path / "files"
    folder.mkdir()
    posts = [post_json("1", 'Line\nbreak, "quote", \\ and é', label=1, tags=["Spark"]), post_json("2", "", label=0, favorite_count=2**62)]
    (folder / "a.json").write_text("[\n" + ",\n".join(posts) + "\n]\n", encoding="utf-8")
    (folder / "b.json").write_text("[]")
    (folder / "c.json").write_text('{"id_str": "3",\n "text": null}')
    out = f"{tmp_path}/table"
    found = {row.id: row for row in ingest.load_corpus_files(spark, str(folder), out).collect()}
    assert sorted(found) == ["1", "2", "3"]
    assert (found["1"].text, found["1"].hashtags, found["1"].label) == ('Line\nbreak, "quote", \\ and é', ["spark"], 1)
    assert (found["2"].text, found["2"].favorite_count) == ("", 2**62)
    for broken in ('[{"id_str": "4"}', '[{"id_str": "4"}] [{"id_str": "5"}]', '[{"id_str": "4", "favorite_count": "many"}]', ""):
        (folder / "d.json").write_text(broken)
        with pytest.raises(Exception):
            ingest.load_corpus_files(spark, str(folder), out)
        assert spark.read.parquet(out).count() == 3
