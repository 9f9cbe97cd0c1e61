"""Plan-level stream jobs resume from their checkpoint without adding rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import posts as P
from postsift.operators.track import track_matches
from postsift.plans import ingest, stream
from postsift.schemas import FEED_LINE_DDL
from postsift.session import new_run_dir, read_table
from postsift.sources import feed
from postsift.streaming import classify as C
from postsift.streaming import feed_scores


def test_ingest_stream_restart_adds_nothing(spark, sf_small):
    out = new_run_dir(spark, "ingest-restart")
    first = ingest.ingest_post_stream(spark, sf_small, out=out)
    keys = sorted((r.source_file, r.line_no) for r in first.select("source_file", "line_no").collect())
    assert len(keys) == len(set(keys)) > 0
    again = ingest.ingest_post_stream(spark, sf_small, out=out)
    assert sorted((r.source_file, r.line_no) for r in again.select("source_file", "line_no").collect()) == keys
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert bad == ingest.quarantine_bad_posts(spark, sf_small).where(F.col("source_file").startswith("stream/")).count()


def test_classifier_restart_keeps_outbox(spark, sf_small):
    out = stream.run_classifier(spark, sf_small, True, True, "classify-restart")
    before = sorted(tuple(r) for r in C.read_outbox(spark, out).select("batch_id", "id").collect())
    stream.run_classifier(spark, sf_small, True, True, "classify-restart", out=out)
    after = sorted(tuple(r) for r in C.read_outbox(spark, out).select("batch_id", "id").collect())
    assert before == after
    per_batch = C.read_outbox(spark, out).groupBy("batch_id").count().agg(F.max("count")).first()[0]
    assert per_batch is None or per_batch <= 20


def test_dedupe_matches_brute_force_on_odd_rows(spark, odd_dir):
    import os

    import pytest

    from tests.oracle import duckdb_rows
    if not os.path.exists(os.path.join(odd_dir, "posts_live.parquet")):
        pytest.skip("no odd tables")
    got = {r.id: r for r in stream.dedupe_stream_posts(spark, odd_dir).collect()}
    _, rows = duckdb_rows("""
        WITH ranked AS (
          SELECT id_str, received_at, created_at,
                 rank() OVER (PARTITION BY id_str ORDER BY received_at, favorite_count DESC NULLS LAST,
                                                       retweet_count DESC NULLS LAST) AS r
          FROM posts_live)
        SELECT id_str, received_at, list(created_at) FROM ranked WHERE r = 1 GROUP BY id_str, received_at""", odd_dir)
    assert len(got) == len(rows)
    for id_str, received_at, created in rows:
        r = got[id_str]
        assert r.received_at == received_at.replace(tzinfo=None)
        assert r.created_at in [c.replace(tzinfo=None) for c in created]


def test_feed_scores_are_the_same_in_any_split(spark, sf_small, tmp_path):
    """Lines of a post that arrive in other files, in any order, and after a restart change nothing."""
    lines = read_table(spark, sf_small, "feed_lines").where(F.col("source_file").startswith("stream/"))
    model, terms = stream.text_ngram_model(spark, sf_small), read_table(spark, sf_small, "tracked_terms")
    threshold = M.threshold_of(model)
    posts = feed.good_posts(feed.classify_lines(lines, allow_arrays=False), feed_scores.LINE)
    first = Window.partitionBy("id_str").orderBy(*feed_scores.LINE)
    firsts = P.normalize_unlabelled(posts.withColumn("n", F.row_number().over(first)).where("n = 1"), keep=feed_scores.LINE)
    tracked = track_matches(P.filter_language(firsts), terms, firsts.columns)
    expected = {r.id: (r.source_file, r.line_no, round(r.probability, 9), r.prediction)
                for r in M.score(model, tracked, threshold, ["id", "source_file", "line_no"]).collect()}
    assert len(expected) > 10

    cfg = C.ClassifyConfig(out=f"{tmp_path}/out", threshold=threshold)
    for part in range(2):
        rows = lines.where(F.pmod(F.xxhash64("value", "line_no"), F.lit(2)) == part)
        rows.repartition(2).write.mode("append").parquet(f"{tmp_path}/lines")
        arriving = spark.readStream.schema(FEED_LINE_DDL).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/lines")
        feed_scores.score_available(arriving, model, cfg, terms)
    found = feed_scores.read_scores(spark, cfg.out).collect()
    assert len(found) == len(expected)
    assert {r.id: (r.source_file, r.line_no, round(r.probability, 9), r.prediction) for r in found} == expected
    sent = [r.id for r in C.read_outbox(spark, cfg.out).select("id").collect()]
    assert len(sent) == len(set(sent)) and set(sent) <= {r.id for r in found}
    assert spark.read.parquet(f"{cfg.out}/quarantine").count() == feed.bad_lines(feed.classify_lines(lines, allow_arrays=False)).count()
