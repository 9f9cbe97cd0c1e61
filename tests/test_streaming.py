"""Streams over files the tests write: scoring, capping, notification, restart, dedupe.

All posts are made up for the tests.
"""

import datetime
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from postsift.operators import models as M
from postsift.operators import recipes as R
from postsift.schemas import ENTITIES_DDL, USER_DDL
from postsift.streaming import classify as C
from postsift.streaming.dedupe import best_deliveries, first_delivery_writer, read_first_deliveries, with_raw_counts
from postsift.streaming.notify import FileSender
from postsift.streaming.runner import run_available
from postsift.operators import posts as P
from tests.fixtures import post_json

LIVE_SCHEMA = (f"id_str string, created_at timestamp, received_at timestamp, text string, lang string, "
               f"favorite_count bigint, retweet_count bigint, entities {ENTITIES_DDL}, user {USER_DDL}")
T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def _model(spark):
    rows = [(str(i), "cluster nodes replica compaction", 1) for i in range(6)] + \
           [(str(10 + i), "gin olive cocktail evening", 0) for i in range(6)]
    df = spark.createDataFrame(rows, "id string, text string, label bigint").withColumn(
        "user_description", F.lit(None).cast("string")).withColumn("hashtags", F.array().cast("array<string>"))
    recipe = R.text_counts_recipe(50)
    return R.feature_pipeline(recipe, M.naive_bayes(1.0, 0.67)).fit(M.with_class_label(df))


def _write(folder, name, posts, minute):
    os.makedirs(folder, exist_ok=True)
    lines = []
    for k, (pid, text, lang) in enumerate(posts):
        rec = json.loads(post_json(pid, text, lang, tags=["spark"]))
        ts = T0 + datetime.timedelta(minutes=minute, seconds=k % 50)
        rec["created_at"] = rec["received_at"] = ts.isoformat()
        lines.append(json.dumps(rec))
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _run(spark, src, out, model, sender=None):
    cfg = C.ClassifyConfig(out=out, threshold=0.67, cap=20, english_only=True, tracked_only=False)
    stream = spark.readStream.schema(LIVE_SCHEMA).option("maxFilesPerTrigger", 1).json(src)
    C.classify_available(stream, model, cfg, None, sender or FileSender(f"{out}/messages"))


def _messages(spark, out):
    if not glob.glob(f"{out}/messages/*/*/*.json"):
        return []
    return sorted((r.batch_id, r.body) for r in spark.read.json(f"{out}/messages").collect())


def test_stream_cap_notify_and_restart(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    model = _model(spark)
    _write(src, "f1.json", [("1", "cluster nodes", "en"), ("2", "cluster compaction", "en"), ("3", "replica nodes", "en"),
                            ("4", "gin olive", "en"), ("5", "cocktail evening", "en"), ("6", "cluster nodes", "fr")], 0)
    _write(src, "f2.json", [(f"p{i:02d}", "cluster nodes replica" + " compaction" * (i % 3), "en") for i in range(25)], 1)
    _write(src, "f3.json", [("n1", "gin olive", "en"), ("n2", "cocktail", "en")], 2)
    _run(spark, src, out, model)
    outbox = C.read_outbox(spark, out).collect()
    by_batch = {}
    for r in outbox:
        by_batch.setdefault(r.batch_id, []).append(r)
    b0 = T0.replace(tzinfo=datetime.timezone.utc).timestamp() // 60
    assert sorted(r.id for r in by_batch[b0]) == ["1", "2", "3"]
    assert len(by_batch[b0 + 1]) == 20 and b0 + 2 not in by_batch
    top = sorted(by_batch[b0 + 1], key=lambda r: r.position)
    assert all(a.log_odds > b.log_odds or (a.log_odds == b.log_odds and a.id < b.id) for a, b in zip(top, top[1:]))
    messages = _messages(spark, out)
    assert [batch for batch, _ in messages] == [b0, b0 + 1]
    assert messages[0][1] == '[{"Id":"1"},{"Id":"2"},{"Id":"3"}]'
    before = sorted((r.batch_id, r.id) for r in outbox)
    _run(spark, src, out, model)
    assert sorted((r.batch_id, r.id) for r in C.read_outbox(spark, out).collect()) == before
    _write(src, "f4.json", [("q1", "cluster nodes", "en")], 3)
    _run(spark, src, out, model)
    after = sorted((r.batch_id, r.id) for r in C.read_outbox(spark, out).collect())
    assert after == sorted(before + [(b0 + 3, "q1")])
    assert _messages(spark, out) == [*messages, (b0 + 3, '[{"Id":"q1"}]')]


def test_a_minute_in_several_files_sends_one_message(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for k, (pid, minute) in enumerate([("1", 0), ("2", 0), ("3", 1), ("late", 0), ("4", 2), ("5", 3), ("too late", 0), ("6", 3)]):
        _write(src, f"{k}.json", [(pid, "cluster nodes", "en")], minute)
        os.utime(os.path.join(src, f"{k}.json"), (1_700_000_000 + k, 1_700_000_000 + k))
    _run(spark, src, out, _model(spark))
    b0 = T0.replace(tzinfo=datetime.timezone.utc).timestamp() // 60
    assert _messages(spark, out) == [(b0, '[{"Id":"1"},{"Id":"2"},{"Id":"late"}]'), (b0 + 1, '[{"Id":"3"}]'),
                                     (b0 + 2, '[{"Id":"4"}]'), (b0 + 3, '[{"Id":"5"},{"Id":"6"}]')]
    assert spark.read.parquet(f"{out}/scored").where("id = 'too late'").count() == 1


def test_rows_without_id_or_time_go_to_quarantine(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write(src, "a.json", [("1", "cluster nodes", "en"), ("", "cluster nodes", "en")], 0)
    with open(f"{src}/a.json", "a", encoding="utf-8") as f:
        f.write(post_json("2", "cluster nodes") + "\n")
    _run(spark, src, out, _model(spark))
    assert [r.id for r in C.read_outbox(spark, out).collect()] == ["1"]
    assert sorted(r.id_str for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["", "2"]


def test_stream_without_a_match_has_an_empty_outbox(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write(src, "a.json", [("1", "gin olive", "en"), ("2", "cocktail evening", "fr")], 0)
    _run(spark, src, out, _model(spark))
    assert C.read_outbox(spark, out).count() == 0 and not _messages(spark, out)
    assert [(r.received, r.english, r.positive, r.notified) for r in C.read_summary(spark, out).collect()] == [(2, 1, 0, 0)]


def test_failed_send_stops_the_stream_and_is_repeated(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    model = _model(spark)
    _write(src, "a.json", [("1", "cluster nodes", "en")], 0)

    def refuse(batch_id, payload, content_type):
        raise ConnectionError("receiver is down")

    with pytest.raises(Exception, match="receiver is down"):
        _run(spark, src, out, model, refuse)
    _run(spark, src, out, model)
    assert len(_messages(spark, out)) == 1
    assert [r.id for r in C.read_outbox(spark, out).collect()] == ["1"]


def test_batch_spanning_micro_batches_merges_exactly(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    model = _model(spark)
    _write(src, "a.json", [(f"a{i:02d}", "cluster nodes", "en") for i in range(15)], 0)
    _write(src, "b.json", [(f"b{i:02d}", "cluster nodes replica compaction", "en") for i in range(15)], 0)
    _run(spark, src, out, model)
    rows = C.read_outbox(spark, out).collect()
    assert len(rows) == 20 and sum(r.id.startswith("b") for r in rows) == 15


def test_dedupe_keeps_first_delivery_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)

    def put(name, recs):
        with open(os.path.join(src, name), "w") as f:
            for pid, minute, fav in recs:
                rec = json.loads(post_json(pid, "cluster", favorite_count=fav))
                rec["created_at"] = T0.isoformat()
                rec["received_at"] = (T0 + datetime.timedelta(minutes=minute)).isoformat()
                f.write(json.dumps(rec) + "\n")

    def run():
        raw = with_raw_counts(spark.readStream.schema(LIVE_SCHEMA).option("maxFilesPerTrigger", 1).json(src))
        flat = P.normalize_unlabelled(raw, keep=["created_at", "received_at", "raw_favorite_count", "raw_retweet_count"])
        run_available(best_deliveries(flat), f"{out}/checkpoint", output_mode="update",
                      foreach_batch=first_delivery_writer(out), stateful=True)
        return {r.id: r for r in read_first_deliveries(spark, out).collect()}

    put("1.json", [("x", 0, 1), ("x", 0, 5), ("y", 1, None)])
    got = run()
    assert got["x"].favorite_count == 5 and set(got) == {"x", "y"}
    put("2.json", [("x", 7, 9), ("z", 8, 0)])
    got = run()
    assert set(got) == {"x", "y", "z"} and got["x"].received_at.minute == 0
    assert read_first_deliveries(spark, out).count() == 3
    # A new post that arrives late, and one received at the same time as the last of the batch before.
    put("3.json", [("late", 3, 1), ("tie", 8, 2), ("y", 9, 7)])
    assert set(run()) == {"x", "y", "z", "late", "tie"}
    assert read_first_deliveries(spark, out).count() == 5
    put("4.json", [("y", 9, 50)])
    assert len(run()) == 5 and read_first_deliveries(spark, out).count() == 5


def test_service_stops_between_batches_and_resumes(spark, tmp_path):
    from postsift.streaming.runner import stop_gracefully
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    model = _model(spark)
    _write(src, "f1.json", [("1", "cluster nodes", "en"), ("2", "gin olive", "en")], 0)
    cfg = C.ClassifyConfig(out=out, threshold=0.67, cap=20, english_only=True, tracked_only=False)
    stream = spark.readStream.schema(LIVE_SCHEMA).json(src)
    query = run_available(stream, f"{out}/checkpoint", foreach_batch=C.batch_writer(model, cfg, None),
                          processing_time="1 second")
    query.processAllAvailable()
    stop_gracefully(query)
    assert not query.isActive
    C.close_batches(spark, cfg)
    assert [r.id for r in C.read_outbox(spark, out).collect()] == ["1"]
    _write(src, "f2.json", [("3", "cluster replica", "en")], 1)
    _run(spark, src, out, model)
    assert sorted(r.id for r in C.read_outbox(spark, out).collect()) == ["1", "3"]
