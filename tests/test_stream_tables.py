"""Stream jobs over tables kept as folders of several files, in no order of time.

All posts are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from postsift.plans import ingest, stream
from postsift.schemas import ENTITIES_DDL, FEED_LINE_DDL, RAW_POST_DDL, USER_DDL
from postsift.streaming import runner
from tests.fixtures import feed_rows, post_json

T0 = datetime.datetime(2026, 3, 2)
B0 = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp()) // 60
LIVE = (f"id_str string, created_at timestamp, received_at timestamp, text string, lang string, "
        f"favorite_count bigint, retweet_count bigint, entities {ENTITIES_DDL}, user {USER_DDL}")
ON_TOPIC, OFF_TOPIC = "cluster nodes replica compaction", "gin olive cocktail evening"
# (id, text, minute) of each file, the latest minute first.
FILES = [[("a", ON_TOPIC, 9), ("b", OFF_TOPIC, 9)], [("c", ON_TOPIC, 5), ("a", ON_TOPIC, 9)], [("d", ON_TOPIC, 0), ("e", OFF_TOPIC, 0)]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labelled = [post_json(str(k), OFF_TOPIC if k % 2 else ON_TOPIC, label=1 - k % 2) for k in range(60)]
    parsed = spark.createDataFrame([(line,) for line in labelled], "value string").select(F.from_json("value", RAW_POST_DDL).alias("p"))
    parsed.select("p.*").write.parquet(f"{folder}/posts_labelled.parquet")
    spark.createDataFrame([(1, "cluster", "keyword", True, T0)], "term_id bigint, term string, kind string, active boolean, added_at timestamp") \
        .write.parquet(f"{folder}/tracked_terms.parquet")
    for k, posts in enumerate(FILES):
        times = [(T0 + datetime.timedelta(minutes=minute)).isoformat() for _, _, minute in posts]
        lines = [post_json(name, text, created_at=at, received_at=at) for (name, text, _), at in zip(posts, times, strict=True)]
        live = spark.createDataFrame([(line,) for line in lines], "value string").select(F.from_json("value", LIVE).alias("p"))
        live.select("p.*").coalesce(1).write.mode("append").parquet(f"{folder}/posts_live.parquet")
        rows = feed_rows(lines, f"stream/{k}.json", times[0])
        spark.createDataFrame(rows, FEED_LINE_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    return folder


@pytest.mark.parametrize(("job", "columns", "expected"), [
    (stream.cap_per_batch, ["batch_id", "id"], [(B0, "d"), (B0 + 5, "c"), (B0 + 9, "a")]),
    (stream.dedupe_stream_posts, ["id"], [("a",), ("b",), ("c",), ("d",), ("e",)]),
    (stream.classify_stream, ["batch_id", "id"], [(B0, "d"), (B0 + 5, "c"), (B0 + 9, "a")]),
    (stream.notify_sink, ["id", "payload"], [(name, f'[{{"Id":"{name}"}}]') for name in "acd"]),
    (stream.notification_payload, ["batch_id", "n_ids"], [(B0, 1), (B0 + 5, 1), (B0 + 9, 1)]),
    (stream.stream_batch_summary, ["batch_id", "received", "notified"], [(B0, 2, 1), (B0 + 5, 1, 1), (B0 + 9, 3, 1)]),
    (stream.tracked_term_counts, ["batch_id", "posts", "distinct_ids"], [(B0, 1, 1), (B0 + 5, 1, 1), (B0 + 9, 2, 1)]),
    (ingest.read_post_stream, ["id_str"], [("a",), ("a",), ("b",), ("c",), ("d",), ("e",)]),
    (ingest.ingest_post_stream, ["id"], [("a",), ("a",), ("b",), ("c",), ("d",), ("e",)]),
    (stream.classify_feed_stream, ["id"], [("a",), ("c",), ("d",)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_every_file_of_a_table_is_read(spark, tables, monkeypatch, job, columns, expected):
    monkeypatch.setattr(runner, "TRIGGER_BYTES", 1)  # one file at a time
    assert sorted(tuple(row) for row in job(spark, tables).select(*columns).collect()) == expected
