import json
import os
import re

import pytest

from postsift.operators import posts as P
from postsift.schemas import FEED_LINE_DDL
from postsift.sources import feed
from tests.fixtures import RAW_LINES, feed_rows

BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


def _reject(*_):
    raise ValueError("not RFC 8259")


def _int_ok(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63)


def _str_ok(v):
    return v is None or isinstance(v, str)


def _objects(v, member):
    return v is None or (isinstance(v, list) and all(isinstance(e, dict) and _str_ok(e.get(member)) for e in v))


def python_post_ok(p) -> bool:
    """Brute-force statement of a good post, independent of Spark."""
    if not isinstance(p, dict) or not isinstance(p.get("id_str"), str) or p["id_str"] == "":
        return False
    if not all(_str_ok(p.get(k)) for k in ("text", "lang")):
        return False
    if not all(_int_ok(p.get(k)) for k in ("label", "favorite_count", "retweet_count")):
        return False
    e, u = p.get("entities"), p.get("user")
    if e is not None and not (isinstance(e, dict) and _objects(e.get("hashtags"), "text") and _objects(e.get("urls"), "url")):
        return False
    if u is not None and not (isinstance(u, dict) and _str_ok(u.get("description"))
                              and all(_int_ok(u.get(k)) for k in ("id", "followers_count", "friends_count"))):
        return False
    return True


def python_verdict(value: str, allow_arrays: bool):
    if BLANK.fullmatch(value):
        return "blank", 0
    try:
        obj = json.loads(value, parse_constant=_reject)
    except ValueError:
        return "bad", 0
    posts = [obj] if isinstance(obj, dict) else (obj if allow_arrays and isinstance(obj, list) else None)
    if posts is None or not all(python_post_ok(p) for p in posts):
        return "bad", 0
    return "good", len(posts)


def _check_against_brute_force(spark, lines_df):
    rows = lines_df.collect()
    for prefix, arrays in (("labelled/", True), ("stream/", False)):
        subset = [r for r in rows if r.source_file.startswith(prefix)]
        expected_bad = {(r.source_file, r.line_no) for r in subset if python_verdict(r.value, arrays)[0] == "bad"}
        expected_posts = sum(python_verdict(r.value, arrays)[1] for r in subset)
        lines = lines_df.where(lines_df.source_file.startswith(prefix))
        classified = feed.classify_lines(lines, allow_arrays=arrays)
        bad = {(r.source_file, r.line_no) for r in feed.bad_lines(classified).collect()}
        assert bad == expected_bad, (prefix, sorted(bad ^ expected_bad)[:5])
        assert feed.good_posts(classified, ["source_file", "line_no"]).count() == expected_posts


def test_feed_lines_match_brute_force(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        path = os.path.join(folder, "feed_lines.parquet")
        if os.path.exists(path):
            _check_against_brute_force(spark, spark.read.parquet(path))


# Made-up dirty lines: wrong types, non-objects, a byte-order mark, trailing text.
DIRTY = ['{"id_str":2}', '{"id_str":"3","label":1.5}', 'null', '[]', '{}', '﻿{"id_str":"5"}',
         '[{"id_str":"6"},{"id_str":"7"}]', '{"id_str":"8","label":99999999999999999999}',
         '{"id_str":"9","entities":{"hashtags":[{"text":5}]}}', '{"id_str":"10","user":"x"}', '   ',
         '{"id_str":"11","text":"x"} junk', '{"id_str":"12","favorite_count":"3"}', '{"id_str":""}',
         '{"id_str":"13","extra":{"a":[1,{"b":null}]},"lang":null}',
         '{"id_str":"x","id_str":"14","extra":1,"extra":2}', '{"id_str":"15"}]', '{"id_str":"16"}}']


def test_dirty_lines(spark):
    df = spark.createDataFrame(feed_rows(RAW_LINES + DIRTY), FEED_LINE_DDL)
    _check_against_brute_force(spark, df)
    classified = feed.classify_lines(df, allow_arrays=True)
    good = {r.id_str: r.element for r in feed.good_posts(classified, ["source_file", "line_no"]).collect()}
    assert good == {"1": 0, "2": 0, "3": 0, "4": 0, "5": 0, "6": 0, "13": 0, "14": 0, "7": 1}
    stream = feed.classify_lines(df, allow_arrays=False)
    assert "7" not in {r.id_str for r in feed.good_posts(stream, ["line_no"]).collect()}


def test_array_file_layout(spark, tmp_path):
    arr = "[\n" + ",\n".join(RAW_LINES[:6]) + "\n]"
    (tmp_path / "export.json").write_text(arr, encoding="utf-8")
    (tmp_path / "lines.json").write_text("\n".join(RAW_LINES) + "\n", encoding="utf-8")
    whole = feed.read_feed_files(spark, str(tmp_path / "export.json"), layout="whole_file")
    posts = feed.good_posts(feed.classify_lines(whole, allow_arrays=True), ["source_file", "line_no"])
    assert sorted(r.id_str for r in posts.collect()) == ["1", "2", "3", "4", "5", "6"]
    lines = feed.read_feed_files(spark, str(tmp_path / "lines.json"), layout="lines")
    classified = feed.classify_lines(lines, allow_arrays=True)
    assert [r.line_no for r in feed.bad_lines(classified).collect()] == [7]
    flat = P.normalize_posts(feed.good_posts(classified, ["line_no"]))
    assert flat.count() == 6
    with pytest.raises(ValueError):
        feed.read_feed_files(spark, str(tmp_path), layout="xml")


def test_labelled_ingest_writes_every_good_post_once(spark, sf_small):
    from postsift.plans import ingest
    written = ingest.ingest_labelled_posts(spark, sf_small)
    assert written.columns == ["source_file", "line_no", "element", "id", "text", "favorite_count", "hashtags",
                               "urls", "retweet_count", "user_followers", "user_friends_count", "user_description",
                               "label", "lang"]
    keys = [(r.source_file, r.line_no, r.element) for r in written.select("source_file", "line_no", "element").collect()]
    assert len(keys) == len(set(keys)) == ingest.read_posts(spark, sf_small).count()
    assert written.where("label IS NULL OR favorite_count IS NULL OR hashtags IS NULL").count() == 0
