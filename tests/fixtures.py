"""Small post rows built by the tests. All posts, users and links are made up for the tests."""

from __future__ import annotations

import json

RAW_LINES = [
    '{"id_str":"1","text":"RT @ops: Tuning the cluster nodes #Spark http://t.co/a1","lang":"en","label":1,"favorite_count":3,"retweet_count":1,"entities":{"hashtags":[{"text":"Spark"}],"urls":[{"url":"http://t.co/a1"}]},"user":{"id":10,"description":"Data engineer","followers_count":100,"friends_count":50}}',
    '{"id_str":"2","text":"Cluster nodes and cluster logs #spark #BigData","lang":"en","label":1,"favorite_count":0,"retweet_count":0,"entities":{"hashtags":[{"text":"spark"},{"text":"BigData"}],"urls":[]},"user":{"id":11,"description":"Data engineer, runner","followers_count":7,"friends_count":9}}',
    '{"id_str":"3","text":"Don\'t miss our plug sale! #SPARK","lang":"en","label":0,"favorite_count":1,"retweet_count":0,"entities":{"hashtags":[{"text":"SPARK"}],"urls":[]},"user":{"id":12,"description":null,"followers_count":2,"friends_count":1}}',
    '{"id_str":"4","text":"Plug sale 50%","lang":"en","label":0,"entities":{"hashtags":[],"urls":[]},"user":{"id":13,"description":"","followers_count":0,"friends_count":0}}',
    '{"id_str":"5","text":"Une étincelle #spark","lang":"fr","favorite_count":0,"retweet_count":0,"entities":{"hashtags":[{"text":"spark"}],"urls":[]},"user":{"id":14,"description":"Poète","followers_count":5,"friends_count":5}}',
    '{"id_str":"6","text":"123 !!!","lang":"en"}',
    '{"id_str":"7","text":',
]


def feed_rows(lines: list[str], source: str = "labelled/node-000/export-00000.json", arrived="2026-03-01 00:00:00"):
    import datetime
    ts = datetime.datetime.fromisoformat(arrived)
    return [(source, i + 1, ts, v) for i, v in enumerate(lines)]


def post_json(id_str: str, text: str, lang: str = "en", label=None, tags=(), received=None, **extra) -> str:
    obj = {"id_str": id_str, "text": text, "lang": lang, "favorite_count": 0, "retweet_count": 0,
           "entities": {"hashtags": [{"text": t} for t in tags], "urls": []},
           "user": {"id": 1, "description": "made-up account", "followers_count": 1, "friends_count": 1}}
    if label is not None:
        obj["label"] = label
    obj.update(extra)
    return json.dumps(obj)
