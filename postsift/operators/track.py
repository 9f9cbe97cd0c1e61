"""Match posts against tracked hashtags and keywords.

A term is normalized by trimming white space, lower-casing and collapsing
inner white space. ``#x`` matches a post whose lower-cased hashtag entities
include ``x`` exactly. A keyword matches when the lower-cased text holds its
words in a row, separated by white space, with no letter or digit right
before or after.

The terms are a small table, kept by hand. They become one literal index with a
slot for each value of a hash: hashtags stand in the slot of their tag, keywords in
that of their longest run of letters and digits, which a matching text must hold as
a whole. A post looks up its own tags and words, and only terms found there are
compared. So a post costs about the same with twenty terms and with thousands, and
there is no join and no shuffle.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WS = r"[ \t\n\x0B\f\r]"
_EDGE = r"[\p{L}\p{N}]"
_INDEX_TYPE = "array<array<struct<id:bigint,word:string,pattern:string>>>"


def _java_quote(w: str) -> str:
    return r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E"


def _longest_run(text: str) -> str:
    """The longest run of letters and digits, or '' without any."""
    spaced = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text)
    return max(spaced.split(" "), key=len)


def _index(entries: list[dict]) -> Column:
    """A literal list of slots; an entry stands in the slot that its word's checksum names."""
    slots: list[list[dict]] = [[] for _ in range(2 * len(entries) + 1)]
    for entry in entries:
        slots[zlib.crc32(entry["word"].encode()) % len(slots)].append(entry)
    return F.from_json(F.lit(json.dumps(slots)), _INDEX_TYPE)


def _found(words: Column, entries: list[dict]) -> Column:
    """The index entries whose word is among ``words``."""
    index, size = _index(entries), 2 * len(entries) + 1
    return F.flatten(F.transform(F.filter(words, lambda w: w.isNotNull()), lambda w: F.filter(
        F.get(index, (F.crc32(w) % size).cast("int")), lambda entry: entry.getField("word") == w)))


def matched_term_ids(terms: list[tuple], text: str = "text", hashtags: str = "hashtags") -> Column:
    """Sorted distinct ids of the terms (``term_id, term, kind``) that a row matches, as one expression."""
    tags, keywords, unindexed = [], [], []
    for term_id, term, kind in terms:
        norm = normalized(term)
        if kind == "hashtag":
            tags.append({"id": term_id, "word": norm.removeprefix("#"), "pattern": ""})
        elif kind == "keyword":
            pattern = f"(?<!{_EDGE})" + f"{_WS}+".join(_java_quote(w) for w in norm.split(" ")) + f"(?!{_EDGE})"
            word = _longest_run(norm)
            (keywords if word else unindexed).append({"id": term_id, "word": word, "pattern": pattern})
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    hits = [F.array().cast("array<bigint>")]
    if tags:
        hits.append(F.transform(_found(F.coalesce(F.col(hashtags), F.array().cast("array<string>")), tags), lambda entry: entry.getField("id")))
    if keywords:
        words = F.array_distinct(F.split(lowered, f"[^{_EDGE[1:]}+"))
        hits.append(F.transform(F.filter(_found(words, keywords), lambda entry: F.regexp_like(lowered, entry.getField("pattern"))),
                                lambda entry: entry.getField("id")))
    hits += [F.when(F.regexp_like(lowered, F.lit(entry["pattern"])), F.array(F.lit(entry["id"]))).otherwise(hits[0]) for entry in unindexed]
    return F.array_sort(F.array_distinct(F.concat(*hits)))


def normalized(term: str) -> str:
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", term.strip(" \t\n\x0b\f\r")).lower()


def track_matches(posts: DataFrame, terms: DataFrame, keep: list[str],
                  text: str = "text", hashtags: str = "hashtags", active_only: bool = True) -> DataFrame:
    """Rows of ``posts`` matching at least one active term: ``keep`` plus ``term_ids``.

    Repeated rows stay repeated. ``posts`` needs ``text`` and lower-cased ``hashtags``.
    """
    used = terms.where("active") if active_only else terms
    known = [tuple(row) for row in used.select("term_id", "term", "kind").collect()]
    out = posts.select(*keep, matched_term_ids(known, text, hashtags).alias("term_ids"))
    return out.where(F.size("term_ids") > 0)


def post_term_pairs(posts: DataFrame, terms: DataFrame, keep: list[str], active_only: bool = True) -> DataFrame:
    """One row per matching (post row, term): ``keep`` plus ``term_id``."""
    return track_matches(posts, terms, keep, active_only=active_only).select(*keep, F.explode("term_ids").alias("term_id"))
