"""Similarity groups against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from postsift.llm import jaccard, links, near, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts, percent):
    sets = {k: _shingles(text) for k, text in texts.items()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def _texts(seed=1):
    """Chains of edits of a few texts, texts with a common passage, and odd ones."""
    rng = random.Random(seed)
    passage = [f"shared{k}" for k in range(40)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A b C", "a b c d e f", "a b c d e g", "same words " * 3000, "same words " * 3001]
    for length in (5, 6, 8, 11, 20, 60, 300, 2500):
        for _ in range(4):
            words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            for _ in range(6):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(max(1, length // 60)):
                    at = rng.randrange(len(words))
                    words[at:at + 1] = rng.choice([[], ["new", "word"], [f"x{rng.randrange(10**6)}"]]) or ["y"]
    texts += [" ".join([f"u{rng.randrange(10**6)}" for _ in range(30)] + passage) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def _table(spark, texts):
    return spark.createDataFrame([(k, text, 1, "clash") for k, text in texts.items()], "doc_id long, text string, _key int, digest string").repartition(4)


@pytest.mark.parametrize("percent", [80, 65])
def test_joined_groups_match_brute_force(spark, percent):
    texts = _texts(percent)
    found = jaccard.similarity_groups(_table(spark, texts), percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _groups(texts, percent)
    assert len(found) == len(texts)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"), (None, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, jaccard.similarity_groups(table).collect())) == sorted(
        f"Row(doc_id={doc_id}, n_shingles={n}, component_id={group})" for doc_id, n, group in [(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 1, None)])
    assert jaccard.similarity_groups(table.limit(0)).count() == near.near_duplicate_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        own = np.unique(rng.integers(0, 2**48, size, dtype=np.uint64))
        # Take away and add as much as the threshold allows.
        removed = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        added = max(0, (100 * (size - removed)) // percent - size)
        other = np.unique(np.append(rng.permutation(own)[removed:], rng.integers(0, 2**48, added, dtype=np.uint64)))
        common, union = len(np.intersect1d(own, other)), len(np.union1d(own, other))
        assert 100 * common >= percent * union
        found, owner = jaccard.signatures(np.concatenate([own, other]), np.array([0, len(own), len(own) + len(other)]), percent)
        assert len(np.intersect1d(found[owner == 0], found[owner == 1])), (size, removed, added)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 3_000)
    monkeypatch.setattr(links, "BUCKET_SETS", 7)
    monkeypatch.setattr(links, "SHARED_SETS", 2)
    monkeypatch.setattr(links, "MARGIN", 0.75)
    texts = _texts(9)
    expected = _groups(texts, 80)
    found = near.near_duplicate_groups(_table(spark, texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
    kept = near.distinct_documents(_table(spark, texts))
    assert kept.columns == ["doc_id", "text", "_key", "digest"]
    assert {row.doc_id for row in kept.collect()} == {group for _, group in expected.values()}


def test_the_job_joins_at_80_percent(spark, tmp_path):
    texts = _texts(3)
    _table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.similar_documents(spark, str(tmp_path))
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()} == _groups(texts, 80)
