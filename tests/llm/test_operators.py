"""Corpus operators against brute force on small tables. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postsift.llm import exact, fingerprints, lm_scoring, mixing, near, owners, pieces, queries, substrings, suffixes, toxicity, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _id string, label int"


def _rows(count: int = 60, seed: int = 3) -> list[tuple]:
    """Texts with shared passages, copies and near copies, besides null, empty and very long ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}é" for k in range(400)]
    shared = [rng.choice(vocabulary) for _ in range(90)]
    texts = []
    for _ in range(count):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 150))]
        if rng.random() < 0.5:
            start = rng.randrange(40)
            words[5:5] = shared[start:start + rng.randrange(20, 50)]
        texts.append(" ".join(words))
    texts += [texts[0], texts[1] + " more", texts[2] + "\n", None, None, "", "  \t", "one", "one", "a b c", "x" * 5000, "line again " * 800, "line again " * 700]
    rng.shuffle(texts)
    return [(k, text, [None, "b", "a", "c"][k % 4], "clash", None) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _repeated(items: dict[int, list | bytes], length: int) -> dict[int, list[bool]]:
    first: dict = {}
    key = lambda part: part if isinstance(part, bytes) else tuple(part)
    for number in sorted(items):
        for k in range(len(items[number]) - length + 1):
            first.setdefault(key(items[number][k:k + length]), number)
    gone = {number: [False] * len(own) for number, own in items.items()}
    for number, own in items.items():
        for k in range(len(own) - length + 1):
            if first[key(own[k:k + length])] < number:
                gone[number][k:k + length] = [True] * length
    return gone


def test_repeated_passages_match_brute_force(documents):
    items = {row.doc_id: WORD.findall(row.text or "") for row in documents.collect()}
    gone = _repeated(items, 20)
    for row in substrings.remove_repeated_passages(documents, 20).collect():
        kept = " ".join(word for word, out in zip(items[row.doc_id], gone[row.doc_id], strict=True) if not out)
        assert (row.n_words, row.n_removed, row.text) == (len(items[row.doc_id]), sum(gone[row.doc_id]), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_strings_match_brute_force(documents):
    items = {row.doc_id: (row.text or "").encode() for row in documents.collect()}
    gone = _repeated(items, 50)
    for row in suffixes.remove_repeated_strings(documents).collect():
        out = gone[row.doc_id]
        assert bytes(row.kept) == bytes(byte for byte, removed in zip(items[row.doc_id], out, strict=True) if not removed)
        assert row.n_spans == sum(removed and (k == 0 or not out[k - 1]) for k, removed in enumerate(out))


def _rows_from_python(plan) -> list[int]:
    """How many rows each Python step of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_from_python(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_from_python(plan.plan())
    own = [plan.metrics().apply("pythonNumRowsReceived").value()] if kind == "MapInArrowExec" else []
    return own + [rows for k in range(plan.children().size()) for rows in _rows_from_python(plan.children().apply(k))]


def test_repeated_strings_need_no_row_for_each_document_and_owner(spark):
    # Made up for this test: every text holds ten of 400 passages, whose minimisers have many owners.
    draw = random.Random(5)
    passages = ["".join(draw.choices("abcdefghijklmnop ", k=80)) for _ in range(400)]
    rows = [(k, "".join(draw.sample(passages, 10))) for k in range(2000)]
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(found.collect()) == len(rows)
    steps = _rows_from_python(found._jdf.queryExecution().executedPlan())
    assert len(steps) >= 4 and max(steps) <= len(rows)


def test_exact_groups_keep_the_largest_id(documents):
    rows = {row.doc_id: row.text or "" for row in documents.collect()}
    for row in exact.duplicate_groups(documents, capacity=5).collect():
        group = [k for k, text in rows.items() if text == rows[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
    kept = exact.distinct_documents(documents, capacity=5)
    assert kept.columns == documents.columns and kept.count() == len(set(rows.values()))


def test_near_groups_match_brute_force(documents):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {row.doc_id: shingles(row.text) for row in documents.collect()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near.near_duplicate_groups(documents).collect()
    assert {row.doc_id: row.component_id for row in found} == group
    assert near.distinct_documents(documents).count() == len(set(group.values()))


def test_near_links_between_long_texts_are_not_lost(spark):
    """Pairs of long texts just above the threshold, where an estimate that is too low would drop them."""
    rng = random.Random(8)
    rows = []
    for k in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(1200)]
        edited = [f"new{j}" if j % 49 == 0 else word for j, word in enumerate(words)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(edited))]
    found = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert {row.doc_id: row.component_id for row in found} == {k: k - k % 2 for k in range(120)}


def test_mix_reaches_its_targets(documents, spark):
    plan = mixing.plan_copies(documents).collect()
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    for source in weights:
        own = [row for row in plan if row.source == source]
        assert sum(row.size * row.copies for row in own) == pytest.approx(own[0].target, rel=0.05)
        assert own[0].target <= 3 * own[0].source_size + 1e-6 and max(row.copies for row in own) <= 3
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(sum(row.size for row in plan))
    assert mixing.mix_sources(documents).count() == sum(row.copies for row in plan)
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_takes_what_fits_beside_texts_longer_than_the_room(spark):
    sizes = {"a": [1000], "b": [400, 50, 50], "c": [300, 200]}
    rows = [(k, "word " * size, source) for k, (source, size) in enumerate((source, size) for source, own in sizes.items() for size in own)]
    plan = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(5, 1, 1), share=0.7).collect()
    assert {row.source: row.target for row in plan} == pytest.approx({"a": 1000, "b": 200, "c": 200})
    assert {row.doc_id: row.copies for row in plan} == {0: 1, 1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    plan = mixing.plan_copies(spark.createDataFrame([(0, "word " * 300, "a")], "doc_id long, text string, source string"), share=0.8).collect()
    assert [row.copies for row in plan] == [1]


def test_pieces_round_trip_and_best_score(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {row.doc_id: row.text for row in documents.collect()}
    assert {row.doc_id: row.text for row in pieces.decode(pieces.encode(documents, model), model).collect()} == texts
    small = pieces.Pieces([("a", -1.0), ("ab", -1.5), ("b", -1.2), ("ba", -0.9), ("aba", -2.6), ("▁", -1.0)], list(range(256)))
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("abc▁") for _ in range(rng.randrange(1, 60)))
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - 3), end):
                score = small.scores[small.ids[text[start:end]]] if text[start:end] in small.ids else small.unknown if end == start + 1 else -1e9
                best[end] = max(best[end], best[start] + score)
        path = list(small.segment(text))
        assert "".join(text[a:b] for a, b, _ in path) == text
        assert sum(small.scores[k] if k >= 0 else small.unknown for *_, k in path) == pytest.approx(best[-1])


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(5)
    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))]
        return " ".join([*words, *(["you", rng.choice(["zork", "blarg"])] if toxic else [])])
    rows = [(k, text(k % 5 == 0), k % 5 == 0) for k in range(600)] + [(700, None, False), (701, "", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = table.where("doc_id < 400").selectExpr("doc_id", "cast(toxic AS int) AS toxic")
    scored = toxicity.score(table, toxicity.train(table, labels)).where("doc_id >= 400").collect()
    assert sum((row.toxicity >= 0.3) == row.toxic for row in scored) >= 0.95 * len(scored)
    assert {row.toxicity for row in toxicity.score(table, toxicity.train(table, labels.limit(0))).collect()} == {0.0}


def test_toxicity_learns_an_insult_that_always_follows_the_same_word(spark):
    rng = random.Random(7)
    def text(toxic):
        words = [rng.choice(["you", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(20, 200))]
        at = rng.randrange(len(words))
        return " ".join([*words[:at], *(["you", "zork"] if toxic else []), *words[at:]])
    table = spark.createDataFrame([(k, text(k % 8 == 0), k % 8 == 0) for k in range(1200)], "doc_id long, text string, toxic boolean")
    labels = table.where("doc_id < 800").selectExpr("doc_id", "cast(toxic AS int) AS toxic")
    scored = toxicity.score(table, toxicity.train(table, labels)).where("doc_id >= 800").collect()
    assert sum(row.toxicity >= 0.3 for row in scored if row.toxic) >= 0.95 * sum(row.toxic for row in scored)
    assert sum(row.toxicity >= 0.3 for row in scored if not row.toxic) <= 0.05 * len(scored)


def test_language_models_prefer_target_like_texts(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(f"{'good' if k % 2 else 'other'}{rng.randrange(30)}" for _ in range(50))) for k in range(200)] + [(200, None), (201, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {row.doc_id: row.score for row in lm_scoring.score(table, lm_scoring.fit(table.selectExpr("text", "doc_id % 2 = 1 AND doc_id < 100 AS is_target"))).collect()}
    assert min(scores[k] for k in range(101, 200, 2)) > max(scores[k] for k in range(100, 200, 2))
    assert scores[200] == scores[201] == 0


def test_target_model_counts_every_good_document(spark, tmp_path):
    rng = random.Random(8)
    rows = [(k, f"w{rng.randrange(50)} w{rng.randrange(50)}") for k in range(25_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(25_000).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    # All documents are good, so both models are the same.
    assert {row.score for row in queries.language_model_scores(spark, str(tmp_path)).select("score").collect()} == {0.0}


def test_unknown_words_keep_their_counts(spark):
    rows = [(k, f"often often often rare{k}", k < 10) for k in range(40)] + [(40, "unseen", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    found = {row.doc_id: row for row in lm_scoring.score(table, lm_scoring.fit(table, 1)).collect()}[40]
    assert found.background_loss == pytest.approx(-math.log(0.4 * 42 / 163), abs=1e-5)
    assert found.target_loss == pytest.approx(-math.log(0.4 * 11 / 42), abs=1e-5)


def test_pairs_asked_from_owners_score_like_pairs_looked_up_in_place(documents):
    marked = documents.unionByName(documents.where("doc_id = 3")).selectExpr("doc_id", "text", "doc_id % 3 = 0 AS is_target")
    scores = [{(row.doc_id, row.n_words, row.background_loss, row.target_loss) for row in lm_scoring.score(marked, lm_scoring.fit(marked, 300, pairs)).collect()}
              for pairs in (5, 100_000)]
    assert scores[0] == scores[1] and len(scores[0]) == documents.count()
    words = {row.doc_id: WORD.findall((row.text or "").lower()) for row in marked.collect()}
    rows = [(row.is_target, words[row.doc_id]) for row in marked.collect()]
    full = {row.doc_id: row.background_loss for row in lm_scoring.score(marked, lm_scoring.fit(marked, 60_000, 5)).collect()}
    single = Counter(word for _, own in rows for word in own)
    pair = Counter(two for _, own in rows for two in zip(own, own[1:]))
    total = sum(single.values()) + len(single) + 1
    for number, own in words.items():
        chances = [0.4 * (single[b] + 1) / total + (0.6 * pair[a, b] / single[a] if a else 0) for a, b in zip([None, *own], own)]
        assert full[number] == pytest.approx(-sum(map(math.log, chances)) / max(len(own), 1), abs=1e-5)


def test_url_rules_and_trees(spark):
    rules = {"org/": "allow", "b.org/x": "block"}
    given = [None, "no scheme", "http://A.B.org/x1?q", "https://b.org/y", "ftp://xb.org", "http://n.net/bad-1", "http://n.net#f/x"]
    table = spark.createDataFrame([(k, url) for k, url in enumerate(given)], "page_id long, url string")
    ruled = urls.apply_rules(table, rules)
    found = {row.page_id: row for row in urls.judge_urls(ruled, urls.label_by_rules(ruled)).collect()}
    assert [found[k].rule for k in range(7)] == [None, None, "b.org/x", "org/", None, None, None]
    assert (found[2].host, found[2].path, found[2].verdict, found[6].host, found[6].path) == ("a.b.org", "/x1", "block", "n.net", "")


def test_fingerprints_estimate_likeness_and_containment(documents, spark):
    marked = documents.withColumn("mark", fingerprints.fingerprint("text")).collect()
    assert len({(row.text or "", row.mark) for row in marked}) == len({row.text or "" for row in marked})
    assert all(bool(row.mark) == bool(WORD.findall(row.text or "")) for row in marked)

    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(8000)]
    pairs = [(" ".join(words), " ".join(words[:share * 80]), share / 100) for share in (100, 75, 50, 10)]
    found = (spark.createDataFrame(pairs, "whole string, part string, share double")
             .withColumns({name: fingerprints.fingerprint(name) for name in ("whole", "part")})
             .select("share", fingerprints.likeness(F.col("whole"), F.col("part")).alias("like"),
                     fingerprints.containment(F.col("part"), F.col("whole")).alias("inside"), fingerprints.containment(F.col("whole"), F.col("part")).alias("covered")))
    for row in found.collect():
        assert row.inside == 1.0 and row["like"] == pytest.approx(row["share"], abs=0.05) and row.covered == pytest.approx(row["share"], abs=0.05)


def test_small_batches_are_counted_together():
    batch = pa.record_batch([pa.array(["one two", "two three"]), pa.array([True, False])], ["text", "is_target"])
    packed = list(lm_scoring._counts(2)(iter([batch] * 3)))
    assert len(packed) == 1
    n, n_target = (np.concatenate([np.frombuffer(value, np.uint32) for value in packed[0].column(name).to_pylist()]) for name in ("n", "n_target"))
    assert sorted(zip(n.tolist(), n_target.tolist(), strict=True)) == [(3, 0), (3, 3), (6, 3)]


def test_remembered_words_are_bounded():
    vocabulary = pieces.Pieces([("a", -1.0), ("▁", -1.0)], list(range(2, 258)))
    for low in range(0, 400_000, 50_000):
        vocabulary.encode(" ".join(map(str, range(low, low + 50_000))))
    assert len(vocabulary.words) <= 250_001


def test_sorted_minimisers_are_packed_tightly():
    minimisers = np.sort(np.random.default_rng(3).integers(0, 1 << 40, 100_000, dtype=np.uint64))
    owner = np.arange(len(minimisers)) % 4
    batch = owners.packed(owner, 4, {"minimisers": minimisers, "ids": np.arange(len(minimisers))})
    assert sum(len(part) for part in batch.column("minimisers").to_pylist()) < 4 * len(minimisers)
    for k, share in enumerate(owners.by_owner(iter([batch]))):
        assert (share["minimisers"] == minimisers[owner == k]).all() and (share["ids"] % 4 == k).all()
