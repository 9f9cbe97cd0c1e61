import struct
from pyspark.sql import functions as F
from postsift.operators import recipes as R
from postsift.operators.vocabulary import fit_vocabulary, term_stats

# Term lists of four made-up posts after cleaning and stop-word removal.
TOKENS = [("1", ["rt", "tuning", "cluster", "nodes", "spark"]),
          ("2", ["cluster", "nodes", "cluster", "logs", "spark", "bigdata"]),
          ("3", ["dont", "miss", "plug", "sale", "spark"]),
          ("4", ["plug", "sale"])]


def test_vocabulary_order_and_tie_break(spark):
    df = spark.createDataFrame(TOKENS, "id string, t array<string>")
    vocab = fit_vocabulary(df, {"text": "t"}, {"text": 10}, min_df=2).orderBy("rank").collect()
    assert [r.term for r in vocab] == ["cluster", "spark", "nodes", "plug", "sale"]
    assert [(r.occurrences, r.doc_freq) for r in vocab] == [(3, 2), (3, 3), (2, 2), (2, 2), (2, 2)]
    assert fit_vocabulary(df, {"text": "t"}, {"text": 10}, min_df=4).count() == 0


def test_term_statistics_of_odd_lists(spark):
    # Made-up lists: repeated rows and terms, NULL terms, an empty list, a NULL list.
    rows = [(1, ["a", "b", "a", None, None], ["a"]), (1, ["a", "b", "a", None, None], ["a"]), (0, [], ["", "a"]),
            (None, ["b"], []), (1, None, ["lost"])]
    df = spark.createDataFrame(rows, "label int, t array<string>, u array<string>")
    stats = term_stats(df, {"text": "t", "other": "u"}, by=["label"])
    assert set(map(tuple, stats.collect())) == {
        (1, "text", "a", 4, 2), (1, "text", "b", 2, 2), (1, "other", "a", 2, 2), (0, "other", "", 1, 1),
        (0, "other", "a", 1, 1), (None, "text", "b", 1, 1)}
    # Terms are counted as plain strings; none is wrapped in a struct by a lambda.
    assert "lambda" not in stats._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_is_partition_independent(spark):
    words = spark.range(0, 5000).select(F.array((F.col("id") % 37).cast("string"),
                                                (F.col("id") % 11).cast("string")).alias("t"))
    a = fit_vocabulary(words.repartition(1), {"b": "t"}, {"b": 20}).collect()
    b = fit_vocabulary(words.repartition(7), {"b": "t"}, {"b": 20}).collect()
    assert sorted(a) == sorted(b)


def test_counts_recipe_offsets_and_empty_block(spark):
    df = spark.createDataFrame([(i, " ".join(t), [], None) for i, t in TOKENS],
                               "id string, text string, hashtags array<string>, user_description string")
    recipe = R.counts_recipe()
    model = R.feature_pipeline(recipe).fit(df)
    widths = R.block_widths(model, recipe)
    assert widths == [5, 0, 0]
    entries = R.recipe_entries(model.transform(df), recipe, widths, ["id"]).collect()
    by_id = {}
    for e in entries:
        by_id.setdefault(e.id, {})[e.idx] = e.value
    assert by_id["2"] == {0: 2.0, 1: 1.0, 2: 1.0}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86_32, written out for the check."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[n * 4:], 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_index_is_murmur3_seed_42(spark):
    terms = ["a", "ab", "abc", "abcd", "abcde", "cluster", "vesper", "évasion", "データ"]
    df = spark.createDataFrame([("x", terms, None, [])],
                               "id string, text array<string>, user_description string, hashtags array<string>")
    recipe = R.Recipe([R.Block("text", "text", "hashed", 1000)], cleaning="lower_first")
    stages = [__import__("pyspark.ml.feature", fromlist=["HashingTF"]).HashingTF(
        inputCol="text", outputCol="block_text", numFeatures=1000)]
    from pyspark.ml import PipelineModel
    featured = PipelineModel(stages).transform(df)
    got = sorted((e.idx, e.value) for e in R.block_entries(featured, recipe.blocks, ["id"]).collect())
    expected = {}
    for t in terms:
        j = murmur3_32(t.encode("utf-8")) % 1000
        expected[j] = expected.get(j, 0.0) + 1.0
    assert got == sorted(expected.items())
    assert sum(v for _, v in got) == len(terms)
