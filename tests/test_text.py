from pyspark.sql import functions as F

from postsift.functions import text as T

# Inputs and expected outputs of both cleaning modes; edge spaces matter.
CLEANING = [
    ("RT @bob: Loving #Spark 3.0! http://t.co/x1", "loving spark", "rt loving spark "),
    ("Don't re-use e.g. café", "dont reuse eg caf", "dont reuse eg caf"),
    ("START SMART", "sta sma", "start smart"),
    ("see HTTP://X.CO/a", "see http xco a", "see "),
    ("mail me@x.org now", "mail me now", "mail me now"),
    ("a_b/c\td", "a b c d", "a b c d"),
    ("one.two three", "onetwothree", "onetwothree"),
    ("123 !!!", "", " "),
    ("", "", ""),
    (None, None, ""),
    # Made-up edge cases: control characters, lone noise beginnings, characters beyond 16 bits.
    ("\x00\x1f http\x01 ", "", "http"),
    ("\x01@\x02", "", " "),
    ("R h T @ http", "r h t http", "r h t http"),
    ("a\U0001f600b\x80c\x7fd", "abc d", "abc d"),
]


def test_cleaning_modes(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANING)], "i int, s string")
    rows = df.select("i", T.clean_strip_first("s").alias("a"), T.clean_lower_first("s").alias("b")).collect()
    got = {r.i: (r.a, r.b) for r in rows}
    for i, (_, strip_first, lower_first) in enumerate(CLEANING):
        assert got[i] == (strip_first, lower_first), CLEANING[i]


def test_cleaning_passes_over_a_text_twice(spark):
    df = spark.createDataFrame([("x",)], "s string")
    for mode in ("lower_first", "strip_first"):
        plan = df.select(T.clean("s", mode))._jdf.queryExecution().analyzed().toString()
        assert plan.splitlines()[0].split(" AS ")[0].count("regexp_replace(") == 2


def test_terms_and_bigrams_bridge_removed_stop_words(spark):
    df = spark.createDataFrame([("Tuning the cluster nodes",), ("Plug",), (None,)], "s string")
    rows = df.select(T.terms("s").alias("t"), T.ngrams(T.terms("s"), 2).alias("g"),
                     T.ngrams(T.terms("s"), 3).alias("g3")).collect()
    assert rows[0].t == ["tuning", "cluster", "nodes"]
    assert rows[0].g == ["tuning cluster", "cluster nodes"]
    assert rows[0].g3 == ["tuning cluster nodes"]
    assert rows[1].g == [] and rows[2].t == [] and rows[2].g == []


def test_stop_words_keep_order_repeats_and_apostrophe_free_forms(spark):
    df = spark.createDataFrame([(["dont", "the", "spark", "The", "spark", "dont"],)], "a array<string>")
    assert df.select(T.remove_stop_words("a")).first()[0] == ["dont", "spark", "spark", "dont"]


def test_long_text_bigrams_are_linear(spark):
    words = " ".join("q" + chr(97 + i % 26) + "z" for i in range(20000))
    df = spark.createDataFrame([(words,)], "s string")
    grams = df.select(F.size(T.ngrams(T.terms("s"), 2))).first()[0]
    assert grams == 19999
