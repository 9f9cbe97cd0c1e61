import datetime

from pyspark.sql import functions as F

from postsift.operators import posts as P
from postsift.operators.track import track_matches
from postsift.plans import corpus
from postsift.schemas import RAW_POST_DDL
from tests.fixtures import RAW_LINES


def raw_posts(spark):
    lines = spark.createDataFrame([(x,) for x in RAW_LINES[:6]], "value string")
    return lines.select(F.from_json("value", RAW_POST_DDL).alias("p")).select("p.*")


def test_normalize_defaults(spark):
    rows = {r.id: r for r in P.normalize_posts(raw_posts(spark)).collect()}
    assert rows["1"].hashtags == ["spark"] and rows["1"].urls == ["http://t.co/a1"]
    assert rows["2"].hashtags == ["spark", "bigdata"]
    assert rows["3"].user_description is None and rows["3"].label == 0
    assert rows["4"].favorite_count == 0 and rows["4"].user_description == ""
    assert rows["5"].label == -1
    assert rows["6"].hashtags == [] and rows["6"].urls == [] and rows["6"].user_followers == 0
    assert rows["6"].label == -1


def test_bigrams_read_terms_that_are_cleaned_once(spark, tmp_path):
    raw = raw_posts(spark)
    # Made-up posts: one comes twice, one has neither text nor user.
    rows = raw.unionByName(raw.where("id_str = '4'")).unionByName(
        spark.createDataFrame([("8",)], "id_str string"), allowMissingColumns=True)
    rows.write.parquet(str(tmp_path / "posts_labelled.parquet"))
    found = corpus.ngrams(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        ("1", ["rt tuning", "tuning cluster", "cluster nodes", "nodes spark"], ["data engineer"]),
        ("2", ["cluster nodes", "nodes cluster", "cluster logs", "logs spark", "spark bigdata"],
         ["data engineer", "engineer runner"]),
        ("3", ["dont miss", "miss plug", "plug sale", "sale spark"], []),
        ("4", ["plug sale"], []), ("4", ["plug sale"], []),
        ("5", ["une tincelle", "tincelle spark"], []), ("6", [], []), ("8", [], [])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2


def test_unlabelled_rows_never_train(spark):
    posts = P.with_split(P.normalize_posts(raw_posts(spark)))
    assert {r.label for r in P.labelled(posts).collect()} <= {0, 1}


def test_split_is_keyed_and_partition_independent(spark):
    ids = spark.range(0, 2000).select(F.col("id").cast("string").alias("id"))
    a = P.with_split(ids.repartition(1)).select("id", "bucket").collect()
    b = P.with_split(ids.repartition(7)).select("id", "bucket").collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r.bucket < 8000) / len(a)
    assert 0.75 < share < 0.85


def _terms(spark):
    now = datetime.datetime(2026, 1, 1)
    # Made-up tracked terms, written with odd case and spacing on purpose.
    return spark.createDataFrame([(1, " #Spark ", "hashtag", True, now), (2, "plug  SALE", "keyword", True, now),
                                  (3, "#src1", "hashtag", True, now), (4, "#bigdata", "hashtag", False, now)],
                                 "term_id bigint, term string, kind string, active boolean, added_at timestamp")


def test_tracking_does_not_depend_on_the_number_of_terms(spark):
    posts = P.normalize_posts(raw_posts(spark)).unionByName(
        spark.createDataFrame([("9", "#src10 plug-sale plugsale xplug sale", ["src10"]),
                               ("10", "PLUG\t sale!", []), ("11", None, None)],
                              "id string, text string, hashtags array<string>"), allowMissingColumns=True)
    # Made-up terms that match no post.
    more = spark.range(1100).selectExpr("id + 100 AS term_id", "concat('nowhere', id) AS term", "if(id % 2 = 0, 'keyword', 'hashtag') AS kind",
                                        "true AS active", "timestamp'2026-01-01' AS added_at")
    few = {r.id: r.term_ids for r in track_matches(posts, _terms(spark), ["id"]).collect()}
    many = {r.id: r.term_ids for r in track_matches(posts, _terms(spark).unionByName(more), ["id"]).collect()}
    assert few == many
    assert few == {"1": [1], "2": [1], "3": [1, 2], "4": [2], "5": [1], "10": [2]}


def test_keywords_with_signs_repeated_words_and_no_letters(spark):
    now = datetime.datetime(2026, 1, 1)
    # Made-up terms and texts.
    terms = spark.createDataFrame([(1, "c++ 20", "keyword", True, now), (2, "++", "keyword", True, now), (3, "É-mail", "keyword", True, now),
                                   (4, r"a\Eb", "keyword", True, now), (5, "20", "keyword", True, now), (6, "20", "keyword", True, now)],
                                  "term_id bigint, term string, kind string, active boolean, added_at timestamp")
    posts = spark.createDataFrame([("1", "C++\t20!", None), ("2", "xc++ 20", []), ("3", "é-mail 201", []), ("4", r"(A\EB)", []), ("5", "é mail", [])],
                                  "id string, text string, hashtags array<string>")
    assert {r.id: r.term_ids for r in track_matches(posts, terms, ["id"]).collect()} == {"1": [1, 5, 6], "2": [5, 6], "3": [3], "4": [4]}
