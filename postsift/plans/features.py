"""Feature jobs over the labelled corpus: vocabularies, per-field counts,
hashing, IDF, assembled recipe vectors, word vectors and term statistics.

Vocabularies, IDF weights and word vectors are fitted on training rows only
(split 'train', label 0 or 1); every labelled row is then featurized.
Vector outputs are reported in long form, one row per stored entry.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators import posts as P
from postsift.operators import recipes as R
from postsift.operators.vocabulary import fit_vocabulary as fit_vocabulary_table
from postsift.operators.vocabulary import term_stats, top_terms
from postsift.plans import sqltext as S
from postsift.plans.corpus import corpus_terms, labelled_posts
from postsift.session import read_table


def fitted_recipe(spark: SparkSession, data_dir: str, recipe: R.Recipe) -> tuple[PipelineModel, DataFrame]:
    """Fit a recipe on the training rows; return the model and every labelled row featurized."""
    posts = labelled_posts(spark, data_dir)
    train = P.training_rows(posts)
    if any(block.encoder == "word2vec" for block in recipe.blocks):
        # Word vectors are trained in as many tasks as the training rows are read in.
        recipe = replace(recipe, word2vec_partitions=train.rdd.getNumPartitions())
    model = R.feature_pipeline(recipe).fit(train)
    return model, model.transform(posts)


def recipe_features(spark: SparkSession, data_dir: str, recipe: R.Recipe) -> DataFrame:
    """(id, idx, value) of every labelled row under a recipe."""
    model, featured = fitted_recipe(spark, data_dir, recipe)
    return R.recipe_entries(featured, recipe, R.block_widths(model, recipe), ["id"])


# Vocabulary blocks: term lists of the training rows, with their size caps.
TERM_BLOCKS = {"text": ("text_terms", 3500), "description": ("description_terms", 3500),
               "hashtags": ("hashtags", 150)}
BIGRAM_BLOCKS = {"text_bigrams": ("text_bigrams", 2500), "description_bigrams": ("description_bigrams", 2500)}


def _vocabulary(spark, data_dir, blocks, min_df=2) -> DataFrame:
    train = corpus_terms(P.training_rows(labelled_posts(spark, data_dir)))
    return fit_vocabulary_table(train, {b: c for b, (c, _) in blocks.items()},
                                {b: s for b, (_, s) in blocks.items()}, min_df)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent text terms, description terms and hashtags of the training rows."""
    return _vocabulary(spark, data_dir, TERM_BLOCKS)


VOCABULARY_SQL = f"""WITH {S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)",
                  [("text", "text_terms", 3500), ("description", "description_terms", 3500), ("hashtags", "tags", 150)])}
SELECT * FROM vocab"""


def fit_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent text and description bigrams of the training rows."""
    return _vocabulary(spark, data_dir, BIGRAM_BLOCKS)


BIGRAM_VOCABULARY_SQL = f"""WITH {S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)",
                  [("text_bigrams", "text_bigrams", 2500), ("description_bigrams", "description_bigrams", 2500)])}
SELECT * FROM vocab"""


def _term_count_recipe(encoder: str = "counts") -> R.Recipe:
    return R.Recipe([R.Block("text", R.TEXT, encoder, 3500), R.Block("description", R.DESCRIPTION, encoder, 3500),
                     R.Block("hashtags", R.HASHTAGS, "counts", 150)], cleaning="lower_first")


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and block, counts of the block's vocabulary terms (index = rank)."""
    recipe = _term_count_recipe()
    _, featured = fitted_recipe(spark, data_dir, recipe)
    out = R.block_entries(featured, recipe.blocks, ["id"])
    return out.select("id", "block", "idx", F.col("value").alias("count"))


_COUNTS_BODY = """counted AS (
  SELECT p.rid, p.id, v.block, v.rank AS idx, count(*)::DOUBLE AS count
  FROM (SELECT rid, id, 'text' AS block, unnest(text_terms) AS term FROM posts
        UNION ALL SELECT rid, id, 'description', unnest(description_terms) FROM posts
        UNION ALL SELECT rid, id, 'hashtags', unnest(tags) FROM posts) p
  JOIN vocab v ON v.block = p.block AND v.term = p.term
  GROUP BY p.rid, p.id, v.block, v.rank
)"""

COUNT_VECTORS_SQL = f"""WITH {S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)",
                  [("text", "text_terms", 3500), ("description", "description_terms", 3500), ("hashtags", "tags", 150)])},
{_COUNTS_BODY}
SELECT id, block, idx, count FROM counted"""


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and description counts weighted by ln((m + 1) / (df + 1)) from the training rows."""
    recipe = R.Recipe([R.Block("text", R.TEXT, "counts_idf", 3500),
                       R.Block("description", R.DESCRIPTION, "counts_idf", 3500)], cleaning="lower_first")
    model, featured = fitted_recipe(spark, data_dir, recipe)
    weights = R.idf_weights(model)
    idf_rows = [(b.name, j, float(w)) for b in recipe.blocks for j, w in enumerate(weights[b.output])]
    idf_table = spark.createDataFrame(idf_rows, "block string, idx int, idf double")
    raw_blocks = [R.Block(b.name, b.source, "counts", b.size) for b in recipe.blocks]
    raw = featured
    for b, rb in zip(recipe.blocks, raw_blocks):
        raw = raw.withColumn(rb.output, F.col(f"raw_{b.name}"))
    counts = R.block_entries(raw, raw_blocks, ["id"])
    # The weight table has one row per vocabulary term: bounded by the vocabulary sizes.
    return (counts.join(F.broadcast(idf_table), ["block", "idx"])
            .select("id", "block", "idx", "idf", (F.col("value") * F.col("idf")).alias("value")))


IDF_SQL = f"""WITH {S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)",
                  [("text", "text_terms", 3500), ("description", "description_terms", 3500), ("hashtags", "tags", 150)])},
{_COUNTS_BODY},
m AS (SELECT count(*) AS m FROM posts WHERE split = 'train' AND label IN (0, 1)),
w AS (SELECT block, rank AS idx, ln((m.m + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab, m WHERE block <> 'hashtags')
SELECT c.id, c.block, c.idx, w.idf, c.count * w.idf AS value FROM counted c JOIN w USING (block, idx)"""


def _hashed_recipe() -> R.Recipe:
    return R.Recipe([R.Block("text", R.TEXT, "hashed", 1000), R.Block("description", R.DESCRIPTION, "hashed", 1000),
                     R.Block("hashtags", R.HASHTAGS, "hashed", 100)], cleaning="lower_first")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and block, term counts hashed into a fixed width (no fitting)."""
    recipe = _hashed_recipe()
    featured = R.fixed_pipeline(recipe).transform(labelled_posts(spark, data_dir))
    out = R.block_entries(featured, recipe.blocks, ["id"])
    return out.select("id", "block", "idx", F.col("value").alias("count"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed text, description and hashtag blocks concatenated in that order."""
    recipe = _hashed_recipe()
    featured = R.fixed_pipeline(recipe).transform(labelled_posts(spark, data_dir))
    return R.recipe_entries(featured, recipe, [b.size for b in recipe.blocks], ["id"])


def features_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary counts of text, description and hashtags (strip-first cleaning), one vector per post."""
    return recipe_features(spark, data_dir, R.counts_recipe())


def features_ngram_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed counts of text, description, hashtags, text bigrams and description bigrams; no fitting."""
    recipe = R.ngram_hashed_recipe()
    featured = R.fixed_pipeline(recipe).transform(labelled_posts(spark, data_dir))
    return R.recipe_entries(featured, recipe, [b.size for b in recipe.blocks], ["id"])


def features_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary counts of text, description, hashtags and both fields' bigrams, fitted on training rows."""
    return recipe_features(spark, data_dir, R.ngram_counts_recipe())


def features_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF of text and of description, then hashed hashtag counts without IDF."""
    return recipe_features(spark, data_dir, R.tfidf_recipe())


def features_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors of text and of description (minimum count 3), then hashed hashtag counts."""
    return recipe_features(spark, data_dir, R.word2vec_recipe())


def features_ngram_text_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram and term counts of text and description (lower-first cleaning); no hashtags."""
    return recipe_features(spark, data_dir, R.ngram_text_only_recipe())


def _recipe_sql(blocks: list[tuple[str, str, int]], mode: str) -> str:
    """SQL of a counts-only recipe: offsets are the sums of earlier actual vocabulary sizes."""
    sfx = "_sf" if mode == "strip_first" else ""
    cols = {"text": f"text_terms{sfx}", "description": f"description_terms{sfx}", "hashtags": "tags",
            "text_bigrams": f"text_bigrams{sfx}", "description_bigrams": f"description_bigrams{sfx}"}
    vocab_blocks = [(b, cols[b], size) for b, _, size in blocks]
    order = " ".join(f"WHEN '{b}' THEN {i}" for i, (b, _, _) in enumerate(blocks))
    unnests = " UNION ALL ".join(f"SELECT rid, id, '{b}' AS block, unnest({cols[b]}) AS term FROM posts"
                                 for b, _, _ in blocks)
    return f"""WITH {S.LABELLED_CTE},
{S.vocabulary_cte("vocab", "split = 'train' AND label IN (0, 1)", vocab_blocks)},
widths AS (SELECT b.block, b.pos, coalesce((SELECT count(*) FROM vocab v WHERE v.block = b.block), 0) AS width
           FROM (SELECT DISTINCT block, CASE block {order} END AS pos FROM vocab) b),
offsets AS (SELECT block, coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
            FROM widths)
SELECT p.id, (o.off + v.rank)::INTEGER AS idx, count(*)::DOUBLE AS value
FROM ({unnests}) p JOIN vocab v ON v.block = p.block AND v.term = p.term JOIN offsets o ON o.block = p.block
GROUP BY p.rid, p.id, o.off, v.rank"""


COUNTS_RECIPE_SQL = _recipe_sql([("text", "", 3500), ("description", "", 3500), ("hashtags", "", 150)],
                                "strip_first")
NGRAM_COUNTS_RECIPE_SQL = _recipe_sql(
    [("text", "", 3500), ("description", "", 3500), ("hashtags", "", 150), ("text_bigrams", "", 2500),
     ("description_bigrams", "", 2500)], "strip_first")
TEXT_ONLY_NGRAM_RECIPE_SQL = _recipe_sql(
    [("text_bigrams", "", 2500), ("description_bigrams", "", 2500), ("text", "", 3500), ("description", "", 3500)],
    "lower_first")


def word2vec(spark: SparkSession, data_dir: str, vector_size: int = 100, min_count: int = 3) -> DataFrame:
    """Word vectors trained on the training rows' text terms; each post is the mean of its words."""
    recipe = R.Recipe([R.Block("text", R.TEXT, "word2vec", vector_size, min_count=min_count)], cleaning="lower_first")
    _, featured = fitted_recipe(spark, data_dir, recipe)
    return featured.select("id", vector_to_array(recipe.blocks[0].output).alias("vector"))


def top_terms_by_label(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent text terms of each class among the training rows."""
    train = corpus_terms(P.training_rows(labelled_posts(spark, data_dir)))
    stats = term_stats(train, {"text": "text_terms"}, by=["label"])
    ranked = top_terms(stats, {"text": k}, min_df=1, by=["label"])
    return ranked.select("label", (F.col("rank") + 1).alias("position"), "term", "occurrences", "doc_freq")


TOP_TERMS_BY_LABEL_SQL = f"""WITH {S.LABELLED_CTE},
stats AS (SELECT label, term, count(*) AS occurrences, count(DISTINCT rid) AS doc_freq
          FROM (SELECT rid, label, unnest(text_terms) AS term FROM posts WHERE split = 'train' AND label IN (0, 1))
          GROUP BY label, term)
SELECT label, position::INTEGER AS position, term, occurrences::BIGINT AS occurrences, doc_freq::BIGINT AS doc_freq
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term) AS position FROM stats)
WHERE position <= 20"""


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent text terms of the whole live stream.

    Counts are exact: partial aggregation folds each partition's terms before
    the shuffle, so the shuffled volume is bounded by distinct terms per
    partition, and exact counts meet any error bound.
    """
    live = read_table(spark, data_dir, "posts_live")
    words = live.select(F.explode(T.terms("text")).alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), F.asc("term")).limit(k)


def _block_tag(block: str):
    def tag(t):
        return F.struct(F.lit(block).alias("block"), t.alias("term"))
    return tag


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per field (HyperLogLog++, one pass, no shuffle of terms)."""
    posts = corpus_terms(labelled_posts(spark, data_dir))
    blocks = {"text": "text_terms", "description": "description_terms",
              "hashtags": T.non_null_elements("hashtags"), "text_bigrams": "text_bigrams"}
    parts = [F.transform(F.col(c) if isinstance(c, str) else c, _block_tag(b)) for b, c in blocks.items()]
    exploded = posts.select(F.explode(F.concat(*parts)).alias("e")).select("e.*")
    agg = exploded.agg(*[F.approx_count_distinct(F.when(F.col("block") == b, F.col("term")), rsd).alias(b)
                         for b in blocks])
    stacked = ", ".join(f"'{b}', `{b}`" for b in blocks)
    return agg.select(F.expr(f"stack({len(blocks)}, {stacked}) AS (block, approx_distinct)"))
