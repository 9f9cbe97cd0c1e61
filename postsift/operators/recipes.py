"""Feature recipes: ordered blocks of per-field features, built as one ML Pipeline.

A block names a post field, an n-gram order, an encoder and a size:

* ``counts``: counts over the field's most frequent terms (size = vocabulary cap)
* ``hashed``: term counts hashed into ``size`` slots (MurmurHash3, seed 42)
* ``hashed_idf`` / ``counts_idf``: the same, weighted by inverse document frequency
* ``word2vec``: mean of the terms' word vectors (size = vector size)

Text and description are cleaned, tokenized and stripped of stop words first;
hashtags are used as given. Every fitted part (vocabularies, IDF, word vectors)
is fitted on the rows passed to ``fit`` only, so holdout rows never shape a
feature. Blocks are assembled in the order given, never sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, IDFModel, VectorAssembler, Word2Vec
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.vectors import dense_entries, vector_entries
from postsift.operators.stages import PostTerms, TopTermsVectorizer

TEXT, DESCRIPTION, HASHTAGS = "text", "user_description", "hashtags"


@dataclass(frozen=True)
class Block:
    name: str
    source: str
    encoder: str
    size: int
    n: int = 1
    min_count: int = 3

    @property
    def output(self) -> str:
        return f"block_{self.name}"


@dataclass
class Recipe:
    blocks: list[Block]
    cleaning: str = "strip_first"
    min_df: int = 2
    min_tf: float = 1.0
    word2vec_seed: int = 20
    word2vec_partitions: int = 4
    features_col: str = "features"

    def term_col(self, block: Block) -> str:
        return f"terms_{block.source}_{block.n}"


def term_stages(recipe: Recipe) -> list:
    """Term stages: each field is cleaned once; its n-grams are built from its terms."""
    stages, seen = [], set()
    for b in sorted(recipe.blocks, key=lambda b: b.n):
        unigrams = recipe.term_col(Block(b.name, b.source, b.encoder, b.size, n=1))
        if unigrams not in seen:
            seen.add(unigrams)
            cleaning = "none" if b.source == HASHTAGS else recipe.cleaning
            stages.append(PostTerms(inputCol=b.source, outputCol=unigrams, cleaning=cleaning, n=1))
        col = recipe.term_col(b)
        if col not in seen:
            seen.add(col)
            stages.append(PostTerms(inputCol=unigrams, outputCol=col, cleaning="none", n=b.n))
    return stages


def feature_pipeline(recipe: Recipe, classifier=None) -> Pipeline:
    """Unfitted pipeline: terms, per-block encoders, assembler, then the optional classifier."""
    stages = term_stages(recipe)
    counted = [b for b in recipe.blocks if b.encoder in ("counts", "counts_idf")]
    if counted:
        stages.append(TopTermsVectorizer(
            inputCols=[recipe.term_col(b) for b in counted],
            outputCols=[b.output if b.encoder == "counts" else f"raw_{b.name}" for b in counted],
            vocabSizes=[b.size for b in counted], minDF=recipe.min_df, minTF=recipe.min_tf))
    for b in recipe.blocks:
        src = recipe.term_col(b)
        if b.encoder == "hashed":
            stages.append(HashingTF(inputCol=src, outputCol=b.output, numFeatures=b.size))
        elif b.encoder == "hashed_idf":
            stages.append(HashingTF(inputCol=src, outputCol=f"raw_{b.name}", numFeatures=b.size))
            stages.append(IDF(inputCol=f"raw_{b.name}", outputCol=b.output, minDocFreq=0))
        elif b.encoder == "counts_idf":
            stages.append(IDF(inputCol=f"raw_{b.name}", outputCol=b.output, minDocFreq=0))
        elif b.encoder == "word2vec":
            stages.append(Word2Vec(inputCol=src, outputCol=b.output, vectorSize=b.size, minCount=b.min_count,
                                   seed=recipe.word2vec_seed, numPartitions=recipe.word2vec_partitions,
                                   windowSize=5, maxIter=1))
        elif b.encoder != "counts":
            raise ValueError(f"unknown encoder {b.encoder!r}")
    stages.append(VectorAssembler(inputCols=[b.output for b in recipe.blocks], outputCol=recipe.features_col))
    if classifier is not None:
        stages.append(classifier)
    return Pipeline(stages=stages)


def fixed_pipeline(recipe: Recipe) -> PipelineModel:
    """A recipe with nothing to fit (hashed counts only) as a ready model."""
    if any(b.encoder not in ("hashed",) for b in recipe.blocks):
        raise ValueError("recipe needs fitting")
    stages = term_stages(recipe) + [HashingTF(inputCol=recipe.term_col(b), outputCol=b.output, numFeatures=b.size)
                                    for b in recipe.blocks]
    return PipelineModel(stages + [VectorAssembler(inputCols=[b.output for b in recipe.blocks],
                                                   outputCol=recipe.features_col)])


def _flat_stages(model: PipelineModel) -> list:
    out = []
    for s in model.stages:
        out.extend(_flat_stages(s) if isinstance(s, PipelineModel) else [s])
    return out


def block_widths(model: PipelineModel, recipe: Recipe) -> list[int]:
    """Width of each block after fitting: vocabulary sizes for counted blocks."""
    vocab = {s.getOutputCol(): len(s.vocabulary) for s in _flat_stages(model)
             if isinstance(s, CountVectorizerModel)}
    widths = []
    for b in recipe.blocks:
        if b.encoder == "counts":
            widths.append(vocab[b.output])
        elif b.encoder == "counts_idf":
            widths.append(vocab[f"raw_{b.name}"])
        else:
            widths.append(b.size)
    return widths


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """Fitted vocabulary per count-model output column."""
    return {s.getOutputCol(): list(s.vocabulary) for s in _flat_stages(model)
            if isinstance(s, CountVectorizerModel)}


def idf_weights(model: PipelineModel) -> dict[str, list[float]]:
    return {s.getOutputCol(): list(s.idf.toArray()) for s in _flat_stages(model) if isinstance(s, IDFModel)}


def _shifter(offset: int):
    def shift(e):
        return F.struct((e.getField("idx") + F.lit(offset)).cast("int").alias("idx"), e.getField("value").alias("value"))
    return shift


def _namer(name: str, name_col: str):
    def tag(e):
        return F.struct(F.lit(name).alias(name_col), e.getField("idx").cast("int").alias("idx"),
                        e.getField("value").alias("value"))
    return tag


def recipe_entries(featured: DataFrame, recipe: Recipe, widths: list[int], keys: list[str]) -> DataFrame:
    """Long form of the assembled vector, built per block so stored zeros survive.

    One row per input row and stored entry: ``keys``, ``idx`` (offset + index
    within the block) and ``value``.
    """
    parts, offset = [], 0
    for b, w in zip(recipe.blocks, widths):
        entries = dense_entries if b.encoder == "word2vec" else vector_entries
        parts.append(F.transform(entries(b.output), _shifter(offset)))
        offset += w
    return (featured.select(*keys, F.explode(F.concat(*parts)).alias("e"))
            .select(*keys, "e.idx", "e.value"))


def block_entries(featured: DataFrame, blocks: list[Block], keys: list[str], name_col: str = "block") -> DataFrame:
    """Per-block long form: ``keys``, block name, index within the block and value."""
    parts = [F.transform(vector_entries(b.output), _namer(b.name, name_col)) for b in blocks]
    return (featured.select(*keys, F.explode(F.concat(*parts)).alias("e"))
            .select(*keys, f"e.{name_col}", "e.idx", "e.value"))


# The recipes, with the default sizes of the original training jobs.

def counts_recipe(text=3500, description=3500, hashtags=150, cleaning="strip_first") -> Recipe:
    """Vocabulary counts of text, description and hashtags."""
    return Recipe([Block("text", TEXT, "counts", text), Block("description", DESCRIPTION, "counts", description),
                   Block("hashtags", HASHTAGS, "counts", hashtags)], cleaning=cleaning)


def ngram_hashed_recipe(text=1000, description=1000, hashtags=100, text_bigrams=1000,
                        description_bigrams=1000, n=2) -> Recipe:
    """Hashed counts of text, description, hashtags, text n-grams, description n-grams."""
    return Recipe([Block("text", TEXT, "hashed", text), Block("description", DESCRIPTION, "hashed", description),
                   Block("hashtags", HASHTAGS, "hashed", hashtags),
                   Block("text_bigrams", TEXT, "hashed", text_bigrams, n=n),
                   Block("description_bigrams", DESCRIPTION, "hashed", description_bigrams, n=n)])


def ngram_counts_recipe(text=3500, description=3500, hashtags=150, text_bigrams=2500,
                        description_bigrams=2500, n=2) -> Recipe:
    """Vocabulary counts of text, description, hashtags, text n-grams, description n-grams."""
    return Recipe([Block("text", TEXT, "counts", text), Block("description", DESCRIPTION, "counts", description),
                   Block("hashtags", HASHTAGS, "counts", hashtags),
                   Block("text_bigrams", TEXT, "counts", text_bigrams, n=n),
                   Block("description_bigrams", DESCRIPTION, "counts", description_bigrams, n=n)])


def tfidf_recipe(text=1000, description=1000, hashtags=100) -> Recipe:
    """Hashed TF-IDF of text and of description, then hashed hashtag counts without IDF."""
    return Recipe([Block("text", TEXT, "hashed_idf", text), Block("description", DESCRIPTION, "hashed_idf", description),
                   Block("hashtags", HASHTAGS, "hashed", hashtags)])


def word2vec_recipe(text=500, description=500, hashtags=100, min_count=3, partitions=4) -> Recipe:
    """Word vectors of text and of description (each from its own terms), then hashed hashtags."""
    return Recipe([Block("text", TEXT, "word2vec", text, min_count=min_count),
                   Block("description", DESCRIPTION, "word2vec", description, min_count=min_count),
                   Block("hashtags", HASHTAGS, "hashed", hashtags)], word2vec_partitions=partitions)


def ngram_text_only_recipe(text_bigrams=2500, description_bigrams=2500, text=3500, description=3500,
                           n=2) -> Recipe:
    """Cross-validation recipe: n-gram and term counts of text and description, no hashtags."""
    return Recipe([Block("text_bigrams", TEXT, "counts", text_bigrams, n=n),
                   Block("description_bigrams", DESCRIPTION, "counts", description_bigrams, n=n),
                   Block("text", TEXT, "counts", text), Block("description", DESCRIPTION, "counts", description)],
                  cleaning="lower_first")


def text_counts_recipe(text=3500, cleaning="lower_first") -> Recipe:
    """Counts of text terms only: the features of the basic classifiers."""
    return Recipe([Block("text", TEXT, "counts", text)], cleaning=cleaning)
