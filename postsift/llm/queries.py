"""The corpus operators applied to the tables of a data folder, each as ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import exact, infilling, jaccard, lm_scoring, mixing, near, pieces, substrings, suffixes, toxicity, urls
from postsift.llm.tables import limit_batches, read

TOXIC_FROM = 0.3
IDS_IN_MEMORY = 2_000_000
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
PIECE_MODEL = "piece_bpe_32k.model"


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, sources weighing 5, 2 and 1 in turn."""
    planned = mixing.plan_copies(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def encode_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and the digest of the text that they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode(pieces.encode(read(spark, data_dir, "documents"), model_file), model_file)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.duplicate_groups(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 % alike."""
    return near.near_duplicate_groups(read(spark, data_dir, "documents"), 85).select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all documents."""
    limit_batches(spark)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    good = read(spark, data_dir, "labels").where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    # Ids go to the texts as long as they fit in memory; beyond that the texts move.
    marked = documents.join(F.broadcast(good) if good.count() <= IDS_IN_MEMORY else good, F.col("doc_id") == F.col("good_id"), "left").select("text", F.col("good_id").isNotNull().alias("is_target"))
    return lm_scoring.score(documents, lm_scoring.fit(marked))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity. A quarter of the labels is held out, for measuring."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.train(documents, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                                   (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    ruled = urls.apply_rules(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return urls.judge_urls(ruled, urls.label_by_rules(ruled)).select("page_id", "host", "path", "rule", "verdict", "block_score")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    return suffixes.remove_repeated_strings(read(spark, data_dir, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier documents have."""
    return substrings.remove_repeated_passages(read(spark, data_dir, "documents")).drop("text")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example cut at lines, and the text restored from it."""
    examples = infilling.fill_in_middle(read(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least 80 % alike, found by a similarity join."""
    return jaccard.similarity_groups(read(spark, data_dir, "documents"), 80)
