"""Vocabulary fitting with a deterministic tie-break.

All blocks (text terms, description terms, hashtags, bigrams, ...) are counted
in one pass: every row contributes one entry per term occurrence and one per
distinct term, so a single ``groupBy(block, term)`` yields both total
occurrences and document frequency. Map-side partial aggregation collapses hot
terms before the shuffle, so a term found in a third of all rows costs no more
than any other. The top ``size`` terms per block are then chosen with a
``row_number`` filter, which Spark plans as a per-partition group limit ahead
of the final exchange; only ``size`` terms per block ever reach the driver.

Ranking is by occurrences descending, then term ascending by code point, so the
result never depends on partitioning (stock ``CountVectorizer`` breaks ties
arbitrarily).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import work_dir


def term_stats(df: DataFrame, blocks: dict[str, Column | str], by: list[str] | None = None) -> DataFrame:
    """(by..., block, term, occurrences, doc_freq) over all rows of ``df``; NULL terms ignored.

    A row in which one of the lists is NULL adds nothing.
    """
    by = by or []
    columns = {name: F.col(c) if isinstance(c, str) else c for name, c in blocks.items()}
    lists = []
    for name, c in columns.items():
        for distinct, terms in ((False, c), (True, F.array_distinct(c))):
            lists.append(F.struct(F.lit(name).alias("block"), F.lit(distinct).alias("distinct"), terms.alias("terms")))
    complete = reduce(and_, [c.isNotNull() for c in columns.values()])
    # Lists become rows first and their terms second: a struct for every single term would cost more than counting it.
    listed = df.select(*by, F.explode(F.when(complete, F.array(*lists))).alias("list"))
    terms = listed.select(*by, "list.block", "list.distinct", F.explode("list.terms").alias("term"))
    return (terms.where(F.col("term").isNotNull()).groupBy(*by, "block", "term")
            .agg(F.count_if(~F.col("distinct")).alias("occurrences"), F.count_if("distinct").alias("doc_freq")))


def top_terms(stats: DataFrame, sizes: dict[str, int], min_df: int = 2, by: list[str] | None = None) -> DataFrame:
    """(by..., block, term, rank, occurrences, doc_freq): the ``sizes[block]`` most frequent terms.

    Without ``by``, each block is cut with ``orderBy(...).limit(size)``: every
    partition keeps its own top ``size`` terms and only those are merged, so no
    task ever sorts a block's whole vocabulary. The statistics are
    materialized once (``checkpoint`` in the shared folder) and read per block.
    With ``by`` (small per-group reports), a ``row_number`` filter is used,
    which Spark limits per partition before the exchange for small sizes.
    """
    by = by or []
    order = [F.desc("occurrences"), F.asc("term")]
    kept = stats.where(F.col("doc_freq") >= min_df)
    if by:
        bound = max(int(v) for v in sizes.values())
        size_col = F.create_map(*[x for b, s in sizes.items() for x in (F.lit(b), F.lit(int(s)))])
        w = Window.partitionBy(*by, "block").orderBy(*order)
        ranked = kept.withColumn("rn", F.row_number().over(w))
        ranked = ranked.where((F.col("rn") <= F.lit(bound)) & (F.col("rn") <= size_col[F.col("block")]))
        return ranked.select(*by, "block", "term", (F.col("rn") - 1).cast("int").alias("rank"),
                             "occurrences", "doc_freq")
    work_dir(kept.sparkSession)
    kept = kept.checkpoint(eager=True)
    parts = []
    for block, size in sizes.items():
        top = kept.where(F.col("block") == block).orderBy(*order).limit(int(size))
        # At most ``size`` rows remain, so numbering them in one task is cheap.
        rank = F.row_number().over(Window.orderBy(*order)) - 1
        parts.append(top.select("block", "term", rank.cast("int").alias("rank"), "occurrences", "doc_freq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_vocabulary(df: DataFrame, blocks: dict[str, Column | str], sizes: dict[str, int],
                   min_df: int = 2) -> DataFrame:
    return top_terms(term_stats(df, blocks), sizes, min_df)


def collect_vocabularies(vocab: DataFrame, blocks: list[str]) -> dict[str, list[str]]:
    """Vocabularies in rank order; bounded by the configured sizes."""
    out: dict[str, list[str]] = {b: [] for b in blocks}
    rows = vocab.select("block", "term", "rank").collect()
    for r in sorted(rows, key=lambda r: (r["block"], r["rank"])):
        out[r["block"]].append(r["term"])
    return out
