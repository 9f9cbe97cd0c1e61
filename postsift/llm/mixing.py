"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. Each of its documents is taken
``floor(target / size)`` whole times; what is left of the target is filled by
an unequal-probability sample in which a document appears once at most. A
document's place in the sample is its random odds ``u / (1 - u)`` divided by
its inclusion odds ``p / (1 - p)``; the lowest ranks are taken until their
words fill the source's room; the last place goes to the document that brings
the total closest to the target, even one longer than the whole room. Inclusion probabilities average to the room's
share of the source and are higher for short documents, so that one very long
text seldom decides a source's total.

Random numbers are hashes of ``doc_id`` and the text, so a rerun, a lost
executor or another partitioning gives the same mix. Everything is built-in
DataFrame functions: the cut-off rank of each source is found in three rounds
of a histogram with 1,024 bins, so a source with most of the rows is never
gathered in one task.

Defined results: a null text has no words, counts 0 and is never repeated; a
null source is a source of its own; rows equal in ``doc_id`` and text are taken
alike; an empty table gives an empty mix. Columns other than ``doc_id``,
``text`` and ``source`` are never read and may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
RANK_BITS = 52
BIN_BITS = (42, 32, 0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                   max_repeats: float = 3.0) -> DataFrame:
    """The words to take from each source: ``source, source_size, target``.

    ``sizes`` has the columns ``source`` and ``size``. Sources in code point
    order, null last, weigh ``weights`` in turn and divide ``share`` of all
    words. No target exceeds ``max_repeats`` times its source; what is cut off
    goes to the other sources by weight. The table has one row per source,
    which is all that a single task handles.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighted = sources.select("source", "source_size",
                              F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"))
    # Sources reach their limits in this order; one is held at its limit if its part of what is left would exceed it.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    limit = F.col("source_size") * max_repeats
    left = (F.sum("source_size").over(Window.partitionBy()) * share
            - F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / weight_left).withColumn("held", limit <= F.col("level") * F.col("weight"))
    # The first source below its limit sets the level for all that follow; its own value is the highest of theirs.
    common = F.max(F.when(~F.col("held"), F.col("level"))).over(Window.partitionBy())
    return level.select("source", F.col("source_size").cast("long").alias("source_size"),
                        F.when(F.col("held"), limit).otherwise(common * F.col("weight")).cast("double").alias("target"))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def plan_copies(documents: DataFrame, seed: int = 20, **shares) -> DataFrame:
    """Add ``size, source_size, target, copies`` to the documents: how often the mix takes each one."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    random = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(2**RANK_BITS - 1) + 0.5) / 2.0**RANK_BITS
    sized = documents.withColumns({"size": size, "_random": random}).withColumn("_short", 1000 / (1000 + F.col("size")))
    slim = stored(sized.select("source", "size", "_random", "_short"), "mix-sizes")
    targets = source_targets(slim, **shares)
    means = slim.groupBy("source").agg((F.sum(F.col("_short") * F.col("size")) / F.sum("size")).alias("_mean_short"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    plans = (targets.join(means.withColumnRenamed("source", "_source"), _same(F.col("source"), F.col("_source")))
             .select("_source", "source_size", "target", "_mean_short", whole.alias("_whole"),
                     F.greatest(ratio - whole, F.lit(0.0)).alias("_part"))
             .checkpoint())

    def ranked(rows: DataFrame) -> DataFrame:
        """Rank is the Pareto order squeezed into 0..2**52, so that bins hold similar numbers of rows."""
        part = F.col("_part")
        chance = part + F.least(part, 1 - part) * (F.col("_short") - F.col("_mean_short"))
        odds = (F.col("_random") / (1 - F.col("_random"))) * (1 - chance) / chance
        return (rows.join(plans, _same(F.col("source"), F.col("_source")))
                .withColumns({"_rank": F.when((chance > 0) & (F.col("size") > 0), F.floor(odds / (1 + odds) * 2.0**RANK_BITS)),
                              "_fits": F.col("size") <= part * F.col("source_size")}))

    cuts = _cuts(ranked(slim), plans).checkpoint()
    # The place at the cut goes to the untaken document whose size comes closest to the room left.
    rest = (ranked(slim).join(cuts.withColumnRenamed("_source", "_cut_source"), _same(F.col("source"), F.col("_cut_source")))
            .where(((F.col("_rank") >= F.col("_cut")) | ~F.col("_fits")) & (F.abs(F.col("size") - F.col("_room")) < F.col("_room"))))
    last = rest.groupBy(F.col("source").alias("_last_source")).agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("_room")), "_rank"))["_rank"].alias("_last"))
    ends = (cuts.join(last, _same(F.col("_source"), F.col("_last_source")), "left")
            .select(F.col("_source").alias("_end_source"), "_cut", "_last").checkpoint())
    once_more = (F.col("_fits") & (F.col("_rank") < F.col("_cut"))) | F.coalesce(F.col("_rank") == F.col("_last"), F.lit(False))
    return (ranked(sized).join(ends, _same(F.col("source"), F.col("_end_source")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_whole") + F.coalesce(once_more, F.lit(False)).cast("int"))
                        .otherwise(0).cast("int"))
            .drop("_source", "_end_source", "_random", "_short", "_mean_short", "_whole", "_part", "_rank", "_fits", "_cut", "_last"))


def _cuts(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Per source: the first rank that no longer fits the room (``_cut``), and the room left before it.

    An entry larger than any room stands behind each source's documents, so that one whose documents all fit has its cut there.
    """
    bounds = plans.select("_source", (F.col("_part") * F.col("source_size")).alias("_room"),
                          F.lit(0).cast("long").alias("_low"), F.lit(2**RANK_BITS + 1).cast("long").alias("_high"))
    ends = plans.select(F.col("_source").alias("source"), (F.col("source_size") + 1).alias("size"), F.lit(2**RANK_BITS).cast("long").alias("_rank"))
    slim = rows.where("_rank IS NOT NULL AND _fits").select("source", "size", "_rank").unionByName(ends)
    for bits in BIN_BITS:
        bins = (slim.join(bounds, _same(F.col("source"), F.col("_source")))
                .where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
                .groupBy("_source", "_room", "_high", F.shiftright("_rank", bits).alias("_bin")).agg(F.sum("size").alias("_size")))
        upto = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bin"))
        full = bins.withColumn("_upto", upto).where(F.col("_upto") > F.col("_room"))
        bounds = (full.groupBy("_source").agg(F.min_by(F.struct("_bin", (F.col("_room") - F.col("_upto") + F.col("_size")).alias("_room")),
                                                       "_bin").alias("_at"))
                  .select("_source", F.col("_at._room").alias("_room"), F.shiftleft("_at._bin", bits).alias("_low"),
                          F.shiftleft(F.col("_at._bin") + 1, bits).alias("_high")))
    return bounds.select("_source", F.col("_low").alias("_cut"), "_room")


def mix_sources(documents: DataFrame, seed: int = 20, **shares) -> DataFrame:
    """The mix itself: the documents' own columns, with one row for each time a document is taken."""
    own = [F.col(f"_row.{name}").alias(name) for name in documents.columns]
    packed = documents.select("doc_id", "text", "source", F.struct(*[F.col(name) for name in documents.columns]).alias("_row"))
    return (plan_copies(packed, seed, **shares).where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*own))
