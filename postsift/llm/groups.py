"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.tables import Steps


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``); nodes share a label if links connect them.

    In each round every node joins its lowest neighbour in a random order, which at least halves the
    nodes left on average, so a chain of n nodes takes some log n rounds. Links never leave the executors. Every
    round is written to the work folder in place of the last one, which keeps plans short.
    """
    # The links are written once first: computed twice, they could differ, and every link must have its reverse.
    steps = Steps()
    links = steps.put(links.select("a", "b"), "given-links")
    both = steps.put(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = steps.put(both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct(), "labels")
    while not both.isEmpty():
        order = F.struct(F.xxhash64("b"), F.col("b"))
        moves = steps.put(both.groupBy("a").agg(F.min(order).alias("lowest"))
                          .where(F.col("lowest") < F.struct(F.xxhash64("a"), F.col("a"))).select(F.col("a").alias("from"), F.col("lowest.b").alias("to")), "moves")
        for end in ("a", "b"):
            both = both.join(moves, F.col(end) == F.col("from"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
        both = steps.put(both.where("a <> b").distinct(), "links")
        labels = steps.put(labels.join(moves, F.col("label") == F.col("from"), "left")
                           .select("node", F.coalesce("to", "label").alias("label")), "labels")
    return labels
