"""Connected components of a link table, found on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.llm.work import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("least", "node").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    inner = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inner.union(least.select("high", F.col("least").alias("low")))


def connected(links: DataFrame) -> DataFrame:
    """One row (node, root) for every linked node but the roots; ``root`` is the smallest node that it reaches.

    ``links`` has two comparable columns naming the ends of each link; order, repeats and links of a
    node with itself do not matter. Alternating large and small stars (Kiveris et al., 2014) need a
    number of passes that grows with the logarithm of the component size. Minima are combined before
    the shuffle, so a node with very many neighbours costs no single task more than the others.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.toDF("node", "root")
        before = state
        links = checkpointed(_small_star(_large_star(links).distinct()).distinct())
