"""Connected components of a large graph, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.corpus import land


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the least of the node and all its neighbours.

    The least ones are stored before the join, so that Spark can split the links of a node that has many.
    """
    least = land(links.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (node, other), named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its least
    one, then its smaller neighbours.  Neighbours are never gathered in one place, and the number
    of rounds grows with the logarithm of the longest chain.  Returns node, component.
    """
    links = links.where("node <> other")
    links = land(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.withColumnRenamed("other", "component")
        state = found
        both = links.union(links.select("other", "node"))
        larger = _least_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _least_neighbour(larger.distinct())
        stars = smaller.select("node", "least").union(smaller.select("other", "least")).toDF("node", "other")
        links = land(stars.where("node <> other").distinct(), "links")
