"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.config import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    ``links`` holds pairs ``(a, b)`` in any direction, repeats allowed. Returns ``(node, root)``
    for every node in a link. In turns, each node hands the smallest of its neighbours to its
    larger ones, then to its smaller ones; both keep the components and shorten every path, until
    all nodes of a component point at its smallest. A node with very many links is split by the
    joins, as its minimum comes from a partial aggregate.
    """
    pairs = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = materialize(pairs.where("a < b").distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        larger = both.where("b > a").join(least, "a").where("b > root").select("root", "b").distinct()
        upper = larger.toDF("a", "b")
        least = upper.groupBy("b").agg(F.min("a").alias("root"))
        smaller = upper.join(least, "b").select("root", F.when(F.col("a") > F.col("root"), F.col("a")))
        done = smaller.toDF("a", "b").where("b is not null").union(least.select("root", "b"))
        after = materialize(done.distinct())
        # Settled once no node is below two others, or both below one node and above another.
        shared = after.groupBy("b").count().where("count > 1")
        if shared.isEmpty() and after.join(after.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
        pairs = after
    return after.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        after.select("a", "a").distinct()
    )
