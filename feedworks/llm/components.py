"""Connected components of a link table, in a few joins, whatever the length of its chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    own = least.filter("least < a").select("a", F.col("least").alias("b"))
    return (links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(own).distinct())


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: ``node`` and ``component``, from links ``a`` and ``b``.

    Every round links the larger neighbours of each node to its least neighbour, then
    the smaller ones (large-star and small-star), until only stars remain. A node's
    minimum is combined before the shuffle and joins split skewed nodes, so one node
    may have any number of links. Each round is written to the shared work folder.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = stored(_to_least(large), "components")
