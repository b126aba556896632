"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node with a link to another.

    ``links`` has the columns ``a`` and ``b``, in any direction, with repeats; a link with a null end or
    from a node to itself says nothing. Links are turned towards the smallest neighbour, first from the
    larger neighbours of each node and then from its smaller ones, until each component is a star
    around its smallest node. Each turn leaves no more links than there were, and is stored in the
    shared checkpoint folder.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    stars = materialize(links.where(F.col("a") != F.col("b")).select(*ends).distinct())
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b"), F.col("b")).distinct()
            )
        seen = now
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        turned = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = turned.groupBy("a").agg(F.min("b").alias("m"))
        rest = turned.join(low, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(rest.union(low).distinct())
