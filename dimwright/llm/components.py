"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.session import materialize


def _toward_least(links: DataFrame) -> DataFrame:
    """Tie every node's greater neighbours to the least node among it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _onto_least(links: DataFrame) -> DataFrame:
    """Tie every node and its lesser neighbours to the least of them (links point from greater to lesser)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach.

    ``links`` has two columns of one type, in either direction; null ends and
    links from a node to itself are left out.  Returns node and root for
    every node but the roots.  Each pass moves links closer to the least node
    and is written out, so the plan does not grow and a lost executor costs
    one pass at most; the passes grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = materialize(links, "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = materialize(_onto_least(_toward_least(links).distinct()).distinct(), "links")
