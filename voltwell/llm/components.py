"""Connected components of a link table, as a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``a``, ``b`` -> ``node``, ``root``: the smallest node that is reached from each linked node.

    Each round hangs a node's larger neighbours, then its smaller ones, below the smallest node next to it, until no
    link moves.  A round handles links as rows of a join and a grouped minimum, so no component is ever gathered
    in one place; the rounds grow with the logarithm of a component's width.  Lineage is cut by checkpoints.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = smaller.where("a != b").distinct().checkpoint()
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
        before = after
