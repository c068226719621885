"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pageflow.llm.tables import Workspace


def _unfinished(links: DataFrame) -> int:
    """Nodes that hang on several others, or hang on one while others hang on them."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("ends"))
            .where("up > 1 or (up = 1 and ends > 1)").count())


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for nodes with links.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs every node's neighbours on
    the smallest of them, first the larger ones and then the smaller ones, until each component
    is a star. A round only takes minima by node, so nodes with many links do no harm.
    """
    links = work.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    while _unfinished(links):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        stars = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        stars = work.store(stars, "stars")
        smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
        links = work.store(
            stars.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", "m")).where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
