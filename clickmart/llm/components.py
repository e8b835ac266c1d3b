"""Connected components of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, from links (a, b); a root is its component's smallest node.

    Alternates two steps until nothing changes.  First each node ties its larger
    neighbours to the smallest one, then its smaller ones.  Links stay as many
    as nodes, about, and the rounds grow with the logarithm of the longest
    chain.  Each round is written to the shared checkpoint folder; minima are
    stored too, so that joins with a node of very many links can be split.
    """
    ordered = lambda table: table.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    signature = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    links = stored(ordered(links), "links")
    before = None
    while (now := signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "minima")
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-stars")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "minima")
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        links = stored(ordered(small), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
