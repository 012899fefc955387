"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its component holds, for every
    node of the links ``a``, ``b`` (numbers, in any order, repeats allowed).

    Each step links the larger neighbours of a node to its smallest neighbour, then
    all neighbours that are not larger, until nothing changes: every component is
    then a star around its smallest node.  The number of steps grows with the
    logarithm of the component's size; each is stored in the shared folder.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = stored(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                    .alias("x")).select("x.*").filter("a != b").distinct(), "links")
        after = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
