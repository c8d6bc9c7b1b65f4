"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links; component is its smallest node.

    Each pass first ties every node's larger neighbours to its smallest one, then its smaller
    neighbours, until only stars are left; the number of passes grows with the logarithm of the
    longest chain.  Every pass is written out, and only a count and a checksum reach the driver.
    """
    edges, before = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = saved(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
