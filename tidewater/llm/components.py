"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has two columns of whole-number nodes; direction, repeats and
    links of a node to itself do not matter, rows with a null are ignored.
    Nodes that are their own root are left out.  Each round every node hands
    its neighbours the smallest node it knows (first to the larger ones, then
    to the smaller ones) until nothing changes; this takes about the logarithm
    of the longest chain.  Smallest neighbours are found by partial
    aggregation, so a node with very many links is not gathered anywhere.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges = stored(edges, "links")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        edges = (both.where("root > node").join(lowest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        edges = stored(edges.join(lowest, "node").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
            .select("e.*").where("node != root").distinct(), "links")
    return edges
