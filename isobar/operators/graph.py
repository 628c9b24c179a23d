"""Connected components of an edge table, by alternating star contractions.

Each pass hooks every node to the smallest node in its neighbourhood, so a chain
shrinks by a constant factor per pass and the number of passes grows with the
logarithm of its length. All grouping is a minimum with partial aggregation, so a
node with very many edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one orderable type).

    The component is its smallest node. Direction, repeats and self-loops do not
    matter; edges with a null end are ignored.
    """
    a, b = edges.columns
    links = _kept(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    nodes = links
    before = None
    while True:
        both = links.where("node > component")
        both = both.unionByName(both.select(F.col("component").alias("node"), F.col("node").alias("component")))
        # every larger neighbour of a node moves to the smallest node of that neighbourhood
        lowest = both.groupBy("node").agg(F.min(F.least("node", "component")).alias("low"))
        larger = _kept(both.join(lowest, "node").where("component > node")
                       .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        # then each node and its smaller neighbours move to the smallest of them
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        links = _kept(lowest.select("node", F.col("low").alias("component")).unionByName(
            larger.join(lowest, "node").where("component > low")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    every = nodes.select("node").union(nodes.select("component")).distinct()
    return every.join(links, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _kept(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
