"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallerflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: two linked nodes) with its component's smallest node.

    Returns ``node``, ``component``.  Loops, repeated links and links with a null end are ignored; a
    node named only by those is not returned.  Links are rewired in alternating star steps: first all
    larger neighbours of a node are tied to its smallest neighbour, then all smaller ones, until
    nothing changes.  The number of links never grows, the smallest neighbour is a partial aggregate,
    and each pass is written to the shared checkpoint folder, so a node with very many links is never
    gathered in one task and lost executors cost one pass at most.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a > b and a is not null and b is not null").distinct()
    links = materialize(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        large = links.join(low, links.b == low.node).select("a", F.col("low").alias("b")) \
            .where("a > b").distinct()
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(low, large.a == low.node) \
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")) \
            .select("l.*").where("a > b").distinct()
        links = materialize(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every link now ties a node to its component's smallest node.
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
