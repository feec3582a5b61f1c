"""Connected components of a graph of links, as rounds of joins.

Alternates two steps that hang nodes below ever smaller neighbours until every
component is a star around its smallest node. Each round is written to the
shared work folder, so a lost executor re-reads a table instead of replaying
earlier rounds. Only a row count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.session import materialize


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(least, "node").where("root <> low")
    return moved.select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(
        least.select("node", F.col("low").alias("root"))
    )


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for linked nodes.

    ``links`` has two columns of node ids in any order; repeated links, self
    links and nulls are allowed. Nodes that are their component's smallest, and
    nodes without links, have no row.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges = materialize(edges, "links")
    before = _signature(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges
