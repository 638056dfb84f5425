"""Connected components of a graph given as edges.

Each round ties every node to the smallest node it can see (large star, then
small star), which turns any graph into stars within a few rounds, also long
chains. Edges stay in Spark; only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def _tied(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with u's neighbours, and u itself, tied to the smallest of them all."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), both long; a component is named by its smallest node."""
    edges = stage(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = _tied(both).filter("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        small = _tied(large)
        edges = stage(
            small.select(F.col("v").alias("u"), F.col("root").alias("v"))
            .union(small.select("u", "root"))
            .filter("u <> v")
            .distinct(),
            "edges",
        )
