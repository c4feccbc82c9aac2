"""Connected components of undirected pairs, as repeated joins and aggregates.

Every round links the neighbours of each vertex to the smallest vertex among them, first the larger
ones, then the smaller ones. Each component shrinks to a star around its smallest vertex in a
logarithmic number of rounds (Kiveris et al., 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.session import cut_lineage


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _round(pairs: DataFrame) -> DataFrame:
    """One step for the larger and one for the smaller neighbours.

    The smallest neighbours are saved before they are joined back: only between two stored
    sides can adaptive execution split the links of a vertex that most others point at.
    """
    links = _both_ways(pairs)
    smallest = cut_lineage(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    larger = links.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    larger = cut_lineage(larger.distinct())  # every pair is (larger, smaller)
    smallest = cut_lineage(larger.groupBy("u").agg(F.min("v").alias("m")))
    moved = larger.join(smallest, "u").select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("p"))
    return moved.select("p.u", "p.v").where("u != v").distinct()


def component_roots(pairs: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of the pairs ``(u, v)``: the smallest vertex of its component.

    Runs until a round changes nothing; the number of pairs never grows, and each round
    either links vertices to smaller ones or is the last. Vertices may be of any type with an order;
    pairs with a null or with two equal ends are ignored.
    """
    pairs = cut_lineage(pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("vertex"), F.col("v").alias("root")).unionByName(
                pairs.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct())
        before = state
        pairs = cut_lineage(_round(pairs))
