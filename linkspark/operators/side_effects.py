"""Compounds that cause the same side effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.graph import CAUSES
from linkspark.operators.skew import skew_join
from linkspark.session import cut_lineage

#: Compounds of one side effect that one task pairs with as many others.
BLOCK = 1000


def side_effect_overlap(edges: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of compounds with a side effect in common, the number they share and their Jaccard index.

    Every such pair is part of the result, so none can be filtered out early. The compounds of a common side
    effect are dealt into blocks of about ``block``, and each two blocks meet in a group of their own: no task
    gets all pairs of one effect, and counts are combined before they are shuffled.
    """
    causes = cut_lineage(edges.where(F.col("metaedge") == CAUSES)
                         .select(F.col("source").alias("compound"), F.col("target").alias("effect")).distinct())
    blocks = causes.groupBy("effect").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = skew_join(causes, blocks, "effect").withColumn("own", F.pmod(F.xxhash64("compound"), F.col("blocks")).cast("int"))
    first = placed.select("effect", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"),
                          F.col("compound").alias("a"))
    second = placed.select("effect", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"),
                           F.col("compound").alias("b"))
    met = first.join(second, ["effect", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b"))).where("a <> b")
    pairs = met.groupBy(F.least("a", "b").alias("compound_a"), F.greatest("a", "b").alias("compound_b")).agg(F.count("*").alias("shared"))
    sizes = causes.groupBy("compound").agg(F.count("*").alias("effects"))
    return (pairs.join(sizes.select(F.col("compound").alias("compound_a"), F.col("effects").alias("of_a")), "compound_a")
            .join(sizes.select(F.col("compound").alias("compound_b"), F.col("effects").alias("of_b")), "compound_b")
            .select("compound_a", "compound_b", "shared", (F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared"))).alias("jaccard")))


SIDE_EFFECT_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT source AS c, target AS s FROM bio_edges WHERE metaedge = 'CcSE'),
n AS (SELECT c, count(*) AS n FROM e GROUP BY 1)
SELECT a.c, b.c, count(*) AS shared, count(*) / (any_value(x.n) + any_value(y.n) - count(*))
FROM e a JOIN e b ON a.s = b.s AND a.c < b.c JOIN n x ON x.c = a.c JOIN n y ON y.c = b.c GROUP BY 1, 2
"""
