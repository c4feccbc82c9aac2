"""Pathway enrichment: do the regulated genes of a disease gather in a pathway more than chance would have it?

The chance is the upper tail of the hypergeometric distribution. It depends on four counts only, so it is
computed once for each distinct combination of counts instead of once for each disease and pathway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkspark.graph import DISEASE_DOWN, DISEASE_UP, PARTICIPATES_PATHWAY
from linkspark.operators.skew import skew_join
from linkspark.session import cut_lineage


def log_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, Stirling's series above, which is then accurate to all digits of a double."""
    x = n.cast("double")
    series = (x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def hypergeometric_tail(overlap: Column, drawn: Column, marked: Column, total: Column) -> Column:
    """The chance that ``drawn`` of ``total`` items include at least ``overlap`` of the ``marked`` ones.

    Terms are summed away from the most likely count, where each is smaller than the one before, so nothing is
    lost to underflow: upwards from ``overlap`` if it lies above, else downwards from just below it, as the
    complement.
    """
    likely = ((drawn + 1) * (marked + 1) / (total + 2)).cast("long")
    above = overlap > likely
    start = F.when(above, overlap).otherwise(overlap - 1)
    least, most = F.greatest(F.lit(0).cast("long"), drawn + marked - total), F.least(drawn, marked)
    steps = F.when(above, most - start).otherwise(start - least)
    first = F.exp(_log_choose(marked, start) + _log_choose(total - marked, drawn - start) - _log_choose(total, drawn))

    def step(done: Column, i: Column) -> Column:
        up, down = start + i, start - i
        ratio = F.when(above, (marked - up + 1) * (drawn - up + 1) / (up * (total - marked - drawn + up))).otherwise(
            (down + 1) * (total - marked - drawn + down + 1) / ((marked - down) * (drawn - down)))
        term = done["term"] * ratio
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    summed = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1).cast("long"), steps)).otherwise(F.array().cast("array<bigint>")),
                         F.struct(first.alias("term"), first.alias("sum")), step, lambda done: done["sum"])
    return F.when(overlap <= least, F.lit(1.0)).when(above, F.least(summed, F.lit(1.0))).otherwise(F.greatest(1 - summed, F.lit(0.0)))


def pathway_enrichment(edges: DataFrame) -> DataFrame:
    """Every disease and pathway with a gene in common: the counts, how many times more than expected, and the chance."""
    member = cut_lineage(edges.where(F.col("metaedge") == PARTICIPATES_PATHWAY)
                         .select(F.col("source").alias("gene"), F.col("target").alias("pathway")).distinct())
    universe = member.select("gene").distinct()
    total = universe.count()
    regulated = (edges.where(F.col("metaedge").isin(DISEASE_UP, DISEASE_DOWN))
                 .select(F.col("source").alias("disease"), F.col("target").alias("gene")).distinct())
    regulated = cut_lineage(skew_join(regulated, universe, "gene", "left_semi"))
    found = (skew_join(regulated, member, "gene").groupBy("disease", "pathway").agg(F.count("*").alias("overlap"))
             .join(regulated.groupBy("disease").agg(F.count("*").alias("disease_genes")), "disease")
             .join(member.groupBy("pathway").agg(F.count("*").alias("pathway_genes")), "pathway"))
    counts = ["overlap", "disease_genes", "pathway_genes"]
    chances = found.select(*counts).distinct().withColumn(
        "p_value", hypergeometric_tail(*(F.col(c) for c in counts), F.lit(total).cast("long")))
    fold = F.col("overlap") / F.col("disease_genes") / (F.col("pathway_genes") / F.lit(total))
    return found.join(chances, counts).select("disease", "pathway", *counts, fold.alias("fold"), "p_value")


PATHWAY_ENRICHMENT_SQL = """
WITH m AS (SELECT DISTINCT source AS gene, target AS pathway FROM bio_edges WHERE metaedge = 'GpPW'),
u AS (SELECT DISTINCT gene FROM m), t AS (SELECT count(*) AS total FROM u),
r AS (SELECT DISTINCT source AS disease, target AS gene FROM bio_edges
      WHERE metaedge IN ('DuG', 'DdG') AND target IN (SELECT gene FROM u)),
n AS (SELECT disease, count(*) AS n FROM r GROUP BY 1), k AS (SELECT pathway, count(*) AS k FROM m GROUP BY 1),
o AS (SELECT disease, pathway, count(*) AS x FROM r JOIN m USING (gene) GROUP BY 1, 2)
SELECT disease, pathway, x, n, k, (x / n) / (k / total),
       (SELECT sum(exp(lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1)
                       + lgamma(total - k + 1) - lgamma(n - i + 1) - lgamma(total - k - n + i + 1)
                       - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1)))
        FROM (SELECT unnest(range(x, least(n, k) + 1)) AS i) WHERE total - k - n + i >= 0)
FROM o JOIN n USING (disease) JOIN k USING (pathway) CROSS JOIN t
"""
