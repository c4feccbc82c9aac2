"""Approximate summaries of the edge bag with mergeable sketches.

HyperLogLog (Apache DataSketches, ``hll_sketch_agg``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) are aggregated map-side and merged, so a metaedge holding a third
of all rows costs one small sketch per task rather than a shuffle of its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_neighbors(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and estimated distinct sources and targets per metaedge.

    With ``2**14`` buckets the relative standard error is about 0.8%, so the 5% bound
    is more than six standard errors away.
    """
    def estimate(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")

    return (edges.where(F.col("metaedge").isNotNull()).groupBy("metaedge")
            .agg(F.count("*").alias("rows"), estimate("source").alias("sources_estimate"),
                 estimate("target").alias("targets_estimate")))


def approx_degree_quantiles(edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per metaedge: exact source count and maximum out-degree, approximate p50, p90 and p99.

    The rank error of ``percentile_approx`` is ``1 / accuracy`` of the sources, far inside
    the 1% tolerance of the report.
    """
    deg = (edges.where(F.col("metaedge").isNotNull())
           .groupBy("metaedge", "source").agg(F.count("*").alias("deg")))
    q = F.percentile_approx("deg", [0.5, 0.9, 0.99], accuracy)
    return (deg.groupBy("metaedge")
            .agg(F.count("*").alias("sources"), q.alias("_q"), F.max("deg").alias("max_degree"))
            .select("metaedge", "sources",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"),
                    F.col("max_degree").cast("bigint").alias("max_degree")))
