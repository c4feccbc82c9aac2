"""Iterative graph algorithms written as repeated DataFrame joins and aggregates.

Evolving tables are checkpointed to the shared checkpoint folder every few rounds, so a lost
executor recomputes a few rounds, not the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.graph import Graph
from linkspark.operators.components import component_roots
from linkspark.operators.skew import HOT_ROWS, SALTS, content_salt
from linkspark.session import cut_lineage


def _numbered_links(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Distinct vertices ``(id, n)``, numbered in the order of their ids, and the links ``(u, v)`` between two
    different ones by number, repeats included.

    Every round of an algorithm shuffles and compares vertices, which costs far less with numbers than with texts.
    """
    vertices = cut_lineage(graph.node_ids().where(F.col("id").isNotNull()).sort("id").withColumn("n", F.monotonically_increasing_id()))
    links = (graph.edges.where(F.col("source") != F.col("target")).select("source", "target")
             .join(vertices.select(F.col("id").alias("source"), F.col("n").alias("u")), "source")
             .join(vertices.select(F.col("id").alias("target"), F.col("n").alias("v")), "target"))
    return vertices, links.select("u", "v")


class NotConvergedError(RuntimeError):
    """An iterative algorithm used up its rounds before its result settled."""


def pagerank(graph: Graph, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 1000,
             checkpoint_every: int = 5, hot_rows: int = HOT_ROWS, salts: int = SALTS) -> DataFrame:
    """``(id, rank)``: the PageRank fixed point over distinct links between vertices.

    Vertices without out-links spread their rank evenly over all vertices, so ranks stay
    positive and sum to 1. Iteration stops once no rank moves by more than ``tol`` of its
    value (the remaining error is then below ``tol * damping / (1 - damping)``, far under
    1e-4 relative), and fails if that takes more than ``max_iter`` rounds.

    The links stay in place between rounds: they are dealt out by source once and kept in
    executor memory or disk, and a lost part is read from storage again. Links of sources with
    ``hot_rows`` links or more are spread over ``salts`` buckets, to which each round repeats
    the ranks of those sources. A round is one join, which looks the ranks up without sorting
    the links, one aggregate and one action.
    """
    spark = graph.nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vertices, links = _numbered_links(graph)
    links = cut_lineage(links.distinct())
    out_deg = cut_lineage(links.groupBy("u").agg(F.count("*").alias("out")).withColumn("hot", F.col("out") >= hot_rows))
    placed = (links.join(F.broadcast(out_deg.where("hot").select("u", "hot")), "u", "left")
              .select("u", "v", F.when(F.col("hot"), content_salt(["u", "v"], salts)).otherwise(0).cast("int").alias("_salt"))
              .repartition(parts, "u", "_salt").persist(StorageLevel.MEMORY_AND_DISK))
    state = cut_lineage(vertices.select("n").join(out_deg.withColumnRenamed("u", "n"), "n", "left"))
    stats = state.agg(F.count("*").alias("n"), F.count_if(F.col("out").isNull()).alias("d")).first()
    n = max(stats["n"], 1)
    ranks, kept = state.withColumn("rank", F.lit(1.0 / n)), []
    dangling = stats["d"] / n
    for i in range(max_iter):
        spread = ranks.where("out IS NOT NULL").select(F.col("n").alias("u"), (F.col("rank") / F.col("out")).alias("share"), F.explode(
            F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))).alias("_salt"))
        contrib = (placed.join(spread.hint("shuffle_hash"), ["u", "_salt"]).groupBy(F.col("v").alias("n"))
                   .agg(F.sum("share").alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "n", "left").select(
            "n", "out", "hot", F.col("rank").alias("old"), (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"))
        stored = (i + 1) % checkpoint_every == 0
        new = cut_lineage(new) if stored else new.persist(StorageLevel.MEMORY_AND_DISK)
        step = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                       F.sum(F.when(F.col("out").isNull(), F.col("rank")).otherwise(0.0))
                       .alias("dangling")).first()
        if stored:  # later rounds start from the stored ranks
            while kept:
                kept.pop().unpersist()
        else:
            kept.append(new)
        ranks = new.drop("old")
        dangling = step["dangling"] or 0.0
        if step["delta"] is None or step["delta"] < tol:
            result = cut_lineage(vertices.join(ranks, "n").select("id", "rank"))
            for table in (*kept, placed):
                table.unpersist()
            return result
    raise NotConvergedError(f"ranks still moved by {step['delta']:.3g} of their value after {max_iter} rounds")


def connected_components(graph: Graph) -> DataFrame:
    """``(id, component, size)``: weakly connected components labelled by their smallest id."""
    vertices, links = _numbered_links(graph)
    roots = component_roots(links)
    labelled = (vertices.join(roots.withColumnRenamed("vertex", "n"), "n", "left")
                .select("id", F.coalesce("root", "n").alias("root")))
    # Saved, so that adaptive execution can split the join on the component most vertices share.
    sizes = cut_lineage(labelled.groupBy("root").agg(F.count("*").alias("size"))
                        .join(vertices.select(F.col("n").alias("root"), F.col("id").alias("component")), "root"))
    return labelled.join(sizes, "root").select("id", "component", "size")


# DuckDB statement over views named after the tables; the recursive walk is only for checking.
CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT id FROM bio_nodes),
l AS (SELECT DISTINCT source AS a, target AS b FROM bio_edges
      WHERE source IN (SELECT id FROM v) AND target IN (SELECT id FROM v)),
u AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r(id, c) AS (SELECT id, id FROM v UNION SELECT u.b, r.c FROM r JOIN u ON u.a = r.id),
m AS (SELECT id, min(c) AS component FROM r GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM m
"""
