"""Repair of an edge table: ordered rules for common faults, and a reason for each row that stays broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkspark.graph import ASSOCIATES, Graph
from linkspark.operators.skew import hot_keys, skew_join

EDGE = ["source", "metaedge", "target"]


def _stripped(end: str) -> Column:
    return F.btrim(end, F.lit("\t\n\v\f\r "))


def _capital(code: str) -> Column:
    return F.col(code).rlike("[A-Z]")


def _mend_end(edges: DataFrame, graph: Graph, end: str) -> DataFrame:
    """Take white space off an end, unless a node has exactly this padded id, and add whether it is ``<end>_known``.

    One lookup by the id without white space answers both. Hub ids are counted in the edge table itself, not in ``edges``,
    which would run the lookups before this one again.
    """
    ids = graph.nodes.groupBy(_stripped("id").alias(end)).agg(
        F.max(F.col("id") == _stripped("id")).alias("_plain"), F.collect_set(F.when(F.col("id") != _stripped("id"), F.col("id"))).alias("_padded"))
    hot = hot_keys(graph.edges.select(_stripped(end).alias(end)), [end])
    written = F.coalesce(F.col(f"delivered.{end}"), F.col(end))
    own = F.coalesce(F.array_contains("_padded", written), F.lit(False))
    return (skew_join(edges.withColumn(end, _stripped(end)), ids, end, "left", hot=hot)
            .select(*[c for c in edges.columns if c != end], F.when(own, written).otherwise(F.col(end)).alias(end),
                    (own | F.coalesce("_plain", F.lit(False))).alias(f"{end}_known")))


def _mend_code(edges: DataFrame) -> DataFrame:
    """Give a code without capitals the one spelling with capitals that the table has for it, if there is just one."""
    folded = F.translate("metaedge", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spelled = (edges.where(_capital("metaedge")).select("metaedge").distinct().groupBy(folded.alias("metaedge"))
               .agg(F.min("metaedge").alias("_code"), F.count("*").alias("_spellings")).where("_spellings = 1").drop("_spellings"))
    return (skew_join(edges, spelled, "metaedge", "left").withColumn("metaedge", F.coalesce("_code", "metaedge")).drop("_code"))


def mend_edges(graph: Graph) -> DataFrame:
    """Every edge row with its mended columns and, if it is still broken, the ``reason`` and the row as ``delivered``.

    In order: padded ends lose their white space if that makes them a node id, codes get their capitals back, and
    associations written from gene to disease are turned round. Only rows with a fault carry a copy of what was
    delivered through the lookups, so that sorting the others takes half the memory.
    """
    faulty = (F.col("source") != _stripped("source")) | (F.col("target") != _stripped("target")) | ~_capital("metaedge")
    edges = graph.edges.select(*EDGE, F.when(faulty, F.struct(*EDGE)).alias("delivered"))
    mended = _mend_end(_mend_end(_mend_code(edges), graph, "source"), graph, "target")
    turned = (F.col("metaedge") == ASSOCIATES) & F.col("source").startswith("Gene::") & F.col("target").startswith("Disease::")
    reason = F.concat_ws(", ", F.when(~F.col("source_known") | ~F.col("target_known"), "unknown end"),
                         F.when(F.col("metaedge").isNull(), "no code").when(~_capital("metaedge"), "unknown code"))
    return mended.select(F.when(reason != "", F.coalesce("delivered", F.struct(*EDGE))).alias("delivered"),
                         F.when(turned, F.col("target")).otherwise(F.col("source")).alias("source"), "metaedge",
                         F.when(turned, F.col("source")).otherwise(F.col("target")).alias("target"),
                         F.when(reason != "", reason).alias("reason"))


def repair_edges(graph: Graph, store: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired edges and the broken rows under ``store``, and return both.

    The first has the distinct mended edges with their ``copies``, the second the broken rows as delivered with
    their reason. Repairing the repaired edges again changes none of them.
    """
    spark = graph.edges.sparkSession
    rows = mend_edges(graph)
    rows.write.parquet(f"{store}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{store}/rows")
    rows.where("reason IS NULL").groupBy(*EDGE).agg(F.count("*").alias("copies")).write.parquet(f"{store}/edges")
    rows.where("reason IS NOT NULL").select("delivered.*", "reason").write.parquet(f"{store}/broken")
    return spark.read.parquet(f"{store}/edges"), spark.read.parquet(f"{store}/broken")


REPAIR_EDGES_SQL = r"""
WITH ids AS (SELECT DISTINCT id FROM bio_nodes),
codes AS (SELECT lower(metaedge) AS low, min(metaedge) AS code FROM (SELECT DISTINCT metaedge FROM bio_edges WHERE regexp_matches(metaedge, '[A-Z]'))
          GROUP BY 1 HAVING count(*) = 1),
trimmed AS (SELECT CASE WHEN source IN (FROM ids) THEN source ELSE trim(source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') END AS s,
                   CASE WHEN target IN (FROM ids) THEN target ELSE trim(target, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') END AS t,
                   coalesce(code, metaedge) AS m
            FROM bio_edges LEFT JOIN codes ON metaedge = low),
turned AS (SELECT *, m = 'DaG' AND starts_with(s, 'Gene::') AND starts_with(t, 'Disease::') AS flip FROM trimmed)
SELECT CASE WHEN flip THEN t ELSE s END, m, CASE WHEN flip THEN s ELSE t END, count(*)
FROM turned WHERE s IN (FROM ids) AND t IN (FROM ids) AND regexp_matches(m, '[A-Z]') GROUP BY 1, 2, 3
"""
