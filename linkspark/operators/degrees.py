"""Degree analytics over the edge bag.

Degrees count edge rows, repeats included, not distinct neighbours. A compound-gene row
is any row whose source id contains ``Compound`` and whose target id contains ``Gene``
(case-sensitive substrings of the ids as written), whatever its metaedge; compound-disease
rows likewise with ``Disease``.

Every count is a single ``groupBy`` with conditional counts, so each query is one shuffle
with map-side partial aggregation: a hub id that sits on a tenth of all rows is reduced to
one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import id_prefix
from linkspark.graph import COMPOUND, DISEASE, GENE, Graph


def _contains(col: str, text: str):
    return F.col(col).contains(text)


def compound_degrees(edges: DataFrame, source_kind: str = COMPOUND, gene_kind: str = GENE,
                     disease_kind: str = DISEASE) -> DataFrame:
    """``(source, gene_count, disease_count)`` for every source with at least one gene row.

    One aggregate replaces the left join of two separate counts: sources without a
    disease row get 0 because ``count_if`` of no match is 0.
    """
    rows = (edges.where(_contains("source", source_kind))
            .select("source",
                    _contains("target", gene_kind).alias("to_gene"),
                    _contains("target", disease_kind).alias("to_disease")))
    return (rows.groupBy("source")
            .agg(F.count_if("to_gene").alias("gene_count"),
                 F.count_if("to_disease").alias("disease_count"))
            .where(F.col("gene_count") > 0))


def top_k(df: DataFrame, by: str, tie_break: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break`` ascending.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top ``k`` and only
    those reach the final merge.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)


def top_compounds(edges: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` compounds with the most gene rows, with gene and disease row counts."""
    return top_k(compound_degrees(edges), "gene_count", "source", k)


def attach_names(df: DataFrame, nodes: DataFrame, id_col: str) -> DataFrame:
    """Left-join the distinct names of ``id_col``; an unknown id keeps one row with a null name."""
    names = nodes.select(F.col("id").alias(id_col), "name").distinct()
    return df.join(names, id_col, "left")


def top_compound_names(graph: Graph, k: int = 5) -> DataFrame:
    """Names of the top-``k`` compounds by gene rows. Only the node rows of these ``k`` ids are kept
    before names are deduplicated and joined."""
    top = top_compounds(graph.edges, k).select("source", "gene_count")
    nodes = graph.nodes.join(F.broadcast(top.select(F.col("source").alias("id"))), "id", "left_semi")
    return (attach_names(top, nodes, "source")
            .select("source", "name", "gene_count")
            .orderBy(F.col("gene_count").desc(), "source", F.col("name").asc_nulls_first()))


def drugs_per_disease(edges: DataFrame) -> DataFrame:
    """``(target, drug_count, distinct_compounds)`` over compound-disease rows.

    Deduplicating ``(target, source)`` first keeps the distinct count skew-safe: the
    first shuffle is keyed on both ids, the second on the target with partial sums.
    """
    rows = edges.where(_contains("source", COMPOUND) & _contains("target", DISEASE))
    per_pair = rows.groupBy("target", "source").agg(F.count("*").alias("n"))
    return (per_pair.groupBy("target")
            .agg(F.sum("n").cast("bigint").alias("drug_count"),
                 F.count("*").alias("distinct_compounds")))


def drug_counts(edges: DataFrame) -> DataFrame:
    """``(target, drug_count)``: compound-disease rows per target."""
    return (edges.where(_contains("source", COMPOUND) & _contains("target", DISEASE))
            .groupBy("target").agg(F.count("*").alias("drug_count")))


def top_diseases_by_drugs(edges: DataFrame, k: int = 5) -> DataFrame:
    return top_k(drug_counts(edges), "drug_count", "target", k)


def drug_count_distribution(edges: DataFrame, n: int, k: int = 5,
                            inclusive: bool = False) -> DataFrame:
    """Histogram of drug counts among targets below ``n`` (or at most ``n``); top ``k`` buckets."""
    counts = drug_counts(edges)
    kept = counts.where(F.col("drug_count") <= n if inclusive else F.col("drug_count") < n)
    hist = kept.groupBy("drug_count").agg(F.count("*").alias("disease_count"))
    return top_k(hist, "disease_count", "drug_count", k)


def node_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every id of the edge table, in rows and distinct neighbours.

    Each edge is written once per end as ``(id, out?, neighbour)``; the first aggregate
    is keyed on the id pair (so a hub's rows spread over many reducers), the second on
    the id with partial sums. No join is needed to put in- and out-degrees side by side.
    """
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col("source").alias("id"), F.lit(True).alias("out"),
                     F.col("target").alias("nbr")),
            F.struct(F.col("target").alias("id"), F.lit(False).alias("out"),
                     F.col("source").alias("nbr")))).alias("e")).select("e.*")
    per_pair = ends.groupBy("id", "out", "nbr").agg(F.count("*").alias("n"))
    return per_pair.groupBy("id").agg(
        F.sum(F.when(F.col("out"), F.col("n")).otherwise(0)).cast("bigint").alias("out_rows"),
        F.sum(F.when(~F.col("out"), F.col("n")).otherwise(0)).cast("bigint").alias("in_rows"),
        F.count_if(F.col("out")).alias("out_neighbors"),
        F.count_if(~F.col("out")).alias("in_neighbors"))


def top_nodes_by_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most edge rows in both directions, with the kind prefix of the id."""
    ends = edges.select(F.explode(F.array("source", "target")).alias("id"))
    degree = ends.groupBy("id").agg(F.count("*").alias("degree"))
    return top_k(degree, "degree", "id", k).select("id", id_prefix("id").alias("kind"), "degree")


# DuckDB statements over views named after the tables, stating what each query returns.
COMPOUND_DEGREES_SQL = """
SELECT source,
       count(*) FILTER (WHERE contains(target, 'Gene')) AS gene_count,
       count(*) FILTER (WHERE contains(target, 'Disease')) AS disease_count
FROM bio_edges WHERE contains(source, 'Compound')
GROUP BY source HAVING count(*) FILTER (WHERE contains(target, 'Gene')) > 0
"""

TOP_COMPOUNDS_SQL = f"""
SELECT * FROM ({COMPOUND_DEGREES_SQL}) ORDER BY gene_count DESC, source LIMIT 5
"""

TOP_COMPOUND_NAMES_SQL = f"""
SELECT t.source, n.name, t.gene_count
FROM ({TOP_COMPOUNDS_SQL}) t
LEFT JOIN (SELECT DISTINCT id, name FROM bio_nodes) n ON n.id = t.source
ORDER BY t.gene_count DESC, t.source, n.name NULLS FIRST
"""

DRUGS_PER_DISEASE_SQL = """
SELECT target, count(*) AS drug_count, count(DISTINCT source) AS distinct_compounds
FROM bio_edges WHERE contains(source, 'Compound') AND contains(target, 'Disease')
GROUP BY target
"""

TOP_DISEASES_BY_DRUGS_SQL = """
SELECT target, count(*) AS drug_count
FROM bio_edges WHERE contains(source, 'Compound') AND contains(target, 'Disease')
GROUP BY target ORDER BY drug_count DESC, target LIMIT 5
"""


def drug_count_distribution_sql(n: int, inclusive: bool) -> str:
    op = "<=" if inclusive else "<"
    return f"""
SELECT drug_count, count(*) AS disease_count FROM (
  SELECT target, count(*) AS drug_count FROM bio_edges
  WHERE contains(source, 'Compound') AND contains(target, 'Disease') GROUP BY target)
WHERE drug_count {op} {n}
GROUP BY drug_count ORDER BY disease_count DESC, drug_count LIMIT 5
"""


NODE_DEGREES_SQL = """
WITH o AS (SELECT source AS id, count(*) AS out_rows, count(DISTINCT target) AS out_neighbors
           FROM bio_edges GROUP BY source),
     i AS (SELECT target AS id, count(*) AS in_rows, count(DISTINCT source) AS in_neighbors
           FROM bio_edges GROUP BY target)
SELECT coalesce(o.id, i.id) AS id, coalesce(out_rows, 0) AS out_rows, coalesce(in_rows, 0) AS in_rows,
       coalesce(out_neighbors, 0) AS out_neighbors, coalesce(in_neighbors, 0) AS in_neighbors
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

TOP_NODES_BY_DEGREE_SQL = """
SELECT id, CASE WHEN strpos(id, '::') > 0 THEN split_part(id, '::', 1) END AS kind, count(*) AS degree
FROM (SELECT source AS id FROM bio_edges UNION ALL SELECT target FROM bio_edges)
GROUP BY id ORDER BY degree DESC, id LIMIT 10
"""
