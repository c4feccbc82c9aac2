"""Inventory and validation reports over a graph load.

All comparisons of ids and codes are exact: case and padding make different values.
Node-id lookups are joins against the distinct ids, so a repeated node row never
multiplies an edge row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import id_kind
from linkspark.graph import ASSOCIATES, KIND_ABBREVIATIONS, Graph
from linkspark.operators.skew import hot_keys, skew_join


def nodes_per_kind(nodes: DataFrame) -> DataFrame:
    """Rows, distinct ids and null names per kind value; null is one group."""
    return nodes.groupBy("kind").agg(F.count("*").alias("rows"),
                                     F.countDistinct("id").alias("ids"),
                                     F.count_if(F.col("name").isNull()).alias("null_names"))


def node_conflicts(nodes: DataFrame) -> DataFrame:
    """Ids stored in more than one row, with their distinct names and kinds.

    ``exact_copies`` holds when every row of the id is identical, nulls counting as equal.
    """
    return (nodes.groupBy("id")
            .agg(F.count("*").alias("rows"),
                 F.sort_array(F.collect_set("name")).alias("names"),
                 F.sort_array(F.collect_set("kind")).alias("kinds"),
                 F.max(F.col("name").isNull()).alias("has_null_name"),
                 (F.size(F.collect_set(F.struct("name", "kind"))) == 1).alias("exact_copies"))
            .where(F.col("rows") >= 2))


def flag_known_ends(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``source_known`` and ``target_known``: whether each end equals some node id.

    Both lookups are skew-aware joins, so a hub id on a large share of the edges is
    spread over many tasks.
    """
    ids = nodes.select("id").distinct()
    src = ids.select(F.col("id").alias("source"), F.lit(True).alias("source_known"))
    tgt = ids.select(F.col("id").alias("target"), F.lit(True).alias("target_known"))
    hot_src = hot_keys(edges.where(F.col("source").isNotNull()), ["source"])
    hot_tgt = hot_keys(edges.where(F.col("target").isNotNull()), ["target"])
    return (skew_join(skew_join(edges, src, "source", "left", hot=hot_src),
                      tgt, "target", "left", hot=hot_tgt)
            .withColumn("source_known", F.coalesce("source_known", F.lit(False)))
            .withColumn("target_known", F.coalesce("target_known", F.lit(False))))


def dangling_edges(graph: Graph) -> DataFrame:
    """Edge rows with an end that is no node id, and which end is missing."""
    flagged = flag_known_ends(graph.edges, graph.nodes)
    return (flagged.where(~F.col("source_known") | ~F.col("target_known"))
            .select("source", "metaedge", "target",
                    F.when(~F.col("source_known") & ~F.col("target_known"), F.lit("both"))
                    .when(~F.col("source_known"), F.lit("source"))
                    .otherwise(F.lit("target")).alias("missing_end")))


def graph_counts(graph: Graph) -> DataFrame:
    """One row: node rows, distinct node ids, edge rows, distinct edges and dangling edge rows.

    Each count is a one-row aggregate; the five are stacked and summed into one row, so
    the whole report is a single lazy plan.
    """
    cols = ["node_rows", "node_ids", "edge_rows", "distinct_edges", "dangling_rows"]

    def part(df: DataFrame, **values) -> DataFrame:
        return df.select(*[(values[c] if c in values else F.lit(None).cast("bigint")).alias(c)
                           for c in cols])

    nodes = graph.nodes.agg(F.count("*").alias("r"), F.countDistinct("id").alias("i"))
    edges = graph.edges.agg(F.count("*").alias("r"))
    distinct = graph.edges.select("source", "metaedge", "target").distinct().agg(
        F.count("*").alias("d"))
    dangling = dangling_edges(graph).agg(F.count("*").alias("g"))
    stacked = (part(nodes, node_rows=F.col("r"), node_ids=F.col("i"))
               .unionByName(part(edges, edge_rows=F.col("r")))
               .unionByName(part(distinct, distinct_edges=F.col("d")))
               .unionByName(part(dangling, dangling_rows=F.col("g"))))
    return stacked.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(source, metaedge, target)`` with their number of copies; null code is one value."""
    return edges.groupBy("source", "metaedge", "target").agg(F.count("*").alias("copies"))


def metagraph_summary(edges: DataFrame) -> DataFrame:
    """Edge rows, distinct edges, sources and targets per (source kind, metaedge, target kind).

    Rows are first reduced to distinct edges with their counts; the group-level distinct counts then run
    over that much smaller table. The kinds follow from the ids and are added after that, so that no
    task has to hold them for each edge.
    """
    pairs = edges.groupBy("source", "metaedge", "target").agg(F.count("*").alias("n")).select(
        id_kind("source").alias("source_kind"), "metaedge", id_kind("target").alias("target_kind"), "source", "target", "n")
    return pairs.groupBy("source_kind", "metaedge", "target_kind").agg(
        F.sum("n").cast("bigint").alias("edge_rows"),
        F.count("*").alias("distinct_edges"),
        F.countDistinct("source").alias("sources"),
        F.countDistinct("target").alias("targets"))


def _abbreviation_map():
    return F.create_map(*[F.lit(x) for kv in KIND_ABBREVIATIONS.items() for x in kv])


def code_kinds(metaedge_col: str = "metaedge") -> tuple:
    """``(known, source_kind, target_kind)`` columns read from the capital-letter runs of a code.

    The first run names the source kind and the last the target kind; a code is unknown
    when it has fewer than two runs or a run that is no kind abbreviation.
    """
    runs = F.regexp_extract_all(F.col(metaedge_col), F.lit("[A-Z]+"), 0)
    abbreviations = _abbreviation_map()
    known = (F.size(runs) >= 2) & F.forall(runs, lambda r: F.map_contains_key(abbreviations, r))
    source_kind = F.try_element_at(abbreviations, F.try_element_at(runs, F.lit(1)))
    target_kind = F.try_element_at(abbreviations, F.try_element_at(runs, F.lit(-1)))
    return known, source_kind, target_kind


def edge_type_violations(graph: Graph) -> DataFrame:
    """Edge rows whose code is unknown or disagrees with the kinds of its known endpoints.

    Association (``DaG``) rows are accepted in either orientation. An end that is not a
    node is not judged; a null kind never matches.
    """
    kinds = graph.nodes.groupBy("id").agg(F.collect_set("kind").alias("kinds"))
    src = kinds.select(F.col("id").alias("source"), F.col("kinds").alias("source_kinds"))
    tgt = kinds.select(F.col("id").alias("target"), F.col("kinds").alias("target_kinds"))
    known, source_kind, target_kind = code_kinds()
    typed = graph.edges.where(F.col("metaedge").isNotNull())
    rows = (skew_join(skew_join(typed, src, "source", "left", hot=hot_keys(typed, ["source"])),
                      tgt, "target", "left", hot=hot_keys(typed, ["target"]))
            .select("*", known.alias("_known"), source_kind.alias("_sk"), target_kind.alias("_tk")))

    def fits(kinds_col: str, kind) -> F.Column:
        return F.col(kinds_col).isNull() | F.coalesce(F.array_contains(kinds_col, kind), F.lit(False))

    src_ok, tgt_ok = fits("source_kinds", F.col("_sk")), fits("target_kinds", F.col("_tk"))
    reversed_ok = ((F.col("metaedge") == ASSOCIATES) & fits("source_kinds", F.col("_tk"))
                   & fits("target_kinds", F.col("_sk")))
    problem = (F.when(~F.col("_known"), F.lit("unknown_code"))
               .when(reversed_ok | (src_ok & tgt_ok), F.lit(None))
               .when(~src_ok & ~tgt_ok, F.lit("both_kinds"))
               .when(~src_ok, F.lit("source_kind"))
               .otherwise(F.lit("target_kind")))
    return (rows.select("source", "metaedge", "target", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Per ``(metaedge, target)``, the sorted source ids of its rows, one entry per row.

    Rows are first counted per ``(metaedge, target, source)`` so the collected state holds
    each distinct source once with its multiplicity; the repeats are re-expanded at the end.
    """
    per_source = (edges.where(F.col("metaedge").isNotNull())
                  .groupBy("metaedge", "target", "source").agg(F.count("*").alias("n")))
    grouped = per_source.groupBy("metaedge", "target").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("_s"))
    return grouped.select("metaedge", "target", F.flatten(F.transform(
        "_s", lambda x: F.array_repeat(x["source"], x["n"].cast("int")))).alias("sources"))


def dag_neighbors(edges: DataFrame) -> DataFrame:
    """Undirected association neighbours with the number of association rows joining them."""
    dag = edges.where(F.col("metaedge") == ASSOCIATES)
    forward = dag.select(F.col("source").alias("id"), F.col("target").alias("neighbor"))
    backward = (dag.where(F.col("source") != F.col("target"))
                .select(F.col("target").alias("id"), F.col("source").alias("neighbor")))
    return forward.unionByName(backward).groupBy("id", "neighbor").agg(F.count("*").alias("edges"))


# DuckDB statements over views named after the tables, stating what each query returns.
NODES_PER_KIND_SQL = """
SELECT kind, count(*) AS rows, count(DISTINCT id) AS ids, count(*) FILTER (WHERE name IS NULL) AS null_names
FROM bio_nodes GROUP BY kind
"""

NODE_CONFLICTS_SQL = """
SELECT id, count(*) AS rows,
       list_sort(coalesce(list(DISTINCT name) FILTER (WHERE name IS NOT NULL), [])) AS names,
       list_sort(coalesce(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL), [])) AS kinds,
       bool_or(name IS NULL) AS has_null_name,
       count(DISTINCT (coalesce(name, chr(0)) || chr(1) || coalesce(kind, chr(0)))) = 1 AS exact_copies
FROM bio_nodes GROUP BY id HAVING count(*) >= 2
"""

DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM bio_nodes)
SELECT e.source, e.metaedge, e.target,
       CASE WHEN s.id IS NULL AND t.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'source' ELSE 'target' END
         AS missing_end
FROM bio_edges e LEFT JOIN ids s ON s.id = e.source LEFT JOIN ids t ON t.id = e.target
WHERE s.id IS NULL OR t.id IS NULL
"""

GRAPH_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM bio_nodes) AS node_rows,
       (SELECT count(DISTINCT id) FROM bio_nodes) AS node_ids,
       (SELECT count(*) FROM bio_edges) AS edge_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source, metaedge, target FROM bio_edges)) AS distinct_edges,
       (SELECT count(*) FROM ({DANGLING_EDGES_SQL})) AS dangling_rows
"""

DEDUPE_EDGES_SQL = """
SELECT source, metaedge, target, count(*) AS copies FROM bio_edges GROUP BY ALL
"""

METAGRAPH_SUMMARY_SQL = """
SELECT split_part(source, '::', 1) AS source_kind, metaedge, split_part(target, '::', 1) AS target_kind,
       count(*) AS edge_rows, count(DISTINCT (source, target)) AS distinct_edges,
       count(DISTINCT source) AS sources, count(DISTINCT target) AS targets
FROM bio_edges GROUP BY 1, 2, 3
"""

EDGE_TYPE_VIOLATIONS_SQL = """
WITH k AS (SELECT * FROM (VALUES ('C', 'Compound'), ('D', 'Disease'), ('G', 'Gene'), ('A', 'Anatomy'),
                                 ('BP', 'Biological Process'), ('PW', 'Pathway'), ('MF', 'Molecular Function'),
                                 ('CC', 'Cellular Component'), ('SE', 'Side Effect'), ('S', 'Symptom'),
                                 ('PC', 'Pharmacologic Class')) t(abbr, kind)),
nk AS (SELECT id, coalesce(list(kind) FILTER (WHERE kind IS NOT NULL), []) AS kinds FROM bio_nodes GROUP BY id),
e AS (SELECT e.*, regexp_extract_all(e.metaedge, '[A-Z]+') AS runs, s.kinds AS sk, t.kinds AS tk
      FROM bio_edges e LEFT JOIN nk s ON s.id = e.source LEFT JOIN nk t ON t.id = e.target
      WHERE e.metaedge IS NOT NULL),
c AS (SELECT *, len(runs) >= 2 AND len(list_filter(runs, lambda r: NOT list_contains(['C', 'D', 'G', 'A', 'BP', 'PW', 'MF', 'CC', 'SE', 'S', 'PC'], r))) = 0 AS known,
             (SELECT kind FROM k WHERE abbr = runs[1]) AS src_kind,
             (SELECT kind FROM k WHERE abbr = runs[-1]) AS tgt_kind
      FROM e),
f AS (SELECT *, sk IS NULL OR coalesce(list_contains(sk, src_kind), false) AS s_ok,
             tk IS NULL OR coalesce(list_contains(tk, tgt_kind), false) AS t_ok,
             metaedge = 'DaG' AND (sk IS NULL OR coalesce(list_contains(sk, tgt_kind), false))
               AND (tk IS NULL OR coalesce(list_contains(tk, src_kind), false)) AS rev_ok
      FROM c)
SELECT source, metaedge, target,
       CASE WHEN NOT known THEN 'unknown_code' WHEN NOT s_ok AND NOT t_ok THEN 'both_kinds'
            WHEN NOT s_ok THEN 'source_kind' ELSE 'target_kind' END AS problem
FROM f WHERE NOT known OR NOT (rev_ok OR (s_ok AND t_ok))
"""

ADJACENCY_LISTS_SQL = """
SELECT metaedge, target, list_sort(list(source)) AS sources
FROM bio_edges WHERE metaedge IS NOT NULL GROUP BY metaedge, target
"""

DAG_NEIGHBORS_SQL = """
SELECT id, neighbor, count(*) AS edges FROM (
  SELECT source AS id, target AS neighbor FROM bio_edges WHERE metaedge = 'DaG'
  UNION ALL
  SELECT target, source FROM bio_edges WHERE metaedge = 'DaG' AND source <> target)
GROUP BY id, neighbor
"""
