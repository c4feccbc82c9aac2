"""Generic building blocks for questions over the typed graph.

Lookups, typed hops and multi-hop patterns are expressed as filters and equi-joins over
the node and edge DataFrames, so Catalyst pushes the code and id predicates into the
scans and plans each pattern as a whole. Ids are carried through the joins and names are
attached last, from the distinct node rows.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkspark.graph import ANATOMY, ASSOCIATES, COMPOUND, DISEASE, GENE, Graph
from linkspark.operators.skew import hot_ends, skew_join
from linkspark.session import cut_lineage


def node_by_id(graph: Graph, node_id: str, kind: str | None = None) -> DataFrame:
    """The node rows with exactly this id (and kind, when given); no row when absent."""
    cond = F.col("id") == node_id
    if kind is not None:
        cond = cond & (F.col("kind") == kind)
    return graph.nodes.where(cond)


def nodes_of_kind(graph: Graph, kind: str) -> DataFrame:
    return graph.nodes.where(F.col("kind") == kind)


def incident_edges(graph: Graph, node_id: str, metaedge: str, direction: str = "out") -> DataFrame:
    """Edges of one code leaving (``out``), entering (``in``) or touching (``both``) one node."""
    e = graph.edges.where(F.col("metaedge") == metaedge)
    if direction == "out":
        return e.where(F.col("source") == node_id)
    if direction == "in":
        return e.where(F.col("target") == node_id)
    return e.where((F.col("source") == node_id) | (F.col("target") == node_id))


def edges_between(edges: DataFrame, source_kind: str, target_kind: str) -> DataFrame:
    """Edges whose source id contains ``source_kind`` and target id ``target_kind`` (any code)."""
    return edges.where(F.col("source").contains(source_kind) & F.col("target").contains(target_kind))


def reverse_edges(edges: DataFrame, metaedge: str = ASSOCIATES) -> DataFrame:
    """Swap the ends of the rows of one code and leave the other rows as they are."""
    flip = F.col("metaedge") == metaedge
    return edges.select(F.when(flip, F.col("target")).otherwise(F.col("source")).alias("source"),
                        "metaedge",
                        F.when(flip, F.col("source")).otherwise(F.col("target")).alias("target"))


def lookup_names(graph: Graph, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, name)`` of the distinct node rows whose id is among ``ids``; unknown ids vanish."""
    wanted = ids.select(F.col(id_col).alias("id")).distinct()
    return graph.nodes.select("id", "name").distinct().join(wanted, "id", "left_semi")


def optional_neighbors(graph: Graph, anchors: DataFrame, metaedge: str, direction: str = "out",
                       kind: str | None = None, anchor_col: str = "id") -> DataFrame:
    """One typed hop that keeps anchors without a match: ``(anchor, neighbor)``, neighbor null."""
    e = graph.edges.where(F.col("metaedge") == metaedge)
    near, far = ("source", "target") if direction == "out" else ("target", "source")
    hops = e.select(F.col(near).alias("anchor"), F.col(far).alias("neighbor"))
    if kind is not None:
        typed = nodes_of_kind(graph, kind).select(F.col("id").alias("neighbor")).distinct()
        hops = hops.join(typed, "neighbor", "left_semi")
    base = anchors.select(F.col(anchor_col).alias("anchor")).distinct()
    return base.join(hops.distinct(), "anchor", "left")


def collect_names(df: DataFrame, key: str, name_col: str = "name", distinct: bool = True) -> DataFrame:
    """Per key, the sorted list of non-null names; distinct names or one entry per row."""
    agg = F.collect_set(name_col) if distinct else F.collect_list(name_col)
    return df.groupBy(key).agg(F.sort_array(agg).alias("names"))


@dataclass(frozen=True)
class Hop:
    """One step of a path: an edge code, read forwards (``out``) or backwards (``in``)."""

    metaedge: str
    direction: str = "out"


def match_path(graph: Graph, start: str, hops: Sequence[Hop], names: Sequence[str],
               kinds: Sequence[str | None] | None = None) -> DataFrame:
    """All bindings of a typed path ``n0 -h1- n1 -h2- ... nk`` as one column per node.

    ``names`` names the ``k + 1`` node columns. Each hop is an inner join on the shared
    node; with ``kinds`` given, a node column is kept only where that id is a node of
    that kind. Repeated edge rows are collapsed first, so a binding appears once.
    """
    if len(names) != len(hops) + 1:
        raise ValueError("need one name per node of the path")
    kinds = list(kinds) if kinds is not None else [None] * len(names)

    def step(h: Hop, a: str, b: str) -> DataFrame:
        e = graph.edges.where(F.col("metaedge") == h.metaedge)
        near, far = ("source", "target") if h.direction == "out" else ("target", "source")
        return e.select(F.col(near).alias(a), F.col(far).alias(b)).distinct()

    def typed(df: DataFrame, i: int) -> DataFrame:
        if kinds[i] is None:
            return df
        return df.join(nodes_of_kind(graph, kinds[i]).select(F.col("id").alias(names[i])), names[i], "left_semi")

    out = typed(typed(step(hops[0], names[0], names[1]), 0), 1)
    if start is not None:
        out = out.where(F.col(names[0]) == start)
    for i, h in enumerate(hops[1:], start=1):
        out = out.join(typed(step(h, names[i], names[i + 1]), i + 1), names[i])
    return out.select(*names)


#: Paths that can explain a treatment: the hops from a compound to a disease, and the kinds of all nodes.
TREATMENT_PATTERNS = {
    "CuGdD": ([Hop("CuG"), Hop("DdG", "in")], [COMPOUND, GENE, DISEASE]),
    "CdGuD": ([Hop("CdG"), Hop("DuG", "in")], [COMPOUND, GENE, DISEASE]),
    "CtDrD": ([Hop("CtD"), Hop("DrD")], [COMPOUND, DISEASE, DISEASE]),
    "CuGdAlD": ([Hop("CuG"), Hop("AdG", "in"), Hop("DlA", "in")], [COMPOUND, GENE, ANATOMY, DISEASE]),
}


def typed_path_counts(graph: Graph, patterns: dict[str, tuple[Sequence[Hop], Sequence[str]]] | None = None) -> DataFrame:
    """``(pattern, compound, disease, paths)``: how many paths of each pattern join two ids.

    ``patterns`` maps a name to hops and to the kinds of the nodes along them. Every id on a path is a
    node of the kind named, and none occurs twice. Repeated edges and nodes add nothing.
    """
    patterns = patterns or TREATMENT_PATTERNS
    codes = {hop.metaedge for hops, _ in patterns.values() for hop in hops}
    # Every join of every pattern asks for the hot ids, so they are found and stored once.
    hot = cut_lineage(hot_ends(graph.edges.where(F.col("metaedge").isin(sorted(codes)))))
    found = [count_paths(graph, hops, kinds, hot).select(
        F.lit(name).alias("pattern"), F.col("start").alias("compound"), F.col("end").alias("disease"), "paths")
        for name, (hops, kinds) in patterns.items()]
    return functools.reduce(DataFrame.unionByName, found)


def count_paths(graph: Graph, hops: Sequence[Hop], kinds: Sequence[str], hot: DataFrame | None = None) -> DataFrame:
    """``(start, end, paths)``: the number of paths without a repeated id, counted hop by hop.

    After each hop, paths that agree in both ends become one row with their number, so rows grow with the
    pairs of ends and not with the paths. An id in between is kept beside them only if it is also a node of a
    kind that comes later, as only then could the path meet it again. ``hot`` lists the ids whose paths
    are spread over many tasks (see :func:`hot_ends`).
    """
    hot = hot_ends(graph.edges) if hot is None else hot
    node_kinds = (graph.nodes.where(F.col("id").isNotNull() & F.col("kind").isin(list(set(kinds))))
                  .groupBy("id").agg(F.collect_set("kind").alias("kinds")))

    def typed(rows: DataFrame, column: str, place: int) -> DataFrame:
        """Rows whose id has the kind of its place; ``<column>_again`` tells whether it can come back."""
        later = F.array(*(F.lit(k) for k in kinds[place + 2:])).cast("array<string>")
        known = node_kinds.where(F.array_contains("kinds", kinds[place])).select(
            F.col("id").alias(column), F.arrays_overlap("kinds", later).alias(f"{column}_again"))
        return rows.join(known, column)  # one row per id: nothing is multiplied, and adaptive execution splits hubs

    def step(place: int) -> DataFrame:
        hop = hops[place]
        near, far = ("source", "target") if hop.direction == "out" else ("target", "source")
        rows = graph.edges.where((F.col("metaedge") == hop.metaedge) & (F.col("source") != F.col("target")))
        return typed(rows.select(F.col(near).alias("end"), F.col(far).alias("next")).distinct(), "next", place + 1)

    paths = typed(step(0).withColumnRenamed("end", "start"), "start", 0).select(
        "start", F.col("next").alias("end"), F.col("next_again").alias("again"),
        F.array().cast("array<string>").alias("passed"), F.lit(1).cast("long").alias("paths"))
    for place in range(1, len(hops)):
        longer = skew_join(paths, step(place), "end", hot=hot.select(F.col("id").alias("end"))).where(
            (F.col("next") != F.col("start")) & ~F.array_contains("passed", F.col("next")))
        passed = F.when(F.col("again"), F.array_append("passed", F.col("end"))).otherwise(F.col("passed"))
        paths = (longer.groupBy("start", F.col("next").alias("end"), F.col("next_again").alias("again"), passed.alias("passed"))
                 .agg(F.sum("paths").alias("paths")))
    return paths.groupBy("start", "end").agg(F.sum("paths").alias("paths"))


def union_matches(*branches: DataFrame) -> DataFrame:
    """Distinct union of branches with the same columns."""
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out.distinct()


def shared_targets(graph: Graph, left: str, right: str) -> DataFrame:
    """Target ids reached by both edge codes."""
    a = graph.edges.where(F.col("metaedge") == left).select("target")
    b = graph.edges.where(F.col("metaedge") == right).select("target")
    return a.intersect(b)


def distinct_pairs(paths: DataFrame, first: str, second: str) -> DataFrame:
    return paths.select(first, second).distinct()


def sort_by_name(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Full ascending sort by code point, nulls last."""
    return df.orderBy(F.col(name_col).asc_nulls_last())


def slice_rows(df: DataFrame, order_by: Sequence[Column | str], skip: int, limit: int) -> DataFrame:
    """One page of rows in a fixed order: rows ``skip + 1`` to ``skip + limit``."""
    return df.orderBy(*order_by).offset(skip).limit(limit)


def degree_below(degrees: DataFrame, count_col: str, n: int, inclusive: bool = False) -> DataFrame:
    """Groups whose count is below ``n`` (or at most ``n``)."""
    c = F.col(count_col)
    return degrees.where(c <= n if inclusive else c < n)


# DuckDB statement over views named after the tables, stating what the default patterns return.
TYPED_PATH_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT e.source, s.kind || ' ' || e.metaedge || ' ' || t.kind AS hop, e.target
           FROM bio_edges e JOIN bio_nodes s ON s.id = e.source JOIN bio_nodes t ON t.id = e.target
           WHERE e.source <> e.target)
SELECT CASE a.hop WHEN 'Compound CuG Gene' THEN 'CuGdD' ELSE 'CdGuD' END AS pattern,
       a.source AS compound, b.source AS disease, count(*) AS paths
FROM e a JOIN e b ON b.target = a.target AND b.source <> a.source
WHERE (a.hop = 'Compound CuG Gene' AND b.hop = 'Disease DdG Gene')
   OR (a.hop = 'Compound CdG Gene' AND b.hop = 'Disease DuG Gene')
GROUP BY ALL
UNION ALL
SELECT 'CtDrD', a.source, b.target, count(*)
FROM e a JOIN e b ON b.source = a.target AND b.target <> a.source
WHERE a.hop = 'Compound CtD Disease' AND b.hop = 'Disease DrD Disease'
GROUP BY ALL
UNION ALL
SELECT 'CuGdAlD', a.source, c.source, count(*)
FROM e a JOIN e b ON b.target = a.target AND b.source <> a.source
JOIN e c ON c.target = b.source AND c.source <> a.source AND c.source <> a.target
WHERE a.hop = 'Compound CuG Gene' AND b.hop = 'Anatomy AdG Gene' AND c.hop = 'Disease DlA Anatomy'
GROUP BY ALL
"""
