"""Drug repurposing: missing treatment edges found by opposing gene regulation.

A compound is a candidate for a disease when, for some gene ``g`` and anatomy ``a``, the
compound up-regulates ``g`` while ``a`` down-regulates it (or the compound down-regulates
``g`` while ``a`` up-regulates it), the disease localizes in ``a``, and the compound does
not already treat the disease.

Plan shape, chosen so that the hub gene and the few anatomies do not multiply rows:
compound and anatomy regulation rows are reduced to distinct ``(id, gene, sign)`` and
joined on ``(gene, sign)``; the result is reduced to distinct ``(compound, anatomy)``
*before* the disease join, and the anti-join against treatments runs last because it
needs both ends. The gene join salts hot genes (see :mod:`linkspark.operators.skew`);
adaptive execution splits a skewed anatomy partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.graph import (ANATOMY, ANATOMY_DOWN, ANATOMY_UP, COMPOUND, COMPOUND_DOWN,
                             COMPOUND_UP, DISEASE, GENE, LOCALIZES, TREATS, Graph)
from linkspark.operators.ordering import number_rows
from linkspark.operators.skew import hot_keys, skew_join
from linkspark.session import cut_lineage


def _regulation_rows(edges: DataFrame, up: str, down: str, end: str, *more: str) -> DataFrame:
    """``(end, gene, direction, *more)`` per row with an up or down regulation code of one side.

    ``direction`` names the compound's movement of the gene, so a compound row ``up``
    matches an anatomy row that moves the gene down.
    """
    return (edges.where(F.col("metaedge").isin(up, down))
            .select(F.col("source").alias(end), F.col("target").alias("gene"),
                    F.when(F.col("metaedge") == up, F.lit("up" if end == "compound" else "down"))
                    .otherwise(F.lit("down" if end == "compound" else "up")).alias("direction"), *more))


def _compound_regulation(edges: DataFrame) -> DataFrame:
    return _regulation_rows(edges, COMPOUND_UP, COMPOUND_DOWN, "compound").distinct()


def _anatomy_regulation(edges: DataFrame) -> DataFrame:
    return _regulation_rows(edges, ANATOMY_UP, ANATOMY_DOWN, "anatomy").distinct()


def opposing_regulation(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct ``(compound, gene, anatomy, direction)`` where the two regulate a gene oppositely.

    ``direction`` is ``up`` for compound-up/anatomy-down and ``down`` for the reverse. With
    ``nodes``, the gene must be a node of kind Gene; this is checked on the anatomies' rows, where
    even a hub gene has few.
    """
    compounds, anatomies = _compound_regulation(edges), _anatomy_regulation(edges)
    if nodes is not None:
        anatomies = _of_kind(anatomies, nodes, "gene", GENE)
    return (skew_join(compounds, anatomies, ["gene", "direction"], hot=_hot_genes(edges))
            .select("compound", "gene", "anatomy", "direction"))


def pivot_genes(edges: DataFrame) -> DataFrame:
    """``(gene, direction, compounds, anatomies)``: genes that compounds move one way and anatomies
    the opposite way, with the distinct number of each. Counts are joined, never the rows."""
    compounds = _compound_regulation(edges).groupBy("gene", "direction").agg(F.count("*").alias("compounds"))
    anatomies = _anatomy_regulation(edges).groupBy("gene", "direction").agg(F.count("*").alias("anatomies"))
    return compounds.join(anatomies, ["gene", "direction"])


def _of_kind(df: DataFrame, nodes: DataFrame, column: str, kind: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is the id of a node of the given kind."""
    ids = nodes.where(F.col("kind") == kind).select(F.col("id").alias(column))
    return df.join(ids, column, "left_semi")


def _hot_genes(edges: DataFrame) -> DataFrame:
    """``(gene, direction)`` keys with many compound regulation rows, counted on the raw rows.

    Raw rows are at least as many as distinct ones, so this finds every hot key (and
    perhaps a few more, which salting leaves correct) without evaluating the distinct
    regulation table twice.
    """
    rows = (edges.where(F.col("metaedge").isin(COMPOUND_UP, COMPOUND_DOWN))
            .select(F.col("target").alias("gene"),
                    F.when(F.col("metaedge") == COMPOUND_UP, F.lit("up")).otherwise(F.lit("down"))
                    .alias("direction")))
    return hot_keys(rows.where(F.col("gene").isNotNull()), ["gene", "direction"])


def localizations(edges: DataFrame) -> DataFrame:
    """Distinct ``(disease, anatomy)`` from localization rows."""
    return (edges.where(F.col("metaedge") == LOCALIZES)
            .select(F.col("source").alias("disease"), F.col("target").alias("anatomy"))
            .distinct())


def treatments(edges: DataFrame) -> DataFrame:
    """Distinct ``(compound, disease)`` pairs that already have a treats row."""
    return (edges.where(F.col("metaedge") == TREATS)
            .select(F.col("source").alias("compound"), F.col("target").alias("disease"))
            .distinct())


def exclude_treated(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Remove the pairs that already have a treats row (per pair, not per compound)."""
    return pairs.join(treatments(edges), ["compound", "disease"], "left_anti")


def repurposing_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(compound, disease)`` pairs joined by opposing regulation at a disease location,
    minus existing treatments. Kinds are not checked; ids and codes match exactly."""
    reach = opposing_regulation(edges).select("compound", "anatomy").distinct()
    pairs = reach.join(localizations(edges), "anatomy").select("compound", "disease").distinct()
    return exclude_treated(pairs, edges)


def repurposing_evidence(edges: DataFrame) -> DataFrame:
    """Per repurposing pair, the distinct genes, anatomies and ``(gene, anatomy, direction)`` paths."""
    pair = ["compound", "disease"]
    steps, places = opposing_regulation(edges), localizations(edges)
    by_gene = steps.join(places, "anatomy").groupBy(*pair, "gene").agg(F.count("*").alias("paths"))
    by_pair = by_gene.groupBy(*pair).agg(F.count("gene").alias("genes"), F.sum("paths").alias("paths"))
    reach = steps.select("compound", "anatomy").distinct().join(places, "anatomy")
    anatomies = reach.groupBy(*pair).agg(F.count("*").alias("anatomies"))
    return exclude_treated(by_pair.join(anatomies, pair), edges).select(*pair, "genes", "anatomies", "paths")


def repurposing_candidates(graph: Graph) -> DataFrame:
    """Document semantics: one row per candidate compound id known as a node and each distinct
    name it carries, sorted by name (code points, nulls last) and id."""
    compounds = repurposing_pairs(graph.edges).select("compound").distinct()
    names = graph.nodes.select(F.col("id").alias("compound"), F.col("name").alias("compound_name"))
    return (compounds.join(names, "compound").distinct()
            .orderBy(F.col("compound_name").asc_nulls_last(), "compound"))


def repurposing_pairs_typed(graph: Graph) -> DataFrame:
    """The repurposing pairs with a path whose four ids are nodes of the kinds Compound, Gene, Anatomy and
    Disease. Each kind is checked once, where the rows are fewest."""
    edges, nodes = graph.edges, graph.nodes
    reach = opposing_regulation(edges, nodes).select("compound", "anatomy").distinct()
    places = _of_kind(_of_kind(localizations(edges), nodes, "anatomy", ANATOMY), nodes, "disease", DISEASE)
    pairs = _of_kind(reach, nodes, "compound", COMPOUND).join(places, "anatomy").select("compound", "disease").distinct()
    return exclude_treated(pairs, edges)


def repurposing_candidates_typed(graph: Graph) -> DataFrame:
    """Typed graph semantics: every path node must exist with the right kind; one row per
    distinct compound name, sorted by code point with null last."""
    compounds = repurposing_pairs_typed(graph).select("compound").distinct()
    names = (graph.nodes.where(F.col("kind") == COMPOUND)
             .select(F.col("id").alias("compound"), F.col("name").alias("compound_name")))
    return (compounds.join(names, "compound").select("compound_name").distinct()
            .orderBy(F.col("compound_name").asc_nulls_last()))


def numbered_candidates(graph: Graph) -> DataFrame:
    """The document-semantics candidate list numbered from 1, with its length on every row."""
    candidates = repurposing_candidates(graph)
    return number_rows(candidates, [F.col("compound_name").asc_nulls_last(), F.col("compound").asc()]
                       ).select("position", "total", "compound", "compound_name")


def new_repurposing_pairs(edges: DataFrame, added: DataFrame, hub_compounds: int = 1000, hubs: int = 4) -> DataFrame:
    """Pairs gained (``added``) or lost (``removed``) when ``added`` edges join the graph.

    One run over all edges finds both lists: ``old`` follows every step and tells whether the
    edges from before are enough for it.

    A hub gene pairs nearly every compound it has with nearly every disease. Up to ``hubs`` genes with at
    least ``hub_compounds`` compounds are therefore followed to their diseases once for each group of compounds
    that share them, not once for each compound. All rows are dealt out by compound before these
    pairs are listed, so the pairs themselves are never shuffled or sorted.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key, pair = ["gene", "direction"], ["compound", "disease"]

    def steps(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("old").alias("old"))

    def coded(code: str, source: str, target: str) -> DataFrame:
        rows = every.where(F.col("metaedge") == code)
        return steps(rows.select(F.col("source").alias(source), F.col("target").alias(target), "old"), source, target)

    # The few edge types used here are stored, since every step below reads them.
    every = edges.withColumn("old", F.lit(True)).unionByName(added.withColumn("old", F.lit(False)))
    every = cut_lineage(every.where(F.col("metaedge").isin(COMPOUND_UP, COMPOUND_DOWN, ANATOMY_UP, ANATOMY_DOWN, LOCALIZES, TREATS)))
    compounds = steps(_regulation_rows(every, COMPOUND_UP, COMPOUND_DOWN, "compound", "old"), "compound", *key)
    anatomies = (steps(_regulation_rows(every, ANATOMY_UP, ANATOMY_DOWN, "anatomy", "old"), "anatomy", *key)
                 .withColumnRenamed("old", "old_too"))
    places = coded(LOCALIZES, "disease", "anatomy").withColumnRenamed("old", "old_too")
    both = (F.col("old") & F.col("old_too")).alias("old")

    hub_genes = (compounds.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") >= hub_compounds)
                 .orderBy(F.desc("rows"), *key).limit(hubs).select(*key, F.lit(True).alias("hub")))
    compounds = compounds.join(F.broadcast(hub_genes), key, "left")
    at_hub = F.col("hub").isNotNull() & F.col("compound").isNotNull()

    # Diseases of each group of compounds with the same hub genes.
    groups = (compounds.where(at_hub).repartition(parts, "compound").groupBy("compound")
              .agg(F.sort_array(F.collect_list(F.struct(*key, "old"))).alias("hub_genes")))
    of_hub = steps(anatomies.join(F.broadcast(hub_genes), key).withColumnRenamed("old_too", "old").join(places, "anatomy")
                   .select(*key, "disease", both), *key, "disease").withColumnRenamed("old", "old_too")
    of_group = steps(groups.select("hub_genes").distinct().select("hub_genes", F.inline("hub_genes")).join(of_hub, key)
                     .select("hub_genes", "disease", both), "hub_genes", "disease")
    unknown = groups.join(F.broadcast(of_group.where(F.col("disease").isNull())), "hub_genes").select(*pair, "old")

    # Pairs by way of all other genes, and treatments.
    reach = steps(skew_join(compounds.where(~at_hub).drop("hub"), anatomies, key, hot=_hot_genes(every))
                  .select("compound", "anatomy", both), "compound", "anatomy")
    others = reach.join(places, "anatomy").select(*pair, both).unionByName(unknown)
    treated = coded(TREATS, *pair).dropna(subset=pair).withColumnRenamed("old", "treated_before")
    known = (others.unionByName(treated, allowMissingColumns=True).repartition(parts, "compound").groupBy(*pair)
             .agg(F.max("old").alias("old"), F.max("treated_before").alias("treated_before")))

    # These may have a way through a hub gene too; all other pairs of a hub gene are new if that way is.
    of_group = of_group.withColumnRenamed("old", "old_too")
    known_pairs = (known.join(groups, "compound", "left").join(F.broadcast(of_group), ["hub_genes", "disease"], "left")
                   .select(*pair, F.greatest("old", "old_too").alias("old"), "treated_before").where(F.col("old").isNotNull()))
    before = F.col("old") & ~F.coalesce("treated_before", F.lit(False))
    after = F.col("treated_before").isNull()
    changed = known_pairs.where(before != after).select(*pair, F.when(after, F.lit("added")).otherwise(F.lit("removed")).alias("change"))
    new_of_group = (of_group.where(~F.col("old_too") & F.col("disease").isNotNull()).groupBy("hub_genes")
                    .agg(F.collect_list("disease").alias("new")))
    listed = known.groupBy("compound").agg(F.collect_list("disease").alias("known"))
    new_at_hubs = (groups.join(listed, "compound", "left").join(F.broadcast(new_of_group), "hub_genes")
                   .select("compound", F.explode(F.array_except("new", F.coalesce("known", F.array().cast("array<string>")))).alias("disease"),
                           F.lit("added").alias("change")))
    return changed.unionByName(new_at_hubs)


def approx_repurposing_pair_count(edges: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated numbers of repurposing pairs and candidate compounds, without a final distinct.

    The pair bag after the anti-join feeds two HyperLogLog sketches (Apache DataSketches,
    ``2**lg_k`` buckets, relative standard error about ``1.04 / 2**(lg_k / 2)``, 0.4% at
    the default) that merge map-side, so no shuffle of distinct pairs is needed. A pair
    enters its sketch as the 64-bit hash of its two ids.
    """
    reach = opposing_regulation(edges).select("compound", "anatomy").distinct()
    pairs = reach.join(localizations(edges), "anatomy").select("compound", "disease")
    pairs = exclude_treated(pairs, edges)
    return pairs.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("compound", "disease"), lg_k))
        .cast("bigint").alias("pairs_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg("compound", lg_k)).cast("bigint")
        .alias("compounds_estimate"))


# DuckDB statements over views named after the tables, stating what each query returns.
OPPOSING_REGULATION_SQL = """
SELECT DISTINCT c.source AS compound, c.target AS gene, a.source AS anatomy,
       CASE WHEN c.metaedge = 'CuG' THEN 'up' ELSE 'down' END AS direction
FROM bio_edges c JOIN bio_edges a ON a.target = c.target
WHERE (c.metaedge = 'CuG' AND a.metaedge = 'AdG') OR (c.metaedge = 'CdG' AND a.metaedge = 'AuG')
"""

REPURPOSING_PAIRS_SQL = f"""
SELECT DISTINCT o.compound, l.source AS disease
FROM ({OPPOSING_REGULATION_SQL}) o
JOIN bio_edges l ON l.metaedge = 'DlA' AND l.target = o.anatomy
WHERE NOT EXISTS (SELECT 1 FROM bio_edges t WHERE t.metaedge = 'CtD'
                  AND t.source = o.compound AND t.target = l.source)
"""

REPURPOSING_EVIDENCE_SQL = f"""
SELECT o.compound, l.source AS disease, count(DISTINCT o.gene) AS genes,
       count(DISTINCT o.anatomy) AS anatomies,
       count(DISTINCT (o.gene, o.anatomy, o.direction)) AS paths
FROM ({OPPOSING_REGULATION_SQL}) o
JOIN bio_edges l ON l.metaedge = 'DlA' AND l.target = o.anatomy
WHERE NOT EXISTS (SELECT 1 FROM bio_edges t WHERE t.metaedge = 'CtD'
                  AND t.source = o.compound AND t.target = l.source)
GROUP BY o.compound, l.source
"""

REPURPOSING_CANDIDATES_SQL = f"""
SELECT DISTINCT p.compound, n.name AS compound_name
FROM (SELECT DISTINCT compound FROM ({REPURPOSING_PAIRS_SQL})) p
JOIN bio_nodes n ON n.id = p.compound
ORDER BY compound_name NULLS LAST, compound
"""

NUMBERED_CANDIDATES_SQL = f"""
SELECT row_number() OVER (ORDER BY compound_name NULLS LAST, compound) AS position,
       count(*) OVER () AS total, compound, compound_name
FROM ({REPURPOSING_CANDIDATES_SQL})
ORDER BY position
"""

REPURPOSING_PAIRS_TYPED_SQL = """
WITH k AS (SELECT DISTINCT id, kind FROM bio_nodes),
e AS (SELECT e.* FROM bio_edges e
      WHERE (e.metaedge IN ('CuG', 'CdG')
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.source AND k.kind = 'Compound')
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.target AND k.kind = 'Gene'))
         OR (e.metaedge IN ('AuG', 'AdG')
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.source AND k.kind = 'Anatomy')
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.target AND k.kind = 'Gene'))
         OR (e.metaedge = 'DlA'
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.source AND k.kind = 'Disease')
             AND EXISTS (SELECT 1 FROM k WHERE k.id = e.target AND k.kind = 'Anatomy')))
SELECT DISTINCT c.source AS compound, l.source AS disease
      FROM e c JOIN e a ON a.target = c.target
      JOIN e l ON l.metaedge = 'DlA' AND l.target = a.source
      WHERE ((c.metaedge = 'CuG' AND a.metaedge = 'AdG') OR (c.metaedge = 'CdG' AND a.metaedge = 'AuG'))
        AND NOT EXISTS (SELECT 1 FROM bio_edges t WHERE t.metaedge = 'CtD'
                        AND t.source = c.source AND t.target = l.source)
"""

REPURPOSING_CANDIDATES_TYPED_SQL = f"""
SELECT DISTINCT n.name AS compound_name
FROM ({REPURPOSING_PAIRS_TYPED_SQL}) p JOIN bio_nodes n ON n.id = p.compound AND n.kind = 'Compound'
ORDER BY compound_name NULLS LAST
"""

PIVOT_GENES_SQL = f"""
SELECT gene, direction, count(DISTINCT compound) AS compounds, count(DISTINCT anatomy) AS anatomies
FROM ({OPPOSING_REGULATION_SQL}) GROUP BY gene, direction
"""


def _pairs_over(table: str) -> str:
    return REPURPOSING_PAIRS_SQL.replace("bio_edges", table)


NEW_REPURPOSING_PAIRS_SQL = f"""
WITH ext AS (SELECT source, metaedge, target FROM bio_edges
             UNION ALL SELECT source, metaedge, target FROM edge_feed WHERE metaedge IS NOT NULL),
b AS ({_pairs_over("bio_edges")}),
a AS ({_pairs_over("ext")})
SELECT compound, disease, 'added' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT compound, disease, 'removed' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
