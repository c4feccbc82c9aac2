"""Which known treatments the repurposing rule finds, which untried compounds come first, and how far drugs are.

All three start from distinct edges, so repeated rows change nothing; ids and codes match exactly
and kinds are not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkspark.graph import LOCALIZES, TREATS, Graph
from linkspark.operators.repurpose import exclude_treated, localizations, opposing_regulation, treatments
from linkspark.operators.skew import hot_ends, skew_join
from linkspark.session import cut_lineage


def _regulated(edges: DataFrame, member: str, up: str, down: str) -> DataFrame:
    """``(member, gene, <member>_up, <member>_down)``: one row per id and gene that it regulates."""
    code = F.col("metaedge")
    return (edges.where(code.isin(up, down)).groupBy(F.col("source").alias(member), F.col("target").alias("gene"))
            .agg(F.max(code == up).alias(f"{member}_up"), F.max(code == down).alias(f"{member}_down")))


def shortlist_treatments(graph: Graph, k: int = 5) -> DataFrame:
    """The ``k`` untried compounds per disease that best reverse its gene regulation.

    The score counts the genes that compound and disease regulate in opposite directions, less those they
    regulate alike; a gene can be both. Only scores above 0 count, and ties go by compound id. Genes, names
    and side effects are looked up for the winners only.
    """
    edges = graph.edges
    hot = hot_ends(edges.where(F.col("metaedge").isin("CuG", "CdG", "DuG", "DdG"))).select(F.col("id").alias("gene"))
    compounds, diseases = _regulated(edges, "compound", "CuG", "CdG"), _regulated(edges, "disease", "DuG", "DdG")
    up, down, disease_up, disease_down = (F.col(c) for c in ("compound_up", "compound_down", "disease_up", "disease_down"))
    opposed, aligned = (up & disease_down) | (down & disease_up), (up & disease_up) | (down & disease_down)
    scores = (skew_join(compounds, diseases, "gene", hot=hot).groupBy("disease", "compound")
              .agg(F.sum(opposed.cast("long") - aligned.cast("long")).alias("score")).where("score > 0"))
    best = Window.partitionBy("disease").orderBy(F.desc("score"), "compound")
    winners = cut_lineage(exclude_treated(scores, edges).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    genes = (winners.select("disease", "compound").join(compounds, "compound").join(diseases, ["disease", "gene"]).where(opposed)
             .groupBy("disease", "compound").agg(F.sort_array(F.collect_list("gene")).alias("opposed_genes")))
    chosen = winners.select("compound").distinct()
    names = (graph.nodes.select(F.col("id").alias("compound"), "name").join(chosen, "compound", "left_semi")
             .groupBy("compound").agg(F.sort_array(F.collect_set("name")).alias("compound_names")))
    effects = (edges.where(F.col("metaedge") == "CcSE").select(F.col("source").alias("compound"), "target")
               .join(chosen, "compound", "left_semi").distinct().groupBy("compound").agg(F.count("target").alias("side_effects")))
    return (winners.join(genes, ["disease", "compound"]).join(names, "compound", "left").join(effects, "compound", "left")
            .select("disease", "rank", "compound", "score", "opposed_genes",
                    F.coalesce("compound_names", F.array().cast("array<string>")).alias("compound_names"),
                    F.coalesce("side_effects", F.lit(0)).cast("long").alias("side_effects")))


def backtest_repurposing_rule(edges: DataFrame) -> DataFrame:
    """Per treated disease, how many of its treatments the repurposing rule links to it, and how many
    it would hold if it had picked as many compounds by chance.

    The chance is taken over all compounds that treat or regulate anything.
    """
    known = treatments(edges).select("compound", "disease").distinct()
    per_disease = known.groupBy("disease").agg(F.count("*").alias("treatments"))
    places = localizations(edges).join(per_disease, "disease", "left_semi")
    reach = opposing_regulation(edges).select("compound", "anatomy").distinct()
    linked = (reach.join(places, "anatomy").select("compound", "disease").distinct()
              .join(known.withColumn("known", F.lit(1)), ["compound", "disease"], "left")
              .groupBy("disease").agg(F.count("*").alias("linked"), F.count("known").alias("recovered")))
    compounds = edges.where(F.col("metaedge").isin("CuG", "CdG", TREATS)).agg(F.count_distinct("source")).scalar()
    return (per_disease.join(linked, "disease", "left").na.fill(0, ["linked", "recovered"])
            .select("disease", "treatments", "linked", "recovered",
                    (F.col("treatments").cast("double") * F.col("linked") / compounds).alias("expected")))


def disease_target_distance(edges: DataFrame) -> DataFrame:
    """``(disease, distance, genes)``: how many genes of a disease lie how many interactions from a drug target.

    The search starts at all genes that a compound binds and takes one step for all of them at a time, until
    no new gene is met. Genes without any way to a target have a null distance.
    """
    code = F.col("metaedge")
    interactions = edges.where(code == "GiG")
    links = cut_lineage(interactions.select(F.inline(F.array(
        F.struct(F.col("source").alias("gene"), F.col("target").alias("next")),
        F.struct(F.col("target").alias("gene"), F.col("source").alias("next"))))).distinct())
    hot = cut_lineage(hot_ends(interactions).select(F.col("id").alias("gene")))
    reached = cut_lineage(edges.where(code == "CbG").select(F.col("target").alias("gene")).distinct().withColumn("distance", F.lit(0)))
    steps = 0
    while True:
        ahead = skew_join(links, reached.where(F.col("distance") == steps), "gene", "left_semi", hot=hot)
        steps += 1
        fresh = cut_lineage(ahead.select(F.col("next").alias("gene")).distinct().join(reached, "gene", "left_anti")
                            .withColumn("distance", F.lit(steps)))
        if fresh.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(fresh))

    from_source, from_target = F.col("source").startswith("Disease::"), F.col("target").startswith("Disease::")
    genes = edges.where((code == "DaG") & (from_source != from_target)).select(
        F.when(from_source, F.col("source")).otherwise(F.col("target")).alias("disease"),
        F.when(from_source, F.col("target")).otherwise(F.col("source")).alias("gene")).distinct()
    return (genes.join(reached, "gene", "left").groupBy("disease", "distance").agg(F.count("*").alias("genes")))


# DuckDB statements over views named after the tables, stating what each query returns.
SHORTLIST_TREATMENTS_SQL = """
WITH e AS (SELECT DISTINCT source, metaedge, target FROM bio_edges),
     hits AS (SELECT DISTINCT c.source AS compound, d.source AS disease, c.target AS gene,
                     (c.metaedge = 'CuG') <> (d.metaedge = 'DuG') AS opposed
              FROM e c JOIN e d ON d.target = c.target
              WHERE c.metaedge IN ('CuG', 'CdG') AND d.metaedge IN ('DuG', 'DdG')),
     scored AS (SELECT disease, compound, sum(CASE WHEN opposed THEN 1 ELSE -1 END)::BIGINT AS score,
                       list_sort(list(gene) FILTER (WHERE opposed)) AS opposed_genes
                FROM hits GROUP BY ALL HAVING score > 0),
     ranked AS (SELECT disease, row_number() OVER (PARTITION BY disease ORDER BY score DESC, compound)::INT AS rank,
                       compound, score, opposed_genes
                FROM scored s WHERE NOT EXISTS (
                    SELECT 1 FROM e t WHERE t.metaedge = 'CtD' AND t.source = s.compound AND t.target = s.disease)),
     names AS (SELECT id, list_sort(list(DISTINCT name)) AS names FROM bio_nodes WHERE name IS NOT NULL GROUP BY id),
     effects AS (SELECT source, count(*) AS n FROM e WHERE metaedge = 'CcSE' GROUP BY source)
SELECT r.*, coalesce(n.names, []) AS compound_names, coalesce(f.n, 0) AS side_effects
FROM ranked r LEFT JOIN names n ON n.id = r.compound LEFT JOIN effects f ON f.source = r.compound
WHERE rank <= 5
"""

BACKTEST_REPURPOSING_RULE_SQL = f"""
WITH known AS (SELECT DISTINCT source AS compound, target AS disease FROM bio_edges WHERE metaedge = '{TREATS}'),
     reach AS (SELECT DISTINCT c.source AS compound, a.source AS anatomy FROM bio_edges c JOIN bio_edges a ON a.target = c.target
               WHERE (c.metaedge, a.metaedge) IN (('CuG', 'AdG'), ('CdG', 'AuG'))),
     linked AS (SELECT DISTINCT r.compound, l.source AS disease FROM reach r
                JOIN bio_edges l ON l.metaedge = '{LOCALIZES}' AND l.target = r.anatomy),
     t AS (SELECT disease, count(*) AS treatments FROM known GROUP BY disease),
     n AS (SELECT disease, count(*) AS linked, count(k.known) AS recovered
           FROM linked LEFT JOIN (SELECT *, 1 AS known FROM known) k USING (compound, disease) GROUP BY disease)
SELECT disease, treatments, coalesce(linked, 0) AS linked, coalesce(recovered, 0) AS recovered,
       treatments::DOUBLE * coalesce(linked, 0)
       / (SELECT count(DISTINCT source) FROM bio_edges WHERE metaedge IN ('CuG', 'CdG', '{TREATS}')) AS expected
FROM t LEFT JOIN n USING (disease)
"""
