"""Compound similarity by the Jaccard index of their regulated or bound gene sets.

The gene set of a source is the distinct targets of its ``CuG``, ``CdG`` and ``CbG`` rows.

Exact pairs use *prefix filtering* (a standard exact set-similarity join): genes are
ordered from rarest to most common; a pair with overlap at least ``o`` must share a gene
among the first ``|x| - o + 1`` genes of each set. Since the required overlap is never
below 2, the most common gene of a set never enters its prefix, so a hub gene does not
generate the quadratic candidate blow-up that joining on every shared gene would.
Candidates are then verified with the exact intersection of the two sets.

Approximate pairs use MinHash signatures computed with built-in hashes and ``min``
aggregates, and locality-sensitive banding to find candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import id_kind
from linkspark.graph import ASSOCIATES, COMPOUND_BINDS, COMPOUND_DOWN, COMPOUND_UP, DISEASE

DISEASE_UP = "DuG"             # Disease up-regulates Gene
DISEASE_DOWN = "DdG"           # Disease down-regulates Gene


def gene_sets(edges: DataFrame) -> DataFrame:
    """Distinct ``(compound, gene)`` from the regulation and binding rows."""
    return (edges.where(F.col("metaedge").isin(COMPOUND_UP, COMPOUND_DOWN, COMPOUND_BINDS))
            .select(F.col("source").alias("compound"), F.col("target").alias("gene")).distinct())


def set_similarity(members: DataFrame, key: str, item: str, min_shared: int = 2,
                   min_jaccard: float = 0.5) -> DataFrame:
    """Unordered pairs of keys whose item sets have ``shared >= min_shared`` and
    ``jaccard >= min_jaccard``, as ``(<key>_a, <key>_b, shared, jaccard)`` with ``a < b``.

    ``members`` holds distinct ``(key, item)`` rows. Items are ordered from rarest to most
    common; candidates are the pairs sharing an item of their prefixes (the first
    ``size - need + 1`` items, ``need`` the least overlap a qualifying pair can have), and
    each candidate is verified with the exact intersection of the two sets.
    """
    a_col, b_col = f"{key}_a", f"{key}_b"
    freq = members.groupBy(item).agg(F.count("*").alias("_freq"))
    sets = (members.join(freq, item).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("_freq", item))).alias("_ordered")))
    sets = sets.select(key, F.transform("_ordered", lambda x: x[item]).alias("_items"),
                       F.size("_ordered").alias("_size"))
    need = F.greatest(F.lit(min_shared), F.ceil(F.col("_size") * F.lit(min_jaccard)).cast("int"))
    prefix_len = F.col("_size") - need + 1
    prefixes = (sets.where(prefix_len > 0)
                .select(key, "_size", F.explode(F.slice("_items", 1, prefix_len)).alias("_item")))
    a = prefixes.select(F.col(key).alias(a_col), F.col("_size").alias("_size_a"), "_item")
    b = prefixes.select(F.col(key).alias(b_col), F.col("_size").alias("_size_b"), "_item")
    candidates = (a.join(b, "_item")
                  .where((F.col(a_col) < F.col(b_col))
                         & (F.least("_size_a", "_size_b")
                            >= F.greatest("_size_a", "_size_b") * min_jaccard))
                  .select(a_col, b_col).distinct())
    sa = sets.select(F.col(key).alias(a_col), F.col("_items").alias("_items_a"))
    sb = sets.select(F.col(key).alias(b_col), F.col("_items").alias("_items_b"))
    scored = (candidates.join(sa, a_col).join(sb, b_col)
              .select(a_col, b_col,
                      F.size(F.array_intersect("_items_a", "_items_b")).cast("bigint").alias("shared"),
                      F.size(F.array_union("_items_a", "_items_b")).alias("_union")))
    return (scored.withColumn("jaccard", F.col("shared") / F.col("_union"))
            .where((F.col("shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))
            .select(a_col, b_col, "shared", "jaccard"))


def similar_compounds(edges: DataFrame, min_shared: int = 2, min_jaccard: float = 0.5) -> DataFrame:
    """Unordered compound pairs with ``shared >= min_shared`` and ``jaccard >= min_jaccard``."""
    return set_similarity(gene_sets(edges), "compound", "gene", min_shared, min_jaccard)


def disease_gene_sets(edges: DataFrame) -> DataFrame:
    """Distinct ``(disease, gene)`` from association and up/down-regulation rows.

    Association rows are written in either direction, so their disease end is the end
    whose id has the ``Disease`` prefix (a row with no such end is skipped); a regulation
    row runs from the disease to the gene.
    """
    src_is_disease = id_kind("source") == DISEASE
    tgt_is_disease = id_kind("target") == DISEASE
    dag = edges.where(F.col("metaedge") == ASSOCIATES)
    forward = dag.where(src_is_disease).select(F.col("source").alias("disease"),
                                               F.col("target").alias("gene"))
    backward = dag.where(~src_is_disease & tgt_is_disease).select(
        F.col("target").alias("disease"), F.col("source").alias("gene"))
    regulated = (edges.where(F.col("metaedge").isin(DISEASE_UP, DISEASE_DOWN))
                 .select(F.col("source").alias("disease"), F.col("target").alias("gene")))
    return forward.unionByName(backward).unionByName(regulated).distinct()


def similar_diseases(edges: DataFrame, min_shared: int = 2, min_jaccard: float = 0.5) -> DataFrame:
    """Unordered disease pairs whose associated or regulated gene sets overlap strongly.

    A disease's gene set is the genes it is joined to by an association row (in either
    direction) or an up/down-regulation row. Diseases with similar gene sets are candidates
    for sharing treatments: the disease-side counterpart of compound similarity.
    """
    return set_similarity(disease_gene_sets(edges), "disease", "gene", min_shared, min_jaccard)


def minhash_signatures(sets: DataFrame, key: str, item: str, num_hashes: int,
                       seed: int = 7, min_items: int = 1) -> DataFrame:
    """``(key, sig)``: for each of ``num_hashes`` seeded hashes, the minimum over the key's items.
    Keys with fewer than ``min_items`` items are left out."""
    mins = [F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col(item))).alias(f"h{i}")
            for i in range(num_hashes)]
    return sets.groupBy(key).agg(F.count("*").alias("_size"), *mins).where(F.col("_size") >= min_items).select(
        key, F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_compounds_approx(edges: DataFrame, bands: int = 50, rows_per_band: int = 4,
                             min_estimate: float = 0.45) -> DataFrame:
    """Estimated similar pairs from MinHash banding, written ``compound_a < compound_b``.

    With 50 bands of 4 hashes, a pair of Jaccard 0.6 becomes a candidate with probability
    above 0.999. The estimate is the share of the 200 hashes that agree (standard error
    at most 0.036), and pairs estimated below ``min_estimate`` are dropped, which keeps
    pairs of true similarity 0.3 or less out of the result. As in the exact report, similar
    compounds share at least two genes, so compounds with a single gene never enter a bucket.
    """
    k = bands * rows_per_band
    sigs = minhash_signatures(gene_sets(edges), "compound", "gene", k, min_items=2)
    banded = sigs.select("compound", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
        for b in range(bands)])).alias("band", "bucket"))
    a = banded.select(F.col("compound").alias("compound_a"), "band", "bucket")
    b = banded.select(F.col("compound").alias("compound_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).where(F.col("compound_a") < F.col("compound_b"))
                  .select("compound_a", "compound_b").distinct())
    sa = sigs.select(F.col("compound").alias("compound_a"), F.col("sig").alias("sig_a"))
    sb = sigs.select(F.col("compound").alias("compound_b"), F.col("sig").alias("sig_b"))
    agree = F.aggregate(F.zip_with("sig_a", "sig_b", lambda x, y: F.when(x == y, 1).otherwise(0)),
                        F.lit(0), lambda acc, v: acc + v)
    return (candidates.join(sa, "compound_a").join(sb, "compound_b")
            .select("compound_a", "compound_b", (agree / F.lit(float(k))).alias("jaccard_estimate"))
            .where(F.col("jaccard_estimate") >= min_estimate))


def candidate_probability(jaccard: float, bands: int, rows_per_band: int) -> float:
    """Probability that a pair of the given similarity shares at least one band bucket."""
    return 1.0 - math.pow(1.0 - math.pow(jaccard, rows_per_band), bands)


# DuckDB statements over views named after the tables, stating what the exact queries return.
SIMILAR_COMPOUNDS_SQL = """
WITH s AS (SELECT DISTINCT source AS compound, target AS gene FROM bio_edges WHERE metaedge IN ('CuG', 'CdG', 'CbG')),
n AS (SELECT compound, count(*) AS size FROM s GROUP BY compound),
i AS (SELECT a.compound AS compound_a, b.compound AS compound_b, count(*) AS shared
      FROM s a JOIN s b ON a.gene = b.gene AND a.compound < b.compound GROUP BY 1, 2)
SELECT compound_a, compound_b, shared, shared / (na.size + nb.size - shared) AS jaccard
FROM i JOIN n na ON na.compound = compound_a JOIN n nb ON nb.compound = compound_b
WHERE shared >= 2 AND shared / (na.size + nb.size - shared) >= 0.5
"""

SIMILAR_DISEASES_SQL = """
WITH s AS (SELECT DISTINCT disease, gene FROM (
             SELECT source AS disease, target AS gene FROM bio_edges
             WHERE metaedge = 'DaG' AND split_part(source, '::', 1) = 'Disease'
             UNION ALL SELECT target, source FROM bio_edges
             WHERE metaedge = 'DaG' AND split_part(source, '::', 1) <> 'Disease'
               AND split_part(target, '::', 1) = 'Disease'
             UNION ALL SELECT source, target FROM bio_edges WHERE metaedge IN ('DuG', 'DdG'))),
n AS (SELECT disease, count(*) AS size FROM s GROUP BY disease),
i AS (SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS shared
      FROM s a JOIN s b ON a.gene = b.gene AND a.disease < b.disease GROUP BY 1, 2)
SELECT disease_a, disease_b, shared, shared / (na.size + nb.size - shared) AS jaccard
FROM i JOIN n na ON na.disease = disease_a JOIN n nb ON nb.disease = disease_b
WHERE shared >= 2 AND shared / (na.size + nb.size - shared) >= 0.5
"""
