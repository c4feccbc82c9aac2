"""Iterative algorithms and approximate operators, checked against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkspark.graph import load_graph
from linkspark.operators import algorithms, similarity, sketches
from linkspark.operators.ordering import number_rows, running_max_before


@pytest.fixture(scope="module")
def graph(spark, sf001):
    return load_graph(spark, sf001)


@pytest.mark.parametrize("hot_rows", [5_000_000, 20])
def test_pagerank_matches_power_iteration(graph, hot_rows):
    ids = sorted({r.id for r in graph.nodes.select("id").distinct().collect()})
    index = {v: i for i, v in enumerate(ids)}
    links = {(r.source, r.target) for r in graph.edges.select("source", "target").collect()
             if r.source in index and r.target in index and r.source != r.target}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in links:
        out[index[s]] += 1
    r = np.full(n, 1.0 / n)
    src = np.array([index[s] for s, _ in links])
    dst = np.array([index[t] for _, t in links])
    for _ in range(300):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / out[src])
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    got = {row.id: row.rank for row in algorithms.pagerank(graph, hot_rows=hot_rows, salts=5).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - r[index[v]]) / r[index[v]] for v in ids) < 1e-4


def test_links_are_numbers_in_the_order_of_the_ids(graph):
    vertices, links = algorithms._numbered_links(graph)
    number = {r.id: r.n for r in vertices.collect()}
    assert sorted(number, key=number.get) == sorted(number) and len(set(number.values())) == len(number)
    assert {(r.u, r.v) for r in links.collect()} == {
        (number[r.source], number[r.target]) for r in graph.edges.collect()
        if r.source in number and r.target in number and r.source != r.target}


def test_connected_components_match_union_find(spark):
    nodes = [(f"N::{i:02d}", None, "N") for i in range(12)]
    edges = [("N::05", "x", "N::03"), ("N::03", None, "N::07"), ("N::07", "x", "N::05"),
             ("N::10", "x", "N::11"), ("N::01", "x", "N::99"), ("N::08", "x", "N::08"),
             ("N::02", "x", "N::04"), ("N::04", "x", "N::06"), ("N::06", "x", "N::09")]
    from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph
    g = Graph(spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(edges, EDGE_SCHEMA))
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, _, t in edges:
        if s in parent and t in parent:
            a, b = find(s), find(t)
            parent[max(a, b)] = min(a, b)
    expected = {v: find(v) for v in parent}
    got = {r.id: (r.component, r.size) for r in algorithms.connected_components(g).collect()}
    assert {v: c for v, (c, _) in got.items()} == expected
    assert got["N::02"][1] == 4 and got["N::00"][1] == 1


def test_exact_similarity_matches_all_pairs(spark, graph):
    sets = {}
    for r in similarity.gene_sets(graph.edges).collect():
        sets.setdefault(r.compound, set()).add(r.gene)
    names = sorted(sets)
    expected = set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared >= 2 and shared / len(sets[a] | sets[b]) >= 0.5:
                expected.add((a, b))
    got = {(r.compound_a, r.compound_b) for r in similarity.similar_compounds(graph.edges).collect()}
    assert got == expected


def test_similarity_on_built_sets(spark):
    rows = []
    # Made-up compounds: c0..c4 share most genes, c5 shares one, and every one binds the hub.
    for c, genes in {"c0": "g1 g2 g3 g4", "c1": "g1 g2 g3 g4", "c2": "g1 g2 g3 g5",
                     "c3": "g1 g2 g6 g7", "c4": "g8 g9", "c5": "g8 g10 g11 g12"}.items():
        for g in genes.split() + ["hub"]:
            rows.append((f"Compound::{c}", "CbG", f"Gene::{g}"))
    edges = spark.createDataFrame(rows, "source string, metaedge string, target string")
    exact = {(r.compound_a[-2:], r.compound_b[-2:]): r.jaccard
             for r in similarity.similar_compounds(edges).collect()}
    assert exact == {("c0", "c1"): 1.0, ("c0", "c2"): 4 / 6, ("c1", "c2"): 4 / 6}
    approx = {(r.compound_a[-2:], r.compound_b[-2:]): r.jaccard_estimate
              for r in similarity.similar_compounds_approx(edges).collect()}
    for pair, j in exact.items():
        if j >= 0.6:
            assert abs(approx[pair] - j) <= 0.1
    assert ("c4", "c5") not in approx


def test_compounds_with_one_common_gene_give_no_pairs(spark):
    rows = [(f"Compound::c{i}", "CbG", "Gene::hub") for i in range(1000)]
    edges = spark.createDataFrame(rows, "source string, metaedge string, target string")
    assert similarity.similar_compounds(edges).count() == 0
    assert similarity.similar_compounds_approx(edges).count() == 0


def test_distinct_estimates_and_quantiles(graph):
    exact = {r.metaedge: (r.rows, r.s, r.t) for r in graph.edges.where(F.col("metaedge").isNotNull())
             .groupBy("metaedge").agg(F.count("*").alias("rows"), F.countDistinct("source").alias("s"),
                                      F.countDistinct("target").alias("t")).collect()}
    for r in sketches.approx_distinct_neighbors(graph.edges).collect():
        rows, s, t = exact[r.metaedge]
        assert r.rows == rows
        assert abs(r.sources_estimate - s) <= 0.05 * s and abs(r.targets_estimate - t) <= 0.05 * t
    degs = {}
    for r in (graph.edges.where(F.col("metaedge").isNotNull()).groupBy("metaedge", "source").count()
              .collect()):
        degs.setdefault(r.metaedge, []).append(r["count"])
    for r in sketches.approx_degree_quantiles(graph.edges).collect():
        d = sorted(degs[r.metaedge])
        assert r.sources == len(d) and r.max_degree == d[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in d)
            hi = sum(x <= v for x in d)
            target = q * len(d)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1


def test_numbering_and_running_max_across_partitions(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"),
                                     ((F.col("id") * 31) % 97).alias("v"))
    numbered = number_rows(df, [F.col("k").asc()], partitions=7).collect()
    assert [r.position for r in numbered] == list(range(1, 1001))
    assert [r.k for r in numbered] == list(range(1000)) and {r.total for r in numbered} == {1000}
    got = {r.k: r.m for r in running_max_before(df, "v", [F.col("k").asc()], "m", partitions=7).collect()}
    values = {r.k: r.v for r in df.collect()}
    best = None
    for k in range(1000):
        assert got[k] == best
        best = values[k] if best is None else max(best, values[k])


def test_approx_pair_count_close_to_exact(spark, sf001):
    from linkspark.operators import repurpose
    g = load_graph(spark, sf001)
    pairs = repurpose.repurposing_pairs(g.edges)
    exact_pairs, exact_compounds = pairs.count(), pairs.select("compound").distinct().count()
    est = repurpose.approx_repurposing_pair_count(g.edges).first()
    assert abs(est.pairs_estimate - exact_pairs) <= 0.02 * exact_pairs
    assert abs(est.compounds_estimate - exact_compounds) <= 0.02 * exact_compounds


def test_approx_similarity_bounds_on_generated_families(spark):
    import random
    rnd = random.Random(5)
    sets = {}
    # Made-up families: members share a core of genes and differ by a few private ones,
    # so pair similarities spread from about 0.2 to 1.0.
    for fam in range(12):
        core = [f"f{fam}g{i}" for i in range(rnd.randint(6, 20))]
        for m in range(6):
            keep = [g for g in core if rnd.random() < 0.85]
            extra = [f"f{fam}m{m}x{i}" for i in range(rnd.randint(0, 6))]
            sets[f"Compound::f{fam}m{m}"] = set(keep + extra + ["hub"])
    rows = [(c, "CuG", f"Gene::{g}") for c, genes in sets.items() for g in genes]
    edges = spark.createDataFrame(rows, "source string, metaedge string, target string")

    def jac(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    names = sorted(sets)
    exact = {(a, b) for i, a in enumerate(names) for b in names[i + 1:]
             if len(sets[a] & sets[b]) >= 2 and jac(a, b) >= 0.6}
    approx = {(r.compound_a, r.compound_b): r.jaccard_estimate
              for r in similarity.similar_compounds_approx(edges).collect()}
    assert len(exact) > 20
    assert len(exact & set(approx)) >= 0.9 * len(exact)
    assert all(jac(a, b) >= 0.3 for a, b in approx)
    close = sum(abs(e - jac(a, b)) <= 0.1 for (a, b), e in approx.items())
    assert close >= 0.95 * len(approx)
    assert all(a < b for a, b in approx)


def test_similar_diseases_on_built_graph(spark):
    # Made-up diseases: d1 and d2 share three of four genes (one association written
    # gene to disease), d3 shares one gene with them, d4 regulates the same genes as d1.
    rows = [("Disease::d1", "DaG", "Gene::g1"), ("Disease::d1", "DaG", "Gene::g2"),
            ("Disease::d1", "DuG", "Gene::g3"), ("Gene::g1", "DaG", "Disease::d2"),
            ("Disease::d2", "DaG", "Gene::g2"), ("Disease::d2", "DdG", "Gene::g3"),
            ("Disease::d2", "DaG", "Gene::g4"), ("Disease::d3", "DaG", "Gene::g1"),
            ("Disease::d3", "DaG", "Gene::g9"), ("Disease::d4", "DdG", "Gene::g1"),
            ("Disease::d4", "DuG", "Gene::g2"), ("Disease::d4", "DuG", "Gene::g3"),
            ("Gene::g1", "GiG", "Gene::g2")]
    edges = spark.createDataFrame(rows, "source string, metaedge string, target string")
    got = {(r.disease_a[-2:], r.disease_b[-2:]): (r.shared, round(r.jaccard, 6))
           for r in similarity.similar_diseases(edges).collect()}
    assert got == {("d1", "d2"): (3, 0.75), ("d1", "d4"): (3, 1.0), ("d2", "d4"): (3, 0.75)}
