"""Golden results on two small graphs built here.

The first has the shape of a minimal sample (5 nodes, 7 edges). The second holds the
corner cases: a name shared by two compounds, a lower-case name, regulation in the same
direction, a compound without genes, a compound whose only pair is already treated, a
dangling compound, an isolated disease, a repeated edge and an association written
gene to disease. Ids and names are made up for the test.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkspark.operators import degrees, inventory, profile, repurpose
from linkspark.sources import store

from helpers import bag, make_graph

SAMPLE_NODES = "a1=liver, d1=one, g1=G1, c1=First, c2=Second"
SAMPLE_EDGES = "d1 DdG g1, c2 CbG g1, c2 CrC c1, c1 CtD d1, c1 CuG g1, d1 DlA a1, a1 AdG g1"

CORNER_NODES = """c1=Beta c2=Beta c3=alpha c4=Gamma c5=Delta c6=Zeta g1=G1 g2=G2
                  a1=liver a2=lung d1=one d2=two d3=three"""
CORNER_EDGES = """c1 CuG g1, c1 CuG g1, c1 CbG g1, c2 CdG g2, c3 CuG g1, c4 CdG g1, c6 CdG g2, c9 CuG g1,
                  a1 AdG g1, a2 AuG g2, d1 DlA a1, d2 DlA a1, d2 DlA a2,
                  c1 CtD d1, c2 CtD d1, c5 CtD d1, c6 CtD d2, c3 CpD d1, d1 DaG g1, g2 DaG d1"""


@pytest.fixture(scope="module")
def sample(spark):
    return make_graph(spark, SAMPLE_NODES, SAMPLE_EDGES)


@pytest.fixture(scope="module")
def corner(spark):
    return make_graph(spark, CORNER_NODES, CORNER_EDGES)


def _profile(df, disease_id):
    return [(r.disease, r.drugs, r.genes, r.locations)
            for r in df.where(F.col("id") == disease_id).collect()]


def test_sample_profile_and_rankings(sample):
    for typed in (False, True):
        assert _profile(profile.disease_profile(sample, typed), "Disease::d1") == [
            ("one", ["First"], [], ["liver"])]
    assert repurpose.repurposing_pairs(sample.edges).count() == 0
    assert repurpose.repurposing_candidates_typed(sample).count() == 0
    assert [tuple(r) for r in degrees.top_compounds(sample.edges).collect()] == [
        ("Compound::c1", 1, 1), ("Compound::c2", 1, 0)]
    assert [tuple(r) for r in degrees.drug_count_distribution(sample.edges, 2).collect()] == [(1, 1)]
    assert degrees.drug_count_distribution(sample.edges, 1).count() == 0
    assert [(r.name, r.gene_count) for r in degrees.top_compound_names(sample).collect()] == [
        ("First", 1), ("Second", 1)]


def test_corner_profiles(corner):
    doc = profile.disease_profile(corner)
    typed = profile.disease_profile_typed(corner)
    assert _profile(doc, "Disease::d1") == [("one", ["Beta", "Beta", "Delta"], ["G1", "G2"], ["liver"])]
    assert _profile(typed, "Disease::d1") == [("one", ["Beta", "Delta"], ["G1"], ["liver"])]
    assert _profile(doc, "Disease::d3") == [("three", [], [], [])]
    assert _profile(typed, "Disease::d3") == [("three", [], [], [])]


def test_corner_requests(spark, corner):
    requests = spark.createDataFrame(
        [(1, "Gene::g1"), (2, "Disease::d3"), (3, None), (4, "Disease::nope")],
        "request_id bigint, disease_id string")
    doc = {r.request_id: r for r in profile.answer_profile_requests(corner, requests).collect()}
    typed = {r.request_id: r for r in
             profile.answer_profile_requests_typed(corner, requests).collect()}
    assert doc[1].found and doc[1].genes == ["one"]
    assert not typed[1].found and typed[1].genes is None
    assert doc[2].found and doc[2].drugs == [] and typed[2].found
    assert not doc[3].found and not doc[4].found


def test_corner_repurposing(corner):
    pairs = {(r.compound[-2:], r.disease[-2:]) for r in repurpose.repurposing_pairs(corner.edges).collect()}
    assert pairs == {("c1", "d2"), ("c2", "d2"), ("c3", "d1"), ("c3", "d2"), ("c9", "d1"), ("c9", "d2")}
    assert [r.compound_name for r in repurpose.repurposing_candidates(corner).collect()] == [
        "Beta", "Beta", "alpha"]
    assert [r.compound_name for r in repurpose.repurposing_candidates_typed(corner).collect()] == [
        "Beta", "alpha"]
    numbered = [(r.position, r.total) for r in repurpose.numbered_candidates(corner).collect()]
    assert numbered == [(1, 3), (2, 3), (3, 3)]


def test_corner_degrees(corner):
    top = [(r.source[-2:], r.gene_count, r.disease_count)
           for r in degrees.top_compounds(corner.edges, 5).collect()]
    assert top == [("c1", 3, 1), ("c2", 1, 1), ("c3", 1, 1), ("c4", 1, 0), ("c6", 1, 1)]
    assert [tuple(r) for r in degrees.drug_count_distribution(corner.edges, 4).collect()] == [(1, 1)]
    assert [tuple(r) for r in degrees.drug_count_distribution(corner.edges, 4, inclusive=True)
            .collect()] == [(1, 1), (4, 1)]
    names = degrees.top_compound_names(corner, 6).collect()
    assert (names[-1].name, names[-1].gene_count) == (None, 1)


def test_corner_resolvable_edges(corner):
    stored, _ = store.resolvable_edges(corner)
    assert stored.count() == 19
    dag = {(r.source, r.target) for r in stored.where(F.col("metaedge") == "DaG").collect()}
    assert dag == {("Gene::g1", "Disease::d1"), ("Disease::d1", "Gene::g2")}


def test_dangling_and_counts(corner):
    dangling = inventory.dangling_edges(corner).collect()
    assert [(r.source, r.missing_end) for r in dangling] == [("Compound::c9", "source")]
    counts = inventory.graph_counts(corner).first()
    assert tuple(counts) == (13, 13, 20, 19, 1)


def test_schema_summary_holds_only_the_edge_for_each_distinct_edge(spark, capsys):
    graph = make_graph(spark, "c1=one", "c1 CuG g1, c1 CuG g1, c2 CuG g1, c1 CbG g1")
    summary = inventory.metagraph_summary(graph.edges)
    assert bag(summary.collect()) == bag([("Compound", "CuG", "Gene", 3, 2, 2, 1), ("Compound", "CbG", "Gene", 1, 1, 1, 1)])
    summary.explain()
    assert re.search(r"keys=\[source#\d+, metaedge#\d+, target#\d+\]", capsys.readouterr().out)
