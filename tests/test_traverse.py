"""Generic graph primitives on a small graph built here (ids and names are made up)."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph
from linkspark.operators import traverse as tr
from linkspark.operators.skew import hot_ends

from helpers import make_graph

NODES = "c1=Beta c2=Beta c3=alpha g1=G1 g2=G2 a1=liver d1=one d2=two"
EDGES = """c1 CuG g1, c1 CuG g1, c2 CdG g2, c3 CuG g1, a1 AdG g1, a1 AuG g2, d1 DlA a1, d2 DlA a1,
           c1 CtD d1, g2 DaG d1, d1 DaG g1"""


@pytest.fixture(scope="module")
def g(spark):
    return make_graph(spark, NODES, EDGES)


def test_lookups(g):
    assert tr.node_by_id(g, "Disease::d1").count() == 1
    assert tr.node_by_id(g, "Disease::d1", "Gene").count() == 0
    assert tr.node_by_id(g, "Disease::zz").count() == 0
    assert tr.nodes_of_kind(g, "Compound").count() == 3
    assert tr.incident_edges(g, "Compound::c1", "CuG").count() == 2
    assert tr.incident_edges(g, "Disease::d1", "DaG", "both").count() == 2
    assert tr.edges_between(g.edges, "Compound", "Disease").count() == 1


def test_reverse_and_names(g, spark):
    rev = {tuple(r) for r in tr.reverse_edges(g.edges).where(F.col("metaedge") == "DaG").collect()}
    assert rev == {("Disease::d1", "DaG", "Gene::g2"), ("Gene::g1", "DaG", "Disease::d1")}
    ids = spark.createDataFrame([("Compound::c1",), ("Compound::c1",), ("Compound::zz",)], "id string")
    assert [tuple(r) for r in tr.lookup_names(g, ids).collect()] == [("Compound::c1", "Beta")]


def test_optional_neighbors_keep_anchors(g, spark):
    anchors = spark.createDataFrame([("Disease::d1",), ("Disease::d2",)], "id string")
    got = {tuple(r) for r in tr.optional_neighbors(g, anchors, "CtD", "in", "Compound").collect()}
    assert got == {("Disease::d1", "Compound::c1"), ("Disease::d2", None)}


def test_match_path_equals_repurposing_paths(g):
    hops = [tr.Hop("CuG", "out"), tr.Hop("AdG", "in"), tr.Hop("DlA", "in")]
    rows = {tuple(r) for r in tr.match_path(
        g, None, hops, ["compound", "gene", "anatomy", "disease"],
        ["Compound", "Gene", "Anatomy", "Disease"]).collect()}
    assert rows == {("Compound::c1", "Gene::g1", "Anatomy::a1", "Disease::d1"),
                    ("Compound::c1", "Gene::g1", "Anatomy::a1", "Disease::d2"),
                    ("Compound::c3", "Gene::g1", "Anatomy::a1", "Disease::d1"),
                    ("Compound::c3", "Gene::g1", "Anatomy::a1", "Disease::d2")}


def test_sets_sorting_and_slices(g, spark):
    assert {r.target for r in tr.shared_targets(g, "CuG", "AdG").collect()} == {"Gene::g1"}
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r.x for r in tr.union_matches(a, b, a).collect()) == [1, 2, 3]
    names = spark.createDataFrame([("b",), (None,), ("B",), ("a",)], "name string")
    assert [r.name for r in tr.sort_by_name(names).collect()] == ["B", "a", "b", None]
    nums = spark.range(0, 20)
    assert [r.id for r in tr.slice_rows(nums, ["id"], 5, 3).collect()] == [5, 6, 7]
    grouped = tr.collect_names(tr.lookup_names(g, g.nodes).withColumn("k", F.lit(1)), "k")
    assert grouped.first().names == ["Beta", "G1", "G2", "alpha", "liver", "one", "two"]


def test_path_counts_equal_a_walk_over_every_path(spark):
    """Ids of two kinds may stand at two places of a pattern, but not at both in one path."""
    rng = random.Random(3)
    ids = [f"n{i}" for i in range(9)]
    nodes = [(i, f"name {i}", k) for i in ids for k in rng.sample(["Compound", "Gene", "Anatomy", "Disease"], rng.choice([1, 2, 3]))]
    codes = ["CuG", "AdG", "DlA", "DrD"]
    edges = [(rng.choice(ids), rng.choice(codes), rng.choice(ids)) for _ in range(260)] + [(None, "CuG", "n1"), ("n1", "CuG", None)]
    graph = Graph(spark.createDataFrame(nodes + nodes[:3] + [(None, None, "Gene")], NODE_SCHEMA), spark.createDataFrame(edges, EDGE_SCHEMA))
    patterns = {"three": ([tr.Hop("CuG"), tr.Hop("AdG", "in"), tr.Hop("DlA", "in")], ["Compound", "Gene", "Anatomy", "Disease"]),
                "four": ([tr.Hop("CuG"), tr.Hop("AdG", "in"), tr.Hop("DlA", "in"), tr.Hop("DrD")], ["Compound", "Gene", "Anatomy", "Disease", "Disease"])}
    known, is_a = set(edges), {(i, k) for i, _, k in nodes}
    for hops, kinds in patterns.values():
        expected = Counter()
        for path in itertools.permutations(ids, len(kinds)):
            if all((i, k) in is_a for i, k in zip(path, kinds, strict=True)) and all(
                    ((a, h.metaedge, b) if h.direction == "out" else (b, h.metaedge, a)) in known
                    for a, b, h in zip(path, path[1:], hops, strict=False)):
                expected[path[0], path[-1]] += 1
        assert expected
        for hot in (None, hot_ends(graph.edges, 50)):  # no id is hot, and some are
            assert {(r.start, r.end): r.paths for r in tr.count_paths(graph, hops, kinds, hot).collect()} == expected
