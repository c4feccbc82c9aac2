"""Property tests on generated small graphs, and checks of the physical plans."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph, load_graph
from linkspark.operators import profile, repurpose
from linkspark.plans import jobs

CODES = ["CuG", "CdG", "AuG", "AdG", "DlA", "CtD", "CpD", "DaG", "ctd"]
PREFIX = {"CuG": ("c", "g"), "CdG": ("c", "g"), "AuG": ("a", "g"), "AdG": ("a", "g"),
          "DlA": ("d", "a"), "CtD": ("c", "d"), "CpD": ("c", "d"), "DaG": ("d", "g"), "ctd": ("c", "d")}
KIND = {"c": "Compound", "d": "Disease", "g": "Gene", "a": "Anatomy"}

edge_lists = st.lists(st.tuples(st.sampled_from(CODES), st.integers(0, 3), st.integers(0, 3)),
                      min_size=0, max_size=40)


def _edges(raw):
    rows = []
    for code, i, j in raw:
        s, t = PREFIX[code]
        rows.append((f"{KIND[s]}::{s}{i}", code, f"{KIND[t]}::{t}{j}"))
    return rows


def brute_pairs(rows):
    up = {(s, t) for s, c, t in rows if c == "CuG"}
    down = {(s, t) for s, c, t in rows if c == "CdG"}
    a_up = {(s, t) for s, c, t in rows if c == "AuG"}
    a_down = {(s, t) for s, c, t in rows if c == "AdG"}
    loc = {(s, t) for s, c, t in rows if c == "DlA"}
    treats = {(s, t) for s, c, t in rows if c == "CtD"}
    pairs = set()
    for comp, gene in up:
        for anat, g2 in a_down:
            if g2 == gene:
                pairs |= {(comp, d) for d, a in loc if a == anat}
    for comp, gene in down:
        for anat, g2 in a_up:
            if g2 == gene:
                pairs |= {(comp, d) for d, a in loc if a == anat}
    return pairs - treats


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(raw=edge_lists, parts=st.integers(1, 5))
def test_pairs_match_brute_force_for_any_partitioning(spark, raw, parts):
    rows = _edges(raw)
    edges = spark.createDataFrame(rows, EDGE_SCHEMA).repartition(parts)
    got = {(r.compound, r.disease) for r in repurpose.repurposing_pairs(edges).collect()}
    assert got == brute_pairs(rows)
    assert not got & {(s, t) for s, c, t in rows if c == "CtD"}


@SETTINGS
@given(raw=edge_lists, extra=st.tuples(st.sampled_from([c for c in CODES if c != "CtD"]),
                                       st.integers(0, 3), st.integers(0, 3)))
def test_adding_an_edge_that_is_not_a_treatment_never_removes_a_pair(spark, raw, extra):
    rows = _edges(raw)
    before = repurpose.repurposing_pairs(spark.createDataFrame(rows, EDGE_SCHEMA))
    after = repurpose.repurposing_pairs(spark.createDataFrame(rows + _edges([extra]), EDGE_SCHEMA))
    assert {tuple(r) for r in before.collect()} <= {tuple(r) for r in after.collect()}


@SETTINGS
@given(raw=edge_lists)
def test_semantics_agree_on_a_well_typed_graph(spark, raw):
    rows = [r for r in _edges(raw) if r[1] not in ("DaG", "ctd")]
    ids = {x for s, _, t in rows for x in (s, t)}
    nodes = [(i, f"name of {i}", i.split("::")[0]) for i in sorted(ids)]
    g = Graph(spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(rows, EDGE_SCHEMA))
    doc = [r.compound_name for r in repurpose.repurposing_candidates(g).collect()]
    typed = [r.compound_name for r in repurpose.repurposing_candidates_typed(g).collect()]
    assert doc == typed
    p1 = {tuple(map(str, r)) for r in profile.disease_profile(g).collect()}
    p2 = {tuple(map(str, r)) for r in profile.disease_profile_typed(g).collect()}
    assert p1 == p2


PLAN_JOBS = ["repurposing_pairs", "disease_profile", "answer_profile_requests", "node_degrees",
             "similar_compounds", "dangling_edges", "metagraph_summary", "compound_degrees",
             "late_feed_rows", "edge_type_violations", "feature_summary_by_class"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_edge_filters_reach_the_scan(spark, sf001):
    g = load_graph(spark, sf001)
    plan = repurpose.repurposing_pairs(g.edges)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(metaedge, [CdG,CuG])" in plan
    assert "ReadSchema: struct<source:string,metaedge:string,target:string>" in plan
