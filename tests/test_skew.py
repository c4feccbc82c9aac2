"""The skew-aware join returns what the plain join returns, hot keys included."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkspark.operators import profile, repurpose
from linkspark.operators.skew import hot_ends, hot_keys, skew_join

from helpers import bag, make_graph


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up rows: key 'hub' holds a third of the large side; one key is null.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hub")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    small = spark.createDataFrame(
        [("hub", "a"), ("hub", "b"), ("k1", "c"), ("k2", "d"), ("zz", "e"), (None, "n")],
        "key string, w string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(sides, how):
    big, small = sides
    got = skew_join(big, small, "key", how, hot_rows=500, salts=7)
    expected = big.join(small, "key", how)
    assert bag(got.select(*expected.columns).collect()) == bag(expected.collect())


def test_hot_key_detection(sides):
    big, _ = sides
    assert [r.key for r in hot_keys(big, ["key"], 500).collect()] == ["hub"]


@pytest.mark.parametrize("typed", [False, True])
def test_profiles_spread_popular_diseases_and_hub_genes(spark, monkeypatch, capsys, typed):
    edges = ", ".join(f"d1 DaG g{i}, d{i} DaG g1, c{i} CtD d1, d1 DlA a{i}" for i in range(1, 9))
    names = " ".join(f"{k}{i}={k}-{i % 5}" for k in "cdga" for i in range(1, 9))
    graph = make_graph(spark, names, edges)
    plain = bag(profile.disease_profile(graph, typed).collect())
    monkeypatch.setattr(profile, "hot_ends", lambda rows: hot_ends(rows, 8))
    spread = profile.disease_profile(graph, typed)
    assert bag(spread.collect()) == plain
    spread.explain("formatted")
    assert capsys.readouterr().out.count("_skew_salt") > 4


def test_a_key_with_a_million_rows_is_hot(spark):
    assert hot_keys(spark.range(1_000_000).select(F.lit("hub").alias("key")), ["key"]).count() == 1


def test_new_pairs_of_a_hub_gene_are_not_shuffled(spark, capsys):
    graph = make_graph(spark, "c1=one", "c1 CuG g1, c2 CuG g2, c5 CdG g2, a1 AdG g1, a2 AdG g2, a2 AuG g2, "
                       "d1 DlA a1, d2 DlA a2, d3 DlA a1, c1 CtD d1, c2 CtD d2")
    added = make_graph(spark, "c1=one", "c2 CuG g1, c3 CuG g1, c3 CdG g2, c4 CuG g2, c1 CtD d3, c3 CtD d1, d4 DlA a1").edges
    hubs = repurpose.new_repurposing_pairs(graph.edges, added, hub_compounds=2, hubs=1)
    short = {(r.compound[-2:], r.disease[-2:], r.change) for r in hubs.collect()}
    assert short == {("c1", "d3", "removed"), ("c1", "d4", "added"), ("c2", "d1", "added"), ("c2", "d3", "added"), ("c2", "d4", "added"),
                     ("c3", "d2", "added"), ("c3", "d3", "added"), ("c3", "d4", "added"), ("c4", "d2", "added")}
    none = repurpose.new_repurposing_pairs(graph.edges, added, hub_compounds=99)
    assert bag(none.collect()) == bag(hubs.collect())
    repurpose.new_repurposing_pairs(graph.edges, added).explain()
    assert not re.search(r"Join \[compound#\d+, disease#\d+\]", capsys.readouterr().out)
