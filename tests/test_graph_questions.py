"""Predicted treatments, enrichment, overlaps, outdated answers and repairs: laws and hand-made cases."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from linkspark.graph import EDGE_SCHEMA, Graph, load_graph, read_table
from linkspark.operators import outdated, repair, shortlist, side_effects, treatments
from linkspark.operators.enrichment import hypergeometric_tail
from linkspark.plans import jobs

from helpers import bag


def ranking_quality(rows) -> float:
    """The share of treated and untreated pairs in which the treated one scores higher; ties count half."""
    scores = {label: [r["probability"] for r in rows if r["label"] == label] for label in (0, 1)}
    wins = sum((a > b) + (a == b) / 2 for a in scores[1] for b in scores[0])
    return wins / (len(scores[0]) * len(scores[1]))


def test_predicted_treatments_rank_held_out_pairs(spark, sf001):
    rows = jobs.predict_treatments(spark, sf001).collect()
    assert len({(r["compound"], r["disease"]) for r in rows}) == len(rows) > 300
    assert ranking_quality(rows) > 0.9


def test_features_do_not_see_test_labels(spark, sf001):
    """Without the treatments of the test side only the labels of that side change."""
    edges = read_table(spark, sf001, "curated_edges")
    side = treatments.pair_side()
    hidden = edges.withColumn("compound", F.col("source")).withColumn("disease", F.col("target")).where(
        F.coalesce((F.col("metaedge") != "CtD") | (side == "train"), F.lit(True))).select(edges.columns)
    assert hidden.count() < edges.count()
    with_labels, without = (treatments.treatment_pairs(e).drop("label") for e in (edges, hidden))
    assert bag(with_labels.collect()) == bag(without.collect())


def test_own_label_is_not_among_the_peers(spark):
    edges = [("c1", "CbG", "g1"), ("c2", "CbG", "g1"), ("c2", "CbG", "g2"), ("g1", "DaG", "d1"), ("d1", "DaG", "g2"), ("c1", "CtD", "d1"), ("c2", "CtD", "d1")]
    table = spark.createDataFrame(edges, "source string, metaedge string, target string")
    known = {r["compound"] for r in table.where("metaedge = 'CtD'").select(F.col("source").alias("compound"), F.col("target").alias("disease"))
             .where(treatments.pair_side() == "train").collect()}
    peers = {r["compound"]: r["peers"] for r in treatments.treatment_pairs(table).where("disease = 'd1'").collect()}
    assert (peers["c1"] > 0) == ("c2" in known) and (peers["c2"] > 0) == ("c1" in known)


def test_hypergeometric_tail_is_exact_for_small_and_large_counts(spark):
    cases = [(1, 1, 1, 1), (1, 5, 3, 10), (3, 5, 3, 10), (3, 8, 4, 9), (40, 200, 300, 20000), (1, 4000, 9000, 20000),
             (1800, 4000, 9000, 20000), (1900, 4000, 9000, 20000), (250, 300, 400, 20000), (2, 2, 20000, 20000)]
    rows = spark.createDataFrame(cases, "x long, n long, k long, t long").select(
        "*", hypergeometric_tail(F.col("x"), F.col("n"), F.col("k"), F.col("t")).alias("p")).collect()
    for x, n, k, t, p in rows:
        exact = float(Fraction(sum(comb(k, i) * comb(t - k, n - i) for i in range(x, min(n, k) + 1)), comb(t, n)))
        assert p == pytest.approx(exact, rel=1e-8), (x, n, k, t)


def test_blocks_of_compounds_do_not_change_the_overlap(spark, sf001):
    edges = load_graph(spark, sf001).edges
    whole = side_effects.side_effect_overlap(edges).collect()
    assert len(whole) > 100 and bag(whole) == bag(side_effects.side_effect_overlap(edges, block=3).collect())


def test_popular_diseases_are_dealt_over_groups(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("profile_requests", "edge_feed", "bio_edges")]
    plain = bag(outdated.outdated_profile_answers(*tables).collect())
    assert plain and plain == bag(outdated.outdated_profile_answers(*tables, hot_rows=3, salts=4).collect())


def test_an_arrival_at_the_time_of_asking_is_not_later(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    requests = spark.createDataFrame([(1, "d", noon), (2, "d", noon - dt.timedelta(seconds=1)), (3, None, noon)],
                                     "request_id long, disease_id string, asked_at timestamp")
    feed = spark.createDataFrame([("c", "CtD", "d", noon), ("c", "CtD", "d", noon + dt.timedelta(hours=1)), ("old", "CtD", "d", noon + dt.timedelta(hours=2))],
                                 "source string, metaedge string, target string, sent_at timestamp")
    edges = spark.createDataFrame([("old", "CtD", "d")], "source string, metaedge string, target string")
    assert [tuple(r) for r in outdated.outdated_profile_answers(requests, feed, edges).collect()] == [(2, "d", 1, noon)]


def test_repair_names_reasons_and_changes_nothing_twice(spark, sf001, tmp_path):
    graph = load_graph(spark, sf001)
    edges, broken = repair.repair_edges(graph, str(tmp_path / "once"))
    assert edges.agg(F.sum("copies")).first()[0] + broken.count() == graph.edges.count()
    again, still = repair.repair_edges(Graph(graph.nodes, edges.drop("copies")), str(tmp_path / "twice"))
    assert still.count() == 0 and bag(again.drop("copies").collect()) == bag(edges.drop("copies").collect())


def test_repair_rules_in_order(spark, tmp_path):
    nodes = [("Gene::1", "a", "Gene"), ("Disease::1", "b", "Disease"), ("Disease::1 ", "b", "Disease"), ("Compound::1", "c", "Compound")]
    edges = [("Gene::1\t", "dag", " Disease::1"), ("Disease::1", "DaG", "Gene::1"), ("Disease::1 ", "DaG", "Gene::1"), ("Compound::1", None, "Gene::1"),
             ("Compound::1", "cbg", "Gene::2"), ("Compound::1", "CbG", "Gene::1"), ("Compound::1", "CBG", "Gene::1"), ("Compound::1", "cbg", "Gene::1")]
    graph = Graph(spark.createDataFrame(nodes, "id string, name string, kind string"),
                  spark.createDataFrame(edges, "source string, metaedge string, target string"))
    mended, broken = repair.repair_edges(graph, str(tmp_path / "store"))
    assert {tuple(r) for r in mended.collect()} == {("Disease::1", "DaG", "Gene::1", 2), ("Disease::1 ", "DaG", "Gene::1", 1),
                                                    ("Compound::1", "CbG", "Gene::1", 1), ("Compound::1", "CBG", "Gene::1", 1)}
    # two spellings with capitals leave the code open
    assert {tuple(r) for r in broken.collect()} == {("Compound::1", None, "Gene::1", "no code"), ("Compound::1", "cbg", "Gene::1", "unknown code"),
                                                    ("Compound::1", "cbg", "Gene::2", "unknown end, unknown code")}


def test_only_broken_rows_keep_what_was_delivered(spark):
    graph = Graph(spark.createDataFrame([("a", "a", "k"), ("b", "b", "k")], "id string, name string, kind string"),
                  spark.createDataFrame([("a", "XyZ", "b"), (" a", "xyz", "b"), (" a", "XyZ", "c")], EDGE_SCHEMA))
    assert {(r.source, r.metaedge, r.target, r.delivered and tuple(r.delivered), r.reason) for r in repair.mend_edges(graph).collect()} == {
        ("a", "XyZ", "b", None, None), ("a", "XyZ", "c", (" a", "XyZ", "c"), "unknown end")}


def test_target_distances_equal_a_walk_from_gene_to_gene(spark):
    edges = [(f"g{i}", "GiG", f"g{i + 1}") for i in range(6)] + [("g9", "GiG", "g0"), ("g0", "GiG", "g0"), ("g20", "GiG", "g21")]
    edges += [("c", "CbG", "g0"), ("c", "CbG", "g5"), ("c", "CuG", "g20")]
    edges += [("Disease::d", "DaG", f"g{i}") for i in (0, 1, 2, 3, 20, 30)] + [("g3", "DaG", "Disease::d"), ("g9", "DaG", "Disease::e"), ("g1", "DaG", "g2"), ("Disease::d", "DaG", "Disease::e")]
    for rows in (edges, edges * 2, [(b, m, a) if m == "GiG" else (a, m, b) for a, m, b in edges]):
        found = shortlist.disease_target_distance(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()
        assert {(r.disease, r.distance, r.genes) for r in found} == {
            ("Disease::d", 0, 1), ("Disease::d", 1, 1), ("Disease::d", 2, 2), ("Disease::d", None, 2), ("Disease::e", 1, 1)}
