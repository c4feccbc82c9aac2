"""Pages and node links come from few files of a store of many, and codes keep their text in every store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph, load_graph
from linkspark.operators import ordering
from linkspark.operators.degrees import node_degrees
from linkspark.sources import lookup, store

from helpers import bag


@pytest.fixture(scope="module")
def graph(spark, sf001):
    return load_graph(spark, sf001)


def test_a_page_is_read_from_its_own_files(spark, graph, tmp_path):
    path = str(tmp_path / "pages")
    stored = lookup.store_pages(graph.edges, path, page_rows=700, files=20)
    files, rows = spark.read.parquet(f"{path}/index").count(), stored.count()
    assert files >= 15 and bag(stored.select("source", "metaedge", "target").collect()) == bag(graph.edges.collect())
    for page in (1, 33, -(-rows // 700)):
        got = lookup.read_page(spark, path, page)
        assert got.collect() == stored.where(F.col("page") == page).orderBy("position").collect()
        assert 1 <= len(got.inputFiles()) <= 2
    assert lookup.read_page(spark, path, 0).count() == lookup.read_page(spark, path, -(-rows // 700) + 1).count() == 0


def test_links_of_a_node_are_read_from_its_own_files(spark, graph, tmp_path):
    path = str(tmp_path / "links")
    lookup.store_links(graph, path, files=20)
    degrees = node_degrees(graph.edges)
    ids = [r["id"] for r in graph.nodes.select("id").distinct().join(degrees, "id").orderBy("id").limit(3).collect()]
    for node_id in ids:
        links = lookup.node_links(spark, path, node_id)
        assert len(links.inputFiles()) <= 2
        rows = dict(links.groupBy("direction").agg(F.sum("copies")).collect())
        want = degrees.where(F.col("id") == node_id).first()
        assert (rows.get("out", 0), rows.get("in", 0)) == (want["out_rows"], want["in_rows"])
    assert lookup.node_links(spark, path, "Gene::none").count() == 0
    assert lookup.node_links(spark, path, ids[0].lower()).count() == 0


def test_codes_and_kinds_keep_their_text(spark, tmp_path):
    """Codes that look like numbers or are empty come back as they were written, not as 7 or null."""
    nodes = spark.createDataFrame([("a", "x", "07"), ("b", "y", ""), ("c", "z", None)], NODE_SCHEMA)
    for case, codes in enumerate((["07", "", None], ["07", "1e3"], ["", "CtD"])):
        edges = spark.createDataFrame([("a", code, "b") for code in codes], EDGE_SCHEMA)
        graph, folder = Graph(nodes, edges), str(tmp_path / f"case{case}")
        assert bag(store.layout_edges_for_lookup(edges, f"{folder}/bio_edges.parquet").collect()) == bag(edges.collect())
        nodes.write.partitionBy("kind").parquet(f"{folder}/bio_nodes.parquet")
        assert bag(load_graph(spark, folder).edges.collect()) == bag(edges.collect())
        assert store.lookup_edges(spark, f"{folder}/bio_edges.parquet", codes[0], "a").count() == 1
        typed = bag(edges.where("metaedge is not null").collect())
        report = store.import_graph(graph, f"{folder}/store")
        assert bag(store.read_store_edges(spark, f"{folder}/store", report.version).collect()) == typed
        assert report.untyped_rows == codes.count(None)
        assert bag(store.read_store_nodes(spark, f"{folder}/store").collect()) == bag(nodes.collect())
        assert bag(store.resume_edge_import(graph, f"{folder}/batched", batch_rows=1, batches_per_job=1).collect()) == typed


def test_more_rows_are_sorted_in_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_ROWS", 10)
    assert ordering.range_count(spark.range(1000)) == 100
    assert ordering.range_count(spark.range(5), 2000) == 200
