"""The Parquet graph store and the export readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph, load_graph, read_table
from linkspark.sources import store

from helpers import bag


@pytest.fixture(scope="module")
def graph(spark, sf001):
    return load_graph(spark, sf001)


def test_resumed_import_equals_single_run(spark, graph, tmp_path):
    single = store.import_graph(graph, str(tmp_path / "full"))
    expected = store.read_store_edges(spark, str(tmp_path / "full"), single.version)
    path = str(tmp_path / "batched")
    for stop in (1, 2, 0):
        try:
            store.resume_edge_import(graph, path, batch_rows=4000, batches_per_job=3,
                                     stop_after_jobs=stop)
        except store.ImportStopped:
            pass
    done = store.resume_edge_import(graph, path, batch_rows=4000, batches_per_job=3)
    assert bag(done.collect()) == bag(expected.collect())
    from linkspark.operators.inventory import dangling_edges
    assert single.dangling_rows == dangling_edges(graph).count()
    assert single.untyped_rows == graph.edges.where(F.col("metaedge").isNull()).count()


def test_import_round_trip_and_refresh(spark, graph, tmp_path):
    path = str(tmp_path / "store")
    first = store.import_graph(graph, path)
    second = store.import_graph(graph, path)
    assert store.current_version(spark, path) == second.version
    back = store.stored_as_written(spark, path)
    resolvable = (graph.edges.join(graph.node_ids().withColumnRenamed("id", "source"), "source", "left_semi")
                  .join(graph.node_ids().withColumnRenamed("id", "target"), "target", "left_semi")
                  .where(F.col("metaedge").isNotNull()).select("source", "metaedge", "target"))
    assert bag(back.collect()) == bag(resolvable.collect())
    assert first.stored_edges == second.stored_edges
    nodes = store.read_store_nodes(spark, path)
    assert bag(nodes.collect()) == bag(graph.distinct_nodes().collect())


def test_load_nodes_quarantines_conflicts_and_existing_ids(spark, tmp_path):
    # Made-up node rows: one exact copy, one id with two names, one with a null name.
    rows = [("A::1", "x", "A"), ("A::1", "x", "A"), ("A::2", "y", "A"), ("A::2", "z", "A"),
            ("A::3", None, "A"), ("A::3", "NA", "A"), ("A::4", "", "A")]
    nodes = spark.createDataFrame(rows, "id string, name string, kind string")
    path = str(tmp_path / "nodes")
    stored, quarantine, report = store.load_nodes(nodes, path)
    assert sorted(map(tuple, stored.collect())) == [("A::1", "x", "A"), ("A::4", "", "A")]
    assert sorted(map(tuple, quarantine.collect())) == [("A::2", 2), ("A::3", 2)]
    assert (report.stored, report.rejected) == (2, 2)
    more = spark.createDataFrame([("A::1", "x", "A"), ("A::5", "w", "A")], "id string, name string, kind string")
    stored, quarantine, _ = store.load_nodes(more, path)
    assert sorted(r.id for r in stored.collect()) == ["A::1", "A::4", "A::5"]
    assert [r.id for r in quarantine.collect()] == ["A::1"]


def test_load_edges_keeps_every_row_in_small_files(spark, graph, tmp_path):
    path = str(tmp_path / "edges")
    stored, report = store.load_edges(graph.edges, path, file_rows=5000)
    assert report.stored == graph.edges.count()
    assert bag(stored.collect()) == bag(graph.edges.collect())
    import pyarrow.parquet as pq
    import glob
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/*.parquet")]
    assert max(sizes) <= 5000


def test_layout_prunes_by_code_and_keeps_null_codes(spark, graph, tmp_path):
    path = str(tmp_path / "layout")
    back = store.layout_edges_for_lookup(graph.edges, path)
    assert bag(back.collect()) == bag(graph.edges.collect())
    plan = store.lookup_edges(spark, path, "CtD", "Compound::1")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(metaedge" in plan and "PushedFilters" in plan
    assert back.where(F.col("metaedge").isNull()).count() == graph.edges.where(
        F.col("metaedge").isNull()).count()


def test_upsert_is_idempotent(spark, sf001, graph, tmp_path):
    path = str(tmp_path / "distinct")
    store.init_distinct_edges(graph.edges, path)
    feed = read_table(spark, sf001, "edge_feed")
    added = store.upsert_edges(feed, path)
    assert added > 0
    before = bag(store.read_distinct_edges(spark, path).collect())
    assert store.upsert_edges(feed, path) == 0
    assert store.upsert_edges(feed.where(F.col("batch_id") == feed.first().batch_id), path) == 0
    assert bag(store.read_distinct_edges(spark, path).collect()) == before


def _write(path, text_value: str):
    with open(path, "w", newline="") as f:
        f.write(text_value)


def test_import_quarantines_dropped_rows(spark, graph, tmp_path):
    path = str(tmp_path / "store")
    report = store.import_graph(graph, path)
    dropped = store.read_dropped_edges(spark, path, report.version)
    stored = store.read_store_edges(spark, path, report.version)
    assert dropped.count() + stored.count() == graph.edges.count()
    unknown = dropped.where(~F.col("source_known") | ~F.col("target_known")).count()
    assert unknown == report.dangling_rows
    assert dropped.where(F.col("metaedge").isNull()).count() == report.untyped_rows
    assert report.conflicting_ids.count() == graph.distinct_nodes().groupBy("id").count() \
        .where("count > 1").count()


def test_jobs_run_over_a_laid_out_store_and_prune_partitions(spark, sf001, tmp_path):
    from linkspark.plans import jobs

    folder = str(tmp_path / "graph")
    store.layout_edges_for_lookup(read_table(spark, sf001, "bio_edges"), f"{folder}/bio_edges.parquet")
    read_table(spark, sf001, "bio_nodes").write.parquet(f"{folder}/bio_nodes.parquet")
    for name in ("repurposing_pairs", "disease_profile", "dangling_edges", "top_compounds"):
        got = getattr(jobs, name)(spark, folder)
        assert bag(got.collect()) == bag(getattr(jobs, name)(spark, sf001).collect())
    plan = jobs.repurposing_pairs(spark, folder)._jdf.queryExecution().executedPlan().toString()
    import re
    assert re.search(r"PartitionFilters: \[metaedge#\d+ IN \(CuG,CdG\)", plan)
    assert re.search(r"PartitionFilters: \[isnotnull\(metaedge#\d+\), \(metaedge#\d+ = CtD\)\]", plan)


def test_import_law_restores_the_edge_bag(spark, odd):
    import tempfile
    graph = load_graph(spark, odd)
    path = tempfile.mkdtemp(prefix="import-law-")
    report = store.import_graph(graph, path)
    back = store.stored_as_written(spark, path, report.version).unionByName(
        store.read_dropped_edges(spark, path, report.version).select("source", "metaedge", "target"))
    assert bag(back.collect()) == bag(graph.edges.collect())
    stored = store.read_store_edges(spark, path, report.version)
    assert stored.where(F.col("metaedge").isNull()).count() == 0


def test_node_load_law_on_odd_rows(spark, odd, tmp_path):
    nodes = load_graph(spark, odd).nodes
    stored, quarantine, report = store.load_nodes(nodes, str(tmp_path / "nodes"))
    stored_ids = [r.id for r in stored.select("id").collect()]
    assert len(stored_ids) == len(set(stored_ids))
    rejected = {r.id for r in quarantine.collect()}
    assert set(stored_ids) | rejected == {r.id for r in nodes.select("id").distinct().collect()}
    assert not set(stored_ids) & rejected
    counts = {r.id: r.rows for r in quarantine.collect()}
    expected = {r.id: r["count"] for r in nodes.groupBy("id").count().collect() if r.id in rejected}
    assert counts == expected


def test_readers_ignore_a_batch_that_was_not_committed(spark, tmp_path):
    graph = Graph(spark.createDataFrame([("A::1", "x", "A"), ("B::2", "y", "B")], NODE_SCHEMA),
                  spark.createDataFrame([("A::1", f"AxB{i}", "B::2") for i in range(6)], EDGE_SCHEMA))
    path = str(tmp_path / "import")
    with pytest.raises(store.ImportStopped):
        store.resume_edge_import(graph, path, batch_rows=2, batches_per_job=1, stop_after_jobs=1)
    half = spark.createDataFrame([("A::1", "B::2", 1, "AxB2")], "source string, target string, batch long, metaedge string")
    half.write.mode("append").partitionBy("batch", "metaedge").parquet(f"{path}/edges")
    assert store.read_imported_edges(spark, path).count() == 2
    assert store.resume_edge_import(graph, path, batch_rows=2, batches_per_job=1).count() == 6


def test_quarantine_reports_and_version_order_are_stored(spark, tmp_path):
    nodes = spark.createDataFrame([("A::1", "x", "A"), ("A::1", "y", "A"), ("B::2", "z", "B")], NODE_SCHEMA)
    path = str(tmp_path / "nodes")
    store.load_nodes(nodes, path)
    assert [(r.id, r.rows) for r in spark.read.parquet(f"{path}_quarantine").collect()] == [("A::1", 2)]
    assert [(r.stored, r.rejected) for r in spark.read.json(f"{path}_reports").collect()] == [(1, 1)]
    graph = Graph(nodes, spark.createDataFrame([("A::1", "AxB", "B::2"), ("A::1", None, "B::2")], EDGE_SCHEMA))
    versions = [store.import_graph(graph, str(tmp_path / "graph")).version for _ in range(3)]
    assert versions == sorted(versions) and store.current_version(spark, str(tmp_path / "graph")) == versions[-1]
    assert spark.read.parquet(f"{tmp_path}/graph/v={versions[-1]}/conflicts").count() == 1
