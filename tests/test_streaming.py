"""Streaming jobs give the batch answers whatever the micro-batch sizes and restarts.

The delivered feed is cut into files in send order; files arrive in stages, and each
stage is processed by a new run of the query on the same checkpoint folder.
"""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from linkspark.graph import load_graph, read_table
from linkspark.operators.feed import first_deliveries
from linkspark.operators.profile import answer_profile_requests
from linkspark.streaming import feed as feed_streams
from linkspark.streaming import requests as request_streams

from helpers import bag, duck

from linkspark.plans import streams
from linkspark.plans.streams import FEED_WINDOW_COUNTS_SQL, TOP_COMPOUNDS_LIVE_SQL


def _split(table_path: str, order: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(table_path).sort_by([(order, "ascending")])
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def _stage(all_files: list[str], landing: str, upto: int) -> None:
    for p in all_files[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def feed_parts(sf001, tmp_path):
    src = tmp_path / "parts"
    src.mkdir()
    return _split(f"{sf001}/edge_feed.parquet", "sent_at", 9, str(src))


@pytest.mark.parametrize("files_per_trigger,stages", [(1, (2, 5, 9)), (4, (9,)), (None, (3, 9))])
def test_ingest_is_the_same_for_any_batching_and_restarts(spark, sf001, tmp_path, feed_parts,
                                                          files_per_trigger, stages):
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "out")
    for upto in stages:
        _stage(feed_parts, str(landing), upto)
        stream = feed_streams.feed_stream(spark, str(landing), max_files_per_trigger=files_per_trigger)
        feed_streams.ingest_edge_feed(stream, f"{root}/store", f"{root}/quarantine",
                                      f"{root}/checkpoint").awaitTermination()
    got = feed_streams.read_ingested(spark, f"{root}/store")
    feed = read_table(spark, sf001, "edge_feed")
    expected = first_deliveries(feed.where("metaedge IS NOT NULL")).select(*feed_streams.FEED_COLUMNS)
    assert bag(got.collect()) == bag(expected.collect())
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == feed.where("metaedge IS NULL").count()


def test_window_counts_and_live_ranking_across_restarts(spark, sf001, tmp_path, feed_parts):
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "out")
    edges = load_graph(spark, sf001).edges
    for upto in (4, 9):
        _stage(feed_parts, str(landing), upto)
        s = feed_streams.feed_stream(spark, str(landing), max_files_per_trigger=2)
        feed_streams.window_counts(s, f"{root}/w", f"{root}/wc").awaitTermination()
        s = feed_streams.feed_stream(spark, str(landing), max_files_per_trigger=3)
        feed_streams.live_top_compounds(s, edges, f"{root}/base", f"{root}/top",
                                        f"{root}/tc").awaitTermination()
    con = duck(sf001)
    counts = feed_streams.read_latest_snapshot(spark, f"{root}/w", feed_streams.WINDOW_SCHEMA)
    assert bag(counts.collect()) == bag(con.execute(FEED_WINDOW_COUNTS_SQL).fetchall())
    top = feed_streams.read_latest_snapshot(spark, f"{root}/top", feed_streams.RANKING_SCHEMA).select(
        "source", "gene_count", "disease_count")
    assert bag(top.collect()) == bag(con.execute(TOP_COMPOUNDS_LIVE_SQL).fetchall())


def test_watermarked_counts_never_exceed_exact_counts(spark, sf001, tmp_path, feed_parts):
    landing = tmp_path / "landing"
    landing.mkdir()
    _stage(feed_parts, str(landing), 9)
    root = str(tmp_path / "out")
    s = feed_streams.feed_stream(spark, str(landing), max_files_per_trigger=1)
    feed_streams.window_counts_watermarked(s, f"{root}/w", f"{root}/c").awaitTermination()
    got = {(r.window_start, r.metaedge): r.edges
           for r in spark.read.parquet(f"{root}/w").collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(FEED_WINDOW_COUNTS_SQL).fetchall()}
    exact = {(k[0].replace(tzinfo=None) if k[0].tzinfo is None else
              k[0].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None), k[1]): v
             for k, v in exact.items()}
    assert got
    for key, n in got.items():
        assert n <= exact[(key[0].replace(tzinfo=None), key[1])]


def test_request_stream_equals_batch_answers(spark, sf001, tmp_path):
    src = tmp_path / "requests"
    src.mkdir()
    parts = _split(f"{sf001}/profile_requests.parquet", "asked_at", 5, str(src))
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "out")
    graph = load_graph(spark, sf001)
    for upto in (2, 5):
        _stage(parts, str(landing), upto)
        s = request_streams.request_stream(spark, str(landing), max_files_per_trigger=1)
        request_streams.answer_requests(s, graph, f"{root}/a", f"{root}/c",
                                        f"{root}/index").awaitTermination()
    got = request_streams.read_answers(spark, f"{root}/a")
    expected = answer_profile_requests(graph, read_table(spark, sf001, "profile_requests"))
    assert bag(got.collect()) == bag(expected.collect())


def test_named_jobs_stream_tables_of_several_files(spark, tmp_path):
    spark.createDataFrame([("Disease::1", "gout", "Disease")], "id string, name string, kind string").write.parquet(f"{tmp_path}/bio_nodes.parquet")
    spark.createDataFrame([], "source string, metaedge string, target string").write.parquet(f"{tmp_path}/bio_edges.parquet")
    asked = spark.range(8).selectExpr("id AS request_id", "'Disease::1' AS disease_id", "timestamp_seconds(id) AS asked_at")
    asked.repartition(4).write.parquet(f"{tmp_path}/profile_requests.parquet")
    answers = streams.answer_profile_requests_stream(spark, str(tmp_path))
    assert sorted((r.request_id, r.disease) for r in answers.collect()) == [(i, "gout") for i in range(8)]


def test_sinks_without_data_read_as_empty(spark, tmp_path):
    assert request_streams.read_answers(spark, str(tmp_path / "none")).count() == 0
    assert feed_streams.read_ingested(spark, str(tmp_path / "none")).count() == 0
    feed_streams._write_epoch(spark.createDataFrame([], feed_streams.WINDOW_SCHEMA), str(tmp_path / "w"), 0)
    assert feed_streams.read_latest_snapshot(spark, str(tmp_path / "w"), feed_streams.WINDOW_SCHEMA).count() == 0
