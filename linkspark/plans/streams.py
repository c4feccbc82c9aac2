"""Named streaming jobs over one data folder.

Each job streams a table file of the folder through its streaming query with an
``availableNow`` trigger (process everything delivered so far, then stop), waits for it,
and returns the sink's content. Sinks and stream checkpoints go under the session's
checkpoint folder, a fresh one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkspark.graph import load_graph, read_table
from linkspark.operators import classify
from linkspark.session import work_path
from linkspark.streaming import feed as feed_streams
from linkspark.streaming import requests as request_streams
from linkspark.streaming import scoring


def _files(folder: str, name: str) -> str:
    """The table as a path pattern: a stream then takes a single file as well as a folder of part files."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_streams.feed_stream(spark, _files(folder, "edge_feed"))


def ingest_edge_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "feed_ingest")
    q = feed_streams.ingest_edge_feed(_feed(spark, folder), f"{root}/store", f"{root}/quarantine",
                                      f"{root}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_ingested(spark, f"{root}/store")


def feed_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "feed_windows")
    q = feed_streams.window_counts(_feed(spark, folder), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_latest_snapshot(spark, f"{root}/out", feed_streams.WINDOW_SCHEMA)


def feed_window_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "feed_windows_watermarked")
    q = feed_streams.window_counts_watermarked(_feed(spark, folder), f"{root}/out",
                                               f"{root}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_sink(spark, f"{root}/out", feed_streams.WINDOW_SCHEMA).drop("epoch")


def top_compounds_live(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "live_top_compounds")
    q = feed_streams.live_top_compounds(_feed(spark, folder), load_graph(spark, folder).edges,
                                        f"{root}/base", f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_latest_snapshot(spark, f"{root}/out", feed_streams.RANKING_SCHEMA)


def answer_profile_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "request_answers")
    stream = request_streams.request_stream(spark, _files(folder, "profile_requests"))
    q = request_streams.answer_requests(stream, load_graph(spark, folder), f"{root}/out",
                                        f"{root}/checkpoint", f"{root}/index")
    q.awaitTermination()
    return request_streams.read_answers(spark, f"{root}/out")


def score_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the clinical records as a stream with a forest that was trained and stored before."""
    root = work_path(spark, "record_scores")
    records = read_table(spark, folder, "diagnosis_records")
    classify.fit_and_predict(classify.random_forest(), records, f"{root}/model")
    stream = scoring.record_stream(spark, _files(folder, "diagnosis_records"), records.schema)
    scoring.score_records(stream, f"{root}/model", f"{root}/out", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return scoring.read_scores(spark, f"{root}/out")


# DuckDB statements over views named after the tables, stating what the jobs return.
INGEST_EDGE_FEED_SQL = """
SELECT delivery_id, batch_id, observed_at, sent_at, source, metaedge, target
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, source, metaedge, target, observed_at
                                   ORDER BY sent_at, delivery_id) AS n
      FROM edge_feed WHERE metaedge IS NOT NULL)
WHERE n = 1
"""

FEED_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, metaedge, count(*) AS edges
FROM (SELECT DISTINCT batch_id, source, metaedge, target, observed_at FROM edge_feed)
GROUP BY 1, 2
"""

TOP_COMPOUNDS_LIVE_SQL = """
WITH e AS (SELECT source, target FROM bio_edges
           UNION ALL
           SELECT source, target FROM (SELECT DISTINCT batch_id, source, metaedge, target, observed_at FROM edge_feed))
SELECT source, count(*) FILTER (WHERE contains(target, 'Gene')) AS gene_count,
       count(*) FILTER (WHERE contains(target, 'Disease')) AS disease_count
FROM e WHERE contains(source, 'Compound')
GROUP BY source HAVING count(*) FILTER (WHERE contains(target, 'Gene')) > 0
ORDER BY gene_count DESC, source LIMIT 5
"""
