"""Streaming jobs over delivered edge files.

Delivered files are read with Spark's file stream source, oldest first, optionally a few
files per micro-batch. Sinks are written from ``foreachBatch`` into one partition per
micro-batch (``epoch``) with dynamic partition overwrite: when a micro-batch is re-run
after a failure, it replaces exactly what its earlier attempt wrote, and Spark's offset
and commit logs in the checkpoint folder make sure every micro-batch is run until it is
committed. Together that gives each delivered row exactly one effect across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkspark.operators.degrees import top_k
from linkspark.operators.feed import RESEND_KEY, first_deliveries
from linkspark.sources.store import path_exists

FEED_SCHEMA = ("delivery_id bigint, batch_id bigint, observed_at timestamp, sent_at timestamp, "
               "source string, metaedge string, target string")
WINDOW_SCHEMA = "window_start timestamp, metaedge string, edges bigint"
RANKING_SCHEMA = "source string, gene_count bigint, disease_count bigint"
FEED_COLUMNS = ["delivery_id", "batch_id", "observed_at", "sent_at", "source", "metaedge", "target"]


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered edge files under ``source_dir`` as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_epoch(df: DataFrame, path: str, epoch: int, *partitions: str) -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").partitionBy(*partitions, "epoch").parquet(path))


def ingest_edge_feed(stream: DataFrame, store: str, quarantine: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append delivered rows to the edge store, dropping resends and quarantining untyped rows.

    Within a micro-batch the first-sent row of each resend key is kept; rows whose key
    is already stored by an earlier micro-batch are dropped. Resends share their
    delivery batch, and the store is partitioned by ``batch_id``, so that check reads
    only the store partitions of the batches present in the micro-batch.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            _write_epoch(batch.where(F.col("metaedge").isNull()), quarantine, epoch)
            typed = first_deliveries(batch.where(F.col("metaedge").isNotNull()))
            bounds = typed.agg(F.min("batch_id"), F.max("batch_id")).first()
            if bounds[0] is None:
                return
            spark = batch.sparkSession
            if path_exists(spark, store):
                stored = (spark.read.parquet(store)
                          .where(F.col("batch_id").between(bounds[0], bounds[1])
                                 & (F.col("epoch") < epoch))
                          .select(*RESEND_KEY))
                typed = typed.join(stored, RESEND_KEY, "left_anti")
            _write_epoch(typed.select(*FEED_COLUMNS), store, epoch, "batch_id")
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, available_now=available_now)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What micro-batches have written under ``path``, with their ``epoch``; a sink that has
    received nothing yet is empty."""
    schema = f"{schema}, epoch bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    """The stored deliveries with their columns as delivered."""
    return read_sink(spark, store, FEED_SCHEMA).select(*FEED_COLUMNS)


def _snapshot_sink(path: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, path, epoch)
    return handle


def read_latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written by the last micro-batch of a snapshot sink."""
    df = read_sink(spark, path, schema)
    last = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == last).drop("epoch")


def window_counts(stream: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Hourly (UTC-aligned, on ``observed_at``) edge counts per metaedge, late rows included.

    Resends are removed by stream deduplication on the resend key; with no watermark the
    state keeps every key, so a row counts in its window however late it arrives. Each
    micro-batch writes the full, updated table.
    """
    counts = (stream.dropDuplicates(RESEND_KEY)
              .groupBy(F.window("observed_at", "1 hour").alias("w"), "metaedge")
              .agg(F.count("*").alias("edges"))
              .select(F.col("w.start").alias("window_start"), "metaedge", "edges"))
    return _start(counts, _snapshot_sink(out), checkpoint, "complete", available_now)


def window_counts_watermarked(stream: DataFrame, out: str, checkpoint: str,
                              delay: str = "30 minutes", available_now: bool = True) -> StreamingQuery:
    """Hourly counts per metaedge that close when the watermark passes the window's end.

    The watermark trails the largest observation time seen by ``delay``. Rows older than
    the watermark are dropped, and each window is emitted once, when it closes, so the
    state stays bounded.
    """
    counts = (stream.withWatermark("observed_at", delay)
              .dropDuplicatesWithinWatermark(RESEND_KEY)
              .groupBy(F.window("observed_at", "1 hour").alias("w"), "metaedge")
              .agg(F.count("*").alias("edges"))
              .select(F.col("w.start").alias("window_start"), "metaedge", "edges"))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, out, epoch)

    return _start(counts, handle, checkpoint, "append", available_now)


def compound_edge_counts(edges: DataFrame) -> DataFrame:
    """``(source, gene_count, disease_count)`` for every compound source, zero counts kept."""
    return (edges.where(F.col("source").contains("Compound"))
            .groupBy("source")
            .agg(F.count_if(F.col("target").contains("Gene")).alias("gene_count"),
                 F.count_if(F.col("target").contains("Disease")).alias("disease_count")))


def live_top_compounds(stream: DataFrame, base_edges: DataFrame, base_store: str, out: str,
                       checkpoint: str, k: int = 5, available_now: bool = True) -> StreamingQuery:
    """Keep the top-``k`` compounds by gene rows current as delivered edges arrive.

    The base graph is reduced once to per-compound counts (written to ``base_store``).
    The stream keeps per-compound counts of the delivered rows (resends removed) in its
    checkpointed state; each micro-batch adds the two and writes the new top ``k``.
    """
    spark = base_edges.sparkSession
    if not path_exists(spark, f"{base_store}/_SUCCESS"):
        compound_edge_counts(base_edges).write.mode("append").parquet(base_store)
    feed_counts = compound_edge_counts(stream.dropDuplicates(RESEND_KEY))

    def handle(batch: DataFrame, epoch: int) -> None:
        base = batch.sparkSession.read.parquet(base_store)
        both = (base.unionByName(batch).groupBy("source")
                .agg(F.sum("gene_count").cast("bigint").alias("gene_count"),
                     F.sum("disease_count").cast("bigint").alias("disease_count"))
                .where(F.col("gene_count") > 0))
        _write_epoch(top_k(both, "gene_count", "source", k), out, epoch)

    return _start(feed_counts, handle, checkpoint, "complete", available_now)
