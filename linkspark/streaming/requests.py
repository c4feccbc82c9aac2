"""Answering disease-profile requests as they arrive.

Before the stream starts, the answer rows of every id that can be asked for are built
once from the static graph and written as a profile index. Each micro-batch of requests
is then a keyed lookup join against that index, so its cost follows the number of
requests, not the size of the graph. Answers land in one ``epoch`` partition per
micro-batch with dynamic partition overwrite, so a re-run micro-batch replaces its own
answers and every request is answered exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkspark.graph import Graph
from linkspark.operators.profile import answer_from_index, profile_index
from linkspark.sources.store import path_exists
from linkspark.streaming.feed import read_sink

REQUEST_SCHEMA = "request_id bigint, disease_id string, asked_at timestamp"
ANSWER_SCHEMA = ("request_id bigint, disease_id string, found boolean, disease string, "
                 "drugs array<string>, genes array<string>, locations array<string>")


def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def build_index(graph: Graph, index: str, typed: bool = False) -> None:
    """Write the profile index once; an index that finished writing is reused."""
    if not path_exists(graph.nodes.sparkSession, f"{index}/_SUCCESS"):
        profile_index(graph, typed).write.mode("append").parquet(index)


def answer_requests(stream: DataFrame, graph: Graph, out: str, checkpoint: str,
                    index: str, typed: bool = False, available_now: bool = True) -> StreamingQuery:
    """Append the profile answer rows of every arriving request to ``out``."""
    build_index(graph, index, typed)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        answers = answer_from_index(spark.read.parquet(index), batch)
        (answers.withColumn("epoch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").partitionBy("epoch").parquet(out))

    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, ANSWER_SCHEMA).drop("epoch")
