"""Scoring clinical records as they arrive with a stored classifier.

The model is loaded once, when the stream starts, and never trained here. Each micro-batch replaces its own
``epoch`` partition in both sinks, so one that runs again after a restart neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkspark.operators.classify import assemble_features, load_model, predict
from linkspark.streaming.feed import read_sink

SCORE_SCHEMA = "id bigint, prediction int, probability double"


def record_stream(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Record files of a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def score_records(stream: DataFrame, model_path: str, out: str, quarantine: str, checkpoint: str,
                  kind: str = "random_forest", available_now: bool = True) -> StreamingQuery:
    """Write ``(id, prediction, probability)`` of every complete record to ``out``, and the ids of records with a
    missing feature to ``quarantine``. The diagnosis, if there is one, plays no part."""
    model = load_model(model_path, kind)

    def write(rows: DataFrame, path: str, epoch: int) -> None:
        (rows.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            assembled = assemble_features(batch)
            rows = assembled.rows.withColumn("features", array_to_vector("features"))
            write(predict(model, rows).select("id", "prediction", "probability"), out, epoch)
            write(assembled.quarantine, quarantine, epoch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, out, SCORE_SCHEMA).drop("epoch")
