"""From raw documents to packed training sequences, in five stages.

Toxic documents go, passages that earlier documents already have are cut out, one document of each group
of near-duplicates stays, documents that benchmark items leak into go, and the rest is packed.
Every stage is stored before the next one reads it, so a run with a name can go on after its last
finished stage. Rows with null ids, repeated ids or null texts pass through all stages like others; an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkspark.llm import decontamination, jaccard_join, jobs, line_dedup, packing, toxicity
from linkspark.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model learned from the labelled ones."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.remove_toxic(docs, model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones already have."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is copied from benchmark items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary(), jobs.END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder of a complete attempt at a stage under ``path``, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((str(f.getPath().getParent()) for f in found or ()), default=None)


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each is written as Parquet and read again.

    A second run with the same ``name`` takes the stages that the first one finished as they are, so
    a name stands for one state of the documents. Each attempt at a stage writes a folder of its own.
    """
    root = f"{checkpoint_root(spark)}/corpus-runs/{name or uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage_name, stage in STAGES:
        path = finished(spark, f"{root}/{stage_name}")
        if path is None:
            path = f"{root}/{stage_name}/{uuid.uuid4().hex}"
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
