"""Token files: ids of documents in order, in byte-aligned variable-length coding.

Ids are replaced by their frequency rank, so the commonest need one byte. The lengths stand
apart from the values: a control byte holds those of four ids, and a table lookup on the control
bytes gives all places in the value stream at once. Files are Parquet tables of
blocks; a block holds the two streams of some consecutive documents with their sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

from linkspark.llm.texts import map_texts
from linkspark.llm.tokens import word_ids
from linkspark.session import work_path

#: Ids after which a block ends; a longer document is a block of its own.
BLOCK_IDS = 500_000

# For each control byte the numbers of value bytes of its four ids.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    code = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype(np.uint8)
    four = np.concatenate([code, np.zeros(-len(code) % 4, np.uint8)]).reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`encode_values` wrote."""
    used = np.arange(4) < _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count, None]
    out = np.zeros((count, 4), np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, ids)``: little-endian ids of each whole text, then ``end_id``; 16 bits wide if
    the vocabulary allows it, else 32."""
    def setup():
        words = word_ids(vocabulary)
        width = id_width(words.tokenizer.get_vocab_size())
        end = np.array([end_id], width).tobytes()

        def apply(texts: list[str]) -> list[pa.Array]:
            ids, bounds = words.encode(texts)
            packed, size = ids.astype(width).tobytes(), np.dtype(width).itemsize
            return [pa.array([packed[size * a:size * b] + end for a, b in zip(
                bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())]

        return apply

    return map_texts(docs, id_col, text_col, [StructField("ids", BinaryType())], setup)


def id_width(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, width: str, size: int) -> np.ndarray:
    """How often each id occurs in the whole corpus."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            joined = b"".join(batch.column(0).to_pylist())
            total += np.bincount(np.frombuffer(joined, width), minlength=size)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of all documents in ascending order of ``id_col`` as token files.

    A null or empty text has the end id only. Null ids come first; documents with one id are
    ordered by their tokens. The ids are computed once and kept beside the files, as both
    counting and sorting need them. ``path`` gets two tables: ``blocks``, and ``ranks`` with the id of
    each frequency rank, so the folder is all that a reader needs.
    """
    spark = docs.sparkSession
    size = max(word_ids(vocabulary).tokenizer.get_vocab_size(), end_id + 1)
    width = id_width(size)
    staged = work_path(spark, "token-ids")
    encode_documents(docs, vocabulary, end_id, id_col, text_col).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    id_of_rank = np.argsort(-count_ids(encoded, width, size), kind="stable")
    rank_of_id = np.empty(size, np.uint32)
    rank_of_id[id_of_rank] = np.arange(size, dtype=np.uint32)
    spark.createDataFrame(pa.table({"rank": np.arange(size), "id": id_of_rank})).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = spark.sparkContext.broadcast(rank_of_id)
    id_type = encoded.schema[id_col].dataType

    def block(shard: int, start: int, names: list[pa.Array], parts: list[bytes]) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(parts), width)
        control, data = encode_values(ranks.value[joined])
        sizes = [len(p) // np.dtype(width).itemsize for p in parts]
        ids = pa.concat_arrays(names)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([sizes], pa.list_(pa.int64())), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
            names=["shard", "start", "names", "sizes", "control", "data"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        shard, start, held, names, parts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            first = 0
            for i, ids in enumerate(batch.column(1).to_pylist()):
                parts.append(ids)
                held += len(ids) // np.dtype(width).itemsize
                if held >= BLOCK_IDS:
                    yield block(shard, start, [*names, batch.column(0).slice(first, i + 1 - first)], parts)
                    start, held, names, parts, first = start + held, 0, [], [], i + 1
            names.append(batch.column(0).slice(first))
        if parts:
            yield block(shard, start, names, parts)

    schema = StructType([StructField("shard", IntegerType()), StructField("start", LongType()), StructField("names", ArrayType(id_type)),
                         StructField("sizes", ArrayType(LongType())), StructField("control", BinaryType()), StructField("data", BinaryType())])
    (encoded.repartitionByRange(F.col(id_col).asc_nulls_first(), F.xxhash64("ids")).sortWithinPartitions(F.col(id_col).asc_nulls_first(), "ids")
     .select(id_col, "ids").mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, n_tokens, ids_crc32)`` of every document, decoded from the token files in ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers its ids as little-endian
    unsigned 32-bit numbers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()  # one row for each id of the vocabulary
    id_of_rank = spark.sparkContext.broadcast(ranks.column("id").to_numpy().astype("<u4"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                ids = id_of_rank.value[decode_values(batch.column("control")[i].as_py(), batch.column("data")[i].as_py(), sizes.sum())]
                data, ends = ids.tobytes(), np.cumsum(sizes)
                starts = ends - sizes
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("names")[i].values, pa.array(starts + batch.column("start")[i].as_py()), pa.array(sizes), pa.array(crcs, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    schema = StructType([StructField("id", blocks.schema["names"].dataType.elementType), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])
    placed = blocks.join(F.broadcast(before), "shard").select(
        (F.col("start") + F.col("before")).alias("start"), "names", "sizes", "control", "data")
    return placed.mapInArrow(run, schema).withColumnRenamed("id", id_col)
