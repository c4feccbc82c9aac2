"""Shared plumbing: run a function over batches of texts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Characters that one call of a batch function gets at most, unless a single text is longer.
CHUNK_CHARS = 2_000_000


def chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``chars`` characters each; every text is in one."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, id_col: str, text_col: str, fields: list[StructField],
              setup: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``(id_col, *fields)``: one row per row of ``df``, in narrow tasks without a shuffle.

    ``setup`` runs once per task and returns a function from whole texts (null read as
    empty) to one Arrow array per field. Only the id and the text leave the table, so
    other columns may have any name. Repeated and null ids are kept row by row.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), *fields])
    names = [f.name for f in schema]

    def run(batches):
        apply = setup()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in chunks(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *apply(texts[start:end])], names=names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def in_list(setup: Callable[[], Callable[[list[str]], pa.Array]]) -> Callable[[], Callable[[list[str]], list[pa.Array]]]:
    """The same setup for :func:`map_texts`, which takes a list of arrays."""
    def wrapped():
        apply = setup()
        return lambda texts: [apply(texts)]
    return wrapped


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_column(df: DataFrame, text_col: str, field: StructField,
                    setup: Callable[[], Callable[[list[str]], pa.Array]]) -> DataFrame:
    """``df`` with one more column computed from each whole text (null read as empty).

    All rows and columns pass through in place, so no id and no join is needed to bring the
    result back to its row.
    """
    schema = StructType([*df.schema, field])
    place = df.columns.index(text_col)
    names = [f.name for f in schema]

    def run(batches):
        apply = setup()
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            for start, end in chunks(texts):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, apply(texts[start:end])], names=names)

    return df.mapInArrow(run, schema)


def hash_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``column``."""
    share, steps = min(1.0, rows / max(1, df.count())), 1 << 50
    return df.where(F.pmod(F.xxhash64(column), F.lit(steps)) < int(share * steps))


def training_fold(doc_id) -> "F.Column":
    """A number from 0 to 3 per document id; rows of fold 2 are held out of training."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4))
