"""Packing documents into sequences of a fixed number of tokens with little padding.

Documents are cut into pieces that fit a sequence. Packing only looks at the histogram of
piece lengths, which has at most one bin per length however many documents there are: the
longest pieces are placed first, each into the packs with the most room left, and whole
groups of equal packs are filled at once. Where no pack has room, new ones take as many equal pieces as fit. The resulting patterns are joined back to the
pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from linkspark.llm.texts import map_texts
from linkspark.llm.tokens import word_ids
from linkspark.session import cut_lineage

SEQUENCE = 4096
#: Pieces of one length that are ranked in one task, about.
BLOCK = 200_000


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE) -> DataFrame:
    """``(id_col, start, length, ids_crc32, doc_tokens)``: each document's ids, ended by ``end_id``,
    cut into pieces of ``capacity`` ids and a rest. A null or empty text is one piece of one id."""
    kinds = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]

    def setup():
        words = word_ids(vocabulary)
        end = np.array([end_id], "<u4").tobytes()

        def apply(texts: list[str]) -> list[pa.Array]:
            ids, bounds = words.encode(texts)
            out = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own, total = ids[a:b].tobytes() + end, b - a + 1
                out.append([(s, min(capacity, total - s), zlib.crc32(own[4 * s:4 * (s + capacity)]), total)
                            for s in range(0, total, capacity)])
            return [pa.array(out, pa.list_(pa.struct(kinds)))]

        return apply

    pieces = StructField("pieces", ArrayType(StructType([StructField(n, LongType()) for n, _ in kinds])))
    return map_texts(docs, id_col, text_col, [pieces], setup).select(id_col, F.inline("pieces"))


def pack_histogram(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how many sequences follow each: shortest pack first.

    ``counts`` maps a length from 1 to ``capacity`` to its number of pieces."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # room left -> pattern -> packs
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, held in packs.items() if held), default=0)
            if room < length:
                together = min(capacity // length, left)
                packs[capacity - together * length][(length,) * together] += left // together
                left %= together
                continue
            pattern, number = packs[room].popitem()
            placed = min(left, number)
            if placed < number:
                packs[room][pattern] = number - placed
            packs[room - length][*pattern, length] += placed
            left -= placed
    return [(p, n) for room in sorted(packs) for p, n in packs[room].items()]


def slot_table(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: ranks from ``rank`` on fill one slot of the sequences
    from ``sequence`` on, at ``offset``. Sorted by length, then rank."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, number in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns, strict=True))


def rank_by_length(pieces: DataFrame, sizes: DataFrame, order: list[str]) -> DataFrame:
    """``pieces`` with ``_rank``, from 0 without gaps among pieces of equal length.

    Common lengths are split over blocks by a hash of ``order``; a piece's rank is its place in
    its block after all pieces of earlier blocks, so no task ranks all pieces of a length."""
    blocks = sizes.select("length", F.ceil(F.col("n") / BLOCK).alias("_blocks"))
    spread = (pieces.join(F.broadcast(blocks), "length")
              .withColumn("_block", F.pmod(F.xxhash64(*order), F.col("_blocks"))).drop("_blocks"))
    before = (spread.groupBy("length", "_block").agg(F.count("*").alias("n"))
              .select("length", "_block", (F.sum("n").over(Window.partitionBy("length").orderBy("_block")) - F.col("n"))
                      .alias("_before")))
    place = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order)) - 1
    return (spread.withColumn("_place", place).join(before, ["length", "_block"])
            .withColumn("_rank", F.col("_place") + F.col("_before")).drop("_place", "_before", "_block"))


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: all pieces, none cut, in sequences of at most
    ``capacity`` tokens without gaps. ``pieces`` comes from :func:`token_pieces`; an empty table
    gives an empty result, and repeated rows each get a place of their own."""
    pieces = cut_lineage(pieces)
    sizes = cut_lineage(pieces.groupBy("length").agg(F.count("*").alias("n")))
    shared = pieces.sparkSession.sparkContext.broadcast(
        slot_table(pack_histogram({r["length"]: r["n"] for r in sizes.collect()}, capacity)))
    ranked = rank_by_length(pieces, sizes, [id_col, "start", "ids_crc32"])
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    columns = pieces.columns

    def run(batches):
        slots = shared.value
        keys = slots["length"] << 48 | slots["rank"]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            slot = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(slots["sequence"][slot] + rank - slots["rank"][slot]),
                 pa.array(slots["offset"][slot])], names=[f.name for f in schema])

    return ranked.mapInArrow(run, schema)
