"""Near-duplicate documents: a similarity join on five-word shingles with Bayesian pruning.

Texts with the same words are one class and are compared once. MinHash signatures of the
classes meet in buckets of equal bands. There, two signatures are compared a few values at a time,
and a pair is dropped as soon as the probability that its Jaccard index reaches the threshold,
given the matches so far, falls below a tolerance. The remaining pairs are verified on
their shingles. Groups report their links as counts and spanning trees, never as all pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from linkspark.llm.texts import add_text_column, chunks, free_name, map_texts
from linkspark.llm.words import Words, mix, words_of
from linkspark.operators.components import component_roots
from linkspark.session import cut_lineage

SHINGLE = 5
ROWS, BANDS = 4, 24  # at an index of 0.8, a pair shares no band in 3 of a million cases
STEP = 8  # signature values compared between two looks at the probability
#: Classes of one bucket that one task compares with each other or with as many others.
BLOCK = 250

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, ROWS * BANDS), np.uint64) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the bounds between texts; a text of fewer words than ``SHINGLE`` has
    one shingle of all its words, and one without words has none."""
    sizes = np.diff(words.bounds)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    left = np.repeat(words.bounds[1:], counts) - at
    out = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        there = left > i
        out[there] = mix(out[there] * np.uint64(3) + words.hashes[at[there] + i] + np.uint64(i))
    return out, bounds


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signature of each text, one row per text; those without shingles get zeros."""
    out = np.zeros((len(bounds) - 1, ROWS * BANDS), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(ROWS * BANDS):
            out[full, k] = np.minimum.reduceat(((hashes * _SEEDS[0, k] + _SEEDS[1, k]) >> np.uint64(32)).astype(np.uint32), bounds[full])
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number per band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        out = mix(out * np.uint64(3) + parts[:, :, i] + np.uint64(1))
    return out


def content_keys(words: Words) -> list[bytes]:
    """Sixteen bytes per text that are equal for equal sequences of words."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64)
    halves = []
    for seed in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(place * np.uint64(2) + np.uint64(seed))), dtype=np.uint64)])
        halves.append(sums[words.bounds[1:]] - sums[words.bounds[:-1]])
    return [k.tobytes() for k in np.stack(halves, axis=1)]


@functools.cache
def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values the fewest matches with which a pair stays in play.

    With all indexes equally likely beforehand, m matches among n values leave the probability
    of an index of at least t equal to that of at most m successes in n + 1 trials at t."""
    least = np.zeros(ROWS * BANDS + 1, np.int64)
    for n in range(1, len(least)):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                least[n] = m
                break
    return least


def likely_pairs(signature: np.ndarray, table: pa.Table, rows: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Pairs of a group's ``rows`` (with their signatures) that pass the pruning and share no band
    before the group's own, so that every pair is looked at in one bucket only. In a group of
    two blocks, pairs are between them."""
    codes, band = bands(signature), table["band"][0].as_py()
    a, b = np.triu_indices(len(signature), 1)
    if table["low"][0].as_py() != table["high"][0].as_py():
        side = table["side"].to_numpy()[rows]
        a, b = (x[side[a] != side[b]] for x in (a, b))
    for earlier in range(band):
        fresh = codes[a, earlier] != codes[b, earlier]
        a, b = a[fresh], b[fresh]
    matches, least = np.zeros(len(a), np.int64), fewest_matches(threshold, tolerance)
    for start in range(0, ROWS * BANDS, STEP):
        matches += (signature[a, start:start + STEP] == signature[b, start:start + STEP]).sum(axis=1)
        stay = matches >= least[start + STEP]
        a, b, matches = a[stay], b[stay], matches[stay]
    return np.stack([a, b], axis=1)


def _blocks(members: DataFrame) -> DataFrame:
    """Give each row ``(bucket, content, size)`` its groups: one for a small bucket; a large one is cut into
    blocks by the row's content, and every two blocks meet in a group (``low``, ``high``)."""
    number = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = members.withColumn("blocks", number).withColumn("own", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("side", F.col("own") > F.col("low")).drop("blocks", "own", "other", "size"))


def class_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(content, text)``: one text for each of the ``wanted`` classes, whatever ids its rows have."""
    def first_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A class may have a large part of all rows; each task passes on one of them.
        seen: set[bytes] = set()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, end in chunks(texts):
                fresh = {k: i for i, k in enumerate(content_keys(words_of(texts[start:end])), start) if k not in seen}
                seen.update(fresh)
                yield pa.RecordBatch.from_arrays([pa.array(fresh.keys(), pa.binary()), batch.column(0).take(pa.array(fresh.values(), pa.int64()))],
                                                 names=["content", "text"])

    texts = docs.select("text").mapInArrow(first_of_task, "content binary, text string")
    return texts.join(wanted, "content", "left_semi").dropDuplicates(["content"])


def link_classes(docs: DataFrame, classes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``(content, root, links)`` per group of classes that have links in it: how many, and one
    class that they lead to."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
            rows, content = rows[keep := rows.any(axis=1)], np.array(batch.column(0).to_pylist(), object)[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bands(rows).ravel().view(np.int64)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(rows))),
                 pa.array(np.repeat(content, BANDS), pa.binary())], names=["bucket", "band", "content"])

    rows = classes.select("content", "signature").mapInArrow(split, "bucket long, band int, content binary")
    sizes = cut_lineage(rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    members = _blocks(rows.join(sizes, "bucket")).join(classes.select("content", "signature"), "content")
    keys = ["bucket", "band", "low", "high"]

    def prune(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(table), -1)
        pairs = likely_pairs(rows, table, np.arange(len(table)), threshold, tolerance)
        return table.take(pa.array(np.unique(pairs))).select([*keys, "side", "content"])

    likely = cut_lineage(members.groupBy(*keys).applyInArrow(
        prune, "bucket long, band int, low int, high int, side boolean, content binary"))

    def verify(table: pa.Table) -> pa.Table:
        words = words_of(table["text"].to_pylist())
        content = np.array(table["content"].to_pylist(), object)
        hashes, bounds = shingles(words)
        pairs = likely_pairs(signatures(hashes, bounds), table, np.arange(len(table)), threshold, tolerance)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        links, root = np.zeros(len(table), np.int64), np.arange(len(table))
        for a, b in pairs.tolist():
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                continue
            shared = len(x) + len(y) - len(np.union1d(x, y))
            if shared >= threshold * (len(x) + len(y) - shared):
                links[[a, b]] += 1
                root[root == root[b]] = root[a]
        linked = np.flatnonzero(links)
        return pa.table({"content": pa.array(content[linked], pa.binary()), "root": pa.array(content[root[linked]], pa.binary()),
                         "links": pa.array(links[linked])})

    texts = class_texts(docs, likely.select("content").distinct())
    return likely.join(texts, "content").groupBy(*keys).applyInArrow(verify, "content binary, root binary, links long")


def _content_and_signature(texts: list[str]) -> list[pa.Array]:
    words = words_of(texts)
    return [pa.array(content_keys(words), pa.binary()),
            pa.array([s.tobytes() for s in signatures(*shingles(words))], pa.binary())]


def group_classes(df: DataFrame, id_col: str, text_col: str, threshold: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """``(doc, content, signature)`` per row of ``df``, and ``(content, doc, copies, links, root)`` per
    class of equal content, where classes that links connect have one root."""
    docs = df.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    signed = cut_lineage(map_texts(docs, "doc", "text", [
        StructField("content", BinaryType()), StructField("signature", BinaryType())], lambda: _content_and_signature))
    classes = cut_lineage(signed.groupBy("content").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")))
    found = cut_lineage(link_classes(docs, classes, threshold, tolerance))
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("content").alias("u"), F.col("root").alias("v")))
    grouped = (classes.drop("signature").join(links, "content", "left")
               .join(roots.withColumnRenamed("vertex", "content"), "content", "left"))
    return signed, cut_lineage(grouped.withColumn("root", F.coalesce("root", "content")).fillna({"links": 0}))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    tolerance: float = 1e-4) -> DataFrame:
    """``(id_col, group_id, copies, links)`` per row of ``df``.

    ``group_id`` is the smallest id among all documents that links connect, ``copies`` the number of
    rows with the same words, and ``links`` the number of different texts whose Jaccard index on shingles
    of five words is at least ``threshold``. Words are compared without case and punctuation. All texts
    without words, null ones included, are copies of each other. Repeated rows give repeated results.
    """
    signed, classes = group_classes(df, id_col, text_col, threshold, tolerance)
    first = cut_lineage(classes.groupBy("root").agg(F.min("doc").alias("group_id")))
    labelled = cut_lineage(classes.join(first, "root").select("content", "group_id", "copies", "links"))
    return signed.select(F.col("doc").alias(id_col), "content").join(labelled, "content").drop("content")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                       tolerance: float = 1e-4) -> DataFrame:
    """The rows of ``df``, with all columns, that are the first of their group of near-duplicates: the one
    with the smallest id, and of rows that repeat this id and text any one."""
    _, classes = group_classes(df, id_col, text_col, threshold, tolerance)
    content, first = free_name(df, "content_key"), free_name(df, "first_id")
    kept = cut_lineage(classes.groupBy("root").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "content")).alias("row"))
                       .select(F.col("row.content").alias(content), F.col("row.doc").alias(first)))
    marked = add_text_column(df, text_col, StructField(content, BinaryType()),
                             lambda: lambda texts: pa.array(content_keys(words_of(texts)), pa.binary()))
    return (marked.join(kept, content).where(F.col(id_col).eqNullSafe(F.col(first))).dropDuplicates([content])
            .select(*(F.col(f"`{c}`") for c in df.columns)))
