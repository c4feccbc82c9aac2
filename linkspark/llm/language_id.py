"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from linkspark.llm.texts import chunks, hash_sample, map_texts

BUCKET_BITS = 14


@functools.cache
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, where each text begins among them, and its letter count.

    A trigram reads three characters of the text framed by spaces; those without a letter in
    the middle are marked by the bucket number ``2 ** BUCKET_BITS``, which counts for nothing.
    """
    framed = " " + "  ".join(texts) + " "
    codes = letter_table()[np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + 2)[:-1]])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS)
    letter = codes[1:-1] != 32
    buckets[~letter] = 1 << BUCKET_BITS
    # One separator trigram (a space in the middle) ends each text, so no segment is empty.
    buckets = np.append(buckets, np.uint32(1 << BUCKET_BITS))
    letters = np.add.reduceat(np.append(letter, False).astype(np.int64), starts)
    return buckets, starts, letters


def count_trigrams(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``(label, bucket, n)``: trigram counts per label over all rows of ``df``."""
    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for label in set(labels):
                own = [texts[i] for i in np.flatnonzero(labels == label)]
                total = totals.setdefault(label, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                for a, b in chunks(own):
                    total += np.bincount(trigrams(own[a:b])[0], minlength=len(total))
        for label, total in totals.items():
            hit = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(hit), pa.string()), pa.array(hit, pa.int64()), pa.array(total[hit], pa.int64())],
                names=["label", "bucket", "n"])

    rows = df.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text"))
    parts = rows.dropna().mapInArrow(run, "label string, bucket long, n long")
    return parts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def fit(df: DataFrame, text_col: str = "text", label_col: str = "lang",
        max_documents: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Language names and the matrix of log-probabilities, one row per trigram bucket.

    Rows without a label are left out. The model is fitted on about ``max_documents`` rows,
    chosen by a hash of their text; the matrix has ``2 ** BUCKET_BITS`` rows whatever the
    input, so it can be sent to every task. The languages count as equally likely beforehand.
    """
    labelled = df.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).where("label is not null")
    counted = count_trigrams(hash_sample(labelled, "text", max_documents), "text", "label").toPandas()
    names = sorted(counted["label"].unique())
    counts = np.full(((1 << BUCKET_BITS) + 1, len(names)), 0.5)
    column = {name: i for i, name in enumerate(names)}
    counts[counted["bucket"].to_numpy(np.int64), counted["label"].map(column).to_numpy(np.int64)] += counted["n"]
    logs = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    logs[-1] = 0
    return names, logs


def predict_language(df: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)``: the likeliest language of every whole text and its
    posterior probability. A text that is null or has no letter, and every text under a
    model without languages, is ``und`` with score 0. Equal languages go to the first name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def setup():
        names, logs = shared.value

        def apply(texts: list[str]) -> list[pa.Array]:
            buckets, starts, letters = trigrams(texts)
            if not names:
                return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts))]
            sums = np.stack([np.add.reduceat(logs[:, k][buckets].astype(np.float64), starts)
                             for k in range(len(names))], axis=1)
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            known = letters > 0
            return [pa.array([names[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                    pa.array(np.where(known, score, 0.0))]

        return apply

    return map_texts(df, id_col, text_col,
                     [StructField("lang_pred", StringType()), StructField("score", DoubleType())], setup)
