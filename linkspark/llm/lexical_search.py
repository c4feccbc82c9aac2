"""Ranked search for the documents that share the most telling words with each query text.

Every task scores its own documents, term by term, the rarest term of a query first. A document gets an
accumulator when one of its words comes up. As soon as all terms still to come could not lift a new document
to the k-th best score known so far, no more accumulators are made, and the remaining terms only complete the
existing ones. Scores are exact, so the best of all tasks together are the best of the corpus.

Terms are runs of letters, digits and non-ASCII characters with A-Z in lower case, compared by 64-bit hashes.
Null and empty texts hold no terms and are never found; a query without terms finds nothing. Repeated
documents and queries are ranked row by row. Equal scores are ordered by document id, null ids last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linkspark.llm.texts import chunks
from linkspark.llm.words import Words, words_of

#: Query characters that one pass over the documents answers, and document characters scored at a time.
PASS_CHARS = 3_000_000
CHUNK_CHARS = 4_000_000
_NO_ID = np.iinfo(np.int64).max
_DOCUMENTS, _WORDS = -1, -2  # rows of the statistics that are not about a term


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, all their terms in hash order, and the terms of each query."""

    ids: list
    terms: np.ndarray
    of: list[np.ndarray]


def _block(ids: list, texts: list[str]) -> Queries:
    words = words_of(texts)
    terms, place = np.unique(words.hashes, return_inverse=True)
    return Queries(ids, terms, [np.unique(place[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)])


def query_blocks(queries: DataFrame, id_col: str, text_col: str, pass_chars: int) -> Iterator[Queries]:
    """The queries in blocks of about ``pass_chars`` characters; one block is held at a time."""
    ids, texts, held = [], [], 0
    for item, text in queries.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).toLocalIterator():
        if held and held + len(text) > pass_chars:
            yield _block(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += len(text)
    yield _block(ids, texts)


def _postings(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and occurrences, by term and document, of the words that are among ``terms``."""
    if not len(terms):
        return (np.empty(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    documents = len(words.bounds) - 1
    pairs, times = np.unique(place[known] * documents + words.texts()[known], return_counts=True)
    return pairs // documents, pairs % documents, times


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, words in all documents, and documents that hold each query term."""

    documents: int
    words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)


def corpus_statistics(texts: DataFrame, queries: Queries) -> Statistics:
    """Counts over all documents; the result has one row per query term."""
    shared = texts.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches):
        terms = shared.value
        holding, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            held = batch.column(1).to_pylist()
            for start, end in chunks(held, CHUNK_CHARS):
                found = words_of(held[start:end])
                holding += np.bincount(_postings(found, terms)[0], minlength=len(terms))
                documents += np.count_nonzero(np.diff(found.bounds))
                words += len(found.hashes)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([seen, [_DOCUMENTS, _WORDS]]), pa.int64()),
                                          pa.array(np.concatenate([holding[seen], [documents, words]]), pa.int64())], names=["term", "n"])

    totals = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([totals.get(i, 0) for i in range(len(queries.terms))], np.int64)
    return Statistics(totals.get(_DOCUMENTS, 0), totals.get(_WORDS, 0), holding)


class Ranking:
    """The ``k`` best documents of every query among those scored so far."""

    def __init__(self, queries: Queries, stats: Statistics, k: int):
        self.queries, self.stats, self.k, self.weights = queries, stats, k, stats.weights()
        self.rarest_first = [terms[np.argsort(stats.holding[terms], kind="stable")] for terms in queries.of]
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.of]

    def add(self, ids: np.ndarray, texts: list[str]) -> None:
        words = words_of(texts)
        term, doc, times = _postings(words, self.queries.terms)
        if not len(term):
            return
        s = self.stats
        # Python integers, as the product may exceed 64 bits for very long documents.
        length = np.array([10 + 90 * n * s.documents // s.words for n in np.diff(words.bounds).tolist()], np.int64)
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        starts = np.searchsorted(term, np.arange(len(self.queries.terms) + 1))
        present = np.flatnonzero(np.diff(starts))
        most = np.zeros(len(self.queries.terms), np.int64)
        most[present] = np.maximum.reduceat(gain, starts[present])
        for q, terms in enumerate(self.rarest_first):
            terms = terms[most[terms] > 0]
            if len(terms):
                self._merge(q, ids, self._accumulate(q, terms, starts, doc, gain, most[terms], len(texts)))

    def _accumulate(self, q: int, terms: np.ndarray, starts: np.ndarray, doc: np.ndarray, gain: np.ndarray,
                    most: np.ndarray, documents: int) -> np.ndarray:
        """Scores of the documents that can be among the best; 0 for the others."""
        known = self.best[q][0]
        bar = int(known[-1]) if len(known) == self.k else 0
        score, growing = np.zeros(documents, np.int64), True
        to_come = np.cumsum(most[::-1])[::-1].tolist()
        for t, rest in zip(terms.tolist(), to_come, strict=True):
            docs, more = doc[starts[t]:starts[t + 1]], gain[starts[t]:starts[t + 1]]
            if growing and (rest < bar or (documents >= self.k and rest < score.max()
                                           and rest < np.partition(score, -self.k)[-self.k])):
                growing = False
            if not growing:
                started = score[docs] > 0
                docs, more = docs[started], more[started]
            score[docs] += more
        return score

    def _merge(self, q: int, ids: np.ndarray, score: np.ndarray) -> None:
        known, known_ids = self.best[q]
        new = np.flatnonzero(score > 0 if len(known) < self.k else score >= known[-1])
        if len(new):
            scores, found = np.concatenate([known, score[new]]), np.concatenate([known_ids, ids[new]])
            order = np.lexsort((found, -scores))[:self.k]
            self.best[q] = scores[order], found[order]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.best]
        scores, ids = (np.concatenate([np.empty(0, np.int64), *(b[i] for b in self.best)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()),
                                           pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(scores, pa.int64())],
                                          names=["query", "doc_id", "score"])


def _best_of_all(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query, first within parts of its rows, then among those."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(256))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """``(query_id_col, rank, doc_id, score)``: the ``k`` best documents above score 0 for every query.

    Document ids are whole numbers. The queries go to the tasks in blocks of about ``pass_chars`` characters,
    and each block reads the documents twice: for the counts and for the scores.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    spark, found = docs.sparkSession, []
    for block in query_blocks(queries, query_id_col, query_text_col, pass_chars):
        shared = spark.sparkContext.broadcast((block, corpus_statistics(texts, block)))

        def score(batches, shared=shared):
            ranking = Ranking(*shared.value, k)
            for batch in batches:
                ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                held = batch.column(1).to_pylist()
                for start, end in chunks(held, CHUNK_CHARS):
                    ranking.add(ids[start:end], held[start:end])
            yield ranking.rows()

        best = _best_of_all(texts.mapInArrow(score, "query int, doc_id long, score long"), k)
        names = spark.createDataFrame(list(enumerate(block.ids)), StructType([
            StructField("query", IntegerType()), StructField(query_id_col, queries.schema[query_id_col].dataType)]))
        found.append(best.join(names, "query").select(query_id_col, "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
