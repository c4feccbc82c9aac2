"""Named jobs: each reads a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkspark.llm import (decontamination, jaccard_join, language_id, lexical_search, line_dedup, packing,
                           personal_data, repeated_bytes, secret_scan, spans, token_files, toxicity, winnowing)
from linkspark.llm.texts import training_fold
from linkspark.llm.tokens import read_vocabulary
from linkspark.session import work_path

#: Vocabulary of the token jobs, in the folder that TOKENIZER_DIR names, and the id that ends a document.
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain formats, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *(spans.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS[:4]),
                        spans.basic_digest(F.col("spans")).alias("base_sha256"), spans.render(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked credentials in every document: counts and digest of plain formats, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *(spans.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
                        spans.basic_digest(F.col("spans")).alias("base_sha256"), spans.render(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(training_fold(F.col("doc_id")) != 2))
    return language_id.predict_language(docs, model).select(
        "doc_id", (training_fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents outside the held-out fold."""
    marked = toxicity.sample_labels(labels.where(training_fold(F.col("doc_id")) != 2))
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the threshold of 0.3."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (training_fold(F.col("doc_id")) == 2).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    copies = F.col("copies")
    return decontamination.mark_copies(docs, _table(spark, folder, "benchmark"), "copies").select(
        "doc_id", copies.n_words.alias("n_words"), copies.n_hit.alias("n_hit"), F.size(copies["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", copies["items"]), 256).alias("items_sha256"),
        decontamination.is_contaminated(copies).alias("contaminated"))


def vocabulary() -> str:
    """The vocabulary of the token jobs."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), vocabulary(), END_ID))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each one's place and checksum from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary(), END_ID)
    return token_files.read_token_files(spark, path)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents already have."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    compared = winnowing.compare_with_edit(_table(spark, folder, "documents"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.render(F.col("selection")).alias("fingerprint"),
        winnowing.render(F.col("edited_selection")).alias("edited_fingerprint"), "near_edited", "near_next")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and how many texts it is similar to."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def documents_per_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte passages that stand earlier in the corpus."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
