"""Predicting treatments: which compounds treat which diseases, learned from the known treatments.

A compound and a disease are a candidate pair when they share a gene. What is known about treatments enters a
pair's features only through *other* compounds of the disease, and only from pairs outside the test side, so
neither the pair's own label nor any test label can leak into them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import split_side
from linkspark.graph import (ASSOCIATES, COMPOUND_BINDS, COMPOUND_DOWN, COMPOUND_UP, DISEASE_DOWN, DISEASE_UP, TREATS)
from linkspark.operators.skew import skew_join
from linkspark.session import cut_lineage

FEATURES = ["shared", "overlap", "opposed", "peers"]


def pair_side() -> "F.Column":
    """``'test'`` for a fifth of the pairs of ``compound`` and ``disease``, by a hash of both ids."""
    return split_side(F.concat("compound", F.lit("|"), "disease"))


def compound_genes(edges: DataFrame) -> DataFrame:
    """``(compound, gene, c_up, c_down)``: the genes that each compound regulates or binds."""
    return (edges.where(F.col("metaedge").isin(COMPOUND_UP, COMPOUND_DOWN, COMPOUND_BINDS))
            .groupBy(F.col("source").alias("compound"), F.col("target").alias("gene"))
            .agg(F.max(F.col("metaedge") == COMPOUND_UP).alias("c_up"), F.max(F.col("metaedge") == COMPOUND_DOWN).alias("c_down")))


def disease_genes(edges: DataFrame) -> DataFrame:
    """``(disease, gene, d_up, d_down)``: regulated genes, and associated ones in either direction."""
    rows = edges.where(F.col("metaedge").isin(ASSOCIATES, DISEASE_UP, DISEASE_DOWN))
    turned = rows.where(F.col("metaedge") == ASSOCIATES).select(F.col("target").alias("source"), "metaedge", F.col("source").alias("target"))
    return (rows.select("source", "metaedge", "target").unionByName(turned)
            .groupBy(F.col("source").alias("disease"), F.col("target").alias("gene"))
            .agg(F.max(F.col("metaedge") == DISEASE_UP).alias("d_up"), F.max(F.col("metaedge") == DISEASE_DOWN).alias("d_down")))


def treatment_pairs(edges: DataFrame) -> DataFrame:
    """``(compound, disease, label, side, *FEATURES)`` for every pair with a gene in common.

    ``shared`` counts the common genes, ``overlap`` sets them against both gene sets, ``opposed`` counts those
    that the compound regulates against the disease. ``peers`` is how often the genes of the compound occur in
    other compounds known to treat the disease, per gene.
    """
    of_compound, of_disease = cut_lineage(compound_genes(edges)), cut_lineage(disease_genes(edges))
    opposed = (F.col("c_up") & F.col("d_down")) | (F.col("c_down") & F.col("d_up"))
    pairs = skew_join(of_compound, of_disease, "gene").groupBy("compound", "disease").agg(
        F.count("*").alias("common"), F.count_if(opposed).alias("against"))
    known = (edges.where(F.col("metaedge") == TREATS).select(F.col("source").alias("compound"), F.col("target").alias("disease"))
             .distinct().withColumn("label", F.lit(1)))
    learned = known.where(pair_side() == "train").select("compound", "disease")
    treated = learned.join(of_compound, "compound").groupBy("disease", "gene").agg(F.count("*").alias("treating"))
    peers = skew_join(of_compound, treated, "gene").groupBy("compound", "disease").agg(F.sum("treating").alias("treating"))
    own = learned.withColumn("own", F.lit(1))
    keys = ["compound", "disease"]
    c_size = of_compound.groupBy("compound").agg(F.count("*").alias("c_genes"))
    d_size = of_disease.groupBy("disease").agg(F.count("*").alias("d_genes"))
    # A compound that treats the disease counts once for each of its own genes; those are taken off again.
    others = F.coalesce("treating", F.lit(0)) - F.when(F.col("own") == 1, F.col("c_genes")).otherwise(0)
    return (pairs.join(peers, keys, "left").join(own, keys, "left").join(known, keys, "left")
            .join(c_size, "compound").join(d_size, "disease")
            .select(*keys, F.coalesce("label", F.lit(0)).alias("label"), pair_side().alias("side"),
                    F.log1p("common").alias("shared"), (F.col("common") / F.sqrt(F.col("c_genes") * F.col("d_genes"))).alias("overlap"),
                    F.log1p("against").alias("opposed"), F.log1p(others / F.col("c_genes")).alias("peers")))


def fit_treatments(pairs: DataFrame) -> PipelineModel:
    """A logistic regression over the pairs of the train side."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.001)]).fit(pairs.where(F.col("side") == "train"))


def score_treatments(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """``(compound, disease, label, probability)`` for any pairs with features."""
    return model.transform(pairs).select("compound", "disease", "label", vector_to_array("probability")[1].alias("probability"))


def predict_treatments(edges: DataFrame, model_path: str) -> DataFrame:
    """Learn from the train pairs, keep the model at ``model_path``, and score the test pairs."""
    pairs = cut_lineage(treatment_pairs(edges))
    fit_treatments(pairs).write().save(model_path)
    return score_treatments(PipelineModel.load(model_path), pairs.where(F.col("side") == "test"))
