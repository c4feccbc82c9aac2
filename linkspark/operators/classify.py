"""Benign/malignant classification on the clinical feature table with tree ensembles.

The label is 1 exactly when ``diagnosis`` equals ``M``; anything else (null, ``m``,
padded text) is 0. Every other column but ``id`` is a feature, in column order. Rows are
split 80/20 by a hash of their id, so the split does not depend on partitioning and
repeated rows always fall on the same side. Metrics are support-weighted over both
classes and computed from one aggregate over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import encode_label, split_hash, split_side
from linkspark.operators import forests

SEED = 42


def feature_columns(df: DataFrame, exclude: Sequence[str] = ("id", "diagnosis")) -> list[str]:
    """Every column that is not the id or the raw label, in table order."""
    return [c for c in df.columns if c not in exclude]


@dataclass(frozen=True)
class Assembled:
    """Rows ready for training, and the ids set aside because a feature was missing."""

    rows: DataFrame
    quarantine: DataFrame


def assemble_features(df: DataFrame, features: Sequence[str] | None = None) -> Assembled:
    """``(id, label, features)`` with ``features`` the ordered array of feature values.

    Rows with any null feature go to the quarantine with their id instead.
    """
    cols = list(features or feature_columns(df))
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    tagged = df.withColumn("_complete", complete)
    rows = tagged.where("_complete").select(
        "id", encode_label().alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    quarantine = tagged.where(~F.col("_complete")).select("id")
    return Assembled(rows, quarantine)


def keyed_split(df: DataFrame) -> DataFrame:
    """``(id, split)`` for every row, repeats included."""
    return df.select("id", split_side().alias("split"))


def diagnosis_values(df: DataFrame) -> DataFrame:
    """Each raw diagnosis value, its number of rows and the label it receives."""
    return df.groupBy("diagnosis").agg(F.count("*").alias("rows")).withColumn(
        "label", encode_label())


def feature_summary_by_class(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Per label and feature: present and missing counts, mean, sample stddev, min and max.

    One ``groupBy(label)`` computes every statistic of every feature in a single pass; the
    small result is then unpivoted into one row per (label, feature).
    """
    cols = list(features or feature_columns(df))
    stats = []
    for c in cols:
        v = F.col(c).cast("double")
        stats += [F.count(v).alias(f"{c}__present"), F.count_if(v.isNull()).alias(f"{c}__nulls"),
                  F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
                  F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.groupBy(encode_label().alias("label")).agg(*stats)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              *[F.col(f"{c}__{s}").alias(s) for s in
                                ("present", "nulls", "mean", "stddev", "min", "max")])
                     for c in cols])
    return wide.select("label", F.explode(rows).alias("r")).select("label", "r.*")


def weighted_metrics(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: confusion counts and support-weighted accuracy, F1, precision and recall.

    Per class ``c``: precision is correct/predicted (0 when nothing is predicted ``c``),
    recall correct/support, F1 their harmonic mean (0 when both are 0). The weighted
    values average the per-class ones by support/rows; weighted recall equals accuracy.
    """
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = predictions.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                             F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(prec: Column, rec: Column) -> Column:
        return F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))

    prec1, rec1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    prec0, rec0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    w1, w0 = ratio(tp + fn, rows), ratio(tn + fp, rows)
    return counts.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        "tp", "fp", "fn", "tn",
        ratio(tp + tn, rows).alias("accuracy"),
        (w1 * f1(prec1, rec1) + w0 * f1(prec0, rec0)).alias("f1"),
        (w1 * prec1 + w0 * prec0).alias("weighted_precision"),
        (w1 * rec1 + w0 * rec0).alias("weighted_recall"))


def threshold_predictions(df: DataFrame, feature: str = "f01", threshold: float = 0.116) -> DataFrame:
    """A fixed rule: predict 1 when ``feature >= threshold``; rows without the feature are left out."""
    return df.where(F.col(feature).isNotNull()).select(
        encode_label().alias("label"),
        F.when(F.col(feature) >= threshold, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def classifier_metrics(df: DataFrame) -> DataFrame:
    return weighted_metrics(threshold_predictions(df))


def training_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows ``(id, label, features)`` with ``features`` as an ML vector."""
    rows = assemble_features(df).rows.withColumn("split", split_side())
    rows = rows.withColumn("features", array_to_vector("features"))
    return (rows.where(F.col("split") == "train").drop("split"),
            rows.where(F.col("split") == "test").drop("split"))


def spread(train: DataFrame) -> DataFrame:
    """Spread the training rows evenly over all cores, and cache them.

    Tree fitting makes many passes over the training set; spreading it lets every pass
    use every core (a small export is often a single file and a single partition).
    Round-robin placement keeps partitions even when many rows are copies sharing one id,
    and Spark sorts rows before a round-robin repartition, so the partitioning, hence a
    seeded fit, is the same on every run.
    """
    parts = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(parts).persist()


def random_forest(num_trees: int = 100, seed: int = SEED) -> RandomForestClassifier:
    """100 trees, depth 5, 32 bins, Gini, bootstrap samples, square-root feature subsets."""
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                  maxDepth=5, maxBins=32, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="sqrt", seed=seed)


def boosted_trees(max_iter: int = 100, seed: int = SEED) -> GBTClassifier:
    """100 rounds of depth-5 trees, 32 bins, logistic loss, step size 0.1."""
    return GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=5,
                         maxBins=32, lossType="logistic", stepSize=0.1, seed=seed)


def predict(model, test: DataFrame) -> DataFrame:
    """``(id, label, prediction, probability)`` with the probability of label 1."""
    scored = model.transform(test)
    return scored.select("id", "label", F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def fit_and_predict(estimator, df: DataFrame, model_path: str | None = None):
    """Fit ``estimator`` on the train side, optionally save the model, and score the test side."""
    train, test = training_sets(df)
    train = spread(train)
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model, predict(model, test)


def load_model(path: str, kind: str):
    """Reload a saved ``random_forest`` or ``boosted_trees`` model with its parameters."""
    cls = RandomForestClassificationModel if kind == "random_forest" else GBTClassificationModel
    return cls.load(path)


def with_folds(train: DataFrame, folds: int = 3) -> DataFrame:
    """Training rows with their ``fold``, which depends on the id only, so copies of a record stay together."""
    return train.withColumn("fold", F.pmod(F.floor(split_hash() / 100), F.lit(folds)).cast("int"))


def tune_random_forest(df: DataFrame, model_path: str, depths: Sequence[int] = (3, 5, 8), num_trees: int = 100) -> DataFrame:
    """Choose the depth of the forest by cross-validation on the train side, then test the chosen forest once.

    One row per depth with its mean accuracy over the folds, for which the forests of all depths are grown
    together (see :mod:`linkspark.operators.forests`). The best depth, the smallest of equals, is
    ``chosen``; a forest of that depth is trained on the whole train side, kept at ``model_path`` and
    measured on the test side.
    """
    train, test = training_sets(df)
    train = spread(with_folds(train))
    depths = sorted(depths)
    try:
        per_fold = forests.fold_accuracies(train, depths, num_trees, SEED)
        means = {depth: sum(found) / len(found) for depth, found in per_fold.items()}
        best = max(depths, key=means.get)
        # A few nodes at a time: their counters stay in the processor's cache, which halves the time on many records.
        model = random_forest(num_trees).setMaxDepth(best).setMaxMemoryInMB(4).fit(train)
    finally:
        train.unpersist()
    model.write().save(model_path)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    tested = accuracy.evaluate(model.transform(test))
    rows = [(depth, means[depth], depth == best, tested if depth == best else None) for depth in depths]
    return df.sparkSession.createDataFrame(rows, "max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def screening_threshold(train: DataFrame, catch: float = 0.95, num_trees: int = 100) -> float:
    """The highest probability at which the share ``catch`` of the malignant records is still flagged.

    Each record is scored by a forest trained on the other folds, since a forest is too sure of the records it
    was trained on. Records with equal probability are flagged together.
    """
    folds = with_folds(train)
    scored = []
    for fold in range(3):
        model = random_forest(num_trees).fit(folds.where(F.col("fold") != fold))
        scored.append(predict(model, folds.where((F.col("fold") == fold) & (F.col("label") == 1))))
    unseen = scored[0].unionByName(scored[1]).unionByName(scored[2])
    per_value = unseen.groupBy("probability").agg(F.count("*").alias("rows")).persist()
    try:
        wanted = catch * (per_value.agg(F.sum("rows")).first()[0] or 0)
        # Distinct probabilities of a forest can be many, so they are first counted in steps of a thousandth.
        steps = sorted(per_value.groupBy(F.floor(F.col("probability") * 1000).alias("step")).agg(F.sum("rows")).collect(), reverse=True)
        flagged = 0
        for step, rows in steps:
            if flagged + rows >= wanted:
                within = per_value.where(F.floor(F.col("probability") * 1000) == step).orderBy(F.col("probability").desc())
                for probability, count in within.toLocalIterator():
                    flagged += count
                    if flagged >= wanted:
                        return probability
            flagged += rows
        return 0.0
    finally:
        per_value.unpersist()


def screen_records(df: DataFrame, model_path: str, catch: float = 0.95, num_trees: int = 100) -> DataFrame:
    """Flag test records for follow-up such that few malignant ones are missed.

    The forest and, in ``<model_path>-threshold``, its threshold are kept.
    """
    train, test = training_sets(df)
    train = spread(train)
    try:
        threshold = screening_threshold(train, catch, num_trees)
        model = random_forest(num_trees).fit(train)
    finally:
        train.unpersist()
    model.write().save(model_path)
    df.sparkSession.createDataFrame([(threshold, catch)], "threshold double, catch double").write.json(f"{model_path}-threshold")
    return predict(model, test).select("id", "label", "probability", (F.col("probability") >= threshold).alias("flagged"))


def compare_classifiers(df: DataFrame, model_root: str | None = None,
                        num_trees: int = 100, max_iter: int = 100) -> DataFrame:
    """Both ensembles trained on one split; per model, its test metrics rounded to 4 decimals."""
    train, test = training_sets(df)
    train = spread(train)
    results = []
    try:
        for name, est in (("random_forest", random_forest(num_trees)),
                          ("boosted_trees", boosted_trees(max_iter))):
            model = est.fit(train)
            if model_root:
                model.write().overwrite().save(f"{model_root}/{name}")
            m = weighted_metrics(predict(model, test))
            results.append(m.select(F.lit(name).alias("model"),
                                    *[F.round(c, 4).alias(c) for c in
                                      ("accuracy", "f1", "weighted_precision", "weighted_recall")]))
    finally:
        train.unpersist()
    return results[0].unionByName(results[1])


# DuckDB statements over views named after the tables, stating what each query returns.
KEYED_SPLIT_SQL = """
SELECT id, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80
                THEN 'test' ELSE 'train' END AS split
FROM diagnosis_records
"""

DIAGNOSIS_VALUES_SQL = """
SELECT diagnosis, count(*) AS rows, CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS label
FROM diagnosis_records GROUP BY diagnosis
"""

CLASSIFIER_METRICS_SQL = """
WITH p AS (SELECT CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS y, CASE WHEN f01 >= 0.116 THEN 1 ELSE 0 END AS p
           FROM diagnosis_records WHERE f01 IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn FROM p),
m AS (SELECT *, tp + fp + fn + tn AS n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM c)
SELECT CAST(n AS BIGINT) AS rows, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, (tp + tn) / n AS accuracy,
       (tp + fn) / n * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END
         + (tn + fp) / n * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1,
       (tp + fn) / n * p1 + (tn + fp) / n * p0 AS weighted_precision,
       (tp + fn) / n * r1 + (tn + fp) / n * r0 AS weighted_recall
FROM m
"""


def feature_summary_sql(features: Sequence[str]) -> str:
    parts = [f"""SELECT CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS label, '{c}' AS feature,
       count({c}) AS present, count(*) - count({c}) AS nulls, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       min({c}) AS min, max({c}) AS max FROM diagnosis_records GROUP BY 1""" for c in features]
    return "\nUNION ALL\n".join(parts)


FEATURE_SUMMARY_BY_CLASS_SQL = feature_summary_sql([f"f{i:02d}" for i in range(1, 21)])

ASSEMBLE_FEATURES_SQL = """
SELECT id, CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS label,
       [f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20] AS features
FROM diagnosis_records
WHERE f01 IS NOT NULL AND f02 IS NOT NULL AND f03 IS NOT NULL AND f04 IS NOT NULL AND f05 IS NOT NULL
  AND f06 IS NOT NULL AND f07 IS NOT NULL AND f08 IS NOT NULL AND f09 IS NOT NULL AND f10 IS NOT NULL
  AND f11 IS NOT NULL AND f12 IS NOT NULL AND f13 IS NOT NULL AND f14 IS NOT NULL AND f15 IS NOT NULL
  AND f16 IS NOT NULL AND f17 IS NOT NULL AND f18 IS NOT NULL AND f19 IS NOT NULL AND f20 IS NOT NULL
"""
