"""Tree ensembles and metrics on the clinical feature table."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from linkspark.graph import read_table
from linkspark.operators import classify


@pytest.fixture(scope="module")
def records(spark, sf001):
    return read_table(spark, sf001, "diagnosis_records")


def _accuracy(pred):
    return pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def _majority(pred):
    share = pred.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


@pytest.mark.parametrize("estimator", ["random_forest", "boosted_trees"])
def test_models_beat_floor_and_repeat(spark, records, estimator, tmp_path):
    make = getattr(classify, estimator)
    model, pred = classify.fit_and_predict(make(), records, str(tmp_path / estimator))
    pred = pred.persist()
    acc = _accuracy(pred)
    assert acc >= 0.85 and acc > _majority(pred)
    _, again = classify.fit_and_predict(make(), records)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pred.collect()))
    reloaded = classify.load_model(str(tmp_path / estimator), estimator)
    assert reloaded.getMaxDepth() == 5 and reloaded.getMaxBins() == 32
    if estimator == "random_forest":
        assert reloaded.getNumTrees == 100 and reloaded.getFeatureSubsetStrategy() == "sqrt"
    else:
        assert reloaded.getMaxIter() == 100 and reloaded.getStepSize() == 0.1
    test_ids = {r.id for r in records.where(classify.split_side() == "test")
                .dropna(subset=[f"f{i:02d}" for i in range(1, 21)]).select("id").collect()}
    assert {r.id for r in pred.select("id").collect()} == test_ids


def test_metrics_equal_spark_evaluator(spark, records):
    pred = classify.threshold_predictions(records).select(
        F.col("label").cast("double"), F.col("prediction").cast("double")).persist()
    mine = classify.weighted_metrics(pred).first()
    for metric, name in (("accuracy", "accuracy"), ("f1", "f1"),
                         ("weightedPrecision", "weighted_precision"),
                         ("weightedRecall", "weighted_recall")):
        spark_value = MulticlassClassificationEvaluator(metricName=metric).evaluate(pred)
        assert abs(spark_value - mine[name]) < 1e-9
    assert mine.weighted_recall == pytest.approx(mine.accuracy)


def test_metrics_when_a_class_is_never_predicted(spark):
    pred = spark.createDataFrame([(1, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
    m = classify.weighted_metrics(pred).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (0, 0, 2, 2)
    assert m.accuracy == 0.5 and m.weighted_precision == pytest.approx(0.25)
    assert m.f1 == pytest.approx(0.5 * (2 * 0.5 * 1.0 / 1.5))


def test_labels_and_quarantine(spark):
    rows = [(1, "M", 1.0, 2.0), (2, "m", 1.0, 2.0), (3, None, 1.0, 2.0), (4, " M", 1.0, None),
            (5, "B", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "id bigint, diagnosis string, f01 double, f02 double")
    out = classify.assemble_features(df)
    assert sorted(tuple(r) for r in out.rows.collect()) == [
        (1, 1, [1.0, 2.0]), (2, 0, [1.0, 2.0]), (3, 0, [1.0, 2.0]), (5, 0, [3.0, 4.0])]
    assert [r.id for r in out.quarantine.collect()] == [4]


def test_compare_classifiers(spark, records):
    result = {r.model: r for r in classify.compare_classifiers(records).collect()}
    assert set(result) == {"random_forest", "boosted_trees"}
    for r in result.values():
        assert min(r.accuracy, r.f1, r.weighted_precision, r.weighted_recall) >= 0.85
        assert r.weighted_recall == r.accuracy
