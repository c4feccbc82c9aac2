"""Choosing, screening with and serving the clinical classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkspark.graph import read_table
from linkspark.operators import classify, forests
from linkspark.plans import jobs, streams
from linkspark.streaming import scoring

from helpers import bag


@pytest.fixture(scope="module")
def records(spark, sf001):
    return read_table(spark, sf001, "diagnosis_records")


def test_depth_is_chosen_on_train_rows_and_tested_once(spark, records, tmp_path):
    rows = classify.tune_random_forest(records, str(tmp_path / "model"), depths=(8, 2), num_trees=15).collect()
    assert [r["max_depth"] for r in rows] == [2, 8]
    best = max(rows, key=lambda r: (r["cv_accuracy"], -r["max_depth"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]
    assert all((r["test_accuracy"] is not None) == r["chosen"] for r in rows)
    assert min(r["cv_accuracy"] for r in rows) > 0.8 and best["test_accuracy"] > 0.8
    assert classify.load_model(str(tmp_path / "model"), "random_forest").getMaxDepth() == best["max_depth"]
    train, _ = classify.training_sets(records)
    per_id = classify.with_folds(train).groupBy("id").agg(F.countDistinct("fold").alias("folds"))
    assert per_id.where("folds > 1").count() == 0


def test_all_depths_are_read_off_trees_grown_once(spark, records, tmp_path, monkeypatch):
    grown, grow_level = [], forests.grow_level
    monkeypatch.setattr(forests, "grow_level", lambda blocks, splits, *rest: grown.append(len(splits)) or grow_level(blocks, splits, *rest))
    rows = classify.tune_random_forest(records, str(tmp_path / "model"), depths=(2, 4), num_trees=15).collect()
    assert grown == [0, 1, 2, 3]
    train = classify.spread(classify.with_folds(classify.training_sets(records)[0]))
    alone = forests.fold_accuracies(train, (2,), 15, classify.SEED)
    assert rows[0]["cv_accuracy"] == pytest.approx(sum(alone[2]) / 3, abs=1e-12)
    monkeypatch.setattr(forests, "COUNTERS", 1 << 13)
    assert forests.fold_accuracies(train, (2,), 15, classify.SEED) == alone


def test_fold_accuracies_are_those_of_spark_forests(spark, records):
    train = classify.spread(classify.with_folds(classify.training_sets(records)[0]))
    found = forests.fold_accuracies(train, (3, 6), 60, classify.SEED)
    for depth in (3, 6):
        for fold in range(3):
            model = classify.random_forest(60).setMaxDepth(depth).fit(train.where(F.col("fold") != fold))
            right = classify.predict(model, train.where(F.col("fold") == fold)).agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
            assert found[depth][fold] == pytest.approx(right, abs=0.02)


def test_best_split_and_shared_leaves():
    # One tree, one tried feature: bin 0 holds 4 records of label 0, bin 1 holds 1 and 5 of labels 0 and 1.
    counts = np.zeros((1, 1, forests.BINS, 2), int)
    counts[0, 0, 0], counts[0, 0, 1] = (4, 0), (1, 5)
    split = forests.best_splits(counts, np.array([[7]])).iloc[0]
    assert (split["feature"], split["cut"]) == (7, 1)
    assert split[["left0", "left1", "right0", "right1"]].tolist() == [4, 0, 1, 5]
    array = np.array
    splits = [(array([[0]]), array([[1]]))]
    assert forests.leaf_shares([array([[[5, 5]]]), array([[[4, 0], [1, 5]]])], splits, 1).tolist() == [[0, 5 / 6]]
    assert forests.leaf_shares([array([[[7, 3]]]), array([[[4, 0], [3, 3]]])], splits, 1).tolist() == [[0.3, 0.3]]


def test_screening_catches_malignant_records(spark, records, tmp_path):
    rows = classify.screen_records(records, str(tmp_path / "model"), num_trees=20).collect()
    share = {label: sum(r["flagged"] for r in rows if r["label"] == label) / sum(r["label"] == label for r in rows) for label in (0, 1)}
    assert share[1] >= 0.85 and share[0] <= 0.3
    assert min(r["probability"] for r in rows if r["flagged"]) > max(r["probability"] for r in rows if not r["flagged"])
    kept = spark.read.json(str(tmp_path / "model-threshold")).first()
    assert all(r["flagged"] == (r["probability"] >= kept["threshold"]) for r in rows)


def test_stream_scores_do_not_depend_on_batches_or_restarts(spark, records, tmp_path):
    model = str(tmp_path / "model")
    classify.fit_and_predict(classify.random_forest(10), records, model)
    records.repartition(6).write.parquet(str(tmp_path / "in"))
    known = classify.load_model(model, "random_forest")
    complete = classify.assemble_features(records)
    want = classify.predict(known, complete.rows.withColumn("features", classify.array_to_vector("features"))).select("id", "prediction", "probability")

    def run(files: int) -> None:
        stream = scoring.record_stream(spark, str(tmp_path / "in"), records.schema, max_files_per_trigger=files)
        scoring.score_records(stream, model, str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "state")).awaitTermination()

    run(2)
    first = scoring.read_scores(spark, str(tmp_path / "out")).count()
    records.limit(50).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    run(1)
    got = scoring.read_scores(spark, str(tmp_path / "out"))
    extra = classify.assemble_features(records.limit(50)).rows.count()
    assert first == want.count() and got.count() == first + extra
    assert bag(got.distinct().collect()) == bag(want.distinct().collect())
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert {r["id"] for r in bad.collect()} == {r["id"] for r in complete.quarantine.collect()}


def test_stream_job_beats_the_majority(spark, sf001, records):
    scores = streams.score_records_stream(spark, sf001).distinct()
    _, test = classify.training_sets(records)
    joined = test.select("id", "label").distinct().join(scores, "id")
    right, malignant = joined.agg(F.avg((F.col("label") == F.col("prediction")).cast("int")), F.avg("label")).first()
    assert right > max(0.85, malignant, 1 - malignant)
