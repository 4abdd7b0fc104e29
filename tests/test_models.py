"""Scalers, projections, splits, folds, classifiers and metrics, checked
against NumPy on small generated data and against optimality conditions."""

import math
import os
import uuid

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hoistline.operators import models
from hoistline.session import work_dir


def _frame(spark, X, y=None):
    rows = [(i, [float(v) for v in x], None if y is None else float(y[i])) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "id long, x array<double>, label double")


def _objective_gradient(X, y, W, b):
    Z = X @ W.T + b
    Z -= Z.max(axis=1, keepdims=True)
    P = np.exp(Z)
    P /= P.sum(axis=1, keepdims=True)
    Y = np.eye(W.shape[0])[y]
    return (P - Y).T @ X + W, (P - Y).sum(axis=0)


def test_multinomial_logistic_reaches_the_optimum(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 4))
    y = np.argmax(X @ rng.normal(size=(4, 3)) + rng.normal(scale=0.5, size=(300, 3)), axis=1)
    df = _frame(spark, X, y).withColumn("v", array_to_vector("x"))
    fitted = models.PenalizedLogisticRegression(featuresCol="v").fit(df)
    W = fitted.coefficientMatrix.toArray()
    b = fitted.interceptVector.toArray()
    gw, gb = _objective_gradient(X, y, W, b)
    assert np.abs(gw).max() < 1e-3 and np.abs(gb).max() < 1e-3
    assert abs(b.sum()) < 1e-6


def test_one_vs_rest_models_reach_their_optima(spark):
    rng = np.random.default_rng(6)
    X = rng.normal(size=(200, 3))
    y = (X[:, 0] + X[:, 1] > 0).astype(int) + (X[:, 2] > 1).astype(int)
    df = _frame(spark, X, y).withColumn("v", array_to_vector("x"))
    fitted = models.PenalizedOneVsRest(featuresCol="v").fit(df)
    for c, m in enumerate(fitted.models):
        w = m.coefficients.toArray()
        p = 1 / (1 + np.exp(-(X @ w + m.intercept)))
        t = (y == c).astype(float)
        assert np.abs((p - t) @ X + w).max() < 1e-3
        assert abs((p - t).sum()) < 1e-3


def test_forest_beats_majority_on_separable_data(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(400, 3))
    y = (X[:, 0] > 0).astype(int)
    df = _frame(spark, X, y).withColumn("v", array_to_vector("x"))
    model = models.random_forest("v").fit(df)
    acc = models.accuracy(model.transform(df))
    assert acc > max(y.mean(), 1 - y.mean()) + 0.2


def test_classification_metrics_weighted_precision(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (2, 2)], "label int, prediction int")
    row = models.classification_metrics(df).first()
    assert row["accuracy"] == pytest.approx(0.75)
    assert row["weighted_precision"] == pytest.approx(0.5833333, rel=1e-6)


def test_ordered_split_sizes(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    split = {r["k"]: r["split"] for r in models.ordered_split(df, [F.col("k").asc()]).collect()}
    assert sorted(k for k, s in split.items() if s == "test") == [7, 8, 9]


def test_random_split_exact_deterministic_and_seeded(spark):
    df = spark.range(1001).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in models.random_split(df.repartition(3), "k", 0).collect()}
    b = {r["k"]: r["split"] for r in models.random_split(df.repartition(11), "k", 0).collect()}
    c = {r["k"]: r["split"] for r in models.random_split(df, "k", 1).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(1001 / 4)
    assert a != c


def test_stratified_folds_are_balanced_and_stable(spark):
    rows = [(i, i % 3 if i < 900 else 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, label long")
    folds = models.stratified_folds(df, "k", "label", 5, 3, 1)
    counts = folds.join(df, "k").groupBy("repeat", "label", "fold").count().collect()
    by = {}
    for r in counts:
        by.setdefault((r["repeat"], r["label"]), []).append(r["count"])
    assert all(len(v) == 5 and max(v) - min(v) <= 1 for v in by.values())
    again = models.stratified_folds(df.repartition(5), "k", "label", 5, 3, 1)
    key = lambda d: sorted(map(tuple, d.collect()))
    assert key(folds) == key(again)
    r0 = {r["k"]: r["fold"] for r in folds.filter("repeat = 0").collect()}
    r1 = {r["k"]: r["fold"] for r in folds.filter("repeat = 1").collect()}
    assert r0 != r1


def test_pipeline_save_and_load_predict_the_same(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(120, 3))
    y = (X[:, 0] > 0).astype(int)
    df = _frame(spark, X, y).withColumnRenamed("x", "features")
    fitted = models.scaled_pipeline(models.PenalizedLogisticRegression(), "features").fit(df)
    path = os.path.join(work_dir(spark), f"model-{uuid.uuid4().hex}")
    models.save_model(fitted, path)
    loaded = models.load_model(path)
    a = fitted.transform(df).select("id", "prediction").collect()
    b = loaded.transform(df).select("id", "prediction").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_cross_validate_scores_every_fold(spark):
    rng = np.random.default_rng(9)
    X = rng.normal(size=(150, 2))
    y = (X[:, 0] > 0).astype(int)
    df = _frame(spark, X, y).withColumnRenamed("x", "features").withColumnRenamed("id", "key")
    folds = models.stratified_folds(df, "key", "label", 3, 2, 1)
    scores = models.cross_validate(
        df, lambda: models.scaled_pipeline(models.PenalizedLogisticRegression(), "features"),
        folds, "key").collect()
    assert len(scores) == 6 and all(s["accuracy"] > 0.8 for s in scores)


def test_assemble_rejects_label_as_feature(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, label double")
    with pytest.raises(ValueError):
        models.assemble_features(df, ["a", "label"], "label")


def test_fold_accuracies_are_written_and_summarised(spark, tmp_path):
    rows = [(i, [float(i % 2) + (i % 7) / 5, float(i % 3)], float(i % 2)) for i in range(60)]
    train = spark.createDataFrame(rows, "id long, features array<double>, label double")
    folds = models.stratified_folds(train, "id", "label", 2, 2, 1).checkpoint()
    path = str(tmp_path / "folds")
    result = models.train_and_evaluate(
        "logistic", train, train, lambda: models.scaled_pipeline(models.PenalizedLogisticRegression(), "features"),
        folds, "id", scores_path=path)
    scores = [r["accuracy"] for r in spark.read.parquet(path).collect()]
    assert len(scores) == 4
    assert result[4:] == pytest.approx((np.mean(scores), np.std(scores)))
