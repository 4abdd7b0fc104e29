"""Jobs without reference SQL, checked by their defining properties on the
small tables: exact split sizes, balanced folds, leak-free labels, reloaded
models that predict as before, and embedding shapes."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoistline.plans import inspections, modelling, orders


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_device_labels_match_the_feature_table(spark, small):
    feats = inspections.history_features_latest(spark, small).select("device_id", "history_size", "label")
    labels = inspections.device_labels(spark, small).select("device_id", "history_size", "label")
    assert sorted(map(tuple, feats.collect())) == sorted(map(tuple, labels.collect()))


def test_seeded_split_is_exact_and_repeatable(spark, small):
    a = {r["device_id"]: r["split"] for r in modelling.seeded_random_split(spark, small).collect()}
    b = {r["device_id"]: r["split"] for r in modelling.seeded_random_split(spark, small).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(len(a) / 4)


def test_stratified_folds_balance_each_label(spark, small):
    folds = modelling.stratified_fold_assignment(spark, small)
    labels = inspections.device_labels(spark, small).select("device_id", "label")
    counts = folds.join(labels, "device_id").groupBy("repeat", "label", "fold").count()
    spread = counts.groupBy("repeat", "label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("folds"))
    for r in spread.collect():
        assert r["spread"] <= 1
    per_device = folds.groupBy("device_id").agg(F.count("*").alias("n")).agg(F.min("n"), F.max("n"))
    assert tuple(per_device.first()) == (3, 3)


def test_reloaded_model_predicts_as_fitted(spark, small):
    rows = modelling.save_reload_model(spark, small).collect()
    assert rows and all(r["same_as_fitted"] for r in rows)


def test_train_evaluate_logistic_reports_one_row(spark, small):
    row = modelling.train_evaluate_logistic(spark, small).first()
    assert row["n_test"] == math.ceil((row["n_train"] + row["n_test"]) / 4)
    assert 0.0 <= row["holdout_accuracy"] <= 1.0 and 0.0 <= row["cv_mean"] <= 1.0


def test_embedding_pca_components_are_orthonormal_projections(spark, small):
    pca = np.array([r["components"] for r in modelling.embedding_pca(spark, small).collect()])
    assert pca.shape[1] == 7
    assert np.allclose(pca.mean(axis=0), 0, atol=1e-6)
    variances = pca.var(axis=0)
    assert all(variances[i] >= variances[i + 1] - 1e-9 for i in range(6))


def test_order_text_embeddings_follow_the_words(spark, small):
    rows = modelling.embed_order_text(spark, small).collect()
    texts = {r.device_id: r.order_text for r in orders.device_order_text(spark, small).collect()}
    assert {r.device_id for r in rows} == set(texts)
    of_text = {}
    for r in rows:
        assert len(r.embedding) == modelling.TEXT_DIM and np.isfinite(r.embedding).all()
        assert of_text.setdefault(texts[r.device_id], r.embedding) == r.embedding
    assert len(set(map(tuple, of_text.values()))) > len(of_text) / 2


def test_word_vectors_average_to_the_text_embeddings(spark, small):
    """Texts of the feature table are the means of the saved words' vectors."""
    words = {r.word: np.array(r.vector) for r in modelling.fit_order_text_encoder(spark, small).collect()}
    texts = {r.device_id: r.order_text for r in orders.history_order_text(spark, small).collect()}
    flat = modelling.order_embedding_columns(spark, small)
    assert [c for c in flat.columns if c.startswith("EMBEDDING")] == [f"EMBEDDING - {i}" for i in range(384)]
    rows = flat.collect()
    features = {r.device_id: (r.features, r.label) for r in modelling.device_features(spark, small).collect()}
    assert {r.device_id: (r.features, r.label) for r in rows} == features
    train = [r for r in rows if r.split == "train" and texts[r.device_id]]
    assert train
    for r in train:
        own = re.findall(r"\w+", texts[r.device_id].lower())
        expected = np.mean([words[w] for w in own], axis=0) if own else np.zeros(384)
        assert np.allclose([r[f"EMBEDDING - {i}"] for i in range(384)], expected, atol=1e-6)


def _labelled_embeddings(spark, small):
    rows = modelling.embeddings(spark, small).where("label is not null").collect()
    return np.array([r.embedding for r in rows]), np.array([r.label for r in rows])


def test_multinomial_fit_is_at_the_optimum(spark, small):
    x, y = _labelled_embeddings(spark, small)
    rows = modelling.logistic_multinomial_fit(spark, small).collect()
    assert [r.label for r in rows] == sorted(set(y))
    w, b = np.array([r.coefficients for r in rows]), np.array([r.intercept for r in rows])
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    off = p / p.sum(axis=1, keepdims=True) - (y[:, None] == [r.label for r in rows])
    assert np.abs(off.T @ x + w).max() < 1e-3 and np.abs(off.sum(axis=0)).max() < 1e-3
    assert abs(b.sum()) < 1e-9


def test_one_vs_rest_fits_are_at_their_optima(spark, small):
    x, y = _labelled_embeddings(spark, small)
    rows = modelling.logistic_one_vs_rest_fit(spark, small).collect()
    assert [r.label for r in rows] == sorted(set(y))
    for r in rows:
        off = 1 / (1 + np.exp(-(x @ r.coefficients + r.intercept))) - (y == r.label)
        assert np.abs(off @ x + r.coefficients).max() < 1e-3 and abs(off.sum()) < 1e-3


def test_classifiers_are_compared_on_the_same_folds(spark, small):
    folds = modelling.cross_validate_logistic(spark, small).collect()
    assert sorted((r.repeat, r.fold) for r in folds) == [(i, j) for i in range(3) for j in range(5)]
    compared = {r.model: r for r in modelling.compare_classifiers(spark, small).collect()}
    assert set(compared) == {"logistic_multinomial", "logistic_one_vs_rest", "random_forest"}
    accuracies = [r.accuracy for r in folds]
    assert compared["logistic_multinomial"].cv_mean == pytest.approx(np.mean(accuracies))
    assert compared["logistic_multinomial"].cv_std == pytest.approx(np.std(accuracies))
    assert all(0 <= r.holdout_accuracy <= 1 for r in compared.values())
