"""Quantiles by rank against NumPy, and the models of all cross-validation
folds against fits on the explicit scaling union of one fold."""

import os

import numpy as np
import pytest
from optimum import multinomial_probabilities, standardised

from hoistline.operators import models


def test_folds_are_fitted_together(spark):
    """The jobs of a cross-validation do not grow with its folds, and each fold
    is scored by the optimum of the others."""
    rng = np.random.default_rng(11)
    x = rng.poisson([0.3, 2.0, 9.0], size=(240, 3)).astype(float)
    y = (x @ [1.0, -0.5, 0.1] + rng.normal(size=240) > 0).astype(int) + (x[:, 2] > 10)
    train = spark.createDataFrame([(i, v.tolist(), float(c)) for i, (v, c) in enumerate(zip(x, y))],
                                  "id long, features array<double>, label double")
    folds = models.stratified_folds(train, "id", "label", 5, 3, 1).checkpoint()
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    scores = models.cross_validate(train, lambda: models.scaled_pipeline(models.PenalizedLogisticRegression()),
                                   folds, "id").collect()
    assert len(set(tracker.getJobIdsForGroup()) - before) < 120

    fold_of = {(r.id, r.repeat): r.fold for r in folds.collect()}
    got = {(r.repeat, r.fold): r.accuracy for r in scores}
    assert set(got) == {(i, j) for i in range(3) for j in range(5)}
    for repeat, fold in ((0, 0), (2, 4)):
        held = np.array([fold_of[i, repeat] == fold for i in range(240)])
        scaled = standardised(x[~held], x)
        best = multinomial_probabilities(scaled[~held], y[~held], scaled[held]).argmax(axis=1)
        assert got[repeat, fold] == pytest.approx((best == y[held]).mean())
