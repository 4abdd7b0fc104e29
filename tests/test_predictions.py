"""Outcome predictions against the optimum found by NumPy on the same rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoistline.operators.features import record_counts
from hoistline.plans import inspections


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _matrix(rows, column):
    return np.array([r[column] for r in rows], float)


def _agrees(probabilities, predicted):
    """Is each prediction the most probable class, or as good as it?"""
    return (probabilities.max(axis=1) - probabilities[np.arange(len(predicted)), predicted]).max() < 0.005


def test_fold_scores_are_written(spark, tmp_path):
    from hoistline.operators.models import save_scores

    scores = spark.createDataFrame([(0, 0, 0.5), (0, 1, 1.0)], "repeat int, fold int, accuracy double")
    save_scores(scores, str(tmp_path / "scores"), holdout=0.25)
    summary = dict(map(tuple, spark.read.parquet(str(tmp_path / "scores" / "summary")).collect()))
    assert summary == {"fold_mean": 0.75, "fold_deviation": 0.25, "holdout": 0.25}
    assert spark.read.parquet(str(tmp_path / "scores" / "folds")).count() == 2


def test_record_counts(spark):
    rows = [(1, "a", "x"), (1, "a", None), (1, "a", None), (2, None, None), (None, "a", "x")]
    got = record_counts(spark.createDataFrame(rows, "k bigint, t string, o string"), "k", "t", "o")
    assert {r.k: (r.type_counts, r.outcome_counts) for r in got.collect()} == {1: ({"a": 3}, {"x": 1}), 2: ({}, {})}
    assert got.where(F.col("k").isNull()).count() == 0
