"""Splits, folds, classifiers, metrics and cross-validation.

Splits and folds are exact in size and depend only on a seed and the row
key, never on partitioning: rows are ordered by a hash of (seed, key) with
the parallel rank of ``ordering.with_global_rank``. Every fit is a set of
distributed jobs; the driver only chooses the solver's steps and collects
scores. Logistic models of all cross-validation folds share these jobs.

The logistic objective is the summed log loss plus ``1 / (2C)`` times the
squared weights, intercepts unpenalised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoistline.operators.logistic import (
    fit_logistic,
    fold_accuracies,
    packed_moments,
    packed_rows,
    raw_weights,
    standard_bases,
)
from hoistline.operators.ordering import with_global_rank
from hoistline.operators.scaling import ArrayToVector, PopulationStandardScaler

# Solver settings that take the convex logistic objectives to their optimum: a
# further step would lower the objective by less than this part of it.
LOGISTIC_MAX_ITER = 1000
LOGISTIC_TOL = 1e-11
# Folds fitted at the same time during cross-validation.
CV_PARALLELISM = 4


# --- metrics -------------------------------------------------------------

def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: scored rows, accuracy and support-weighted precision (a
    class never predicted has precision 0). Built from per-class counts."""
    truth = df.groupBy(F.col(label).alias("_hl_c")).agg(
        F.count("*").alias("support"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
    predicted = df.groupBy(F.col(prediction).alias("_hl_c")).agg(F.count("*").alias("predicted"))
    per_class = truth.join(predicted, "_hl_c", "left")
    precision = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("predicted")), F.lit(0.0))
    return per_class.agg(
        F.sum("support").alias("rows"),
        F.try_divide(F.sum("correct").cast("double"), F.sum("support")).alias("accuracy"),
        F.try_divide(F.sum(F.col("support") * precision), F.sum("support")).alias("weighted_precision"))


def score_summary(values: Sequence[float]) -> tuple[float, float]:
    """Mean and population standard deviation of a list of scores."""
    n = len(values)
    if n == 0:
        return float("nan"), float("nan")
    mean = sum(values) / n
    return mean, math.sqrt(sum((v - mean) ** 2 for v in values) / n)


# --- splits and folds ---------------------------------------------------------

def ordered_split(df: DataFrame, order_by: Sequence[Column], test: float = 0.25,
                  name: str = "split") -> DataFrame:
    """The last ``ceil(n * test)`` rows of the order are 'test', the rest 'train'."""
    ranked = with_global_rank(df, order_by, "_hl_pos")
    total = ranked.count()
    cut = total - math.ceil(total * test)
    return ranked.withColumn(name, F.when(F.col("_hl_pos") > cut, "test").otherwise("train")) \
        .drop("_hl_pos")


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def random_split(df: DataFrame, key: str, seed: int = 0, test: float = 0.25,
                 name: str = "split") -> DataFrame:
    """Exact-size shuffled split: rows ordered by a hash of (seed, key)."""
    return ordered_split(df, [seeded_hash(seed, key).asc(), F.col(key).asc()], test, name)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, repeats: int = 3,
                     seed: int = 1) -> DataFrame:
    """``key, repeat, fold`` rows: in each repeat, each label's rows are
    dealt round-robin over ``k`` folds in the order of a hash of (seed,
    repeat, key), so fold sizes within a label differ by at most one."""
    rows = df.select(key, label).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    order = [F.col("repeat").asc(), F.col(label).asc(),
             seeded_hash(seed, "repeat", key).asc(), F.col(key).asc()]
    ranked = with_global_rank(rows, order, "_hl_pos")
    starts = ranked.groupBy("repeat", label).agg(F.min("_hl_pos").alias("_hl_start"))
    # One row per (repeat, label): bounded by repeats x classes.
    joined = ranked.join(F.broadcast(starts), ["repeat", label])
    return joined.select(key, F.col("repeat").cast("int"),
                         ((F.col("_hl_pos") - F.col("_hl_start")) % k).cast("int").alias("fold"))


# --- estimators ----------------------------------------------------------------

class LogisticModel(Model, HasFeaturesCol, HasPredictionCol, HasProbabilityCol,
                    DefaultParamsReadable, DefaultParamsWritable):
    """Adds each row's class probabilities and its most probable class.

    One-vs-rest probabilities come from one binary model per class, so they
    need not sum to 1.
    """

    weights = Param(Params._dummy(), "weights", "row-major weights per class, the intercept last",
                    typeConverter=TypeConverters.toListFloat)
    classes = Param(Params._dummy(), "classes", "number of classes", typeConverter=TypeConverters.toInt)
    oneVsRest = Param(Params._dummy(), "oneVsRest", "one binary model per class",
                      typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", probabilityCol="probability",
                 weights=None, classes=None, oneVsRest=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _table(self) -> np.ndarray:
        return np.array(self.getOrDefault(self.weights)).reshape(self.getOrDefault(self.classes), -1)

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        table = self._table()[:, :-1]
        return DenseMatrix(*table.shape, table.ravel(order="F"))

    @property
    def interceptVector(self) -> DenseVector:
        return DenseVector(self._table()[:, -1])

    @property
    def models(self) -> list[BinaryWeights]:
        """The binary models of a one-vs-rest fit, by class."""
        return [BinaryWeights(DenseVector(row[:-1]), float(row[-1])) for row in self._table()]

    def _transform(self, df: DataFrame) -> DataFrame:
        table, separate = self._table(), self.getOrDefault(self.oneVsRest)

        def scored(batch: pa.Array) -> pa.Array:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            score = x @ table[:, :-1].T + table[:, -1]
            best = score.argmax(axis=1).astype(float)
            if separate:
                p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
            else:
                p = np.exp(score - score.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
            cells = np.column_stack([best, p])
            ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            return pa.ListArray.from_arrays(ends, cells.ravel())

        found = F.arrow_udf(scored, "array<double>")(vector_to_array(F.col(self.getFeaturesCol())))
        return (df.withColumn("_hl_scored", found)
                .withColumn(self.getProbabilityCol(), array_to_vector(F.slice("_hl_scored", 2, len(table))))
                .withColumn(self.getPredictionCol(), F.col("_hl_scored")[0]).drop("_hl_scored"))


@dataclass(frozen=True)
class BinaryWeights:
    coefficients: DenseVector
    intercept: float


class PenalizedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                                  DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial L2 logistic regression with a summed-loss penalty
    ``1/(2C) |w|^2``. Labels are the numbers from 0."""

    C = Param(Params._dummy(), "C", "inverse penalty strength", typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "iterations", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", typeConverter=TypeConverters.toFloat)
    one_vs_rest = False

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 C=1.0, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL):
        super().__init__()
        self._setDefault(C=1.0, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL)
        self._set(**self._input_kwargs)

    def fit_bases(self, blocks: DataFrame, moments: dict, bases: dict, classes: int) -> dict:
        """Weights for each training set of ``bases`` (see ``fit_logistic``)."""
        return fit_logistic(blocks, moments, bases, classes, self.one_vs_rest, 1 / self.getOrDefault(self.C),
                            self.getOrDefault(self.maxIter), self.getOrDefault(self.tol))

    def _fit(self, df: DataFrame) -> LogisticModel:
        label = self.getLabelCol()
        rows = df.select(F.lit(0).alias("repeat"), F.lit(0).alias("fold"),
                         vector_to_array(F.col(self.getFeaturesCol())).alias("x"), F.col(label).alias("y"))
        classes = class_number(df, label)
        with packed_rows(rows, "x", "y") as blocks:
            moments = packed_moments(blocks)
            # No row is in fold -1, so the model learns from all of them.
            basis = moments[0, 0].mean, np.eye(len(moments[0, 0].mean))
            found = self.fit_bases(blocks, moments, {(0, -1): basis}, classes)[0, -1]
        return LogisticModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                             weights=raw_weights(found, basis).ravel().tolist(), classes=classes,
                             oneVsRest=self.one_vs_rest)


class PenalizedOneVsRest(PenalizedLogisticRegression):
    """One binary penalised logistic regression per class; the prediction is
    the class whose model gives the highest probability."""

    one_vs_rest = True


def class_number(df: DataFrame, label: str) -> int:
    """Number of classes, whose labels are the numbers from 0."""
    last = df.agg(F.max(label)).first()[0]
    if last is None:
        raise ValueError("a classifier needs labelled rows")
    return int(last) + 1


def random_forest(features: str = "features", label: str = "label", trees: int = 100,
                  max_depth: int = 4, seed: int = 10) -> RandomForestClassifier:
    """Gini forest with square-root feature sampling."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  maxDepth=max_depth, impurity="gini",
                                  featureSubsetStrategy="sqrt", seed=seed)


# --- pipelines and evaluation --------------------------------------------------------

def assemble_features(df: DataFrame, cols: Sequence[str], label: str,
                      output: str = "features") -> DataFrame:
    """Numeric columns into one ``array<double>`` feature column; the label
    may not be one of them."""
    if label in cols:
        raise ValueError(f"the label {label!r} cannot be a feature")
    return df.withColumn(output, F.array(*[F.col(f"`{c}`").cast("double") for c in cols]))


def scaled_pipeline(classifier: Estimator, features: str = "features",
                    transforms: Sequence[Estimator] | None = None) -> Pipeline:
    """Scaling stages fitted on the training rows, then the classifier.

    By default the only transform is the population standard scaler.
    """
    stages = list(transforms) if transforms is not None else [
        PopulationStandardScaler(inputCol=features, outputCol="_hl_scaled")]
    last = stages[-1].getOutputCol() if stages else features
    model = classifier.copy({classifier.getParam("featuresCol"): "_hl_vector"})
    return Pipeline(stages=[*stages, ArrayToVector(inputCol=last, outputCol="_hl_vector"), model])


def _standardised_logistic(pipeline: Pipeline) -> tuple[list, str, PenalizedLogisticRegression] | None:
    """The parts of a pipeline that standardises one column for a logistic
    regression: the steps before, which learn nothing, the column, and the
    classifier. None for any other pipeline."""
    *before, scaler, vector, classifier = [None] * 3 + pipeline.getStages()
    before = [stage for stage in before if stage is not None]
    if (isinstance(classifier, PenalizedLogisticRegression) and isinstance(vector, ArrayToVector)
            and isinstance(scaler, PopulationStandardScaler) and vector.getInputCol() == scaler.getOutputCol()
            and classifier.getFeaturesCol() == vector.getOutputCol()
            and all(isinstance(stage, Transformer) for stage in before)):
        return before, scaler.getInputCol(), classifier
    return None


def _cross_validate_logistic(data: DataFrame, before: list, features: str, classifier: PenalizedLogisticRegression,
                             label: str) -> list[tuple[int, int, float]]:
    """Scale and fit all folds side by side: each solver step of all models is
    one job."""
    for stage in before:
        data = stage.transform(data)
    with packed_rows(data, features, label) as blocks:
        moments = packed_moments(blocks)
        bases = standard_bases(moments)
        weights = classifier.fit_bases(blocks, moments, bases, class_number(data, label))
        return [(*key, score) for key, score in fold_accuracies(blocks, bases, weights).items()]


def cross_validate(df: DataFrame, make_pipeline: Callable[[], Pipeline], folds: DataFrame,
                   key: str, label: str = "label", parallelism: int = CV_PARALLELISM) -> DataFrame:
    """Refit the whole pipeline on each fold's complement and score the
    fold: one ``(repeat, fold, accuracy)`` row per fold. Logistic regressions on
    standardised features are fitted for all folds together, other pipelines
    ``parallelism`` at a time, each fit a set of distributed jobs."""
    from concurrent.futures import ThreadPoolExecutor

    spark: SparkSession = df.sparkSession
    data = df.join(folds, key).checkpoint(eager=True)

    def run(task: tuple[int, int]) -> tuple[int, int, float]:
        repeat, fold = task
        part = data.filter(F.col("repeat") == repeat)
        model = make_pipeline().fit(part.filter(F.col("fold") != fold))
        return repeat, fold, accuracy(model.transform(part.filter(F.col("fold") == fold)), label)

    logistic = _standardised_logistic(make_pipeline())
    if logistic:
        scores = _cross_validate_logistic(data, *logistic, label)
    else:
        plan = [(r["repeat"], r["fold"]) for r in
                folds.select("repeat", "fold").distinct().orderBy("repeat", "fold").collect()]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = list(pool.map(run, plan))
    schema = T.StructType([T.StructField("repeat", T.IntegerType()),
                           T.StructField("fold", T.IntegerType()),
                           T.StructField("accuracy", T.DoubleType())])
    return spark.createDataFrame(scores, schema)


def predict(model, df: DataFrame) -> DataFrame:
    """Score ``df`` with a fitted model or pipeline (adds ``prediction``)."""
    return model.transform(df)


EVALUATION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("holdout_accuracy", T.DoubleType()),
    T.StructField("cv_mean", T.DoubleType()), T.StructField("cv_std", T.DoubleType())])


def train_and_evaluate(name: str, train: DataFrame, test: DataFrame,
                       make_pipeline: Callable[[], Pipeline], folds: DataFrame | None,
                       key: str, label: str = "label", scores_path: str | None = None) -> tuple:
    """Fit on ``train``, score ``test``, and cross-validate on ``train``
    over ``folds``: ``(name, n_train, n_test, holdout_accuracy, cv_mean, cv_std)``
    with the population deviation of the fold accuracies. The accuracy of
    every fold is written to ``scores_path`` if given, a folder that must not exist."""
    model = make_pipeline().fit(train)
    holdout = accuracy(predict(model, test), label)
    mean = std = None
    if folds is not None:
        scores = cross_validate(train, make_pipeline, folds, key, label)
        if scores_path:
            scores.write.parquet(scores_path)
        mean, std = score_summary([r["accuracy"] for r in scores.collect()])
    return (name, train.count(), test.count(), holdout, mean, std)


def save_scores(scores: DataFrame, path: str, **more: float) -> None:
    """Write fold accuracies to a new folder: ``folds`` as given, and
    ``summary`` with their mean, population deviation and ``more`` figures."""
    scores.write.parquet(f"{path}/folds")
    mean, std = score_summary([r["accuracy"] for r in scores.select("accuracy").collect()])
    figures = {"fold_mean": mean, "fold_deviation": std} | more
    scores.sparkSession.createDataFrame(list(figures.items()), "figure string, value double").write.parquet(
        f"{path}/summary")


def compare_models(train: DataFrame, test: DataFrame,
                   candidates: dict[str, Callable[[], Pipeline]], folds: DataFrame,
                   key: str, label: str = "label") -> DataFrame:
    """``train_and_evaluate`` for each named pipeline on the same split and
    the same folds; one row per model."""
    spark: SparkSession = train.sparkSession
    rows = [train_and_evaluate(name, train, test, make, folds, key, label)
            for name, make in candidates.items()]
    return spark.createDataFrame(rows, EVALUATION_SCHEMA)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write a fitted pipeline. ``overwrite`` replaces an existing folder;
    pass it only for a folder this run owns."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
