"""Model jobs: splits and folds of the device feature table, training and
evaluation of classifiers, embedding transforms and the order-text encoder.

The feature table is written once per job and read back, so iterative fits
start from a short lineage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoistline.operators import encoder, models, scaling, vectors
from hoistline.operators.features import assemble_counts, discover_spec
from hoistline.plans.inspections import device_labels, history_features_latest
from hoistline.session import run_dir
from hoistline.sources.tables import load_table

# Cross-validation layout: stratified folds, repeats and their seed.
CV_FOLDS = 5
CV_REPEATS = 3
CV_SEED = 1
# Seed of the shuffled train/test split.
SPLIT_SEED = 0
TEST_FRACTION = 0.25
# Components kept by the PCA transforms.
PCA_COMPONENTS = 7


# --- the device feature table -------------------------------------------------

def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``device_id, features array<double>, label double``, one row per device."""
    feats = history_features_latest(spark, data_dir)
    spec = discover_spec(feats, ["type_counts", "outcome_counts"], "label")
    return assemble_counts(feats, spec, "device_id")


def ordered_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last quarter of devices in key order is the test set."""
    feats = device_labels(spark, data_dir).select("device_id")
    return models.ordered_split(feats, [F.col("device_id").asc()], TEST_FRACTION).select(
        "device_id", "split")


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size shuffled split, a function of the seed and device key."""
    feats = device_labels(spark, data_dir).select("device_id")
    return models.random_split(feats, "device_id", SPLIT_SEED, TEST_FRACTION).select(
        "device_id", "split")


def stratified_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds, three times with different shuffles."""
    feats = device_labels(spark, data_dir).select("device_id", "label")
    return models.stratified_folds(feats, "device_id", "label", CV_FOLDS, CV_REPEATS, CV_SEED)


def _logistic_pipeline() -> Pipeline:
    return models.scaled_pipeline(models.PenalizedLogisticRegression(), "features")


def _split_ordered(feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = models.ordered_split(feats, [F.col("device_id").asc()], TEST_FRACTION)
    split = split.checkpoint(eager=True)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every fold of 3 repeats of stratified 5-fold
    cross-validation on the training devices, refitting scaling and model."""
    train, _ = _split_ordered(device_features(spark, data_dir))
    return models.cross_validate(train, _logistic_pipeline, _folds(train), "device_id", "label")


def _folds(train: DataFrame) -> DataFrame:
    return models.stratified_folds(train, "device_id", "label", CV_FOLDS, CV_REPEATS, CV_SEED) \
        .checkpoint(eager=True)


def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled L2 logistic regression on history counts: holdout accuracy on
    the last quarter of devices, mean and deviation of 15 cross-validation
    fold accuracies. The accuracies themselves are written to a folder
    ``logistic_folds`` of the working folder."""
    train, test = _split_ordered(device_features(spark, data_dir))
    row = models.train_and_evaluate("logistic_regression", train, test, _logistic_pipeline,
                                    _folds(train), "device_id",
                                    scores_path=run_dir(spark, "logistic_folds"))
    return spark.createDataFrame([row], models.EVALUATION_SCHEMA)


def _forest_pipeline() -> Pipeline:
    union = scaling.feature_union("features", "union", pca_k=PCA_COMPONENTS)
    return models.scaled_pipeline(models.random_forest("features"), "features", union)


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled split, four-way scaling union and a 100-tree depth-4 forest:
    holdout accuracy and weighted precision."""
    feats = device_features(spark, data_dir)
    split = models.random_split(feats, "device_id", SPLIT_SEED, TEST_FRACTION).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = _forest_pipeline().fit(train)
    metrics = models.classification_metrics(model.transform(test), "label", "prediction")
    return metrics.select(F.lit("random_forest").alias("model"),
                          F.lit(train.count()).cast("bigint").alias("n_train"),
                          F.col("rows").alias("n_test"),
                          "accuracy", "weighted_precision")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy and cross-validation mean and deviation for several
    named classifiers on one feature table."""
    train, test = _split_ordered(device_features(spark, data_dir))
    candidates = {
        "logistic_multinomial": _logistic_pipeline,
        "logistic_one_vs_rest": lambda: models.scaled_pipeline(models.PenalizedOneVsRest(), "features"),
        "random_forest": lambda: models.scaled_pipeline(models.random_forest("features"), "features"),
    }
    return models.compare_models(train, test, candidates, _folds(train), "device_id")


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and logistic regression, save them, load them back and
    score the test devices with the loaded model."""
    train, test = _split_ordered(device_features(spark, data_dir))
    fitted = _logistic_pipeline().fit(train)
    before = (fitted.transform(test).select("device_id", F.col("prediction").alias("_hl_before"))
              .checkpoint(eager=True))
    path = models.save_model(fitted, run_dir(spark, "logistic_model"), overwrite=True)
    loaded = models.load_model(path)
    after = loaded.transform(test).select("device_id", "prediction")
    return after.join(before, "device_id").select(
        "device_id", "prediction", (F.col("prediction") == F.col("_hl_before")).alias("same_as_fitted"))


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree depth-4 Gini forest (square-root feature sampling, seed 10)
    on all devices' history counts: the importance of each feature."""
    feats = history_features_latest(spark, data_dir)
    spec = discover_spec(feats, ["type_counts", "outcome_counts"], "label")
    rows = assemble_counts(feats, spec, "device_id").withColumn(
        "vector", array_to_vector("features"))
    model = models.random_forest("vector").fit(rows)
    imp = model.featureImportances.toArray()
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType()),
                           T.StructField("trees", T.IntegerType())])
    return spark.createDataFrame(
        [(i, n, float(imp[i]), model.getNumTrees) for i, n in enumerate(spec.names)], schema)


# --- embeddings ------------------------------------------------------------

def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_table(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull())
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label"))


def pooled_embeddings_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked mean of the embedding vectors of each label (mask 1)."""
    src = load_table(spark, data_dir, "embeddings").filter(F.col("label").isNotNull())
    return vectors.mean_pool(src, "label", "embedding", None, "pooled")


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred projection on the first seven principal components."""
    src = embeddings(spark, data_dir)
    model = scaling.CenteredPCA(inputCol="embedding", outputCol="components", k=PCA_COMPONENTS).fit(src)
    return model.transform(src).select("vec_id", "components")


def embedding_feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max, standard, robust and PCA transforms, each fitted on the same
    input, concatenated per row."""
    src = embeddings(spark, data_dir)
    model = Pipeline(stages=scaling.feature_union("embedding", "features",
                                                  pca_k=PCA_COMPONENTS)).fit(src)
    return model.transform(src).select("vec_id", "features")


def _label_index(src: DataFrame) -> tuple[DataFrame, list[int]]:
    labels = sorted(r["label"] for r in src.select("label").distinct().collect())
    index = F.array_position(F.lit(labels).cast("array<int>"), F.col("label")) - 1
    return src.withColumn("_hl_y", index.cast("double")), labels


def _fit_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    src = embeddings(spark, data_dir).filter(F.col("label").isNotNull())
    src = src.withColumn("vector", array_to_vector("embedding"))
    return _label_index(src)


_COEF_SCHEMA = T.StructType([T.StructField("label", T.IntegerType()),
                             T.StructField("coefficients", T.ArrayType(T.DoubleType())),
                             T.StructField("intercept", T.DoubleType())])


def logistic_multinomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 multinomial logistic regression (C = 1) of label on the embeddings."""
    rows, labels = _fit_rows(spark, data_dir)
    est = models.PenalizedLogisticRegression(featuresCol="vector", labelCol="_hl_y")
    fitted = est.fit(rows)
    coef = fitted.coefficientMatrix.toArray()
    icpt = fitted.interceptVector.toArray()
    icpt = icpt - icpt.mean()
    out = [(int(lab), [float(x) for x in coef[i]], float(icpt[i])) for i, lab in enumerate(labels)]
    return spark.createDataFrame(out, _COEF_SCHEMA)


def logistic_one_vs_rest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L2 binary logistic regression (C = 1) per label."""
    rows, labels = _fit_rows(spark, data_dir)
    est = models.PenalizedOneVsRest(featuresCol="vector", labelCol="_hl_y")
    fitted = est.fit(rows)
    out = []
    for i, lab in enumerate(labels):
        m = fitted.models[i]
        out.append((int(lab), [float(x) for x in m.coefficients.toArray()], float(m.intercept)))
    return spark.createDataFrame(out, _COEF_SCHEMA)


# --- order-text encoder -----------------------------------------------------------

# Size of the text embedding.
TEXT_DIM = 384


def _order_text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoistline.plans.orders import history_order_text

    texts = history_order_text(spark, data_dir)
    return models.ordered_split(texts, [F.col("device_id").asc()], TEST_FRACTION).checkpoint(eager=True)


def fit_encoder(spark: SparkSession, texts: DataFrame) -> encoder.TextEncoder:
    """An encoder of order text that saw only the training devices' texts,
    saved below the working folder."""
    return encoder.fit_text_encoder(texts.filter(F.col("split") == "train"), "order_text",
                                    run_dir(spark, "order_text_encoder"), TEXT_DIM)


def fit_order_text_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text encoder on the training devices' order text, save it,
    and return the vector of every word in these texts."""
    texts = _order_text_split(spark, data_dir)
    fitted = fit_encoder(spark, texts)
    words = texts.filter(F.col("split") == "train").select(
        F.explode(encoder.text_tokens("order_text")).alias("word")).distinct()
    return encoder.embed_text(fitted, words, "word", "vector")


def embed_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 384-value vector for the order text of every device with orders,
    from the encoder fitted on the training devices."""
    from hoistline.plans.orders import device_order_text

    fitted = fit_encoder(spark, _order_text_split(spark, data_dir))
    texts = device_order_text(spark, data_dir)
    return encoder.embed_text(fitted, texts, "order_text", "embedding").select("device_id", "embedding")


def order_text_embedding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device feature table with each device's order-text embedding."""
    texts = _order_text_split(spark, data_dir)
    embedded = encoder.embed_text(fit_encoder(spark, texts), texts, "order_text", "embedding")
    feats = device_features(spark, data_dir)
    return feats.join(embedded.select("device_id", "split", "embedding"), "device_id", "left")


def order_embedding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the text embedding spread over the columns
    'EMBEDDING - 0' to 'EMBEDDING - 383', the layout of a flat training file."""
    return vectors.expand_vector(order_text_embedding_features(spark, data_dir), "embedding",
                                 TEXT_DIM)
