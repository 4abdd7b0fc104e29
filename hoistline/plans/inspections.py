"""Jobs over the inspection history: rare-category collapse, dummies,
outcome codes, anchor split, per-device history features and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.operators import cleaning, profiling, relational, windows
from hoistline.operators.features import (
    assemble_counts,
    collapse_outcomes,
    discover_spec,
    history_features,
    history_labels,
)
from hoistline.operators.ordering import asc_last, head
from hoistline.session import run_dir
from hoistline.sources.tables import load_table

INSPECTION_COLUMNS = ["inspection_id", "device_id", "inspection_date", "inspection_type",
                      "inspection_outcome"]
# Outcomes on fewer rows than this become 'Other' before features are built.
RARE_OUTCOME_ROWS = 500
# Inspection types on fewer rows than this become 'Other'.
RARE_TYPE_ROWS = 250


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inspections").select(*INSPECTION_COLUMNS)


def _write_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the working folder and read it back,
    which also cuts the lineage of later steps."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def collapse_rare_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes seen on fewer than 500 rows become 'Other'; the collapsed
    inspection table is written."""
    collapsed = collapse_outcomes(inspections(spark, data_dir), "inspection_outcome",
                                  RARE_OUTCOME_ROWS)
    return _write_parquet(collapsed, "inspections_collapsed")


def collapse_rare_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection types seen on fewer than 250 rows become 'Other'."""
    return cleaning.collapse_rare(inspections(spark, data_dir), "inspection_type", RARE_TYPE_ROWS)


def collapse_rare_outcomes_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes held by less than 1% of all rows (NULL outcomes counted in
    the total) become 'Other'."""
    return cleaning.collapse_rare_fraction(inspections(spark, data_dir), "inspection_outcome", 0.01)


def inspection_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per inspection type and per collapsed outcome, with the
    device and inspection keys."""
    collapsed = collapse_outcomes(inspections(spark, data_dir), "inspection_outcome",
                                  RARE_OUTCOME_ROWS)
    return cleaning.one_hot(collapsed.select("inspection_id", "device_id", "inspection_type",
                                             "inspection_outcome"),
                            ["inspection_type", "inspection_outcome"])


def outcome_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome codes in order of first appearance in time (date, then id)."""
    return cleaning.first_appearance_codes(inspections(spark, data_dir), "inspection_outcome",
                                           ["inspection_date", "inspection_id"])


def inspection_anchor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest inspection is its anchor; other rows are history."""
    split = windows.split_history(inspections(spark, data_dir), "device_id", "inspection_date",
                                  "inspection_id", anchor="latest")
    return split.select("inspection_id", "device_id", "inspection_date", "role")


def first_inspection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the first non-missing value of each column in date order."""
    firsts = profiling.first_per_group(
        inspections(spark, data_dir), "device_id", ["inspection_date", "inspection_id"],
        ["inspection_id", "inspection_date", "inspection_type", "inspection_outcome"])
    return firsts.select(*INSPECTION_COLUMNS)


def inspection_outcome_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome frequency table, most frequent first."""
    return profiling.value_counts(inspections(spark, data_dir), "inspection_outcome")


def inspection_outcome_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per calendar month and outcome, to follow outcomes over time."""
    # The date's text, not a formatted timestamp, so the session's zone has no effect.
    month = F.substring(F.col("inspection_date").cast("string"), 1, 7)
    return (inspections(spark, data_dir)
            .filter(F.col("inspection_date").isNotNull() & F.col("inspection_outcome").isNotNull())
            .groupBy(month.alias("year_month"), "inspection_outcome").agg(F.count("*").alias("row_count")))


def inspections_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inspection row with whether any compliance order refers to it."""
    orders = load_table(spark, data_dir, "compliance_orders")
    flagged = relational.membership_flag(
        inspections(spark, data_dir).select("inspection_id", "device_id"), orders,
        "inspection_id", "has_order")
    return flagged.select("inspection_id", "device_id", "has_order")


def inspections_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows that no compliance order refers to."""
    orders = load_table(spark, data_dir, "compliance_orders")
    return relational.anti_join(inspections(spark, data_dir), orders, "inspection_id") \
        .select(*INSPECTION_COLUMNS)


def earliest_inspections_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five inspections by date (undated last), then id."""
    top = head(inspections(spark, data_dir),
               [asc_last("inspection_date"), asc_last("inspection_id")], 5, "position")
    return top.select(F.col("position").cast("int"), *INSPECTION_COLUMNS)


def history_tables(spark: SparkSession, data_dir: str, anchor: str) -> tuple[DataFrame, DataFrame]:
    """The inspections with rare outcomes collapsed, and the per-device feature
    table built from them; both are written."""
    collapsed = collapse_rare_outcomes(spark, data_dir)
    feats = history_features(collapsed, "device_id", "inspection_date", "inspection_id",
                             "inspection_type", "inspection_outcome", anchor)
    return collapsed, _write_parquet(feats, f"history_features_{anchor}")


def history_features_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: history counts of types and outcomes, labelled by the
    outcome of its latest inspection. Writes the collapsed inspections and
    the feature table."""
    return history_tables(spark, data_dir, "latest")[1]


def device_labels(spark: SparkSession, data_dir: str, anchor: str = "latest") -> DataFrame:
    """The devices of the feature table with their label, without building
    the count maps: ``device_id, history_size, label_outcome, label``."""
    collapsed = collapse_outcomes(inspections(spark, data_dir), "inspection_outcome",
                                  RARE_OUTCOME_ROWS)
    return history_labels(collapsed, "device_id", "inspection_date", "inspection_id",
                          "inspection_outcome", anchor)


def history_features_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``history_features_latest`` with the earliest inspection held out."""
    return history_tables(spark, data_dir, "earliest")[1]


def history_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features in a fixed order (types, then outcomes, each sorted)
    with a numeric label."""
    feats = history_features_latest(spark, data_dir)
    spec = discover_spec(feats, ["type_counts", "outcome_counts"], "label")
    return assemble_counts(feats, spec, "device_id")


def predicted_majority(outcome_counts: str) -> F.Column:
    """The key with the highest count, ties by the smallest key."""
    ranked = F.array_sort(F.transform(F.map_entries(F.col(outcome_counts)),
                                      lambda e: F.struct((-e["value"]).alias("neg"),
                                                         e["key"].alias("key"))))
    return ranked[0]["key"]


def majority_outcome_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision of predicting each device's
    label outcome as its most frequent past outcome."""
    from hoistline.operators.models import classification_metrics

    feats = history_features_latest(spark, data_dir)
    scored = (feats.filter(F.size("outcome_counts") > 0)
              .select(F.col("label_outcome").alias("truth"),
                      predicted_majority("outcome_counts").alias("prediction")))
    return classification_metrics(scored, "truth", "prediction").select(
        F.col("rows").alias("devices"), "accuracy", "weighted_precision")
