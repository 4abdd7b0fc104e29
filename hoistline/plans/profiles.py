"""Profiles of the whole data set: row counts, key checks, shared columns
and category counts."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.operators import profiling
from hoistline.plans.registry import installed
from hoistline.sources.tables import DEVICE_TABLES, LOOKUP_TABLES, load_table


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per device from all six device tables.

    Each table is reduced to one row per device before they meet, so rows of
    one table never multiply those of another and a device with many events
    costs one row per task."""
    def rows(table: str) -> DataFrame:
        return load_table(spark, data_dir, table).filter(F.col("device_id").isNotNull())

    def events(table: str, event_id: str) -> DataFrame:
        return (rows(table).select("device_id", event_id).distinct()
                .groupBy("device_id").agg(F.count(event_id).alias(table)))

    latest = F.max(F.struct("inspection_date", "inspection_id", "inspection_outcome")).alias("latest")
    parts = [
        rows("licences").groupBy("device_id").agg(F.max("licence_status").alias("licence_status"))
        .withColumn("licensed", F.lit(True)),
        rows("installed_devices").select("device_id").distinct().withColumn("installed", F.lit(True)),
        events("inspections", "inspection_id"),
        rows("inspections").groupBy("device_id").agg(latest),
        events("compliance_orders", "order_id"),
        rows("compliance_orders").groupBy("device_id").agg(F.max("risk_score").alias("highest_risk_score")),
        events("alterations", "request_id"),
        events("incidents", "incident_id"),
    ]
    merged = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merged = merged.groupBy("device_id").agg(
        *[F.max(c).alias(c) for c in merged.columns if c != "device_id"])

    def held(name: str) -> Column:
        return F.coalesce(name, F.lit(False)).alias(name)

    def count(name: str, alias: str | None = None) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(alias or name)

    return merged.select(
        "device_id", held("licensed"), "licence_status", held("installed"), count("inspections"),
        F.col("latest.inspection_date").alias("last_inspection_date"),
        F.col("latest.inspection_outcome").alias("last_outcome"),
        count("compliance_orders", "orders"), "highest_risk_score", count("alterations"), count("incidents"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every device and lookup table."""
    counts = [load_table(spark, data_dir, t).agg(F.count("*").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count")
              for t in DEVICE_TABLES + LOOKUP_TABLES]
    return functools.reduce(DataFrame.unionByName, counts)


def device_key_uniqueness(spark: SparkSession, data_dir: str, key: str = "device_id") -> DataFrame:
    """For each device table, whether its device key is unique, a missing
    key counting as one value."""
    checks = [profiling.key_uniqueness(load_table(spark, data_dir, t).select(key), key)
              .select(F.lit(t).alias("table_name"), "row_count", "non_null", "distinct_values",
                      "null_rows", "unique")
              for t in DEVICE_TABLES]
    return functools.reduce(DataFrame.unionByName, checks)


def shared_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised column names shared by all six device tables."""
    return profiling.common_columns(spark, [load_table(spark, data_dir, t) for t in DEVICE_TABLES])


def installed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type, non-missing values of every other installed column."""
    counts = profiling.group_counts(installed(spark, data_dir), "device_type")
    return counts.select("device_type", "device_id", "location_of_device", "device_status",
                         "owner_address")


def alteration_type_status_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (alteration type, request status) pair with its request count."""
    return profiling.combination_count(load_table(spark, data_dir, "alterations"),
                                       ["alteration_type", "request_status"], "requests")
