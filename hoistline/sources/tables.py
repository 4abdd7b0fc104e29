"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The six tables that share the device key, in the order reports list them.
DEVICE_TABLES = (
    "licences",
    "installed_devices",
    "inspections",
    "compliance_orders",
    "alterations",
    "incidents",
)

# Small lookup tables of fixed size.
LOOKUP_TABLES = ("stop_words", "word_forms", "vocabulary")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; column pruning and filters push
    down to the Parquet scan because the plan stays declarative."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]
