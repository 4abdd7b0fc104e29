"""Jobs over licences: expiry parsing and reports, location codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.functions.dates import is_blank, parse_short_date
from hoistline.functions.text import slice_text
from hoistline.operators import profiling, relational
from hoistline.plans.registry import ACTIVE_LICENCE, licences
from hoistline.session import run_dir

# The placeholder written where a licence has no expiry date.
EXPIRY_PLACEHOLDER = "0"


def expiry_status(text: F.Column, parsed: F.Column) -> F.Column:
    return (F.when(parsed.isNotNull(), "valid")
            .when(text == F.lit(EXPIRY_PLACEHOLDER), "placeholder")
            .when(text.isNull() | is_blank(text), "missing")
            .otherwise("invalid"))


def licence_expiry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each licence expiry ('d-MMM-yy'); placeholders, blanks and
    impossible dates are marked and written to a quarantine table."""
    parsed = licences(spark, data_dir).select(
        "device_id", "licence_expiry", parse_short_date("licence_expiry").alias("expiry_date"))
    out = parsed.withColumn("status", expiry_status(F.col("licence_expiry"), F.col("expiry_date")))
    root = run_dir(spark, "licence_expiry")
    out.write.parquet(f"{root}/all")
    result = spark.read.parquet(f"{root}/all")
    result.filter(F.col("status") != "valid").write.parquet(f"{root}/quarantine")
    return result


def active_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    active = relational.filter_equals(licences(spark, data_dir), "licence_status", ACTIVE_LICENCE)
    return active.select(parse_short_date("licence_expiry").alias("expiry_date"))


def licence_expiry_month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active licences expiring in each calendar month, all years together."""
    return profiling.month_histogram(active_expiry_dates(spark, data_dir), "expiry_date", "expiries")


def licence_expiry_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiries per month of each year with more than five, for active and
    for all licences, from one scan of the table."""
    src = licences(spark, data_dir)
    scopes = F.when(F.col("licence_status") == F.lit(ACTIVE_LICENCE), F.array(F.lit("active"), F.lit("all"))) \
        .otherwise(F.array(F.lit("all")))
    dated = src.select(F.explode(scopes).alias("scope"),
                       parse_short_date("licence_expiry").alias("expiry_date"))
    report = profiling.year_month_report(dated, "expiry_date", 5, scope_col="scope")
    return report.select("scope", "year_month", "label", "year", "month", "occurrences")


def location_province_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and country codes cut from the end of each location."""
    return licences(spark, data_dir).select(
        "device_id", slice_text("location", -5, -3).alias("province"),
        slice_text("location", -2).alias("country"))


def licences_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences per province code (as cut, untrimmed)."""
    provinces = licences(spark, data_dir).filter(F.col("location").isNotNull()) \
        .select(slice_text("location", -5, -3).alias("province"))
    return provinces.groupBy("province").agg(F.count("*").alias("licences"))


def licence_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per licence status, non-missing values of every other column."""
    return profiling.group_counts(licences(spark, data_dir), "licence_status")
