"""Jobs over incident narratives: cleaning, the word-cloud term tables,
collocations and token-id encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.operators import text
from hoistline.operators.asof import merge_asof
from hoistline.sources.tables import load_table

# Collocations must score above this log-likelihood ratio.
COLLOCATION_THRESHOLD = 30.0
# Terms kept in a word-cloud table.
TOP_TERMS = 200
# Length of an encoded token sequence, [CLS] and [SEP] included.
MAX_TOKENS = 128


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "incidents")


def narrative_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased narratives with every 'ELEVATOR' removed."""
    return incidents(spark, data_dir).select(
        "incident_id", text.clean_narrative(F.col("narrative")).alias("cleaned"))


def incident_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 narrative terms with weights relative to the most frequent."""
    return text.term_frequencies(incidents(spark, data_dir), "narrative",
                                 load_table(spark, data_dir, "stop_words"), TOP_TERMS)


def incident_lemma_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 dictionary forms of narrative words."""
    return text.lemma_frequencies(incidents(spark, data_dir), "narrative",
                                  load_table(spark, data_dir, "stop_words"),
                                  load_table(spark, data_dir, "word_forms"), TOP_TERMS)


def incident_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent narrative word pairs scoring above 30 on the log-likelihood ratio."""
    return text.collocations(incidents(spark, data_dir), "narrative",
                             load_table(spark, data_dir, "stop_words"), COLLOCATION_THRESHOLD)


def narrative_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each narrative as 128 vocabulary token ids with an attention mask."""
    return text.encode_tokens(incidents(spark, data_dir), "incident_id", "narrative",
                              load_table(spark, data_dir, "vocabulary"), MAX_TOKENS)


def incident_prior_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """What inspectors had found: for each incident, its device's last
    inspection strictly before it; of several at that time, the one with the
    greatest number."""
    visits = load_table(spark, data_dir, "inspections").select(
        "inspection_id", "device_id", "inspection_date", "inspection_type", "inspection_outcome")
    found = merge_asof(
        load_table(spark, data_dir, "incidents").select("incident_id", "device_id", "occurred_at"), visits, "device_id",
        [F.col("occurred_at"), F.lit(None).cast("bigint")], [F.col("inspection_date"), F.col("inspection_id")],
        ["inspection_id", "inspection_date", "inspection_type", "inspection_outcome"], name="prior")
    return found.select("incident_id", "device_id", "occurred_at", "prior.*")
