"""Licence scans by canonical digest: case, punctuation, copyright lines and
equivalent spellings are normalised away, and the digest of an entire text is
joined to the digests of known licences. A document's lines are looked up as
texts of their own, so a notice inside a longer document is found too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.llm.licence_texts import KNOWN_LICENCES
from hoistline.llm.storage import once

# Spellings that licences treat as equal.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "favour": "favor",
    "authorisation": "authorization",
    "copyright owner": "copyright holder",
    "https": "http",
}


def _canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without copyright lines and blanks."""
    def canonical(line: Column) -> Column:
        out = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " ")
        for spelling, usual in EQUIVALENT.items():
            out = F.replace(out, F.lit(spelling), F.lit(usual))
        return F.trim(out)

    return F.filter(F.transform(F.split(text, "\n"), canonical),
                    lambda x: (x != "") & ~x.rlike(r"^(copyright|c|©)( c| ©)? (\d{4}|19yy|yyyy|year)\b|^all rights reserved$"))


def _digests(text: Column) -> Column:
    """The digest of the whole text first, then those of its lines."""
    return once(_canonical_lines(text), lambda lines: F.when(F.size(lines) > 0, F.concat(
        F.array(F.sha2(F.array_join(lines, " "), 256)), F.transform(lines, lambda x: F.sha2(x, 256)))))


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row (``digest``, ``licence``) for each known text; texts with equal
    digests keep the smallest identifier."""
    rows = spark.createDataFrame(known or KNOWN_LICENCES, "licence string, text string")
    return rows.groupBy(_digests(F.col("text"))[0].alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``text_licence`` (the licence that the entire text is, or NULL) and
    ``line_licences`` (sorted identifiers of all licences whose entire text is
    one of the lines; empty if none). Columns of these names are replaced.
    NULL, empty and unknown texts get NULL and an empty array."""
    known = known if known is not None else known_digests(documents.sparkSession)
    documents = documents.drop("text_licence", "line_licences", "_text_key")
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    found = (keyed.select("_text_key", F.posexplode(_digests(F.col("text"))).alias("line", "digest"))
             .join(known, "digest")
             .groupBy("_text_key").agg(
                 F.min(F.when(F.col("line") == 0, F.col("licence"))).alias("text_licence"),
                 F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("licence")))).alias("line_licences")))
    return (keyed.join(found, "_text_key", "left").drop("_text_key")
            .withColumn("line_licences", F.coalesce("line_licences", F.array().cast("array<string>"))))
