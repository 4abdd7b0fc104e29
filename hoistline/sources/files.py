"""CSV and JSON readers and writers, header normalisation and the ingest job.

Raw files arrive with headers that differ in case and spacing. Every read
normalises them the same way (upper case, spaces removed), and a collision
between two normalised names is an error rather than a silent rename.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing, besides the empty field.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

_CSV_READ = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # An empty field is missing, a quoted empty text is not.
    "nullValue": "\u0000",
}

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def normalize_name(name: str) -> str:
    """Upper case with every space removed; underscores and punctuation stay."""
    return name.upper().replace(" ", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; raise on a collision."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def _raw_header(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    """The header fields exactly as written, before Spark de-duplicates them."""
    first = (spark.read.option("header", "false").option("escape", '"')
             .option("multiLine", str(multi_line).lower())
             .option("ignoreLeadingWhiteSpace", "false")
             .option("ignoreTrailingWhiteSpace", "false")
             .csv(path).limit(1).collect())
    if not first:
        return []
    return ["" if v is None else v for v in first[0]]


def _null_tokens(c: Column, tokens: Iterable[str]) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to bigint or double when that loses nothing: every
    non-null value is a number written just as the type writes it. A column
    that holds 007, 1.50, +5, 1e3 or a padded number stays text.

    One aggregate pass decides all columns at once.
    """
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        for name, dtype in (("long", "bigint"), ("double", "double")):
            checks.append(F.bool_and(col.eqNullSafe(col.try_cast(dtype).cast("string"))).alias(f"{c}\u0000{name}"))
        checks.append(F.count(col).alias(f"{c}\u0000n"))
    row = df.agg(*checks).first()
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if row[f"{c}\u0000n"] and row[f"{c}\u0000long"]:
            out.append(col.cast("bigint").alias(c))
        elif row[f"{c}\u0000n"] and row[f"{c}\u0000double"]:
            out.append(col.cast("double").alias(c))
        else:
            out.append(col)
    return df.select(*out)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: Iterable[str] = NULL_TOKENS, multi_line: bool = True,
             normalize: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header row.

    An empty field is NULL. Fields are read as text first so that the
    missing-value tokens (by default with the quoted empty text among them) can
    be mapped to NULL before types are decided; a given ``schema`` fixes the
    types, otherwise they are inferred. White space and quoting are kept.
    Multi-line files cannot be split, so large inputs should arrive as many
    files or with ``multi_line=False``.
    """
    raw = (spark.read.options(**{**_CSV_READ, "multiLine": str(multi_line).lower()})
           .option("inferSchema", "false").csv(path))
    header = _raw_header(spark, path, multi_line)
    names = header if len(header) == len(raw.columns) else raw.columns
    # Work on positional names: raw headers may differ only in case, which
    # Spark would find ambiguous before the collision check can report it.
    pos = [f"_hl_c{i}" for i in range(len(names))]
    cleaned = raw.toDF(*pos).select(*[_null_tokens(F.col(p), null_tokens).alias(p) for p in pos])
    if schema is None:
        typed = infer_types(cleaned).toDF(*names)
    else:
        if len(schema.fields) != len(pos):
            raise ValueError("schema and file have a different number of columns")
        typed = cleaned.select(*[F.col(p).cast(f.dataType).alias(f.name)
                                 for p, f in zip(pos, schema.fields)])
    return normalize_columns(typed) if normalize else typed


def read_json(spark: SparkSession, path: str, orient: str = "records",
              schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read JSON records.

    ``orient='records'``: an array of objects per document (``multi_line``) or
    JSON Lines. ``orient='columns'``: one ``{column: {row: value}}`` document,
    turned into rows keyed by the row label. A whole document is read by one
    task, so large inputs should arrive as JSON Lines or as many documents.
    """
    if orient == "records":
        reader = spark.read.option("multiLine", str(multi_line).lower())
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    if orient == "columns":
        doc = spark.read.option("wholetext", "true").text(path)
        cols = doc.select(F.explode(F.from_json(
            "value", "map<string, map<string, string>>")).alias("column", "cells"))
        cells = cols.select("column", F.explode("cells").alias("row", "value"))
        wide = cells.groupBy("row").pivot("column").agg(F.first("value"))
        return wide if schema is None else wide.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unknown JSON orientation {orient!r}")


def read_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Choose the reader from the file suffix: ``.csv`` or ``.json``."""
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return read_csv(spark, path, **options)
    if lowered.endswith(".json"):
        return read_json(spark, path, **options)
    raise ValueError(f"cannot ingest {path!r}: the suffix must be .csv or .json")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header and no row-index column.

    White space is never trimmed, and text with quotes, separators or line
    breaks is quoted, so values read back unchanged; an empty text is quoted
    and a NULL leaves its field empty. Each task writes its own part file; nothing passes through one
    task. ``mode='overwrite'`` replaces an existing folder.
    """
    df.write.mode(mode).options(**_CSV_WRITE).csv(path)
    return path


def ingest(spark: SparkSession, src: str, dst: str, mode: str = "errorifexists",
           **read_options) -> str:
    """Read a raw CSV or JSON file, normalise its headers, write CSV to ``dst``.

    ``mode='overwrite'`` replaces ``dst``; the default refuses to touch an
    existing folder.
    """
    df = read_table(spark, src, **read_options)
    return write_csv(normalize_columns(df), dst, mode=mode)
