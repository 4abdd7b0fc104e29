"""Counts, frequency tables and profiles.

Grouped operators drop NULL keys first, as a grouped report does. Every
aggregate here is decomposable, so Spark aggregates each task's rows before
the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoistline.functions.dates import month_name, year_month, year_month_label
from hoistline.functions.text import differs
from hoistline.operators.ordering import rank_rows
from hoistline.operators.relational import q
from hoistline.sources.files import normalize_name


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count("*").alias(name))


def group_counts(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Per group, the number of non-NULL values of every other column (not
    the group size when values are missing)."""
    ks = _keys(keys)
    others = [c for c in df.columns if c not in ks]
    return (df.dropna(subset=ks).groupBy(*[q(k) for k in ks])
            .agg(*[F.count(q(c)).alias(c) for c in others]))


def value_counts(df: DataFrame, col: str, count_name: str = "row_count",
                 rank_name: str | None = "rank") -> DataFrame:
    """Frequency of each non-NULL value, with its rank: most frequent first,
    ties by value ascending."""
    counts = (df.filter(q(col).isNotNull()).groupBy(q(col).alias(col))
              .agg(F.count("*").alias(count_name)))
    if rank_name is None:
        return counts
    ranked = rank_rows(counts, [F.col(count_name).desc(), q(col).asc()], rank_name)
    return ranked.withColumn(rank_name, F.col(rank_name).cast("int"))


def frequent_groups(df: DataFrame, keys: str | Sequence[str], more_than: int = 5,
                    count_name: str = "occurrences") -> DataFrame:
    """Groups with more than ``more_than`` rows (a strict HAVING)."""
    ks = _keys(keys)
    return (df.dropna(subset=ks).groupBy(*[q(k) for k in ks])
            .agg(F.count("*").alias(count_name)).filter(F.col(count_name) > more_than))


def key_uniqueness(df: DataFrame, col: str) -> DataFrame:
    """One row: rows, non-NULL keys, distinct keys, NULL rows and the verdict,
    counting a missing key as one more distinct value."""
    c = q(col)
    stats = df.agg(F.count("*").alias("row_count"), F.count(c).alias("non_null"),
                   F.count_distinct(c).alias("distinct_values"),
                   F.count_if(c.isNull()).alias("null_rows"))
    return stats.withColumn(
        "unique",
        (F.col("distinct_values") + F.when(F.col("null_rows") > 0, 1).otherwise(0))
        == F.col("non_null"))


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[q(c) for c in cols]).dropna().distinct()


def combination_count(df: DataFrame, cols: Sequence[str], count_name: str = "requests") -> DataFrame:
    """Each non-NULL combination of ``cols`` with its number of rows."""
    return (df.dropna(subset=list(cols)).groupBy(*[q(c) for c in cols])
            .agg(F.count("*").alias(count_name)))


def missing_percent(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"),
                  F.count_if(q(col).isNull()).alias("missing_rows")).withColumn(
        "missing_percent", F.try_divide(100.0 * F.col("missing_rows"), F.col("row_count")))


def mismatch_percent(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows, rows whose ``a`` and ``b`` differ (NULL counts as different), and
    their percentage."""
    return df.agg(F.count("*").alias("joined_rows"),
                  F.count_if(differs(q(a), q(b))).alias("mismatched_rows")).withColumn(
        "mismatch_percent", F.try_divide(100.0 * F.col("mismatched_rows"), F.col("joined_rows")))


def avg_rows_per_key(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """Rows divided by distinct keys; with ``count_col``, only rows where it
    is set count in a second ratio."""
    aggs = [F.count("*").alias("joined_rows"), F.count_distinct(q(key)).alias("devices")]
    if count_col:
        aggs.append(F.count(q(count_col)).alias("_hl_events"))
    out = df.agg(*aggs).withColumn(
        "avg_rows_per_device", F.try_divide(F.col("joined_rows").cast("double"), F.col("devices")))
    if count_col:
        out = out.withColumn("avg_inspections_per_device",
                             F.try_divide(F.col("_hl_events").cast("double"), F.col("devices"))
                             ).drop("_hl_events")
    return out


def first_per_group(df: DataFrame, key: str, order_by: Sequence[str],
                    cols: Sequence[str] | None = None) -> DataFrame:
    """Per key, the first non-NULL value of each column in ``order_by``
    (ascending, NULLs last), each column on its own, so values may come from
    different rows."""
    order = F.struct(*[x for c in order_by for x in (q(c).isNull(), q(c))])
    targets = cols or [c for c in df.columns if c != key]
    return (df.filter(q(key).isNotNull()).groupBy(q(key).alias(key))
            .agg(*[F.min_by(q(c), F.when(q(c).isNotNull(), order)).alias(c) for c in targets]))


def category_counts(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Per key, a map from each non-NULL value of ``col`` to its row count.
    A map holds one entry per distinct value, never one per row."""
    pairs = (df.filter(q(key).isNotNull() & q(col).isNotNull())
             .groupBy(q(key).alias(key), q(col).alias("_hl_v")).agg(F.count("*").alias("_hl_n")))
    return pairs.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_hl_v", "_hl_n"))).alias(name or f"{col}_counts"))


def category_count_columns(df: DataFrame, key: str, col: str, categories: Sequence[str],
                           names: Sequence[str] | None = None) -> DataFrame:
    """Per key, one count column per listed category; absent is 0."""
    names = names or [f"{col}_{v}" for v in categories]
    return (df.filter(q(key).isNotNull()).groupBy(q(key).alias(key))
            .agg(*[F.count_if(q(col) == F.lit(v)).alias(n) for v, n in zip(categories, names)]))


def month_histogram(df: DataFrame, date_col: str, count_name: str = "expiries") -> DataFrame:
    """Rows per calendar month over all years, January to December; empty
    months give 0."""
    spark: SparkSession = df.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month_number"))
    counts = (df.filter(q(date_col).isNotNull())
              .groupBy(F.month(q(date_col)).alias("month_number"))
              .agg(F.count("*").alias(count_name)))
    return (months.join(F.broadcast(counts), "month_number", "left")
            .select("month_number",
                    month_name(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1))).alias("month_name"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def year_month_report(df: DataFrame, date_col: str, more_than: int = 5,
                      scope_col: str | None = None) -> DataFrame:
    """Rows per calendar month of each year, keeping months with more than
    ``more_than`` rows, with 'yyyy-MM' and 'January 2015' labels."""
    month = F.trunc(q(date_col), "month")
    keys = ([q(scope_col)] if scope_col else []) + [month.alias("_hl_month")]
    counts = (df.filter(q(date_col).isNotNull()).groupBy(*keys)
              .agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > more_than))
    return counts.select(
        *([q(scope_col)] if scope_col else []),
        year_month("_hl_month").alias("year_month"),
        year_month_label("_hl_month").alias("label"),
        F.year("_hl_month").alias("year"), F.month("_hl_month").alias("month"),
        "occurrences")


def score_summary(df: DataFrame, col: str) -> DataFrame:
    """Count, mean and population standard deviation of the non-NULL values."""
    return df.agg(F.count(q(col)).alias("scored"), F.avg(q(col)).alias("mean"),
                  F.stddev_pop(q(col)).alias("std"))


def concat_group_text(df: DataFrame, key: str, text: Column, order_by: Sequence[Column],
                      name: str = "text", sep: str = " ", count_name: str | None = None) -> DataFrame:
    """Per key, its texts joined by ``sep`` in ``order_by`` order.

    The per-key lists are built by a partial aggregate and sorted once per
    key; the output row necessarily holds all of a key's text.
    """
    entry = F.struct(*[o.alias(f"_hl_o{i}") for i, o in enumerate(order_by)], text.alias("_hl_t"))
    aggs = [F.array_sort(F.collect_list(entry)).alias("_hl_items")]
    if count_name:
        aggs.append(F.count("*").alias(count_name))
    grouped = df.filter(q(key).isNotNull()).groupBy(q(key).alias(key)).agg(*aggs)
    joined = F.array_join(F.transform("_hl_items", lambda e: e["_hl_t"]), sep)
    return grouped.withColumn(name, joined).drop("_hl_items")


def common_columns(spark: SparkSession, dfs: Sequence[DataFrame],
                   name: str = "column_name", rank_name: str = "rank") -> DataFrame:
    """Normalised column names present in every table, ascending, ranked
    from 1. Only the schemas are read."""
    shared = set.intersection(*[{normalize_name(c) for c in d.columns} for d in dfs])
    rows = [(n, i + 1) for i, n in enumerate(sorted(shared))]
    schema = T.StructType([T.StructField(name, T.StringType()),
                           T.StructField(rank_name, T.IntegerType())])
    return spark.createDataFrame(rows, schema)
