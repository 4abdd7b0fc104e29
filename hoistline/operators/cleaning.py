"""Cleaning and encoding: fills, rare-category collapse, group imputation,
one-hot columns and first-appearance codes.

Rare values are joined, so their number does not matter. Only the names of
columns and feature positions reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.operators.ordering import rank_rows
from hoistline.operators.relational import q, salted_join


def fill_missing(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs with ``value`` in ``cols`` of a matching type; a text
    fill skips numeric columns."""
    return df.fillna(value, subset=list(cols) if cols else None)


def value_to_null(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Turn ``value`` into NULL in ``cols``, so counts see only the rest."""
    return df.withColumns({c: F.nullif(q(c), F.lit(value)) for c in cols})


def category_list(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of ``col``, which become columns."""
    return sorted(r["v"] for r in df.select(q(col).alias("v")).dropna().distinct().collect())


def _collapse(df: DataFrame, col: str, counts: DataFrame, threshold: Column, other: str) -> DataFrame:
    """Join the rare values, however many there are. Common values are spread
    by the salted join."""
    rare = counts.filter(F.col("_hl_n") < threshold).select(q(col), F.lit(True).alias("_hl_rare"))
    joined = salted_join(df, rare, col, "left")
    return joined.select(*[F.when(F.col("_hl_rare"), F.lit(other)).otherwise(q(c)).alias(c) if c == col else q(c)
                           for c in df.columns])


def collapse_rare(df: DataFrame, col: str, min_count: int, other: str = "Other") -> DataFrame:
    """Values held by fewer than ``min_count`` rows become ``other``; an
    existing ``other`` merges with them and NULL stays NULL. Counting is a
    partial aggregate, so a hot value costs one row per task."""
    counts = df.groupBy(q(col).alias(col)).agg(F.count("*").alias("_hl_n")).dropna(subset=[col])
    return _collapse(df, col, counts, F.lit(min_count), other)


def collapse_rare_fraction(df: DataFrame, col: str, min_fraction: float = 0.01,
                           other: str = "Other") -> DataFrame:
    """As ``collapse_rare`` with the threshold ``min_fraction`` of all rows,
    rows with a NULL value included."""
    counts = df.groupBy(q(col).alias(col)).agg(F.count("*").alias("_hl_n"))
    total = counts.agg(F.sum("_hl_n")).first()[0] or 0
    return _collapse(df, col, counts.dropna(subset=[col]), F.lit(total * min_fraction), other)


def impute_from_group(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the largest known value of the same key.

    The per-key maximum is a partial aggregate (a hot key costs one row per
    task) joined back by key with hot keys salted; rows with a NULL key keep
    their value.
    """
    best = (df.filter(q(key).isNotNull() & q(col).isNotNull())
            .groupBy(key).agg(F.max(col).alias("_hl_best")))
    joined = salted_join(df, best, key, "left")
    return joined.withColumn(out or col, F.coalesce(q(col), F.col("_hl_best"))).drop("_hl_best")


def safe_names(prefix: str, values: Sequence[str]) -> list[str]:
    """``<prefix>_<value>`` names; values equal but for case get ``~2``,
    ``~3`` suffixes because Spark resolves column names without case."""
    seen: dict[str, int] = {}
    names = []
    for v in values:
        name = f"{prefix}_{v}"
        k = name.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(name if seen[k] == 1 else f"{name}~{seen[k]}")
    return names


def one_hot(df: DataFrame, cols: Sequence[str], categories: dict[str, Sequence[str]] | None = None,
            keep_source: bool = False) -> DataFrame:
    """One 0/1 column ``<COL>_<value>`` per sorted category of each column;
    a NULL gives all zeros. Pass ``categories`` to score new data with the
    training columns."""
    categories = dict(categories or {})
    for c in cols:
        if c not in categories:
            categories[c] = category_list(df, c)
    out = [q(c) for c in df.columns if keep_source or c not in cols]
    for c in cols:
        names = safe_names(c, categories[c])
        out += [F.when(q(c) == F.lit(v), 1).otherwise(0).alias(n)
                for v, n in zip(categories[c], names)]
    return df.select(*out)


def first_appearance_codes(df: DataFrame, col: str, order_by: Sequence[str],
                           name: str = "code") -> DataFrame:
    """One row per distinct non-null value with its code: 0 for the value
    first seen in ``order_by`` (ascending, NULLs last), 1 for the next, ...

    Each value's first position is a partial aggregate (``min`` of a struct),
    so the fact table is scanned once and only one row per value and task
    is shuffled.
    """
    key = F.struct(*[x for c in order_by for x in (q(c).isNull(), q(c))])
    firsts = (df.filter(q(col).isNotNull()).groupBy(q(col).alias(col))
              .agg(F.min(key).alias("_hl_first")))
    ranked = rank_rows(firsts, [F.col("_hl_first")], "_hl_rank")
    return ranked.select(q(col), (F.col("_hl_rank") - 1).cast("bigint").alias(name))


def factorize(df: DataFrame, col: str, order_by: Sequence[str], name: str | None = None) -> DataFrame:
    """Replace ``col`` by codes in order of first appearance; NULL is -1."""
    codes = first_appearance_codes(df, col, order_by, "_hl_code")
    out = df.join(codes, on=col, how="left")
    return out.withColumn(name or col, F.coalesce(F.col("_hl_code"), F.lit(-1)).cast("bigint")).drop("_hl_code")
