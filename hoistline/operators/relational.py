"""Projections, filters and equi-joins on named keys.

Null rules are kept in one place: by default a NULL key matches nothing;
``match_nulls=True`` makes NULL keys match each other, as a pandas merge does.
Clashing non-key columns get ``_x`` and ``_y`` suffixes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.functions.text import differs, first_token


def q(name: str) -> Column:
    """A column by exact name; names may hold spaces, dots or hyphens."""
    return F.col(f"`{name}`")


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


# --- projections and filters -------------------------------------------------

def project(df: DataFrame, cols: Sequence[str] | None = None,
            derived: Mapping[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select ``cols`` (all when None), add ``derived`` columns, drop ``drop``."""
    out = df.select(*[q(c) for c in cols]) if cols is not None else df
    if derived:
        out = out.withColumns(dict(derived))
    return out.drop(*drop) if drop else out


def select_matching(df: DataFrame, patterns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Columns whose name contains each pattern, pattern by pattern, then ``keep``."""
    chosen: list[str] = []
    for p in patterns:
        chosen += [c for c in df.columns if re.search(p, c) and c not in chosen]
    chosen += [k for k in keep if k not in chosen]
    return df.select(*[q(c) for c in chosen])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case and spacing count)."""
    return df.filter(q(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.filter(q(col).isin(list(values)))


def drop_sentinel(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Drop rows holding a placeholder value; missing values stay."""
    dtype = df.schema[col].dataType.simpleString()
    return df.filter(~q(col).eqNullSafe(F.lit(sentinel).cast(dtype)))


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    """Rows where ``col`` is missing (NULL, or NaN for floats), or the others."""
    c = q(col)
    dtype = df.schema[col].dataType.simpleString()
    is_missing = c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()
    return df.filter(is_missing if missing else ~is_missing)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def column_mismatch(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` differ; a NULL on either side counts as different."""
    return df.filter(differs(q(a), q(b)))


# --- joins ---------------------------------------------------------------------

def _suffix_clashes(left: DataFrame, right: DataFrame, keys: list[str]):
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if not clash:
        return left, right
    left = left.select(*[q(c).alias(f"{c}_x") if c in clash else q(c) for c in left.columns])
    right = right.select(*[q(c).alias(f"{c}_y") if c in clash else q(c) for c in right.columns])
    return left, right


def merge(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
          match_nulls: bool = False) -> DataFrame:
    """Equi-join on named keys with one key column in the output (taken from
    whichever side is present in an outer join)."""
    keys = _keys(on)
    left, right = _suffix_clashes(left, right, keys)
    if not match_nulls:
        return left.join(right, on=keys, how=how)
    lk = left.select(*[q(c).alias(f"_hl_l_{c}") if c in keys else q(c) for c in left.columns])
    rk = right.select(*[q(c).alias(f"_hl_r_{c}") if c in keys else q(c) for c in right.columns])
    cond = functools.reduce(lambda x, y: x & y,
                            [F.col(f"_hl_l_{k}").eqNullSafe(F.col(f"_hl_r_{k}")) for k in keys])
    joined = lk.join(rk, cond, how)
    key_cols = [F.coalesce(F.col(f"_hl_l_{k}"), F.col(f"_hl_r_{k}")).alias(k) for k in keys]
    rest = [q(c) for c in joined.columns if not c.startswith("_hl_")]
    return joined.select(*key_cols, *rest)


def merge_inner(left: DataFrame, right: DataFrame, on, match_nulls: bool = False) -> DataFrame:
    return merge(left, right, on, "inner", match_nulls)


def merge_left(left: DataFrame, right: DataFrame, on, match_nulls: bool = False,
               skewed_right: bool = False) -> DataFrame:
    """Left join. With ``skewed_right`` it is written as a salted inner
    join plus the unmatched left rows, so hot keys of the right side are
    spread over many tasks (a left join cannot replicate its left side)."""
    if not skewed_right or match_nulls:
        return merge(left, right, on, "left", match_nulls)
    keys = _keys(on)
    left, right = _suffix_clashes(left, right, keys)
    matched = salted_join(right, left, keys, "inner").select(*left.columns, *[
        c for c in right.columns if c not in keys])
    right_keys = right.select(*[q(k) for k in keys]).dropna().distinct()
    unmatched = left.join(right_keys, on=keys, how="left_anti")
    for f in right.schema.fields:
        if f.name not in keys:
            unmatched = unmatched.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(unmatched.select(*[q(c) for c in matched.columns]))


def merge_outer(left: DataFrame, right: DataFrame, on, match_nulls: bool = False) -> DataFrame:
    return merge(left, right, on, "full", match_nulls)


def merge_outer_skewed(small: DataFrame, big: DataFrame, on: str) -> DataFrame:
    """Full outer join of a table with few rows per key and a large table
    that may hold hot keys, with one key column.

    Written as a salted inner join, the rows of ``small`` without a partner,
    and a salted anti join for the rows of ``big`` without one (NULL keys
    included), so it returns the rows of the plain full outer join while no
    task receives a hot key's rows alone.
    """
    small, big = _suffix_clashes(small, big, [on])
    hot = hot_keys(big, on)
    small_cols = [c for c in small.columns if c != on]
    big_cols = [c for c in big.columns if c != on]
    matched = salted_join(big, small, on, "inner", hot=hot).select(on, *small_cols, *big_cols)
    small_only = small.join(big.select(on).dropna().distinct(), on, "left_anti")
    big_only = salted_join(big, small.select(on).dropna().distinct(), on, "left_anti", hot=hot)

    def pad(df: DataFrame, missing: DataFrame) -> DataFrame:
        for f in missing.schema.fields:
            if f.name != on:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        return df.select(on, *small_cols, *big_cols)

    return matched.unionByName(pad(small_only, big)).unionByName(pad(big_only, small))


def merge_all(dfs: Sequence[DataFrame], on, how: str = "inner") -> DataFrame:
    """Join several tables in turn on the same key."""
    return functools.reduce(lambda a, b: merge(a, b, on, how), dfs)


def membership_flag(df: DataFrame, other: DataFrame, on: str, name: str = "is_member",
                    other_on: str | None = None) -> DataFrame:
    """Add a boolean: does ``other`` hold this row's key? Rows are never
    multiplied: ``other``'s keys are made distinct (a partial aggregate) first."""
    keys = (other.select(q(other_on or on).alias(on)).dropna().distinct()
            .withColumn("_hl_hit", F.lit(True)))
    return (df.join(keys, on=on, how="left")
            .withColumn(name, F.coalesce(F.col("_hl_hit"), F.lit(False)))
            .drop("_hl_hit"))


def anti_join(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Rows whose key ``other`` does not hold; NULL keys of ``other`` match
    nothing, unlike ``NOT IN`` which returns nothing once the list holds NULL."""
    keys = other.select(q(other_on or on).alias(on)).dropna()
    return df.join(keys, on=on, how="left_anti")


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(other.select(*[q(k) for k in _keys(on)]), on=_keys(on), how="left_semi")


def lookup(df: DataFrame, mapping: DataFrame, on: str, value: str,
           keep_unmatched: bool = False, source: str | None = None) -> DataFrame:
    """Attach ``mapping[value]`` by a key unique in ``mapping``. Unknown keys
    give NULL, or keep ``source`` when ``keep_unmatched``."""
    m = mapping.select(q(on), q(value).alias("_hl_value"))
    out = df.join(m, on=on, how="left")
    filled = F.col("_hl_value")
    if keep_unmatched:
        filled = F.coalesce(filled, q(source or on))
    return out.withColumn(value, filled).drop("_hl_value")


def attach_columns(df: DataFrame, other: DataFrame, on: str | Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """Add ``cols`` of ``other`` by key (a left join on an explicit key)."""
    return df.join(other.select(*[q(k) for k in _keys(on)], *[q(c) for c in cols]),
                   on=_keys(on), how="left")


# --- hot keys ------------------------------------------------------------------

# A key holding at least this share of a table's rows is hot; there can be at
# most 1 / HOT_SHARE such keys, so the hot list is bounded.
HOT_SHARE = 0.01
# Number of salts a hot key's rows are spread over.
SALTS = 32


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[q(k) for k in keys])


# Hot-key lists already found in this process, by the table's logical plan.
# The list only steers how rows are spread, never which rows are returned, so
# a reused list can cost balance but not correctness.
_HOT_CACHE: dict[tuple, list[int]] = {}
_HOT_CACHE_SIZE = 64


def hot_keys(df: DataFrame, on: str | Sequence[str], share: float = HOT_SHARE) -> list[int]:
    """Hashes of the keys holding at least ``share`` of the rows (at most
    ``1 / share`` of them), found by a partial aggregate over the key
    columns. A hash collision only salts one more key, which is harmless.
    The list is remembered per logical plan, so a table that several joins
    read is counted once."""
    keys = _keys(on)
    cache_key = (df.semanticHash(), tuple(keys), share)
    if cache_key in _HOT_CACHE:
        return _HOT_CACHE[cache_key]
    counts = (df.dropna(subset=keys).groupBy(_key_hash(keys).alias("_hl_k"))
              .agg(F.count("*").alias("_hl_n")))
    total = counts.agg(F.sum("_hl_n")).first()[0] or 0
    limit = int(1 / share) + 1
    rows = counts.filter(F.col("_hl_n") >= F.lit(share * total)).limit(limit).collect()
    hot = [r["_hl_k"] for r in rows]
    if len(_HOT_CACHE) >= _HOT_CACHE_SIZE:
        _HOT_CACHE.pop(next(iter(_HOT_CACHE)))
    _HOT_CACHE[cache_key] = hot
    return hot


def salted_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
                hot: list[int] | None = None, salts: int = SALTS,
                spread: Column | None = None) -> DataFrame:
    """Equi-join of a large table with a table of few rows per key, where
    some keys of the large table may be hot.

    The large side's rows of a hot key are spread over ``salts`` salt
    values (a hash of ``spread``, or of all its columns); the small side's
    rows of hot keys are repeated once per salt. Each large row still meets
    each of its key's small rows exactly once, so the result equals the plain
    join, but no task receives a hot key's rows alone. ``how`` is 'inner',
    'left' (the large side kept), 'left_semi' or 'left_anti'.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join keeps the large side: inner, left, left_semi or left_anti")
    keys = _keys(on)
    hot = hot_keys(big, keys) if hot is None else hot
    # Maps have no hash; the other columns spread the rows.
    mix = spread if spread is not None else F.xxhash64(*[q(c) for c, kind in big.dtypes if "map<" not in kind])
    # Rows with a NULL key match nothing, so they are spread as well. The salt of
    # all other rows is 0, but never a constant: with a salt column in the join,
    # adaptive execution can split any key that turns out large.
    lone = functools.reduce(Column.__or__, [q(k).isNull() for k in keys])
    salted_big = big.withColumn("_hl_salt", F.pmod(
        mix, F.when(lone | _key_hash(keys).isin(hot), F.lit(salts)).otherwise(F.lit(1))).cast("int"))
    salted_small = small.withColumn(
        "_hl_salt", F.explode(F.when(_key_hash(keys).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1)))
                              .otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_small, on=[*keys, "_hl_salt"], how=how).drop("_hl_salt")


# --- address reconciliation -------------------------------------------------

def token_conflict(a: str | Column, b: str | Column) -> Column:
    """Two addresses conflict when they differ and their first tokens (street
    numbers) differ or either is missing."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return differs(ca, cb) & differs(first_token(ca), first_token(cb))


def conflicting_keys(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """Keys with at least one conflicting row, and how many such rows."""
    return (df.filter(token_conflict(a, b)).groupBy(key)
            .agg(F.count("*").alias("conflicting_rows")))


def reconcile_by_token(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """Drop every row of a key that has a conflicting address row."""
    marked = df.filter(token_conflict(a, b)).select(key).distinct()
    return df.join(marked, on=key, how="left_anti")
