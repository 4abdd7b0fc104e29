"""Per-group selections that would be windows partitioned by a key.

A window partitioned by a hot key puts all of that key's rows in one task.
These operators use partial aggregates instead, and join the one-row-per-group
result back with a salted join that spreads hot keys over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoistline.operators.relational import HOT_SHARE, q, salted_join


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def filter_large_groups(df: DataFrame, keys: str | Sequence[str], more_than: int = 5,
                        sizes: DataFrame | None = None) -> DataFrame:
    """All rows of groups with more than ``more_than`` rows; rows with a NULL
    key drop out. Group sizes are a partial aggregate; the rows of the large
    groups are then picked by a salted semi join, so a hot group spreads over
    many tasks.

    ``sizes`` (the keys and ``size``, one row per group) saves the aggregate
    where the sizes follow from smaller tables, as those of joined rows do."""
    ks = _keys(keys)
    if sizes is None:
        sizes = df.dropna(subset=ks).groupBy(*[q(k) for k in ks]).agg(F.count("*").alias("size"))
    sizes = sizes.select(*[q(k) for k in ks], F.col("size").alias("_hl_n")).persist()
    total = sizes.agg(F.sum("_hl_n")).first()[0] or 0
    # Hot groups come from the same sizes: at most 1 / HOT_SHARE of them.
    hot = [r[0] for r in sizes.filter(F.col("_hl_n") >= F.lit(HOT_SHARE * total))
           .select(F.xxhash64(*[q(k) for k in ks])).limit(int(1 / HOT_SHARE) + 1).collect()]
    large = sizes.filter(F.col("_hl_n") > more_than).drop("_hl_n")
    return salted_join(df, large, ks, "left_semi", hot=hot)


def anchor_order(ts: str, event_id: str, anchor: str) -> tuple[Column, str]:
    """The struct that orders events for picking an anchor, and the
    aggregate (max or min) that picks it.

    'latest': greatest timestamp, undated rows last, then greatest id.
    'earliest': smallest timestamp, undated rows last, then smallest id.
    """
    if anchor == "latest":
        return F.struct(q(ts).isNotNull().alias("dated"), q(ts).alias("ts"),
                        q(event_id).alias("id")), "max"
    if anchor == "earliest":
        return F.struct(q(ts).isNull().alias("undated"), q(ts).alias("ts"),
                        q(event_id).alias("id")), "min"
    raise ValueError("anchor must be 'latest' or 'earliest'")


def anchor_ids(df: DataFrame, key: str, ts: str, event_id: str, anchor: str,
               name: str = "anchor_id") -> DataFrame:
    """One row per non-NULL key with the id of its anchor event."""
    order, agg = anchor_order(ts, event_id, anchor)
    pick = F.max(order) if agg == "max" else F.min(order)
    return (df.filter(q(key).isNotNull()).groupBy(q(key).alias(key))
            .agg(pick["id"].alias(name)))


def split_history(df: DataFrame, key: str, ts: str, event_id: str, anchor: str = "latest",
                  role: str = "role") -> DataFrame:
    """Mark each key's anchor event 'anchor' (all copies of its id) and every
    other row 'history'. Rows with a NULL key are left out."""
    anchors = anchor_ids(df, key, ts, event_id, anchor, "_hl_anchor")
    joined = salted_join(df.filter(q(key).isNotNull()), anchors, key, "inner",
                         spread=F.xxhash64(q(event_id)))
    return joined.withColumn(
        role, F.when(q(event_id) == F.col("_hl_anchor"), "anchor").otherwise("history")
    ).drop("_hl_anchor")
