"""Per-entity history features: how often each category occurred in an
entity's history, and the outcome of its held-out anchor event.

Plan: identical event rows are first collapsed to one row with a copy count
(an even hash shuffle, since event ids are nearly unique). Everything after
that is a partial aggregate per entity or per (entity, category), so an
entity holding a third of all events still costs one row per task, and only
aggregates are joined.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoistline.operators.cleaning import collapse_rare
from hoistline.operators.relational import q
from hoistline.operators.windows import anchor_order


def collapse_outcomes(events: DataFrame, outcome: str, min_count: int = 500,
                      other: str = "Other") -> DataFrame:
    """Rare outcomes (fewer than ``min_count`` rows of the whole table) become ``other``."""
    return collapse_rare(events, outcome, min_count, other)


def first_key_codes(df: DataFrame, value: str, key: str, name: str = "label") -> DataFrame:
    """Codes 0..k-1 for the distinct non-NULL ``value``s, in order of the
    smallest ``key`` holding each.

    The numbering runs over the per-value aggregate (one row per category,
    and categories here are outcomes held by at least the rare-collapse
    threshold of rows), inside the same plan as its consumer, so the fact
    table is not scanned again for it.
    """
    firsts = df.filter(q(value).isNotNull()).groupBy(q(value).alias(value)) \
        .agg(F.min(q(key)).alias("_hl_first"))
    order = Window.orderBy(F.col("_hl_first").asc(), q(value).asc())
    return firsts.select(q(value), (F.row_number().over(order) - 1).cast("bigint").alias(name))


def _copies(events: DataFrame, key: str, ts: str, event_id: str, type_col: str | None,
            outcome_col: str) -> DataFrame:
    """Identical event rows as one row with a copy count; hashed on the
    (nearly unique) event id, so the shuffle is even whatever the key skew."""
    type_expr = q(type_col) if type_col else F.lit(None).cast("string")
    return (events.filter(q(key).isNotNull())
            .groupBy(q(event_id).alias("_hl_id"), q(key).alias(key), q(ts).alias("_hl_ts"),
                     type_expr.alias("_hl_type"), q(outcome_col).alias("_hl_outcome"))
            .agg(F.count("*").alias("_hl_copies")))


def _anchors(copies: DataFrame, key: str, anchor: str) -> DataFrame:
    """Per entity: the anchor's type, outcome and copy count, and the
    history size. A partial aggregate, so a hot entity costs one row per task."""
    order, agg = anchor_order("_hl_ts", "_hl_id", anchor)
    picked = F.struct(order.alias("order"), F.col("_hl_type").alias("type"),
                      F.col("_hl_outcome").alias("outcome"), F.col("_hl_copies").alias("copies"))
    pick = F.max(picked) if agg == "max" else F.min(picked)
    return (copies.groupBy(key)
            .agg(pick.alias("_hl_a"), F.sum("_hl_copies").alias("_hl_total"))
            .select(key,
                    F.col("_hl_a.type").alias("_hl_atype"),
                    F.col("_hl_a.outcome").alias("label_outcome"),
                    F.col("_hl_a.copies").alias("_hl_acopies"),
                    (F.col("_hl_total") - F.col("_hl_a.copies")).alias("history_size")))


def _labelled(anchors: DataFrame, key: str) -> DataFrame:
    kept = anchors.filter((F.col("history_size") > 0) & F.col("label_outcome").isNotNull())
    codes = first_key_codes(kept, "label_outcome", key, "label")
    return kept.join(codes, on="label_outcome", how="left")


def history_labels(events: DataFrame, key: str, ts: str, event_id: str, outcome_col: str,
                   anchor: str) -> DataFrame:
    """The entities of ``history_features`` with their history size and
    label, without the category maps: ``key, history_size, label_outcome,
    label``."""
    anchors = _anchors(_copies(events, key, ts, event_id, None, outcome_col), key, anchor)
    return _labelled(anchors, key).select(
        key, F.col("history_size").cast("bigint").alias("history_size"), "label_outcome", "label")


def history_features(events: DataFrame, key: str, ts: str, event_id: str,
                     type_col: str, outcome_col: str, anchor: str) -> DataFrame:
    """One row per entity with a non-empty history and a known anchor outcome.

    ``events`` should already hold collapsed outcomes. The anchor is picked
    by ``anchor`` ('latest' or 'earliest'); history is every row whose id
    differs from the anchor's, copies counted each time. Output:
    ``key, history_size, type_counts, outcome_counts, label_outcome, label``,
    where ``label`` numbers the label values by the smallest key holding each.
    """
    copies = _copies(events, key, ts, event_id, type_col, outcome_col)
    anchors = _anchors(copies, key, anchor)

    # Category counts over all rows, per (entity, kind, value); the anchor's
    # copies are subtracted afterwards.
    kinds = copies.select(key, "_hl_copies", F.explode(F.array(
        F.struct(F.lit("t").alias("kind"), F.col("_hl_type").alias("value")),
        F.struct(F.lit("o").alias("kind"), F.col("_hl_outcome").alias("value")))).alias("_hl_kv"))
    counts = (kinds.filter(F.col("_hl_kv.value").isNotNull())
              .groupBy(key, F.col("_hl_kv.kind").alias("kind"), F.col("_hl_kv.value").alias("value"))
              .agg(F.sum("_hl_copies").alias("n")))
    anchor_vals = anchors.select(key, "_hl_atype", F.col("label_outcome").alias("_hl_aout"),
                                 "_hl_acopies")
    adjusted = counts.join(anchor_vals, on=key, how="inner").withColumn(
        "n", F.col("n") - F.when(
            ((F.col("kind") == "t") & F.col("value").eqNullSafe(F.col("_hl_atype")))
            | ((F.col("kind") == "o") & F.col("value").eqNullSafe(F.col("_hl_aout"))),
            F.col("_hl_acopies")).otherwise(F.lit(0))).filter(F.col("n") > 0)
    entry = F.struct(F.col("value"), F.col("n").cast("bigint"))
    maps = adjusted.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("kind") == "t", entry))))
        .alias("type_counts"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("kind") == "o", entry))))
        .alias("outcome_counts"))
    empty = F.create_map().cast("map<string,bigint>")
    return (_labelled(anchors, key).join(maps, on=key, how="left")
            .select(key, F.col("history_size").cast("bigint").alias("history_size"),
                    F.coalesce("type_counts", empty).alias("type_counts"),
                    F.coalesce("outcome_counts", empty).alias("outcome_counts"),
                    "label_outcome", "label"))


def record_counts(events: DataFrame, key: str, type_col: str, outcome_col: str) -> DataFrame:
    """Per non-NULL key, how often each type and outcome occurs in all its
    rows: ``key, type_counts, outcome_counts``. NULL values are not counted."""
    kinds = events.where(q(key).isNotNull()).select(q(key).alias(key), F.explode(F.array(
        F.struct(F.lit("t").alias("kind"), q(type_col).alias("value")),
        F.struct(F.lit("o").alias("kind"), q(outcome_col).alias("value")))).alias("_hl_kv"))
    counts = kinds.groupBy(key, "_hl_kv").agg(F.count("*").alias("n"))
    entry = F.struct(F.col("_hl_kv.value").alias("value"), F.col("n"))

    def counted(kind: str) -> Column:
        known = (F.col("_hl_kv.kind") == kind) & F.col("_hl_kv.value").isNotNull()
        return F.map_from_entries(F.array_sort(F.collect_list(F.when(known, entry))))

    return counts.groupBy(key).agg(counted("t").alias("type_counts"), counted("o").alias("outcome_counts"))


@dataclass
class FeatureSpec:
    """The ordered feature positions of a count-feature vector, kept with a
    fitted model so that new rows are scored with the training layout."""

    map_cols: list[str]
    categories: list[list[str]]
    label: str = "label"
    names: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"map_cols": self.map_cols, "categories": self.categories,
                           "label": self.label, "names": self.names})

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(d["map_cols"], d["categories"], d["label"], d.get("names", []))


def discover_spec(df: DataFrame, map_cols: Sequence[str], label: str = "label") -> FeatureSpec:
    """Feature positions: the keys of each map column, ascending in
    code-point order, one map column after the other."""
    if label in map_cols:
        raise ValueError(f"the label {label!r} cannot be a feature")
    categories = []
    names = []
    for m in map_cols:
        rows = df.select(F.explode(F.map_keys(q(m))).alias("k")).distinct().collect()
        keys = sorted(r["k"] for r in rows)
        categories.append(keys)
        names += [f"{m}:{k}" for k in keys]
    return FeatureSpec(list(map_cols), categories, label, names)


def save_spec(spark: SparkSession, spec: FeatureSpec, path: str) -> None:
    """Write a feature layout to a new folder, to be kept with a model."""
    spark.createDataFrame([(spec.to_json(),)], "value string").write.text(path)


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    return FeatureSpec.from_json(spark.read.text(path).first()[0])


def _counts_of(map_col: str, keys: Sequence[str]) -> Column:
    names = F.from_json(F.lit(json.dumps(list(keys))), "array<string>")
    return F.transform(names, lambda k: F.coalesce(F.try_element_at(q(map_col), k), F.lit(0)).cast("double"))


def assemble_counts(df: DataFrame, spec: FeatureSpec, key: str, features: str = "features") -> DataFrame:
    """``key, features array<double>, label double`` from map count columns."""
    if spec.label in spec.map_cols or spec.label == key and key in spec.map_cols:
        raise ValueError("the label and the key are never features")
    # One expression for each map column, whatever its number of categories.
    values = [_counts_of(m, keys) for m, keys in zip(spec.map_cols, spec.categories) if keys]
    return df.select(q(key), (F.concat(*values) if values else F.array().cast("array<double>")).alias(features),
                     q(spec.label).cast("double").alias("label"))
