"""Sorting, top-k and ranking without a single-task bottleneck.

A window with no partition runs in one task. Ranks over whole tables are
therefore built by range partitioning: rows are range-partitioned on the order
keys, sorted inside each partition, numbered locally, and shifted by the row
counts of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoistline.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# Row count up to which a small derived table (one row per category, say) is
# ranked by a plain window in one task.
SMALL_TABLE_ROWS = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_last(c: str | Column) -> Column:
    """Ascending with NULLs last, the usual order of a sorted report."""
    return _col(c).asc_nulls_last()


def desc_last(c: str | Column) -> Column:
    return _col(c).desc_nulls_last()


def sort_by(df: DataFrame, cols: Sequence[str | Column],
            tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Global sort, ascending with NULLs last, then the tie-break columns."""
    return df.orderBy(*[asc_last(c) if isinstance(c, str) else c for c in cols],
                      *[asc_last(c) if isinstance(c, str) else c for c in tie_break])


def head(df: DataFrame, order_by: Sequence[Column], n: int = 5,
         position: str | None = "position") -> DataFrame:
    """The first ``n`` rows of an order. Each task keeps only its own top
    ``n`` rows, so nothing but ``n`` rows per task is shuffled."""
    top = df.orderBy(*order_by).limit(n)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))


def order_by_categories(c: str | Column, categories: Sequence[str]) -> Column:
    """Sort key for a caller-defined category order; unlisted values are NULL."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in categories]), _col(c)),
                    F.lit(0))


def with_global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order_by``, computed in
    parallel. Ties keep adjacent positions in an unspecified order.

    The range-partitioned and locally numbered rows are checkpointed to the
    shared folder, so the counts and the final numbering read the same layout
    and a lost executor does not reshuffle it.
    """
    spark = df.sparkSession
    work_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n_parts, *order_by)
             .sortWithinPartitions(*order_by)
             .withColumn("_hl_mid", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    part = F.shiftright(F.col("_hl_mid"), _LOCAL_BITS)
    counts = local.groupBy(part.alias("_hl_part")).agg(F.count("*").alias("_hl_n"))
    # One row per partition, so this window and the broadcast are bounded by
    # the partition count.
    offsets = counts.select(
        "_hl_part",
        F.coalesce(F.sum("_hl_n").over(Window.orderBy("_hl_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_hl_offset"))
    ranked = local.join(F.broadcast(offsets), part == F.col("_hl_part"))
    return ranked.withColumn(
        name, F.col("_hl_offset") + F.col("_hl_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + 1
    ).drop("_hl_mid", "_hl_part", "_hl_offset")


def rank_rows(df: DataFrame, order_by: Sequence[Column], name: str = "rank",
              small_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Row number over the whole of ``df``.

    Meant for derived tables such as one row per category: when the table has
    at most ``small_rows`` rows a single window numbers it, otherwise the
    parallel rank is used. The table is persisted first so its input is not
    scanned twice.
    """
    df = df.persist()
    if df.limit(small_rows + 1).count() <= small_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    return with_global_rank(df, order_by, name)
