"""As-of joins: for each row, the nearest earlier or later row of another table
with the same key.

Both tables are laid out in one order by key and time over range partitions,
so a key that holds a third of all rows spreads over many tasks. Each left row
takes the last right row before it, and where that lies in an earlier
partition, it is carried over: one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoistline.operators.relational import q
from hoistline.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def merge_asof(left: DataFrame, right: DataFrame, on: str, left_at: Sequence[Column], right_at: Sequence[Column],
               take: Sequence[str], direction: str = "backward", name: str = "nearest",
               partitions: int | None = None) -> DataFrame:
    """Add to each row of ``left`` a struct ``name`` with the columns ``take``
    of the nearest row of ``right`` that has the same key and lies strictly
    before it ('backward') or after it ('forward'), or NULL if there is none.

    ``left_at`` and ``right_at`` give the positions, compared column by column.
    A NULL in a later column of ``left_at`` leaves out all right rows that are
    equal up to there, so ``[time, NULL]`` against ``[time, id]`` means another
    time, and of the rows at the nearest time the one with the greatest id
    (forward: the smallest). Rows whose key or first position column is NULL
    match nothing. Rows of ``left`` are neither dropped nor repeated.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    spark = left.sparkSession
    work_dir(spark)
    at = [f"_hl_at{i}" for i in range(len(left_at))]

    def laid_out(df: DataFrame, places: Sequence[Column], side: int) -> DataFrame:
        rows = F.struct(*[q(c) for c in (take if side else df.columns)])
        return df.select(q(on).alias("_hl_key"), *[p.alias(a) for p, a in zip(places, at)],
                         F.lit(side).alias("_hl_side"), rows.alias("_hl_right" if side else "_hl_left"))

    placed = laid_out(left, left_at, 0)
    can_match = F.col("_hl_key").isNotNull() & F.col(at[0]).isNotNull()
    both = placed.where(can_match).unionByName(laid_out(right, right_at, 1).where(can_match), allowMissingColumns=True)
    # Of equal positions, left rows come first, so they never see each other.
    order = [F.col("_hl_key").asc(), *[F.col(a).asc_nulls_first() if direction == "backward"
                                       else F.col(a).desc_nulls_first() for a in at], F.col("_hl_side").asc()]
    both = (both.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
            .sortWithinPartitions(*order).select("_hl_key", "_hl_side", "_hl_left", "_hl_right",
                                                 F.monotonically_increasing_id().alias("_hl_row"))
            .withColumn("_hl_part", F.shiftright("_hl_row", _LOCAL_BITS)).checkpoint(eager=True))

    seen = F.when(F.col("_hl_side") == 1, F.struct("_hl_key", "_hl_right"))
    # One row per partition, so this window and the broadcast are bounded by their number.
    carried = both.groupBy("_hl_part").agg(F.max_by(seen, F.when(F.col("_hl_side") == 1, F.col("_hl_row"))).alias("end"))
    carried = carried.select("_hl_part", F.last("end", ignorenulls=True).over(
        Window.orderBy("_hl_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_hl_carried"))
    within = F.last(seen, ignorenulls=True).over(Window.partitionBy("_hl_part").orderBy("_hl_row"))
    near = (both.withColumn("_hl_within", within).where(F.col("_hl_side") == 0)
            .join(F.broadcast(carried), "_hl_part", "left")
            .withColumn("_hl_near", F.coalesce("_hl_within", "_hl_carried")))
    matched = near.select("_hl_left.*", F.when(F.col("_hl_near._hl_key") == F.col("_hl_key"),
                                               F.col("_hl_near._hl_right")).alias(name))
    alone = placed.where(~can_match).select("_hl_left.*")
    return matched.unionByName(alone.withColumn(name, F.lit(None).cast(matched.schema[name].dataType)))
